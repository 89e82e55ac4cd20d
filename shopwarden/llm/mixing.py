"""Block-level sampling of data sources according to target mixture weights.

Each source's documents are concatenated in pseudorandom order and split into fixed-size blocks. Every output
shard samples how many of its slots go to each source, and a source's slots iterate over pseudorandom
permutations of its blocks, one per epoch. Slots are then joined to their blocks on the block index.

Only word counts are shuffled until text is requested, and no step holds an entire source in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns, record
from shopwarden.llm.draws import MixPlan
from shopwarden.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    pack_row,
    staged,
    unpack_row,
)
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import SLICE_COLUMN, OrderedGroups
from shopwarden.session import add_package_to_worker_path

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Split the budget by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    weighted_sources = [
        (Fraction(max_epochs) * sizes[i], Fraction(w), i)
        for i, w in enumerate(weights)
        if w > 0
    ]
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weight for _, weight, _ in weighted_sources)
    for cap, weight, index in sorted(
        weighted_sources, key=lambda source: source[0] / source[1]
    ):
        target = min(cap, remaining_budget * weight / remaining_weight)
        targets[index] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - weight
    return targets


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    """Return `length` words from the 0-based `start` as a string, preserving the whitespace between them."""
    return F.rtrim(
        F.array_join(F.slice(words, (start + 1).cast("int"), length.cast("int")), ""),
        F.lit(_ASCII_WHITESPACE),
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge contiguous spans in a sorted array of spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.get(acc, F.size(acc) - 1)
        extended = record(start=last["start"], length=last["length"] + span["length"])
        merged = F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(extended))
        is_adjacent = last["start"] + last["length"] == span["start"]
        return F.when(is_adjacent, merged).otherwise(F.concat(acc, F.array(span)))

    return F.aggregate(
        spans, F.array().cast("array<struct<start:long,length:long>>"), merge_span
    )


@dataclass(frozen=True)
class Mix:
    """A sampled mix, with views of its spans, per-document usage, output documents and text blocks."""

    _docs: DataFrame
    _layout: DataFrame
    _spans: DataFrame

    def spans(self) -> DataFrame:
        """Return the spans in each `shard` and `slot`: `length` words of a document from `start`, placed at `offset`."""
        return self._spans.select(
            "shard",
            "slot",
            "offset",
            "doc.doc_id",
            "doc.source",
            "epoch",
            "start",
            "length",
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, source size, source `target` and sampled word count (`taken`)."""
        sampled_counts_df = self._spans.groupBy("row_no").agg(
            F.sum("length").alias("taken")
        )
        return self._layout.join(sampled_counts_df, "row_no", "left").select(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "doc.source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per `epoch` that samples it. Spans of a partial text are joined by newlines."""
        spans = _merge_adjacent_spans(
            F.sort_array(F.collect_list(F.struct("start", "length")))
        )
        doc_spans_df = self._spans.groupBy("row_no", "epoch", "doc", "size").agg(
            spans.alias("spans")
        )

        def extract_span_text(words: Column) -> Column:
            return F.array_join(
                F.transform(
                    "spans",
                    lambda span: _slice_words(words, span["start"], span["length"]),
                ),
                "\n",
            )

        is_full_document = F.col("spans")[0]["length"] == F.col("size")
        text = F.when(is_full_document, F.col("row.text")).otherwise(
            evaluate_once(self._words(), extract_span_text)
        )
        return unpack_row(
            self._with_rows(staged(doc_spans_df)), text=text, epoch="epoch"
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with its `source` and the ordered document `texts` in its block."""
        span = F.struct("shard", "slot", "offset", "start", "length")
        doc_spans_df = self._spans.groupBy("row_no", "doc").agg(
            F.collect_list(span).alias("spans")
        )

        def add_span_text(words: Column) -> Column:
            return F.transform(
                "spans",
                lambda s: s.withField(
                    "text", _slice_words(words, s["start"], s["length"])
                ),
            )

        texts_df = self._with_rows(doc_spans_df).select(
            "doc.source", F.inline(evaluate_once(self._words(), add_span_text))
        )
        sorted_texts = F.sort_array(F.collect_list(F.struct("offset", "text")))["text"]
        return texts_df.groupBy("shard", "slot", "source").agg(
            sorted_texts.alias("texts")
        )

    @staticmethod
    def _words() -> Column:
        return F.regexp_extract_all("row.text", F.lit(_WORD_AND_SPACE_PATTERN), 0)

    def _with_rows(self, doc_spans_df: DataFrame) -> DataFrame:
        """Join spans to their input rows, deduplicating the input on the join key if needed."""
        duplicates_df = self._layout.groupBy("doc").count().filter(F.col("count") > 1)
        if duplicates_df.isEmpty():
            return self._docs.join(doc_spans_df.hint("shuffle_hash"), "doc")
        row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
        return skew_join(
            doc_spans_df,
            self._docs.withColumn("copy", row_number).filter(F.col("copy") == 1),
            ["doc"],
            "inner",
        )


def _sample_slots(spark: SparkSession, plan: MixPlan) -> DataFrame:
    add_package_to_worker_path(spark)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in plan.shard_counts(
                range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            ):
                yield pa.RecordBatch.from_pydict(plan.fill(*counts))

    schema = "shard long, slot long, source_no long, epoch long, block long, words long"
    return spark.range(plan.n_shards).mapInArrow(sample_shards, schema)


def _spans(layout_df: DataFrame, plan: MixPlan) -> DataFrame:
    doc_end = F.col("end")
    doc_start = F.col("end") - F.col("size")
    first_block, last_block = (
        F.call_function("div", pos, F.lit(plan.block_size))
        for pos in (doc_start, doc_end - 1)
    )
    blocks_df = layout_df.filter(F.col("size") > 0).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    block_start = F.col("block") * plan.block_size
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + F.col("words"))
    # Force a sort-merge join: Spark estimates the slot count from the shard count and would broadcast the slots.
    return (
        blocks_df.join(
            _sample_slots(layout_df.sparkSession, plan).hint("merge"),
            ["source_no", "block"],
        )
        .filter(span_end > span_start)
        .select(
            *("shard", "slot", "epoch", "row_no", "doc", "size"),
            *alias_columns(
                offset=span_start - block_start,
                start=span_start - doc_start,
                length=span_end - span_start,
            ),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 1024,
    blocks_per_shard: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mix:
    """Sample rows of `doc_id`, `source` and `text` by source weight, with a budget of `share` times the total words.

    `weights` is either a mapping from source to weight (default 0) or a function that receives all sources in code
    point order, nulls last. Each source contributes its target, rounded to a whole word, and no word is sampled
    more than `max_epochs` times. The result is deterministic for the same rows and `seed`, regardless of
    partitioning. One row per source is collected to the driver, so more than `max_sources` raises a ValueError.

    A null source is treated as a regular source. Null and empty texts have no words and are never sampled. Long
    texts span multiple blocks. Duplicate rows and rows with a null ID are all counted. Empty input produces an
    empty mix. Extra columns are preserved only by `Mix.documents`, which overwrites any existing `epoch` column.
    """
    spark = docs.sparkSession
    docs = pack_row(
        docs,
        doc=record(
            doc_id="doc_id",
            source=F.col("source").cast("string"),
            version=F.xxhash64("text"),
        ),
    )
    word_count = F.coalesce(
        F.regexp_count("row.text", F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes_df = staged(docs.select("doc", word_count.alias("size")))

    size_by_source = dict(
        doc_sizes_df.groupBy("doc.source").sum("size").limit(max_sources + 1).collect()
    )
    if len(size_by_source) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them, or raise max_sources"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_budget(sizes, source_weights, share * sum(sizes), max_epochs)
    plan = MixPlan(
        np.array(sizes, np.int64),
        np.rint(targets).astype(np.int64),
        block_size,
        blocks_per_shard,
        seed,
    )

    columns = [
        pa.array(names, pa.string()),
        np.arange(len(names)),
        plan.sizes,
        np.array(targets, np.float64),
    ]
    sources_df = spark.createDataFrame(
        pa.table(columns, ["name", "source_no", "source_size", "target"])
    )
    indexed_df = doc_sizes_df.join(
        F.broadcast(sources_df), F.col("doc.source").eqNullSafe(F.col("name"))
    ).drop("name")
    source_groups = OrderedGroups(
        ["source_no"], [F.xxhash64(F.lit(seed), "doc"), "doc"]
    )
    layout_df = source_groups.with_running_sum(
        source_groups.split(indexed_df), "end", F.col("size")
    ).drop(SLICE_COLUMN)
    layout_df = staged(layout_df.withColumn("row_no", F.monotonically_increasing_id()))
    return Mix(docs, layout_df, _spans(layout_df, plan))
