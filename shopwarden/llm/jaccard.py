"""Exact grouping of near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. Sets are bucketed by prefix signature and compared only
within a bucket. Each set is first verified against its bucket's leader, which connects large clusters of
near-duplicates in linear time. After that it is compared only with sets in other components, since additional
edges within a component cannot change the result.

Templated documents share most signatures without being near-duplicates. Texts are therefore joined only to candidate
pairs that pass the size, prefix position and parity bitmap (Sandes, Teodoro and Melo, 2020) filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopwarden.functions import alias_columns, record
from shopwarden.llm.batches import map_chunks, lengths_to_offsets
from shopwarden.llm.bloom import BlockedBloomFilter
from shopwarden.llm.frames import keeping_only_its_result, pack_row, staged, unpack_row
from shopwarden.llm.prefixes import signatures
from shopwarden.llm.shingles import RarityOrder
from shopwarden.operators.components import connected_components
from shopwarden.operators.joins import skew_join
from shopwarden.sources.tables import union_all

_BITMAP_WORDS = 16

# Sized for about 50 million documents. Beyond that, false positives add shuffle volume but no documents are lost.
_FILTER_BYTES = 64 << 20
_FILTER_BITS_PER_KEY = 10


def _row_key() -> Column:
    """Return a key that identifies a row and sorts by retention priority: ID (nulls last), then text hash."""
    return record(
        unnamed=F.col("doc_id").isNull(), doc_id="doc_id", version=F.xxhash64("text")
    )


def _text_versions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Select the given text column, keyed by the row key plus a flag for whether it is an earlier version."""
    doc_key = _row_key().withField("is_earlier", F.lit(text != "text"))
    return docs.select(*alias_columns(doc=doc_key, text=F.col(text).cast("string")))


def _with_bloom_match(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add `may_be_wanted`, a Bloom filter test for `doc` in `keys_df`, so non-matching rows can skip the shuffle."""
    bloom = BlockedBloomFilter.of(
        keys_df, "doc", _FILTER_BITS_PER_KEY, _FILTER_BYTES, few_repeats=True
    )
    # Equal IDs only produce the same hash if they have the same data type.
    return bloom.probe(
        rows.withColumn("doc", F.col("doc").cast(keys_df.schema["doc"].dataType)),
        "doc",
        "may_be_wanted",
    )


def _to_list_array(arrays: list[np.ndarray], kind: type) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))), np.concatenate(arrays).astype(kind)
    )


def _compute_signatures(
    docs: DataFrame, order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return each `doc` with its shingle set's `size`, `digest` and prefix `signatures`.

    For each signature, `lacking` counts the tokens that must be missing from a set that first matches on it.
    """

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(order.value.token_sets(batch["text"]))
            signature_keys, missing_counts = zip(
                *[signatures(tokens, threshold) for tokens in sets], strict=True
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch["doc"],
                    "size": list(map(len, sets)),
                    "digest": list(map(xxh3_128_digest, sets)),
                    "signatures": _to_list_array(signature_keys, np.int64),
                    "lacking": _to_list_array(missing_counts, np.int32),
                }
            )

    signature_fields = (
        "size long, digest binary, signatures array<long>, lacking array<int>"
    )
    return map_chunks(
        docs, compute_batches, f"doc {dict(docs.dtypes)['doc']}, {signature_fields}"
    )


def _shared_signature_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one entry per `node` and shared `signature`. `reach` is the maximum size of a set first matched on it."""
    num, denom = threshold.as_integer_ratio()
    size = F.col("size")
    entries_df = sets.select(
        "node", "size", F.inline(F.arrays_zip("signatures", "lacking"))
    ).select(
        *("node", "size", F.col("signatures").alias("signature")),
        (
            F.call_function(
                "div", (size - F.col("lacking")) * (num + denom), F.lit(num)
            )
            - size
        ).alias("reach"),
    )
    shared_df = staged(
        entries_df.groupBy("signature")
        .count()
        .filter(F.col("count") > 1)
        .select("signature")
    )
    return staged(
        skew_join(entries_df, shared_df.hint("shuffle_hash"), ["signature"], "inner")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return the pairs that meet the threshold. Sets are built after the shuffle because texts are half their size."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                *[
                    order.value.token_sets(batch[name])
                    for name in ("text", "other_text")
                ],
                strict=True,
            )
            counts = [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in set_pairs
            ]
            yield batch.select(["node", "other"]).filter(
                [overlap >= threshold * (total - overlap) for overlap, total in counts]
            )

    for column_names in [("node", "text"), ("other", "other_text")]:
        pairs = skew_join(
            pairs,
            texts.toDF(*column_names).hint("shuffle_hash"),
            column_names[:1],
            "inner",
        )
    return map_chunks(pairs, verify_batches, "node long, other long")


def _build_bitmaps(texts: DataFrame, order: Broadcast) -> DataFrame:
    """Return a `sketch` per `node`: the set's `size` and a parity bitmap, `bits`, in which each token toggles one bit."""
    n_bits = 64 * _BITMAP_WORDS

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(order.value.token_sets(batch["text"]))
            toggle_counts = (
                np.bincount(tokens.view(np.int64) % n_bits, minlength=n_bits)
                for tokens in sets
            )
            bits = _to_list_array(
                [np.packbits(counts % 2).view(np.int64) for counts in toggle_counts],
                np.int64,
            )
            yield pa.RecordBatch.from_pydict(
                {"node": batch["node"], "size": list(map(len, sets)), "bits": bits}
            )

    bitmaps_df = map_chunks(
        texts, encode_batches, "node long, size long, bits array<long>"
    )
    return staged(bitmaps_df.select("node", F.struct("size", "bits").alias("sketch")))


def _may_overlap(
    sketch: str, other: str, threshold: Fraction, agreed: str | None = None
) -> Column:
    """Check whether two sketches can meet the threshold. Each differing bit implies a token found in only one set.

    If a sketch summarizes several sets, `agreed` names the mask of bits on which they all agree. Only those are compared.
    """
    num, denom = threshold.as_integer_ratio()
    xor_words = [
        F.expr(f"{sketch}.bits[{n}] ^ {other}.bits[{n}]") for n in range(_BITMAP_WORDS)
    ]
    if agreed:
        xor_words = [
            word.bitwiseAND(F.col(agreed)[n]) for n, word in enumerate(xor_words)
        ]
    total_size = F.col(sketch)["size"] + F.col(other)["size"]
    return reduce(add, map(F.bit_count, xor_words)) * (denom + num) <= total_size * (
        denom - num
    )


def _filter_pairs_by_bitmap(
    pairs: DataFrame, bitmaps_df: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("node", "other"):
        pairs = skew_join(
            pairs, bitmaps_df.toDF(side, f"{side}_sketch"), [side], "inner"
        )
    return staged(
        pairs.filter(_may_overlap("node_sketch", "other_sketch", threshold)).select(
            "node", "other"
        )
    )


def _can_be_smaller() -> Column:
    """Check whether an entry can be the smaller set of a pair, which requires a `reach` of at least its own size."""
    return F.col("size") <= F.col("reach")


def _sizes_compatible(other: str) -> Column:
    return (F.col(other)["size"] <= F.col("reach")) & (
        F.col("size") <= F.col(other)["reach"]
    )


def _is_compatible_smaller_set(cell: str) -> Column:
    return (F.col(cell)["size"] <= F.col("size")) & _sizes_compatible(cell)


def _filter_pairable_entries(entries_df: DataFrame) -> DataFrame:
    """Keep entries whose bucket has another set of compatible size. Joins against distinct sizes rather than every set."""
    smaller_df = entries_df.filter(_can_be_smaller())
    aggs = alias_columns(reach=F.max("reach"), low=F.min("node"), high=F.max("node"))
    cells_df = smaller_df.groupBy("signature", "size").agg(*aggs)
    cells_df = cells_df.select(
        "signature", F.struct("size", "reach", "low", "high").alias("cell")
    )
    has_other = (F.col("cell.low") != F.col("node")) | (
        F.col("cell.high") != F.col("node")
    )
    hits_df = staged(
        skew_join(entries_df, cells_df, ["signature"], "inner").filter(
            has_other & _is_compatible_smaller_set("cell")
        )
    )
    matched_df = skew_join(
        smaller_df,
        hits_df.select("signature", "cell.size").distinct(),
        ["signature", "size"],
        "inner",
    )
    return staged(matched_df.unionByName(hits_df.drop("cell")).distinct())


def _deduplicate_pairs(pairs: DataFrame, other: str) -> DataFrame:
    return pairs.select(
        alias_columns(node=F.least("node", other), other=F.greatest("node", other))
    ).distinct()


def _pairs_with_leaders(entries_df: DataFrame) -> DataFrame:
    """Pair each entry with its bucket's leader, the set whose `reach` exceeds its size by the most."""
    sort_key = record(
        slack=F.col("size") - F.col("reach"), node="node", size="size", reach="reach"
    )
    leaders_df = (
        entries_df.filter(_can_be_smaller())
        .groupBy("signature")
        .agg(F.min(sort_key).alias("leader"))
    )
    joined_df = skew_join(entries_df, leaders_df, ["signature"], "inner")
    return _deduplicate_pairs(
        joined_df.filter(
            (F.col("node") != F.col("leader.node")) & _sizes_compatible("leader")
        ),
        "leader.node",
    )


def _multi_component_buckets(entries_df: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple components, merging buckets with similar membership.

    Long texts just below the threshold share hundreds of signatures, so buckets with the same minimum node and a
    similar size are merged. If the result would be more than twice the largest of them, only identical buckets are
    merged. Each set keeps its maximum `reach`, so merging can add candidates but never drops any.
    """
    merge_key = F.xxhash64(F.min("node"), F.floor(F.log2(F.count("*"))))
    aggs = alias_columns(
        kin=merge_key, sets=F.count("*"), members=F.bit_xor(F.xxhash64("node"))
    )
    buckets_df = entries_df.groupBy("signature").agg(
        *aggs, (F.min("component") < F.max("component")).alias("is_mixed")
    )
    mixed_df = staged(
        skew_join(
            entries_df, buckets_df.filter("is_mixed"), ["signature"], "inner"
        ).drop("signature")
    )
    merge_flags_df = mixed_df.groupBy("kin").agg(
        (F.count_distinct("node") <= 2 * F.max("sets")).alias("is_close")
    )
    bucket_key = (
        F.when(F.col("is_close"), F.col("kin"))
        .otherwise(F.col("members"))
        .alias("signature")
    )
    grouped = skew_join(mixed_df, merge_flags_df, ["kin"], "inner").groupBy(
        bucket_key, "node", "size", "component"
    )
    return grouped.agg(F.max("reach").alias("reach"))


def _pairs_across_components(
    entries_df: DataFrame, bitmaps_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs from different components. Entries are joined only to sets of compatible size.

    The bitmap filter is part of both join conditions, so rejected pairs are never materialized. Sets with the same
    component and size are first pruned as a group, using the bits they have in common.
    """
    entries_df = staged(_multi_component_buckets(entries_df)).join(bitmaps_df, "node")
    cell_key = ["signature", "component", "size"]
    smaller_df = entries_df.filter(_can_be_smaller())
    words = [F.col("sketch.bits")[n] for n in range(_BITMAP_WORDS)]
    common_sketch = record(size="size", bits=F.array(*map(F.bit_and, words)))
    agreed_mask = F.array(
        *[F.bit_and(word).bitwiseOR(F.bitwise_not(F.bit_or(word))) for word in words]
    )
    cells_df = smaller_df.groupBy(*cell_key).agg(
        *alias_columns(reach=F.max("reach"), common=common_sketch, agreed=agreed_mask)
    )
    cells_df = cells_df.select(
        "signature",
        "common",
        "agreed",
        F.struct("component", "size", "reach").alias("cell"),
    )
    hits_df = (
        skew_join(entries_df, cells_df, ["signature"], "inner")
        .filter(
            (F.col("component") != F.col("cell.component"))
            & _is_compatible_smaller_set("cell")
        )
        .filter(_may_overlap("sketch", "common", threshold, "agreed"))
        .select(
            "signature",
            "cell.component",
            "cell.size",
            F.struct("node", "size", "reach", "sketch").alias("larger"),
        )
    )
    matched_df = skew_join(hits_df, smaller_df, cell_key, "inner").filter(
        _sizes_compatible("larger")
    )
    return _deduplicate_pairs(
        matched_df.filter(_may_overlap("sketch", "larger.sketch", threshold)),
        "larger.node",
    )


def _with_component(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    return skew_join(rows, components_df, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


@keeping_only_its_result
def _build_signature_index(
    docs: DataFrame, order: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return the union of all documents, distinct shingle sets and pairable entries, tagged by `kind`.

    The signature arrays take more space than the texts, so they are deleted before any text is joined back.
    """
    signatures_df = staged(_compute_signatures(docs, order, threshold))
    aggs = [F.first(name).alias(name) for name in ("size", "signatures", "lacking")]
    sets = (
        signatures_df.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(*alias_columns(doc=F.min("doc"), copies=F.count("*")), *aggs)
    )
    sets = staged(sets.withColumn("node", F.monotonically_increasing_id()))
    dfs_by_kind = {
        "doc": signatures_df,
        "set": sets,
        "entry": _filter_pairable_entries(_shared_signature_entries(sets, threshold)),
    }
    index_df = union_all(
        *[df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()]
    )
    return index_df.drop("signatures", "lacking")


@keeping_only_its_result
def _group_by_component(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Return each text version's `doc` and set `size`, with its component's `first` document and `members` count."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and similarity above 0 and at most 1"
        )
    order = docs.sparkSession.sparkContext.broadcast(RarityOrder.fit(docs, width))
    index_df = _build_signature_index(docs, order, threshold)
    digests_df = index_df.filter("kind = 'doc'").select("doc", "size", "digest")
    sets = index_df.filter("kind = 'set'").select("digest", "node", "doc", "copies")
    entries_df = index_df.filter("kind = 'entry'").select(
        "signature", "node", "size", "reach"
    )

    candidate_docs_df = staged(
        sets.select("node", "doc").join(entries_df.select("node").distinct(), "node")
    )
    texts = (
        _with_bloom_match(docs, candidate_docs_df)
        .filter("may_be_wanted")
        .join(candidate_docs_df.hint("shuffle_hash"), "doc")
    )
    texts = staged(texts.dropDuplicates(["doc"]).select("node", "text"))

    bitmaps_df = _build_bitmaps(texts, order)
    edges_df = staged(
        _verified(
            _filter_pairs_by_bitmap(
                _pairs_with_leaders(entries_df), bitmaps_df, threshold
            ),
            texts,
            order,
            threshold,
        )
    )
    components_df = staged(connected_components(edges_df, staged))
    cross_pairs_df = staged(
        _pairs_across_components(
            staged(_with_component(entries_df, components_df)), bitmaps_df, threshold
        )
    )
    cross_edges_df = staged(_verified(cross_pairs_df, texts, order, threshold))
    if not cross_edges_df.isEmpty():
        components_df = connected_components(
            cross_edges_df.union(components_df), staged
        )

    sets = staged(_with_component(sets, components_df))
    groups_df = sets.groupBy("component").agg(
        *alias_columns(first=F.min("doc"), members=F.sum("copies"))
    )
    assignments_df = skew_join(sets, groups_df, ["component"], "inner").select(
        "digest", "first", "members"
    )
    return skew_join(digests_df, assignments_df, ["digest"]).select(
        "doc",
        "size",
        *alias_columns(
            first=F.coalesce("first", "doc"), members=F.coalesce("members", F.lit(1))
        ),
    )


def jaccard_groups(
    docs: DataFrame, *, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Link rows of `doc_id` and `text` whose shingle sets have a Jaccard similarity of at least `similarity`.

    Text is split on ASCII whitespace, and A-Z is lowercased. The shingle set contains every distinct sequence of
    `width` words in the full text, compared by hash; a shorter text is a single shingle. Returns one row per input row
    with `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected component) and `component_size`.

    A text that is null or has no words has an empty set and is never linked. Duplicate rows are all returned.
    Rows with a null ID are linked as usual, and `component_id` is null only if no member has an ID. Other columns
    are ignored, and empty input produces empty output.
    """
    return _group_by_component(_text_versions(docs), width, similarity).select(
        "doc.doc_id",
        *alias_columns(
            n_shingles="size", component_id="first.doc_id", component_size="members"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest ID in each `jaccard_groups` component, preserving all columns.

    `earlier` optionally supplies one pre-cleaning `earlier_text` per row, keyed by `doc_id` and `text`. These versions
    are linked too, and a row is kept only if it ranks first in every component that contains one of its versions.
    A near-duplicate is therefore still dropped after cleaning has removed the content it shared with the original.

    Exact duplicate rows are reduced to one. Rows without words are otherwise kept. Empty input produces empty output.
    """
    versions_df = (
        _text_versions(docs)
        if earlier is None
        else _text_versions(docs).union(_text_versions(earlier, "earlier_text"))
    )
    doc_key, first_key = (
        F.col(name).dropFields("is_earlier") for name in ("doc", "first")
    )
    aggs = alias_columns(
        stays=F.bool_and(doc_key == first_key),
        rows=F.count_if(~F.col("doc.is_earlier")),
    )
    status_df = (
        _group_by_component(versions_df, width, similarity)
        .groupBy(doc_key.alias("own"))
        .agg(*aggs)
    )
    duplicates_df = staged(
        status_df.filter("NOT stays OR rows > 1").select(
            F.col("own").alias("doc"), "stays"
        )
    )
    flagged_df = _with_bloom_match(pack_row(docs, doc=_row_key()), duplicates_df)
    joined_df = (
        flagged_df.filter("may_be_wanted")
        .dropDuplicates(["doc"])
        .join(duplicates_df.hint("shuffle_hash"), "doc", "left")
    )
    return unpack_row(
        union_all(
            flagged_df.filter("NOT may_be_wanted"),
            joined_df.filter("stays IS NOT FALSE"),
        )
    )
