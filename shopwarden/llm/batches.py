"""Helpers for processing Arrow batches of text in chunks, to keep worker memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike
from shopwarden.llm.frames import string_or_empty
from shopwarden.session import add_package_to_worker_path

CHUNK_BYTES = 2 << 20


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice `texts` into consecutive chunks of about `size` bytes.

    Texts are never split, so a chunk can exceed `size`, but by less than the length of its last text.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_chunks(
    docs_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    **options: int,
) -> DataFrame:
    """Apply `func` to chunks of rows with `mapInArrow`, replacing null `text` with an empty string."""
    add_package_to_worker_path(docs_df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"], **options)
        )

    return docs_df.withColumn("text", string_or_empty("text")).mapInArrow(
        process_partition, schema
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnLike,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one chunk at a time. Nulls are passed as empty strings."""
    add_package_to_worker_path(spark)

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
        )

    return apply_in_chunks(string_or_empty(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the code point count of each text."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), pc.utf8_length(
        texts
    ).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Text i consists of `vocabulary[ids[offsets[i]:offsets[i + 1]]]`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        # Leading or trailing whitespace produces empty tokens, which must be dropped.
        empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """Index of the source text for each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def counts(self) -> np.ndarray:
        """Occurrence count of each vocabulary word."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))
