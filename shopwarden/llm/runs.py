"""Detection of consecutively repeated word sequences, as produced by looping generators and broken scrapers.

A run is a maximal periodic span of words. It ends in a branching square, which is rotated left for as long as
the period holds. Squares that extend to the same span are deduplicated into one run with the smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, record
from shopwarden.llm.batches import TokenizedTexts, map_chunks, lengths_to_offsets
from shopwarden.llm.suffixes import SuffixArray

# Small enough for a chunk's arrays to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10


def _compute_runs(
    words: TokenizedTexts, min_length: int, min_exponent: float
) -> np.ndarray:
    """Return runs as rows of (text index, start, length, period), sorted by text index, start and period.

    All texts share one suffix array. Each has its own symbol range and sentinel, so runs never cross text boundaries.
    """
    sentinel = len(words.vocabulary)
    text_idx = np.repeat(np.arange(len(words.lengths)), words.lengths + 1)
    suffix_array = SuffixArray.of(
        text_idx * (sentinel + 1) + np.insert(words.ids, words.offsets[1:], sentinel)
    )
    candidates = []
    for square_start, period in suffix_array.branching_squares():
        rotations = suffix_array.shared_before(square_start, square_start + period)
        length = 2 * period + rotations
        is_long_enough = length >= np.maximum(min_length, min_exponent * period)
        candidates.append(
            np.column_stack([square_start - rotations, length, period])[is_long_enough]
        )
    candidates = np.unique(np.concatenate(candidates), axis=0)
    start, length, period = candidates[
        np.diff(candidates[:, :2], axis=0, prepend=-1).any(axis=1)
    ].T
    relative_start = start - lengths_to_offsets(words.lengths + 1)[text_idx[start]]
    return np.column_stack([text_idx[start], relative_start, length, period])[
        np.lexsort([period, start])
    ]


def _collapse_runs(words: TokenizedTexts, runs: np.ndarray) -> pa.Array:
    """Rebuild each text, dropping the words after the first period of every run."""
    text_idx, start, length, period = runs.T
    start = start + words.offsets[text_idx]
    repeat_starts, repeat_ends = (
        np.bincount(start + offset, minlength=len(words.ids) + 1)
        for offset in (period, length)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    remaining = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.offsets],
        words.vocabulary.take(words.ids[keep_mask]),
    )
    return pc.binary_join(remaining, " ")


def find_runs(
    docs: DataFrame, *, min_length: int = 6, min_exponent: float = 4
) -> DataFrame:
    """Find all runs in each `text` that are at least `min_length` words and `min_exponent` periods long.

    Words are split on ASCII whitespace and compared exactly. There is no limit on text or period length.
    Returns, per row, `doc_id`, `n_words`, `runs` (0-based `start`, `length` and smallest `period`, in words, sorted
    by start and period) and `collapsed`: the words joined by single spaces, minus those after any run's first period.

    Requires no shuffle. A null or empty text has no words or runs and collapses to an empty string. Time and memory
    are O(n log n) in the text length. Overlapping runs are all returned. Every input row produces one output row,
    even if its ID is null or duplicated. Extra columns are ignored, and empty input returns no rows.
    """
    if min_exponent < 2:
        raise ValueError("min_exponent must be at least 2")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"])
            runs = _compute_runs(words, min_length, min_exponent)
            spans = pa.StructArray.from_arrays(
                list(runs.T[1:]), ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.lengths,
                    "runs": pa.ListArray.from_arrays(
                        np.searchsorted(runs[:, 0], np.arange(len(batch) + 1)), spans
                    ),
                    "collapsed": _collapse_runs(words, runs),
                }
            )

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_chunks(
        docs.select(F.col("doc_id").cast("long"), "text"),
        process_batches,
        schema,
        size=_CHUNK_BYTES,
    )


def longest_run(runs: ColumnLike) -> Column:
    """Return the longest run, breaking ties by smallest start, then smallest period. Null if there are no runs."""
    return F.array_min(
        F.transform(runs, lambda run: record(shortness=-run["length"], run=run))
    )["run"]
