"""Aggregate corpus-wide counts into an array whose size is independent of the corpus size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopwarden.llm.batches import map_chunks

_STRIPE_SIZE = 1 << 14


def aggregate_text_counts(
    docs_df: DataFrame, size: int, update_fn: Callable[[np.ndarray, pa.Array], None]
) -> np.ndarray:
    """Return `size` counters accumulated by calling `update_fn(counters, texts)` on every batch of `text` values.

    Each task fills its own array. The arrays are split into stripes that are summed in parallel,
    so only the final totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            update_fn(counters, batch["text"])
        yield from _serialize_stripes(
            {
                start: counters[start : start + _STRIPE_SIZE]
                for start in range(0, size, _STRIPE_SIZE)
            }
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, stripe in _deserialize_stripes(batch):
                sums[start] = stripe + sums.get(start, 0)
        yield from _serialize_stripes(sums)

    schema = "start long, kind string, stripe binary"
    stripes_df = (
        map_chunks(docs_df.select("text"), count_partition, schema)
        .repartition("start")
        .mapInArrow(merge_stripes, schema)
    )
    totals = np.zeros(size, np.int64)
    for row in stripes_df.collect():
        totals[row.start : row.start + _STRIPE_SIZE] = np.frombuffer(
            row.stripe, row.kind
        )
    return totals


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize the nonzero stripes, downcasting each to the smallest integer type that fits."""
    downcast = {
        start: stripe.astype(np.min_scalar_type(stripe.max()))
        for start, stripe in stripes.items()
    }
    rows = [
        {"start": start, "kind": s.dtype.str, "stripe": s.tobytes()}
        for start, s in downcast.items()
        if s.any()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _deserialize_stripes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for start, dtype, stripe in zip(*batch.columns, strict=True):
        yield start.as_py(), np.frombuffer(stripe.as_buffer(), dtype.as_py()).astype(
            np.int64
        )
