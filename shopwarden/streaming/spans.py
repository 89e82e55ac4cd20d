"""Represent a message's hits as spans: `first` and `last` timestamps in microseconds, and a `hits` count."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.streaming.state import StateRows, preaggregate_within_partitions


def aggregate_hit_spans(hits_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each partition's hits by message and `gap`-sized tumbling window, so no span has a longer gap."""
    ts_micros = F.unix_micros("ts")
    span_cols = alias_columns(
        interval=F.floor(ts_micros / (gap // timedelta.resolution)),
        first=ts_micros,
        last=ts_micros,
        hits=F.lit(1).cast("long"),
    )
    group_cols = ["tracking_id", "interval"]
    spans_df = preaggregate_within_partitions(
        hits_df.select("tracking_id", *span_cols),
        group_cols,
        first="min",
        last="max",
        hits="sum",
    )
    return spans_df.drop("interval")


def merge_spans(spans: StateRows, gap: timedelta) -> StateRows:
    """Merge spans that are at most `gap` apart. The result size is bounded by the time range, regardless of hit count."""
    merged = []
    gap_micros = gap // timedelta.resolution
    for first, last, hits in sorted(spans):
        if merged and first - merged[-1][1] <= gap_micros:
            first, prev_last, prev_hits = merged.pop()
            last = max(last, prev_last)
            hits = hits + prev_hits
        merged.append([first, last, hits])
    return merged
