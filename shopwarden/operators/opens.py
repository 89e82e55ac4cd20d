"""Aggregate tracking pixel hits and merge them into the tracking ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match, alias_columns
from shopwarden.operators.joins import skew_join
from shopwarden.operators.requests import APPLIED, TOO_EARLY, filter_accepted
from shopwarden.policy import NO, YES
from shopwarden.sources.tables import union_all

UNKNOWN_ID = "unknown_id"


def match_opens(
    hits: DataFrame, tracking: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add the ledger columns in `keep` and an `outcome` that rejects unknown IDs and hits before the send time."""
    messages = tracking.select(
        "tracking_id", "sent_at", *keep, F.lit(True).alias("known")
    )
    outcome = first_match(
        [
            (F.col("known").isNull(), UNKNOWN_ID),
            (F.col("ts") < F.col("sent_at"), TOO_EARLY),
        ],
        APPLIED,
    )
    return skew_join(hits, messages, ["tracking_id"]).select(
        *hits.columns, *keep, outcome.alias("outcome")
    )


def aggregate_opens(matched_hits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the number of accepted `hits`, the `first_hit` time and any extra aggregates for each message."""
    return (
        filter_accepted(matched_hits)
        .groupBy("tracking_id")
        .agg(*alias_columns(first_hit=F.min("ts"), hits=F.count("*")), *extra_aggs)
    )


def merge_open_counts(*open_counts: DataFrame) -> DataFrame:
    """Merge the open counts of several batches into one row per message."""
    return (
        union_all(*open_counts)
        .groupBy("tracking_id")
        .agg(*alias_columns(first_hit=F.min("first_hit"), hits=F.sum("hits")))
    )


def with_open_state(df: DataFrame) -> DataFrame:
    """Update the open-tracking columns of ledger rows that have been joined with open counts.

    Only messages stored as unopened get an open time and a reset view count; others just increment the count.
    """
    has_hits = F.col("hits").isNotNull()
    is_first_open = has_hits & (F.col("opened") == NO)
    view_count_cases = [
        (is_first_open, F.col("hits")),
        (has_hits, F.coalesce("view_count", F.lit(0)) + F.col("hits")),
    ]
    return df.withColumns(
        {
            "opened": F.when(is_first_open, YES).otherwise(F.col("opened")),
            "opened_at": F.when(is_first_open, F.col("first_hit")).otherwise(
                F.col("opened_at")
            ),
            "view_count": first_match(view_count_cases, F.col("view_count")),
        }
    )


def apply_opens(tracking: DataFrame, open_counts: DataFrame) -> DataFrame:
    """Apply open counts to the tracking ledger. The result does not depend on the order of the hits."""
    return with_open_state(tracking.join(open_counts, "tracking_id", "left")).select(
        tracking.columns
    )


def join_messages_with_open_counts(hits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages with accepted hits and their open counts. Grouping by all message columns avoids a second join."""
    matched_hits = skew_join(
        hits.select("tracking_id", "ts"), messages, ["tracking_id"], "inner"
    )
    accepted_hits = matched_hits.filter(
        F.col("sent_at").isNull() | (F.col("ts") >= F.col("sent_at"))
    )
    return accepted_hits.groupBy(messages.columns).agg(
        *alias_columns(first_hit=F.min("ts"), hits=F.count("*"))
    )


def find_frequent_tracking_ids(hits: DataFrame, inverse_support: int) -> DataFrame:
    """Return each `tracking_id` with at least 1 / `inverse_support` of all hits, and its number of `hits`.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates with no false negatives, and a second
    pass counts them exactly. The long tail of IDs is aggregated under a single null key and never shuffled.
    """
    sketch = hits.freqItems(["tracking_id"], support=0.5 / inverse_support)
    candidates = sketch.select(F.explode("tracking_id_freqItems").alias("candidate"))
    return (
        hits.join(
            F.broadcast(candidates), F.col("tracking_id") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("tracking_id"))
        .agg(F.count("*").alias("hits"))
        .agg(
            F.sum("hits").alias("all_hits"),
            F.collect_list(F.struct("tracking_id", "hits")).alias("counts"),
        )
        .select("all_hits", F.inline("counts"))
        .filter(
            F.isnotnull("tracking_id")
            & (F.col("hits") * inverse_support >= F.col("all_hits"))
        )
        .drop("all_hits")
    )
