"""Deduplicate the seller dimension and join attributes and contacts to scored sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions.text import trim_whitespace
from shopwarden.operators.joins import skew_left_join
from shopwarden.operators.snapshots import filter_scored_markets
from shopwarden.policy import Policy
from shopwarden.sources.schemas import SELLER_ATTRIBUTES


def _min_attributes_struct() -> Column:
    """Build an aggregate that deterministically selects one source row: the minimum by attributes, nulls last."""
    sort_fields = [
        field
        for name in SELLER_ATTRIBUTES
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*sort_fields)).alias("least")


def _selected_attribute_columns() -> list[str]:
    return [f"least.{name}" for name in SELLER_ATTRIBUTES]


def deduplicate_sellers(sellers: DataFrame, policy: Policy) -> DataFrame:
    """Return one row of attributes per seller, so duplicate source rows cannot inflate counts after a join."""
    deduplicated = (
        filter_scored_markets(sellers, policy)
        .groupBy(*policy.seller_key)
        .agg(_min_attributes_struct())
    )
    return deduplicated.select(*policy.seller_key, *_selected_attribute_columns())


def deduplicate_sellers_with_conflict_counts(
    sellers: DataFrame, policy: Policy
) -> DataFrame:
    """Deduplicate like `deduplicate_sellers`, adding each seller's source row count and distinct version count."""
    versions = (
        filter_scored_markets(sellers, policy)
        .groupBy(*policy.seller_key, *SELLER_ATTRIBUTES)
        .count()
    )
    return (
        versions.groupBy(*policy.seller_key)
        .agg(
            _min_attributes_struct(),
            F.sum("count").alias("source_rows"),
            F.count("*").alias("versions"),
        )
        .select(
            *policy.seller_key,
            *_selected_attribute_columns(),
            "source_rows",
            "versions",
        )
    )


def enrich_sellers(scored: DataFrame, sellers: DataFrame, policy: Policy) -> DataFrame:
    """Left join the four seller attributes, which are null for sellers missing from the dimension."""
    return scored.join(deduplicate_sellers(sellers, policy), policy.seller_key, "left")


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Drop contacts with a null `seller_id` and trim the remaining IDs."""
    return contacts.filter(F.col("seller_id").isNotNull()).select(
        trim_whitespace("seller_id").alias("seller_id"), "email"
    )


def join_contacts(scored: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join contacts on the full seller ID, including the account suffix.

    Returns one row per seller and contact row, or a single row with a null `email` if the seller has none.
    """
    return skew_left_join(scored, clean_contacts(contacts), ["seller_id"])
