"""Seller ID normalization for snapshots, reports and ledgers, and deterministic ID generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwarden.functions import ColumnLike, column
from shopwarden.functions.text import null_if_empty, trim_whitespace

# Internal suffix on some account IDs; never displayed to sellers.
ACCOUNT_SUFFIX = "AP"


def shown_id(seller_id: ColumnLike) -> Column:
    """Return the display ID for reports and notices by removing one trailing account suffix from a trimmed ID."""
    seller_id = column(seller_id)
    without_suffix = F.left(seller_id, F.length(seller_id) - len(ACCOUNT_SUFFIX))
    return F.when(seller_id.endswith(ACCOUNT_SUFFIX), without_suffix).otherwise(
        seller_id
    )


def normalize_text_id(seller_id: ColumnLike) -> Column:
    """Return the exact-match lookup key: the trimmed ID, or null if it is blank."""
    return null_if_empty(trim_whitespace(seller_id))


def strip_redundant_zeros(text: ColumnLike) -> Column:
    """Strip redundant zeros from an unsigned plain decimal ('007.50' becomes '7.5'); other strings are unchanged.

    Operating on the string avoids collisions between IDs that are too long for any numeric type.
    """
    return F.regexp_replace(text, r"\A0*([0-9]+)(?:(\.[0-9]*[1-9])0*|\.0+)?\z", "$1$2")


def ledger_key(seller_id: ColumnLike) -> Column:
    """Return the join key for responses and notices. '007', '7.0' and ' 7' share a key; blank IDs become null."""
    return strip_redundant_zeros(normalize_text_id(seller_id))


def deterministic_id(*parts: Column) -> Column:
    """Hash the given string columns into a deterministic, UUID-formatted ID."""
    digest = F.sha2(F.to_json(F.array(*parts)), 256)
    return F.regexp_replace(
        digest, r"\A(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
