"""Parse tracking endpoint requests and classify them by action."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwarden.functions import first_match
from shopwarden.functions.dates import format_local_time
from shopwarden.functions.ids import normalize_text_id
from shopwarden.functions.text import concat_text, default_if_empty
from shopwarden.operators.joins import skew_join
from shopwarden.policy import RESOLVED, Desk
from shopwarden.sources.tables import union_all

# The endpoint's three actions, and the two kinds of request that it cannot serve.
OPEN = "open"
UPDATE = "updateResponse"
LOOKUP = "viewHistory"
INVALID = "invalid"
UNRECOGNISED = "unrecognised"
REQUIRED_PARAMETERS = {
    OPEN: ["id"],
    UPDATE: ["sellerId", "emailType"],
    LOOKUP: ["sellerId"],
}

# Outcomes shared by opens and status updates.
APPLIED = "applied"
TOO_EARLY = "too_early"

# Default note for updates that have none; the request time is appended.
DEFAULT_NOTE = "Updated via direct action on "


def get_parameter(name: str) -> Column:
    """Return the raw, untrimmed value of a request parameter."""
    return F.col("params")[name]


def is_valid_request_for(action: str) -> Column:
    """Check that a request is for `action` and has all required parameters. Empty values count as missing."""
    return reduce(
        and_,
        [get_parameter(name) != "" for name in REQUIRED_PARAMETERS[action]],
        get_parameter("action") == action,
    )


def request_kind() -> Column:
    cases = [(is_valid_request_for(action), action) for action in REQUIRED_PARAMETERS]
    return first_match(
        [*cases, (get_parameter("action") == UPDATE, INVALID)], UNRECOGNISED
    )


def update_values(desk: Desk) -> dict[str, Column]:
    """Return the values set by an update request, with defaults for a missing status or notes."""
    return {
        "email_type": get_parameter("emailType"),
        "status": default_if_empty(get_parameter("status"), RESOLVED),
        "notes": default_if_empty(
            get_parameter("notes"),
            concat_text(DEFAULT_NOTE, format_local_time("ts", desk.time_zone)),
        ),
    }


def classify_requests(requests: DataFrame, desk: Desk) -> DataFrame:
    """Return each request's `kind` and the parameters that apply to it. Also supports streaming DataFrames."""
    kind = F.col("kind")
    return requests.withColumn("kind", request_kind()).select(
        "request_id",
        "ts",
        "kind",
        F.when(kind == OPEN, get_parameter("id")).alias("tracking_id"),
        F.when(kind.isin(UPDATE, LOOKUP), get_parameter("sellerId")).alias("seller_id"),
        *[
            F.when(kind == UPDATE, value).alias(name)
            for name, value in update_values(desk).items()
        ],
    )


def extract_open_hits(requests: DataFrame) -> DataFrame:
    """Return one row per tracking pixel hit, whether or not its ID exists in a ledger."""
    return requests.filter(is_valid_request_for(OPEN)).select(
        "request_id", "ts", get_parameter("id").alias("tracking_id")
    )


def extract_history_lookups(requests: DataFrame) -> DataFrame:
    """Return one row per history request. A whitespace-only ID becomes null and matches no seller."""
    return requests.filter(is_valid_request_for(LOOKUP)).select(
        "request_id", normalize_text_id(get_parameter("sellerId")).alias("seller_id")
    )


def get_requested_seller_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct seller IDs whose history was requested."""
    return extract_history_lookups(requests).select("seller_id").dropna().distinct()


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("outcome") == APPLIED)


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("outcome") != APPLIED)


def compute_request_outcomes(
    requests: DataFrame, opens: DataFrame, updates: DataFrame, known_sellers: DataFrame
) -> DataFrame:
    """Return each request's `kind` and `outcome`, given the matched opens, matched updates and known seller IDs.

    Here a malformed update is an update with the outcome 'invalid', and unrecognised requests have the kind 'other'.
    """
    link_updates = updates.filter(~F.col("by_staff")).withColumnRenamed(
        "update_id", "request_id"
    )
    lookups = skew_join(
        extract_history_lookups(requests),
        known_sellers.withColumn("outcome", F.lit("found")),
        ["seller_id"],
    )
    results_by_kind = {
        OPEN: opens,
        UPDATE: link_updates,
        LOOKUP: lookups.fillna({"outcome": "not_found"}),
    }
    unrecognised = requests.filter(request_kind() == UNRECOGNISED).select(
        "request_id", F.lit("other").alias("kind"), F.lit("ignored").alias("outcome")
    )
    outcomes = [
        df.select("request_id", F.lit(kind).alias("kind"), "outcome")
        for kind, df in results_by_kind.items()
    ]
    return union_all(*outcomes, unrecognised)
