"""Data quality checks for input defects that would silently drop, duplicate or misroute a seller."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwarden.functions import record, total
from shopwarden.functions.addresses import count_valid_addresses
from shopwarden.functions.dates import report_monday_column
from shopwarden.functions.ids import strip_redundant_zeros, shown_id
from shopwarden.functions.text import trim_whitespace
from shopwarden.operators.joins import skew_join
from shopwarden.operators.report import with_period_labels
from shopwarden.operators.routing import explode_recipients
from shopwarden.operators.snapshots import filter_scored_markets, is_scored_market
from shopwarden.policy import DEFAULT_POLICY, Policy
from shopwarden.session import resolve_output_folder, small_tasks
from shopwarden.sources.schemas import CONTACTS, HISTORY, LOADED_HISTORY, SELLERS, Table
from shopwarden.sources.sinks import publish
from shopwarden.sources.tables import (
    read_table,
    read_tables,
    estimate_num_partitions,
    union_all,
)

VALIDATION_RULES = {
    HISTORY.name: [
        "null_key",
        "null_count",
        "negative_count",
        "issues_exceed_delivered",
        "repeated_row",
        "unknown_seller",
    ],
    SELLERS.name: ["null_key", "repeated_key"],
    CONTACTS.name: ["repeated_key", "no_valid_address"],
}


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _build_rule_failures(
    df: DataFrame, table: Table, failure_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per source row and violated rule. `failure_counts` maps each rule to its per-row count."""
    rule_structs = [
        record(rule_name=F.lit(rule), failing_rows=count.cast("bigint"))
        for rule, count in failure_counts.items()
    ]
    source_row = F.to_json(
        F.struct(*table.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return (
        df.select(*table.columns, F.inline(F.array(*rule_structs)))
        .filter(F.col("failing_rows") > 0)
        .select(
            F.lit(table.name).alias("table_name"),
            "rule_name",
            "failing_rows",
            source_row.alias("source_row"),
        )
    )


def _validate_history(
    history: DataFrame, sellers: DataFrame, policy: Policy
) -> DataFrame:
    issue_counts = [F.col(metric.source) for metric in policy.metrics]
    delivered = F.col("nb_orderline_delivered_30d")
    known_sellers = sellers.select(
        trim_whitespace("seller_id").alias("seller"),
        "market",
        F.lit(True).alias("known"),
    ).distinct()
    distinct_rows = history.groupBy(history.columns).agg(F.count("*").alias("copies"))
    failure_conditions = {
        "null_key": _any_of(map(F.isnull, ["date_kpi", "market", "seller_id"])),
        "null_count": _any_of(count.isNull() for count in [*issue_counts, delivered]),
        "negative_count": _any_of(count < 0 for count in [*issue_counts, delivered]),
        "issues_exceed_delivered": _any_of(count > delivered for count in issue_counts),
        "unknown_seller": F.isnotnull("seller")
        & F.isnotnull("market")
        & F.isnull("known"),
    }
    failure_counts = {
        rule: F.when(condition, F.col("copies"))
        for rule, condition in failure_conditions.items()
    }
    joined = skew_join(
        distinct_rows.withColumn("seller", trim_whitespace("seller_id")),
        known_sellers,
        ["seller", "market"],
    )
    return _build_rule_failures(
        joined, LOADED_HISTORY, failure_counts | {"repeated_row": F.col("copies") - 1}
    )


def _validate_dimension(
    df: DataFrame,
    table: Table,
    extra_key_columns: list[str],
    failure_conditions: Mapping[str, Column],
) -> DataFrame:
    """Check the given rules, plus `repeated_key`, which flags all but one copy of each key's first-sorting row."""
    key = ["seller", *extra_key_columns]
    row_struct = F.struct(*table.columns)
    distinct_rows = (
        df.groupBy(table.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("seller", trim_whitespace("seller_id"))
    )
    canonical_rows = (
        distinct_rows.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(row_struct).alias("original"))
    )
    failure_counts = {
        rule: F.when(condition, F.col("copies"))
        for rule, condition in failure_conditions.items()
    }
    duplicate_count = F.col("copies") - (row_struct == F.col("original")).cast("int")
    return _build_rule_failures(
        skew_join(distinct_rows, canonical_rows, key),
        table,
        failure_counts | {"repeated_key": duplicate_count},
    )


def input_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count failing rows per rule in the report's three input tables, and publish each with the rule it violates.

    Duplicate source rows are written once, with their failure count. Deduplication holds all of a task's distinct
    rows in memory, so the partition count scales with table size to keep tasks small.
    """
    inputs = history, sellers, contacts = read_tables(
        spark, data_dir, LOADED_HISTORY, SELLERS, CONTACTS
    )
    failures = union_all(
        _validate_history(history, sellers, policy),
        _validate_dimension(
            sellers,
            SELLERS,
            ["market"],
            {"null_key": F.isnull("seller_id") | F.isnull("market")},
        ),
        _validate_dimension(
            contacts,
            CONTACTS,
            [],
            {"no_valid_address": count_valid_addresses("email") == 0},
        ),
    )
    with small_tasks(
        spark,
        max(
            estimate_num_partitions(spark, data_dir, table)
            for table in (LOADED_HISTORY, SELLERS, CONTACTS)
        ),
    ):
        published = publish(
            failures, resolve_output_folder(spark, output_dir), "input_failures"
        )
    row_counts = [
        df.agg(F.count("*").alias("total_rows")).select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(rules)).alias("rule_name"),
            "total_rows",
        )
        for df, (name, rules) in zip(inputs, VALIDATION_RULES.items(), strict=True)
    ]
    return (
        union_all(published, *row_counts)
        .groupBy("table_name", "rule_name")
        .agg(
            total("failing_rows").alias("failing_rows"),
            total("total_rows").alias("total_rows"),
        )
    )


def recipient_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each contact's address list into recipients and flag whether each is valid for dispatch."""
    recipients = explode_recipients(
        read_table(spark, data_dir, CONTACTS).filter(F.col("email") != "")
    )
    return recipients.select(
        trim_whitespace("seller_id").alias("seller_id"),
        "recipient_pos",
        "recipient",
        "is_valid",
    )


def snapshot_calendar(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Map each snapshot date to its report week, with seller counts showing whether that Monday has data."""
    monday_seller_count = F.when(
        F.col("run_date") == F.col("report_monday"), F.col("sellers_on_date")
    ).otherwise(0)
    dates = (
        read_table(spark, data_dir, HISTORY)
        .filter(is_scored_market(policy) & F.col("date_kpi").isNotNull())
        .withColumn("seller_id", trim_whitespace("seller_id"))
        .groupBy(F.col("date_kpi").alias("run_date"))
        .agg(F.count_distinct(*policy.seller_key).alias("sellers_on_date"))
        .withColumn("report_monday", report_monday_column("run_date"))
        .withColumn(
            "sellers_on_monday",
            F.max(monday_seller_count).over(Window.partitionBy("report_monday")),
        )
    )
    return with_period_labels(dates, "report_monday", policy).select(
        "run_date",
        "report_monday",
        "time_period",
        "week_number",
        "sellers_on_date",
        "sellers_on_monday",
    )


def seller_id_collisions(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find sellers whose IDs normalize to the same ledger key, so one's response could close another's notice."""
    sellers = (
        filter_scored_markets(read_table(spark, data_dir, HISTORY), policy)
        .select("seller_id")
        .distinct()
        .withColumn("shown_id", shown_id("seller_id"))
        .withColumn("ledger_key", strip_redundant_zeros("shown_id"))
    )
    # Check for empty keys in the aggregate: a filter would be pushed down and compute the key for every raw row.
    seller_count = F.when(F.col("ledger_key") != "", F.count("*")).alias(
        "sellers_sharing"
    )
    colliding_keys = (
        sellers.groupBy("ledger_key")
        .agg(seller_count)
        .filter(F.col("sellers_sharing") > 1)
    )
    return skew_join(sellers, colliding_keys, ["ledger_key"], "inner").select(
        *sellers.columns, "sellers_sharing"
    )
