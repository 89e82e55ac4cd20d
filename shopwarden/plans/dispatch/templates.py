"""Pre-dispatch template validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwarden.functions import alias_columns
from shopwarden.operators.rendering import (
    PLACEHOLDER_PATTERN,
    TEMPLATE_PARTS,
    issue_variant,
    build_notice_context,
)
from shopwarden.operators.routing import build_messages
from shopwarden.operators.sheet import cell
from shopwarden.plans.dispatch.sheets import read_sheet
from shopwarden.policy import DEFAULT_DESK, DEFAULT_POLICY, DEFAULT_RUN_AT
from shopwarden.sources.schemas import REPORT, TEMPLATES
from shopwarden.sources.tables import create_literal_df, read_table, union_all


def audit_placeholders(
    templates_df: DataFrame, sheet_df: DataFrame, draft: str | None = None
) -> DataFrame:
    """Return one row per template, part and placeholder. `draft` is an HTML body to check against all messages.

    The sheet is aggregated to counts per notice type and variant (at most 13 rows) before joining to the templates.
    """
    audience_key = F.struct("email_type", "issue_variant")
    templates_df = templates_df.withColumns(
        {"is_draft": F.lit(False), "audience": audience_key}
    )
    if draft is not None:
        draft_row = {"template_name": "draft", "is_draft": True, "html_body": draft}
        templates_df = union_all(
            templates_df, create_literal_df(templates_df.sparkSession, [draft_row])
        )
    id_cols = ["template_name", "is_draft", "audience"]
    placeholders_df = (
        templates_df.unpivot(id_cols, TEMPLATE_PARTS, "part", "text")
        .withColumn(
            "placeholder",
            F.explode(F.regexp_extract_all("text", F.lit(PLACEHOLDER_PATTERN))),
        )
        .groupBy(*id_cols, "part", "placeholder")
        .agg(F.count("*").alias("occurrences"))
    )
    blank_counts = F.map_from_arrays(
        F.lit(REPORT.columns),
        F.array([F.count_if(cell(name) == "") for name in REPORT.columns]),
    )
    audience_counts_df = (
        build_messages(sheet_df, DEFAULT_RUN_AT, DEFAULT_DESK)
        .withColumn("issue_variant", issue_variant())
        .withColumn("readers", audience_key)
        .rollup("readers")
        .agg(*alias_columns(messages=F.count("*"), blanks=blank_counts))
    )
    return placeholders_df.join(
        F.broadcast(audience_counts_df),
        F.col("audience").eqNullSafe(F.col("readers")),
        "left",
    ).select(
        *("template_name", "is_draft", "part", "placeholder", "occurrences"),
        F.col("placeholder")
        .isin(*build_notice_context(DEFAULT_DESK, DEFAULT_POLICY))
        .alias("known"),
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce(F.try_element_at("blanks", F.col("placeholder")), F.lit(0)).alias(
            "blank_messages"
        ),
    )


def template_placeholder_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_csv: str | None = None,
    draft: str | None = None,
) -> DataFrame:
    """Flag template placeholders with no matching report field, and count messages that would render a blank."""
    return audit_placeholders(
        read_table(spark, data_dir, TEMPLATES),
        read_sheet(spark, data_dir, sheet_csv),
        draft,
    )
