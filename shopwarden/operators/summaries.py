"""Human-readable summaries of job counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwarden.sources.tables import union_all

DISPATCH_SUMMARY_TEMPLATE = """\
Dispatch of {processed} sheet rows
  sent: {emails_sent} ({first_warnings} first warnings, {last_warnings} last warnings, {suspensions} suspensions)
  set aside: {errors} with errors, {skipped_no_email} without an address
  stored: {tracking_rows} messages in the tracking ledger, {outbox_rows} mails in the outbox"""

READINESS_SUMMARY_TEMPLATE = """\
{need_action} sheet rows ask for action
  notices: {first_warnings} first warnings, {last_warnings} last warnings, {suspensions} suspensions
  addresses: {with_email} given, {missing_email} missing
  HTML templates missing: {missing_templates}"""

ENGAGEMENT_SUMMARY_TEMPLATE = """\
{opened_emails} of {total_emails} messages were opened ({open_rate})
  views: {total_views}, or {average_views} per opened message
  first warnings: {first_warnings_opened} of {first_warnings} ({first_warning_open_rate})
  last warnings: {last_warnings_opened} of {last_warnings} ({last_warning_open_rate})
  suspensions: {suspensions_opened} of {suspensions} ({suspension_open_rate})
  sent in the past week: {last_week_opened} of {last_week_emails} ({last_week_open_rate})"""


def combine_counters(*counters: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row with all of their columns."""
    union_df = union_all(*counters)
    return union_df.agg(*[F.max(name).alias(name) for name in union_df.columns])
