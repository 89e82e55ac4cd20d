"""Schema definitions for the tables that the library reads and stores."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopwarden.policy import NOTICE_TYPES

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Input and output folders share a layout, so one job's output can be another's input."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def path(self, folder: str) -> str:
        return table_path(folder, self.name)

    def extended(self, **types: DataType) -> Table:
        return Table(self.name, StructType([*self.schema, *build_schema(**types)]))


HISTORY = Table(
    "quality_history",
    build_schema(
        date_kpi=DATE,
        market=STRING,
        seller_id=STRING,
        nb_defective_issue=LONG,
        nb_appearance_issue=LONG,
        nb_orderline_delivered_30d=LONG,
    ),
)

# Adds the load timestamp for jobs that depend on ingestion time. Scoring does not need it.
LOADED_HISTORY = HISTORY.extended(loaded_at=TIMESTAMP)

SELLER_ATTRIBUTES = (
    "seller_name",
    "seller_owner_name",
    "seller_tiering",
    "type_of_activity",
)
SELLERS = Table(
    "sellers",
    build_schema(
        seller_id=STRING, market=STRING, **dict.fromkeys(SELLER_ATTRIBUTES, STRING)
    ),
)

CONTACTS = Table("contacts", build_schema(seller_id=STRING, email=STRING))

# The export schema. Column order matters: sheets and CSV files map to these columns by position.
REPORT = Table(
    "quality_report",
    build_schema(
        date_kpi=DATE,
        time_period=STRING,
        seller_id=STRING,
        seller_name=STRING,
        seller_owner_name=STRING,
        seller_tiering=STRING,
        type_of_activity=STRING,
        defective_rate_30d=DOUBLE,
        nb_defective_30d=LONG,
        consecutive_defective_weeks=LONG,
        defective_30d_label=STRING,
        defective_email_action=STRING,
        appearance_issue_rate_30d=DOUBLE,
        nb_appearance_issue_30d=LONG,
        consecutive_appearance_weeks=LONG,
        appearance_issue_label=STRING,
        appearance_email_action=STRING,
        week_number=STRING,
        final_email_action=STRING,
        email=STRING,
    ),
)


class MetricColumns(NamedTuple):
    rate: str
    issues: str
    weeks: str
    label: str
    action: str


# The five consecutive report columns for each metric.
REPORT_METRICS = {
    "defective": MetricColumns(*REPORT.columns[7:12]),
    "appearance": MetricColumns(*REPORT.columns[12:17]),
}

SHEET = Table("report_sheet", build_schema(row_no=LONG, cells=ArrayType(STRING)))

CSV_FILES = Table("report_csv_files", build_schema(file_id=LONG, content=STRING))

TEMPLATES = Table(
    "notice_templates",
    build_schema(
        template_name=STRING,
        email_type=STRING,
        issue_variant=STRING,
        subject=STRING,
        text_body=STRING,
        html_body=STRING,
    ),
)

TRACKING = Table(
    "email_tracking",
    build_schema(
        tracking_id=STRING,
        email=STRING,
        seller_id=STRING,
        email_type=STRING,
        sent_at=TIMESTAMP,
        opened_at=TIMESTAMP,
        opened=STRING,
        view_count=LONG,
    ),
)

_SENT_METRIC_FIELDS = {
    "defective_rate": DOUBLE,
    "defective_label": STRING,
    "appearance_rate": DOUBLE,
    "appearance_label": STRING,
    "consecutive_defective_weeks": LONG,
    "consecutive_appearance_weeks": LONG,
}

LOG_SCHEMA = build_schema(
    log_row=LONG,
    seller_id=STRING,
    seller_name=STRING,
    email=STRING,
    **_SENT_METRIC_FIELDS,
    sent_at=TIMESTAMP,
    responded_at=TIMESTAMP,
    response_received=STRING,
    resolution_status=STRING,
    notes=STRING,
)
LOGS = {notice: Table(f"{notice.stem}_log", LOG_SCHEMA) for notice in NOTICE_TYPES}

# Log rows written by a dispatch also identify their message and recipient, which prevents duplicate writes.
DISPATCH_LOGS = {
    notice: log.extended(tracking_id=STRING, recipient_pos=INT)
    for notice, log in LOGS.items()
}

# Everything needed to register, log and render a notice without its source sheet.
MESSAGES = Table(
    "messages",
    build_schema(
        tracking_id=STRING,
        row_no=LONG,
        date_text=STRING,
        seller_id=STRING,
        seller_name=STRING,
        email_type=STRING,
        email=STRING,
        **_SENT_METRIC_FIELDS,
        sent_at=TIMESTAMP,
        cells=ArrayType(STRING),
        sheet_week=DATE,
    ),
)

OUTBOX = Table(
    "outbox",
    build_schema(
        tracking_id=STRING,
        recipient_pos=INT,
        recipient=STRING,
        subject=STRING,
        text_body=STRING,
        html_body=STRING,
        sender_name=STRING,
        reply_to=STRING,
        row_no=LONG,
        date_text=STRING,
        seller_id=STRING,
        email_type=STRING,
        email=STRING,
        sent_at=TIMESTAMP,
    ),
)

REJECTED_ROWS = Table(
    "rejected_rows",
    build_schema(row_no=LONG, cells=ArrayType(STRING), reason=STRING, sheet_week=DATE),
)
REJECTED_ADDRESSES = Table(
    "rejected_addresses",
    build_schema(
        tracking_id=STRING,
        recipient_pos=INT,
        row_no=LONG,
        seller_id=STRING,
        recipient=STRING,
    ),
)

REQUESTS = Table(
    "web_requests",
    build_schema(request_id=LONG, ts=TIMESTAMP, params=MapType(STRING, STRING)),
)

MANUAL_UPDATES = Table(
    "manual_updates",
    build_schema(
        update_id=LONG,
        ts=TIMESTAMP,
        seller_id=STRING,
        email_type=STRING,
        status=STRING,
        notes=STRING,
    ),
)

ORDER_LINES = Table(
    "order_lines",
    build_schema(
        market=STRING,
        seller_id=STRING,
        delivered_on=DATE,
        units=LONG,
        defective_issues=LONG,
        appearance_issues=LONG,
    ),
)
