"""The rules of the quality programme: metrics, thresholds, the escalation ladder and its notices."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

# Jobs never read the wall clock, so runs are reproducible. These defaults apply when no run time is given.
DEFAULT_RUN_DATE = date(2025, 9, 1)
DEFAULT_RUN_AT = datetime(2025, 9, 15, tzinfo=timezone.utc)

# Values persisted in the report and the ledgers.
NO_ACTION = "No Action"
YES = "Yes"
NO = "No"
PENDING = "Pending"
IN_PROGRESS = "In Progress"
RESOLVED = "Resolved"
CRITICAL = "Critical"
ALERTING = "Alerting"
HISTORICAL = "Historical"


@dataclass(frozen=True)
class NoticeType:
    """A notice type: its persisted value, its display title and the base name for its columns and tables."""

    email_type: str
    title: str
    stem: str

    @property
    def counter(self) -> str:
        return f"{self.stem}s"


FIRST_WARNING = NoticeType("Send First Warning", "First Warning", "first_warning")
LAST_WARNING = NoticeType("Send Last Warning", "Last Warning", "last_warning")
SUSPENSION = NoticeType("Send Suspension Notice", "Suspension", "suspension")

# Ordered by increasing severity.
NOTICE_TYPES = (FIRST_WARNING, LAST_WARNING, SUSPENSION)
EMAIL_TYPES = tuple(notice.email_type for notice in NOTICE_TYPES)


@dataclass(frozen=True)
class Metric:
    """An issue metric. A rate above `limit` is a breach, and a rate above `critical` is a critical breach.

    The properties return the metric's column names in the weekly series.
    """

    name: str
    limit: float
    critical: float

    @property
    def source(self) -> str:
        return f"nb_{self.name}_issue"

    @property
    def rate(self) -> str:
        return f"{self.name}_rate"

    @property
    def breach(self) -> str:
        return f"{self.name}_breach"

    @property
    def streak(self) -> str:
        return f"{self.name}_streak"

    @property
    def ever(self) -> str:
        return f"ever_{self.name}"


@dataclass(frozen=True)
class Policy:
    """Scoring configuration: market, start date, thresholds and the streak length that triggers each notice.

    If `market` is None, every market is scored independently.
    """

    market: str | None = "JP"
    start_date: date = date(2025, 3, 10)
    min_issues: int = 2
    defective: Metric = Metric("defective", limit=0.03, critical=0.04)
    appearance: Metric = Metric("appearance", limit=0.0075, critical=0.01)
    first_warning_week: int = 1
    last_warning_week: int = 4
    suspension_week: int = 5

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.first_warning_week
            < self.last_warning_week
            < self.suspension_week
        ):
            raise ValueError(
                "the ladder must rise from first warning to last warning to suspension"
            )

    @property
    def metrics(self) -> tuple[Metric, Metric]:
        return (self.defective, self.appearance)

    @property
    def rates(self) -> list[str]:
        return [metric.rate for metric in self.metrics]

    @property
    def breaches(self) -> list[str]:
        return [metric.breach for metric in self.metrics]

    @property
    def streaks(self) -> list[str]:
        return [metric.streak for metric in self.metrics]

    @property
    def ladder(self) -> dict[int, NoticeType]:
        """Mapping from streak length to the notice it triggers, most severe first."""
        return {
            self.suspension_week: SUSPENSION,
            self.last_warning_week: LAST_WARNING,
            self.first_warning_week: FIRST_WARNING,
        }

    @property
    def seller_key(self) -> list[str]:
        """The key columns that identify a seller's weekly series."""
        return ["market", "seller_id"] if self.market is None else ["seller_id"]

    def scoped(
        self, market: str | None = None, start_date: date | None = None
    ) -> Policy:
        """Return a copy with the given market or start date. Omitted values are unchanged."""
        return replace(
            self, market=market or self.market, start_date=start_date or self.start_date
        )

    def with_thresholds(
        self, min_issues: int, defective_limit: float, appearance_limit: float
    ) -> Policy:
        return replace(
            self,
            min_issues=min_issues,
            defective=replace(self.defective, limit=defective_limit),
            appearance=replace(self.appearance, limit=appearance_limit),
        )

    def require_one_market(self) -> None:
        """Raise if no market is set. Required by jobs that use the report or ledgers, which have no market column."""
        if self.market is None:
            raise ValueError("this job needs a policy that names one market")

    def for_all_markets(self) -> Policy:
        return replace(self, market=None)


@dataclass(frozen=True)
class Desk:
    """Settings for the team that sends notices: sender details, tracking endpoint, time zone and deadlines.

    Set `id_salt` to a secret, otherwise tracking IDs can be derived from a seller's ID and address.
    """

    sender_name: str = "Quality Desk"
    reply_to: str = "desk@market.example"
    base_url: str = "https://hooks.example/exec"
    id_salt: str = ""
    time_zone: str = "Asia/Tokyo"
    first_warning_reply_days: int = 5
    last_warning_reply_days: int = 2
    suspension_reply_hours: int = 24
    suspension_starts_hours: int = 48
    appeal_hours: int = 120
    suspension_days: int = 30

    def endpoint(self) -> str:
        """Return the base URL for tracking links, raising if it is not set."""
        if not (self.base_url or "").strip():
            raise ValueError("no base URL is set for the tracking endpoint")
        return self.base_url

    def date_at(self, timestamp: datetime) -> date:
        """Convert a timezone-aware timestamp to a date in the desk's time zone."""
        if timestamp.tzinfo is None:
            raise ValueError(f"{timestamp} has no time zone")
        return timestamp.astimezone(ZoneInfo(self.time_zone)).date()


DEFAULT_POLICY = Policy()
DEFAULT_DESK = Desk()
