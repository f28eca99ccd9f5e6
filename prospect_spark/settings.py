"""Run parameters.  Every read of the wall clock is replaced by ``as_of``."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Settings:
    """Parameters of the daily run.

    suppression_days: a company with a successful delivery newer than this is suppressed.
    score_threshold: a scored lead below this is unqualified (an unscored one qualifies).
    excluded_pkd_prefixes: industry codes of competitors (staffing and rental agencies).
    max_candidates: directory search hits examined per company.
    daily_cap, cost_per_row: directory spending cap per UTC day and the price of one billed row.
    cache_ttl_days: age after which a cached registry response is fetched again.
    max_message_bytes: byte limit of one outgoing message.
    crm_enabled, crm_source_label: whether verified qualified leads go to the CRM, and the source
        label written on their organisations and notes.
    crm_field_keys, crm_stage_id: the CRM's keys for our custom fields (unmapped fields are not
        sent) and the deal stage (sent only when not 0).
    """

    as_of: datetime = DEFAULT_AS_OF
    run_id: int = 76
    suppression_days: int = 30
    score_threshold: int = 50
    excluded_pkd_prefixes: tuple[str, ...] = ("77", "78")
    max_candidates: int = 5
    daily_cap: Decimal = Decimal("10.0000")
    cost_per_row: Decimal = Decimal("0.5")
    cache_ttl_days: int = 90
    max_message_bytes: int = 4000
    crm_enabled: bool = True
    crm_source_label: str = "feeds"
    crm_field_keys: tuple[tuple[str, str], ...] = ()  # (our field name, CRM custom field key) pairs
    crm_stage_id: int = 0

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        if self.daily_cap <= 0 or self.cost_per_row <= 0 or self.max_candidates <= 0:
            raise ValueError("daily_cap, cost_per_row and max_candidates must be positive")

    @property
    def run_day(self) -> date:
        return self.as_of.astimezone(timezone.utc).date()

    @property
    def reserve(self) -> Decimal:
        """Worst-case cost of resolving one company: a full search and every profile."""
        return 2 * self.max_candidates * self.cost_per_row

    def suppression_start(self) -> datetime:
        return self.as_of - timedelta(days=self.suppression_days)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()
