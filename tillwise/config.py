"""Business configuration shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self


@dataclass(frozen=True)
class CustomerRules:
    """Thresholds and assumptions used to build the customer profile."""

    outlier_quantile: float = 0.99
    new_customer_days: int = 71
    churn_days: int = 90
    active_lifespan_years: float = 1.5
    churned_lifespan_years: float = 0.5
    # Product groups that marketing targets for conversion. The spelling must match the CRM.
    target_groups: tuple[str, ...] = ("Akademie1990", "AKADEMIE", "Akademie 3750")
    sequence_separator: str = " > "

    def __post_init__(self) -> None:
        if not 0 <= self.outlier_quantile <= 1:
            raise ValueError(
                f"outlier_quantile must lie between 0 and 1, not {self.outlier_quantile}"
            )
        if min(self.new_customer_days, self.churn_days) < 0:
            raise ValueError("new_customer_days and churn_days must not be negative")

    @property
    def silent_days(self) -> int:
        """Minimum number of whole days of inactivity that counts as churn."""
        return self.churn_days + 1


@dataclass(frozen=True)
class ReportingPeriod:
    """Reporting scope: orders from ``start`` onwards, and products published in the year of ``as_of``.

    Both are UTC dates. Nothing depends on the wall clock, so reports are reproducible.
    """

    start: date = date(2025, 1, 1)
    as_of: date = date(2025, 12, 31)

    def quarter_start(self, quarters_back: int = 0) -> date:
        """Return the day after the last complete calendar quarter, shifted back by ``quarters_back`` quarters."""
        next_day = self.as_of + timedelta(days=1)
        year, quarter = divmod(
            4 * next_day.year + (next_day.month - 1) // 3 - quarters_back, 4
        )
        return date(year, 3 * quarter + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"{self.last} lies before {self.first}")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a range in the format ``2025-01-01..2025-03-31``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last))


DEFAULT_RULES = CustomerRules()
DEFAULT_PERIOD = ReportingPeriod()

# Windows for measuring launch performance, in days after publication.
LAUNCH_WINDOW_DAYS = (30, 60, 90)
