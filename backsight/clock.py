"""Run times and month ranges.

Jobs take their run time as an argument instead of reading the wall clock, so any run can be
repeated, resumed or replayed deterministically.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Default run times for reports: an initial load, a second run in the same month, and a run in
# the following month.
DEFAULT_RUN_TIMES = (
    datetime(2024, 5, 10, 12),
    datetime(2024, 5, 24, 12),
    datetime(2024, 6, 14, 12),
)
FIRST_AND_LAST_RUN = (DEFAULT_RUN_TIMES[0], DEFAULT_RUN_TIMES[-1])
DEFAULT_RUN_AT = DEFAULT_RUN_TIMES[-1]
DEFAULT_RUN_DATE = DEFAULT_RUN_AT.date()


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the source tables."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def format_run_id(run_at: datetime) -> str:
    """Return the run ID used to store and identify a run's writes."""
    return f"run-{run_at:%Y%m%dT%H%M%S%f}"


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from `first` to `last`, each represented by its first day."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, num_months: int) -> MonthRange:
        """Return the range of `num_months` months ending with `last`."""
        return cls(month_start(last, 1 - num_months), last)

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the range."""
        return month_start(self.last, 1)

    def shifted(self, offset: int) -> MonthRange:
        """Return this range shifted forward by `offset` months."""
        return MonthRange(
            month_start(self.first, offset), month_start(self.last, offset)
        )

    def __len__(self) -> int:
        return max(
            0,
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1,
        )
