"""Calendar helpers that expand rows over dates by exploding arrays instead of joining."""

from calendar import MONDAY
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from backsight.clock import MonthRange
from backsight.functions.columns import ColumnOrName, as_column


def explode_months(months: MonthRange) -> Column:
    """Explode each row into one row per month in the range, as `month_start`."""
    month_starts = F.sequence(
        F.lit(months.first),
        F.lit(max(months.first, months.last)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.explode(F.slice(month_starts, 1, len(months))).alias("month_start")


@dataclass(frozen=True)
class ReportingCalendar:
    """The dates from `first` through `last` that fall on `weekday` or on one of `month_days`.

    Reporting dates are indexed from 0. Two array lookups map an interval to the indices it covers,
    which avoids a range join.
    """

    first: date
    last: date
    weekday: int | None = MONDAY
    month_days: tuple[int, ...] = (1, 15)

    @cached_property
    def dates(self) -> list[date]:
        """The reporting dates in ascending order."""
        return [day for day in self._days if self._reports_on(day)]

    def position(self, day: ColumnOrName) -> Column:
        """Return the number of reporting dates before `day`. Null is treated as later than all of them."""
        cumulative_counts = accumulate(map(self._reports_on, self._days), initial=0)
        offset = F.greatest(
            F.least(F.datediff(day, F.lit(self.first)), F.lit(len(self._days))),
            F.lit(0),
        )
        return F.get(F.expr(f"array({', '.join(map(str, cumulative_counts))})"), offset)

    def each_date(self, start: ColumnOrName, stop: ColumnOrName) -> Column:
        """Explode each row into one row per reporting date with index `start <= n < stop`, as `scaffold_date`."""
        start, stop = as_column(start), as_column(stop)
        literals = ", ".join(f"DATE '{day}'" for day in self.dates)
        dates = F.expr(f"CAST(array({literals}) AS array<date>)")
        return F.explode(
            F.slice(dates, start + 1, F.greatest(stop - start, F.lit(0)))
        ).alias("scaffold_date")

    @cached_property
    def _days(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def _reports_on(self, day: date) -> bool:
        return day.weekday() == self.weekday or day.day in self.month_days
