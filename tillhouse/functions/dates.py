"""Column expressions for dates and date ranges."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` (inclusive) to `end` (exclusive). Empty if either is None."""

    start: date | None
    end: date | None

    def holds(self, column: str) -> Column:
        """Check whether the column's date falls within the range."""
        return (F.col(column) >= day(self.start)) & (F.col(column) < day(self.end))

    def days(self) -> Column:
        """Return the number of days in the range."""
        return F.datediff(day(self.end), day(self.start))


def day(value: date | None) -> Column:
    """Return a date literal, or a date-typed null for None."""
    return F.lit(value and value.isoformat()).cast("date")


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal of dates."""
    return F.expr(f"array({_format_date_literals(dates)})").cast("array<date>")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether the column is in `dates`, where None matches null. Supports scan pruning."""
    conditions = [f"`{column}` IS NULL"] if None in dates else []
    if literals := _format_date_literals(filter(None, dates)):
        conditions.append(f"`{column}` IN ({literals})")
    return F.expr(" OR ".join(conditions) or "false")


def map_date(column: str | Column, mapping: Mapping[date, date]) -> Column:
    """Look up the column's date in `mapping`, returning null if it is missing."""
    map_literal = F.map_from_arrays(date_array(mapping), date_array(mapping.values()))
    return F.try_element_at(map_literal, column)


def week_start(column: str | Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(column, "week")


def month_start(column: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{value.isoformat()}'" for value in dates)
