"""Helpers for the ISO weeks used to partition the collected data."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, weekofyear

from nichemap.functions.columns import ColumnOrName, as_column


class IsoWeek(NamedTuple):
    """An ISO year and week. Instances sort chronologically."""

    year: int
    week: int

    @classmethod
    def of(cls, date_or_week: "date | tuple[int, int]") -> "IsoWeek":
        """Create an IsoWeek from a date or a (year, week) pair. For example, 2024-12-30 is in week 1 of 2025."""
        year, week = (
            date_or_week.isocalendar()[:2]
            if isinstance(date_or_week, date)
            else date_or_week
        )
        return cls(year, week)

    def __str__(self) -> str:
        return f"{self.year}-W{self.week:02d}"


def is_after_week(
    timestamp: ColumnOrName, year: ColumnOrName, week: ColumnOrName
) -> Column:
    """Check whether a timestamp falls in a later ISO week than the given one."""
    ts_year = extract(lit("YEAROFWEEK"), timestamp)
    ts_week = weekofyear(timestamp)
    return (ts_year > as_column(year)) | (
        (ts_year == as_column(year)) & (ts_week > as_column(week))
    )
