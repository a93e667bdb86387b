"""Reporting periods as predicates on ``record_date``.

Risk lists look at "last month" relative to an ``as_of`` date.  The date is a
parameter so that a run is reproducible and a closed month can be recomputed
later; a live run passes the current day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The day that jobs report for when none is given. It is fixed, so that their results repeat.
REPORT_DAY = dt.date(2025, 4, 10)


def as_of_column(as_of: str | dt.date | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def previous_month(col: str, as_of: str | dt.date | None = None) -> Column:
    """First day of the month before ``as_of`` <= col < first day of ``as_of``'s month."""
    day = as_of_column(as_of)
    start = F.trunc(F.add_months(day, -1), "month")
    end = F.trunc(day, "month")
    return (F.col(col) >= start) & (F.col(col) < end)


def trailing_days(col: str, days: int = 30, as_of: str | dt.date | None = None) -> Column:
    """col >= as_of - days, with no upper bound."""
    return F.col(col) >= F.date_sub(as_of_column(as_of), days)


def date_range(col: str, start: str | dt.date, end: str | dt.date) -> Column:
    """start <= col <= end, both ends included."""
    return F.col(col).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
