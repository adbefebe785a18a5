"""Day and month expressions for timezone-naive timestamps.

``date_format`` and ``date_trunc`` convert ``timestamp_ntz`` through the session time zone, which
shifts times that fall in a DST gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def ordered_before(day: date) -> Column:
    return F.col("order_date") < start_of_day(day)


def ordered_between(start: date, end: date) -> Column:
    """Match order dates in ``[start, end)`` with a range filter that allows predicate pushdown."""
    return (F.col("order_date") >= start_of_day(start)) & ordered_before(end)


def order_day() -> Column:
    return F.col("order_date").cast("date")


def month_number() -> Column:
    """Return the order month as a sequential index for computing month differences."""
    day = order_day()
    return F.year(day) * 12 + F.month(day) - 1


def month_label(month_col: str) -> Column:
    """Format a month index column as ``yyyy-MM``."""
    month = F.col(month_col)
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
