"""Calendar keys of wall-clock timestamps (``timestamp_ntz``), kept zone-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp; null stays null."""
    return ts.cast("date")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the whole hour, still without a zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(ts.cast("date"), "month")
