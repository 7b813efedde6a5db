"""Time arithmetic shared by the customer summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

#: Default analysis date of the RFM and lifetime-value jobs.
DEFAULT_ANALYSIS_DATE = dt.datetime(2011, 12, 11)


def ts_literal(value: dt.datetime | str | Column) -> Column:
    """A zone-less timestamp literal; a column stays as it is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def elapsed_days(earlier: Column, later: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down.

    Negative when ``later`` is before ``earlier``: 36 hours back gives -2.
    """
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")
