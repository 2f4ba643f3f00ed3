"""Calendar labels derived from the purchase time.

All labels come from the wall-clock value as stored: ``timestamp_ntz`` columns
carry no zone, so ``hour`` and ``month`` never shift with the session time zone.
Month buckets use ``trunc`` on the date, which keeps the bucket a ``DATE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(ts) -> Column:
    """English three-letter month and four-digit year, such as 'Oct 2017'."""
    return F.date_format(_col(ts), "MMM yyyy")


def month_of_year(ts) -> Column:
    """Calendar month 1-12."""
    return F.month(_col(ts))


def hour_of_day(ts) -> Column:
    """Hour 0-23 of the wall-clock time."""
    return F.hour(_col(ts))


def hour_start(ts) -> Column:
    """Start of the wall-clock hour, as a ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(_col(ts)))


def hour_label(hour) -> Column:
    """Four-digit label of an hour: 0 is '0000', 8 is '0800', 13 is '1300'; NULL stays NULL."""
    return F.lpad((_col(hour) * F.lit(100)).cast("string"), 4, "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
