"""Snapshot file names, as the scraper names its uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_SUFFIX = "earthquake_data.csv"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_name(run_ts, year=None, month=None) -> Column:
    """'{year}_{Month}_{day}_{HH}_{mm}_earthquake_data.csv' of a run time in UTC.

    The day is unpadded; hour and minute have two digits. A backfill passes the
    last fetched period's year and month name, keeping the run's day and time.
    """
    ts = _col(run_ts)
    y = F.date_format(ts, "yyyy") if year is None else _col(year)
    m = F.date_format(ts, "MMMM") if month is None else _col(month)
    return F.concat_ws(
        "_",
        y,
        m,
        F.date_format(ts, "d"),
        F.date_format(ts, "HH"),
        F.date_format(ts, "mm"),
        F.lit(SNAPSHOT_SUFFIX),
    )
