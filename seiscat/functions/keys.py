"""Key, id, point and partition expressions for catalog rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a NULL field inside a key text.
NULL_MARK = "~"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(datetime, latitude, longitude, depth_km, magnitude, relative_location) -> Column:
    """The six cleaned fields as text joined by '|', NULL written as '~'.

    Times print as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC); decimals keep
    their scale, so 4.3 prints '4.30' as a coordinate and '4.3' as a magnitude.
    """
    parts = [
        F.date_format(_col(datetime), "yyyy-MM-dd HH:mm:ss"),
        _col(latitude).cast("string"),
        _col(longitude).cast("string"),
        _col(depth_km).cast("string"),
        _col(magnitude).cast("string"),
        _col(relative_location),
    ]
    return F.concat_ws("|", *[F.coalesce(p, F.lit(NULL_MARK)) for p in parts])


def event_id(text) -> Column:
    """First 60 bits of the SHA-256 of the key text, as a non-negative long."""
    return F.conv(F.substring(F.sha2(_col(text), 256), 1, 15), 16, 10).cast("long")


def location_point(longitude, latitude) -> Column:
    """Well-known text 'POINT(lon lat)' from cleaned decimals; NULL if either is NULL."""
    lon, lat = _col(longitude), _col(latitude)
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.concat(F.lit("POINT("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")")),
    )


def event_month(ts) -> Column:
    """Partition value: 'yyyy-MM' of the timestamp in UTC, 'unknown' when NULL."""
    return F.coalesce(F.date_format(_col(ts), "yyyy-MM"), F.lit("unknown"))
