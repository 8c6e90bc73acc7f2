"""Reference SQL (DuckDB) for event versions and magnitude alerts."""

from seiscat.operators.catalog_sql import LANDING_CLEAN, UTC
from seiscat.operators.landing_sql import LISTED, SNAPSHOT_OF, TIMED

CATALOG_AS_OF_SQL = f"""
WITH listed AS (SELECT path, modification_time {UTC} AS modification_time, {SNAPSHOT_OF} AS snapshot FROM ({LISTED})),
snaps AS (SELECT snapshot, max(modification_time) AS published_at FROM listed GROUP BY snapshot),
ranked AS (
  SELECT datetime, latitude, longitude, depth_km, magnitude, relative_location, published_at,
         row_number() OVER (PARTITION BY datetime, latitude, longitude, published_at
             ORDER BY depth_km DESC NULLS LAST, magnitude DESC NULLS LAST, relative_location DESC NULLS LAST) AS best
  FROM ({LANDING_CLEAN}) JOIN listed USING (path) JOIN snaps USING (snapshot)
  WHERE datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
marked AS (
  SELECT *, lag(published_at) OVER h IS NULL
      OR depth_km IS DISTINCT FROM lag(depth_km) OVER h
      OR magnitude IS DISTINCT FROM lag(magnitude) OVER h
      OR relative_location IS DISTINCT FROM lag(relative_location) OVER h AS starts
  FROM ranked WHERE best = 1
  WINDOW h AS (PARTITION BY datetime, latitude, longitude ORDER BY published_at)
)
SELECT datetime, latitude, longitude, CAST(row_number() OVER h AS INTEGER) AS version_no,
       depth_km, magnitude, relative_location, published_at AS valid_from, lead(published_at) OVER h AS valid_to
FROM marked WHERE starts
WINDOW h AS (PARTITION BY datetime, latitude, longitude ORDER BY published_at)"""

MAGNITUDE_ALERTS_SQL = f"""
WITH stated AS (
  SELECT datetime, latitude, longitude, modification_time, path, max(magnitude) AS magnitude
  FROM ({TIMED})
  WHERE datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND magnitude IS NOT NULL
  GROUP BY ALL
),
marked AS (
  SELECT *, bool_or(magnitude >= 4.0 AND epoch_us(modification_time) - epoch_us(datetime) <= 7 * 86400000000) OVER h AS alerted
  FROM stated
  WINDOW h AS (PARTITION BY datetime, latitude, longitude ORDER BY modification_time, path ROWS UNBOUNDED PRECEDING)
),
raised AS (
  SELECT *, lag(magnitude) OVER h IS DISTINCT FROM magnitude AS news
  FROM marked WHERE alerted
  WINDOW h AS (PARTITION BY datetime, latitude, longitude ORDER BY modification_time, path)
)
SELECT datetime, latitude, longitude,
       CAST(row_number() OVER (PARTITION BY datetime, latitude, longitude ORDER BY modification_time, path) AS INTEGER) AS alert_no,
       magnitude, modification_time AS issued_at
FROM raised WHERE news"""
