"""Reference SQL (DuckDB) for the landing-folder reports."""

from seiscat.operators.catalog_sql import CATALOG_KEYS, LANDING_CLEAN, UTC, month_of

TIMED = f"""
SELECT c.*, f.modification_time {UTC} AS modification_time
FROM ({LANDING_CLEAN}) c JOIN snapshot_files f USING (path)"""

PARENT = r"regexp_extract(path, '^(.*)/[^/]*$', 1)"
SNAPSHOT_OF = rf"CASE WHEN ends_with(regexp_extract({PARENT}, '([^/]*)$', 1), '.csv') THEN {PARENT} || '/' ELSE path END"

LISTED = r"""
SELECT path, modification_time FROM snapshot_files
WHERE starts_with(path, 'landing/') AND NOT ends_with(path, '/')
  AND NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')"""

MAGNITUDE_REVISIONS_SQL = f"""
WITH t AS (SELECT * FROM ({TIMED}) WHERE datetime IS NOT NULL AND latitude IS NOT NULL
                                    AND longitude IS NOT NULL AND magnitude IS NOT NULL),
r AS (
  SELECT *, row_number() OVER w_asc AS r_first, row_number() OVER w_desc AS r_last
  FROM t
  WINDOW w_asc AS (PARTITION BY datetime, latitude, longitude ORDER BY modification_time, path, line_no),
         w_desc AS (PARTITION BY datetime, latitude, longitude ORDER BY modification_time DESC, path DESC, line_no DESC)
)
SELECT datetime, latitude, longitude,
       count(DISTINCT magnitude)::BIGINT AS n_versions,
       max(magnitude) FILTER (WHERE r_first = 1) AS first_magnitude,
       max(magnitude) FILTER (WHERE r_last = 1) AS last_magnitude,
       max(modification_time) FILTER (WHERE r_first = 1) AS first_seen,
       max(modification_time) FILTER (WHERE r_last = 1) AS last_seen
FROM r GROUP BY datetime, latitude, longitude
HAVING count(DISTINCT magnitude) >= 2"""

EVENT_FIRST_SEEN_SQL = f"""
SELECT datetime, latitude, longitude, depth_km, magnitude, relative_location,
       min(modification_time) AS first_seen,
       count(DISTINCT {SNAPSHOT_OF})::BIGINT AS n_snapshots,
       CAST(floor((epoch_us(min(modification_time)) - epoch_us(datetime)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM ({TIMED})
GROUP BY datetime, latitude, longitude, depth_km, magnitude, relative_location"""

LATE_ARRIVALS_SQL = f"""
SELECT path, line_no, datetime, modification_time,
       CAST(floor((epoch_us(modification_time) - epoch_us(datetime)) / 86400000000.0) AS BIGINT) AS lag_days
FROM ({TIMED})
WHERE datetime IS NOT NULL AND epoch_us(modification_time) - epoch_us(datetime) > 7 * 86400000000"""

STAGING_KEY_CONFLICTS_SQL = f"""
WITH k AS (SELECT DISTINCT datetime, latitude, longitude, depth_km, magnitude, relative_location
           FROM ({LANDING_CLEAN}))
SELECT datetime, latitude, longitude, count(*)::BIGINT AS n_keys,
       coalesce(list_sort(list(DISTINCT magnitude) FILTER (WHERE magnitude IS NOT NULL)), []) AS magnitudes
FROM k WHERE datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY datetime, latitude, longitude HAVING count(*) >= 2"""

SNAPSHOT_NEW_KEYS_SQL = f"""
WITH listed AS (SELECT path, modification_time {UTC} AS modification_time, {SNAPSHOT_OF} AS snapshot FROM ({LISTED})),
snaps AS (SELECT snapshot, max(modification_time) AS modification_time FROM listed GROUP BY snapshot),
rows AS (
  SELECT c.*, l.snapshot, s.modification_time AS snap_time
  FROM ({LANDING_CLEAN}) c JOIN listed l USING (path) JOIN snaps s USING (snapshot)
),
keyed AS (
  SELECT snapshot, snap_time, datetime AS k_time, CAST(latitude AS DOUBLE) AS k_lat, CAST(longitude AS DOUBLE) AS k_lon,
         CAST(depth_km AS BIGINT) AS k_depth, CAST(magnitude AS DOUBLE) AS k_mag, relative_location AS k_loc
  FROM rows
),
counts AS (
  SELECT snapshot, snap_time, count(*)::BIGINT AS n_records,
         count(DISTINCT (k_time, k_lat, k_lon, k_depth, k_mag, k_loc))::BIGINT AS n_keys
  FROM keyed GROUP BY snapshot, snap_time
),
firsts AS (
  SELECT k_time, k_lat, k_lon, k_depth, k_mag, k_loc, arg_min(snapshot, (snap_time, snapshot)) AS first_snapshot
  FROM keyed GROUP BY k_time, k_lat, k_lon, k_depth, k_mag, k_loc
),
cat_keys AS ({CATALOG_KEYS}),
new AS (
  SELECT first_snapshot AS snapshot, count(*)::BIGINT AS n_new_keys FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM cat_keys c WHERE c.k_time IS NOT DISTINCT FROM f.k_time
      AND c.k_lat IS NOT DISTINCT FROM f.k_lat AND c.k_lon IS NOT DISTINCT FROM f.k_lon
      AND c.k_depth IS NOT DISTINCT FROM f.k_depth AND c.k_mag IS NOT DISTINCT FROM f.k_mag
      AND c.k_loc IS NOT DISTINCT FROM f.k_loc)
  GROUP BY first_snapshot
)
SELECT c.snapshot, c.snap_time AS modification_time, c.n_records, c.n_keys, coalesce(n.n_new_keys, 0)::BIGINT AS n_new_keys
FROM counts c LEFT JOIN new n USING (snapshot)"""

CATALOG_LANDING_RECONCILE_SQL = f"""
WITH landing AS (
  SELECT DISTINCT datetime AS k_time, CAST(latitude AS DOUBLE) AS k_lat, CAST(longitude AS DOUBLE) AS k_lon,
         CAST(depth_km AS BIGINT) AS k_depth, CAST(magnitude AS DOUBLE) AS k_mag, relative_location AS k_loc
  FROM ({LANDING_CLEAN})
),
cat AS ({CATALOG_KEYS}),
tagged AS (
  SELECT *, 1 AS l, 0 AS c FROM landing
  UNION ALL SELECT *, 0 AS l, 1 AS c FROM cat
),
per_key AS (
  SELECT k_time, k_lat, k_lon, k_depth, k_mag, k_loc, max(l) AS l, max(c) AS c
  FROM tagged GROUP BY k_time, k_lat, k_lon, k_depth, k_mag, k_loc
)
SELECT {month_of('k_time')} AS event_month,
       sum(c)::BIGINT AS n_catalog_keys, sum(l)::BIGINT AS n_landing_keys, sum(l * c)::BIGINT AS n_both
FROM per_key GROUP BY ALL"""

STREAM_EVENT_MONTH_COUNTS_SQL = f"""
SELECT {month_of('datetime')} AS event_month, count(*)::BIGINT AS n_records,
       count(DISTINCT (datetime, latitude, longitude, depth_km, magnitude, relative_location))::BIGINT AS n_events
FROM ({LANDING_CLEAN}) GROUP BY ALL"""
