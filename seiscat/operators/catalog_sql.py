"""Reference SQL (DuckDB) for keys, ids, catalog shaping and merges."""

from seiscat.operators.cleaning_sql import CLEAN_COLUMNS

UTC = "AT TIME ZONE 'UTC'"

LANDING_CLEAN = f"SELECT path, line_no, {CLEAN_COLUMNS} FROM snapshot_rows WHERE starts_with(path, 'landing/')"

KEY_TEXT = """concat_ws('|',
    coalesce(strftime(datetime, '%Y-%m-%d %H:%M:%S'), '~'),
    coalesce(CAST(latitude AS VARCHAR), '~'),
    coalesce(CAST(longitude AS VARCHAR), '~'),
    coalesce(CAST(depth_km AS VARCHAR), '~'),
    coalesce(CAST(magnitude AS VARCHAR), '~'),
    coalesce(relative_location, '~'))"""

POINT = """CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
    THEN 'POINT(' || CAST(longitude AS VARCHAR) || ' ' || CAST(latitude AS VARCHAR) || ')' END"""


def month_of(ts: str) -> str:
    return f"coalesce(strftime({ts}, '%Y-%m'), 'unknown')"


CONFORMED = f"""
    datetime AS date_time,
    CAST(latitude AS DOUBLE) AS latitude,
    CAST(longitude AS DOUBLE) AS longitude,
    CAST(depth_km AS BIGINT) AS depth,
    CAST(magnitude AS DOUBLE) AS magnitude,
    relative_location,
    province,
    ('0x' || substr(sha256({KEY_TEXT}), 1, 15))::BIGINT AS id,
    {POINT} AS location_point,
    {month_of('datetime')} AS event_month"""

CATALOG_ROWS = f"""
SELECT date_time {UTC} AS date_time, latitude, longitude, depth, magnitude, relative_location,
       province, id, location_point, {month_of(f'date_time {UTC}')} AS event_month
FROM catalog_events"""

CATALOG_KEYS = f"""
SELECT DISTINCT date_time {UTC} AS k_time, round(latitude, 2) AS k_lat, round(longitude, 2) AS k_lon,
       depth AS k_depth, round(magnitude, 1) AS k_mag, relative_location AS k_loc
FROM catalog_events"""

BATCH_NOT_IN_CATALOG = """NOT EXISTS (
    SELECT 1 FROM cat_keys c
    WHERE c.k_time IS NOT DISTINCT FROM b.datetime
      AND c.k_lat IS NOT DISTINCT FROM CAST(b.latitude AS DOUBLE)
      AND c.k_lon IS NOT DISTINCT FROM CAST(b.longitude AS DOUBLE)
      AND c.k_depth IS NOT DISTINCT FROM CAST(b.depth_km AS BIGINT)
      AND c.k_mag IS NOT DISTINCT FROM CAST(b.magnitude AS DOUBLE)
      AND c.k_loc IS NOT DISTINCT FROM b.relative_location)"""


def merge_keep_sql(clean_rows: str) -> str:
    """The catalog plus every distinct key of ``clean_rows`` it lacks."""
    return f"""
WITH clean AS ({clean_rows}),
batch AS (SELECT DISTINCT datetime, latitude, longitude, depth_km, magnitude, relative_location, province FROM clean),
cat_keys AS ({CATALOG_KEYS}),
fresh AS (SELECT * FROM batch b WHERE {BATCH_NOT_IN_CATALOG})
{CATALOG_ROWS}
UNION ALL
SELECT {CONFORMED} FROM fresh"""


EVENT_ID_SQL = f"""
WITH clean AS (SELECT path, line_no, {CLEAN_COLUMNS} FROM snapshot_rows)
SELECT path, line_no, {KEY_TEXT} AS key_text, ('0x' || substr(sha256({KEY_TEXT}), 1, 15))::BIGINT AS id FROM clean"""

LOCATION_POINT_SQL = f"""
WITH clean AS (SELECT path, line_no, {CLEAN_COLUMNS} FROM snapshot_rows)
SELECT path, line_no, {POINT} AS location_point FROM clean"""

CONFORM_TO_CATALOG_SQL = f"""
WITH clean AS (SELECT path, line_no, {CLEAN_COLUMNS} FROM snapshot_rows)
SELECT path, line_no, {CONFORMED} FROM clean"""

DEDUPE_STAGING_SQL = f"""
WITH clean AS ({LANDING_CLEAN})
SELECT DISTINCT datetime, latitude, longitude, depth_km, magnitude, relative_location, province FROM clean"""

MERGE_CATALOG_KEEP_SQL = merge_keep_sql(LANDING_CLEAN)

CATALOG_DUPLICATE_KEYS_SQL = f"""
SELECT date_time {UTC} AS date_time, latitude, longitude, depth, magnitude, relative_location,
       count(*)::BIGINT AS n_rows, list_sort(list(id)) AS ids
FROM catalog_events
GROUP BY date_time, latitude, longitude, depth, magnitude, relative_location
HAVING count(*) >= 2"""

CATALOG_DEDUPE_REPAIR_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY date_time, latitude, longitude, depth, magnitude, relative_location ORDER BY id) AS rn
  FROM ({CATALOG_ROWS})
)
SELECT date_time, latitude, longitude, depth, magnitude, relative_location, province, id, location_point, event_month
FROM ranked WHERE rn = 1"""

REPARTITION_CATALOG_BY_MONTH_SQL = CATALOG_ROWS

MERGE_CATALOG_UPDATE_SQL = f"""
WITH clean AS (
  SELECT c.*, f.modification_time
  FROM ({LANDING_CLEAN}) c LEFT JOIN snapshot_files f USING (path)
),
full_key AS (
  SELECT * FROM clean WHERE datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY datetime, latitude, longitude
        ORDER BY modification_time DESC NULLS LAST, depth_km DESC NULLS LAST, magnitude DESC NULLS LAST,
                 relative_location DESC NULLS LAST, province DESC NULLS LAST) AS rn
    FROM full_key) WHERE rn = 1
),
cat AS ({CATALOG_ROWS}),
matched AS (
  SELECT p.datetime, p.latitude, p.longitude, min(c.id) AS old_id
  FROM picked p JOIN cat c
    ON c.date_time = p.datetime AND round(c.latitude, 2) = CAST(p.latitude AS DOUBLE)
   AND round(c.longitude, 2) = CAST(p.longitude AS DOUBLE)
  GROUP BY ALL
),
kept AS (
  SELECT c.* FROM cat c WHERE NOT EXISTS (
    SELECT 1 FROM picked p WHERE c.date_time = p.datetime AND round(c.latitude, 2) = CAST(p.latitude AS DOUBLE)
      AND round(c.longitude, 2) = CAST(p.longitude AS DOUBLE))
),
replaced AS (
  SELECT date_time, latitude, longitude, depth, magnitude, relative_location, province,
         coalesce(old_id, id) AS id, location_point, event_month
  FROM (SELECT m.old_id, {CONFORMED}
        FROM picked p LEFT JOIN matched m USING (datetime, latitude, longitude))
),
partial AS (
  SELECT DISTINCT datetime, latitude, longitude, depth_km, magnitude, relative_location, province
  FROM clean WHERE datetime IS NULL OR latitude IS NULL OR longitude IS NULL
),
cat_keys AS ({CATALOG_KEYS}),
inserted AS (SELECT {CONFORMED} FROM partial b WHERE {BATCH_NOT_IN_CATALOG})
SELECT * FROM kept
UNION ALL SELECT * FROM replaced
UNION ALL SELECT * FROM inserted"""

REPAIR_LOCATION_POINTS_SQL = f"""
SELECT date_time {UTC} AS date_time, latitude, longitude, depth, magnitude, relative_location, province, id,
       'POINT(' || CAST(TRY_CAST(round(longitude, 2) AS DECIMAL(5,2)) AS VARCHAR) || ' '
           || CAST(TRY_CAST(round(latitude, 2) AS DECIMAL(5,2)) AS VARCHAR) || ')' AS location_point,
       {month_of(f'date_time {UTC}')} AS event_month
FROM catalog_events"""
