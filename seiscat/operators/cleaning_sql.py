"""Reference SQL (DuckDB) for the cleaning queries, over the stored tables.

Each constant states a query's result independently of the Spark code, with
the input tables available as views under their own names. The tests run
both and compare.
"""

from seiscat.functions.cleaning import MONTHS


def _expand_months(expr: str) -> str:
    for short, full in ((month[:3], month) for month in MONTHS if len(month) > 3):
        expr = rf"regexp_replace({expr}, '\b{short}\b', '{full}', 'g')"
    return expr


EXPANDED_DATETIME = _expand_months("datetime")

PARSED_DATETIME = (
    f"CASE WHEN regexp_full_match({EXPANDED_DATETIME}, "
    r"'[0-9]{2} [A-Za-z]+ [0-9]{4} - [0-9]{2}:[0-9]{2} [AaPp][Mm]') "
    f"THEN try_strptime({EXPANDED_DATETIME}, '%d %B %Y - %I:%M %p') END"
)

CLEAN_LOCATION = r"regexp_replace(regexp_replace(relative_location, '[\r\n\t]', '', 'g'), ' {2,}', ' ', 'g')"

RAW_PROVINCE = rf"regexp_extract({CLEAN_LOCATION}, '\(([^)]*)\)', 1)"
PROVINCE = f"replace({RAW_PROVINCE}, 'Municipality Of Sarangani', 'Davao Occidental')"

CLEAN_COLUMNS = f"""
    {PARSED_DATETIME} AS datetime,
    TRY_CAST(latitude AS DECIMAL(5,2)) AS latitude,
    TRY_CAST(longitude AS DECIMAL(5,2)) AS longitude,
    CASE WHEN regexp_full_match(depth_km, '[0-9]+') THEN TRY_CAST(depth_km AS INTEGER) END AS depth_km,
    TRY_CAST(magnitude AS DECIMAL(3,1)) AS magnitude,
    {CLEAN_LOCATION} AS relative_location,
    {PROVINCE} AS province"""

EXPAND_MONTH_NAMES_SQL = f"SELECT path, line_no, {EXPANDED_DATETIME} AS datetime_text FROM snapshot_rows"

PARSE_EVENT_TIME_SQL = f"SELECT path, line_no, {PARSED_DATETIME} AS event_time FROM snapshot_rows"

CAST_COORDINATES_SQL = """
SELECT path, line_no,
       TRY_CAST(latitude AS DECIMAL(5,2)) AS latitude,
       TRY_CAST(longitude AS DECIMAL(5,2)) AS longitude
FROM snapshot_rows"""

CAST_MAGNITUDE_SQL = "SELECT path, line_no, TRY_CAST(magnitude AS DECIMAL(3,1)) AS magnitude FROM snapshot_rows"

GUARD_DEPTH_SQL = """
SELECT path, line_no,
       CASE WHEN regexp_full_match(depth_km, '[0-9]+') THEN TRY_CAST(depth_km AS INTEGER) END AS depth_km
FROM snapshot_rows"""

DELETE_CONTROL_CHARS_SQL = (
    r"SELECT path, line_no, regexp_replace(relative_location, '[\r\n\t]', '', 'g') AS relative_location FROM snapshot_rows"
)

COLLAPSE_SPACES_SQL = f"SELECT path, line_no, {CLEAN_LOCATION} AS relative_location FROM snapshot_rows"

EXTRACT_PROVINCE_SQL = f"SELECT path, line_no, {RAW_PROVINCE} AS province FROM snapshot_rows"

CORRECT_PROVINCE_SQL = f"SELECT path, line_no, {PROVINCE} AS province FROM snapshot_rows"

CLEAN_BULLETIN_SQL = f"SELECT path, line_no, {CLEAN_COLUMNS} FROM snapshot_rows"

PARSE_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT r.path,
         r.datetime AS r_datetime, r.latitude AS r_latitude, r.longitude AS r_longitude,
         r.depth_km AS r_depth, r.magnitude AS r_magnitude, r.relative_location AS r_location,
         {CLEAN_COLUMNS}
  FROM snapshot_rows r
)
SELECT path,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE r_datetime IS NOT NULL AND datetime IS NULL)::BIGINT AS bad_datetime,
       count(*) FILTER (WHERE r_latitude IS NOT NULL AND latitude IS NULL)::BIGINT AS bad_latitude,
       count(*) FILTER (WHERE r_longitude IS NOT NULL AND longitude IS NULL)::BIGINT AS bad_longitude,
       count(*) FILTER (WHERE r_depth IS NOT NULL AND depth_km IS NULL)::BIGINT AS bad_depth,
       count(*) FILTER (WHERE r_magnitude IS NOT NULL AND magnitude IS NULL)::BIGINT AS bad_magnitude,
       count(*) FILTER (WHERE r_datetime IS NULL AND r_latitude IS NULL AND r_longitude IS NULL
                          AND r_depth IS NULL AND r_magnitude IS NULL AND r_location IS NULL)::BIGINT AS null_fields,
       count(*) FILTER (WHERE province = '')::BIGINT AS no_province
FROM c GROUP BY path"""

BAD_VALUE_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT r.path, r.line_no,
         r.datetime AS r_datetime, r.latitude AS r_latitude, r.longitude AS r_longitude,
         r.depth_km AS r_depth, r.magnitude AS r_magnitude, r.relative_location AS r_location,
         {CLEAN_COLUMNS}
  FROM snapshot_rows r
), q AS (
  SELECT *, list_filter([
      CASE WHEN r_datetime IS NOT NULL AND datetime IS NULL THEN 'datetime' END,
      CASE WHEN r_latitude IS NOT NULL AND latitude IS NULL THEN 'latitude' END,
      CASE WHEN r_longitude IS NOT NULL AND longitude IS NULL THEN 'longitude' END,
      CASE WHEN r_depth IS NOT NULL AND depth_km IS NULL THEN 'depth_km' END,
      CASE WHEN r_magnitude IS NOT NULL AND magnitude IS NULL THEN 'magnitude' END], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT path, line_no, reasons,
       r_datetime AS datetime, r_latitude AS latitude, r_longitude AS longitude,
       r_depth AS depth_km, r_magnitude AS magnitude, r_location AS relative_location
FROM q WHERE len(reasons) > 0"""
