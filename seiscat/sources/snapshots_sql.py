"""Reference SQL (DuckDB) for listing, picking, reading and staging snapshots."""

from seiscat.operators.catalog_sql import UTC, merge_keep_sql
from seiscat.operators.cleaning_sql import CLEAN_COLUMNS
from seiscat.operators.landing_sql import LISTED, SNAPSHOT_OF

LIST_SNAPSHOTS_SQL = f"SELECT path, modification_time {UTC} AS modification_time FROM ({LISTED})"

LATEST_SNAPSHOT_SQL = f"""
SELECT snapshot, max(modification_time {UTC}) AS modification_time, count(*)::BIGINT AS n_files
FROM (SELECT {SNAPSHOT_OF} AS snapshot, modification_time FROM ({LISTED}))
GROUP BY snapshot ORDER BY modification_time DESC, snapshot ASC LIMIT 1"""

READ_SNAPSHOT_SQL = f"""
SELECT r.path, r.line_no, r.datetime, r.latitude, r.longitude, r.depth_km, r.magnitude, r.relative_location
FROM snapshot_rows r JOIN ({LATEST_SNAPSHOT_SQL}) s
  ON r.path = s.snapshot OR (ends_with(s.snapshot, '/') AND starts_with(r.path, s.snapshot))"""

WRITE_SNAPSHOT_SQL = "SELECT datetime, latitude, longitude, depth_km, magnitude, relative_location FROM snapshot_rows"

TRANSFORM_LATEST_SNAPSHOT_SQL = f"SELECT path, line_no, {CLEAN_COLUMNS} FROM ({READ_SNAPSHOT_SQL})"

MERGE_LATEST_STAGING_SQL = merge_keep_sql(TRANSFORM_LATEST_SNAPSHOT_SQL)
