"""Reference SQL (DuckDB) for the catalog reports with exact results."""

from seiscat.operators.catalog_sql import CATALOG_ROWS, UTC

MONTHLY_PROVINCE_COUNTS_SQL = f"""
WITH per_key AS (
  SELECT event_month, province, date_time, latitude, longitude, depth, magnitude, relative_location,
         count(*) AS n, max(magnitude) AS m
  FROM ({CATALOG_ROWS}) GROUP BY ALL
)
SELECT event_month, province, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_events, max(m) AS max_magnitude
FROM per_key GROUP BY ALL"""

MAGNITUDE_FREQUENCY_SQL = f"""
WITH binned AS (
  SELECT CAST(year(date_time {UTC}) AS INTEGER) AS year, round(magnitude, 1) AS bin, count(*)::BIGINT AS n
  FROM catalog_events WHERE date_time IS NOT NULL AND magnitude IS NOT NULL GROUP BY ALL
)
SELECT year, bin, n,
       (sum(n) OVER (PARTITION BY year ORDER BY bin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS n_at_least
FROM binned"""

LARGEST_EVENTS_PER_PROVINCE_SQL = f"""
SELECT province, rank, id, date_time, magnitude FROM (
  SELECT province, id, date_time {UTC} AS date_time, magnitude,
         CAST(row_number() OVER (PARTITION BY province
              ORDER BY magnitude DESC, date_time ASC NULLS LAST, id ASC) AS INTEGER) AS rank
  FROM catalog_events WHERE magnitude IS NOT NULL)
WHERE rank <= 3"""

ROLLING_7DAY_ACTIVITY_SQL = f"""
WITH daily AS (
  SELECT province, CAST(date_time {UTC} AS DATE) AS day, count(*)::BIGINT AS n_day
  FROM catalog_events WHERE date_time IS NOT NULL GROUP BY ALL
)
SELECT province, day, n_day,
       (sum(n_day) OVER (PARTITION BY province ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS n_7d
FROM daily"""

B_VALUE_PER_PROVINCE_SQL = """
SELECT province, n, mean_magnitude, log10(exp(1)) / (mean_magnitude - (2.0 - 0.05)) AS b_value
FROM (SELECT province, count(*)::BIGINT AS n, avg(magnitude) AS mean_magnitude
      FROM catalog_events WHERE magnitude >= 2.0 GROUP BY province)
WHERE n >= 50"""
