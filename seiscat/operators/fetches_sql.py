"""Reference SQL (DuckDB) for fetch bookkeeping."""

from seiscat.operators.catalog_sql import UTC

NEWEST_PER_PAGE = f"""
SELECT page_seq, fetch_id, status, fetched_at {UTC} AS fetched_at,
       (status = 200 AND html IS NOT NULL) AS ok
FROM (SELECT *, row_number() OVER (PARTITION BY page_seq ORDER BY fetched_at DESC, fetch_id ASC) AS rn
      FROM bulletin_pages WHERE page_seq IS NOT NULL)
WHERE rn = 1"""

FETCH_OUTCOME_SUMMARY_SQL = f"""
WITH last AS (
  SELECT url, status AS last_status, fetched_at {UTC} AS last_fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id ASC) AS rn FROM bulletin_pages)
  WHERE rn = 1
)
SELECT url, count(*)::BIGINT AS n_attempts,
       count(*) FILTER (WHERE status = 200 AND html IS NOT NULL)::BIGINT AS n_ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200)::BIGINT AS n_http_error,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS n_conn_error,
       any_value(l.last_status) AS last_status, any_value(l.last_fetched_at) AS last_fetched_at
FROM bulletin_pages JOIN last l USING (url) GROUP BY url"""

LATEST_FETCH_PER_PAGE_SQL = f"""
SELECT m.page_seq, m.year, m.month, n.fetch_id, n.status, n.fetched_at, coalesce(n.ok, false) AS ok
FROM archive_manifest m LEFT JOIN ({NEWEST_PER_PAGE}) n USING (page_seq)"""

SKIP_FAILED_PAGES_SQL = f"""
SELECT page_seq, year, month, fetch_id FROM ({LATEST_FETCH_PER_PAGE_SQL}) WHERE ok"""

LAST_FETCHED_PERIOD_SQL = f"""
SELECT year, month FROM ({SKIP_FAILED_PAGES_SQL}) ORDER BY page_seq DESC LIMIT 1"""

SNAPSHOT_NAME_SQL = f"""
SELECT fetch_id,
       strftime(fetched_at {UTC}, '%Y') || '_' || strftime(fetched_at {UTC}, '%B') || '_'
       || CAST(day(fetched_at {UTC}) AS VARCHAR) || '_' || strftime(fetched_at {UTC}, '%H') || '_'
       || strftime(fetched_at {UTC}, '%M') || '_earthquake_data.csv' AS snapshot_name
FROM bulletin_pages"""

ARCHIVE_MANIFEST_SQL = """
WITH years AS (SELECT year, min(page_seq) AS y FROM archive_manifest GROUP BY year),
months AS (SELECT month, min(page_seq) AS m FROM archive_manifest GROUP BY month)
SELECT row_number() OVER (ORDER BY y, m) - 1 AS page_seq, year, month,
    'https://bulletins.quakewatch.invalid/monthly/' || year || '/' || year || '_' || month || '.html' AS url
FROM years CROSS JOIN months
"""
