"""Reference SQL (DuckDB) for matching and merging a second agency's reports."""

_PAIRS = """
p AS (
    SELECT report_id, epoch_us(origin_time) AS t, latitude AS lat, longitude AS lon FROM partner_events
    WHERE origin_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), c AS (
    SELECT id, epoch_us(date_time) AS t, latitude AS lat, longitude AS lon FROM catalog_events
    WHERE date_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), timed AS (
    SELECT report_id, id, abs(p.t - c.t) AS us,
        2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(c.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2)))) AS km
    FROM p JOIN c ON c.t BETWEEN p.t - 120000000 AND p.t + 120000000
), pairs AS (
    SELECT report_id, id, us, round(km, 9) AS km FROM timed WHERE km <= 50
), matches AS (
    SELECT a.* FROM
        (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY us, km, id) = 1) a
        JOIN (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY us, km, report_id) = 1) b
        USING (report_id, id)
)"""

MATCH_PARTNER_EVENTS_SQL = f"""
WITH {_PAIRS}
SELECT report_id, m.id AS catalog_id, m.us / 1e6 AS seconds_apart, m.km AS distance_km
FROM partner_events LEFT JOIN matches m USING (report_id)
"""

UNIFIED_CATALOG_SQL = f"""
WITH {_PAIRS}, scales AS (
    SELECT magnitude_type AS kind, regr_intercept(c.magnitude, p.magnitude) AS a, regr_slope(c.magnitude, p.magnitude) AS b
    FROM matches JOIN partner_events p USING (report_id) JOIN catalog_events c USING (id)
    WHERE p.magnitude BETWEEN 0 AND 10 AND c.magnitude BETWEEN 0 AND 10
    GROUP BY magnitude_type HAVING count(*) >= 30 AND count(DISTINCT p.magnitude) > 1
), alone AS (
    SELECT * FROM partner_events SEMI JOIN p USING (report_id) ANTI JOIN pairs USING (report_id)
    QUALIFY row_number() OVER (PARTITION BY origin_time, latitude, longitude ORDER BY report_id) = 1
), own AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (
        PARTITION BY date_time, latitude, longitude, depth, magnitude, relative_location ORDER BY id) = 1
)
SELECT 'catalog' AS source, id AS source_id, date_time, latitude, longitude, depth::DOUBLE AS depth, magnitude FROM own
UNION ALL
SELECT 'partner', report_id, origin_time, latitude, longitude, depth_km, coalesce(a, 0) + coalesce(b, 1) * magnitude
FROM alone LEFT JOIN scales ON kind IS NOT DISTINCT FROM magnitude_type
"""
