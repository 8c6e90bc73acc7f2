"""Reference SQL (DuckDB) for declustering and the rate map, comparing all events."""

_DECLUSTERED = """
e AS (
    SELECT id, date_time, magnitude AS m, epoch_us(date_time) AS t, latitude AS lat, longitude AS lon,
        pow(10, 0.1238 * magnitude + 0.983) AS km,
        CASE WHEN magnitude >= 6.5 THEN pow(10, 0.032 * magnitude + 2.7389) ELSE pow(10, 0.5409 * magnitude - 0.547) END AS days
    FROM catalog_events
    WHERE date_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND magnitude BETWEEN 0 AND 10
), held AS (
    SELECT e.id, s.id AS parent FROM e JOIN e AS s
    ON (s.m > e.m OR (s.m = e.m AND (s.t < e.t OR (s.t = e.t AND s.id < e.id))))
        AND abs(s.t - e.t) / 86400e6 <= s.days
        AND 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(e.lat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(e.lat)) * pow(sin(radians(e.lon - s.lon) / 2), 2)))) <= s.km
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY s.m DESC, s.t, s.id) = 1
)"""

DECLUSTER_CATALOG_SQL = f"""
WITH {_DECLUSTERED}
SELECT id, parent IS NULL AS is_mainshock, parent AS parent_id FROM e LEFT JOIN held USING (id)
"""

SEISMICITY_RATE_MAP_SQL = f"""
WITH {_DECLUSTERED}, counts AS (
    SELECT floor(round(round(lat, 2) * 100) / 10)::INT AS la, floor(round(round(lon, 2) * 100) / 10)::INT AS lo, count(*) AS n
    FROM e ANTI JOIN held USING (id)
    WHERE m >= 2.0 AND date_time >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY ALL
), cells AS (
    SELECT y.la::INT AS la, x.lo::INT AS lo, coalesce(n, 0) AS n
    FROM range(40, 210) AS y(la) CROSS JOIN range(1160, 1270) AS x(lo) LEFT JOIN counts c ON c.la = y.la AND c.lo = x.lo
), near AS (
    SELECT a.la, a.lo, a.n AS own, b.n,
        2 * 6371.0 * asin(sqrt(pow(sin(radians((b.la - a.la) / 10) / 2), 2)
            + cos(radians((a.la + 0.5) / 10)) * cos(radians((b.la + 0.5) / 10)) * pow(sin(radians((b.lo - a.lo) / 10) / 2), 2))) AS km
    FROM cells a JOIN cells b ON b.la BETWEEN a.la - 20 AND a.la + 20 AND abs(b.lo - a.lo) <= 20
)
SELECT la AS lat_tenths, lo AS lon_tenths, any_value(own) AS n_events,
    sum(n * exp(-pow(km / 50, 2))) / sum(exp(-pow(km / 50, 2))) / 8 AS rate_per_year
FROM near WHERE km <= 150 GROUP BY la, lo
"""
