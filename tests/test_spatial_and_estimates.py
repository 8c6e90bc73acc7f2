"""Queries without an exact SQL statement: checked against brute force on
rows built here, and against their stated error bounds on stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb
import numpy as np
import pandas as pd

from seiscat import jobs
from seiscat.operators.spatial import event_clusters, meeting_nodes, province_from_coordinates, with_blocks_in_reach

CATALOG_DDL = (
    "date_time timestamp, latitude double, longitude double, depth long, magnitude double, "
    "relative_location string, province string, id long, location_point string"
)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def made_up_catalog(n: int, seed: int):
    """Random events packed into a small area and a few days so that links,
    chains and isolated events all occur; some share a place, some a time."""
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        lat = round(10 + rng.random() * 1.5, 2)
        lon = round(120 + rng.random() * 1.5, 2)
        when = t0 + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        prov = rng.choice(["A", "B", "C", "", None])
        rows.append((when, lat, lon, 10, 2.0, "x", prov, 1000 + i, None))
    rows.append((None, 10.5, 120.5, 1, 1.0, "y", None, 5, None))  # no time: not clustered
    rows.append((t0, None, 120.5, 1, 1.0, "y", "", 6, None))  # no latitude: ignored by both
    rows.append(rows[0][:7] + (7, None))  # same place and time as the first event
    return rows


def brute_clusters(rows):
    pts = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    n = len(pts)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            close = haversine(pts[i][1], pts[i][2], pts[j][1], pts[j][2]) <= 20.0
            if close and abs((pts[i][0] - pts[j][0]).total_seconds()) <= 48 * 3600:
                parent[find(i)] = find(j)
    df = pd.DataFrame({"id": [p[7] for p in pts], "root": [find(i) for i in range(n)]})
    df["cluster_id"] = df.groupby("root").id.transform("min")
    df["cluster_size"] = df.groupby("root").id.transform("size")
    return {r.id: (r.cluster_id, r.cluster_size) for r in df.itertuples()}


def test_event_clusters_match_brute_force(spark):
    rows = made_up_catalog(300, seed=7)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in event_clusters(spark.createDataFrame(rows, CATALOG_DDL)).collect()}
    assert got == brute_clusters(rows)


def test_nodes_meet_once_and_are_copied_to_few_blocks(spark):
    rng = random.Random(3)
    cells = sorted({tuple(rng.randrange(-12, 12) for _ in range(4)) for _ in range(400)})
    nodes = spark.createDataFrame([(*cell, i) for i, cell in enumerate(cells)], "_cx long, _cy long, _cz long, _ct long, _node long")
    got = sorted(tuple(sorted(r)) for r in meeting_nodes(nodes, 2).select("a_node", "b_node").collect())
    near = [(i, j) for j, b in enumerate(cells) for i, a in enumerate(cells[:j]) if all(abs(x - y) <= 2 for x, y in zip(a[:3], b)) and abs(a[3] - b[3]) <= 1]
    assert got == sorted(near) and near
    # 249 cells in reach would be a row each.
    assert with_blocks_in_reach(nodes, 2).count() < 8 * len(cells)


def test_province_from_coordinates_matches_brute_force(spark):
    rows = made_up_catalog(300, seed=11)
    got = {r["id"]: (r["predicted_province"], r["distance_km"]) for r in province_from_coordinates(spark.createDataFrame(rows, CATALOG_DDL)).collect()}
    located = [r for r in rows if r[1] is not None and r[2] is not None]
    labels = [r for r in located if r[6] not in (None, "")]
    targets = [r for r in located if r[6] in (None, "")]
    lab_lat = np.array([r[1] for r in labels])
    lab_lon = np.array([r[2] for r in labels])
    assert len(got) == len(targets)
    for t in targets:
        d = haversine(t[1], t[2], lab_lat, lab_lon)
        best = d.min()
        winner = min((labels[i][7], labels[i][6]) for i in np.flatnonzero(d == best))
        assert got[t[7]][0] == winner[1]
        assert math.isclose(got[t[7]][1], best, abs_tol=1e-9)


def _exact(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW catalog_events AS SELECT * FROM read_parquet('{os.path.join(folder, 'catalog_events.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_estimates_within_five_percent(spark, mid_dir):
    exact = dict(
        _exact(
            mid_dir,
            "SELECT coalesce(strftime(date_time AT TIME ZONE 'UTC', '%Y-%m'), 'unknown'), "
            "count(DISTINCT (date_time, latitude, longitude, depth, magnitude, relative_location)) "
            "FROM catalog_events GROUP BY 1",
        )
    )
    got = {r[0]: r[1] for r in jobs.approx_distinct_events_per_month(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantile_estimates_meet_the_rank_bound(spark, mid_dir):
    values = {}
    for prov, mag in _exact(mid_dir, "SELECT province, magnitude FROM catalog_events WHERE magnitude IS NOT NULL"):
        values.setdefault(prov, []).append(mag)
    for r in jobs.approx_magnitude_quantiles(spark, mid_dir).collect():
        mags = np.array(values[r["province"]])
        n = len(mags)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(mags.tolist())
            assert (mags <= v).sum() >= (q - 0.01) * n
            assert (mags < v).sum() <= (q + 0.01) * n


def hot_spot_catalog(seed: int):
    """Made-up catalog where one place holds most events: 3,000 events at one
    coordinate over ten days, a ring of events 10-30 km around it, and a few
    far away."""
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(3000):
        when = t0 + dt.timedelta(minutes=rng.randrange(0, 10 * 24 * 60))
        rows.append((when, 12.0, 122.0, 5, 1.5, "hot", "H", 10_000 + i, None))
    for i in range(200):
        ang = rng.random() * 2 * math.pi
        dist_deg = (10 + rng.random() * 20) / 111.2
        when = t0 + dt.timedelta(hours=rng.randrange(-48, 14 * 24))
        rows.append((when, round(12.0 + dist_deg * math.sin(ang), 2), round(122.0 + dist_deg * math.cos(ang), 2), 5, 1.5, "ring", "R", 20_000 + i, None))
    for i in range(50):
        when = t0 + dt.timedelta(hours=rng.randrange(0, 30 * 24))
        rows.append((when, round(rng.uniform(5, 20), 2), round(rng.uniform(116, 127), 2), 5, 1.5, "far", "F", 30_000 + i, None))
    return rows


def brute_clusters_fast(rows):
    pts = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    lat = np.array([p[1] for p in pts])
    lon = np.array([p[2] for p in pts])
    t = np.array([p[0].timestamp() for p in pts])
    n = len(pts)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        near = np.flatnonzero((haversine(lat[i], lon[i], lat, lon) <= 20.0) & (np.abs(t - t[i]) <= 48 * 3600))
        for j in near:
            ri, rj = find(i), find(int(j))
            if ri != rj:
                parent[ri] = rj
    df = pd.DataFrame({"id": [p[7] for p in pts], "root": [find(i) for i in range(n)]})
    df["cluster_id"] = df.groupby("root").id.transform("min")
    df["cluster_size"] = df.groupby("root").id.transform("size")
    return {r.id: (r.cluster_id, r.cluster_size) for r in df.itertuples()}


def test_event_clusters_with_a_hot_spot(spark):
    rows = hot_spot_catalog(seed=3)
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in event_clusters(spark.createDataFrame(rows, CATALOG_DDL)).collect()}
    assert got == brute_clusters_fast(rows)
