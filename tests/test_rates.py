"""Completeness, changes of rate and triggering against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from seiscat.operators import rates
from seiscat.operators.rates import b_value_intervals, best_periods, completeness_map, rate_change_points, triggering_probabilities
from seiscat.sources.tables import read_table

SCHEMA = "id long, date_time timestamp, latitude double, longitude double, magnitude double, province string"


def split_cells(events, least, level=0, row=0, col=0):
    """Quarter a cell as long as each quarter holds enough events."""
    quarters = {(r, c): [] for r in (2 * row, 2 * row + 1) for c in (2 * col, 2 * col + 1)}
    for y, x, m in events:
        quarters[y * 2 ** (level + 1) // 1700, x * 2 ** (level + 1) // 1100].append((y, x, m))
    if min(map(len, quarters.values())) >= least:
        return [cell for (r, c), inside in quarters.items() for cell in split_cells(inside, least, level + 1, r, c)]
    most = max((n, m) for m, n in Counter(m for _, _, m in events).items())[1]
    return [(level, row, col, len(events), most)] if events else []


def hundredths(value, edge):
    return round(round(value, 2) * 100) - edge


@pytest.mark.parametrize("folder, least", [("small_dir", 50), ("mid_dir", 50), ("odd_dir", 3)])
def test_completeness_equals_recursive_splitting(spark, request, folder, least):
    catalog = read_table(spark, request.getfixturevalue(folder), "catalog_events")
    rows = [r for r in catalog.collect() if None not in (r.latitude, r.longitude, r.magnitude) and 0 <= r.magnitude <= 10]
    sites = [(hundredths(r.latitude, 400), hundredths(r.longitude, 11600), round(r.magnitude, 1)) for r in rows]
    want = split_cells([s for s in sites if 0 <= s[0] < 1700 and 0 <= s[1] < 1100], least)
    assert sorted(map(tuple, completeness_map(catalog, least).collect())) == sorted(want)


def test_completeness_of_one_place_and_of_nothing(spark):
    rows = [(i, None, 4.0, 116.0, 2.0 + i % 2, None) for i in range(300)] + [(900, None, 21.0, 116.0, 2.0, None), (901, None, 5.0, 126.996, 2.0, None)]
    catalog = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in completeness_map(catalog).collect()] == [(0, 0, 0, 300, 3.0)]
    assert completeness_map(catalog.limit(0)).count() == 0


def plain_periods(counts, cost):
    """All divisions, each with its total cost."""
    days = len(counts)
    found = []
    for size in range(days):
        for inner in itertools.combinations(range(1, days), size):
            cuts = [0, *inner, days]
            parts = [(sum(counts[a:b]), b - a) for a, b in zip(cuts, cuts[1:])]
            found.append((sum(cost - (n * math.log(n / d) if n else 0) for n, d in parts), cuts[:-1]))
    least = min(total for total, _ in found)
    return min((len(cuts), cuts) for total, cuts in found if total <= least + 1e-9)[1]


def test_periods_equal_trying_every_division():
    pick = random.Random(4)
    for _ in range(60):
        counts = [pick.choice([0, 0, 1, 2, 9, 30]) for _ in range(pick.randrange(1, 10))]
        cost = pick.choice([0.5, 3.0, 10.0])
        assert best_periods(np.array(counts), cost) == plain_periods(counts, cost)


def test_a_jump_in_rate_starts_a_period(spark):
    """Made-up events far apart in place, so that all are mainshocks."""
    start = dt.datetime(2018, 1, 1)
    days = [*range(0, 2922, 300), *range(2000, 2060)]
    rows = [(i, start + dt.timedelta(days=day), -80.0 + 2 * i, 10.0, 2.0, None) for i, day in enumerate(days)]
    got = sorted(map(tuple, rate_change_points(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[1])
    assert [(p, a, n) for p, a, _, n, _ in got] == [(None, dt.date(2018, 1, 1), 7), (None, dt.date(2023, 6, 24), 60), (None, dt.date(2023, 8, 23), 3)]
    assert got[0][2] == dt.date(2023, 6, 23) and got[-1][2] == dt.date(2025, 12, 31)
    assert got[1][4] == 1.0


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def plain_chances(events, rounds):
    pairs = {}
    for j in events:
        for i in events:
            days = (j[1] - i[1]).total_seconds() / 86400
            if 0 < days <= 30 and km(i, j) <= 50:
                span = 0 if days <= 1 else 1 if days <= 5 else 2
                pairs.setdefault(j[0], []).append((math.floor(i[4]), span, km(i, j) > 10))
    chances = {e[0]: [1 / (1 + len(pairs.get(e[0], [])))] * (1 + len(pairs.get(e[0], []))) for e in events}
    days = (max(e[1] for e in events) - min(e[1] for e in events)).total_seconds() / 86400
    for _ in range(rounds):
        u = sum(c[0] for c in chances.values()) / (2_300_000 * days)
        sums = Counter()
        for j, kinds in pairs.items():
            for kind, chance in zip(kinds, chances[j][1:]):
                sums[kind] += chance
        area = [math.pi * 100, math.pi * 2400]
        g = {k: total / (sum(math.floor(e[4]) == k[0] for e in events) * (1, 4, 25)[k[1]] * area[k[2]]) for k, total in sums.items()}
        for j in chances:
            parts = [u, *(g[kind] for kind in pairs.get(j, []))]
            chances[j] = [part / sum(parts) for part in parts]
    return {j: c[0] for j, c in chances.items()}


def test_chances_equal_plain_loops(spark):
    """Made-up events in a small area, copies at one time and place among them."""
    pick = random.Random(8)
    start = dt.datetime(2020, 1, 1)
    events = [(i, start + dt.timedelta(hours=pick.randrange(3000)), pick.uniform(10, 11), pick.uniform(120, 121), round(pick.uniform(1.5, 6), 1), "") for i in range(150)]
    events += [(1000 + i, *events[i][1:]) for i in range(20)] + [(2000, start, None, 120.0, 3.0, ""), (2001, None, 10.0, 120.0, 3.0, "")]
    got = {r.id: r.p_background for r in triggering_probabilities(spark.createDataFrame(events, SCHEMA), 12).collect()}
    usable = [e for e in events if None not in e and e[4] >= 2]
    want = plain_chances(usable, 12)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-12) for i in want)
    assert min(want.values()) < 0.2 < 1.0 == max(want.values())


def test_no_events_have_no_chances(spark):
    assert triggering_probabilities(spark.createDataFrame([], SCHEMA)).count() == 0
    assert rates.rate_change_points(spark.createDataFrame([], SCHEMA)).count() == 0


def test_b_value_intervals_equal_resampling_event_by_event(spark):
    random = np.random.default_rng(3)
    magnitudes = {"A": 2 + np.round(random.exponential(0.45, 400), 1), "": 2 + np.round(random.exponential(0.6, 90), 1), None: np.full(60, 2.5)}
    rows = [(p, float(m)) for p, own in magnitudes.items() for m in own]
    rows += [("few", 3.0)] * 49 + [("A", None), ("A", float("nan")), ("A", float("inf")), ("A", 1.9)]
    catalog = spark.createDataFrame(rows, "province string, magnitude double")
    got = {r.province: r for r in b_value_intervals(catalog).collect()}
    assert got.keys() == magnitudes.keys()
    for province, own in magnitudes.items():
        r = got[province]
        means = [random.choice(own, len(own)).mean() for _ in range(4000)]
        low, high = np.quantile(math.log10(math.e) / (np.array(means) - 1.95), [0.025, 0.975])
        assert r.n == len(own) and math.isclose(r.b_value, math.log10(math.e) / (own.mean() - 1.95))
        assert r.b_low == pytest.approx(low, abs=0.03) and r.b_high == pytest.approx(high, abs=0.03)
    assert {r.province: r for r in b_value_intervals(catalog.repartition(7)).collect()} == got
