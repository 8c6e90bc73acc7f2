"""Published versions, alerts and their streams."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from seiscat.operators.versions import as_of, event_versions, longest_common, snapshot_changes
from seiscat.schemas import RAW_FIELDS
from seiscat.session import new_work_dir
from seiscat.streaming.alerts import MagnitudeAlerts, start_magnitude_alerts

TIMED = "datetime timestamp, latitude decimal(5,2), longitude decimal(5,2), depth_km int, magnitude decimal(3,1), relative_location string, published_at timestamp"
EVENT = dt.datetime(2025, 3, 5, 13, 7)


def test_versions_replay_the_snapshots(spark):
    """At any time, the versions that hold are the last statements until then."""
    pick = random.Random(6)
    at = lambda day: dt.datetime(2025, 3, 6) + dt.timedelta(days=day)
    rows = [
        (EVENT if pick.random() < 0.9 else None, Decimal(pick.randrange(3)), Decimal(1), pick.choice([None, 1, 2]), pick.choice([None, Decimal("4.0")]), pick.choice(["a", "b", None]), at(pick.randrange(8)))
        for _ in range(80)
    ]
    versions = event_versions(spark.createDataFrame(rows, TIMED)).cache()
    low = lambda value: (value is not None, value if value is not None else 0)
    for day in range(-1, 9):
        known = {}
        for row in sorted(rows, key=lambda r: (r[6], low(r[3]), low(r[4]), (r[5] is not None, r[5] or ""))):
            if row[0] and row[6] <= at(day):
                known[row[:3]] = row[3:6]
        got = {tuple(r)[:3]: tuple(r)[4:7] for r in as_of(versions, F.lit(at(day))).collect()}
        assert got == known
    numbers = [(r.latitude, r.version_no) for r in versions.orderBy("latitude", "valid_from").collect()]
    assert numbers == sorted(set(numbers))


def landed(day, *magnitudes, name="a", event="05 March 2025 - 01:07 PM"):
    """Records of one made-up file about one event."""
    time = dt.datetime(2025, 3, 5, 20) + dt.timedelta(days=day)
    return [(f"landing/{day:03d}{name}.csv", time, event, "1.00", "2.00", "003", m, "x") for m in magnitudes]


FILES = [
    landed(0, "3.9", "-"),
    landed(1, "4.1", "3.0", "4.1"),
    landed(1, "4.1", name="b"),
    landed(2, "4.3"),
    landed(3, "-"),
    landed(4, "3.2"),
    landed(30, "3.2"),
    landed(31, "4.3"),
    landed(32, "6.0", event="05 March 1999 - 01:07 PM"),
]
ALERTS = [(1, "4.1", 1), (2, "4.3", 2), (3, "3.2", 4), (4, "4.3", 31)]


def alerts_of(spark, batches):
    """Land the files in batches and run the stream anew after each."""
    schema = "path string, modification_time timestamp, " + ", ".join(f"{name} string" for name in RAW_FIELDS)
    work = new_work_dir(spark, "test-alerts")
    for files in batches:
        spark.createDataFrame([row for file in files for row in file], schema).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        start_magnitude_alerts(spark.readStream.schema(schema).parquet(f"{work}/landing"), f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return MagnitudeAlerts(spark, f"{work}/alerts")


def shown(alerts):
    rows = alerts.read().orderBy("alert_no").collect()
    return [(r.alert_no, str(r.magnitude), (r.issued_at - dt.datetime(2025, 3, 5, 20)).days) for r in rows]


def test_alerts_do_not_depend_on_batches(spark):
    assert shown(alerts_of(spark, [[file] for file in FILES])) == ALERTS
    assert shown(alerts_of(spark, [FILES])) == ALERTS
    assert shown(alerts_of(spark, [FILES[:3], FILES[3:]])) == ALERTS


def test_a_repeated_batch_raises_no_alert_twice(spark):
    alerts = alerts_of(spark, [FILES[:3], FILES[3:]])
    schema = "path string, modification_time timestamp, " + ", ".join(f"{name} string" for name in RAW_FIELDS)
    alerts.apply(spark.createDataFrame([row for file in FILES[3:] for row in file], schema), 1)
    assert shown(alerts) == ALERTS


# -- edits between snapshots ---------------------------------------------------------
def plain_common(old, new):
    """Length of the longest common subsequence by the usual table."""
    table = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i, a in enumerate(old):
        for j, b in enumerate(new):
            table[i + 1][j + 1] = table[i][j] + 1 if a == b else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_alignment_is_common_and_longest():
    pick = random.Random(9)
    for _ in range(300):
        old, new = (pick.choices("abcd", k=pick.randrange(12)) for _ in range(2))
        kept = longest_common(old, new)
        assert all(old[i] == new[j] for i, j in kept)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(kept, kept[1:]))
        assert len(kept) == plain_common(old, new)


def test_edits_turn_each_snapshot_into_the_next(spark):
    """Made-up snapshots with repeated and moved records; the third is empty of news."""
    pick = random.Random(10)
    record = lambda name: (f"t{name}", "1", "2", None, pick.choice(["3.0", "3.1"]), "x")
    lists = [[record(pick.randrange(9)) for _ in range(pick.randrange(1, 14))] for _ in range(5)]
    lists.insert(2, lists[1])
    rows = [(f"landing/{day}.csv", line, *fields) for day, listed in enumerate(lists) for line, fields in enumerate(listed)]
    at = lambda day: dt.datetime(2025, 3, 6) + dt.timedelta(days=day)
    schema = "path string, line_no long, " + ", ".join(f"{name} string" for name in RAW_FIELDS)
    files = spark.createDataFrame([(f"landing/{day}.csv", at(day)) for day in range(len(lists))], "path string, published_at timestamp")
    edits = snapshot_changes(spark.createDataFrame(rows, schema), files).collect()
    for day in range(1, len(lists)):
        own = [e for e in edits if e.published_at == at(day)]
        gone, come = ({e[side].line_no: tuple(e[side])[2:] for e in own if e[side]} for side in ("old", "new"))
        left = [fields for line, fields in enumerate(lists[day - 1]) if line not in gone]
        assert left == [fields for line, fields in enumerate(lists[day]) if line not in come]
        assert len(left) == plain_common(lists[day - 1], lists[day])
        assert all((e.change == "changed") == bool(e.old and e.new) and (not (e.old and e.new) or e.old.datetime == e.new.datetime) for e in own)
    assert {e.published_at for e in edits} == {at(day) for day in (1, 3, 4, 5)}
    assert {e.change for e in edits} == {"added", "removed", "changed"}


def test_whole_records_are_shuffled_twice_at_most(spark, capsys):
    rows = spark.createDataFrame([("landing/1.csv", 1, *"abcdef")], "path string, line_no long, " + ", ".join(f"{name} string" for name in RAW_FIELDS))
    snapshot_changes(rows, spark.createDataFrame([("landing/1.csv", dt.datetime(2025, 3, 6))], "path string, published_at timestamp")).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    whole = [columns for columns in shuffled if re.search(r"\b(relative_location|record|old)#", columns)]
    assert 0 < len(whole) <= 2
