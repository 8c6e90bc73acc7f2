"""Catalog merges: replay safety, untouched months and the update rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seiscat.operators.catalog import catalog_dedupe_repair, dedupe_staging
from seiscat.schemas import CATALOG_FIELDS, CLEAN_SCHEMA
from seiscat.session import child_folders, new_work_dir
from seiscat.sources import catalog_store
from seiscat.sources.catalog_store import CatalogStore

T1 = dt.datetime(2024, 3, 5, 13, 7)
T2 = dt.datetime(2024, 4, 1, 0, 0)


def clean_rows(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def catalog(spark, rows):
    schema = "date_time timestamp, latitude double, longitude double, depth long, magnitude double, relative_location string, province string, id long, location_point string"
    return spark.createDataFrame(rows, schema)


def snapshot_of(store):
    rows = [tuple(r) for r in store.read().select(*CATALOG_FIELDS, "event_month").collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_keep_inserts_unseen_keys_once(spark):
    cat = catalog(spark, [
        (T1, 14.25, 121.5, 1, 2.5, "Town (A)", "A", 1, "POINT(121.5 14.25)"),
        (T1, 14.25, 121.5, 1, 2.5, "Town (A)", "A", 2, "POINT(121.5 14.25)"),
        (T2, 1.0, 2.0, None, None, None, None, 3, None),
    ])
    store = CatalogStore(spark, f"{new_work_dir(spark, 'test-merge')}/catalog").load_from(cat)
    batch = clean_rows(spark, [
        (T1, Decimal("14.25"), Decimal("121.50"), 1, Decimal("2.5"), "Town (A)", "A"),
        (T1, Decimal("14.25"), Decimal("121.50"), 1, Decimal("2.6"), "Town (A)", "A"),
        (T1, Decimal("14.25"), Decimal("121.50"), 1, Decimal("2.6"), "Town (A)", "A"),
        (None, None, None, None, None, None, None),
    ])
    assert store.merge_keep(dedupe_staging(batch), "b1") == 2
    first = snapshot_of(store)
    assert len(first) == 5
    assert store.merge_keep(dedupe_staging(batch), "b2") == 0
    assert snapshot_of(store) == first
    months = {r[-1] for r in first}
    assert months == {"2024-03", "2024-04", "unknown"}


def test_update_replaces_and_keeps_id(spark):
    cat = catalog(spark, [
        (T1, 14.25, 121.5, 1, 2.5, "Town (A)", "A", 7, "POINT(121.5 14.25)"),
        (T1, 14.25, 121.5, 1, 2.5, "Town (A)", "A", 5, "POINT(121.5 14.25)"),
        (T2, 1.0, 2.0, 3, 1.0, "Other", "", 9, "POINT(2.0 1.0)"),
    ])
    store = CatalogStore(spark, f"{new_work_dir(spark, 'test-merge')}/catalog").load_from(cat)
    revised = clean_rows(spark, [
        (T1, Decimal("14.25"), Decimal("121.50"), 1, Decimal("3.1"), "Town (A)", "A"),
    ]).withColumn("modification_time", F.lit(dt.datetime(2025, 1, 1)))
    store.merge_update(revised, "u1")
    rows = snapshot_of(store)
    march = [r for r in rows if r[-1] == "2024-03"]
    assert len(march) == 1 and march[0][4] == 3.1 and march[0][7] == 5
    april = [r for r in rows if r[-1] == "2024-04"]
    assert april == [(T2, 1.0, 2.0, 3, 1.0, "Other", "", 9, "POINT(2.0 1.0)", "2024-04")]
    store.merge_update(revised, "u2")
    assert snapshot_of(store) == rows


class Crash(Exception):
    pass


def lose_months(monkeypatch, store):
    """Let the next swap end after the old rows are gone and before the new
    ones are in place."""

    def crash(name):
        store.spark.createDataFrame([], store.read().schema).write.mode("overwrite").partitionBy("event_month").parquet(store.path)
        raise Crash

    monkeypatch.setattr(store, "_apply", crash)


def three_events(spark):
    return catalog(spark, [
        (T1, 14.25, 121.5, 1, 2.5, "Town (A)", "A", 7, "POINT(121.5 14.25)"),
        (T1, 15.0, 121.5, 1, 2.5, "Town (A)", "A", 8, "POINT(121.5 15.0)"),
        (T1, 15.0, 121.5, 1, 2.5, "Town (A)", "A", 9, "POINT(121.5 15.0)"),
    ])


def test_an_update_after_a_crash_gets_every_row_back(spark, monkeypatch):
    path = f"{new_work_dir(spark, 'test-merge')}/catalog"
    store = CatalogStore(spark, path).load_from(three_events(spark))
    revised = clean_rows(spark, [
        (T1, Decimal("14.25"), Decimal("121.50"), 1, Decimal("3.1"), "Town (A)", "A"),
    ]).withColumn("modification_time", F.lit(dt.datetime(2025, 1, 1)))
    lose_months(monkeypatch, store)
    with pytest.raises(Crash):
        store.merge_update(revised, "u1")
    # Readers find every row meanwhile.
    assert [(r[7], r[4]) for r in snapshot_of(store)] == [(7, 3.1), (8, 2.5), (9, 2.5)]
    again = CatalogStore(spark, path)
    again.merge_update(revised, "u1")
    assert [(r[7], r[4]) for r in snapshot_of(again)] == [(7, 3.1), (8, 2.5), (9, 2.5)]


def test_a_rewrite_after_a_crash_gets_every_row_back(spark, monkeypatch):
    path = f"{new_work_dir(spark, 'test-merge')}/catalog"
    store = CatalogStore(spark, path).load_from(three_events(spark))
    lose_months(monkeypatch, store)
    with pytest.raises(Crash):
        store.rewrite(catalog_dedupe_repair)
    assert [r[7] for r in snapshot_of(store)] == [7, 8]
    again = CatalogStore(spark, path)
    again.rewrite(catalog_dedupe_repair)
    assert [r[7] for r in snapshot_of(again)] == [7, 8]


def month_batch(spark, minute):
    at = dt.datetime(2024, 3, 5, 13, minute)
    return clean_rows(spark, [(at, Decimal("14.25"), Decimal("121.50"), 1, Decimal("2.5"), "Town (A)", "A")])


def test_merges_leave_no_copies_and_compacting_leaves_one_file(spark):
    store = CatalogStore(spark, f"{new_work_dir(spark, 'test-merge')}/catalog").load_from(three_events(spark))
    for minute in range(10, 20):
        assert store.merge_keep(month_batch(spark, minute), "again") == 1
    store.merge_update(month_batch(spark, 30).withColumn("modification_time", F.lit(T2)), "u")
    assert child_folders(spark, store.staging_root) == child_folders(spark, store.swap_root) == []
    for minute in range(40, 44):
        store.merge_keep(month_batch(spark, minute), "again")
    rows = snapshot_of(store)
    assert len(rows) == 18
    assert len(store.month_files()["2024-03"]) == 5
    assert store.compact(spare_files=4) == []
    assert store.compact() == ["2024-03"]
    assert len(store.month_files()["2024-03"]) == 1
    assert snapshot_of(store) == rows
    assert store.compact() == []


def test_large_months_keep_several_files(spark, monkeypatch):
    monkeypatch.setattr(catalog_store, "FILE_BYTES", 50_000)
    many = spark.range(4000).selectExpr("timestamp'2024-03-05 13:07:00' as date_time", "id / 100 as latitude", "id / 77 as longitude", "id as depth", "1d as magnitude", "cast(id as string) as relative_location", "'' as province", "id", "'' as location_point")
    store = CatalogStore(spark, f"{new_work_dir(spark, 'test-merge')}/catalog").load_from(many)
    many.withColumn("event_month", F.lit("2024-03")).repartition(80).write.mode("append").partitionBy("event_month").parquet(store.path)
    needed = catalog_store.files_for(store.month_files()["2024-03"])
    assert store.compact() == ["2024-03"]
    assert 1 < len(store.month_files()["2024-03"]) <= needed
    assert store.read().count() == 8000


def test_a_named_catalog_shows_stored_and_merged_months(spark):
    path = f"{new_work_dir(spark, 'test-merge')}/catalog"
    name = "events_" + path.split("-")[-1].split("/")[0]
    store = CatalogStore(spark, path).declare("test_quakes", name)
    assert spark.table(store.table).count() == 0
    store.load_from(three_events(spark))
    assert spark.table(store.table).count() == 3
    late = clean_rows(spark, [(T2, None, None, None, None, None, None)])
    store.merge_keep(dedupe_staging(late), "b1")
    assert spark.table(store.table).count() == 4
    assert CatalogStore(spark, path).declare("test_quakes", name).read().count() == 4
