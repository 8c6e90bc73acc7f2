"""The landing stream: late and old snapshots, restarts and replays."""

from __future__ import annotations

import os

from seiscat.session import new_work_dir
from seiscat.sources.snapshots import write_snapshot
from seiscat.streaming import ingest

DDL = "datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string"


def test_ingest_reads_old_files_and_resumes(spark):
    work = new_work_dir(spark, "test-stream")
    landing, catalog, checkpoint = f"{work}/landing", f"{work}/catalog", f"{work}/checkpoint"
    # Made-up bulletin rows: a recent event, then a years-old one landed later
    # in a file whose modification time is also years old.
    write_snapshot(spark.createDataFrame([("05 Mar 2025 - 01:07 PM", "1", "2", "3", "4.0", "a (X)")] * 2, DDL), f"{landing}/s1.csv")
    ingest.start_incremental_ingest(ingest.landing_stream(spark, landing), catalog, checkpoint).awaitTermination()
    write_snapshot(spark.createDataFrame([("05 Mar 2019 - 01:07 PM", "1", "2", "3", "4.0", "b (Y)")], DDL), f"{landing}/s2.csv")
    old = f"{landing}/s2.csv"
    for name in os.listdir(old):
        os.utime(os.path.join(old, name), (1_500_000_000, 1_500_000_000))
    ingest.start_incremental_ingest(ingest.landing_stream(spark, landing), catalog, checkpoint).awaitTermination()
    ingest.start_incremental_ingest(ingest.landing_stream(spark, landing), catalog, checkpoint).awaitTermination()
    rows = sorted((str(r["date_time"]), r["province"], r["event_month"]) for r in spark.read.parquet(catalog).collect())
    assert rows == [("2019-03-05 13:07:00", "Y", "2019-03"), ("2025-03-05 13:07:00", "X", "2025-03")]


def test_replayed_micro_batch_inserts_nothing_twice(spark):
    from seiscat.sources.catalog_store import CatalogStore

    work = new_work_dir(spark, "test-stream")
    store = CatalogStore(spark, f"{work}/catalog").create()
    batch = spark.createDataFrame([("05 Mar 2025 - 01:07 PM", "1", "2", "3", "4.0", "a (X)")], DDL)
    merge = ingest.ingest_batch(store)
    merge(batch, 7)
    merge(batch, 7)  # the same micro-batch delivered again after a failure
    assert store.read().count() == 1
