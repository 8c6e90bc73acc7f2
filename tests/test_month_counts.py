"""The running month counts keep their distinct keys in few files a month."""

from __future__ import annotations

from pathlib import Path

from seiscat.schemas import RAW_SCHEMA
from seiscat.streaming.ingest import MonthCounts


def test_a_batch_adds_one_file_of_keys_to_a_month(spark, tmp_path):
    # Made-up records, 50 events in each of two months, each record twice.
    rows = [(f"01 {month} 2024 - 01:00 AM", f"{5 + i / 100:.2f}", "125.00", "10", "4.5", "made up") for month in ("January", "March") for i in range(50)]
    counts = MonthCounts(spark, str(tmp_path))
    # Without this Spark would join such small partitions to one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counts.apply(spark.createDataFrame(rows * 2, RAW_SCHEMA), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    months = sorted(Path(counts.keys).glob("event_month=*"))
    assert [(month.name, len(list(month.glob("part-*")))) for month in months] == [("event_month=2024-01", 1), ("event_month=2024-03", 1)]
    assert sorted(tuple(row) for row in counts.current().collect()) == [("2024-01", 100, 50), ("2024-03", 100, 50)]
