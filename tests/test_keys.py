"""Key text, ids, points and partition values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from seiscat.functions.keys import event_id, event_month, key_text, location_point
from seiscat.schemas import CLEAN_SCHEMA


def test_worked_example_id(spark):
    row = (dt.datetime(2024, 5, 30, 0, 1), Decimal("4.35"), Decimal("116.65"), 6, Decimal("2.5"),
           "006 km N 6\u00b0 E of Town 800 (NATION_0)", "NATION_0")
    df = spark.createDataFrame([row], CLEAN_SCHEMA)
    out = df.select(
        key_text("datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location").alias("k"),
        location_point("longitude", "latitude").alias("p"),
        event_month("datetime").alias("m"),
    ).withColumn("id", event_id(F.col("k"))).first()
    assert out["k"] == "2024-05-30 00:01:00|4.35|116.65|6|2.5|006 km N 6\u00b0 E of Town 800 (NATION_0)"
    assert out["id"] == 203726962765641375
    assert out["p"] == "POINT(116.65 4.35)"
    assert out["m"] == "2024-05"


def test_nulls_in_key_and_point(spark):
    df = spark.createDataFrame([(None, None, Decimal("1.00"), None, None, None, None)], CLEAN_SCHEMA)
    out = df.select(
        key_text("datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location").alias("k"),
        location_point("longitude", "latitude").alias("p"),
        event_month("datetime").alias("m"),
    ).first()
    assert out["k"] == "~|~|1.00|~|~|~"
    assert out["p"] is None
    assert out["m"] == "unknown"


def test_ids_ignore_partitioning(spark):
    rows = [(dt.datetime(2024, 1, 1, i % 24, 0), Decimal("1.00"), Decimal("2.00"), i, Decimal("1.0"), f"loc {i}", "x") for i in range(200)]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    k = key_text("datetime", "latitude", "longitude", "depth_km", "magnitude", "relative_location")
    a = sorted(r[0] for r in df.repartition(1).select(event_id(k)).collect())
    b = sorted(r[0] for r in df.repartition(7).select(event_id(k)).collect())
    assert a == b and all(0 <= x < 2**60 for x in a)
