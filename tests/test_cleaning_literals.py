"""Literal edge cases for each cleaning function, on rows built in the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seiscat.functions import cleaning as C
from seiscat.operators.cleaning import clean_bulletin


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("\u00a0\t a b \r\n", "a b"),
        ("a\u00a0b", "a\u00a0b"),
        ("\u2003x\u3000", "x"),
        ("\x1cy\x1f", "y"),
        ("", ""),
        (None, None),
    ],
)
def test_strip_cell_text(spark, raw, expected):
    assert one(spark, C.strip_cell_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("05 Mar 2024", "05 March 2024"),
        ("Jan-Feb March MAR Sept", "January-February March MAR Sept"),
        ("Janu May mar", "Janu May mar"),
        ("Sep", "September"),
        (None, None),
    ],
)
def test_expand_month_names(spark, raw, expected):
    assert one(spark, C.expand_month_names, raw) == expected
    # Expanding twice changes nothing more.
    assert one(spark, lambda c: C.expand_month_names(C.expand_month_names(c)), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("05 March 2024 - 01:07 PM", dt.datetime(2024, 3, 5, 13, 7)),
        ("05 Mar 2024 - 12:00 AM", dt.datetime(2024, 3, 5, 0, 0)),
        ("29 Feb 2024 - 12:00 PM", dt.datetime(2024, 2, 29, 12, 0)),
        ("5 March 2024 - 01:07 PM", None),
        ("05 Sept 2024 - 01:07 PM", None),
        ("31 February 2024 - 01:07 PM", None),
        ("05 March 2024 - 13:07 PM", None),
        ("05 March 2024 - 1:07 PM", None),
        ("05 March 2024 -  01:07 PM", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, raw, expected):
    got = one(spark, lambda c: C.parse_event_time(C.expand_month_names(c)), raw)
    assert got == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("12.345", "12.35"), ("-12.345", "-12.35"), ("500", "500.00"), ("999.995", None), ("-", None), ("", None)],
)
def test_cast_coordinate(spark, raw, expected):
    got = one(spark, C.cast_coordinate, raw)
    assert got == (Decimal(expected) if expected else None)


@pytest.mark.parametrize("raw, expected", [("4.45", "4.5"), ("2.5", "2.5"), ("99.95", None), ("-", None)])
def test_cast_magnitude(spark, raw, expected):
    got = one(spark, C.cast_magnitude, raw)
    assert got == (Decimal(expected) if expected else None)


@pytest.mark.parametrize(
    "raw, expected",
    [("007", 7), ("010", 10), ("-3", None), ("10.0", None), ("12.5", None), ("<001", None), ("99999999999", None), ("10\n", None), (None, None)],
)
def test_guard_depth(spark, raw, expected):
    assert one(spark, C.guard_depth, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("a\r\n\t  b", "a b"),
        ("a\nb", "ab"),
        ("a\u00a0\u00a0b", "a\u00a0\u00a0b"),
        ("x (P)  ", "x (P) "),
    ],
)
def test_clean_location(spark, raw, expected):
    out = one(spark, C.clean_location, raw)
    assert out == expected
    assert "  " not in out


@pytest.mark.parametrize(
    "location, expected",
    [
        ("Town (Alpha) (Beta)", "Alpha"),
        ("Town (Alpha (Beta))", "Alpha (Beta"),
        ("Town", ""),
        (None, None),
        ("Isle (Municipality Of Sarangani) (Davao Occidental)", "Davao Occidental"),
        ("Isle (Municipality of Sarangani)", "Municipality of Sarangani"),
        ("Town (Sarangani)", "Sarangani"),
    ],
)
def test_province(spark, location, expected):
    assert one(spark, lambda c: C.correct_province(C.extract_province(c)), location) == expected


def test_clean_bulletin_keeps_every_row_and_nulls_only_bad_fields(spark):
    rows = [
        # Made-up bulletin rows, including an all-NULL record and a repeat.
        ("p", 1, "05 Mar 2024 - 01:07 PM", "14.25", "121.50", "<001", "2.5", "006\r\n\t  km N 6\u00b0 E of Town (Alpha)"),
        ("p", 2, "unknown", "-", "121.50", "012", "99.95", "Town"),
        ("p", 3, None, None, None, None, None, None),
        ("p", 4, "05 Mar 2024 - 01:07 PM", "14.25", "121.50", "<001", "2.5", "006\r\n\t  km N 6\u00b0 E of Town (Alpha)"),
    ]
    raw = spark.createDataFrame(
        rows, "path string, line_no long, datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string"
    )
    out = {r["line_no"]: r for r in clean_bulletin(raw).collect()}
    assert len(out) == 4
    assert out[1]["datetime"] == dt.datetime(2024, 3, 5, 13, 7)
    assert out[1]["depth_km"] is None and out[1]["magnitude"] == Decimal("2.5")
    assert out[1]["relative_location"] == "006 km N 6\u00b0 E of Town (Alpha)" and out[1]["province"] == "Alpha"
    assert out[2]["datetime"] is None and out[2]["latitude"] is None and out[2]["depth_km"] == 12
    assert out[2]["magnitude"] is None and out[2]["province"] == ""
    assert all(out[3][c] is None for c in ("datetime", "latitude", "relative_location", "province"))
    assert tuple(out[1])[2:] == tuple(out[4])[2:]


def test_composed_and_decomposed_letters_stay_different(spark):
    from seiscat.operators.catalog import with_key_text

    rows = [("p", 1, "Pe\u00f1a (X)"), ("p", 2, "Pen\u0303a (X)")]
    raw = spark.createDataFrame(rows, "path string, line_no long, relative_location string")
    for name in ("datetime", "latitude", "longitude", "depth_km", "magnitude"):
        raw = raw.withColumn(name, F.lit(None).cast("string"))
    ids = [r["id"] for r in with_key_text(clean_bulletin(raw)).orderBy("line_no").collect()]
    assert ids[0] != ids[1]


def test_months_are_expanded_only_as_whole_words(spark):
    cases = {
        "05 Mar 2024": "05 March 2024",
        "Jan-Feb March MAR Sept": "January-February March MAR Sept",
        "Jané éJan Jan_ Jan1 May": "Jané éJan Jan_ Jan1 May",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert [r[0] for r in df.select(C.expand_month_names("t")).collect()] == list(cases.values())


def test_numbers_need_digits_on_both_sides_of_the_point(spark):
    df = spark.createDataFrame([(t,) for t in (".5", "5.", "１.５", "5", " -7.25 ", "1e1")], "t string")
    got = [r[0] if r[0] is None else float(r[0]) for r in df.select(C.cast_coordinate("t")).collect()]
    assert got == [None, None, None, 5.0, -7.25, 10.0]
