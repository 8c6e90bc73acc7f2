"""Loads in separately started steps, and archive months fetched again when due."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from seiscat.__main__ import step
from seiscat.operators.fetches import months_to_retry
from seiscat.plans import loads
from seiscat.plans.loads import Deployment, StepError, merge_step, note_retries, retry_due_months, transform_step
from seiscat.session import data_file_sizes, new_work_dir
from seiscat.sources.http import archive_manifest
from tests.test_loads_from_web import FakeTransport, made_up_page

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_steps_continue_from_stored_data(spark, capsys):
    root = new_work_dir(spark, "test-steps")
    start = lambda: Deployment(spark, root, staging_format="orc")
    assert step(start(), "transform") == 1
    assert step(start(), "merge") == 1
    assert step(start(), "scrape", "https://bulletins.example/missing/", FakeTransport()) == 1
    assert step(start(), "scrape", "https://bulletins.example/latest/", FakeTransport()) == 0
    assert step(start(), "transform") == 0
    assert spark.read.orc(f"{root}/staging/{loads.CURRENT}").count() == 1
    assert step(start(), "merge") == 0
    assert step(start(), "merge") == 0
    out, err = capsys.readouterr()
    assert out.splitlines()[1:] == ["staged 1 records", "merged 1 new events", "merged 0 new events"]
    assert "no snapshot has landed" in err and "repeat the transform step" in err
    assert start().catalog.read().count() == 1


def test_a_staging_table_that_broke_off_is_not_merged(spark):
    dep = Deployment(spark, new_work_dir(spark, "test-steps"))
    snapshot = loads.scrape_from_web(dep, "https://bulletins.example/latest/", FakeTransport())
    transform_step(dep)
    failing = loads.read_landed(dep, snapshot).withColumn("magnitude", F.raise_error(F.lit("broken off for the test")).cast("string"))
    with pytest.raises(Exception, match="broken off"):
        loads.stage_rows(dep, failing, loads.CURRENT)
    with pytest.raises(StepError):
        merge_step(dep)
    assert not dep.catalog.exists()
    transform_step(dep)
    assert merge_step(dep) == 1


def test_a_write_that_breaks_off_never_touches_the_staging_folder(spark):
    """Its tasks may run on while the step is repeated, and would disturb the next write there."""
    dep = Deployment(spark, new_work_dir(spark, "test-steps"))
    snapshot = loads.scrape_from_web(dep, "https://bulletins.example/latest/", FakeTransport())
    transform_step(dep)
    failing = loads.read_landed(dep, snapshot).withColumn("magnitude", F.raise_error(F.lit("broken off for the test")).cast("string"))
    before = data_file_sizes(spark, dep.staging(loads.CURRENT))
    with pytest.raises(Exception, match="broken off"):
        loads.stage_rows(dep, failing, loads.CURRENT)
    assert before and data_file_sizes(spark, dep.staging(loads.CURRENT)) == before


MINUTE = dt.timedelta(minutes=1)


def test_when_months_are_due(spark):
    """Made-up attempts: (page_seq, fetch_id, fetched_at, status)."""
    t = dt.datetime(2024, 2, 10)
    manifest = spark.createDataFrame(
        [(0, "2024", "January", "u0"), (1, "2024", "February", "u1"), (2, "2023", "May", "u2"), (3, "2023", "June", "u3"), (4, "24", "June", "u4"), (5, "2023", "Juni", "u5"), (6, "2023", "July", "u6")],
        "page_seq long, year string, month string, url string",
    )
    attempts = [(0, 1, t, 200), (1, 2, t, 200), (4, 3, t, 200), (5, 4, t, 503)]
    attempts += [(2, 10, t, 200), (2, 12, t + MINUTE, 503), (2, 11, t + MINUTE, None), (2, 9, t, 404)]
    attempts += [(6, 100 + i, t + i * MINUTE, 404) for i in range(40)]
    pages = spark.createDataFrame([(*a, "page" if a[3] == 200 else None) for a in attempts], "page_seq long, fetch_id long, fetched_at timestamp, status int, html string").withColumn("error", F.lit(None).cast("string"))
    got = {r.page_seq: (r.reason, r.n_failures, r.due_at) for r in months_to_retry(manifest, pages).collect()}
    assert got == {
        1: ("incomplete", 0, dt.datetime(2024, 3, 1)),
        # Of attempts at one time the smaller id is the later one.
        2: ("failed", 3, t + MINUTE + 4 * MINUTE),
        3: ("never_fetched", 0, None),
        5: ("failed", 1, t + MINUTE),
        6: ("failed", 40, t + 39 * MINUTE + dt.timedelta(days=1)),
    }


class Recovered:
    """Serves every archive month."""

    def __call__(self, url: str):
        return 200, made_up_page(3, "May"), "text/html"


def test_only_due_months_are_fetched_again(spark):
    dep = Deployment(spark, new_work_dir(spark, "test-retries"))
    manifest = archive_manifest(spark, ["2024"], ["January", "February", "March", "April"], "https://bulletins.example/monthly/{year}/{year}_{month}.html")
    first = note_retries(dep, manifest, loads.fetch_once(dep, manifest, "first", FakeTransport()))
    assert {r.page_seq: r.reason for r in first.collect()} == {1: "failed", 3: "failed"}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    early = retry_due_months(dep, manifest, now - dt.timedelta(hours=1), Recovered())
    assert early.count() == 2 and spark.read.parquet(f"{dep.root}/pages/*").count() == 4
    assert retry_due_months(dep, manifest, now + dt.timedelta(hours=1), Recovered()).count() == 0
    assert spark.read.parquet(f"{dep.root}/pages/*").count() == 6
