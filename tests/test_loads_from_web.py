"""Daily and backfill runs through the fetcher, with a transport that serves
made-up pages instead of the network."""

from __future__ import annotations

import datetime as dt
import sys

from pyspark import cloudpickle

from seiscat.plans.loads import Deployment, ScrapeError, backfill_from_web, daily_from_web
from seiscat.session import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAD = (
    '<html><body><table class="MsoNormalTable"><tr><td>banner</td></tr></table>'
    '<table class="MsoNormalTable"><tr><td>legend</td></tr></table>'
    '<table class="MsoNormalTable"><tr><td colspan="6">title</td></tr>'
    "<tr><th>Time</th><th>Lat</th><th>Lon</th><th>Depth</th><th>Mag</th><th>Location</th></tr>"
)


def made_up_page(day: int, month: str) -> bytes:
    row = (
        f"<tr><td>{day:02d} {month} 2024 - 01:07 PM</td><td>14.25</td><td>121.50</td>"
        f"<td>010</td><td>2.5</td><td>006 km N 6&deg; E of Town (Alpha)</td></tr>"
    )
    return (HEAD + row + "</table></body></html>").encode("utf-8")


class FakeTransport:
    """Serves pages for January and March, a 404 for February and a
    connection failure for April."""

    def __call__(self, url: str):
        if url.endswith("2024_January.html"):
            return 200, made_up_page(5, "January"), "text/html; charset=utf-8"
        if url.endswith("2024_March.html"):
            return 200, made_up_page(7, "Mar"), "text/html"
        if url.endswith("2024_April.html"):
            raise OSError("connection refused")
        if url.endswith("/latest/"):
            return 200, made_up_page(9, "Jun"), "text/html"
        return 404, b"", "text/html"


def test_backfill_skips_failed_months_and_is_replay_safe(spark):
    dep = Deployment(spark, new_work_dir(spark, "test-web"))
    months = ["January", "February", "March", "April"]
    template = "https://bulletins.example/monthly/{year}/{year}_{month}.html"
    first = backfill_from_web(dep, ["2024"], months, template, FakeTransport())
    rows = sorted(str(r["date_time"]) for r in first.collect())
    assert rows == ["2024-01-05 13:07:00", "2024-03-07 13:07:00"]
    pages = spark.read.parquet(f"{dep.root}/pages/*").collect()
    assert {(r["month"], r["status"]) for r in pages} == {("January", 200), ("February", 404), ("March", 200), ("April", None)}
    again = backfill_from_web(dep, ["2024"], months, template, FakeTransport())
    assert again.count() == 2


def test_backfill_accounts_for_every_month(spark, capsys):
    from seiscat.__main__ import backfill, daily

    dep = Deployment(spark, new_work_dir(spark, "test-web"))
    template = "https://bulletins.example/monthly/{year}/{year}_{month}.html"
    assert backfill(dep, ["2024"], ["January", "February", "April"], template, FakeTransport()) == 0
    printed = capsys.readouterr().out.splitlines()
    assert [line.split(":")[:2] for line in printed] == [["2024 February", " http_error 404 Error for url"], ["2024 April", " no_answer OSError"]]
    rows = spark.read.parquet(f"{dep.root}/months/*").orderBy("page_seq").collect()
    assert [(r["month"], r["outcome"], r["n_rows"], r["n_short"], r["n_new_events"]) for r in rows] == [
        ("January", "loaded", 1, 0, 1),
        ("February", "http_error", 0, 0, 0),
        ("April", "no_answer", 0, 0, 0),
    ]
    assert daily(dep, "https://bulletins.example/missing/", FakeTransport()) == 1
    assert "catalog unchanged" in capsys.readouterr().err
    assert dep.catalog.read().count() == 1


def test_daily_run_and_failed_fetch(spark):
    dep = Deployment(spark, new_work_dir(spark, "test-web"))
    out = daily_from_web(dep, "https://bulletins.example/latest/", FakeTransport())
    assert [str(r["date_time"]) for r in out.collect()] == ["2024-06-09 13:07:00"]
    try:
        daily_from_web(dep, "https://bulletins.example/missing/", FakeTransport())
        raise AssertionError("a failed fetch must fail the run")
    except ScrapeError:
        pass
    assert dep.catalog.read().count() == 1


def test_backfill_with_every_month_failed_writes_nothing(spark):
    from seiscat.session import path_exists

    dep = Deployment(spark, new_work_dir(spark, "test-web"))
    template = "https://bulletins.example/monthly/{year}/{year}_{month}.html"
    out = backfill_from_web(dep, ["2024"], ["February", "April"], template, FakeTransport())
    assert out.count() == 0
    assert not path_exists(spark, dep.landing)


def test_strict_mode_fails_on_rejects(spark):
    import pytest

    from seiscat.plans.loads import scrape_archive_months

    dep = Deployment(spark, new_work_dir(spark, "test-web"))
    short = HEAD + "<tr><td>only</td><td>five</td><td>cells</td><td>in</td><td>row</td></tr></table></body></html>"
    pages = spark.createDataFrame(
        [(1, 0, "u", dt.datetime(2025, 1, 1), 200, short, None)],
        "fetch_id long, page_seq long, url string, fetched_at timestamp, status int, html string, error string",
    )
    manifest = spark.createDataFrame([(0, "2024", "January", "u")], "page_seq long, year string, month string, url string")
    with pytest.raises(ScrapeError, match="rejects"):
        scrape_archive_months(dep, manifest, pages, strict=True)
    assert scrape_archive_months(dep, manifest, pages, strict=False) is not None
