"""Listing, choosing, writing and reading snapshots."""

from __future__ import annotations

import datetime as dt

from seiscat.session import new_work_dir
from seiscat.sources.snapshots import latest_snapshot, list_snapshots, read_snapshot_csv, write_snapshot

FILES = [
    ("landing/", dt.datetime(2025, 1, 1)),
    ("landing/2024_September_9_01_00_earthquake_data.csv", dt.datetime(2024, 10, 2)),
    ("landing/2024_October_1_01_00_earthquake_data.csv", dt.datetime(2024, 10, 1)),
    ("landing_old/2030_January_1_01_00_earthquake_data.csv", dt.datetime(2031, 1, 1)),
    ("landing/2025_May_2_14_50_earthquake_data.csv/", dt.datetime(2024, 10, 3)),
    ("landing/2025_May_2_14_50_earthquake_data.csv/_SUCCESS", dt.datetime(2030, 1, 1)),
    ("landing/2025_May_2_14_50_earthquake_data.csv/part-00000.csv", dt.datetime(2024, 10, 3)),
    ("landing/2025_May_2_14_50_earthquake_data.csv/part-00001.csv", dt.datetime(2024, 10, 3, 0, 0, 0, 1000)),
]


def files_df(spark, rows=FILES):
    return spark.createDataFrame(rows, "path string, modification_time timestamp")


def test_listing_excludes_markers_and_siblings(spark):
    paths = {r["path"] for r in list_snapshots(files_df(spark)).collect()}
    assert paths == {
        "landing/2024_September_9_01_00_earthquake_data.csv",
        "landing/2024_October_1_01_00_earthquake_data.csv",
        "landing/2025_May_2_14_50_earthquake_data.csv/part-00000.csv",
        "landing/2025_May_2_14_50_earthquake_data.csv/part-00001.csv",
    }


def test_latest_is_by_time_and_groups_folders(spark):
    out = latest_snapshot(list_snapshots(files_df(spark))).collect()
    assert len(out) == 1
    assert out[0]["snapshot"] == "landing/2025_May_2_14_50_earthquake_data.csv/"
    assert out[0]["n_files"] == 2
    older = [r for r in FILES if "May" not in r[0]]
    assert latest_snapshot(list_snapshots(files_df(spark, older))).first()["snapshot"].endswith("2024_September_9_01_00_earthquake_data.csv")


def test_ties_go_to_smaller_path_and_empty_gives_nothing(spark):
    t = dt.datetime(2025, 1, 1)
    tied = [("landing/b.csv", t), ("landing/a.csv", t)]
    assert latest_snapshot(list_snapshots(files_df(spark, tied))).first()["snapshot"] == "landing/a.csv"
    assert latest_snapshot(list_snapshots(files_df(spark, [("landing/", t)]))).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up field values chosen to stress CSV quoting.
    vals = ["a,b", 'q"uote', "line\nbreak", "cr\r\nlf", "tab\there", "  lead", "trail  ", "\\back", "ñ°", None, "", '""']
    rows = [(v, str(i), "1", "2", "3", v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string")
    target = f"{new_work_dir(spark, 'test-snapshot')}/landing/x.csv"
    write_snapshot(df, target)
    write_snapshot(df, target)  # replacing a snapshot of the same name
    back = {r["latitude"]: (r["datetime"], r["relative_location"]) for r in read_snapshot_csv(spark, target).collect()}
    assert len(back) == len(vals)
    for i, v in enumerate(vals):
        expected = None if v in (None, "") else v
        assert back[str(i)] == (expected, expected)


def test_read_with_position_numbers_records(spark):
    rows = [(f"t{i}", "1", "2", "010", "3", f"loc {i}") for i in range(5)]
    df = spark.createDataFrame(rows, "datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string")
    target = f"{new_work_dir(spark, 'test-snapshot')}/landing/y.csv"
    write_snapshot(df.coalesce(1), target)
    back = read_snapshot_csv(spark, target, with_position=True).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == [1, 2, 3, 4, 5]
    assert [r["datetime"] for r in back] == [f"t{i}" for i in range(5)]


def test_transform_writes_nothing_without_a_snapshot(spark, tmp_path):
    from seiscat import jobs

    # A made-up tables folder whose landing listing holds only a folder marker.
    files = files_df(spark, [("landing/", dt.datetime(2025, 1, 1))])
    files.write.parquet(str(tmp_path / "snapshot_files.parquet"))
    rows = spark.createDataFrame(
        [("landing_old/x.csv", 1, "05 Mar 2024 - 01:07 PM", "1", "2", "3", "4", "loc")],
        "path string, line_no long, datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string",
    )
    rows.write.parquet(str(tmp_path / "snapshot_rows.parquet"))
    out = jobs.transform_latest_snapshot(spark, str(tmp_path))
    assert out.count() == 0
    assert out.columns[:3] == ["path", "line_no", "datetime"]


def test_stage_latest_landed_picks_by_update_time(spark):
    import os

    from seiscat.plans.loads import Deployment, stage_latest_landed

    dep = Deployment(spark, new_work_dir(spark, "test-landed"))
    assert stage_latest_landed(dep) is None
    ddl = "datetime string, latitude string, longitude string, depth_km string, magnitude string, relative_location string"
    older = spark.createDataFrame([("05 Mar 2024 - 01:07 PM", "1", "2", "3", "4.0", "a (X)")], ddl)
    newer = spark.createDataFrame([("06 Mar 2024 - 01:07 PM", "1", "2", "3", "4.0", "b (Y)")] * 3, ddl)
    # Named so that the newer one sorts first by name.
    write_snapshot(newer, f"{dep.landing}/2024_October_1_01_00_earthquake_data.csv")
    write_snapshot(older, f"{dep.landing}/2024_September_9_01_00_earthquake_data.csv")
    base = dt.datetime(2025, 1, 1).timestamp()
    for name, t in (("2024_September_9_01_00_earthquake_data.csv", base), ("2024_October_1_01_00_earthquake_data.csv", base + 60)):
        folder = dep.landing.replace("file:", "") + "/" + name
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (t, t))
    staged = stage_latest_landed(dep)
    assert sorted(r["province"] for r in staged.collect()) == ["Y", "Y", "Y"]


def test_command_line_lists_every_job():
    from seiscat.__main__ import available_jobs

    jobs = available_jobs()
    assert {"clean_bulletin", "merge_catalog_keep", "event_clusters", "daily_load"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())
