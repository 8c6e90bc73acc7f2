"""Physical plans: what runs where, and what reaches the Parquet scan."""

from __future__ import annotations

from seiscat import jobs
from seiscat.operators.catalog import dedupe_staging, new_keys_for_catalog
from seiscat.operators.cleaning import clean_bulletin
from seiscat.session import new_work_dir
from seiscat.sources.catalog_store import CatalogStore
from seiscat.sources.tables import read_table


def plan(df) -> str:
    """The formatted physical plan, with full scan details."""
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_cleaning_is_one_codegen_stage_without_python_or_shuffle(spark, small_dir):
    p = plan(clean_bulletin(read_table(spark, small_dir, "snapshot_rows")))
    assert "Exchange" not in p
    assert "Python" not in p
    assert "* Project" in p  # the projection runs inside whole-stage code generation


def test_landing_filter_and_columns_reach_the_scan(spark, small_dir):
    p = plan(jobs.dedupe_staging(spark, small_dir))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,landing/)]" in p
    assert "line_no" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_merge_reads_only_the_batch_months(spark, small_dir):
    store = CatalogStore(spark, f"{new_work_dir(spark, 'test-plan')}/catalog").load_from(
        read_table(spark, small_dir, "catalog_events")
    )
    batch = dedupe_staging(clean_bulletin(jobs.landing_rows(spark, small_dir).limit(5)))
    current = store.read_months(["2025-01", "unknown"])
    p = plan(new_keys_for_catalog(batch, current))
    scan = [block for block in p.split("\n\n") if "Scan parquet" in block and "event_month" in block]
    assert scan and "PartitionFilters: [event_month" in scan[0] and "IN (2025-01,unknown)]" in scan[0]
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    df = jobs.largest_events_per_province(spark, small_dir)
    assert "WindowGroupLimit" in plan(df)


def test_newest_fetch_uses_an_aggregate_not_a_window(spark, small_dir):
    p = plan(jobs.latest_fetch_per_page(spark, small_dir))
    assert "Window" not in p


def _partial_before_exchange(p: str) -> bool:
    """Some aggregate runs below a shuffle, i.e. map-side before it."""
    tree = p.split("== Physical Plan ==")[1].split("\n\n")[0].splitlines()
    for i, line in enumerate(tree):
        if "Exchange" in line and "BroadcastExchange" not in line:
            if any("Aggregate" in below for below in tree[i + 1 :]):
                return True
    return False


def test_staging_dedupe_combines_repeats_before_the_shuffle(spark, small_dir):
    p = plan(jobs.dedupe_staging(spark, small_dir))
    assert _partial_before_exchange(p)


def test_catalog_keys_are_combined_before_the_anti_join(spark, small_dir):
    batch = dedupe_staging(clean_bulletin(jobs.landing_rows(spark, small_dir)))
    p = plan(new_keys_for_catalog(batch, read_table(spark, small_dir, "catalog_events")))
    assert "LeftAnti" in p
    assert _partial_before_exchange(p)


def test_page_bodies_are_not_shuffled(spark, small_dir):
    p = plan(jobs.union_archive_rows(spark, small_dir))
    parse = [i for i, line in enumerate(p.splitlines()) if "MapInPandas" in line][0]
    below = p.split("\n\n")[0].splitlines()[parse:]
    assert not [line for line in below if "Exchange" in line and "BroadcastExchange" not in line]
