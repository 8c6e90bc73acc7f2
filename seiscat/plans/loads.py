"""End-to-end loads over one deployment folder.

A deployment folder holds::

    landing/            CSV snapshots, one per scrape
    staging/{run}/      cleaned rows of one run (Parquet, replaced on rerun)
    staging__attempts/  rows on their way to a staging table
    rejects/{run}/      pages without an event table and short rows
    attempts/{run}/     a backfill's newest fetch of every archive month
    months/{run}/       a backfill's report: every month loaded, or why not
    retries/            archive months that need another fetch, and when
    catalog/            the event catalog, partitioned by event_month

Every step reads what the previous one wrote, so a failed step can be rerun
alone: ``scrape_latest_bulletin``, ``transform_step`` and ``merge_step`` make up a
daily load in separately started steps. A load in one go stages to a folder of
its own, so overlapping runs do not overwrite each other's staging rows. Parsed pages are written once per run:
the parser runs on executors and its output feeds rows, rejects and checks.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.functions.naming import snapshot_name
from seiscat.operators.catalog import missing_keys, dedupe_staging
from seiscat.operators.cleaning import clean_bulletin
from seiscat.operators.fetches import (
    last_fetched_period,
    latest_bulletin_fetch,
    month_attempts,
    month_report,
    months_to_retry,
    skip_failed_pages,
)
from seiscat.schemas import CLEAN_KEY, RAW_FIELDS
from seiscat.session import ScratchFolders, ensure_utc, path_exists, write_marker
from seiscat.sources.catalog_store import CatalogStore, overwrite_staging
from seiscat.sources.html_tables import (
    event_rows_from_parsed,
    extract_tables,
    extraction_summary,
    page_extract_rejects,
)
from seiscat.sources.snapshots import read_snapshot_csv, write_snapshot


log = logging.getLogger(__name__)

# The staging table that separately started steps share, and what marks it as
# complete, or as about to be replaced.
CURRENT = "current"
STAGED = "_STAGED"
REPLACING = "_REPLACING"


class ScrapeError(RuntimeError):
    """The page a run depends on could not be fetched or has no event table."""


class StepError(RuntimeError):
    """A step was started before the one that it continues had finished."""


class Deployment:
    """Paths of one deployment folder, and the file format of its staging tables."""

    def __init__(self, spark: SparkSession, root: str, staging_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_format = staging_format
        self.landing = f"{self.root}/landing"
        self.catalog = CatalogStore(spark, f"{self.root}/catalog")

    def staging(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}"

    def rejects(self, run_id: str) -> str:
        return f"{self.root}/rejects/{run_id}"

    def parsed(self, run_id: str) -> str:
        return f"{self.root}/parsed/{run_id}"

    def attempts(self, run_id: str) -> str:
        return f"{self.root}/attempts/{run_id}"

    def months(self, run_id: str) -> str:
        return f"{self.root}/months/{run_id}"

    def month_report(self, run_id: str) -> DataFrame:
        """What a backfill did with every archive month."""
        return self.spark.read.parquet(self.months(run_id))


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def _parse_once(dep: Deployment, pages: DataFrame, run_id: str) -> DataFrame:
    """Run the HTML parser over the pages once and keep its output."""
    path = dep.parsed(run_id)
    extract_tables(pages).write.mode("overwrite").parquet(path)
    return dep.spark.read.parquet(path)


def _write_rejects(dep: Deployment, parsed: DataFrame, run_id: str, strict: bool) -> int:
    rejects = page_extract_rejects(parsed)
    path = dep.rejects(run_id)
    rejects.write.mode("overwrite").parquet(path)
    n = dep.spark.read.parquet(path).count()
    if strict and n:
        raise ScrapeError(f"{n} extraction rejects (see {path})")
    return n


def scrape_latest_bulletin(dep: Deployment, pages: DataFrame, run_id: str | None = None, strict: bool = False) -> str:
    """Land the newest latest-bulletin fetch as a snapshot; returns its path.

    Fails, writing nothing to the landing folder, when that fetch is not a
    200 with a body or its page has no event table.
    """
    ensure_utc(dep.spark)
    run_id = run_id or new_run_id()
    newest = latest_bulletin_fetch(pages).collect()
    if not newest:
        raise ScrapeError("no fetch of the latest-bulletin page")
    fetch = newest[0]
    if fetch["status"] != 200 or not fetch["has_html"]:
        raise ScrapeError(f"latest-bulletin fetch {fetch['fetch_id']} failed with status {fetch['status']}")
    page = pages.filter(F.col("fetch_id") == F.lit(fetch["fetch_id"]))
    parsed = _parse_once(dep, page, run_id)
    status = parsed.filter(F.col("row_seq").isNull()).select("found").collect()
    if not status or not status[0]["found"]:
        raise ScrapeError(f"latest-bulletin fetch {fetch['fetch_id']} has no event table")
    _write_rejects(dep, parsed, run_id, strict)
    name = dep.spark.range(1).select(snapshot_name(F.lit(fetch["fetched_at"]))).first()[0]
    target = f"{dep.landing}/{name}"
    rows = event_rows_from_parsed(parsed)
    write_snapshot(rows.sortWithinPartitions("fetch_id", "row_seq"), target)
    return target


def note_attempts(spark: SparkSession, manifest: DataFrame, pages: DataFrame, path: str) -> DataFrame:
    """Write every month's newest attempt to ``path`` and read it back.

    Spark then knows the size of this small table and sends it to the pages
    when they are joined, instead of shuffling page bodies.
    """
    month_attempts(manifest, pages).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pages_of_months(pages: DataFrame, kept: DataFrame) -> DataFrame:
    """The fetched pages of the kept months."""
    return pages.join(kept.select("fetch_id", "page_seq"), ["fetch_id", "page_seq"], "left_semi")


def scrape_archive_months(
    dep: Deployment,
    manifest: DataFrame,
    pages: DataFrame,
    run_ts=None,
    run_id: str | None = None,
    strict: bool = False,
) -> str | None:
    """Land every successfully fetched archive month as one snapshot.

    Months whose newest fetch failed are skipped. The snapshot is named from
    the run time with the year and month of the last fetched period; when no
    month succeeded nothing is landed and ``None`` is returned.
    """
    ensure_utc(dep.spark)
    run_id = run_id or new_run_id()
    attempts = note_attempts(dep.spark, manifest, pages, dep.attempts(run_id))
    kept = skip_failed_pages(attempts)
    parsed = _parse_once(dep, pages_of_months(pages, kept), run_id)
    _write_rejects(dep, parsed, run_id, strict)
    label = last_fetched_period(kept).collect()
    if not label:
        return None
    if run_ts is None:
        run_ts = attempts.filter("ok").agg(F.max("fetched_at")).first()[0]
    rows = event_rows_from_parsed(parsed).join(kept.select("fetch_id", "page_seq"), "fetch_id")
    name = dep.spark.range(1).select(
        snapshot_name(F.lit(run_ts), F.lit(label[0]["year"]), F.lit(label[0]["month"]))
    ).first()[0]
    target = f"{dep.landing}/{name}"
    write_snapshot(rows.sortWithinPartitions("page_seq", "row_seq"), target)
    return target


def report_months(dep: Deployment, run_id: str) -> DataFrame:
    """Write what the run did with every archive month, before its merge.

    New events are keys of the month's rows that the catalog lacks so far; a
    key found in two months counts in both.
    """
    parsed = dep.spark.read.parquet(dep.parsed(run_id))
    # An empty cell lands as an empty CSV field, which reads back as NULL.
    cells = event_rows_from_parsed(parsed).select("fetch_id", *[F.nullif(c, F.lit("")).alias(c) for c in RAW_FIELDS])
    keys = clean_bulletin(cells, keep=["fetch_id"]).select("fetch_id", *CLEAN_KEY).distinct()
    # Only the months of the fetched events can hold them already.
    months = dep.catalog.batch_months(dep.catalog.months_of(keys))
    new_events = missing_keys(keys, dep.catalog.read_months(months)).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_new_events"))
    report = month_report(dep.spark.read.parquet(dep.attempts(run_id)), extraction_summary(parsed), new_events)
    report.write.mode("overwrite").parquet(dep.months(run_id))
    return dep.month_report(run_id)


def stage_snapshot(dep: Deployment, snapshot_path: str, run_id: str) -> DataFrame:
    """Clean one landed snapshot and replace this run's staging table with it."""
    ensure_utc(dep.spark)
    raw = read_snapshot_csv(dep.spark, snapshot_path)
    return stage_rows(dep, raw, run_id)


def stage_rows(dep: Deployment, raw: DataFrame, run_id: str) -> DataFrame:
    """Clean raw records and overwrite the run's staging table; read it back.

    Rows are first written to a folder that no other attempt uses: when a write
    breaks off, some of its tasks may still run while the step is repeated. The
    table is marked as being replaced before, and as complete last. Overwriting
    removes both marks with the old rows.
    """
    path, scratch = dep.staging(run_id), ScratchFolders(dep.spark)
    write_marker(dep.spark, f"{path}/{REPLACING}")
    clean = clean_bulletin(raw)
    attempt = scratch.new(f"{dep.root}/staging__attempts", run_id)
    overwrite_staging(clean, attempt, dep.staging_format)
    overwrite_staging(dep.spark.read.schema(clean.schema).format(dep.staging_format).load(attempt), path, dep.staging_format)
    write_marker(dep.spark, f"{path}/{STAGED}")
    scratch.remove(attempt)
    return dep.spark.read.format(dep.staging_format).load(path)


def merge_staging(dep: Deployment, staged: DataFrame, run_id: str) -> int:
    """Insert the staging table's unseen keys into the catalog; returns the count."""
    dep.catalog.create()
    return dep.catalog.merge_keep(dedupe_staging(staged), run_id)


def daily_load(dep: Deployment, pages: DataFrame, run_id: str | None = None, strict: bool = False) -> DataFrame:
    """Newest latest-bulletin page → snapshot → staging → catalog.

    A failed fetch raises before anything is written, leaving staging and
    catalog unchanged. Rerunning the same day inserts nothing new.
    """
    run_id = run_id or new_run_id()
    snapshot = scrape_latest_bulletin(dep, pages, run_id, strict)
    staged = stage_snapshot(dep, snapshot, run_id)
    merge_staging(dep, staged, run_id)
    return dep.catalog.read()


def backfill_load(
    dep: Deployment, manifest: DataFrame, pages: DataFrame, run_ts=None, run_id: str | None = None, strict: bool = False
) -> DataFrame:
    """All archive months → one snapshot → staging → catalog.

    Failed months are skipped; ``dep.month_report(run_id)`` accounts for every
    month.
    """
    run_id = run_id or new_run_id()
    dep.catalog.create()
    snapshot = scrape_archive_months(dep, manifest, pages, run_ts, run_id, strict)
    report_months(dep, run_id)
    if snapshot is not None:
        staged = stage_snapshot(dep, snapshot, run_id)
        merge_staging(dep, staged, run_id)
    return dep.catalog.read()


def bootstrap_catalog(dep: Deployment, manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """A new catalog: the backfill, then the first daily load.

    A daily load that fails is logged and leaves the backfill's catalog.
    """
    catalog = backfill_load(dep, manifest, pages)
    try:
        return daily_load(dep, pages)
    except ScrapeError as failure:
        log.warning("daily load failed, catalog unchanged: %s", failure)
        return catalog


def read_landed(dep: Deployment, snapshot_path: str) -> DataFrame:
    """The six raw fields of a landed snapshot as written."""
    return read_snapshot_csv(dep.spark, snapshot_path).select(*RAW_FIELDS)


def fetch_once(dep: Deployment, manifest: DataFrame, run_id: str, transport=None, parallelism: int | None = None) -> DataFrame:
    """Fetch the manifest's pages and keep the results under ``pages/{run}``.

    Each Spark action would otherwise repeat the requests; every later step
    reads the written copy, and failures stay as rows with status and error.
    """
    from seiscat.sources.http import DEFAULT_PARALLELISM, fetch_pages

    path = f"{dep.root}/pages/{run_id}"
    fetched = fetch_pages(manifest, transport, parallelism or DEFAULT_PARALLELISM)
    ids = F.xxhash64(F.lit(run_id), F.col("url"), F.col("page_seq"))
    fetched.withColumns({"fetch_id": ids, "has_html": F.col("html").isNotNull()}).write.mode("overwrite").parquet(path)
    return dep.spark.read.parquet(path)


def note_retries(dep: Deployment, manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace the table of archive months that need another fetch; read it back."""
    path = f"{dep.root}/retries"
    months_to_retry(manifest, pages).write.mode("overwrite").parquet(path)
    return dep.spark.read.parquet(path)


def retry_due_months(dep: Deployment, manifest: DataFrame, now: dt.datetime, transport=None) -> DataFrame:
    """Fetch again the archive months that are due by ``now``, and no others.

    Months never fetched are due at once. All fetches so far lie below
    ``pages/``; the table of months to retry is updated from them afterwards
    and returned.
    """
    retries = dep.spark.read.parquet(f"{dep.root}/retries")
    due = retries.filter(F.col("due_at").isNull() | (F.col("due_at") <= F.lit(now))).select("page_seq")
    fetch_once(dep, manifest.join(due, "page_seq", "left_semi"), new_run_id(), transport)
    return note_retries(dep, manifest, dep.spark.read.parquet(f"{dep.root}/pages/*"))


def backfill_from_web(
    dep: Deployment, years: list[str], months: list[str], template: str, transport=None, run_id: str | None = None
) -> DataFrame:
    """Historical run from the archive: build the manifest from the year and
    month lists, fetch every month in parallel, then ``backfill_load``."""
    from seiscat.sources.http import archive_manifest

    run_id = run_id or new_run_id()
    manifest = archive_manifest(dep.spark, years, months, template)
    pages = fetch_once(dep, manifest, run_id, transport)
    return backfill_load(dep, manifest, pages, run_id=run_id)


def fetch_latest_bulletin(dep: Deployment, url: str, run_id: str, transport=None) -> DataFrame:
    """Fetch the live bulletin page."""
    manifest = dep.spark.createDataFrame(
        [(None, None, None, url)], "page_seq long, year string, month string, url string"
    )
    return fetch_once(dep, manifest, run_id, transport, parallelism=1)


def daily_from_web(dep: Deployment, url: str, transport=None, run_id: str | None = None) -> DataFrame:
    """Daily run from the live bulletin page: fetch it, then ``daily_load``."""
    run_id = run_id or new_run_id()
    return daily_load(dep, fetch_latest_bulletin(dep, url, run_id, transport), run_id=run_id)


def scrape_from_web(dep: Deployment, url: str, transport=None) -> str:
    """Fetch the live bulletin page and land it as a snapshot; returns its path."""
    run_id = new_run_id()
    return scrape_latest_bulletin(dep, fetch_latest_bulletin(dep, url, run_id, transport), run_id)


def stage_latest_landed(dep: Deployment, run_id: str | None = None) -> DataFrame | None:
    """Transform step on the landing folder itself: the newest snapshot by
    update time (a folder of part files counts as one) is read with the
    all-text schema, cleaned and staged. Returns None when nothing has landed."""
    from seiscat.sources.snapshots import latest_snapshot, list_folder, list_snapshots

    ensure_utc(dep.spark)
    if not path_exists(dep.spark, dep.landing):
        return None
    folder = dep.landing.rsplit("/", 1)[-1] + "/"
    newest = latest_snapshot(list_snapshots(list_folder(dep.spark, dep.landing), folder)).select("snapshot").collect()
    if not newest:
        return None
    relative = newest[0][0][len(folder):].rstrip("/")
    return stage_snapshot(dep, f"{dep.landing}/{relative}", run_id or new_run_id())


def transform_step(dep: Deployment) -> DataFrame:
    """Replace the shared staging table with the newest landed snapshot."""
    staged = stage_latest_landed(dep, CURRENT)
    if staged is None:
        raise StepError(f"no snapshot has landed in {dep.landing}")
    return staged


def merge_step(dep: Deployment) -> int:
    """Merge the shared staging table into the catalog; returns the rows inserted.

    A table that was only partly written is refused.
    """
    path = dep.staging(CURRENT)
    if path_exists(dep.spark, f"{path}/{REPLACING}") or not path_exists(dep.spark, f"{path}/{STAGED}"):
        raise StepError(f"the staging table {path} is missing or incomplete; repeat the transform step")
    return merge_staging(dep, dep.spark.read.format(dep.staging_format).load(path), CURRENT)
