"""Runnable jobs over a folder of input tables, one per query.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns a DataFrame. Jobs that write (snapshots, staging,
catalog, streams) write below a fresh folder in the session's shared
checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seiscat.functions import cleaning as C
from seiscat.functions.keys import location_point as point_of
from seiscat.operators import analytics, fetches, hazard, landing, partners, provinces, rates, spatial, versions
from seiscat.operators import catalog as cat_ops
from seiscat.operators.cleaning import bad_value_quarantine as _quarantine
from seiscat.operators.cleaning import clean_bulletin as _clean
from seiscat.operators.cleaning import parse_quality_report as _quality
from seiscat.plans import loads
from seiscat.schemas import CLEAN_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from seiscat.session import bound_python_batches, ensure_utc, new_work_dir
from seiscat.sources import html_tables, http, snapshots
from seiscat.sources.catalog_store import CatalogStore
from seiscat.sources.tables import read_table

LANDING_PREFIX = "landing/"

# Cleaned records with their source position.
CLEAN_OUTPUT_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("line_no", LongType()), *CLEAN_SCHEMA.fields]
)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "snapshot_rows")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "catalog_events")


def landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the live landing folder (not sibling folders); the
    prefix filter is pushed to the Parquet scan."""
    ensure_utc(spark)
    return read_table(spark, tables_dir, "snapshot_rows").filter(F.col("path").startswith(LANDING_PREFIX))


# -- per-field cleaning ----------------------------------------------------
def expand_month_names(spark, tables_dir):
    """Raw time text with whole-word month abbreviations expanded, per stored record."""
    return _rows(spark, tables_dir).select("path", "line_no", C.expand_month_names("datetime").alias("datetime_text"))


def parse_event_time(spark, tables_dir):
    """Each record's time text parsed as a UTC timestamp (NULL unless a valid 12-hour time)."""
    expanded = _rows(spark, tables_dir).select("path", "line_no", C.expand_month_names("datetime").alias("_text"))
    return expanded.select("path", "line_no", C.parse_event_time("_text").alias("event_time"))


def cast_coordinates(spark, tables_dir):
    """Latitude and longitude text as decimal(5,2), NULL for junk or overflow."""
    return _rows(spark, tables_dir).select(
        "path", "line_no", C.cast_coordinate("latitude").alias("latitude"), C.cast_coordinate("longitude").alias("longitude")
    )


def cast_magnitude(spark, tables_dir):
    """Magnitude text as decimal(3,1), NULL for junk or overflow."""
    return _rows(spark, tables_dir).select("path", "line_no", C.cast_magnitude("magnitude").alias("magnitude"))


def guard_depth(spark, tables_dir):
    """Depth text as an int when it is all digits, else NULL."""
    return _rows(spark, tables_dir).select("path", "line_no", C.guard_depth("depth_km").alias("depth_km"))


def delete_control_chars(spark, tables_dir):
    """Location text without CR, LF and tab."""
    return _rows(spark, tables_dir).select(
        "path", "line_no", C.delete_control_chars("relative_location").alias("relative_location")
    )


def collapse_spaces(spark, tables_dir):
    """Location text with control characters deleted and space runs collapsed."""
    return _rows(spark, tables_dir).select(
        "path", "line_no", C.clean_location("relative_location").alias("relative_location")
    )


def extract_province(spark, tables_dir):
    """The first parenthesised text of the cleaned location."""
    return _rows(spark, tables_dir).select(
        "path", "line_no", C.extract_province(C.clean_location("relative_location")).alias("province")
    )


def correct_province(spark, tables_dir):
    """The extracted province with the known wrong capture patched."""
    return _rows(spark, tables_dir).select(
        "path",
        "line_no",
        C.correct_province(C.extract_province(C.clean_location("relative_location"))).alias("province"),
    )


def clean_bulletin(spark, tables_dir):
    """Every stored record typed and cleaned, with its province; no row dropped."""
    return _clean(_rows(spark, tables_dir))


def parse_quality_report(spark, tables_dir):
    """Per landed file: records, unconvertible values, empty records, rows without a province."""
    return _quality(_rows(spark, tables_dir))


def bad_value_quarantine(spark, tables_dir):
    """Stage every record, bad values as NULL, and set the records that have
    such values aside as landed; returns the latter."""
    dep = loads.Deployment(spark, new_work_dir(spark, "quarantine"))
    rows = _rows(spark, tables_dir)
    loads.stage_rows(dep, rows, "load")
    _quarantine(rows).write.mode("overwrite").parquet(f"{dep.root}/quarantine")
    return spark.read.parquet(f"{dep.root}/quarantine")


# -- keys, ids and catalog shape -------------------------------------------
def event_id(spark, tables_dir):
    """Key text and 60-bit id of every cleaned record."""
    clean = _clean(_rows(spark, tables_dir))
    return cat_ops.with_key_text(clean).select("path", "line_no", "key_text", "id")


def location_point(spark, tables_dir):
    """WKT point of every cleaned record, NULL without both coordinates."""
    clean = _clean(_rows(spark, tables_dir))
    return clean.select("path", "line_no", point_of("longitude", "latitude").alias("location_point"))


def conform_to_catalog(spark, tables_dir):
    """Cleaned records in catalog shape with id, point and month partition."""
    return cat_ops.conform_to_catalog(_clean(_rows(spark, tables_dir)))


def dedupe_staging(spark, tables_dir):
    """One cleaned landing record per six-field key."""
    return cat_ops.dedupe_staging(_clean(landing_rows(spark, tables_dir)))


def catalog_duplicate_keys(spark, tables_dir):
    """Keys stored more than once in the catalog, with their ids."""
    return cat_ops.catalog_duplicate_keys(_catalog(spark, tables_dir))


def repartition_catalog_by_month(spark, tables_dir):
    """Write the catalog partitioned by event month and read it back."""
    store = CatalogStore(spark, f"{new_work_dir(spark, 'catalog')}/catalog").load_from(_catalog(spark, tables_dir))
    return store.read()


def repair_location_points(spark, tables_dir):
    """Rebuild every point of a month-partitioned catalog copy; read it back."""
    store = CatalogStore(spark, f"{new_work_dir(spark, 'catalog')}/catalog").load_from(_catalog(spark, tables_dir))
    store.rewrite(cat_ops.repair_location_points)
    return store.read()


def catalog_dedupe_repair(spark, tables_dir):
    """Rewrite a month-partitioned catalog with one row per key; read it back."""
    store = CatalogStore(spark, f"{new_work_dir(spark, 'catalog')}/catalog").load_from(_catalog(spark, tables_dir))
    store.rewrite(cat_ops.catalog_dedupe_repair)
    return store.read()


def merge_catalog_keep(spark, tables_dir):
    """Merge every landed key into a partitioned copy of the catalog."""
    store = CatalogStore(spark, f"{new_work_dir(spark, 'catalog')}/catalog").load_from(_catalog(spark, tables_dir))
    batch = cat_ops.dedupe_staging(_clean(landing_rows(spark, tables_dir)))
    store.merge_keep(batch, "landing")
    return store.read()


def merge_catalog_update(spark, tables_dir):
    """Update-merge the landing folder, newest file winning, into a catalog copy."""
    store = CatalogStore(spark, f"{new_work_dir(spark, 'catalog')}/catalog").load_from(_catalog(spark, tables_dir))
    files = read_table(spark, tables_dir, "snapshot_files").select("path", "modification_time")
    clean = _clean(landing_rows(spark, tables_dir)).join(files, "path", "left")
    store.merge_update(clean, "landing")
    return store.read()


def create_catalog(spark, tables_dir):
    """Name a stored catalog, merge the landed events, and count its rows by
    that name per month before and after."""
    work = new_work_dir(spark, "catalog")
    store = CatalogStore(spark, f"{work}/catalog").load_from(_catalog(spark, tables_dir))
    store.declare("quakes", "events_" + work.rsplit("-", 1)[-1])

    def rows_by_month(count: str) -> DataFrame:
        path = f"{work}/{count}"
        spark.table(store.table).groupBy("event_month").agg(F.count(F.lit(1)).alias(count)).write.parquet(path)
        return spark.read.parquet(path)

    before = rows_by_month("n_before")
    store.merge_keep(cat_ops.dedupe_staging(_clean(landing_rows(spark, tables_dir))), "landing")
    after = rows_by_month("n_after")
    return after.join(before, "event_month", "left").select("event_month", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after")


# -- catalog reports ---------------------------------------------------------
def monthly_province_counts(spark, tables_dir):
    """Catalog rows, distinct events and largest magnitude per month and province."""
    return analytics.monthly_province_counts(_catalog(spark, tables_dir))


def magnitude_frequency(spark, tables_dir):
    """Events per 0.1 magnitude bin and at or above it, per year."""
    return analytics.magnitude_frequency(_catalog(spark, tables_dir))


def largest_events_per_province(spark, tables_dir):
    """The three largest events of each province."""
    return analytics.largest_events_per_province(_catalog(spark, tables_dir))


def rolling_7day_activity(spark, tables_dir):
    """Daily events per province with a trailing seven-day total."""
    return analytics.rolling_7day_activity(_catalog(spark, tables_dir))


def approx_distinct_events_per_month(spark, tables_dir):
    """HyperLogLog estimate of distinct events per month (within 5%)."""
    return analytics.approx_distinct_events_per_month(_catalog(spark, tables_dir))


def approx_magnitude_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile magnitude per province."""
    return analytics.approx_magnitude_quantiles(_catalog(spark, tables_dir))


def b_value_per_province(spark, tables_dir):
    """Maximum-likelihood Gutenberg-Richter b-value per province above Mc 2.0."""
    return analytics.b_value_per_province(_catalog(spark, tables_dir))


# -- fetch bookkeeping -------------------------------------------------------
def _pages(spark, tables_dir):
    ensure_utc(spark)
    bound_python_batches(spark)
    return read_table(spark, tables_dir, "bulletin_pages")


def _manifest(spark, tables_dir):
    return read_table(spark, tables_dir, "archive_manifest")


ARCHIVE_URL = "https://bulletins.quakewatch.invalid/monthly/{year}/{year}_{month}.html"


def archive_manifest(spark, tables_dir):
    """Every year with every month, both in their stored order, and the page of each."""

    def in_order(column: str) -> list[str]:
        first = _manifest(spark, tables_dir).groupBy(column).agg(F.min("page_seq").alias("_first"))
        return [r[0] for r in first.orderBy("_first").collect()]

    return http.archive_manifest(spark, in_order("year"), in_order("month"), ARCHIVE_URL)


def fetch_outcome_summary(spark, tables_dir):
    """Per URL: attempts, successes, HTTP and connection failures, latest outcome."""
    return fetches.fetch_outcome_summary(_pages(spark, tables_dir))


def latest_fetch_per_page(spark, tables_dir):
    """Each archive month's newest fetch attempt and whether it succeeded."""
    return fetches.latest_fetch_per_page(_manifest(spark, tables_dir), _pages(spark, tables_dir))


def skip_failed_pages(spark, tables_dir):
    """Archive months whose newest fetch succeeded."""
    return fetches.skip_failed_pages(fetches.latest_fetch_per_page(_manifest(spark, tables_dir), _pages(spark, tables_dir)))


def last_fetched_period(spark, tables_dir):
    """The last successfully fetched archive month in list order."""
    return fetches.last_fetched_period(skip_failed_pages(spark, tables_dir))


def snapshot_name(spark, tables_dir):
    """The snapshot file name each fetch lands as."""
    return fetches.snapshot_names(_pages(spark, tables_dir))


def fetch_pages(spark, tables_dir):
    """Fetch every archive month's URL; unreachable hosts come back as rows."""
    return http.fetch_pages(_manifest(spark, tables_dir), http.UrllibTransport(timeout=10.0))


# -- HTML extraction ----------------------------------------------------------
def _extracted(spark, tables_dir):
    return html_tables.extract_tables(_pages(spark, tables_dir))


def select_html_table(spark, tables_dir):
    """Per fetched page: whether the event table exists and its row count."""
    return html_tables.select_html_table(_extracted(spark, tables_dir))


def explode_table_rows(spark, tables_dir):
    """Event-table rows after the title and header, with raw cell texts."""
    return html_tables.explode_table_rows(_extracted(spark, tables_dir))


def strip_cell_text(spark, tables_dir):
    """Event-table rows with every cell stripped of Unicode white space."""
    return html_tables.strip_table_cells(html_tables.explode_table_rows(_extracted(spark, tables_dir)))


def project_cells(spark, tables_dir):
    """The six named raw fields of every event row with enough cells."""
    return html_tables.event_rows(_pages(spark, tables_dir))


def page_extract_rejects(spark, tables_dir):
    """Rejects are written beside the extracted rows and read back."""
    work = new_work_dir(spark, "extract")
    parsed_path = f"{work}/parsed"
    html_tables.extract_tables(_pages(spark, tables_dir)).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    html_tables.event_rows_from_parsed(parsed).write.mode("overwrite").parquet(f"{work}/rows")
    html_tables.page_extract_rejects(parsed).write.mode("overwrite").parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects")


def extraction_summary_per_fetch(spark, tables_dir):
    """Per fetched page: table found, rows extracted and short rows rejected."""
    return html_tables.extraction_summary(_extracted(spark, tables_dir))


def event_table_by_content(spark, tables_dir):
    """Event rows of each page's event table, found by what the tables hold."""
    path = f"{new_work_dir(spark, 'tables')}/rows"
    html_tables.all_table_rows(_pages(spark, tables_dir)).write.parquet(path)
    return html_tables.event_table_by_content(spark.read.parquet(path))


def union_archive_rows(spark, tables_dir):
    """Event rows of every successfully fetched archive month, repeats kept."""
    pages = _pages(spark, tables_dir)
    attempts = loads.note_attempts(spark, _manifest(spark, tables_dir), pages, f"{new_work_dir(spark, 'archive')}/attempts")
    kept = fetches.skip_failed_pages(attempts).select("fetch_id", "page_seq")
    rows = html_tables.event_rows(loads.pages_of_months(pages, kept))
    return rows.join(kept, "fetch_id").select("page_seq", "row_seq", *RAW_FIELDS)


# -- snapshots ----------------------------------------------------------------
def _files(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "snapshot_files").select("path", "modification_time")


def list_snapshots(spark, tables_dir):
    """Data files of the landing folder with their update times."""
    return snapshots.list_snapshots(_files(spark, tables_dir), LANDING_PREFIX)


def latest_snapshot(spark, tables_dir):
    """The newest snapshot by update time (a folder counts as one)."""
    return snapshots.latest_snapshot(snapshots.list_snapshots(_files(spark, tables_dir), LANDING_PREFIX))


def read_snapshot(spark, tables_dir):
    """Stored records of the newest snapshot as six text fields."""
    listing = snapshots.list_snapshots(_files(spark, tables_dir), LANDING_PREFIX)
    return snapshots.read_snapshot_rows(_rows(spark, tables_dir), listing)


def write_snapshot(spark, tables_dir):
    """Write every stored record as one CSV snapshot and read it back."""
    target = f"{new_work_dir(spark, 'snapshot')}/landing/snapshot_earthquake_data.csv"
    snapshots.write_snapshot(_rows(spark, tables_dir), target)
    return snapshots.read_snapshot_csv(spark, target)


# -- loads --------------------------------------------------------------------
def _deployment(spark, tables_dir, name):
    dep = loads.Deployment(spark, new_work_dir(spark, name))
    dep.catalog.load_from(_catalog(spark, tables_dir))
    return dep


def scrape_latest_bulletin(spark, tables_dir):
    """Land the newest latest-bulletin page as a snapshot and read it back."""
    dep = loads.Deployment(spark, new_work_dir(spark, "daily"))
    return loads.read_landed(dep, loads.scrape_latest_bulletin(dep, _pages(spark, tables_dir)))


def scrape_archive_months(spark, tables_dir):
    """Land every fetched archive month as one snapshot and read it back."""
    dep = loads.Deployment(spark, new_work_dir(spark, "backfill"))
    path = loads.scrape_archive_months(dep, _manifest(spark, tables_dir), _pages(spark, tables_dir))
    if path is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return loads.read_landed(dep, path)


def transform_latest_snapshot(spark, tables_dir):
    """Clean the newest landed snapshot into a replaced staging table; with no
    snapshot in the landing folder nothing is written."""
    listing = snapshots.list_snapshots(_files(spark, tables_dir), LANDING_PREFIX)
    name = snapshots.newest_snapshot_name(listing)
    if name is None:
        return spark.createDataFrame([], CLEAN_OUTPUT_SCHEMA)
    dep = loads.Deployment(spark, new_work_dir(spark, "transform"))
    raw = _rows(spark, tables_dir).filter(snapshots.snapshot_filter(name)).select("path", "line_no", *RAW_FIELDS)
    return loads.stage_rows(dep, raw, "latest")


def merge_latest_staging(spark, tables_dir):
    """Stage the newest snapshot and merge its unseen keys into a catalog copy."""
    dep = _deployment(spark, tables_dir, "merge")
    staged = loads.stage_rows(dep, read_snapshot(spark, tables_dir), "latest")
    loads.merge_staging(dep, staged, "latest")
    return dep.catalog.read()


def daily_load(spark, tables_dir):
    """Newest bulletin page to snapshot, staging and a catalog copy in one run."""
    dep = _deployment(spark, tables_dir, "daily")
    return loads.daily_load(dep, _pages(spark, tables_dir))


def backfill_load(spark, tables_dir):
    """Every archive month to one snapshot, staging and a catalog copy."""
    dep = _deployment(spark, tables_dir, "backfill")
    return loads.backfill_load(dep, _manifest(spark, tables_dir), _pages(spark, tables_dir))


def backfill_month_report(spark, tables_dir):
    """Run a backfill and return its account of every archive month."""
    dep = _deployment(spark, tables_dir, "backfill")
    loads.backfill_load(dep, _manifest(spark, tables_dir), _pages(spark, tables_dir), run_id="backfill")
    return dep.month_report("backfill")


def bootstrap_catalog(spark, tables_dir):
    """A new catalog from the archive of 2020 to 2025 and the newest bulletin."""
    dep = loads.Deployment(spark, new_work_dir(spark, "bootstrap"))
    years = [str(year) for year in range(2020, 2026)]
    manifest = _manifest(spark, tables_dir).filter(F.col("year").isin(years))
    return loads.bootstrap_catalog(dep, manifest, _pages(spark, tables_dir))


def retry_failed_months(spark, tables_dir):
    """Write the table of archive months that need another fetch, and read it back."""
    dep = loads.Deployment(spark, new_work_dir(spark, "retries"))
    return loads.note_retries(dep, _manifest(spark, tables_dir), _pages(spark, tables_dir))


# -- landing-folder reports ---------------------------------------------------
def _timed_landing(spark, tables_dir):
    return landing.with_file_times(_clean(landing_rows(spark, tables_dir)), _files(spark, tables_dir))


def magnitude_revisions(spark, tables_dir):
    """Landed events published with several magnitudes: first and last values."""
    return landing.magnitude_revisions(_timed_landing(spark, tables_dir))


def event_first_seen(spark, tables_dir):
    """Per landed event: first sighting, snapshots holding it, delay after the event."""
    return landing.event_first_seen(_timed_landing(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    """Landed records written more than seven days after their event."""
    return landing.late_arrivals(_timed_landing(spark, tables_dir))


def staging_key_conflicts(spark, tables_dir):
    """Time-and-place keys carrying several different landed records."""
    return landing.staging_key_conflicts(dedupe_staging(spark, tables_dir))


def snapshot_new_keys(spark, tables_dir):
    """Per landed snapshot: records, keys, and keys new to landing and catalog."""
    return landing.snapshot_new_keys(
        _clean(landing_rows(spark, tables_dir)), _files(spark, tables_dir), _catalog(spark, tables_dir), LANDING_PREFIX
    )


def catalog_landing_reconcile(spark, tables_dir):
    """Per month: distinct keys in the catalog, in landing, and in both."""
    return landing.catalog_landing_reconcile(dedupe_staging(spark, tables_dir), _catalog(spark, tables_dir))


def catalog_as_of(spark, tables_dir):
    """Write every published version of each landed event, with the time it
    held, and read the table back; ``versions.as_of`` gives the events known at
    a moment."""
    published = landing.with_snapshot_times(_clean(landing_rows(spark, tables_dir)), _files(spark, tables_dir), LANDING_PREFIX)
    path = f"{new_work_dir(spark, 'versions')}/event_versions"
    versions.event_versions(published).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_changes(spark, tables_dir):
    """Records added, removed or changed from each landed snapshot to the next."""
    published = landing.snapshot_times(_files(spark, tables_dir), LANDING_PREFIX)
    return versions.snapshot_changes(landing_rows(spark, tables_dir), published)


# -- spatial ------------------------------------------------------------------
def event_clusters(spark, tables_dir):
    """Space-time clusters of catalog events (20 km, 48 h links)."""
    return spatial.event_clusters(_catalog(spark, tables_dir))


def province_from_coordinates(spark, tables_dir):
    """Provinces for events without one, from the nearest labelled event."""
    return spatial.province_from_coordinates(_catalog(spark, tables_dir))


def decluster_catalog(spark, tables_dir):
    """Mainshocks, and the parents of fore- and aftershocks."""
    return hazard.decluster_catalog(_catalog(spark, tables_dir))


def seismicity_rate_map(spark, tables_dir):
    """Smoothed yearly rates of mainshocks on a grid of 0.1 degrees."""
    return hazard.seismicity_rate_map(_catalog(spark, tables_dir))


def completeness_map(spark, tables_dir):
    """The magnitude above which the catalog is complete, in cells of adaptive size."""
    return rates.completeness_map(_catalog(spark, tables_dir))


def b_value_intervals(spark, tables_dir):
    """Each province's b-value with its 95% interval."""
    return rates.b_value_intervals(_catalog(spark, tables_dir))


def rate_change_points(spark, tables_dir):
    """Periods of constant rate of each province's mainshocks."""
    return rates.rate_change_points(_catalog(spark, tables_dir))


def triggering_probabilities(spark, tables_dir):
    """Each event's chance of being background activity instead of an aftershock."""
    return rates.triggering_probabilities(_catalog(spark, tables_dir))


# -- a second agency ------------------------------------------------------------
def _partner(spark, tables_dir):
    ensure_utc(spark)
    return read_table(spark, tables_dir, "partner_events")


def match_partner_events(spark, tables_dir):
    """Each partner report with the catalog event it describes."""
    return partners.match_partner_events(_partner(spark, tables_dir), _catalog(spark, tables_dir))


def unified_catalog(spark, tables_dir):
    """Catalog events and those that only the partner has, on one magnitude scale."""
    return partners.unified_catalog(_catalog(spark, tables_dir), _partner(spark, tables_dir))


def province_spelling_variants(spark, tables_dir):
    """Provinces spelled in several ways, with the spelling to prefer."""
    return provinces.province_spelling_variants(_catalog(spark, tables_dir), _partner(spark, tables_dir))
