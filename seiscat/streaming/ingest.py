"""Structured Streaming over the landing folder and over fetched pages.

Every stream reads files as they land (oldest first, a bounded number per
micro-batch), keeps its progress in a checkpoint folder and writes its
results from ``foreachBatch``. No stream has an event-time watermark:
backfills land years-old events, and a watermark would silently drop them.
Exactly-once results come from the sinks, not from Spark's state:

- catalog ingest is an anti-join merge, so replaying a micro-batch inserts
  nothing twice;
- month counts and page extraction write each micro-batch's output to a
  folder named by its batch id (overwritten on replay), the distinct-key
  store is only ever compared against earlier batch ids, and each counts
  version is built from the previous committed version only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seiscat.functions.keys import event_month
from seiscat.operators.catalog import MATCH_KEY, batch_match_key, dedupe_staging
from seiscat.operators.cleaning import clean_bulletin
from seiscat.schemas import PARTITION_COLUMN, RAW_FIELDS, RAW_SCHEMA
from seiscat.session import ensure_utc, path_exists
from seiscat.sources.catalog_store import CatalogStore
from seiscat.sources.html_tables import extract_tables, page_extract_rejects, event_rows_from_parsed
from seiscat.sources.snapshots import CSV_READ_OPTIONS

DEFAULT_FILES_PER_TRIGGER = 64
# Small files that a month may gather from micro-batches before it is rewritten.
SPARE_FILES = 16
# The file source skips files whose modification time is older than this,
# measured from the newest file it has seen (Spark's default is a week). A
# backfill snapshot copied in with its original time must still be read, so
# this is close to the longest span that fits Spark's milliseconds.
DEFAULT_MAX_FILE_AGE = "100000000000d"


def landing_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Raw records of CSV snapshots as they land, with their file and its time.

    Snapshot folders are read file by file (``recursiveFileLookup``); Spark's
    own markers (``_SUCCESS``) and hidden files are skipped by the source.
    """
    ensure_utc(spark)
    src = (
        spark.readStream.schema(RAW_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("maxFileAge", max_file_age)
        .csv(landing_dir)
    )
    return src.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        *RAW_FIELDS,
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# -- catalog ingest -----------------------------------------------------------
def ingest_batch(store: CatalogStore):
    """foreachBatch body: clean, keep one record per key, insert unseen keys.

    Months that gathered many small files are then rewritten as few.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = dedupe_staging(clean_bulletin(batch.select(*RAW_FIELDS), keep=[]))
        if store.merge_keep(staged, f"stream-{batch_id}"):
            store.compact(spare_files=SPARE_FILES)

    return merge


def start_incremental_ingest(
    raw_stream: DataFrame, catalog_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean and merge every landed snapshot into the catalog as it arrives."""
    store = CatalogStore(raw_stream.sparkSession, catalog_path).create()
    writer = raw_stream.writeStream.foreachBatch(ingest_batch(store)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# -- running distinct counts per month ------------------------------------------
class MonthCounts:
    """Folder layout of the running counts: distinct keys seen so far, one
    delta per micro-batch, and one counts version per micro-batch (the latest
    is the current table)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = f"{self.root}/keys"
        self.deltas = f"{self.root}/deltas"
        self.versions = f"{self.root}/counts"

    def known_keys(self, before_batch: int, months: list[str]) -> DataFrame | None:
        if not path_exists(self.spark, self.keys):
            return None
        return (
            self.spark.read.parquet(self.keys)
            .filter(F.col(PARTITION_COLUMN).isin(months) & (F.col("batch_id") < F.lit(before_batch)))
            .select(PARTITION_COLUMN, *MATCH_KEY)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch_match_key(clean_bulletin(batch.select(*RAW_FIELDS), keep=[])).withColumn(
            PARTITION_COLUMN, event_month("datetime")
        )
        keyed = keyed.select(PARTITION_COLUMN, *MATCH_KEY).persist()
        try:
            months = sorted(r[0] for r in keyed.select(PARTITION_COLUMN).distinct().collect())
            if not months:
                return
            batch_keys = keyed.dropDuplicates([PARTITION_COLUMN, *MATCH_KEY])
            known = self.known_keys(batch_id, months)
            if known is not None:
                cond = reduce(lambda a, b: a & b, [batch_keys[c].eqNullSafe(known[c]) for c in [PARTITION_COLUMN, *MATCH_KEY]])
                fresh = batch_keys.join(known, cond, "left_anti")
            else:
                fresh = batch_keys
            staged = f"{self.root}/staged/batch_id={batch_id}"
            fresh.write.mode("overwrite").parquet(staged)
            fresh = self.spark.read.parquet(staged)
            # Gathered by month first: a task sorts what it writes, and adds a file to each of its months.
            stored = fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", PARTITION_COLUMN)
            stored.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.keys)
            records = keyed.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n_records"))
            new = fresh.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n_events"))
            delta = records.join(new, PARTITION_COLUMN, "left").select(
                PARTITION_COLUMN, "n_records", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events")
            )
            previous = self._version_before(batch_id)
            totals = delta if previous is None else self.spark.read.parquet(previous).unionByName(delta)
            totals = totals.groupBy(PARTITION_COLUMN).agg(
                F.sum("n_records").cast("long").alias("n_records"), F.sum("n_events").cast("long").alias("n_events")
            )
            # Each version is the previous one plus this batch, written under
            # the batch id: a replay rebuilds the same version, and the cost
            # per batch does not grow with the number of batches.
            totals.write.mode("overwrite").parquet(f"{self.versions}/batch_id={batch_id}")
        finally:
            keyed.unpersist()

    def _batch_ids(self) -> list[int]:
        if not path_exists(self.spark, self.versions):
            return []
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.versions)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def _version_before(self, batch_id: int) -> str | None:
        earlier = [i for i in self._batch_ids() if i < batch_id]
        return f"{self.versions}/batch_id={earlier[-1]}" if earlier else None

    def current(self) -> DataFrame:
        """The counts after the last committed micro-batch."""
        ids = self._batch_ids()
        if not ids:
            return self.spark.createDataFrame([], f"{PARTITION_COLUMN} string, n_records long, n_events long")
        return self.spark.read.parquet(f"{self.versions}/batch_id={ids[-1]}")


def start_month_counts(raw_stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep records and distinct six-field keys per event month as snapshots land."""
    counts = MonthCounts(raw_stream.sparkSession, state_root)
    writer = raw_stream.writeStream.foreachBatch(counts.apply).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# -- page extraction ----------------------------------------------------------------
PAGE_COLUMNS = ["fetch_id", "page_seq", "url", "fetched_at", "status", "html", "error"]


def pages_stream(
    spark: SparkSession,
    pages_dir: str,
    schema,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> DataFrame:
    """Fetch results (Parquet files written by the fetcher) as they arrive."""
    ensure_utc(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_trigger))
        .option("maxFileAge", max_file_age)
        .parquet(pages_dir)
    )


def extract_batch(rows_root: str, rejects_root: str):
    """foreachBatch body: parse pages, write rows and rejects under the batch id."""

    def extract(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed_path = f"{rows_root}__parsed/batch_id={batch_id}"
        extract_tables(batch.filter(F.col("html").isNotNull())).write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
        event_rows_from_parsed(parsed).write.mode("overwrite").parquet(f"{rows_root}/batch_id={batch_id}")
        page_extract_rejects(parsed).write.mode("overwrite").parquet(f"{rejects_root}/batch_id={batch_id}")

    return extract


def start_page_extraction(
    page_stream: DataFrame, rows_root: str, rejects_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Extract event rows from fetched pages as they arrive."""
    writer = page_stream.writeStream.foreachBatch(extract_batch(rows_root, rejects_root)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)
