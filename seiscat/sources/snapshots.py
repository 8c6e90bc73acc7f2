"""CSV snapshots: listing a landing folder, picking the newest, reading and writing.

A snapshot is either one CSV file or a folder named like one holding part
files (what a Spark write produces). Listing works on a DataFrame of
``(path, modification_time)`` rows, so the same code serves a stored listing
table and a live folder listed with the ``binaryFile`` source (which reads no
file content when only path and time are selected).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscat.schemas import RAW_FIELDS, RAW_SCHEMA

# CSV conventions shared by writer and reader: doubled quotes, NULL and empty
# both written as an empty field, no trimming, LF record ends.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
RECORDS_PER_FILE = 1_000_000
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _last_segment(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _parent(path):
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def list_snapshots(files: DataFrame, folder: str = "landing/") -> DataFrame:
    """Data files directly or indirectly under ``folder`` (exact prefix, so a
    sibling such as ``landing_old/`` is excluded), without folder markers or
    hidden files (last segment starting with '_' or '.')."""
    prefix = folder if folder.endswith("/") else folder + "/"
    name = _last_segment(F.col("path"))
    return files.filter(
        F.col("path").startswith(prefix)
        & ~F.col("path").endswith("/")
        & ~name.startswith("_")
        & ~name.startswith(".")
    ).select("path", "modification_time")


def snapshot_of(path) -> "F.Column":
    """The snapshot a file belongs to: its parent folder (with a trailing '/')
    when that folder's name ends in '.csv', else the file itself."""
    parent = _parent(path)
    return F.when(_last_segment(parent).endswith(".csv"), F.concat(parent, F.lit("/"))).otherwise(path)


def snapshots(listing: DataFrame) -> DataFrame:
    """One row per snapshot: its newest file time and number of files."""
    return (
        listing.withColumn("snapshot", snapshot_of(F.col("path")))
        .groupBy("snapshot")
        .agg(F.max("modification_time").alias("modification_time"), F.count(F.lit(1)).alias("n_files"))
    )


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """The newest snapshot by update time (ties: smallest path); 0 or 1 row."""
    return snapshots(listing).orderBy(F.col("modification_time").desc(), F.col("snapshot").asc()).limit(1)


def snapshot_filter(snapshot: str) -> "F.Column":
    """Rows of a snapshot: its file, or every file under it when it is a folder."""
    if snapshot.endswith("/"):
        return F.col("path").startswith(snapshot)
    return F.col("path") == F.lit(snapshot)


def newest_snapshot_name(listing: DataFrame) -> str | None:
    """The newest snapshot's path, or None for an empty listing (one row read)."""
    latest = latest_snapshot(listing).select("snapshot").collect()
    return latest[0][0] if latest else None


def read_snapshot_rows(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored records of the newest snapshot (six text fields, no inference).

    The snapshot name is a single value, so it is fetched once and applied as a
    filter the Parquet scan can push down.
    """
    name = newest_snapshot_name(listing)
    if name is None:
        return rows.limit(0).select("path", "line_no", *RAW_FIELDS)
    return rows.filter(snapshot_filter(name)).select("path", "line_no", *RAW_FIELDS)


# -- files on storage ------------------------------------------------------
def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, modification_time)`` of every file below a folder, with paths
    starting at the folder's own name (``landing/...``) like a stored listing."""
    base = folder.rstrip("/")
    name = base.rsplit("/", 1)[-1]
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select(
            F.regexp_replace("path", "^.*?/" + re.escape(name) + "/", name + "/").alias("path"),
            F.col("modificationTime").alias("modification_time"),
        )
    )


def write_snapshot(raw: DataFrame, path: str) -> None:
    """Write the six raw fields as a CSV snapshot, replacing one of that name.

    A part file is read by one task, so each has a limited number of records.
    """
    writer = raw.select(*RAW_FIELDS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)


def read_snapshot_csv(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Read a CSV snapshot (file or folder) with an explicit all-text schema.

    With ``with_position`` the rows carry ``path`` (the file) and ``line_no``
    (record number within it, from 1). A multi-line CSV file is read by one
    task, so numbering by file does not add a skewed partition.
    """
    df = spark.read.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    if not with_position:
        return df
    df = df.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("_pos"), *RAW_FIELDS)
    w = Window.partitionBy("path").orderBy("_pos")
    return df.select("path", F.row_number().over(w).cast("long").alias("line_no"), *RAW_FIELDS)
