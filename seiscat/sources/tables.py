"""Reading the input tables by name from a folder of Parquet files.

Each table is ``{folder}/{name}.parquet``. Reads are lazy, so a query that
selects two columns and filters on a third gets column pruning and pushed
filters at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "archive_manifest",
    "bulletin_pages",
    "snapshot_files",
    "snapshot_rows",
    "catalog_events",
    "events",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named input table from the folder."""
    return spark.read.parquet(table_path(folder, name))
