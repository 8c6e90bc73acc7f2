"""The event catalog as a Parquet table partitioned by event month.

Plain Parquet has no MERGE, so the two merge modes are written as:

- keep: the unseen keys are computed by an anti-join against only the batch's
  months (partition pruning), written to a staging folder, then appended. A
  replay finds them present and appends nothing.
- update: the affected months are recomputed in full, written to a swap
  folder, then put in place with dynamic partition overwrite; other months are
  never touched.

An overwrite deletes the old rows before the new ones are in place. So a swap
counts from the moment its folder is complete: until it is applied, readers take
the rows of its months from there, and the next merge or rewrite puts them in
place first. Every row is thus found exactly once, whenever a run breaks off.
Applied swaps and used staging folders are removed. One writer at a time is
assumed.

Merges add files to the months they touch; ``compact`` rewrites months that hold
more files than their size needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.functions.keys import event_month
from seiscat.operators.catalog import (
    merge_revisions,
    new_keys_for_catalog,
    pick_revisions,
    without_place_or_time,
    with_event_month,
)
from seiscat.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA, PARTITION_COLUMN
from seiscat.session import ScratchFolders, child_folders, data_file_sizes, path_exists, write_marker

FILE_BYTES = 128 * 1024 * 1024


def overwrite_staging(df: DataFrame, target: str, format: str = "parquet", options: dict | None = None) -> None:
    """Create or wholly replace a staging table at ``target`` in any format."""
    df.write.format(format).options(**(options or {})).mode("overwrite").save(target)


class CatalogStore:
    """A month-partitioned catalog table at ``path`` with a staging area beside it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_root = self.path + "__staging"
        self.swap_root = self.path + "__swaps"
        self.table: str | None = None
        self.scratch = ScratchFolders(spark)

    # -- creation ---------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def create(self) -> "CatalogStore":
        """Declare the empty table (no rows, full schema) if it does not exist."""
        if not self.exists():
            empty = self.spark.createDataFrame([], CATALOG_SCHEMA)
            empty.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(self.path)
        return self

    def declare(self, database: str, table: str) -> "CatalogStore":
        """Name this catalog ``database.table`` in the session catalog.

        Creates the database and the table where they are absent; an existing
        declaration is kept. Stored months are visible by name at once, and so
        are the months that this store merges later.
        """
        self.create()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CATALOG_SCHEMA.fields)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.path}__database'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
            f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{self.path}'"
        )
        self.table = f"`{database}`.`{table}`"
        self._publish()
        return self

    def _publish(self) -> None:
        """Register new month folders with the declared table, if there is one."""
        if self.table:
            self.spark.sql(f"MSCK REPAIR TABLE {self.table} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.table)

    def load_from(self, catalog: DataFrame) -> "CatalogStore":
        """Migrate an unpartitioned catalog into this table, every row unchanged.

        A rebalance on the month clusters rows so each task writes few partition
        folders; adaptive execution splits a month too large for one task.
        """
        rows = with_event_month(catalog)
        (
            rows.hint("rebalance", PARTITION_COLUMN)
            .write.mode("overwrite")
            .partitionBy(PARTITION_COLUMN)
            .parquet(self.path)
        )
        self._publish()
        return self

    # -- reading ----------------------------------------------------------
    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(CATALOG_SCHEMA).parquet(path).select(*CATALOG_COLUMNS)

    def read(self) -> DataFrame:
        """All rows; those of a complete swap stand for the months it replaces."""
        rows = self._stored(self.path)
        for name in self._pending_swaps():
            staged = f"{self.swap_root}/{name}"
            if name.startswith("table-"):
                rows = self._stored(staged)
            else:
                rows = rows.filter(~F.col(PARTITION_COLUMN).isin(self._months_in(staged))).unionByName(self._stored(staged))
        return rows

    def read_months(self, months: list[str]) -> DataFrame:
        """Only the given month partitions (pruned at listing time)."""
        df = self.read()
        return df.filter(F.col(PARTITION_COLUMN).isin(months))

    @staticmethod
    def batch_months(batch_conformed_months: DataFrame) -> list[str]:
        """Distinct month values of a batch: one string per calendar month, so
        the list is bounded by the calendar, not by the data volume."""
        return sorted(r[0] for r in batch_conformed_months.select(PARTITION_COLUMN).distinct().collect())

    def _months_in(self, path: str) -> list[str]:
        """The months that a folder partitioned by month holds."""
        return [name.split("=", 1)[1] for name in child_folders(self.spark, path) if name.startswith(f"{PARTITION_COLUMN}=")]

    def month_files(self, months: list[str] | None = None) -> dict[str, list[int]]:
        """Sizes of the data files of every month, or of the given ones."""
        months = self._months_in(self.path) if months is None else months
        found = {month: data_file_sizes(self.spark, f"{self.path}/{PARTITION_COLUMN}={month}") for month in months}
        return {month: sizes for month, sizes in found.items() if sizes}

    # -- merging ----------------------------------------------------------
    def _stage(self, df: DataFrame, name: str) -> tuple[str, DataFrame]:
        """Write an intermediate result once and continue from the written
        copy: later steps neither recompute it nor see it change on replay."""
        path = self.scratch.new(self.staging_root, name)
        df.write.parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    @staticmethod
    def months_of(clean: DataFrame) -> DataFrame:
        """The month of each cleaned record."""
        return clean.select(event_month("datetime").alias(PARTITION_COLUMN))

    def merge_keep(self, batch: DataFrame, batch_id: str) -> int:
        """Append batch keys (one row per six-field key) the catalog lacks.

        Returns the number of rows inserted.
        """
        self.finish_swaps()
        batch_path, batch = self._stage(batch, f"batch-{batch_id}")
        months = self.batch_months(self.months_of(batch))
        fresh_path, fresh = self._stage(new_keys_for_catalog(batch, self.read_months(months)).select(*CATALOG_COLUMNS), f"keep-{batch_id}")
        n = fresh.count()
        if n:
            fresh.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.path)
            self._publish()
        self.scratch.remove(batch_path)
        self.scratch.remove(fresh_path)
        return n

    def merge_update(self, clean_with_time: DataFrame, batch_id: str) -> None:
        """Rewrite the batch's months with revised rows replacing matched ones."""
        self.finish_swaps()
        picked_path, picked = self._stage(pick_revisions(clean_with_time), f"picked-{batch_id}")
        partial_path, partial = self._stage(without_place_or_time(clean_with_time), f"partial-{batch_id}")
        months = self.batch_months(self.months_of(picked.select("datetime").unionByName(partial.select("datetime"))))
        if months:
            self._swap(merge_revisions(self.read_months(months), picked, partial), "months")
        self.scratch.remove(picked_path)
        self.scratch.remove(partial_path)

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the whole table with ``change`` of its rows."""
        self.finish_swaps()
        self._swap(change(self.read()), "table")

    def compact(self, months: list[str] | None = None, spare_files: int = 0) -> list[str]:
        """Rewrite months that hold more files than their size needs; returns them.

        Afterwards a month has one file for each 128 MB begun. ``spare_files``
        more are tolerated, so that a month isn't rewritten for every small
        merge. Rows don't change, and compact months are left alone.
        """
        self.finish_swaps()
        crowded = [month for month, sizes in self.month_files(months).items() if len(sizes) > files_for(sizes) + spare_files]
        if crowded:
            self._swap(self.read_months(crowded), "months")
        return crowded

    # -- swapping ---------------------------------------------------------
    def _swap(self, rows: DataFrame, scope: str) -> None:
        """Write ``rows`` aside in full, then put them in place of the months
        they cover (scope ``months``) or of every month (scope ``table``)."""
        staged = self.scratch.new(self.swap_root, scope)
        rows.select(*CATALOG_COLUMNS).hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(staged)
        write_marker(self.spark, f"{staged}/_COMPLETE")
        self._apply(staged.rsplit("/", 1)[1])

    def _apply(self, name: str) -> None:
        """Put one complete swap in place; doing it again changes nothing."""
        staged = f"{self.swap_root}/{name}"
        overwrite = "dynamic" if name.startswith("months-") else "static"
        # A month goes to as many tasks as it is to have files, small months share tasks.
        sizes = {month: data_file_sizes(self.spark, f"{staged}/{PARTITION_COLUMN}={month}") for month in self._months_in(staged)}
        share = F.lit(0).cast("long")
        for month, count in ((month, files_for(found)) for month, found in sizes.items()):
            if count > 1:
                share = F.when(F.col(PARTITION_COLUMN) == month, F.pmod(F.xxhash64("id", "relative_location"), F.lit(count))).otherwise(share)
        tasks = max(self.spark.sparkContext.defaultParallelism, files_for([sum(found) for found in sizes.values()]))
        (
            self._stored(staged).repartition(tasks, PARTITION_COLUMN, share)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite)
            .partitionBy(PARTITION_COLUMN)
            .parquet(self.path)
        )
        write_marker(self.spark, f"{staged}/_APPLIED")
        self._publish()
        self.scratch.remove(staged)

    def _pending_swaps(self) -> list[str]:
        """Swaps that were written in full but not, or only partly, applied."""
        staged = ((name, f"{self.swap_root}/{name}") for name in child_folders(self.spark, self.swap_root))
        return [name for name, path in staged if path_exists(self.spark, f"{path}/_COMPLETE") and not path_exists(self.spark, f"{path}/_APPLIED")]

    def finish_swaps(self) -> None:
        """Put in place what a crashed run had written in full but not applied."""
        for name in self._pending_swaps():
            self._apply(name)


def files_for(sizes: list[int]) -> int:
    """How many files the rows of files of these sizes need."""
    return max(1, -(-sum(sizes) // FILE_BYTES))
