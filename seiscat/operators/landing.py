"""Reports over the landing folder: revisions, first sightings, late rows,
key conflicts, new keys per snapshot and reconciliation with the catalog.

Distinct counts are written as two aggregations (per key, then per group) so
both shuffles carry partial aggregates. The file listing is joined by path;
adaptive execution broadcasts it only when its measured size is under the
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.keys import event_month
from seiscat.operators.catalog import MATCH_KEY, batch_match_key, catalog_match_key
from seiscat.schemas import CLEAN_KEY, PARTITION_COLUMN
from seiscat.session import shared_root
from seiscat.sources.snapshots import list_snapshots, snapshot_of

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def with_file_times(clean: DataFrame, files: DataFrame) -> DataFrame:
    """Cleaned records of listed files, with their file's modification time."""
    return clean.join(files.select("path", "modification_time"), "path", "inner")


def snapshot_times(files: DataFrame, folder: str = "landing/") -> DataFrame:
    """``path`` of each listed file and ``published_at``, the newest update time
    among the files of its snapshot."""
    listing = list_snapshots(files, folder).withColumn("snapshot", snapshot_of(F.col("path")))
    published = listing.groupBy("snapshot").agg(F.max("modification_time").alias("published_at"))
    return listing.join(published, "snapshot").select("path", "published_at")


def with_snapshot_times(clean: DataFrame, files: DataFrame, folder: str = "landing/") -> DataFrame:
    """Cleaned records of listed files with the time their snapshot was published."""
    return clean.join(snapshot_times(files, folder), "path")


def _micros_between(later, earlier):
    return F.unix_micros(later) - F.unix_micros(earlier)


def magnitude_revisions(timed: DataFrame) -> DataFrame:
    """Events (full time and place) published with two or more magnitudes."""
    order = F.struct("modification_time", "path", "line_no", "magnitude")
    return (
        timed.filter(
            F.col("datetime").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
            & F.col("magnitude").isNotNull()
        )
        .groupBy("datetime", "latitude", "longitude")
        .agg(
            F.size(F.collect_set("magnitude")).cast("long").alias("n_versions"),
            F.min(order).alias("_first"),
            F.max(order).alias("_last"),
        )
        .filter(F.col("n_versions") >= 2)
        .select(
            "datetime",
            "latitude",
            "longitude",
            "n_versions",
            F.col("_first.magnitude").alias("first_magnitude"),
            F.col("_last.magnitude").alias("last_magnitude"),
            F.col("_first.modification_time").alias("first_seen"),
            F.col("_last.modification_time").alias("last_seen"),
        )
    )


def event_first_seen(timed: DataFrame) -> DataFrame:
    """Per six-field key: first sighting, snapshots holding it, and the delay."""
    per_snapshot = (
        timed.withColumn("_snapshot", snapshot_of(F.col("path")))
        .groupBy(*CLEAN_KEY, "_snapshot")
        .agg(F.min("modification_time").alias("_t"))
    )
    per_key = per_snapshot.groupBy(*CLEAN_KEY).agg(
        F.min("_t").alias("first_seen"), F.count(F.lit(1)).alias("n_snapshots")
    )
    return per_key.withColumn(
        "delay_minutes",
        F.floor(_micros_between(F.col("first_seen"), F.col("datetime")) / F.lit(MICROS_PER_MINUTE)).cast("long"),
    )


def late_arrivals(timed: DataFrame, days: int = 7) -> DataFrame:
    """Records landed more than ``days`` days after their event time."""
    lag = _micros_between(F.col("modification_time"), F.col("datetime"))
    return (
        timed.filter(F.col("datetime").isNotNull() & (lag > F.lit(days * MICROS_PER_DAY)))
        .select(
            "path",
            "line_no",
            "datetime",
            "modification_time",
            F.floor(lag / F.lit(MICROS_PER_DAY)).cast("long").alias("lag_days"),
        )
    )


def staging_key_conflicts(staged: DataFrame) -> DataFrame:
    """Time-and-place keys carrying several distinct full records."""
    return (
        staged.filter(F.col("datetime").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("datetime", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.array_sort(F.collect_set("magnitude")).alias("magnitudes"))
        .filter(F.col("n_keys") >= 2)
    )


def _catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog_match_key(catalog).select(*MATCH_KEY).distinct()


def snapshot_new_keys(clean: DataFrame, files: DataFrame, catalog: DataFrame, folder: str = "landing/") -> DataFrame:
    """Per snapshot (in time order): records, distinct keys, and keys seen in
    neither an earlier snapshot nor the catalog.

    A key is new exactly in the first snapshot that holds it, so the count is
    one grouping per key instead of a comparison between snapshots.
    """
    listing = list_snapshots(files, folder).withColumn("snapshot", snapshot_of(F.col("path")))
    snap_time = listing.groupBy("snapshot").agg(F.max("modification_time").alias("modification_time"))
    shared_root(clean.sparkSession)
    # Checkpointed, so that its partitioning isn't reused for the records and
    # Spark can split a large file's.
    times = listing.select("path", "snapshot").join(snap_time, "snapshot").checkpoint()
    keyed = batch_match_key(clean.join(times, "path"))
    per_key_snapshot = keyed.groupBy(*MATCH_KEY, "snapshot", "modification_time").agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key_snapshot.groupBy("snapshot", "modification_time").agg(
        F.sum("_n").cast("long").alias("n_records"), F.count(F.lit(1)).alias("n_keys")
    )
    first = per_key_snapshot.groupBy(*MATCH_KEY).agg(F.min(F.struct("modification_time", "snapshot")).alias("_first"))
    cat = catalog_match_key(catalog).select(*MATCH_KEY)
    cond = [first[c].eqNullSafe(cat[c]) for c in MATCH_KEY]
    new = (
        first.join(cat, cond, "left_anti")
        .groupBy(F.col("_first.snapshot").alias("snapshot"))
        .agg(F.count(F.lit(1)).alias("n_new_keys"))
    )
    found = snap_time.join(counts.drop("modification_time"), "snapshot", "left").join(new, "snapshot", "left")
    return found.select(
        "snapshot", "modification_time", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_keys")], F.coalesce("n_new_keys", F.lit(0)).cast("long").alias("n_new_keys")
    )


def catalog_landing_reconcile(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month: distinct keys in the catalog, in the landing folder, and in both.

    Both key sets are tagged, unioned and grouped by key, which replaces a
    full outer join with two aggregations.
    """
    landing = batch_match_key(staged).select(*MATCH_KEY, F.lit(1).alias("_l"), F.lit(0).alias("_c"))
    cat = _catalog_keys(catalog).select(*MATCH_KEY, F.lit(0).alias("_l"), F.lit(1).alias("_c"))
    per_key = (
        landing.unionByName(cat)
        .groupBy(*MATCH_KEY)
        .agg(F.max("_l").alias("_l"), F.max("_c").alias("_c"))
        .withColumn(PARTITION_COLUMN, event_month("_k_time"))
    )
    return per_key.groupBy(PARTITION_COLUMN).agg(
        F.sum("_c").cast("long").alias("n_catalog_keys"),
        F.sum("_l").cast("long").alias("n_landing_keys"),
        F.sum(F.col("_l") * F.col("_c")).cast("long").alias("n_both"),
    )
