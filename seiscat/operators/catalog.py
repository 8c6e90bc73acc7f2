"""Catalog-shaped transforms: conforming, deduplication and merge row sets.

These are pure DataFrame → DataFrame functions; ``seiscat.sources.catalog_store``
does the reading and writing of the partitioned table around them.

Keys compare with NULL equal to NULL. Spark plans a join on ``<=>`` as an
ordinary hash or sort-merge join on (coalesced value, is-null flag) pairs, so
matching never falls back to a nested loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.keys import event_id, event_month, key_text, location_point
from seiscat.schemas import CATALOG_COLUMNS, CATALOG_FIELDS, CATALOG_KEY, CLEAN_KEY, PARTITION_COLUMN

# Normalised key columns used when a batch is matched against the catalog.
MATCH_KEY = ["_k_time", "_k_lat", "_k_lon", "_k_depth", "_k_mag", "_k_loc"]


def conform_to_catalog(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned records with catalog names and types, plus id, point and month."""
    if keep is None:
        keep = [c for c in ("path", "line_no") if c in clean.columns]
    kt = key_text(*CLEAN_KEY)
    return clean.select(
        *keep,
        F.col("datetime").alias("date_time"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("depth_km").cast("long").alias("depth"),
        F.col("magnitude").cast("double").alias("magnitude"),
        "relative_location",
        "province",
        event_id(kt).alias("id"),
        location_point("longitude", "latitude").alias("location_point"),
        event_month("datetime").alias(PARTITION_COLUMN),
    )


def with_key_text(clean: DataFrame) -> DataFrame:
    """Add key_text and id for each cleaned record."""
    kt = key_text(*CLEAN_KEY)
    return clean.withColumn("key_text", kt).withColumn("id", event_id(F.col("key_text")))


def with_event_month(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their partition value appended (or recomputed)."""
    return catalog.select(*CATALOG_FIELDS, event_month("date_time").alias(PARTITION_COLUMN))


def dedupe_staging(clean: DataFrame) -> DataFrame:
    """One cleaned record per six-field key (NULLs equal), key columns and province.

    ``dropDuplicates`` aggregates map-side first, so a key repeated across many
    snapshots shrinks to one row per task before the shuffle.
    """
    return clean.select(*CLEAN_KEY, "province").dropDuplicates(CLEAN_KEY)


def batch_match_key(clean: DataFrame) -> DataFrame:
    """Normalised key of cleaned records: decimals widened to double."""
    return clean.withColumns(
        {
            "_k_time": F.col("datetime"),
            "_k_lat": F.col("latitude").cast("double"),
            "_k_lon": F.col("longitude").cast("double"),
            "_k_depth": F.col("depth_km").cast("long"),
            "_k_mag": F.col("magnitude").cast("double"),
            "_k_loc": F.col("relative_location"),
        }
    )


def catalog_match_key(catalog: DataFrame) -> DataFrame:
    """Normalised key of catalog rows: coordinates to 2 and magnitude to 1 decimal."""
    return catalog.withColumns(
        {
            "_k_time": F.col("date_time"),
            "_k_lat": F.round("latitude", 2),
            "_k_lon": F.round("longitude", 2),
            "_k_depth": F.col("depth").cast("long"),
            "_k_mag": F.round("magnitude", 1),
            "_k_loc": F.col("relative_location"),
        }
    )


def _null_safe_on(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def missing_keys(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned records whose six-field key the catalog lacks.

    Only the catalog's key columns are read for the anti-join. They are made
    distinct first: the aggregate combines copies map-side, so an event stored
    many times cannot skew the join's build side (adaptive execution splits
    skewed probe partitions but not the build side of an anti-join).
    """
    b = batch_match_key(batch)
    c = catalog_match_key(catalog.select(*CATALOG_KEY)).select(*MATCH_KEY).distinct()
    return b.join(c, _null_safe_on(b, c, MATCH_KEY), "left_anti").drop(*MATCH_KEY)


def new_keys_for_catalog(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Batch records (already one per key) whose key the catalog lacks, conformed."""
    return conform_to_catalog(missing_keys(batch, catalog), keep=[])


def merge_keep(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """The catalog after inserting unseen keys: every existing row unchanged."""
    return with_event_month(catalog).unionByName(new_keys_for_catalog(batch, catalog))


NARROW_KEY = ["datetime", "latitude", "longitude"]


def pick_revisions(clean_with_time: DataFrame) -> DataFrame:
    """One batch record per non-NULL (datetime, latitude, longitude).

    Newest file first (``modification_time``; NULL counts as oldest), then the
    greatest depth, magnitude and location, NULLs last. ``max`` over a struct
    orders field by field with NULL lowest, which is exactly that preference;
    as an aggregate it combines map-side, so a hot key does not load one task.
    """
    full = clean_with_time.filter(F.col("datetime").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pref = F.struct(
        F.col("modification_time").alias("t"),
        F.col("depth_km").alias("d"),
        F.col("magnitude").alias("m"),
        F.col("relative_location").alias("l"),
        F.col("province").alias("p"),
    )
    picked = full.groupBy(*NARROW_KEY).agg(F.max(pref).alias("_best"))
    return picked.select(
        *NARROW_KEY,
        F.col("_best.d").alias("depth_km"),
        F.col("_best.m").alias("magnitude"),
        F.col("_best.l").alias("relative_location"),
        F.col("_best.p").alias("province"),
    )


def without_place_or_time(clean: DataFrame) -> DataFrame:
    """Cleaned records with a NULL time or coordinate, one per six-field key."""
    return dedupe_staging(clean.filter(F.col("datetime").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()))


def merge_update(catalog: DataFrame, clean_with_time: DataFrame) -> DataFrame:
    """The catalog after an update merge of cleaned records; see ``merge_revisions``."""
    return merge_revisions(catalog, pick_revisions(clean_with_time), without_place_or_time(clean_with_time))


def merge_revisions(catalog: DataFrame, picked: DataFrame, partial: DataFrame) -> DataFrame:
    """The catalog after an update merge.

    A picked record replaces every catalog row with its time and 2-decimal
    coordinates and takes the smallest of their ids; an unmatched one is
    inserted with its key id. Partial records, those with a NULL in that key,
    merge as ``merge_keep``. Picked records are read three times: write them
    first.
    """
    cat = with_event_month(catalog).withColumns(
        {"_n_time": F.col("date_time"), "_n_lat": F.round("latitude", 2), "_n_lon": F.round("longitude", 2)}
    )
    p = picked.withColumns(
        {
            "_n_time": F.col("datetime"),
            "_n_lat": F.col("latitude").cast("double"),
            "_n_lon": F.col("longitude").cast("double"),
        }
    )
    narrow = ["_n_time", "_n_lat", "_n_lon"]
    # Smallest catalog id per narrow key that the batch touches.
    matched_ids = (
        cat.select(*narrow, "id")
        .join(p.select(*narrow), narrow, "left_semi")
        .groupBy(*narrow)
        .agg(F.min("id").alias("_old_id"))
    )
    replacements = p.join(matched_ids, narrow, "left")
    conformed = conform_to_catalog(replacements.drop(*narrow), keep=["_old_id"])
    replaced = conformed.withColumn("id", F.coalesce("_old_id", "id")).drop("_old_id")
    kept = cat.join(p.select(*narrow), narrow, "left_anti").drop(*narrow).select(*CATALOG_COLUMNS)
    inserted = new_keys_for_catalog(partial, catalog)
    return kept.unionByName(replaced.select(*CATALOG_COLUMNS)).unionByName(inserted.select(*CATALOG_COLUMNS))


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Keys stored more than once, with the row count and ascending ids.

    Keys are counted first, so ids are gathered only for those that repeat.
    NULLs count as equal, as ``groupBy`` has it.
    """
    repeated = catalog.groupBy(*CATALOG_KEY).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    rows = catalog.select(*[F.col(c).alias(f"_{c}") for c in CATALOG_KEY], "id")
    same = [repeated[c].eqNullSafe(rows[f"_{c}"]) for c in CATALOG_KEY]
    return repeated.join(rows, same).groupBy(*CATALOG_KEY, "n_rows").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def catalog_dedupe_repair(catalog: DataFrame) -> DataFrame:
    """One row per six-field key: the row with the smallest id, as stored."""
    best = catalog.groupBy(*CATALOG_KEY).agg(
        F.min(F.struct("id", "province", "location_point")).alias("_keep")
    )
    return with_event_month(
        best.select(
            *CATALOG_KEY,
            F.col("_keep.province").alias("province"),
            F.col("_keep.id").alias("id"),
            F.col("_keep.location_point").alias("location_point"),
        )
    )


def repair_location_points(catalog: DataFrame) -> DataFrame:
    """The catalog with every point rebuilt from its coordinates.

    Older rows may lack the point although both coordinates are present, or
    carry one that disagrees with them. Coordinates are written with two
    decimals, as merged rows have them; a row without both coordinates (or
    with one beyond five digits) gets no point.
    """
    lat = F.round("latitude", 2).try_cast("decimal(5,2)")
    lon = F.round("longitude", 2).try_cast("decimal(5,2)")
    point = location_point(lon, lat)
    return with_event_month(catalog.withColumn("location_point", point))
