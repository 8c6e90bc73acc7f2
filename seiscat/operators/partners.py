"""A second agency's reports: which catalog events they describe, and one
catalog made from both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.geo import haversine_km
from seiscat.operators.catalog import catalog_dedupe_repair
from seiscat.operators.proximity import CELL, usable_place_and_time, with_cell, with_cells_in_reach
from seiscat.session import shared_root

MATCH_SECONDS = 120
MATCH_KM = 50.0
# Fewest matches from which a magnitude scale is learned.
MIN_SCALE_MATCHES = 30


def _sites(rows: DataFrame, time: str, row_id: str, prefix: str) -> DataFrame:
    """Distinct times and places of usable rows, each with its smallest id.

    Rows that agree in both are equal candidates but for their ids, so only the
    smallest can match; copies of an event add no pairs.
    """
    return (
        rows.filter(usable_place_and_time(time))
        .groupBy(F.unix_micros(time).alias(f"{prefix}_t"), F.col("latitude").alias(f"{prefix}_lat"), F.col("longitude").alias(f"{prefix}_lon"))
        .agg(F.min(row_id).alias(f"{prefix}_id"))
    )


def possible_pairs(partner: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(report_id, catalog_id, apart_us, distance_km)`` of reports and events
    at most 120 seconds and 50 km apart, one row for each pair of sites."""
    reach_us = MATCH_SECONDS * 1_000_000
    reports = with_cells_in_reach(_sites(partner, "origin_time", "report_id", "p"), "p_lat", "p_lon", "p_t", MATCH_KM, reach_us)
    events = with_cell(_sites(catalog, "date_time", "id", "c"), "c_lat", "c_lon", "c_t", MATCH_KM, reach_us)
    # Spark takes the exploded side to be smaller than it is; "merge" keeps it
    # from being broadcast.
    return (
        reports.hint("merge")
        .join(events, CELL)
        .select(
            F.col("p_id").alias("report_id"),
            F.col("c_id").alias("catalog_id"),
            F.abs(F.col("p_t") - F.col("c_t")).alias("apart_us"),
            haversine_km("p_lat", "p_lon", "c_lat", "c_lon").alias("distance_km"),
        )
        .filter((F.col("apart_us") <= reach_us) & (F.col("distance_km") <= MATCH_KM))
    )


def mutual_choices(pairs: DataFrame) -> DataFrame:
    """Pairs in which each side is the other's first choice: the nearest in
    time, then in place, then the one with the smallest id."""

    def first(side: str, other: str) -> DataFrame:
        return pairs.groupBy(side).agg(F.min(F.struct("apart_us", "distance_km", other)).alias("_best")).select(side, "_best.*")

    both = first("report_id", "catalog_id").join(first("catalog_id", "report_id").select("report_id", "catalog_id"), ["report_id", "catalog_id"])
    return both.select("report_id", "catalog_id", (F.col("apart_us") / 1e6).alias("seconds_apart"), "distance_km")


def match_partner_events(partner: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every partner report with the catalog event it describes, if any."""
    shared_root(partner.sparkSession)
    matches = mutual_choices(possible_pairs(partner, catalog).checkpoint())
    return partner.select("report_id").join(matches, "report_id", "left").select("report_id", "catalog_id", "seconds_apart", "distance_km")


def magnitude_scales(partner: DataFrame, catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Per partner magnitude type: ``a`` and ``b`` of catalog = a + b * partner,
    fitted by least squares over matched events. Types with too few matches, or
    with one magnitude only, are left out."""
    x, y = F.col("_x"), F.col("_y")
    return (
        matches.join(partner.select("report_id", "magnitude_type", F.col("magnitude").alias("_x")), "report_id")
        .join(catalog.select(F.col("id").alias("catalog_id"), F.col("magnitude").alias("_y")), "catalog_id")
        .filter(x.between(0, 10) & y.between(0, 10))
        .groupBy("magnitude_type")
        .agg(F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"), F.count(x).alias("_n"), F.min(x).alias("_lo"), F.max(x).alias("_hi"))
        .filter((F.col("_n") >= MIN_SCALE_MATCHES) & (F.col("_lo") < F.col("_hi")))
        .select(F.col("magnitude_type").alias("_type"), "a", "b")
    )


def unified_catalog(catalog: DataFrame, partner: DataFrame) -> DataFrame:
    """Every catalog event once, and the events that only the partner has.

    Partner magnitudes are put on the catalog's scale. A report with any
    catalog event near it in time and place adds no row, matched or not.
    """
    shared_root(partner.sparkSession)
    pairs = possible_pairs(partner, catalog).checkpoint()
    scales = magnitude_scales(partner, catalog, mutual_choices(pairs))
    # Reports of one time and place share their pairs, which name the smallest
    # id; that report is also the one to keep.
    kept = _sites(partner, "origin_time", "report_id", "p").select(F.col("p_id").alias("report_id"))
    alone = partner.join(kept.join(pairs, "report_id", "left_anti"), "report_id", "left_semi")
    scaled = F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(1.0)) * F.col("magnitude")
    added = alone.join(scales, F.col("magnitude_type").eqNullSafe(F.col("_type")), "left").select(
        F.lit("partner").alias("source"),
        F.col("report_id").alias("source_id"),
        F.col("origin_time").alias("date_time"),
        "latitude",
        "longitude",
        F.col("depth_km").cast("double").alias("depth"),
        scaled.alias("magnitude"),
    )
    own = catalog_dedupe_repair(catalog).select(
        F.lit("catalog").alias("source"),
        F.col("id").alias("source_id"),
        "date_time",
        "latitude",
        "longitude",
        F.col("depth").cast("double").alias("depth"),
        "magnitude",
    )
    return own.unionByName(added)
