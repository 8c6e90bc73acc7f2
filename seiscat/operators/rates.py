"""How many earthquakes there are, where, since when and why: completeness of the
catalog, changes of rate, the share of background activity, and how sure b-values are."""

from __future__ import annotations

import datetime as dt
import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.functions.geo import haversine_km
from seiscat.operators.analytics import COMPLETENESS_MAGNITUDE, MAGNITUDE_BIN, MIN_EVENTS_FOR_B_VALUE
from seiscat.operators.hazard import END_DAY, FIRST_DAY, MICROS_PER_DAY, MIN_MAGNITUDE, decluster_catalog
from seiscat.operators.proximity import CELL, usable_place_and_time, with_cell, with_cells_in_reach
from seiscat.session import new_work_dir, shared_root

# Functions that run in Python workers travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# -- completeness ------------------------------------------------------------------
# The mapped region in hundredths of a degree: southern and western edge, and extent.
SOUTH, WEST, HEIGHT, WIDTH = 400, 11600, 1700, 1100
MIN_EVENTS = 50
# From this level on a cell is narrower than 0.01 degrees and can't be split.
DEEPEST = 11


def completeness_map(catalog: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """The magnitude that most events have, in cells as small as their number allows.

    The region is a cell of level 0. A cell is split into quarters when each
    would hold ``min_events``. Events are first counted by hundredths of a
    degree, so all that follows is bounded by the map and not by the catalog. A
    site's cell is then the first one on the way down that isn't split.
    """
    shared_root(catalog.sparkSession)
    y = (F.round(F.round("latitude", 2) * 100) - SOUTH).cast("long")
    x = (F.round(F.round("longitude", 2) * 100) - WEST).cast("long")
    inside = F.col("y").between(0, HEIGHT - 1) & F.col("x").between(0, WIDTH - 1)
    finest = [F.floor(F.col(c) * (1 << DEEPEST) / extent).alias(name) for c, extent, name in (("y", HEIGHT, "fine_row"), ("x", WIDTH, "fine_col"))]
    sites = (
        catalog.filter(F.col("magnitude").between(0, 10))
        .select(y.alias("y"), x.alias("x"), F.round("magnitude", 1).alias("magnitude"))
        .filter(inside)
        .groupBy(*finest, "magnitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    cells = [F.expr(f"cast(shiftright(fine_{name}, {DEEPEST} - level) as int)").alias(name) for name in ("row", "col")]
    counts = sites.groupBy("fine_row", "fine_col").agg(F.sum("n").alias("n")).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))))
    quarters = counts.select("level", *cells, "n").groupBy("level", "row", "col").agg(F.sum("n").alias("n"))
    parent = [(F.col("level") - 1).alias("level"), F.shiftright("row", 1).alias("row"), F.shiftright("col", 1).alias("col")]
    split = quarters.groupBy(*parent).agg(F.count(F.lit(1)).alias("quarters"), F.min("n").alias("least")).filter((F.col("quarters") == 4) & (F.col("least") >= min_events))
    whole = counts.select("fine_row", "fine_col", "level", *cells).join(split, ["level", "row", "col"], "left_anti")
    own = whole.groupBy("fine_row", "fine_col").agg(F.min("level").alias("level"))
    by_magnitude = sites.join(own, ["fine_row", "fine_col"]).select("level", *cells, "magnitude", "n").groupBy("level", "row", "col", "magnitude").agg(F.sum("n").alias("n"))
    most = F.max(F.struct("n", "magnitude")).alias("most")
    return by_magnitude.groupBy("level", "row", "col").agg(F.sum("n").alias("n_events"), most).select("level", "row", "col", "n_events", F.col("most.magnitude").alias("completeness"))


# -- changes of rate -----------------------------------------------------------------
PERIOD_COST = 10.0
EQUAL_COST = 1e-9


def best_periods(counts: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """First days of the periods with the least total cost.

    A period of d days with n events costs ``period_cost - n ln(n / d)``. The
    best division from each day on follows from those of later days. Of equal
    ones the one with fewer periods counts, then the one that changes earlier.
    """
    days = len(counts)
    before = np.concatenate([[0], np.cumsum(counts)])
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for day in range(days - 1, -1, -1):
        n = (before[day + 1 :] - before[day]).astype(float)
        total = period_cost - n * np.log(np.maximum(n, 1) / np.arange(1, days - day + 1)) + cost[day + 1 :]
        equal = np.flatnonzero(total <= total.min() + EQUAL_COST)
        best = equal[np.argmin(periods[day + 1 :][equal])]
        cost[day], periods[day], following[day] = total[best], periods[day + 1 + best] + 1, day + 1 + best
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def rate_change_points(catalog: DataFrame) -> DataFrame:
    """The periods of constant rate of each province's mainshocks.

    A province comes to Python as its daily counts, one row a day at most, so
    its size is bounded by the calendar however many events it has.
    """
    first, end = dt.date.fromisoformat(FIRST_DAY), dt.date.fromisoformat(END_DAY)
    strong = catalog.filter(
        (F.col("magnitude") >= MIN_MAGNITUDE) & (F.col("date_time") >= F.lit(FIRST_DAY).cast("timestamp")) & (F.col("date_time") < F.lit(END_DAY).cast("timestamp"))
    )
    mainshocks = decluster_catalog(catalog).filter("is_mainshock").select("id")
    daily = strong.join(mainshocks, "id", "left_semi").groupBy("province", F.to_date("date_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((end - first).days, np.int64)
        counts[[(day - first).days for day in rows["day"]]] = rows["n"]
        starts = best_periods(counts)
        ends = [*starts[1:], len(counts)]
        n = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        day = lambda number: first + dt.timedelta(days=number)
        return pd.DataFrame(
            {
                "province": rows["province"].iloc[0],
                "start_date": [day(a) for a in starts],
                "end_date": [day(b - 1) for b in ends],
                "n_events": n,
                "rate_per_day": [events / (b - a) for events, a, b in zip(n, starts, ends)],
            }
        )

    return daily.groupBy("province").applyInPandas(divide, "province string, start_date date, end_date date, n_events long, rate_per_day double")


# -- background activity ----------------------------------------------------------------
TRIGGER_KM, TRIGGER_DAYS = 50.0, 30.0
NEAR_KM = 10.0
DAY_LIMITS = [1.0, 5.0, TRIGGER_DAYS]
REGION_KM2 = 2_300_000.0
LEARNING_ROUNDS = 50
# Classes of pairs: whole magnitudes 0 to 10, three spans of days, two rings.
RINGS = [np.pi * NEAR_KM**2, np.pi * (TRIGGER_KM**2 - NEAR_KM**2)]
SPANS = np.diff([0.0, *DAY_LIMITS])
CLASSES = 11 * len(SPANS) * len(RINGS)


def possible_triggers(events: DataFrame) -> DataFrame:
    """For each time and place with events that earlier ones may have triggered:
    ``classes`` of such pairs and ``pairs``, how many there are of each."""
    reach_us = int(TRIGGER_DAYS * MICROS_PER_DAY)
    site = ["t", "lat", "lon"]
    # Events at one time and place are one site, compared once.
    sources = events.groupBy(*site, "level").agg(F.count(F.lit(1)).alias("n"))
    probes = with_cells_in_reach(sources, "lat", "lon", "t", TRIGGER_KM, reach_us).select(*CELL, "level", "n", *[F.col(c).alias(f"s_{c}") for c in site])
    places = with_cell(events.select(*site).distinct(), "lat", "lon", "t", TRIGGER_KM, reach_us)
    days, km = (F.col("t") - F.col("s_t")) / F.lit(float(MICROS_PER_DAY)), haversine_km("s_lat", "s_lon", "lat", "lon")
    near = probes.hint("merge").join(places, CELL).filter((F.col("t") > F.col("s_t")) & (days <= TRIGGER_DAYS)).withColumn("km", km).filter(F.col("km") <= TRIGGER_KM)
    span = F.when(days <= DAY_LIMITS[0], 0).when(days <= DAY_LIMITS[1], 1).otherwise(2)
    kind = ((F.col("level") * 3 + span) * 2 + F.when(F.col("km") <= NEAR_KM, 0).otherwise(1)).cast("int")
    counted = near.groupBy(*site, kind.alias("class")).agg(F.sum("n").alias("pairs"))
    found = counted.groupBy(*site).agg(F.sort_array(F.collect_list(F.struct("class", "pairs"))).alias("c"))
    return found.select(*site, F.col("c.class").alias("classes"), F.col("c.pairs").alias("pairs"))


def chance_sums(patterns: DataFrame, background: float, rates: np.ndarray) -> np.ndarray:
    """The summed chances of background activity and of each class of triggers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES + 1)
        for batch in batches:
            if batch.num_rows:
                kinds, pairs = (batch.column(c).flatten().to_numpy() for c in ("classes", "pairs"))
                starts = batch.column("classes").offsets.to_numpy()[:-1]
                parts = pairs * rates[kinds]
                events = batch.column("events").to_numpy() / (background + np.add.reduceat(parts, starts - starts[0]))
                sums[0] += (background * events).sum()
                sizes = np.diff(np.append(starts - starts[0], len(parts)))
                sums[1:] += np.bincount(kinds, parts * np.repeat(events, sizes), CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()])], ["sums"])

    return np.sum([row.sums for row in patterns.mapInArrow(add, "sums array<double>").collect()] + [np.zeros(CLASSES + 1)], axis=0)


def triggering_probabilities(catalog: DataFrame, rounds: int = LEARNING_ROUNDS) -> DataFrame:
    """Each event's chance of being background activity instead of an aftershock.

    Rates of background activity and of triggering, by magnitude, time and
    distance, are learned from the catalog by expectation maximisation. Pairs
    are searched once and counted by class. Events with equal counts share
    their chances, so a round reads one row for each such pattern and brings
    back one sum for each class.
    """
    spark = catalog.sparkSession
    work = new_work_dir(spark, "triggering")
    usable = usable_place_and_time("date_time") & F.col("magnitude").between(MIN_MAGNITUDE, 10)
    events = catalog.filter(usable).select("id", F.unix_micros("date_time").alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.floor("magnitude").alias("level"))
    events.write.parquet(f"{work}/events")
    events = spark.read.parquet(f"{work}/events")
    possible_triggers(events).write.parquet(f"{work}/triggers")
    explained = events.join(spark.read.parquet(f"{work}/triggers"), ["t", "lat", "lon"], "left")
    explained.select("id", "classes", "pairs").write.parquet(f"{work}/explained")
    explained = spark.read.parquet(f"{work}/explained")
    explained.filter("classes is not null").groupBy("classes", "pairs").agg(F.count(F.lit(1)).alias("events")).write.parquet(f"{work}/patterns")
    patterns = spark.read.parquet(f"{work}/patterns")

    first, last = events.agg(F.min("t"), F.max("t")).first()
    alone = explained.filter("classes is null").count()
    by_level = dict(events.groupBy("level").count().collect())
    exposure = np.array([max(1, by_level.get(level, 0)) * days * ring for level in range(11) for days in SPANS for ring in RINGS])
    days = max((last or 0) - (first or 0), 1) / MICROS_PER_DAY
    background, rates = 1.0, np.ones(CLASSES)
    for _ in range(rounds):
        sums = chance_sums(patterns, background, rates)
        background, rates = float(alone + sums[0]) / (REGION_KM2 * days), sums[1:] / exposure
    learned = F.array(*[F.lit(float(rate)) for rate in rates])
    triggered = F.aggregate(F.arrays_zip("classes", "pairs"), F.lit(0.0), lambda total, c: total + c["pairs"] * F.get(learned, c["classes"]))
    return explained.select("id", F.when(F.col("classes").isNull(), 1.0).otherwise(background / (background + triggered)).alias("p_background"))


# -- uncertainty of b-values ---------------------------------------------------------
RESAMPLES = 2000


def b_value_intervals(
    catalog: DataFrame,
    completeness: float = COMPLETENESS_MAGNITUDE,
    bin_width: float = MAGNITUDE_BIN,
    min_events: int = MIN_EVENTS_FOR_B_VALUE,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """The b-value of each province with the interval that holds it at 95%.

    In a Poisson bootstrap, every event counts a random number of times in each
    resample, once on average. Events of equal magnitude add up to one such number
    around theirs, so only counts by magnitude are resampled: the work after the
    first aggregation doesn't grow with the catalog. Random numbers follow from the
    province and its counts, so a rerun gives the same interval.

    Provinces with fewer than ``min_events`` events are left out, like magnitudes
    that are null or not finite. '' and NULL are provinces of their own.
    """

    def resample(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("magnitude")
        n, above = counts["n"].to_numpy(), counts["magnitude"].to_numpy() - (completeness - bin_width / 2)
        if n.sum() < min_events:
            return pd.DataFrame(columns=["province", "n", "b_value", "b_low", "b_high"])
        province = counts["province"].iloc[0]
        random = np.random.default_rng(zlib.crc32(repr(province).encode()))
        total, weighted = np.zeros(resamples), np.zeros(resamples)
        for times, excess in zip(n, above):
            drawn = random.poisson(times, resamples)
            total += drawn
            weighted += drawn * excess
        drawn = total > 0
        low, high = np.quantile(math.log10(math.e) * total[drawn] / weighted[drawn], [0.025, 0.975])
        return pd.DataFrame([(province, n.sum(), math.log10(math.e) * n.sum() / (n * above).sum(), low, high)], columns=["province", "n", "b_value", "b_low", "b_high"])

    usable = (F.col("magnitude") >= completeness) & (F.col("magnitude") < float("inf"))
    counts = catalog.filter(usable).groupBy("province", "magnitude").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("province").applyInPandas(resample, "province string, n long, b_value double, b_low double, b_high double")
