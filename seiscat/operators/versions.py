"""What changed between published snapshots: versions of events and their times,
alerts on strong ones, and the edits from one bulletin to the next."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seiscat.schemas import RAW_FIELDS

# Functions that run in Python workers travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT = ["datetime", "latitude", "longitude"]
STATED = ["depth_km", "magnitude", "relative_location"]


def located(clean: DataFrame) -> DataFrame:
    """Cleaned records that name an event: those with a time and both coordinates."""
    return clean.dropna(subset=EVENT)


# -- versions --------------------------------------------------------------------
def event_versions(timed: DataFrame) -> DataFrame:
    """Every published version of each event with the time it held.

    ``timed`` has cleaned records with ``published_at``, the time of their
    snapshot. A snapshot states for an event the greatest depth, then
    magnitude, then location among its records. A version begins with the
    first statement, or one that differs from the version before, and holds
    until the next begins.
    """
    # Structs compare field by field with NULL lowest, and the aggregate
    # combines map-side: repeated records shrink before the shuffle.
    stated = located(timed).groupBy(*EVENT, "published_at").agg(F.max(F.struct(*STATED)).alias("now"))
    history = Window.partitionBy(*EVENT).orderBy("published_at")
    before = F.lag(F.struct("now")).over(history)
    changes = stated.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before.now").eqNullSafe(F.col("now")))
    return changes.select(
        *EVENT,
        F.row_number().over(history).alias("version_no"),
        *[f"now.{c}" for c in STATED],
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(history).alias("valid_to"),
    )


def as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The versions that held at ``moment``: the events as known then."""
    return versions.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


# -- alerts ------------------------------------------------------------------------
ALERT_MAGNITUDE = 4.0
NEWS_DAYS = 7


def magnitude_statements(timed: DataFrame) -> DataFrame:
    """The greatest magnitude that each file states for each event."""
    stated = located(timed).filter(F.col("magnitude").isNotNull())
    return stated.groupBy(*EVENT, "modification_time", "path").agg(F.max("magnitude").alias("magnitude"))


def new_alerts(statements: DataFrame, last_alerts: DataFrame) -> DataFrame:
    """Alerts that newly landed files raise, given each event's last alert.

    An event is first alerted by a file that states a magnitude of 4.0 or more
    within 7 days after it; from then on by each file that states another
    magnitude than the one before. ``last_alerts`` has ``alert_no`` and
    ``magnitude`` of earlier ones.
    """
    known = last_alerts.select(*EVENT, F.col("alert_no").alias("last_no"), F.col("magnitude").alias("last_magnitude"))
    news = (F.col("magnitude") >= ALERT_MAGNITUDE) & (F.col("modification_time") <= F.col("datetime") + F.expr(f"INTERVAL {NEWS_DAYS} DAYS"))
    order = Window.partitionBy(*EVENT).orderBy("modification_time", "path")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alerted = statements.join(known, EVENT, "left").withColumn("on", F.col("last_no").isNotNull() | F.max(news).over(so_far))
    # While an event is alerted, its last alert states what the file before did.
    was_on = F.coalesce(F.lag("on").over(order), F.col("last_no").isNotNull())
    stated_before = F.coalesce(F.lag("magnitude").over(order), F.col("last_magnitude"))
    raised = alerted.withColumns({"was_on": was_on, "stated_before": stated_before}).filter("`on` and (not was_on or magnitude <> stated_before)")
    return raised.select(
        *EVENT,
        (F.coalesce("last_no", F.lit(0)) + F.row_number().over(order)).cast("int").alias("alert_no"),
        "magnitude",
        F.col("modification_time").alias("issued_at"),
    )


# -- edits between bulletins ---------------------------------------------------------
PLACE = ["path", "line_no"]


def longest_common(old: list, new: list) -> list[tuple[int, int]]:
    """Positions of the longest common subsequence of two lists.

    Equal elements are points with an old and a new position; the longest chain
    that rises in both is built by keeping, for every length, the chain that
    ends earliest in the new list.
    """
    places = defaultdict(list)
    for position, item in enumerate(new):
        places[item].append(position)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, item in enumerate(old):
        # From the last place to the first, so that one element is used once.
        for j in reversed(places.get(item, ())):
            length = bisect_left(ends, j)
            chain = (i, j, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[length]:
                ends[length], chains[length] = j, chain
    found = []
    chain = chains[-1] if chains else None
    while chain:
        found.append(chain[:2])
        chain = chain[2]
    return found[::-1]


def snapshot_changes(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The shortest list of edits that turns each snapshot into the next.

    ``rows`` are landed records; ``snapshots`` has the files' ``path`` and
    ``published_at``. A snapshot is the list of its records in the order of
    ``path`` and ``line_no``; those published at one time are one. Returns one row
    per edit: ``published_at`` of the newer snapshot, ``change`` (``added``,
    ``removed``, or ``changed`` for a record replaced by one about the same time
    and place), ``old`` and ``new`` (the record's place and fields).

    Only records that both snapshots hold are aligned, by hash, in one task for
    each pair of snapshots; what a long history shares with a daily bulletin is
    no more than the bulletin.
    """
    # One row a snapshot: a list as short as the calendar.
    calendar = Window.orderBy("published_at")
    times = snapshots.select("published_at").distinct()
    times = times.select("published_at", F.lag("published_at").over(calendar).isNull().alias("is_first"), F.lead("published_at").over(calendar).alias("next"))
    # The hash skips NULLs, so it is told where they stand.
    whole = [part for name in RAW_FIELDS for part in (F.col(name).isNull(), F.col(name))]
    # Landed records are far larger in memory than in Parquet: without the hints, Spark
    # may take them for the small side of a join and broadcast them.
    places = rows.select(*PLACE, F.xxhash64(*whole).alias("hash")).join(snapshots.join(times, "published_at").hint("merge"), "path")

    def sides(added: Column, removed: Column) -> Column:
        """The pairs of snapshots in which a record is new or old."""
        as_new = F.when(~F.col("is_first") & added, F.struct("published_at", F.lit(True).alias("is_new")))
        as_old = F.when(F.col("next").isNotNull() & removed, F.struct(F.col("next").alias("published_at"), F.lit(False).alias("is_new")))
        return F.array_compact(F.array(as_new, as_old))

    # Here and below, a record is shuffled once and then stands in both of its pairs.
    hashed = places.select(*PLACE, "hash", sides(F.lit(True), F.lit(True)).alias("sides")).repartition("hash")
    paired = hashed.select(*PLACE, "hash", F.inline("sides"))
    alike = Window.partitionBy("published_at", "hash")
    candidates = paired.withColumns({"a": F.min("is_new").over(alike), "b": F.max("is_new").over(alike)}).filter("a <> b")

    def align(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(PLACE)
        old, new = part[~part["is_new"]], part[part["is_new"]]
        kept = longest_common(old["hash"].tolist(), new["hash"].tolist())
        return pd.concat([old.iloc[[i for i, _ in kept]], new.iloc[[j for _, j in kept]]])[[*PLACE, "is_new"]]

    kept = candidates.select("published_at", "is_new", *PLACE, "hash").groupBy("published_at").applyInPandas(align, "path string, line_no long, is_new boolean")
    kept = kept.groupBy(*PLACE).agg(F.max("is_new").alias("kept_new"), F.max(~F.col("is_new")).alias("kept_old"))
    changed = sides(~F.coalesce("kept_new", F.lit(False)), ~F.coalesce("kept_old", F.lit(False)))
    edited = places.drop("hash").repartition(*PLACE).distinct().join(kept, PLACE, "left").select(F.col("path").alias("_path"), F.col("line_no").alias("_line"), changed.alias("sides"))
    edited = edited.filter(F.size("sides") > 0)
    # Whole records are shuffled to find those edited, and these once more to match them.
    edits = rows.join(edited.hint("merge"), (F.col("path") == F.col("_path")) & F.col("line_no").eqNullSafe(F.col("_line")))
    edits = edits.select(*PLACE, *RAW_FIELDS, "sides").repartition(*EVENT).select(*PLACE, *RAW_FIELDS, F.inline("sides"))
    # The first record removed at a time and place was changed to the first one added there, and so on.
    event = ["published_at", *EVENT]
    numbered = edits.withColumn("nth", F.row_number().over(Window.partitionBy(*event, "is_new").orderBy(*PLACE)))
    record = F.struct(*PLACE, *RAW_FIELDS)
    matched = numbered.groupBy(*event, "nth").agg(F.max(F.when(~F.col("is_new"), record)).alias("old"), F.max(F.when(F.col("is_new"), record)).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return matched.select("published_at", change.alias("change"), "old", "new")
