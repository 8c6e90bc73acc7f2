"""Space-time clustering and nearest-neighbour province filling.

Both avoid comparing every event with every other. Points are mapped to
Cartesian cells on the sphere (chord length never exceeds arc length, so two
points within d km along the surface differ by at most d in each axis) and
only points in neighbouring cells are compared, with the exact haversine
distance as the final test.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscat.functions.geo import EARTH_RADIUS_KM, cell_index, haversine_km, unit_xyz
from seiscat.operators.components import connected_components
from seiscat.session import shared_root

LINK_KM = 20.0
LINK_HOURS = 48
# Cell sides for the nearest-neighbour search, smallest first; the last one
# exceeds the Earth's diameter, so every remaining point is resolved there.
SEARCH_CELLS_KM = [5.0, 20.0, 80.0, 320.0, 1280.0, 5120.0, 20480.0]

_NEIGHBOURS = list(product((-1, 0, 1), repeat=3))


def _with_cells(df: DataFrame, lat: str, lon: str, size_km: float) -> DataFrame:
    x, y, z = unit_xyz(lat, lon)
    return df.withColumns({"_cx": cell_index(x, size_km), "_cy": cell_index(y, size_km), "_cz": cell_index(z, size_km)})


def _neighbour_offsets() -> "F.Column":
    """One row per cell of the 3 x 3 x 3 block around a cell."""
    rows = [F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _NEIGHBOURS]
    return F.explode(F.array(*rows))


# -- event clusters ------------------------------------------------------------------
# Side of the fine cells: a cube of this side has a diagonal below the link
# distance, so any two events in one cell and one time bucket are linked.
_NODE_SHRINK = 0.995
# Nodes meet in blocks of this many cells a side and this many time buckets.
BLOCK_CELLS = 8
BLOCK_BUCKETS = 2


def _arc_km(chord):
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(chord / F.lit(2.0 * EARTH_RADIUS_KM), F.lit(1.0)))


def _blocks(cell: str, reach: int, size: int) -> Column:
    """The blocks of ``size`` cells that hold a cell or one within reach of it."""
    return F.explode(F.sequence(F.floor((F.col(cell) - reach) / size), F.floor((F.col(cell) + reach) / size)))


def with_blocks_in_reach(nodes: DataFrame, reach: int) -> DataFrame:
    """One row for each block that a node reaches: up to ``reach`` cells to every
    side in space, and its own and the next time bucket."""
    for axis in ("x", "y", "z"):
        nodes = nodes.withColumn(f"_b{axis}", _blocks(f"_c{axis}", reach, BLOCK_CELLS))
    ends = [F.floor((F.col("_ct") + later) / BLOCK_BUCKETS) for later in (0, 1)]
    return nodes.withColumn("_bt", F.explode(F.sequence(*ends)))


def meeting_nodes(nodes: DataFrame, reach: int) -> DataFrame:
    """Pairs of nodes at most ``reach`` cells and one time bucket apart, each once,
    with all columns of the earlier one (``a``) and the later one (``b``).

    A node goes to the few blocks it reaches, not to each of the cells in reach:
    most of those are empty, and their number times the nodes is what would be
    shuffled. The sphere's surface bounds the nodes of a block, however many
    events they hold.
    """
    block = ["_bx", "_by", "_bz", "_bt"]
    home = {f"_b{axis}": F.floor(F.col(f"_c{axis}") / BLOCK_CELLS) for axis in ("x", "y", "z")}
    home["_bt"] = F.floor(F.col("_ct") / BLOCK_BUCKETS)
    a = with_blocks_in_reach(nodes, reach).select(*block, *[F.col(c).alias("a" + c) for c in nodes.columns])
    b = nodes.withColumns(home).select(*block, *[F.col(c).alias("b" + c) for c in nodes.columns])
    later = F.col("b_ct") - F.col("a_ct")
    near = (later == 1) | ((later == 0) & (F.col("a_node") < F.col("b_node")))
    for axis in ("x", "y", "z"):
        near &= F.abs(F.col(f"a_c{axis}") - F.col(f"b_c{axis}")) <= reach
    # Spark sizes an explode's output like its input, so that side would look
    # small enough to broadcast; a sort-merge join is requested instead
    # (adaptive execution may still broadcast a side measured small at run time).
    return a.hint("merge").join(b, block).filter(near)


def link_nodes(points: DataFrame, link_km: float = LINK_KM, link_hours: int = LINK_HOURS):
    """Collapse events into nodes and return ``(members, edges)``.

    A node is a fine cell (cube side ``link_km / sqrt(3)``, a little less) in
    one ``link_hours`` time bucket: all its events are pairwise linked. Two
    nodes are linked when some pair of their events is. Nodes within reach of
    each other meet once (see ``meeting_nodes``). Pairs are then decided from
    bounding boxes where that is exact:

    - boxes farther apart than ``link_km``, or times farther apart than
      ``link_hours``: not linked;
    - boxes entirely within ``link_km``: linked exactly when the closest
      times are (the later node's first event and the earlier node's last);
    - all other pairs compare the two nodes' sites (distinct coordinates with
      their first and last time), which is exact because a node spans less
      than ``link_hours``.

    Many events at one place therefore never meet pairwise: they share a node,
    sit in nodes decided by their boxes, or collapse into one site.
    """
    side = link_km / math.sqrt(3.0) * _NODE_SHRINK
    bucket_us = link_hours * 3600 * 1_000_000
    reach = int(math.ceil(link_km / side))
    x, y, z = unit_xyz("lat", "lon")
    pts = points.withColumns({"_x": x, "_y": y, "_z": z}).withColumns(
        {
            "_cx": F.floor(F.col("_x") / side).cast("long"),
            "_cy": F.floor(F.col("_y") / side).cast("long"),
            "_cz": F.floor(F.col("_z") / side).cast("long"),
            "_ct": F.floor(F.col("t_us") / F.lit(bucket_us)).cast("long"),
        }
    )
    cell = ["_cx", "_cy", "_cz", "_ct"]
    shared_root(points.sparkSession)
    # Written once: the node table feeds the probes, the pair join and the
    # membership join.
    nodes = pts.groupBy(*cell).agg(
        F.min("id").alias("_node"),
        *[F.min(c).alias(c + "_lo") for c in ("_x", "_y", "_z")],
        *[F.max(c).alias(c + "_hi") for c in ("_x", "_y", "_z")],
        F.min("t_us").alias("_t_lo"),
        F.max("t_us").alias("_t_hi"),
    ).checkpoint()
    members = pts.join(nodes.select(*cell, F.col("_node").alias("node")), cell).select("id", "node", "t_us", "lat", "lon")

    pairs = meeting_nodes(nodes, reach)

    def axis(a_lo, a_hi, b_lo, b_hi):
        near = F.greatest(F.lit(0.0), F.col(b_lo) - F.col(a_hi), F.col(a_lo) - F.col(b_hi))
        far = F.greatest(F.col(a_hi) - F.col(b_lo), F.col(b_hi) - F.col(a_lo))
        return near, far

    ax = [axis(f"a_{c}_lo", f"a_{c}_hi", f"b_{c}_lo", f"b_{c}_hi") for c in ("x", "y", "z")]
    chord_near = F.sqrt(sum(F.pow(n, 2) for n, _ in ax))
    chord_far = F.sqrt(sum(F.pow(f, 2) for _, f in ax))
    # Time order follows the buckets: the probe's bucket is never later.
    t_near = F.greatest(F.lit(0), F.col("b_t_lo") - F.col("a_t_hi"), F.col("a_t_lo") - F.col("b_t_hi"))
    t_far = F.greatest(F.col("b_t_hi") - F.col("a_t_lo"), F.col("a_t_hi") - F.col("b_t_lo"))
    limit_km, limit_us = F.lit(link_km), F.lit(bucket_us)
    decided = pairs.select(
        F.col("a_node").alias("src"),
        F.col("b_node").alias("dst"),
        F.when((chord_near > limit_km) | (t_near > limit_us), F.lit("no"))
        .when(_arc_km(chord_far) <= limit_km, F.when(t_near <= limit_us, F.lit("yes")).otherwise(F.lit("no")))
        .otherwise(F.lit("check"))
        .alias("_v"),
    )
    sure = decided.filter(F.col("_v") == "yes").select("src", "dst")
    check = decided.filter(F.col("_v") == "check").select("src", "dst").distinct()
    # Undecided pairs compare sites, not events: a site is one coordinate of a
    # node with its first and last time. A node spans less than the time
    # limit, so two sites hold a linked pair of events exactly when they are
    # close enough and their time intervals are at most the limit apart. The
    # number of sites per node is bounded by the node's area, not by how many
    # events happened there.
    sites = members.groupBy("node", "lat", "lon").agg(F.min("t_us").alias("t_lo"), F.max("t_us").alias("t_hi")).checkpoint()
    a = sites.select(F.col("node").alias("src"), *[F.col(c).alias("a_" + c) for c in ("lat", "lon", "t_lo", "t_hi")])
    b = sites.select(F.col("node").alias("dst"), *[F.col(c).alias("b_" + c) for c in ("lat", "lon", "t_lo", "t_hi")])
    site_gap = F.greatest(F.lit(0), F.col("b_t_lo") - F.col("a_t_hi"), F.col("a_t_lo") - F.col("b_t_hi"))
    checked = (
        check.hint("merge")
        .join(a, "src")
        .hint("merge")
        .join(b, "dst")
        .filter((site_gap <= limit_us) & (haversine_km("a_lat", "a_lon", "b_lat", "b_lon") <= limit_km))
        .select("src", "dst")
        .distinct()
    )
    edges = sure.unionByName(checked).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).filter(F.col("src") != F.col("dst"))
    return members.select("id", "node"), edges


def event_clusters(catalog: DataFrame, link_km: float = LINK_KM, link_hours: int = LINK_HOURS) -> DataFrame:
    """Per located, timed event: its cluster (smallest id in its connected
    component of the near-in-space-and-time relation) and the cluster size."""
    points = catalog.filter(
        F.col("date_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("id", F.unix_micros("date_time").alias("t_us"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    members, edges = link_nodes(points, link_km, link_hours)
    comps = connected_components(edges)
    # A node's id is its smallest event id, so a component's smallest node is
    # its smallest event.
    labelled = members.join(comps, F.col("node") == F.col("comp_node"), "left").select(
        "id", F.coalesce("root", "node").alias("cluster_id")
    )
    # Checkpointed, so that both sides are shuffled anew and Spark can split the
    # partition of a cluster that holds much of the catalog.
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return labelled.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


# -- nearest labelled neighbour ------------------------------------------------------------
def nearest_labels(targets: DataFrame, labels: DataFrame, cells_km: list[float] = SEARCH_CELLS_KM) -> DataFrame:
    """For each distinct target coordinate, the nearest label (ties: smaller id).

    ``targets``: (lat, lon); ``labels``: (lat, lon, label_id, label). Each
    level compares a target with labels in the 27 cells around it and keeps
    answers whose distance is at most the cell side: every label outside
    those cells is farther than one side away, so the answer is exact.
    Unresolved targets move on to the next, coarser level.
    """
    shared_root(targets.sparkSession)
    pending = targets.select("lat", "lon").distinct()
    answers = []
    for i, size in enumerate(cells_km):
        last = i == len(cells_km) - 1
        lab = _with_cells(labels, "lat", "lon", size).select(
            F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"), "label_id", "label", "_cx", "_cy", "_cz"
        )
        probes = _with_cells(pending, "lat", "lon", size).select(
            "lat", "lon", F.col("_cx").alias("_bx"), F.col("_cy").alias("_by"), F.col("_cz").alias("_bz"), _neighbour_offsets().alias("_o")
        ).select(
            "lat",
            "lon",
            (F.col("_bx") + F.col("_o.dx")).alias("_cx"),
            (F.col("_by") + F.col("_o.dy")).alias("_cy"),
            (F.col("_bz") + F.col("_o.dz")).alias("_cz"),
        )
        # The probes come from an explode, which Spark underestimates; keep
        # the join a shuffle join rather than a broadcast of the probes.
        cand = probes.hint("merge").join(lab, ["_cx", "_cy", "_cz"]).withColumn(
            "_d", haversine_km("lat", "lon", "l_lat", "l_lon")
        )
        best = cand.groupBy("lat", "lon").agg(F.min(F.struct("_d", "label_id", "label")).alias("_b")).select(
            "lat", "lon", F.col("_b._d").alias("distance_km"), F.col("_b.label_id").alias("label_id"), F.col("_b.label").alias("label")
        )
        if not last:
            best = best.filter(F.col("distance_km") <= F.lit(size))
        best = best.checkpoint()
        answers.append(best)
        if last:
            break
        pending = pending.join(best.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
        if pending.limit(1).count() == 0:
            break
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out


def province_from_coordinates(catalog: DataFrame) -> DataFrame:
    """Predict a province for events without one from the nearest event with one.

    Labelled events at the same coordinates are reduced to the one with the
    smallest id before searching, which bounds the candidates per cell by the
    number of distinct coordinates rather than by the number of events.
    """
    located = catalog.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    has_label = F.col("province").isNotNull() & (F.col("province") != "")
    labels = (
        located.filter(has_label)
        .groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .agg(F.min(F.struct("id", "province")).alias("_l"))
        .select("lat", "lon", F.col("_l.id").alias("label_id"), F.col("_l.province").alias("label"))
    )
    targets = located.filter(~has_label).select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    best = nearest_labels(targets, labels)
    return targets.join(best, ["lat", "lon"]).select("id", F.col("label").alias("predicted_province"), "distance_km")
