"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects vectors onto a few random directions and cuts every
projection into steps of equal width, which gives a cell per vector. A query
looks into the cells where its neighbours most probably are, best first. Rows of
those cells are compared by their exact inner product, and what the tables find
is merged.

Vectors are first brought to one length with an extra component, so the largest
inner product is also the nearest point.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscat.llm.common import written
from seiscat.sources.tables import read_table

NEAREST = 20
TABLES = 4
DIRECTIONS = 8
WIDTH = 2.5
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200
SAMPLE_RECALL = 0.96
# If more cells than that are needed, every row is compared.
MOST_PROBES = 4096
BLOCK_ROWS = 16_384
QUERY_SLICE = 256


@dataclass
class Hashing:
    """Random projections, the largest length of a vector, how similar
    neighbours are, how many cells a query visits per table, and whether that
    finds enough of a sample's neighbours."""

    ways: np.ndarray
    shifts: np.ndarray
    longest: float
    similarity: float = 0.5
    probes: int = 8
    reliable: bool = True

    def project(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """Projections of each vector: rows x tables x directions."""
        sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (sizes if as_query else self.longest)
        rest = np.zeros_like(sizes) if as_query else np.sqrt(np.maximum(0, 1 - (sizes / self.longest) ** 2))
        return np.tensordot(np.hstack([unit, rest]), self.ways, axes=([1], [2]))

    def _keys(self, cells: np.ndarray) -> np.ndarray:
        """One number for a table and a cell in it."""
        tables = np.arange(len(self.ways)).reshape(1, -1, *[1] * (cells.ndim - 3))
        steps = 64 ** np.arange(DIRECTIONS, dtype=np.int64)
        return (np.clip(cells + 32, 0, 63) * steps).sum(axis=-1) + (tables << 6 * DIRECTIONS)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return self._keys(np.floor((self.project(vectors, False) + self.shifts) / WIDTH).astype(np.int64))

    def probe(self, queries: np.ndarray, probes: int | None = None) -> np.ndarray:
        """The cells to visit, rows x tables x probes, in falling order of the
        estimated chance that a neighbour lies there.

        A neighbour's projection scatters around the query's, drawn towards 0
        by their similarity. Chances multiply over the directions, so keeping
        the best cells after each direction loses none of the best overall.
        """
        wanted = probes or self.probes
        centre = self.project(queries, True) * self.similarity + self.shifts
        spread = max(0.05, np.sqrt(1 - self.similarity**2))
        own = np.floor(centre / WIDTH).astype(np.int64)
        rows, tables, directions = own.shape
        chance, cells = np.zeros((rows, tables, 1)), np.zeros((rows, tables, 1, 0), np.int64)
        for d in range(directions):
            steps = own[:, :, d, None] + np.arange(-2, 3)
            below = lambda edge: 1 / (1 + np.exp(-np.clip(1.702 * (edge * WIDTH - centre[:, :, d, None]) / spread, -40, 40)))
            here = np.log(np.maximum(below(steps + 1) - below(steps), 1e-18))
            chance = (chance[:, :, :, None] + here[:, :, None, :]).reshape(rows, tables, -1)
            longer = np.concatenate([np.repeat(cells, 5, axis=2), np.tile(steps, (1, 1, cells.shape[2]))[..., None]], axis=3)
            best = np.argsort(-chance, axis=2, kind="stable")[:, :, :wanted]
            chance, cells = np.take_along_axis(chance, best, 2), np.take_along_axis(longer, best[..., None], 2)
        return self._keys(cells)


def fit_hashing(sample: np.ndarray, total: int, longest: float, nearest: int = NEAREST) -> Hashing:
    """Set similarity and probes from a sample of ``total`` vectors, so that the
    sample's own nearest neighbours are found at ``SAMPLE_RECALL``."""
    rng = np.random.default_rng(11)
    hashing = Hashing(rng.standard_normal((TABLES, DIRECTIONS, sample.shape[1] + 1)), rng.random((TABLES, DIRECTIONS)) * WIDTH, longest)
    queries = sample[:SAMPLE_QUERIES]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    few = max(1, min(len(sample) - 1, ceil(nearest * len(sample) / total)))
    top = np.argsort(-scores, axis=1)[:, :few]
    if len(sample) > 1:
        lengths = np.linalg.norm(queries, axis=1, keepdims=True) * longest
        hashing.similarity = float(np.clip((np.take_along_axis(scores, top, 1) / lengths).mean(), 0.05, 0.95))
    cells = hashing.cells(sample)
    while True:
        visited = hashing.probe(queries)
        hits = (cells[top][:, :, :, None] == visited[:, None]).any(axis=(2, 3))
        hashing.reliable = bool(hits.mean() >= SAMPLE_RECALL)
        if hashing.reliable or hashing.probes >= MOST_PROBES:
            return hashing
        hashing.probes *= 2


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` in double precision, without rows that are null
    or zero or hold a null or non-finite component, or whose length differs
    from that of most."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _compare(nearest: int, everywhere: bool, rows: pa.Table, queries: pa.Table) -> pa.Table:
    """The best rows of one block for each query that visits it. Of equal
    scores, the smaller vec_id wins."""
    found: list[tuple[np.ndarray, ...]] = []
    if rows.num_rows and queries.num_rows:
        rows = rows.sort_by("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        names, cell_of = np.unique(rows["cell"].to_numpy(), return_inverse=True)
        # A row that came by several cells is compared once.
        single = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)))
        ids, vectors = ids[single], vectors[single]
        longest = np.linalg.norm(vectors, axis=1).max()
        for first in range(0, queries.num_rows, QUERY_SLICE):
            part = queries.slice(first, QUERY_SLICE)
            own, wanted = part["query_id"].to_numpy(), _matrix(part["vector"])
            scores = wanted @ vectors.T
            if not everywhere:
                visits = np.zeros((len(own), len(names) + 1), bool)
                for i, cells in enumerate(part["cells"].to_pylist()):
                    at = np.minimum(np.searchsorted(names, cells), len(names) - 1)
                    visits[i, at[names[at] == cells]] = True
                scores[~np.logical_or.reduceat(visits[:, cell_of], single, axis=1)] = -np.inf
            scores[own[:, None] == ids] = -np.inf
            # A matrix product sums in any order. Rows that its error could have put
            # on either side of the bound are ranked by a sum in fixed order.
            errors = 4 * vectors.shape[1] * np.finfo(float).eps * longest * np.linalg.norm(wanted, axis=1)
            for i, line in enumerate(scores):
                bound = np.partition(line, -nearest)[-nearest] - errors[i] if len(line) > nearest else -np.inf
                near = np.flatnonzero((line >= bound) & (line > -np.inf))
                exact = (vectors[near] * wanted[i]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:nearest]
                found.append((np.full(len(best), own[i]), ids[near[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def nearest_neighbours(vectors: DataFrame, is_query: "F.Column", nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row where ``is_query`` holds,
    the rows with the largest inner product found, itself left out.

    Ties go to the smaller vec_id. A query that finds fewer than ``nearest``
    rows in its cells is compared with all rows, and so is every query if cells
    find too few of a sample's neighbours. Cells with many rows are split
    over several blocks, so no task holds more than a few blocks' worth.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors)
    total, longest = rows.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    hashing = fit_hashing(_matrix(sample["vector"]), total, longest, nearest)

    def add_cells(query: bool, batches):
        for batch in batches:
            if batch.num_rows:
                own = _matrix(pa.chunked_array([batch.column("vector")]))
                keys = (hashing.probe(own) if query else hashing.cells(own)).reshape(len(own), -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], ["vec_id", "vector", "cells"])

    kind = "vec_id long, vector array<double>, cells array<long>"
    index = written(rows.mapInArrow(partial(add_cells, False), kind).select("vec_id", "vector", F.explode("cells").alias("cell")), "index")
    asked = written(rows.filter(is_query).mapInArrow(partial(add_cells, True), kind).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks = ceil(total * TABLES / BLOCK_ROWS)
    large = index.groupBy("cell").count().filter(F.col("count") > BLOCK_ROWS // 2).select("cell", F.ceil(F.col("count") / (BLOCK_ROWS // 2)).alias("parts"))
    large = written(large, "large_cells")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    block = lambda part: F.pmod(F.xxhash64("cell", part), F.lit(blocks))
    placed = index.join(large, "cell", "left").withColumn("block", block(F.pmod(F.xxhash64("vec_id"), parts)))
    visits = asked.select("query_id", F.explode("cells").alias("cell")).join(large, "cell", "left")
    visits = visits.select("query_id", "cell", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    visits = visits.groupBy("query_id", block(F.col("part")).alias("block")).agg(F.collect_set("cell").alias("cells"))
    visits = visits.join(asked.select("query_id", "vector").dropDuplicates(["query_id"]), "query_id").select("query_id", "vector", "cells", "block")
    out = "query_id long, vec_id long, score double"
    columns = ["vec_id", "vector", "cell", "block"]
    found = placed.select(columns).groupBy("block").cogroup(visits.groupBy("block")).applyInArrow(partial(_compare, nearest, False), out)
    found = written(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "found")

    # Few or scattered rows: compare what is missing with everything, block by block.
    counts = found.groupBy("query_id").count().filter((F.col("count") >= min(nearest, total - 1)) & F.lit(hashing.reliable))
    short = written(asked.select("query_id", "vector").join(counts, "query_id", "left_anti"), "short")
    if not short.isEmpty():
        once = rows.withColumns({"cell": F.lit(0).cast("long"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))}).select(columns)
        every = short.select("query_id", "vector", F.array(F.lit(0).cast("long")).alias("cells"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
        rest = once.groupBy("block").cogroup(every.groupBy("block")).applyInArrow(partial(_compare, nearest, True), out)
        found = found.unionByName(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
