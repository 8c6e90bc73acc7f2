"""Interleaving sources so that every stretch of the result has the target mix.

Each source's documents are cut into blocks of equal size. As in proportionate
fair scheduling, the k-th block of a source with weight w may not be placed
before slot k/w and must be placed by slot (k+1)/w. Placing the block with the
earliest deadline first meets all of them, so after any number of slots every
source is less than one block from its exact share. Weights are never rounded.
How many blocks each source has placed tells all about the slots that follow, so
only these numbers are kept for each frame of slots, and Spark fills the frames.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscat.llm.common import documents, written

BLOCK_CHARS = 1 << 16
FRAME_SLOTS = 1 << 13
FLATTEN = 0.7
BUCKET_ROWS = 512


def frame(shares: list[int], first: int = 0, slots: int | None = None, placed: list[int] | None = None) -> list[int]:
    """Which source fills each of ``slots`` slots from ``first`` on, if ``shares[i]``
    of every ``sum(shares)`` blocks are source i's and it has ``placed[i]`` so far."""
    total = sum(shares)
    placed = placed or [0] * len(shares)
    waiting = [(placed[i] * total // n, i, placed[i]) for i, n in enumerate(shares) if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order = []
    for slot in range(first, first + (total if slots is None else slots)):
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // shares[i]), i, k))
        _, i, k = heapq.heappop(ready)
        order.append(i)
        heapq.heappush(waiting, ((k + 1) * total // shares[i], i, k + 1))
    return order


def plan(blocks: dict[str, int], weights: dict[str, float], most_slots: int = FRAME_SLOTS) -> tuple[int, dict[str, Fraction]]:
    """Number of frames, and each source's exact share of one, in blocks.

    As many frames of at most ``most_slots`` slots as it takes to place every
    block of every source at least once at the target weights.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    total = sum(exact.values())
    slots = ceil(max(n * total / exact[s] for s, n in blocks.items()))
    frames = ceil(slots / most_slots)
    return frames, {s: ceil(slots / frames) * w / total for s, w in exact.items()}


def frame_starts(shares: list[int], frames: int, slots: int) -> list[list[int]]:
    """How many blocks each source has placed before each frame, and after the last."""
    placed = [[0] * len(shares)]
    for n in range(frames):
        more = Counter(frame(shares, n * slots, slots, placed[-1]))
        placed.append([before + more[i] for i, before in enumerate(placed[-1])])
    return placed


def slot_table(spark: SparkSession, names: list[str], shares: list[int], starts: list[list[int]], slots: int) -> DataFrame:
    """``_source, _at`` and ``_slot``: where the blocks of each source go, by number."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, start in zip(*(c.to_pylist() for c in batch.columns)):
                seen, rows = list(start), []
                for slot, i in enumerate(frame(shares, n * slots, slots, start), n * slots):
                    rows.append((names[i], seen[i], slot))
                    seen[i] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))], ["_source", "_at", "_slot"])

    frames = spark.createDataFrame(list(enumerate(starts[:-1])), "frame long, placed array<long>")
    # Once written, its size is known, and it is broadcast as long as it is small.
    return written(frames.mapInArrow(fill, "_source string, _at long, _slot long"), "slots")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its ``slot`` in the mixed order.

    ``weights`` maps each source to its target share of the text; without it,
    natural shares are flattened by the power ``FLATTEN``, which lifts small
    sources. No document is left out: a source with too little text for its
    weight is read again, so its rows return with ``epoch`` 1, 2 and so on.
    Order by ``slot, place`` for the mix. A null source counts as the source ''.
    Within a source, order is that of a hash of doc_id and text.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    size = F.length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long")
    rows = docs.withColumns({"_source": source, "_size": size, "_order": F.xxhash64("doc_id", "text")})
    # A running total over a large source is split into buckets of the hash.
    bits = max(1, ceil(docs.count() / BUCKET_ROWS)).bit_length()
    rows = rows.withColumn("_bucket", F.shiftright("_order", 64 - bits))
    sums = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    totals = {r[0]: r[1] for r in sums.groupBy("_source").agg(F.sum("_sum")).collect()}
    if not totals:
        return docs.withColumns({"epoch": F.lit(0).cast("long"), "slot": F.lit(0).cast("long"), "place": F.lit(0).cast("long")})
    blocks = {s: -(-n // block_chars) for s, n in sorted(totals.items())}
    weights = weights or {s: n**FLATTEN for s, n in totals.items()}
    if missing := [s for s in blocks if not weights.get(s, 0) > 0]:
        raise ValueError(f"no weight above 0 for the sources {missing}")
    frames, shares = plan(blocks, weights)

    names, slots = list(shares), int(sum(shares.values()))
    whole = lcm(*(share.denominator for share in shares.values()))
    parts = [int(share * whole) for share in shares.values()]
    starts = frame_starts(parts, frames, slots)
    pattern = slot_table(spark, names, parts, starts, slots)
    sizes = spark.createDataFrame([(s, blocks[s], n) for s, n in zip(names, starts[-1])], "_source string, _blocks long, _turns long")

    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(starts, ["_source", "_bucket"])
    placed = placed.withColumn("place", F.col("_before") + F.col("_inside")).join(F.broadcast(sizes), "_source")
    block = F.floor(F.col("place") / block_chars)
    epochs = F.floor((F.col("_turns") - 1 - block) / F.col("_blocks"))
    turns = placed.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs))).withColumn("_at", block + F.col("epoch") * F.col("_blocks"))
    turns = turns.join(pattern, ["_source", "_at"])
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "slot", "place")]
    return turns.select(*own, "epoch", F.col("_slot").alias("slot"), "place")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix_sources(documents(spark, tables_dir)).select("doc_id", "source", "epoch", "slot", "place")
