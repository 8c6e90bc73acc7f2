"""Packing documents into as few fixed-length token sequences as best fit finds.

Documents stay whole unless they are longer than a sequence. Each Spark
partition packs its own documents by best fit and writes them at once, with the
sequence that each went to. What remains are underfull sequences. These meet in
a tree: groups of partitions put their underfull sequences into each other, as
items of a further best fit, then groups of groups, up to the root.

After a best fit any two sequences together exceed the length, so at most one
is no more than half full, and each merge uses up such a one. A node of the
tree can therefore see only as many merges as it has siblings on the way up;
it passes on that many of its emptiest sequences, which lose no merge, and all
others are final. What moves is thus a few rows for each partition, never text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, text_slices, written
from seiscat.llm.tokenizing import encoder, tokenizer_json

SEQUENCE_IDS = 1024
END_ID = 2
# Ids that a task holds before it packs them, longest documents first.
IDS_AT_ONCE = 16_000_000
# Nodes merged into one, and the underfull sequences each passes on: enough for
# the siblings on nine levels, so for more than a hundred million partitions.
FAN_IN = 8
PASSED_ON = 64

PLACED = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("node", pa.int64()), ("ids", pa.binary())]
)
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, node long, ids binary"
# A sequence of the tree: its fill, and the sequences put into it, each with its new offset.
MERGED_SCHEMA = "node long, sequence_id long, fill long, members array<long>, offsets array<long>, open boolean"


class Sequences:
    """Sequences under way by their free room; finds the one an item fills best."""

    def __init__(self, length: int):
        self.length = length
        self.by_room: list[list] = [[] for _ in range(length + 1)]
        self.rooms = 0

    def add(self, sequence: object, fill: int) -> None:
        room = self.length - fill
        if room > 0:
            self.by_room[room].append(sequence)
            self.rooms |= 1 << room

    def take(self, size: int) -> tuple[object, int] | None:
        """Remove and return the fullest sequence with room for ``size``, and its fill."""
        fitting = self.rooms >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence, self.length - room

    def emptiest(self, count: int) -> list[tuple[object, int]]:
        found = ((sequence, self.length - room) for room in range(self.length, 0, -1) for sequence in self.by_room[room])
        return [pair for pair, _ in zip(found, range(count))]


def merge_node(rows: pd.DataFrame, length: int, node: int) -> pd.DataFrame:
    """Best fit over the underfull sequences of one node of the tree."""
    sequences = Sequences(length)
    members = {}
    for row in rows.sort_values(["fill", "sequence_id"], ascending=[False, True]).itertuples():
        found = sequences.take(row.fill)
        into, fill = found or (row.sequence_id, 0)
        held = members.setdefault(into, ([], [], [0]))
        held[0].extend(row.members)
        held[1].extend(fill + offset for offset in row.offsets)
        held[2][0] = fill + row.fill
        sequences.add(into, fill + row.fill)
    passed_on = {sequence for sequence, _ in sequences.emptiest(PASSED_ON)}
    merged = [(node, into, fill[0], inside, offsets, into in passed_on) for into, (inside, offsets, fill) in members.items()]
    return pd.DataFrame(merged, columns=["node", "sequence_id", "fill", "members", "offsets", "open"])


def merged_sequences(underfull: DataFrame, length: int) -> DataFrame:
    """``sequence_id, into, shift`` for each sequence that the tree put into another."""
    last = underfull.agg(F.max("node")).first()[0]
    own = F.array("sequence_id"), F.array(F.lit(0).cast("long"))
    level = underfull.select("node", "sequence_id", "fill", own[0].alias("members"), own[1].alias("offsets"))
    done = []
    while last:
        last //= FAN_IN
        parents = level.withColumn("node", F.floor(F.col("node") / FAN_IN))
        merge = lambda key, rows: merge_node(rows, length, int(key[0]))
        merged = written(parents.groupBy("node").applyInPandas(merge, MERGED_SCHEMA), "merged")
        done.append(merged if not last else merged.filter("not open"))
        level = merged.filter("open").drop("open")
    moves = underfull.select("sequence_id", F.col("sequence_id").alias("into"), F.lit(0).cast("long").alias("shift")).limit(0)
    for merged in done:
        inside = merged.select(F.col("sequence_id").alias("into"), F.explode(F.arrays_zip("members", "offsets")).alias("m"))
        moves = moves.unionByName(inside.select(F.col("m.members").alias("sequence_id"), "into", F.col("m.offsets").alias("shift")).filter("sequence_id <> into"))
    return moves


def pack_best_fit(docs: DataFrame, definition: str, length: int = SEQUENCE_IDS, end_id: int = END_ID) -> DataFrame:
    """Put all documents into sequences of at most ``length`` ids.

    Every document is encoded whole, with ``end_id`` appended; a null text
    counts as empty. Only a document longer than a sequence is cut, into pieces
    of ``length`` ids after a first piece that may be shorter. Rows with equal
    or null doc_id are packed one by one like any others.

    Returns ``doc_id, piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length, sequence_id, offset`` (place in the sequence) and
    ``ids`` (little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId()
        next_id = node << 33
        sequences = Sequences(length)

        def packed(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows = []
            for doc_id, ids in sorted(held, key=lambda item: -(len(item[1]) // 4 % length)):
                total = len(ids) // 4
                first = total % length
                cuts = [0, *range(first or length, total + 1, length)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    size = stop - start
                    found = sequences.take(size)
                    if not found:
                        found, next_id = (next_id, 0), next_id + 1
                    sequences.add(found[0], found[1] + size)
                    rows.append((doc_id, piece, start, size, *found, None, ids[4 * start : 4 * stop]))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PLACED)], schema=PLACED)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PLACED)], schema=PLACED)

        held, size = [], 0
        for part, texts in text_slices(batches):
            encoded = [ids + end for ids in encoder(shared.value).encode(texts)]
            held += zip(part.column("doc_id").to_pylist(), encoded)
            size += sum(map(len, encoded)) // 4
            if size >= IDS_AT_ONCE:
                yield from packed(held)
                held, size = [], 0
        yield from packed(held)
        # Rows without ids tell the tree which sequences have room, and how full they are.
        rows = [(None, None, None, fill, sequence, None, node, None) for sequence, fill in sequences.emptiest(PASSED_ON)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(PLACED), PLACED)], schema=PLACED)

    placed = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(place, PLACED_SCHEMA), "placed")
    underfull = placed.filter("node is not null").select("node", "sequence_id", F.col("length").alias("fill"))
    moves = written(merged_sequences(underfull, length), "moves").withColumnRenamed("sequence_id", "_from")
    pieces = placed.filter("node is null").join(moves, F.col("sequence_id") == F.col("_from"), "left")
    return pieces.select(
        "doc_id", "piece", "start", "length", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"), "ids"
    )


def best_fit_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its sequence and the checksum of its ids."""
    pieces = pack_best_fit(documents(spark, tables_dir), tokenizer_json())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
