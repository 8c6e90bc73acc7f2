"""Packing documents into fixed-length token sequences along a Hilbert curve.

Each document's token ids are hashed to random directions whose sum gives a
point in a few dimensions; documents with similar vocabulary lie close to each
other. A Hilbert curve through that space turns points into one sort key that
keeps neighbours together, and sequences are filled in key order. What shares a
sequence is thus related text, in the same language as a rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, text_slices, written
from seiscat.llm.token_store import bits_for, pack_ids, unpack_ids
from seiscat.llm.tokenizing import END_ID, encoder, tokenizer_json, vocabulary_size

SEQUENCE_IDS = 1024
DIMENSIONS = 4
AXIS_BITS = 10
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, whole numbers
    of ``bits`` bits per column, by Skilling's transform."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swap if i else axes[i]
            axes[0] = axes[0] ^ np.where(upper, below, swap if i else 0)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flip) >> level & 1)
    return keys


def directions(vocabulary: int, dimensions: int) -> np.ndarray:
    """A fixed random direction for every token id."""
    return np.random.default_rng(7).standard_normal((vocabulary, dimensions)).astype(np.float32)


def grid_points(sums: np.ndarray, bits: int) -> np.ndarray:
    """Directions of the summed vectors as cells of a grid with 2^bits a side."""
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return np.clip(((unit + 1) / 2 * (1 << bits)).astype(np.int64), 0, (1 << bits) - 1)


def power_lengths(total: int) -> list[int]:
    """``total`` as a sum of falling powers of two."""
    return [1 << i for i in range(total.bit_length() - 1, -1, -1) if total >> i & 1]


def repeats_last(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows in their order, but those that repeat the one before them, by
    doc_id, after all others: a text read more than once then doesn't stand
    next to itself. Holds such rows of one stretch."""
    while True:
        later, before = [], None
        for row in rows:
            if row[0] is not None and row[0] == before:
                later.append(row)
            else:
                before = row[0]
                yield row
        if not later:
            return
        rows = iter(later)


def pack_documents(docs: DataFrame, definition: str, length: int = SEQUENCE_IDS, end_id: int = END_ID, stretch: Column | None = None) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` ids.

    Every document is encoded whole, with ``end_id`` appended, and each of its
    ids lies in exactly one piece. A null text counts as empty. Rows with equal
    or null doc_id are packed one by one like any others. What is left at the
    end of a partition goes to sequences whose lengths are powers of two, so no
    sequence needs padding.

    ``stretch`` numbers stretches of documents that already have an order. Only
    those of one stretch are then packed along the curve, and stretches follow each
    other by ``sequence_id``.

    Returns ``doc_id, start`` (ids of the document before the piece), ``length,
    doc_tokens, sequence_id, offset`` (place in the sequence) and ``ids``
    (little-endian unsigned 32-bit).
    """
    vocabulary = max(vocabulary_size(definition), end_id + 1)
    bits = bits_for(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = directions(vocabulary, DIMENSIONS)
        for part, texts in text_slices(batches):
            ids = [np.frombuffer(e + end, "<u4") for e in encoder(shared.value).encode(texts)]
            sums = np.array([ways[i].sum(axis=0) for i in ids])
            keys = hilbert_keys(grid_points(sums, AXIS_BITS), AXIS_BITS)
            columns = [part.column("doc_id"), part.column("stretch"), pa.array(keys), pa.array([len(i) for i in ids], pa.int64()), pa.array([pack_ids(i, bits) for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "stretch", "curve_key", "doc_tokens", "payload"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        open_pieces: list[tuple] = []
        held = 0

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            columns = zip(*pieces) if pieces else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        done: list[tuple] = []
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "payload", "stretch"))))
        for doc_id, total, payload, _ in chain.from_iterable(repeats_last(own) for _, own in groupby(rows, itemgetter(3))):
            ids = unpack_ids(payload, bits, 0, total).tobytes()
            start = 0
            while start < total:
                size = min(length - held, total - start)
                open_pieces.append((doc_id, start, size, total, sequence, held, ids[4 * start : 4 * (start + size)]))
                start, held = start + size, held + size
                if held == length:
                    done += open_pieces
                    open_pieces, held, sequence = [], 0, sequence + 1
                    if len(done) >= 2000:
                        yield batch_of(done)
                        done = []
        sizes = power_lengths(held)
        offset = 0
        for doc_id, start, size, total, _, _, ids in open_pieces:
            at = 0
            while at < size:
                cut = min(size - at, sizes[0] - offset)
                done.append((doc_id, start + at, cut, total, sequence, offset, ids[4 * at : 4 * (at + cut)]))
                at, offset = at + cut, offset + cut
                if offset == sizes[0]:
                    sizes, offset, sequence = sizes[1:], 0, sequence + 1
        yield batch_of(done)

    stretch = F.lit(0) if stretch is None else stretch
    placed = docs.select(F.col("doc_id").cast("long"), "text", stretch.cast("long").alias("stretch"))
    placed = placed.mapInArrow(place, "doc_id long, stretch long, curve_key long, doc_tokens long, payload binary")
    # Sorting by range reads its input twice; written once, it is encoded once.
    order = ["stretch", "curve_key", "doc_id"]
    ordered = written(placed, "placed").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(fill, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its sequence and the checksum of its ids."""
    pieces = pack_documents(documents(spark, tables_dir), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
