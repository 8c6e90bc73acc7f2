"""Token ids stored in the fewest bits that hold the vocabulary.

A store is a folder of Parquet rows, one per block. A block holds the ids of
whole documents, in ascending ``doc_id`` order, each id in the same number of
bits. An id's place follows from its number, so any range of ids can be cut out
of a block and unpacked with NumPy without decoding what stands before it.

Columns of ``blocks``: ``shard`` (a contiguous range of doc_id), ``first`` (ids
of the shard before the block), ``n_ids``, ``bits``, ``doc_ids``, ``lengths``
(ids of each document) and ``payload``. ``shards`` holds each shard's first id
in the whole store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, text_slices
from seiscat.llm.tokenizing import END_ID, encoder, tokenizer_json, vocabulary_size
from seiscat.session import new_work_dir

BLOCK_IDS = 1 << 18
BLOCK_SCHEMA = "shard long, first long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, payload binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after another, ``bits`` bits each, lowest bit first."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if ids.size and int(ids.max()) >> bits:
        raise ValueError(f"an id doesn't fit in {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    planes = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(planes, bitorder="little").tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, length: int) -> np.ndarray:
    """``length`` ids from number ``start`` on; only their bytes are read."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", length, start * bits // 8).astype("<u4")
    low = start * bits
    raw = np.frombuffer(payload, np.uint8, (low + length * bits + 7) // 8 - low // 8, low // 8)
    planes = np.unpackbits(raw, bitorder="little")[low % 8 :][: length * bits].reshape(length, bits)
    wide = np.zeros((length, 32), np.uint8)
    wide[:, :bits] = planes
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path``.

    A null text counts as empty: its document is the end id alone. Rows with
    the same doc_id all stay, next to each other; rows with a null doc_id come
    first. ``definition`` is the content of a tokenizer file.
    """
    spark = docs.sparkSession
    bits = bits_for(max(vocabulary_size(definition), end_id + 1))
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        doc_ids, parts = [], []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            row = [shard, first, len(ids), bits, doc_ids, [len(p) // 4 for p in parts], pack_ids(ids, bits)]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "first", "n_ids", "bits", "doc_ids", "lengths", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        held = 0
        for part, texts in text_slices(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(shared.value).encode(texts)):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    first += held
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    sizes = sorted(tuple(r) for r in spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids")).collect())
    starts = accumulate((n for _, n in sizes), initial=0)
    rows = [(shard, start, n) for (shard, n), start in zip(sizes, starts)]
    spark.createDataFrame(rows, "shard long, shard_first long, shard_ids long").coalesce(1).write.parquet(f"{path}/shards")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the number of ids in the store before each."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shards = spark.read.schema("shard long, shard_first long, shard_ids long").parquet(f"{path}/shards")
    return blocks.join(shards, "shard").withColumn("start", F.col("shard_first") + F.col("first"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens`` and ``ids``, its ids as
    little-endian unsigned 32-bit integers. ``start`` counts the ids of all
    documents before it."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, bits, doc_ids, lengths, payload = (batch.column(c)[row].as_py() for c in ("start", "bits", "doc_ids", "lengths", "payload"))
                ends = np.cumsum(lengths)
                ids = unpack_ids(payload, bits, 0, int(ends[-1])).tobytes()
                starts = ends - lengths
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(starts + start), pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = _blocks(spark, path).select("start", "bits", "doc_ids", "lengths", "payload")
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def read_ids(spark: SparkSession, path: str, start: int, length: int) -> np.ndarray:
    """Ids ``start`` to ``start + length`` of the whole store, for a data loader.

    Only the blocks that hold them are fetched, and only these ids unpacked.
    """
    wanted = _blocks(spark, path).filter((F.col("start") < start + length) & (F.col("start") + F.col("n_ids") > start))
    found = [np.zeros(0, "<u4")]
    for b in wanted.select("start", "n_ids", "bits", "payload").orderBy("start").toLocalIterator():
        low, high = max(start, b.start), min(start + length, b.start + b.n_ids)
        found.append(unpack_ids(bytes(b.payload), b.bits, low - b.start, high - low))
    return np.concatenate(found)


def token_store_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and check what reading it gives:
    per document its place, length and the checksum of its ids."""
    path = new_work_dir(spark, "tokens")
    write_token_store(documents(spark, tables_dir), path, tokenizer_json())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
