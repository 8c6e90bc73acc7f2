"""Near-duplicate documents by SimHash fingerprints a few bits apart.

To find all pairs of fingerprints that differ in two bits or fewer, each is cut
into two halves: one half then differs in at most one bit. If it differs in
none, it is a key as it is; if it differs in one, the side with the 0 there
meets the other after setting that bit, so each fingerprint is indexed under
every variant of its halves with one bit left open. Part of the other half,
which some pair of parts must share, joins the key. So even a large family of
near copies never shares one key, and equal keys are verified by counting bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from seiscat.llm.common import documents, text_slices, written
from seiscat.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
HALF = 32


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A to Z are lower-cased, words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle; without words the result is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of every row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            marks = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), pa.array(marks)], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(mark, "doc_id long, text_hash long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _patterns() -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """Bit masks of the keys: (number, mask) for fingerprints as they are, and
    (number, mask, open bit) for their variants."""
    plain, variants = [], []
    for half in (0, HALF):
        other = HALF - half
        own = ((1 << HALF) - 1) << half
        # The half is equal, up to two bits differ in the other: one of its three parts is equal.
        for low, high in ((0, 11), (11, 22), (22, 32)):
            plain.append((len(plain), own | ((1 << high) - (1 << low)) << other))
            variants.append((*plain[-1], 0))
        # The half differs in one bit, the other in one at most: one of its two parts is equal.
        for low, high in ((0, 16), (16, 32)):
            plain.append((len(plain), own | ((1 << high) - (1 << low)) << other))
            variants += [(*plain[-1], 1 << half + bit) for bit in range(HALF)]
    return plain, variants


def close_pairs(marks: DataFrame) -> DataFrame:
    """All pairs ``src < dst`` of the distinct values in ``fingerprint`` that
    differ in one or two bits."""
    plain, variants = _patterns()
    column = F.col("fingerprint")
    known = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(_signed(m)).alias("mask")) for n, m in plain]))
    opened = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.lit(_signed(m)).alias("mask"), F.lit(_signed(b)).alias("bit")) for n, m, b in variants]))
    left = (
        marks.select(column.alias("a"), opened.alias("k"))
        .filter(F.col("a").bitwiseAND(F.col("k.bit")) == 0)
        .select("a", "k.n", F.col("a").bitwiseOR(F.col("k.bit")).bitwiseAND(F.col("k.mask")).alias("key"))
    )
    right = marks.select(column.alias("b"), known.alias("k")).select("b", "k.n", F.col("b").bitwiseAND(F.col("k.mask")).alias("key"))
    pairs = left.hint("merge").join(right, ["n", "key"]).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, MAX_BITS))
    return pairs.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id`` for every row.

    Documents are linked when their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest doc_id that links lead to, null if every
    document there lacks one. Null and empty texts have fingerprint 0 and are
    linked like any others.
    """
    marks = written(with_fingerprints(docs, shingle_words), "fingerprints")
    # Copies share a fingerprint: only distinct ones are compared.
    nodes = written(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "nodes")
    roots = connected_components(close_pairs(nodes)).withColumnRenamed("comp_node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = written(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    groups = written(rooted.join(firsts, "root").select("fingerprint", "component_id", "root"), "groups")
    return marks.join(groups, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group: the one with the smallest doc_id.

    Columns stay as they are. Rows without a doc_id stay only in groups where
    no row has one, and of rows alike in doc_id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    # Longs sort nulls first; a flag puts rows without an id last.
    choice = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = groups.groupBy("root").agg(choice.alias("_kept")).select(
        F.coalesce("_kept.doc_id", F.lit(-1)).alias("_kept_id"), F.col("_kept.no_id").alias("_kept_no_id"), F.col("_kept.text_hash").alias("_kept_hash")
    )
    keys = {"_kept_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_kept_no_id": F.col("doc_id").isNull(), "_kept_hash": F.xxhash64("text")}
    return docs.withColumns(keys).join(kept, list(keys)).dropDuplicates(list(keys)).select(*[F.col(f"`{c}`") for c in docs.columns])


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
