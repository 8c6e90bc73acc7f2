"""Removing runs of lines that repeat across a corpus.

A hash that rolls over the lines of a text, two at a time, tells where to cut it
into chunks. A cut depends on the lines beside it alone, so a passage is cut alike
wherever it stands, and lines put in elsewhere move no cut. Chunks that stood
before, byte for byte, go as a whole. At the edges of a repeated run, and in runs
shorter than a chunk, neighbouring lines that stood together before go as well. So
a repeated run of two lines or more goes from its first line to its last, whatever
surrounds it. Single lines stay.

Everything is made of built-in functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, written

# One pair of lines in so many ends a chunk.
CHUNK_LINES = 4
# Documents without an id come last.
NO_ID = (1 << 63) - 1


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` to tell documents apart: doc_id, those without one last,
    then a hash of the text."""
    return docs.withColumn("_doc", F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash")))


def line_runs(docs: DataFrame) -> DataFrame:
    """``_doc, at, size`` and ``run_hash`` of every chunk of three lines or more, and
    of every line with the next, unless both are blank.

    Arrays that a later step looks into by position are columns of their own:
    inside a lambda they would be computed again for every element.
    """
    cut = with_key(docs).withColumn("_lines", F.split("text", "\n", -1))
    cut = cut.withColumn("_hashes", F.transform("_lines", lambda line: F.struct(F.xxhash64(line).alias("hash"), line.rlike(r"\S").alias("full"))))
    pair = lambda line, i: F.when(line["full"] | F.get("_hashes", i + 1)["full"], F.xxhash64(line["hash"], F.get("_hashes", i + 1)["hash"]))
    cut = cut.withColumn("_pairs", F.transform("_hashes", lambda line, i: F.when(i + 1 < F.size("_hashes"), pair(line, i))))
    # A chunk ends before a chosen pair's second line, between blank lines, and with the text.
    ends = F.transform("_pairs", lambda pair, i: F.when(pair.isNull() | (F.pmod(pair, F.lit(CHUNK_LINES)) == 0), i))
    cut = cut.withColumn("_ends", F.array_compact(ends))
    begin = lambda k: F.when(k > 0, F.get("_ends", k - 1) + 1).otherwise(0)
    chunks = F.transform("_ends", lambda end, k: F.struct(begin(k).alias("at"), (end - begin(k) + 1).alias("size")))
    cut = cut.withColumn("_chunks", F.filter(chunks, lambda c: c["size"] > 2))
    run = lambda at, size, run_hash: F.struct(at.alias("at"), size.alias("size"), run_hash.alias("run_hash"))
    # An array that is used only once would be put back into the lambda.
    room = lambda c: F.least(c["size"], F.size("_hashes"))
    whole = F.transform("_chunks", lambda c: run(c["at"], c["size"], F.xxhash64(F.slice("_hashes", c["at"] + 1, room(c)))))
    pairs = F.transform("_pairs", lambda pair, i: run(i, F.lit(2), pair))
    # A plain explode would add a filter on the runs and, to push it to the
    # scan, compute them again inside it, nested lambdas and all.
    return cut.select("_doc", F.explode_outer(F.concat(whole, pairs)).alias("run")).select("_doc", "run.*").filter("run_hash is not null")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``_doc, at, size`` and ``body`` of the runs to compare byte by byte.

    Pairs within a chunk are left out where an earlier document has the chunk:
    they go with it. The first document's pairs stay, as others may repeat them alone.
    """
    runs = line_runs(docs)
    # Most runs are unique: their hashes show it, and their texts stay put.
    first_id = F.min(F.when(F.col("_doc.no_id"), NO_ID).otherwise(F.col("_doc.id"))).alias("first_id")
    suspects = written(runs.groupBy("run_hash").agg(F.count("*").alias("n"), first_id).filter("n > 1").select("run_hash", "first_id"), "suspects")
    # Suspects grow with the corpus, so they are never broadcast.
    found = runs.join(suspects.hint("merge"), "run_hash")
    chunk, at_first = F.col("size") > 2, F.col("_doc.no_id") | (F.col("_doc.id") == F.col("first_id"))
    places = found.groupBy(F.col("_doc").alias("_at_doc")).agg(
        F.collect_list(F.when(~chunk, F.col("at"))).alias("_pairs"),
        F.collect_set(F.when(chunk, F.struct("at", "size"))).alias("_chunks"),
        F.collect_list(F.when(chunk & ~at_first, F.sequence("at", F.col("at") + F.col("size") - 2))).alias("_inside"),
    )
    alone = F.transform(F.array_except("_pairs", F.flatten("_inside")), lambda at: F.struct(at.alias("at"), F.lit(2).alias("size")))
    places = places.select("_at_doc", F.concat("_chunks", alone).alias("_runs"))
    joined = with_key(docs).join(places.hint("merge"), F.col("_doc") == F.col("_at_doc")).withColumn("_lines", F.split("text", "\n", -1))
    pair = lambda at: F.concat(F.get("_lines", at), F.lit("\n"), F.get("_lines", at + 1))
    body = lambda r: F.when(r["size"] == 2, pair(r["at"])).otherwise(F.array_join(F.slice("_lines", r["at"] + 1, r["size"]), "\n"))
    return joined.select("_doc", F.explode_outer(F.transform("_runs", lambda r: F.struct(r["at"].alias("at"), r["size"].alias("size"), body(r).alias("body")))).alias("r")).select("_doc", "r.*").filter("body is not null")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``_doc`` and ``_removed``, the places of its lines that stand in a run which
    an earlier document, or the same one further up, holds too."""
    runs = repeated_runs(docs.select("doc_id", "text"))
    copies = written(runs.select(F.xxhash64("body").alias("body_hash"), F.struct("_doc", "at").alias("place"), "size", "body"), "copies")
    firsts = written(copies.groupBy("body_hash", "body").agg(F.min("place").alias("first")), "firsts")
    later = copies.join(firsts, ["body_hash", "body"]).filter(F.col("place") > F.col("first"))
    at = F.col("place.at")
    # In a row of equal lines, the second pair shares a line with the first, which stays.
    overlaps = (F.col("place._doc") == F.col("first._doc")) & (at == F.col("first.at") + 1)
    gone = later.select(F.col("place._doc").alias("_doc"), F.explode(F.sequence(F.when(overlaps, at + 1).otherwise(at), at + F.col("size") - 1)).alias("line"))
    return gone.groupBy("_doc").agg(F.collect_set("line").alias("_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows, with repeated runs of lines cut out of ``text``.

    The first occurrence stays: the one in the smallest doc_id. Added columns:
    ``n_lines`` of the input and ``n_removed_lines``. A null text stays null.
    Rows alike in doc_id and text are one document and are cut alike.
    """
    removed = repeated_lines(docs).withColumnRenamed("_doc", "_removed_doc")
    joined = with_key(docs).join(removed.hint("merge"), F.col("_doc") == F.col("_removed_doc"), "left")
    joined = joined.withColumn("_lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    own = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    n_removed = F.coalesce(F.array_size("_removed"), F.lit(0)).cast("long")
    return joined.select(*own, F.size("_lines").cast("long").alias("n_lines"), n_removed.alias("n_removed_lines"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines."""
    return drop_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "n_lines", "n_removed_lines")
