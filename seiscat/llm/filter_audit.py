"""How document filters interact: what each removes in every order of the five.

A filter's own count says little when filters overlap. Documents are first
counted by part and by which filters they fail, 32 combinations at most. Each
such cell then folds across all 120 orders of the filters, which gives 600
steps with the cell's weights; adding the steps of all cells element by element
gives the audit. Its cost after the first count doesn't grow with the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscat.llm.common import documents, written
from seiscat.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
REPEATED = 16
NO_ID = (1 << 63) - 1
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_by_text(text: Column) -> Column:
    """Which filters a text fails by itself, as a number with one bit for each:
    A too few words, B too few different words, C too many capitals, D markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    # Bound to names inside a lambda, the words are cut once.
    by_words = F.get(
        F.transform(
            F.array(F.struct(words.alias("all"))),
            lambda w: F.when(F.size(w["all"]) < MIN_WORDS, 1).otherwise(0)
            + F.when(F.lit(100) * F.size(F.array_distinct(w["all"])) < F.lit(65) * F.size(w["all"]), 2).otherwise(0),
        ),
        0,
    )
    return by_words + F.when(F.lit(100) * capitals > F.lit(5) * F.length(text), 4).otherwise(0) + F.when(text.rlike("[#$%&*|]"), 8).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: ``part, failed, n, n_good, n_toxic``.

    Filter E fails a text that a smaller doc_id has too. Only the first copies
    are looked for: all documents are counted as copies, then the first ones
    are moved, so that copies never gather in one task.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    judged = docs.select(place.alias("place"), F.coalesce("source", F.lit("")).alias("part"), failed_by_text(text).alias("failed"), F.sha2(text, 256).alias("text_hash"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("place")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = judged.join(marks, "place", "left").withColumns({c: F.coalesce(c, F.lit(False)).cast("long") for c in ("good", "toxic")})
    judged = written(judged, "judged")
    first = judged.join(judged.groupBy("text_hash").agg(F.min("place").alias("place")), ["text_hash", "place"], "left_semi")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic"))

    weights = ["n", "n_good", "n_toxic"]
    own = counted(first)
    copies = counted(judged).unionByName(own.select("part", "failed", *[(-F.col(c)).alias(c) for c in weights])).withColumn("failed", F.col("failed") + REPEATED)
    return copies.unionByName(own).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in weights]).filter("n > 0")


def order_steps() -> Column:
    """The steps of every order for one cell, weighted with its documents.

    A fold over an order finds the step that removes the cell's documents; the
    order is then mapped to what each of its steps does to them.
    """
    failed = F.col("failed")
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    orders = F.array(*[F.struct(F.lit("".join(o)).alias("name"), F.array(*[F.lit(bits[f]) for f in o]).alias("bits")) for o in permutations(FILTERS)])

    def steps(order: Column) -> Column:
        fails = lambda bit: failed.bitwiseAND(bit) != 0
        nothing = F.struct(F.lit(0).alias("step"), F.lit(0).alias("removed_at"))
        walk = lambda at, bit: F.struct((at["step"] + 1).alias("step"), F.when((at["removed_at"] == 0) & fails(bit), at["step"] + 1).otherwise(at["removed_at"]).alias("removed_at"))
        removed_at = F.aggregate(order["bits"], nothing, walk, lambda at: F.when(at["removed_at"] == 0, len(FILTERS) + 1).otherwise(at["removed_at"]))
        weighted = lambda condition, weight, name: F.when(condition, F.col(weight)).otherwise(0).alias(name)
        return F.transform(
            F.array(removed_at),
            lambda gone: F.transform(
                order["bits"],
                lambda bit, i: F.struct(
                    order["name"].alias("filter_order"),
                    (i + 1).alias("step"),
                    weighted(gone > i + 1, "n", "kept"),
                    weighted(gone == i + 1, "n", "removed"),
                    weighted(fails(bit) & (gone < i + 1), "n", "redundant"),
                    weighted(failed == bit, "n", "unique_fails"),
                    weighted(gone == i + 1, "n_good", "good_lost"),
                    weighted(gone == i + 1, "n_toxic", "toxic_lost"),
                ),
            ),
        )

    return F.flatten(F.flatten(F.transform(orders, steps)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part of the corpus, each order of the filters and each step:
    ``part, filter_order, step`` (from 1) and, in documents, ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter but were removed
    before), ``unique_fails`` (fail no other filter), ``good_lost`` and
    ``toxic_lost`` (removed ones so labelled) and ``shapley``, what its filter
    removes in all orders together.

    A null text counts as empty, a null source as the part ``''``. Documents
    without an id count as later than all others; rows alike in doc_id and text
    are no copies of each other. An empty table has no parts and gives no rows.
    """
    steps = failure_cells(docs, labels).select("part", F.explode(order_steps()).alias("s")).select("part", "s.*")
    sums = steps.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return sums.withColumn("shapley", F.sum("removed").over(by_filter))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the five filters removes from each source, in every order."""
    return audit_filters(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
