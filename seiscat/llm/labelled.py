"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS, usable: Column | None = None, ones: float = 0.5) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` documents, the share ``ones`` of
    them for label 1.

    Which ones is decided by a hash of doc_id, so a rerun takes the same. Rows
    without an id or a label of 0 or 1 are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).filter("doc_id is not null")
    known = known.filter(usable) if usable is not None else known
    classes = [known.filter(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(int(rows * share)) for y, share in ((0, 1 - ones), (1, ones))]
    chosen = reduce(DataFrame.unionByName, classes)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
