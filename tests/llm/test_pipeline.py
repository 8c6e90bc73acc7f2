"""The stages together: odd rows, an empty table, and the mix in the packed order."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from seiscat.llm.common import written
from seiscat.session import new_work_dir


def tables(spark, docs, labels):
    folder = new_work_dir(spark, "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_and_repeated_rows(spark, odd_docs, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    own = [c for c in docs.columns if c in odd_docs.columns]
    more = docs.limit(5).unionByName(odd_docs.select(own), allowMissingColumns=True)
    folder = tables(spark, docs.unionByName(more), spark.read.parquet(f"{small_dir}/labels.parquet"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len({p.doc_id for p in pieces}) > 50
    ids = defaultdict(int)
    for p in pieces:
        ids[p.sequence_id] += p.length
    assert max(ids.values()) <= 1024 and all(n & (n - 1) == 0 for n in ids.values())


def test_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert corpus_pipeline.run(spark, tables(spark, docs, spark.read.parquet(f"{small_dir}/labels.parquet"))).collect() == []


def test_packed_sequences_keep_the_mix(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STRETCH_ROWS", 200)
    # Made-up texts: each source has words of its own, so likeness alone would part them.
    text = F.concat_ws(" ", F.array_repeat(F.when(F.col("id") % 2 == 0, "river stone").otherwise("engine wheel"), 40), F.col("id").cast("string"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    in_turn = written(docs.orderBy("doc_id"), "in_turn")
    pieces = sorted(corpus_pipeline.packing(spark, in_turn, "").collect(), key=lambda p: (p.sequence_id, p.offset))
    assert {p.doc_id for p in pieces} == set(range(4000))
    order = list(dict.fromkeys(p.doc_id for p in pieces))
    assert max(abs(i - at) for at, i in enumerate(order)) < 400
