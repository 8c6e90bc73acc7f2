from __future__ import annotations

import os
from itertools import permutations

import duckdb

from seiscat.llm.filter_audit import audit_filters, filter_interactions
from seiscat.llm.filter_audit_sql import FILTER_AUDIT_SQL
from tests.conftest import assert_same_rows

LONG = " ".join(f"word{i}" for i in range(60))
# Texts made up for the test: (text, the filters it fails by itself).
TEXTS = [
    (None, "A"),
    (LONG, ""),
    (LONG, ""),
    (" ".join(["same"] * 60), "B"),
    ("SHOUT", "AC"),
    ("SHOUT", "AC"),
    (LONG + " #tag", "D"),
    ("$ " * 49, "ABD"),
]


def test_every_order_equals_a_plain_walk(spark):
    docs = [(i, text, "s1" if i % 3 else None, 1) for i, (text, _) in enumerate(TEXTS)] + [(None, LONG, "s1", 1)]
    labels = [(1, 1, 0), (4, 0, 1), (6, None, None), (None, 1, 1)]
    fails = [set(own) | ({"E"} if text in [t for t, _ in TEXTS[:i]] else set()) for i, (text, own) in enumerate(TEXTS)] + [{"E"}]
    got = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, source string, part int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}
    want, removed_by = {}, {}
    for part in ("", "s1"):
        inside = [(d[0], f) for d, f in zip(docs, fails) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                before = len([1 for _, f in inside if letter in f]) - len(gone)
                left = [d for d in left if letter not in d[1]]
                unique = len([1 for _, f in inside if f == {letter}])
                want[part, order, step] = (len(left), len(gone), before, unique, len([1 for i, _ in gone if i == 1]), len([1 for i, _ in gone if i == 4]))
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
    assert got == {key: (*counts, removed_by[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def test_odd_documents_and_no_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(odd_docs, labels).collect()
    assert len(rows) == 600 * 3
    assert audit_filters(no_docs, labels).count() == 0


def test_stored_documents_match_sql(spark, small_dir):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small_dir, name)}.parquet')")
    assert_same_rows(filter_interactions(spark, small_dir), con, FILTER_AUDIT_SQL)
