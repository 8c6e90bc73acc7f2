from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from seiscat.llm import best_fit
from seiscat.llm.best_fit import Sequences, merge_node, pack_best_fit
from seiscat.llm.tokenizing import TextEncoder, tokenizer_json


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json()


def checked_sequences(rows, length):
    """Sequences have no gap or overlap and are not too long; returns their fills."""
    fills = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == fills.get(row.sequence_id, 0)
        fills[row.sequence_id] = row.offset + row.length
    assert max(fills.values(), default=0) <= length
    return fills


def test_pieces_hold_every_document_once(spark, odd_docs, definition):
    rows = pack_best_fit(odd_docs, definition, 64).collect()
    fills = checked_sequences(rows, 64)
    encode = TextEncoder(definition).tokenizer.encode
    whole = [(d.doc_id, [*encode(d.text or "", add_special_tokens=False).ids, 2]) for d in odd_docs.collect()]
    runs = []
    for row in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.start)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        runs.append((row.doc_id, row.piece, row.start, ids))
    for doc_id, ids in whole:
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids) + 1, 64)]
        for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            runs.remove((doc_id, piece, start, ids[start:stop]))
    assert runs == []
    assert len(fills) <= 1.05 * sum(len(ids) for _, ids in whole) / 64 + 1


def test_no_rows_give_no_pieces(no_docs, definition):
    assert pack_best_fit(no_docs, definition).count() == 0


def test_partitions_fill_each_others_sequences(spark, definition, monkeypatch):
    """Eighty partitions with one short document each: their sequences merge over
    three levels into as few as one machine would need."""
    docs = spark.range(80).selectExpr("id as doc_id", "repeat(' the', cast(5 + id % 7 as int)) as text").repartition(80, "doc_id")
    rows = pack_best_fit(docs, definition, 32).collect()
    fills = checked_sequences(rows, 32)
    assert sorted(r.doc_id for r in rows) == list(range(80))
    assert len(fills) <= sum(fills.values()) / 32 * 1.2


def test_best_fit_takes_the_fullest_that_has_room():
    sequences = Sequences(10)
    for name, fill in [("a", 3), ("b", 6), ("c", 9), ("full", 10)]:
        sequences.add(name, fill)
    assert sequences.take(4) == ("b", 6)
    assert sequences.take(4) == ("a", 3)
    assert sequences.take(4) is None
    assert sequences.take(1) == ("c", 9)


def test_passing_on_the_emptiest_loses_no_merge(monkeypatch):
    """A node that passes on few sequences ends with as many as one that passes on all."""
    pick = np.random.default_rng(3)

    def count(passed_on: int) -> int:
        monkeypatch.setattr(best_fit, "PASSED_ON", passed_on)
        final = 0
        level = {node: leaf for node, leaf in enumerate(leaves)}
        while len(level) > 1:
            groups = {}
            for node, rows in level.items():
                groups.setdefault(node // best_fit.FAN_IN, []).append(rows)
            level = {}
            for node, parts in groups.items():
                merged = merge_node(pd.concat(parts), 100, node)
                final += int((~merged["open"]).sum())
                level[node] = merged[merged["open"]]
        return final + sum(map(len, level.values()))

    leaves = []
    for node in range(60):
        fills = [*pick.integers(51, 100, 90).tolist(), int(pick.integers(1, 51))]
        ids = [node * 1000 + i for i in range(len(fills))]
        leaves.append(pd.DataFrame({"node": node, "sequence_id": ids, "fill": fills, "members": [[i] for i in ids], "offsets": [[0]] * len(ids)}))
    assert count(64) == count(10_000)
