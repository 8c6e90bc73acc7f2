"""Repeated runs of lines, and the mix of sources."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from seiscat.llm.line_chunks import drop_repeated_lines, line_runs, repeated_runs
from seiscat.llm.mixing import frame, frame_starts, mix_sources, plan


def lines(prefix, n):
    return [f"{prefix} line {i}" for i in range(n)]


def cut_by_loop(rows):
    """Texts and numbers of lines after a plain loop over all pairs of lines."""
    first, found = {}, {}
    for doc_id, text in sorted(rows):
        own, gone = text.split("\n"), set()
        for i, pair in enumerate(zip(own, own[1:])):
            if "".join(pair).strip() and first.setdefault(pair, (doc_id, i)) != (doc_id, i):
                gone |= {i + 1} if first[pair] == (doc_id, i - 1) else {i, i + 1}
        found[doc_id] = "\n".join(line for i, line in enumerate(own) if i not in gone), len(own), len(gone)
    return found


def cut_by_spark(docs):
    return {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in drop_repeated_lines(docs).collect()}


@pytest.mark.parametrize("size", [2, 3, 4, 5, 30])
def test_repeated_passage_goes_wherever_it_stands(spark, size):
    passage = lines("shared", size)
    rows = [(i, "\n".join(lines(f"own{i}", i + 2) + passage + lines(f"tail{i}", 3))) for i in range(5)]
    got = cut_by_spark(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got[0] == (rows[0][1], size + 5, 0)
    for i in range(1, 5):
        assert got[i] == ("\n".join(lines(f"own{i}", i + 2) + lines(f"tail{i}", 3)), size + i + 5, size)


def test_lines_repeated_within_a_text(spark):
    texts = ["a\na\na\na\na", "b\nc\nd\nb\nc", "\n\n\n\n", "x\n\n\n\ny", "b\nx\nc", "d\nb", "a\na", "long\n" * 400]
    rows = list(enumerate(texts))
    got = cut_by_spark(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got == cut_by_loop(rows)
    assert [got[i][0] for i in (0, 1, 4, 6)] == ["a\na", "b\nc\nd", "b\nx\nc", ""]


def test_result_matches_a_plain_loop(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    want = cut_by_loop([(r.doc_id, r.text) for r in docs.collect()])
    assert cut_by_spark(docs) == want and sum(n for _, _, n in want.values()) > 0
    assert drop_repeated_lines(docs).columns == [*docs.columns, "n_lines", "n_removed_lines"]


def test_odd_rows_keep_their_number(odd_docs, no_docs):
    got = drop_repeated_lines(odd_docs).collect()
    assert len(got) == odd_docs.count()
    texts = {(r.doc_id, r.text) for r in got}
    assert {(0, None), (1, ""), (3, "\n\n \n"), (3, "again three"), (None, "no id")} <= texts
    assert drop_repeated_lines(no_docs).collect() == []


@pytest.mark.parametrize("shares", [[1], [3, 1], [7, 5, 3, 1], [50, 1, 1, 1, 1], [13, 17, 19, 23, 29]])
def test_every_prefix_is_within_one_block_of_its_share(shares):
    slots = frame(shares)
    assert Counter(slots) == Counter({i: n for i, n in enumerate(shares)})
    count = [0] * len(shares)
    for t, i in enumerate(slots, 1):
        count[i] += 1
        assert all(abs(n - t * s / sum(shares)) < 1 for n, s in zip(count, shares))


def test_plan_places_every_block():
    frames, shares = plan({"a": 100_000, "b": 10}, {"a": 0.5, "b": 0.5}, most_slots=1000)
    assert frames * shares["a"] >= 100_000 and shares["a"] == shares["b"]


@pytest.mark.parametrize("weights", [[0.31, 0.23, 0.19, 0.14, 0.0803, 0.0497], [1, 0.00001], [1 / 3, 1 / 7, 1e-4]])
def test_given_weights_hold_over_many_frames(weights):
    frames, shares = plan({i: 150_000 if i == 0 else 1 for i in range(len(weights))}, dict(enumerate(weights)))
    slots, total = int(sum(shares.values())), sum(map(Fraction, weights))
    assert frames > 10 and all(share == slots * Fraction(w) / total for share, w in zip(shares.values(), weights))
    parts = [int(Fraction(w) * 2**80) for w in weights]
    starts = frame_starts(parts, frames, slots)
    count = [0] * len(weights)
    for n, start in enumerate(starts[:-1]):
        assert start == count
        for t, i in enumerate(frame(parts, n * slots, slots, start), n * slots + 1):
            count[i] += 1
            if t % 97 == 0 or t % slots < 2:
                assert all(abs(c - t * w / float(total)) < 1 + 1e-6 for c, w in zip(count, weights))
    assert count == starts[-1] and count[0] >= 150_000 and min(count) >= 1


def test_mix_over_many_frames(spark, monkeypatch):
    monkeypatch.setattr("seiscat.llm.mixing.plan", lambda blocks, weights: plan(blocks, weights, most_slots=16))
    rows = [(i, "x" * 99, "abc"[(i % 10 > 5) + (i % 10 > 8)]) for i in range(3000)]
    weights = {"a": 0.617, "b": 0.3721, "c": 0.0109}
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights, block_chars=100).orderBy("slot").collect()
    assert {r.doc_id for r in got} == set(range(3000)) and [r.slot for r in got] == list(range(len(got)))
    count = Counter()
    for t, r in enumerate(got, 1):
        count[r.source] += 1
        assert all(abs(count[s] - t * w) < 1 + 1e-9 for s, w in weights.items())


def test_mix_has_the_target_weights_and_every_document(spark):
    rows = [(i, "word " * (10 + i % 7), "ab"[i % 4 == 0]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, {"a": 0.5, "b": 0.5}, block_chars=500).orderBy("slot", "place").collect()
    assert {r.doc_id for r in got} == set(range(2000))
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    chars = defaultdict(int)
    for r in got:
        chars[r.source] += len(r.text) + 1
        assert abs(chars["a"] - chars["b"]) < 3 * 500


def test_mix_of_odd_rows(odd_docs, no_docs):
    got = mix_sources(odd_docs, {"s1": 1, "s2": 1, "": 1})
    assert {(r.doc_id, r.text) for r in got.collect()} == {(r.doc_id, r.text) for r in odd_docs.collect()}
    assert mix_sources(no_docs).collect() == []
    with pytest.raises(ValueError):
        mix_sources(odd_docs, {"s1": 1})


def test_chunks_keep_their_cuts_when_lines_are_put_in(spark):
    text = lines("long", 200)
    rows = [(0, "\n".join(text)), (1, "\n".join(text[:90] + lines("new", 3) + text[90:]))]
    chunks = line_runs(spark.createDataFrame(rows, "doc_id long, text string")).filter("size > 2").collect()
    old, new = ({(r.at, r.size) for r in chunks if r._doc.id == i} for i in (0, 1))
    moved = {(at - 3 * (at > 90), size) for at, size in new}
    assert len(old) > 15 and len(old - moved) <= 1 and len(moved - old) <= 2


def test_copied_chunks_are_compared_whole(spark):
    rows = [(i, "\n".join(lines("same", 200))) for i in range(4)]
    runs = repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Later copies hold no pair from inside a chunk, only those across its edges.
    sizes = [[r.size for r in runs if r._doc.id == i] for i in range(4)]
    assert sizes[0].count(2) == 199 and all(max(own) > 5 and own.count(2) < 110 for own in sizes[1:])
