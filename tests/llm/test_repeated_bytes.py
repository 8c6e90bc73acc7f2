"""Cut strings against brute force over all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np

from seiscat.llm.repeated_bytes import _among, _later_copies, _seen_slots, cut_repeated_bytes, long_string_classes, segments


def slow_cut(rows):
    first = {}
    for doc_id, data in rows:
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], doc_id), doc_id)
    found = {}
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        found[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return found


def check(docs):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_bytes(docs).collect()}
    want = slow_cut([(r.doc_id, (r.text or "").encode()) for r in docs.collect()])
    assert got == want
    return got


def test_made_texts(spark):
    pick = random.Random(8)
    parts = ["".join(pick.choices("abé ", k=pick.choice([20, 49, 50, 51, 90, 300]))) for _ in range(12)]
    texts = ["".join(pick.choices(parts, k=pick.randrange(5))) + str(i) * (i % 3) for i in range(60)]
    texts += [None, "ab" * 400, "ab" * 300, "x" * 49, "x" * 50, "x" * 2000, texts[5]]
    docs = spark.createDataFrame([(7 * i % 67, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sum(n for _, n, _, _ in check(docs).values()) > 0


def test_passage_in_a_third_of_the_documents(spark):
    pick = random.Random(6)
    passage = "".join(pick.choices("abcdefgh ", k=150))
    texts = ["".join(pick.choices("abcdefgh ", k=80)) + passage * (i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = check(docs)
    assert sum(n >= 150 for _, n, _, _ in got.values()) == 99


def test_copies_looked_at_in_parts_give_the_same_spans():
    doc, start, count, first = np.array([5, 2, 9, 7]), np.array([0, 10, 3, 40]), np.array([4, 4, 2, 4]), np.array([0, 0, 4, 0])
    earliest = np.array([2, 2, 6, 2, 1, 9])

    def spans(*parts):
        tables = [_later_copies(doc[c], doc[c], start[c], count[c], first[c], earliest) for c in parts]
        return {(r["doc_id"], *pair) for t in tables for r in t.to_pylist() for pair in np.frombuffer(r["spans"], np.int64).reshape(-1, 2).tolist()}

    want = {(5, 0, 51), (5, 3, 53), (9, 3, 53), (7, 40, 93)}
    assert spans(slice(0, 4)) == spans(slice(0, 2), slice(2, 4)) == want


def test_strings_of_one_text_are_told_from_shared_ones():
    pick = random.Random(5)
    shared = pick.randbytes(200)
    texts = [pick.randbytes(1_000_000), pick.randbytes(500_000) + shared, shared + pick.randbytes(500_000)]
    owner, start, count, _, slots = segments(texts)
    seen = _seen_slots(owner, slots)
    twice = seen[1:][seen[1:] == seen[:-1]]
    assert 0 < len(twice) < 50
    # Every segment with such a string lies in the passage, or reaches into it.
    found = _among(slots, twice).any(axis=1)
    begins = np.array([len(texts[0]), 500_000, 0])[owner]
    assert set(owner[found].tolist()) == {1, 2}
    assert ((start + count + 49 > begins) & (start < begins + 200))[found].all()


def test_stored_documents(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_texts_too_long_to_handle_at_once(monkeypatch):
    pick = random.Random(4)
    texts = [pick.randbytes(9_000), b"", b"short", pick.randbytes(4096 + 49), b"ab" * 3_000]

    def windows():
        own, start, count, grams, slots = segments(texts)
        assert ((slots >= 0).any(axis=1)).all()
        return sorted((i, s + k, g) for i, s, n, g in zip(own.tolist(), start.tolist(), count.tolist(), grams.tolist()) for k in range(n))

    want = windows()
    assert [(i, s) for i, s, _ in want] == [(i, s) for i, t in enumerate(texts) for s in range(len(t) - 49)]
    monkeypatch.setattr("seiscat.llm.repeated_bytes.PLACE_BITS", 12)
    # A place takes fewer bits of the hash then, which may change which gram leads.
    got = windows()
    assert [(i, s) for i, s, _ in got] == [(i, s) for i, s, _ in want]
    assert sum(a != b for a, b in zip(got, want)) < len(want) / 100


def test_classes_share_their_first_symbols():
    pick = random.Random(3)
    for _ in range(100):
        length = pick.choice([2, 3, 5])
        parts = list(dict.fromkeys(bytes(pick.choices(b"abc", k=pick.randrange(length, 15))) for _ in range(8)))
        text = np.frombuffer(b"".join(parts), np.uint8)
        left = np.concatenate([np.arange(len(p), 0, -1) for p in parts])
        order, new = long_string_classes(text, left, length)
        pairs = {(bytes(text[i : i + length]), n) for i, n in zip(order, np.cumsum(new)) if left[i] >= length}
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)


def test_odd_rows(odd_docs, no_docs):
    got = cut_repeated_bytes(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert all(r.n_removed == 0 for r in got)
    assert cut_repeated_bytes(no_docs).collect() == []
