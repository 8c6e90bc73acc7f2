"""Fingerprints, close pairs and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from seiscat.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, near_duplicate_groups


def slow_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups_by_brute_force(marks):
    """The smallest id reachable over fingerprints two bits apart or closer."""
    found = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if (a ^ b).bit_count() <= 2 and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_fingerprint_matches_its_definition():
    for text in ["", " \t", "One", "one TWO", "a b c d e", "É é Z\x0bz\x1cq w e r", "x " * 300 + "y z"]:
        assert fingerprint(text) == slow_fingerprint(text), text


def test_all_close_pairs_are_found(spark):
    pick = random.Random(2)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        base = pick.getrandbits(64)
        values |= {base} | {base ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) ^ pick.choice([0, 1 << pick.randrange(64)]) for _ in range(8)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert sorted((r.src, r.dst) for r in got) == sorted(want)


def test_groups_match_brute_force(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    marks = [(r.doc_id, slow_fingerprint(r.text)) for r in rows if r.doc_id < 400]
    got = near_duplicate_groups(docs.filter("doc_id < 400")).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == dict(marks)
    assert {r.doc_id: r.component_id for r in got} == groups_by_brute_force(marks)


def test_odd_rows(odd_docs, no_docs):
    got = near_duplicate_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2) or (r.doc_id == 3 and r.fingerprint == 0)} == {0}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect() if r.text)
    assert len(ids) == len(set(ids)) and (False, 5, "one two\nthree  four \n five") in ids
    assert all(i[1] != 6 for i in ids)
    assert (True, 0, "no id") in ids
    assert near_duplicate_groups(no_docs).collect() == []
    assert drop_near_duplicates(no_docs).collect() == []
