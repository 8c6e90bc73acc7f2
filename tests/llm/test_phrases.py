from __future__ import annotations

import os
import random
import re
from collections import Counter

import duckdb
import pytest

from seiscat.llm import phrases
from seiscat.llm.phrases import mine_phrases

LOWER = {i: i + 32 for i in range(65, 91)}


def plain_phrases(rows, least, top):
    """The definition, one language and one phrase at a time."""
    found = {}
    for lang in {lang or "und" for lang, _ in rows}:
        counts, n = Counter(), 0
        for text in (text for own, text in rows if (own or "und") == lang and text):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(LOWER)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        absorbed = {
            p[i : i + size]
            for p, a in frequent.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 80 * counts[p[i : i + size]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, rank): (phrase.decode(), -a, l, r, n, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


def mined(df, least, top):
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in mine_phrases(df, least, top).collect()}


def random_texts(seed, count):
    """Invented texts with few words, so that phrases repeat and counts tie."""
    pick = random.Random(seed)
    words = ["a", "B", "é", "ñandú", "the", "THE", "x\x00y", "　", "l-m", "zz"]
    text = lambda: "".join(pick.choices(words, weights=range(10, 0, -1))[0] + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(pick.randrange(60)))
    return [(pick.choice(["en", "de", None]), text()) for _ in range(count)]


@pytest.mark.parametrize("least, top", [(3, 2000), (2, 7)])
def test_phrases_equal_a_plain_count(spark, least, top):
    rows = random_texts(1, 150) + [(None, None), ("en", ""), ("fr", None)]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    want = plain_phrases(rows, least, top)
    assert len(want) > 15
    assert mined(df, least, top) == want


def test_windows_and_ranges_change_nothing(spark, monkeypatch):
    """Tiny windows cut texts anywhere; phrases across the cuts still count once."""
    monkeypatch.setattr(phrases, "WINDOW_WORDS", 17)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 13)
    monkeypatch.setattr(phrases, "RANGE_WORDS", 300)
    rows = random_texts(2, 60) + [("en", "a the " * 400)]
    df = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    assert mined(df, 3, 2000) == plain_phrases(rows, 3, 2000)


def test_odd_texts_and_no_documents(spark, odd_docs, no_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert mined(odd_docs, 2, 50) == plain_phrases(rows, 2, 50)
    assert mine_phrases(no_docs).count() == 0


def test_stored_documents_equal_a_plain_count(spark, small_dir):
    path = os.path.join(small_dir, "documents.parquet")
    rows = duckdb.sql(f"SELECT lang, text FROM read_parquet('{path}')").fetchall()
    assert mined(spark.read.parquet(path), 5, 300) == plain_phrases(rows, 5, 300)
