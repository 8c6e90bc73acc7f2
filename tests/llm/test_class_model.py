"""Counts and base scores against a plain loop; the class model must beat them on held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from seiscat.llm.class_model import LEAST_COUNT, exchange_classes, fit_class_model, score_texts


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_scores_against_a_plain_loop(spark, mid_dir, monkeypatch):
    # A small table of frequent words sends many words through the join.
    monkeypatch.setattr("seiscat.llm.class_model.TABLE_WORDS", 300)
    monkeypatch.setattr("seiscat.llm.class_model.FIRST_WORDS", 100)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").filter("doc_id < 300")
    model = fit_class_model(docs.filter("doc_id % 5 != 0"))
    rows = {r.doc_id: tokens(r.text) for r in docs.collect()}
    counts = Counter(t for i, own in rows.items() if i % 5 for t in own)
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    got = score_texts(docs, model).collect()
    for r in got:
        own = rows[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), rel_tol=1e-9)
    held = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)

    # The same scores from classes alone, by a plain loop.
    own = {w.decode() if w != b"\n" else None: int(model.classes[i]) for w, i in model.words.items()}
    rest, table = len(model.links) - 1, set(own)
    own |= {r.word: r["class"] for r in model.table.collect()}
    assert set(own) == set(counts) and all((n < LEAST_COUNT) == (own[w] == rest) for w, n in counts.items())
    near = lambda w: own[w] if w in table else rest
    follows, sizes = Counter(), Counter()
    for i, text in rows.items():
        for before, word in zip([None, *text], text) if i % 5 else ():
            follows[near(before), own[word]] += 1
            sizes[own[word]] += 1
    width = rest + 1
    share = [(sum(follows[i, j] for i in range(width)) + 1) / (total + width) for j in range(width)]
    given = [sum(follows[i, j] for j in range(width)) for i in range(width)]
    unseen = min(0.5, (sum(n == 1 for n in counts.values()) + 1) / (sizes[rest] + 2))
    for r in got:
        want = 0
        for before, word in zip([None, *rows[r.doc_id]], rows[r.doc_id]):
            i, j = near(before) if before in own else rest, own.get(word, rest)
            want += math.log10((follows[i, j] + 10 * share[j]) / (given[i] + 10))
            inside = counts[word] / sizes[j] if word in counts else unseen
            want += math.log10(inside * (1 - unseen) if word in counts and j == rest else inside)
        assert math.isclose(r.score, want, rel_tol=1e-9)


def test_rare_words_join_the_class_of_those_they_stand_like(spark, monkeypatch):
    monkeypatch.setattr("seiscat.llm.class_model.TABLE_WORDS", 41)
    monkeypatch.setattr("seiscat.llm.class_model.FIRST_WORDS", 21)
    pick = random.Random(2)
    # Made-up words: nouns follow verbs and verbs follow nouns; the higher its number, the rarer a word.
    draw = lambda kind: f"{kind}{min(int(pick.expovariate(0.12)), 39)}"
    texts = [" ".join(draw("nv"[i % 2]) for i in range(200)) for _ in range(60)]
    model = fit_class_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    own = {w.decode(): int(model.classes[i]) for w, i in model.words.items()} | {r.word: r["class"] for r in model.table.collect()}
    own = {w: c for w, c in own.items() if w != "\n" and c < len(model.links) - 1}
    nouns, verbs = ({c for w, c in own.items() if w[0] == kind} for kind in "nv")
    assert len(own) > 70 and not nouns & verbs


def test_exchange_finds_alternating_classes():
    # Words 0-9 are always followed by words 10-19 and the other way round.
    pairs = np.zeros((21, 21))
    pairs[:10, 10:20] = pairs[10:20, :10] = np.random.default_rng(0).integers(5, 50, (10, 10))
    own = exchange_classes(pairs, classes=2)
    assert len(set(own[:10])) == len(set(own[10:20])) == 1 and own[0] != own[10]


def test_odd_rows(odd_docs, no_docs):
    model = fit_class_model(odd_docs)
    got = score_texts(odd_docs, model).collect()
    assert len(got) == odd_docs.count() and all(r.score <= 0 and r.n_known == r.n_tokens for r in got)
    assert {r.n_tokens for r in got if r.doc_id in (0, 1, 2)} == {1}
    assert score_texts(no_docs, model).collect() == []
    unseen = score_texts(odd_docs, fit_class_model(no_docs)).collect()
    assert len(unseen) == len(got) and all(r.n_known == 0 and r.score <= 0 for r in unseen)
