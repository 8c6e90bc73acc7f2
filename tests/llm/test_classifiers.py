"""Line quality and toxicity: figures against plain loops, verdicts on held-out labels."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from seiscat.llm.line_quality import LineModel, judge, judge_documents, keep_good_documents, line_model, repeated_words
from seiscat.llm.toxicity import score_toxicity, toxicity_model


def slow_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_repeated_words_match_a_plain_loop():
    pick = random.Random(4)
    for size in range(60):
        words = [b"ab"[pick.random() < 0.3 :][:1] for _ in range(size)]
        assert repeated_words(words) == slow_repeats(words)


def test_measures_of_a_small_text():
    text = "Ä b# c\n\nÄ b# c\n \nd e $|\n \n" + "x y z w v " * 2
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = judge(text, None)
    assert found[:5] == (len(words), sum(map(len, words)), 4, 1, 10)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(3)
    for _ in range(30):
        model = LineModel(rng.normal(size=(7, 8)).tolist(), float(rng.normal()), rng.normal(size=(2, 2)).tolist(), 0.5)
        lines = [tuple(t) for t in rng.integers(0, 8, (6, 7)).tolist()]

        def score(labels):
            own = sum(sum(table[b] for table, b in zip(model.traits, line)) for line, y in zip(lines, labels) if y)
            return own + model.first * labels[0] + sum(model.pairs[a][b] for a, b in zip(labels, labels[1:]))

        best = max(product((0, 1), repeat=6), key=score)
        assert [int(y) for y in model.content(lines)] == list(best)


def test_quality_verdicts_agree_with_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = line_model(docs, labels.filter("doc_id % 2 = 0"))
    got = judge_documents(docs, model).filter("doc_id % 2 = 1 and not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in got]) > 0.95


def test_toxicity_on_held_out_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity_model(docs, labels, F.col("doc_id") % 3 != 1)
    got = score_toxicity(docs, model).filter("doc_id % 3 = 1").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.93
    assert np.mean([r.predicted for r in got if not r.toxic]) < 0.03


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(None, None, None), (77, 1, 1)], "doc_id long, quality int, toxic int")
    assert line_model(odd_docs, labels) is None
    verdicts = judge_documents(odd_docs, None).collect()
    assert len(verdicts) == odd_docs.count()
    assert all(not r.kept and r.base_failed for r in verdicts if r.n_words < 10)
    assert keep_good_documents(odd_docs, None).columns == odd_docs.columns
    assert keep_good_documents(no_docs, None).collect() == judge_documents(no_docs, None).collect() == []
    model = toxicity_model(odd_docs, labels)
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score <= 1 and not r.predicted for r in scores)
    # A made-up insult, to see the lexicon at work without training.
    insult = spark.createDataFrame([(1, "what a stupid, pathetic clown")], "doc_id long, text string")
    assert score_toxicity(insult, model).first().predicted == 1
