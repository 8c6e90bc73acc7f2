"""Toxicity scores learned from many weak voters.

Voters look for terms of a lexicon or for patterns. No voter is trusted: a label
model estimates how often each fires on toxic and on other texts and which
voters repeat each other, and turns their votes into the probability of each
training text being toxic. A linear classifier over word features learns from
those probabilities and scores whole texts, known terms or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from seiscat.llm.common import documents, kept_in_worker, text_slices
from seiscat.llm.labelled import FIT_ROWS, labelled_sample
from seiscat.sources.tables import read_table

# Common English insults; voters for other languages are mined from labelled texts.
INSULTS = [
    "bastard", "clown", "coward", "creep", "crap", "disgusting", "dumb", "filth", "fool", "freak", "garbage", "idiot",
    "imbecile", "jerk", "loser", "maggot", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "vile", "worthless",
]
PATTERNS = [
    re.compile(r"\b(?:you|your|you're) (?:are )?(?:an? )?(?:such )?(?:an? )?(?:" + "|".join(INSULTS) + r")s?\b"),
    re.compile(r"\b(?:shut up|go away|drop dead|i hate|hate you|kill you|hurt you)\b"),
]
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
FEATURE_BITS = 20
MOST_FEATURES = 1000
LEAST_Z = 4.0
LEAST_SHARE = 0.04
LEAST_PRECISION = 0.98
MINED_VOTERS = 8
DECIDED = 0.7
CLEAN_WEIGHT = 3


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, which inflected forms share."""
    keys = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [xxh32_intdigest(k) >> 32 - FEATURE_BITS for k in keys]


def fixed_votes(text: str, words: set[str]) -> list[int]:
    """Votes of the lexicon and pattern voters that need no training."""
    return [int(not words.isdisjoint(INSULTS[i::4])) for i in range(4)] + [int(bool(p.search(text))) for p in PATTERNS]


@dataclass
class LabelModel:
    """How often each voter fires on other and on toxic texts, and how much its
    vote counts given the voters that it repeats. A voter that looks for terms
    abstains when it finds none; only the last voter, the given label, also
    votes against."""

    prior: float
    fires: np.ndarray
    counts: np.ndarray

    def toxic(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each row of votes belongs to a toxic text."""
        yes, no = np.log(self.fires[1] / self.fires[0]), np.zeros(votes.shape[1])
        no[-1] = np.log((1 - self.fires[1, -1]) / (1 - self.fires[0, -1]))
        odds = np.log(self.prior / (1 - self.prior)) + (np.where(votes, yes, no) * self.counts).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> LabelModel:
    """Estimate the voters from their votes by expectation maximisation.

    ``start`` is a first guess of the probabilities. In every round, a voter's
    firing rates follow from the present probabilities; correlations that
    remain between voters inside either class show that they repeat each
    other, and a vote counts one over the number of voters it stands for.
    """
    chance = start.astype(float)
    # Voters that may abstain don't tell how common toxic texts are: the first guess does.
    prior = float(np.clip(chance.mean(), 0.01, 0.99))
    model = LabelModel(0.5, np.full((2, votes.shape[1]), 0.5), np.ones(votes.shape[1]))
    for _ in range(rounds):
        sides = np.stack([1 - chance, chance])
        fires = (sides @ votes + 0.1) / (sides.sum(axis=1, keepdims=True) + 0.2)
        repeats = np.zeros((votes.shape[1],) * 2)
        # Each text counts in one class here: a few toxic ones left among the
        # others would make all voters seem to agree there.
        for side in np.stack([chance <= 0.5, chance > 0.5]).astype(float):
            rest = votes - side @ votes / (side.sum() + 1e-9)
            spread = np.sqrt(side @ rest**2) + 0.01
            shared = np.abs((rest * side[:, None]).T @ rest / np.outer(spread, spread))
            # Smaller ones can't be told from chance.
            repeats = np.maximum(repeats, np.where(shared > max(0.2, 4 / np.sqrt(side.sum() + 1)), shared, 0))
        np.fill_diagonal(repeats, 1)
        model = LabelModel(prior, np.clip(fires, 1e-3, 1 - 1e-3), 1 / repeats.sum(axis=1))
        chance = model.toxic(votes)
    return model


def fit_linear(rows: np.ndarray, target: np.ndarray, steps: int = 500) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities instead of labels, by gradient
    steps scaled for each feature. ``CLEAN_WEIGHT`` makes flagging a clean text
    cost more than missing a toxic one."""
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(np.float32)
    target = target.astype(np.float32)
    toxic = np.clip(target.mean(), 0.01, 0.99)
    share = (target / toxic + CLEAN_WEIGHT * (1 - target) / (1 - toxic)) / (2 * len(target))
    weights, speed, size = (np.zeros(rows.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = ((target - 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))) * share) @ rows - 1e-5 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += 0.03 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-7)
    return weights[:-1].astype(float), float(weights[-1])


@dataclass
class ToxicityModel:
    """Weights of the features that matter; a text's score adds them up over
    its different words."""

    weights: dict[int, float]
    base: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def fit_toxicity(features: list[np.ndarray], fixed: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Learn from sampled texts: their word features (with repeats for different
    words), the votes of the fixed voters, and the given labels.

    Features are terms much more frequent in texts labelled toxic, in
    ``LEAST_SHARE`` of them at least: what a few copies of one text share says
    nothing, and adds up in long texts. They are also dealt out to
    ``MINED_VOTERS`` lexicons. The labels themselves are one more voter, so
    that wrong ones can be outvoted.
    """
    # Near copies share their smallest hashes; each family counts once.
    families: dict[bytes, int] = {}
    for i, own in enumerate(features):
        families.setdefault(np.unique(own)[:3].tobytes() + bytes([labels[i]]), i)
    single = sorted(families.values())
    features, fixed, labels = [features[i] for i in single], fixed[single], labels[single]
    size = 1 << FEATURE_BITS
    held = np.zeros((2, size))
    for own, label in zip(features, labels):
        held[label, np.unique(own)] += 1
    n = np.bincount(labels, minlength=2)[:, None]
    rate = held / np.maximum(n, 1)
    both = held.sum(axis=0) / max(1, n.sum())
    z = (rate[1] - rate[0]) / np.sqrt(both * (1 - both) * (1 / np.maximum(n, 1)).sum() + 1e-12)
    strong = np.flatnonzero((z >= LEAST_Z) & (held[1] >= max(3, LEAST_SHARE * n[1, 0])) & (rate[1] >= LEAST_PRECISION * rate.sum(axis=0)))
    strong = strong[np.argsort(-z[strong], kind="stable")[:MOST_FEATURES]]
    column = np.full(size, -1)
    column[strong] = np.arange(len(strong))
    rows = np.zeros((len(features), len(strong)), np.float32)
    for row, own in zip(rows, features):
        at = column[own]
        row[:] = np.bincount(at[at >= 0], minlength=len(strong))
    mined = [(rows[:, i::MINED_VOTERS] > 0).any(axis=1) for i in range(MINED_VOTERS)]
    votes = np.column_stack([fixed, *mined, labels]).astype(float)
    target = fit_label_model(votes, 0.05 + 0.9 * labels).toxic(votes)
    weights, base = fit_linear(rows, target)
    return ToxicityModel({int(f): float(w) for f, w in zip(strong, weights)}, base)


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents whose labels are ``usable``."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found, votes = [], []
            for text in texts:
                text = text.lower()
                words = set(WORD.findall(text))
                found.append(np.array([f for w in words for f in word_features(w)], np.uint32).tobytes())
                votes.append(bytes(fixed_votes(text, words)))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found, pa.binary()), pa.array(votes, pa.binary())], ["label", "features", "votes"])

    sample = labelled_sample(docs, labels, "toxic", rows, usable, ones=0.25).mapInArrow(look, "label int, features binary, votes binary").collect()
    if len({r.label for r in sample}) < 2:
        # Nothing to learn from: the lexicon decides.
        return ToxicityModel({word_features(w)[0]: 4.0 for w in INSULTS}, -2.0)
    features = [np.frombuffer(r.features, np.uint32) for r in sample]
    return fit_toxicity(features, np.array([list(r.votes) for r in sample]), np.array([r.label for r in sample]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.7 on) of
    every row. Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = kept_in_worker(("toxicity", shared.value.base, len(shared.value.weights)), dict)
        for part, texts in text_slices(batches):
            sums = []
            for text in texts:
                words = set(WORD.findall(text.lower()))
                if len(known) > 300_000:  # only bounds memory
                    known.clear()
                for word in words.difference(known):
                    known[word] = shared.value.word_weight(word)
                sums.append(fsum(map(known.__getitem__, words)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums) + shared.value.base, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= DECIDED).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, "doc_id long, score double, predicted int")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the ids, by checksum, is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
