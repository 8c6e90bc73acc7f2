"""Keeping documents that consist mostly of content lines.

A linear-chain conditional random field labels each line of a text as content
or boilerplate, from the line's look and its neighbours' labels. A document is
kept if enough of its words stand in content lines and it passes two basic
rules on length and repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seiscat.llm.common import documents, text_slices
from seiscat.llm.labelled import labelled_sample
from seiscat.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

BINS = 8
TRAITS = 7
RELABELLINGS = 3


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that occur twice or more, first ones included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW_WORDS - max(i, end)
            end = i + WINDOW_WORDS
    return covered


def _bin(part: float, whole: float) -> int:
    """Share of ``whole`` on a scale that is fine near 0: 0, then doubling steps up to 1."""
    return 0 if not part else max(1, min(BINS - 1, BINS + int(np.floor(np.log2(part / whole))) - 1)) if part < whole else BINS - 1


SHARE_BIN = [_bin(i, 64) for i in range(65)]


def line_traits(lines: list[bytes]) -> list[tuple[int, ...]]:
    """For each line, the bins of its traits: symbols and exclamation marks per
    word, capitals among letters, digits, different words, length, repetition."""
    seen: set[bytes] = set()
    traits = []
    for line in lines:
        words = line.split()
        n, size = len(words), len(line)
        if not n:
            traits.append((0,) * TRAITS)
            continue
        symbols = size - len(line.translate(None, SYMBOLS))
        capitals = size - len(line.translate(None, UPPER))
        letters = size - len(line.translate(None, LETTERS))
        digits = size - len(line.translate(None, b"0123456789"))
        traits.append((
            SHARE_BIN[min(64, 64 * symbols // (2 * n))],
            SHARE_BIN[min(64, 64 * line.count(b"!") // (2 * n))],
            SHARE_BIN[64 * capitals // letters] if letters else 0,
            SHARE_BIN[64 * digits // size],
            SHARE_BIN[64 * (n - len(set(words))) // n],
            min(BINS - 1, n.bit_length()),
            1 + (line in seen),
        ))
        seen.add(line)
    return traits


@dataclass
class LineModel:
    """Scores in favour of content: of each trait's bins, of the first line, and
    of each pair of neighbouring labels. ``share`` is the least share of words
    in content lines that a kept document has."""

    traits: list[list[float]]
    first: float
    pairs: list[list[float]]
    share: float

    def content(self, traits: list[tuple[int, ...]]) -> list[bool]:
        """The most probable labelling of a text's lines, by Viterbi decoding."""
        (bad_bad, bad_good), (good_bad, good_good) = self.pairs
        bad, good, steps = 0.0, self.first, []
        for i, line in enumerate(traits):
            own = sum([table[b] for table, b in zip(self.traits, line)])
            if i:
                from_bad, from_good = bad + bad_good >= good + good_good, bad + bad_bad >= good + good_bad
                bad, good = max(bad + bad_bad, good + good_bad), max(bad + bad_good, good + good_good)
                steps.append((from_good, from_bad))
            good += own
        label = good >= bad
        labels = [label]
        for before_bad, before_good in reversed(steps):
            label = not (before_good if label else before_bad)
            labels.append(label)
        return labels[::-1]


def content_share(model: LineModel, lines: list[bytes], traits: list[tuple[int, ...]]) -> float:
    """Share of a text's words that stand in lines labelled as content."""
    sizes = [len(line.split()) for line in lines]
    return sum(n for n, good in zip(sizes, model.content(traits)) if good) / max(1, sum(sizes))


def _fit_chain(one_hot: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights that maximise the likelihood of the labels, by gradient ascent
    with forward-backward sums. Layout: traits, first line, 2 x 2 pairs."""
    docs, length, width = one_hot.shape
    weights, speed, size = np.zeros(width + 5), np.zeros(width + 5), np.zeros(width + 5)
    both = mask[:, 1:] & mask[:, :-1]
    pair = 2 * labels[:, :-1] + labels[:, 1:]
    seen = np.concatenate([np.einsum("dlw,dl->w", one_hot, labels * mask), [labels[:, 0].sum()], [(both & (pair == k)).sum() for k in range(4)]])
    for step in range(1, steps + 1):
        own = np.zeros((docs, length, 2))
        own[:, :, 1] = one_hot @ weights[:width]
        own[:, 0, 1] += weights[width]
        moves = weights[width + 1 :].reshape(2, 2)
        ahead, back = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            new = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + own[:, t]
            ahead[:, t] = np.where(mask[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = own[:, t + 1] + back[:, t + 1]
            new = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
            back[:, t] = np.where(mask[:, t + 1, None], new, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None]) * mask
        pairs = ahead[:, :-1, :, None] + moves + (own + back)[:, 1:, None, :] - total[:, None, None, None]
        pairs = (np.exp(np.minimum(pairs, 0)) * both[:, :, None, None]).sum(axis=(0, 1)).ravel()
        slope = (seen - np.concatenate([np.einsum("dlw,dl->w", one_hot, chance), [chance[:, 0].sum()], pairs])) / docs - 1e-3 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += 0.15 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
    return weights


def fit_line_model(sample: list[tuple[list[tuple[int, ...]], list[int], int]], most_lines: int = 40) -> LineModel | None:
    """Learn from documents marked good (1) or bad (0): traits and word count of
    every line, and the mark.

    Which lines make a document bad isn't known. All lines of bad documents
    start as boilerplate; then the model itself relabels those that look like
    the good documents' lines, and is fitted again. For fitting, long texts
    are cut into stretches of ``most_lines``. Without documents of both kinds
    there is nothing to learn and the result is None.
    """
    if len({mark for _, _, mark in sample}) < 2:
        return None
    stretches = [(traits[i : i + most_lines], mark) for traits, _, mark in sample for i in range(0, len(traits), most_lines)]
    shape = len(stretches), max(len(t) for t, _ in stretches)
    one_hot, mask, labels = np.zeros((*shape, TRAITS * BINS), np.float32), np.zeros(shape, bool), np.zeros(shape, int)
    for d, (traits, mark) in enumerate(stretches):
        at = np.array(traits) + np.arange(TRAITS) * BINS
        one_hot[d, np.arange(len(traits))[:, None], at] = 1
        mask[d, : len(traits)] = True
        labels[d, : len(traits)] = mark
    for _ in range(RELABELLINGS):
        w = _fit_chain(one_hot, mask, labels)
        width = TRAITS * BINS
        model = LineModel(w[:width].reshape(TRAITS, BINS).tolist(), float(w[width]), w[width + 1 :].reshape(2, 2).tolist(), 0.5)
        for d, (traits, mark) in enumerate(stretches):
            if not mark:
                labels[d, : len(traits)] = model.content(traits)
    shares, marks = [], np.array([mark for _, _, mark in sample])
    for traits, sizes, _ in sample:
        shares.append(sum(n for n, good in zip(sizes, model.content(traits)) if good) / max(1, sum(sizes)))
    # The bound that tells the marks apart best; of equal ones the lowest, which keeps more.
    bounds = np.arange(1, 20) / 20
    right = [(np.array(shares)[marks == 1] >= b).mean() * 3 + (np.array(shares)[marks == 0] < b).mean() for b in bounds]
    model.share = float(bounds[int(np.argmax(right))])
    return model


def line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit the line model on a bounded sample of documents with a quality label."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            lines = [t.encode().split(b"\n") for t in texts]
            traits = [np.array(line_traits(own), np.uint8).tobytes() for own in lines]
            sizes = [np.array([len(line.split()) for line in own], np.uint32).tobytes() for own in lines]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(traits, pa.binary()), pa.array(sizes, pa.binary())], ["label", "traits", "sizes"])

    sample = labelled_sample(docs, labels, "quality", rows=3000).mapInArrow(look, "label int, traits binary, sizes binary").collect()
    return fit_line_model([([tuple(t) for t in np.frombuffer(r.traits, np.uint8).reshape(-1, TRAITS).tolist()], np.frombuffer(r.sizes, np.uint32).tolist(), r.label) for r in sample])


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(text: str, data: bytes, words: list[bytes], lines: list[bytes]) -> tuple[int, ...]:
    """The basic figures of a text, in the order of ``MEASURES``."""
    white = len(data) - len(data.translate(None, WHITE))
    worded = [line for line in lines if line and not line.isspace()]
    return len(words), len(text) - white, len(data) - len(data.translate(None, SYMBOLS)), len(worded) - len(set(worded)), repeated_words(words)


def judge(text: str, model: LineModel | None) -> tuple:
    """The ``MEASURES``, the content share, and whether a text fails the basic
    rules and is kept. Without a model, the basic rules decide alone."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    found = measures(text, data, words, lines)
    failed = len(words) < MIN_WORDS or 100 * found[-1] > MAX_REPEATED_PERCENT * len(words)
    share = content_share(model, lines, line_traits(lines)) if model else 1.0
    return *found, share, failed, not failed and (model is None or share >= model.share)


def judge_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``content_share, base_failed`` and ``kept``
    of every row. Null and empty texts have no words and fail."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * len(MEASURES) + [pa.float64(), pa.bool_(), pa.bool_()]
        for part, texts in text_slices(batches):
            columns = [pa.array(c, k) for c, k in zip(zip(*(judge(t, model) for t in texts)), kinds)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *MEASURES, "content_share", "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES) + ", content_share double, base_failed boolean, kept boolean"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(rows, schema)


def keep_good_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The rows that the rules and the model keep, with all their columns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array([judge(t, model)[-1] for t in texts]))

    return docs.mapInArrow(rows, docs.schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures and the verdict of every document."""
    docs = documents(spark, tables_dir)
    return judge_documents(docs, line_model(docs, read_table(spark, tables_dir, "labels")))
