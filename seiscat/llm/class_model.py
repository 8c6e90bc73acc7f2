"""A class-based n-gram language model with classes found by exchange.

As in Brown et al. (1992), a word's probability is that of its class after the
class before it, times that of the word within its class. Classes come from
exchange clustering: words move to the class that raises the likelihood of the
corpus most. They do so by falling frequency. The most frequent words change
places until few move; then those of the table that all tasks hold join them, and
last all others, in Spark, by what stands next to them. Words seen fewer than
``LEAST_COUNT`` times, and those never seen, share one more class, where unseen
words together get the share of words seen once. The number of classes grows with
the vocabulary. As context, a word beyond the table counts as one of that class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents, text_slices, written

END = "\n"  # No word holds white space.
FIRST_WORDS = 2047
LEAST_COUNT = 5
SWEEPS = 20
# Words whose figures every task holds; those of all others come by a join.
TABLE_WORDS = 150_000
COUNTER_WORDS = 400_000
# Neighbours that a task holds before it adds them up, and words settled together.
HELD_NEIGHBOURS = 4_000_000
GROUP_WORDS = 4_000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all texts. Tasks add up what they have read
    before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "count"])
        for _, part in text_slices(batches):
            for text in part:
                found.update(text.encode().lower().split())
            found[END.encode()] += len(part)
            if len(found) > COUNTER_WORDS:
                yield rows()
                found.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def pair_counts(texts: DataFrame, words: list[str]) -> np.ndarray:
    """How often one word follows another, over all texts; the last row and column
    stand for all words that aren't in ``words``. The end also opens a text."""
    size = len(words) + 1
    place = {w.encode(): i for i, w in enumerate(words)}
    end = place.get(END.encode(), size - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for _, part in text_slices(batches):
            line = [end]
            for text in part:
                line += map(place.get, text.encode().lower().split(), repeat(size - 1))
                line.append(end)
            ids = np.array(line, np.int64)
            pairs += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "count"])

    found = texts.select("text").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size * size)
    total[found["pair"].to_numpy()] = found["count"].to_numpy()
    return total.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, from counts of word pairs.

    Words start in random classes. In a sweep, every word's likelihood is
    worked out for each class, with all others where they are; every second
    word with a better class moves, alternately, so that neighbours don't swap
    places for ever. The last word keeps the last class to itself.
    """
    size = len(pairs)
    own = np.random.default_rng(5).integers(0, max(1, min(classes, size - 1)), size)
    own[-1] = last = min(classes, size - 1)
    for sweep in range(sweeps):
        member = np.eye(last + 1)[own]
        after, before = pairs @ member, pairs.T @ member
        between = member.T @ after
        link = attraction(between)
        gain = after @ link.T + before @ link
        best = np.argmax(gain[:, :last] if last else gain, axis=1)
        moves = (best != own) & (np.arange(size) % 2 == sweep % 2) & (np.arange(size) < size - 1)
        if sweep > 1 and moves.sum() < size / 500:
            break
        own[moves] = best[moves]
    return own


def attraction(between: np.ndarray) -> np.ndarray:
    """How much likelier a class follows another than by chance, as a logarithm."""
    return np.log(between + 0.1) - np.log(between.sum(axis=1, keepdims=True) + 1) - np.log(between.sum(axis=0) + 1)


def neighbour_counts(texts: DataFrame, classes: dict[bytes, int], rest: int, wanted: set[bytes] | None) -> DataFrame:
    """What stands next to each word of ``wanted`` (None: every word) without a class.

    ``places`` are classes of the word before, or, ``rest + 1`` higher, of the one
    after it, and ``counts`` how often each was seen. A word may have several rows.
    Rows without a word count pairs of a class and that of the word before it, for
    words that have a class; their place is the class before times ``rest + 1``,
    plus the class.
    """
    shared = texts.sparkSession.sparkContext.broadcast((classes, wanted))
    width = rest + 1

    def batch_of(words: pa.Array, first: np.ndarray, places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.append(first, len(places)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, k)) for v, k in ((places, pa.int32()), (counts, pa.int64()))]
        return pa.RecordBatch.from_arrays([words, *lists], ["word", "places", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, asked = shared.value
        numbers, own, open_, settled = Numbers(), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, bool)
        held, size, between = [], 0, np.zeros(width * width, np.int64)

        def rows() -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            counts = np.diff(np.append(start, len(keys)))
            word, places = np.divmod(keys[start], 2 * width)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
            return batch_of(pa.array(list(numbers), pa.binary()).take(pa.array(word[first])).cast(pa.string()), first, places, counts)

        for _, part in text_slices(batches):
            line = [numbers[END.encode()]]
            for text in part:
                line += map(numbers.__getitem__, text.encode().lower().split())
                line.append(line[0])
            new = list(islice(numbers, len(own), None))
            own = np.append(own, np.fromiter(map(known.get, new, repeat(rest)), np.int64, len(new)))
            settled = np.append(settled, np.fromiter((w in known for w in new), bool, len(new)))
            open_ = np.append(open_, np.fromiter((asked is None or w in asked for w in new), bool, len(new)) & ~settled[len(open_) :])
            ids = np.array(line, np.int64)
            near, pick = own[ids], open_[ids]
            between += np.bincount((near[:-1] * width + near[1:])[settled[ids[1:]]], minlength=width * width)
            keys = ids * (2 * width)
            held += [(keys[1:] + near[:-1])[pick[1:]], (keys[:-1] + width + near[1:])[pick[:-1]]]
            size += len(held[-1]) + len(held[-2])
            if size > HELD_NEIGHBOURS or len(numbers) > COUNTER_WORDS:
                yield rows()
                numbers, own, open_, settled = Numbers(), own[:0], open_[:0], settled[:0]
                size = 0
        if held:
            yield rows()
        seen = np.flatnonzero(between)
        yield batch_of(pa.array([None], pa.string()), np.array([0]), seen, between[seen])

    return texts.select("text").mapInArrow(count, "word string, places array<int>, counts array<long>")


def settle(texts: DataFrame, classes: dict[bytes, int], between: np.ndarray, types: int, wanted: set[bytes] | None = None) -> tuple[DataFrame, np.ndarray]:
    """Put words without a class into the one where the corpus is likeliest, all
    others staying where they are.

    Returns their ``word, class`` and ``count``, and how often each class follows another.
    """
    rest, width = len(between) - 1, len(between)
    link = attraction(between)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, sums, pairs = Numbers(), np.zeros((256, 2 * width)), np.zeros(width * width, np.int64)
        for batch in batches:
            words, places, counts = (batch.column(c) for c in ("word", "places", "counts"))
            rows = np.array([-1 if w is None else numbers[w] for w in words.to_pylist()], np.int64)
            while len(numbers) > len(sums):
                sums = np.append(sums, np.zeros_like(sums), axis=0)
            row = np.repeat(rows, places.value_lengths().to_numpy())
            place, times = places.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
            np.add.at(pairs, place[row < 0], times[row < 0])
            np.add.at(sums.reshape(-1), (row * 2 * width + place)[row >= 0], times[row >= 0])
        before, after = sums[: len(numbers), :width], sums[: len(numbers), width:]
        total = before.sum(axis=1).astype(np.int64)
        own = np.full(len(numbers), rest)
        if rest:
            best = np.argmax((after @ link.T + before @ link)[:, :rest], axis=1)
            own = np.where(total < LEAST_COUNT, rest, best)
        pairs = pairs.reshape(width, width)
        np.add.at(pairs.T, own, before.astype(np.int64))
        names = ["word", "class", "count", "before"]
        yield pa.RecordBatch.from_arrays([pa.array(list(numbers), pa.string()), pa.array(own, pa.int32()), pa.array(total), pa.nulls(len(own), pa.list_(pa.int64()))], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(width, pa.string()), pa.array(range(width), pa.int32()), pa.nulls(width, pa.int64()), pa.array(list(pairs.T), pa.list_(pa.int64()))], names)

    # Rows without a word are dealt out by the task that made them.
    key = F.xxhash64(F.coalesce("word", F.spark_partition_id().cast("string")))
    near = neighbour_counts(texts, classes, rest, wanted).withColumn("group", F.pmod(key, F.lit(ceil((types + 1) / GROUP_WORDS))))
    found = written(near.groupBy("group").applyInArrow(choose, "word string, class int, count long, before array<long>"), "settled")
    pairs = found.filter("word is null").select("class", F.posexplode("before").alias("before", "n")).groupBy("before", "class").agg(F.sum("n").alias("n")).toArrow()
    follows = np.zeros((width, width))
    follows[pairs["before"].to_numpy(), pairs["class"].to_numpy()] = pairs["n"].to_numpy()
    return found.filter("word is not null").select("word", "class", "count"), follows


@dataclass
class ClassModel:
    """Figures of the frequent words, class transitions, and corpus totals.

    ``table`` has ``word, class`` and ``count`` of all words beyond the frequent ones.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    inside: np.ndarray
    links: np.ndarray
    sizes: np.ndarray
    tokens: int
    types: int
    once: int
    table: DataFrame | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"table": None}


def fit_class_model(texts: DataFrame) -> ClassModel:
    """Learn from all texts. The counts and classes of all words stay in tables; only
    those of the ``TABLE_WORDS`` most frequent ones, and of pairs of classes, are
    gathered."""
    table = written(word_counts(texts), "word_counts")
    tokens, types, once = table.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)).first()
    top = table.orderBy(F.desc("count"), "word").limit(TABLE_WORDS).toArrow()
    words, counts = [w.encode() for w in top["word"].to_pylist()], top["count"].to_numpy().astype(float)
    wanted = ceil(types ** (1 / 3))
    first = words[: max(FIRST_WORDS, 4 * wanted)]
    pairs = pair_counts(texts, [w.decode() for w in first])
    own = exchange_classes(pairs, wanted)
    rest = int(own[-1])
    member = np.eye(rest + 1)[own]
    known = dict(zip(first, own.tolist()))
    between = member.T @ pairs @ member
    if len(words) > len(first):
        joined, between = settle(texts, known, between, types, set(words))
        joined = joined.toArrow()
        known |= zip((w.encode() for w in joined["word"].to_pylist()), joined["class"].to_pylist())
    others, between = settle(texts, known, between, types)

    # Transitions lean on how common a class is where few were seen.
    common = (between.sum(axis=0) + 1) / (between.sum() + len(between))
    links = np.log10((between + 10 * common) / (between.sum(axis=1, keepdims=True) + 10))
    classes = np.array([known[w] for w in words] + [rest])
    sizes = np.bincount(classes[:-1], counts, minlength=len(between))
    for r in others.groupBy("class").agg(F.sum("count").alias("n")).collect():
        sizes[r["class"]] += r.n
    inside = np.log10(np.maximum(counts, 1) / np.maximum(sizes[classes[:-1]], 1))
    inside[classes[:-1] == rest] += np.log10(1 - unseen_share(sizes[rest], once))
    return ClassModel({w: i for i, w in enumerate(words)}, np.append(counts, 0), classes, np.append(inside, 0), links, sizes, tokens, types, once, others)


def unseen_share(rare: float, once: int) -> float:
    """Share of unseen words in the class of rare ones: half of it at most, which
    matters only where nearly all of its words were seen once."""
    return min(0.5, (once + 1) / (rare + 2))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score`` (each word by itself, one added to
    every count) and ``score`` of every row, both as log10 of the text's
    probability. A null or empty text is the end alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        row, other = TaskContext.get().partitionId() << 33, len(m.words)
        base = np.log10((m.counts + 1) / (m.tokens + m.types + 1))
        base[other] = 0
        for part, texts in text_slices(batches):
            columns: list[list] = [[] for _ in range(7)]
            for text in texts:
                words = [*text.encode().lower().split(), END.encode()]
                ids = np.array(list(map(m.words.get, words, repeat(other))))
                classes = m.classes[ids]
                before = np.append(classes[-1], classes[:-1])
                steps = m.links[before, classes][ids != other].sum()
                unknown = np.flatnonzero(ids == other)
                values = row, len(words), len(words) - len(unknown), base[ids].sum(), steps + m.inside[ids].sum(), [words[i].decode() for i in unknown], before[unknown]
                for column, value in zip(columns, values):
                    column.append(value)
                row += 1
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.string()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "row", "n_tokens", "n_known", "base", "class_score", "word", "before"])

    schema = "doc_id long, row long, n_tokens long, n_known long, base double, class_score double, word array<string>, before array<int>"
    scored = written(docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, schema), "scored")
    count = F.coalesce("count", F.lit(0))
    rest = len(model.links) - 1
    unseen = unseen_share(model.sizes[rest], model.once)
    # A word within its class, by class: its count over that of the class.
    figures = [(i, j, float(link), float(np.log10(max(model.sizes[j], 1)) - (np.log10(1 - unseen) if j == rest else 0))) for i, row in enumerate(model.links) for j, link in enumerate(row)]
    links = docs.sparkSession.createDataFrame(figures, "before int, class int, link double, size double")
    inside = F.when(count > 0, F.log10(count) - F.col("size")).otherwise(float(np.log10(unseen))) + F.col("link")
    others = scored.select("row", F.explode(F.arrays_zip("word", "before")).alias("other")).select("row", "other.*").join(model.table, "word", "left")
    others = others.withColumn("class", F.coalesce("class", F.lit(rest))).join(links, ["before", "class"])
    others = others.groupBy("row").agg(
        F.count_if(count > 0).alias("more_known"),
        F.sum(F.log10((count + 1) / F.lit(float(model.tokens + model.types + 1)))).alias("more_base"),
        F.sum(inside).alias("more_score"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), plus("base", "more_base").alias("base_score"), plus("class_score", "more_score").alias("score")
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them, by checksum of the id."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = fit_class_model(docs.filter(~held_out))
    scores = score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
