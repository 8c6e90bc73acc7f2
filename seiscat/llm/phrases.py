"""Mining phrases whose words stand together more often than their parts.

Counts of word sequences are kept in weighted acyclic automata: a state is a
phrase so far, an arc the next word, and a state's weight the occurrences of
its phrase. Every task builds one for a window of its text at a time, level by
level from the sorted sequences, and cuts it into ranges of two-word prefixes.
The automata of a range are united and their weights added. A phrase is never
more frequent than its beginning, so a state that stays rare goes with all that
follows it, and only frequent phrases leave that step.

The path to a phrase holds the counts of its first parts. Its last parts begin
with other words; they are looked up as paths of their own.

Words are known by 64-bit hashes until the end. Two words of a corpus with 100
million different ones share a hash with a chance of 1 in 4,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from seiscat.llm.common import documents, text_slices, written

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000
# A longer phrase stands for those inside it from this share of their occurrences on.
ABSORBED_PERCENT = 80

BLOCK_BYTES = 1_000_000
# Bits for a word's number inside a window. A window ends with the block that
# fills it, which has a word in two bytes at most, so its words can be numbered.
ID_BITS = 21
WINDOW_WORDS = 1_000_000
# Ranges grow in number with the corpus, so that each stays this large.
RANGE_WORDS = 2_000_000

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK


def cut_words(text: bytes) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words of a text in lower case, a bounded block at a time, and the number
    of the piece that holds each. Blocks end between words."""
    start = piece = 0
    while start < len(text):
        size = BLOCK_BYTES
        while True:
            block = text[start : start + size].lower()
            kinds = KINDS[np.frombuffer(block, np.uint8)]
            if start + size >= len(text) or kinds.any():
                break
            size *= 2
        if start + size < len(text):
            kinds = kinds[: np.flatnonzero(kinds)[-1] + 1]
        inside = kinds == WORD
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        letters = np.frombuffer(block, np.uint8)[: len(kinds)][inside].tobytes()
        pieces = np.cumsum(kinds == BREAK)
        yield pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]), pieces[starts] + piece
        piece += int(pieces[-1])
        start += len(kinds)


def word_windows(batches: Iterator[pa.RecordBatch], overlap: int = 0) -> Iterator[tuple[str, pa.Array, np.ndarray, int]]:
    """``lang, words, pieces, starts`` for windows of a bounded number of words.

    Phrases are to begin at the first ``starts`` words only: the last
    ``overlap`` words of a window open the next one too.
    """
    held: dict[str, list] = {}
    last_piece: dict[str, int] = {}
    size = 0

    def windows(keep: int) -> Iterator[tuple[str, pa.Array, np.ndarray, int]]:
        for lang, blocks in held.items():
            words = pa.concat_arrays([words for words, _ in blocks])
            pieces = np.concatenate([pieces for _, pieces in blocks])
            starts = max(0, len(words) - keep)
            yield lang, words, pieces, starts
            pa.default_memory_pool().release_unused()
            held[lang] = [(pa.concat_arrays([words.slice(starts)]), pieces[starts:])] if keep else []

    for part, _ in text_slices(batches):
        langs = part.column("lang").fill_null("und")
        for lang in langs.unique().to_pylist():
            texts = part.filter(pa.compute.equal(langs, lang)).column("text").cast(pa.binary()).drop_null().to_pylist()
            first = top = last_piece.get(lang, 0)
            # Every text begins with a break.
            for words, pieces in cut_words(b"\n".join([b"", *texts])):
                held.setdefault(lang, []).append((words, pieces + first))
                size += len(words)
                top = int(pieces[-1]) + first if len(pieces) else top
                if size >= WINDOW_WORDS:
                    yield from windows(overlap)
                    held, size = {lang: blocks for lang, blocks in held.items() if blocks}, 0
            last_piece[lang] = top + 1
    yield from windows(0)


def symbols(lang: str, words: list[bytes]) -> np.ndarray:
    """A number for each word of a language."""
    seed = xxh3_64_intdigest(lang)
    return np.array([xxh3_64_intdigest(word, seed) for word in words], np.uint64)


@dataclass
class Level:
    """States at one depth: the state before each, the word between, its weight."""

    before: np.ndarray
    word: np.ndarray
    weight: np.ndarray


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, named in front.
    All first bytes come first, then all second ones: high bytes, which hardly
    differ, then compress to almost nothing."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.str[1:].encode() + values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:2].decode())
    return np.frombuffer(data, np.uint8, offset=2).reshape(kind.itemsize, -1).T.copy().view(kind).ravel().astype(np.uint64)


def window_levels(ids: np.ndarray, pieces: np.ndarray, starts: int, names: np.ndarray, ranges: int) -> tuple[list[Level], np.ndarray]:
    """The automaton of a window's phrases of two to four words, and the range of
    each two-word state. ``ids`` count from 1; ``names`` are the words' symbols.

    A phrase becomes one number, so that a single sort brings equal beginnings
    together; every level is then read off the sorted numbers.
    """
    reach = len(ids)
    at = np.arange(min(starts, reach - 1))
    at = at[pieces[at] == pieces[at + 1]]
    pairs, rank = np.unique(ids[at] << ID_BITS | ids[at + 1], return_inverse=True)
    first, second = names[(pairs >> ID_BITS) - 1], names[(pairs & (1 << ID_BITS) - 1) - 1]
    in_range = ((first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(ranges)
    order = np.argsort(in_range, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    keys = place[rank]
    levels = [Level(first[order], second[order], np.bincount(keys, minlength=len(order)))]
    for step in (2, 3):
        there = np.minimum(at + step, reach - 1)
        keys = keys << ID_BITS | np.where((at + step < reach) & (pieces[there] == pieces[at]), ids[there], 0)
    keys.sort()
    states = np.arange(len(order))
    for shift in (ID_BITS, 0):
        paths = keys >> shift
        paths = paths[paths & (1 << ID_BITS) - 1 > 0]
        new = np.flatnonzero(np.diff(paths, prepend=-1))
        found = paths[new]
        levels.append(Level(np.searchsorted(states, found >> ID_BITS), names[(found & (1 << ID_BITS) - 1) - 1], np.diff(new, append=len(paths))))
        states = found
    return levels, in_range[order]


def cut_by_range(levels: list[Level], in_range: np.ndarray) -> Iterator[tuple[int, list[Level]]]:
    """The part of the automaton in each range of prefixes, which lie in order."""
    bounds = np.flatnonzero(np.diff(in_range.astype(np.int64), prepend=-1, append=-1))
    cuts = [bounds]
    for level in levels[1:]:
        cuts.append(np.searchsorted(level.before, cuts[-1]))
    for i, start in enumerate(bounds[:-1]):
        part = [Level(level.before[c[i] : c[i + 1]], level.word[c[i] : c[i + 1]], level.weight[c[i] : c[i + 1]]) for level, c in zip(levels, cuts)]
        for level, c in zip(part[1:], cuts):
            level.before = level.before - c[i]
        yield int(in_range[start]), part


def to_row(levels: list[Level]) -> tuple[bytes, ...]:
    """An automaton as bytes: its words once, then arcs and weights in small numbers."""
    words, labels = np.unique(np.concatenate([levels[0].before, *(level.word for level in levels)]), return_inverse=True)
    cuts = np.cumsum([len(levels[0].before), *(len(level.word) for level in levels)])[:-1]
    first, *labels = np.split(labels, cuts)
    # States lie in the order of those before them, so steps from one to the next are small.
    arcs = [first, *(np.diff(level.before, prepend=0) for level in levels[1:])]
    return (packed(np.diff(words, prepend=np.uint64(0))), *map(packed, arcs), *map(packed, labels), *(packed(level.weight) for level in levels))


def level_of(row: tuple[bytes, ...], depth: int) -> Level:
    """One level of an automaton that is kept as bytes."""
    words = np.cumsum(unpacked(row[0]))
    arcs, label, weight = (unpacked(row[1 + part * (MAX_WORDS - 1) + depth]).astype(np.int64) for part in range(3))
    return Level(np.cumsum(arcs) if depth else words[arcs], words[label], weight)


def united(rows: list[tuple[bytes, ...]], least: int) -> list[Level]:
    """One automaton with the summed weights of all, without states below ``least``.

    Levels are read one after another, and only what follows a state that is
    still there, so most of the automata never leave their bytes.
    """
    result: list[Level] = []
    numbers: list[np.ndarray] = []
    for depth in range(MAX_WORDS - 1):
        levels, alive = [], []
        for i, row in enumerate(rows):
            level = level_of(row, depth)
            before = numbers[i][level.before] if depth else level.before
            alive.append(before >= 0 if depth else np.ones(len(before), bool))
            levels.append(Level(before[alive[-1]], level.word[alive[-1]], level.weight[alive[-1]]))
        befores, before = np.unique(np.concatenate([level.before for level in levels]), return_inverse=True)
        words, word = np.unique(np.concatenate([level.word for level in levels]), return_inverse=True)
        paths, state = np.unique(before << 32 | word, return_inverse=True)
        weight = np.zeros(len(paths), np.int64)
        np.add.at(weight, state, np.concatenate([level.weight for level in levels]))
        keep = weight >= least
        number = np.where(keep, np.cumsum(keep) - 1, -1)[state]
        paths = paths[keep]
        result.append(Level(befores[paths >> 32], words[paths & 0xFFFFFFFF], weight[keep]))
        numbers = []
        for own, part in zip(alive, np.split(number, np.cumsum([len(level.word) for level in levels])[:-1])):
            numbers.append(np.full(len(own), -1))
            numbers[-1][own] = part
    return result


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, count`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _, _ in word_windows(batches):
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field("values"), found.field("counts")], ["lang", "word", "count"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, word binary, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))


RANGE_FIELDS = ["words", *(f"{part}{depth}" for part in ("arcs", "labels", "weights") for depth in (2, 3, 4))]


def frequent_phrases(docs: DataFrame, ranges: int, least: int) -> DataFrame:
    """``path`` (symbols of two to four words) and ``counts``, the occurrences of its
    first two, three and four words, for all phrases found ``least`` times."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, pieces, starts in word_windows(batches, MAX_WORDS - 1):
            coded = words.dictionary_encode()
            names = symbols(lang, coded.dictionary.to_pylist())
            levels, in_range = window_levels(coded.indices.to_numpy().astype(np.int64) + 1, pieces, starts, names, ranges)
            for key, part in cut_by_range(levels, in_range):
                yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), *(pa.array([data], pa.binary()) for data in to_row(part))], ["prefix_range", *RANGE_FIELDS])

    def unite(table: pa.Table) -> pa.Table:
        levels = united([*zip(*(table.column(name).to_pylist() for name in RANGE_FIELDS))], least)
        paths = np.stack([levels[0].before, levels[0].word], axis=1).view(np.int64)
        counts = levels[0].weight[:, None]
        rows = [*zip(paths.tolist(), counts.tolist())]
        for level in levels[1:]:
            paths = np.concatenate([paths[level.before], level.word.view(np.int64)[:, None]], axis=1)
            counts = np.concatenate([counts[level.before], level.weight[:, None]], axis=1)
            rows += zip(paths.tolist(), counts.tolist())
        columns = zip(*rows) if rows else ([], [])
        return pa.Table.from_arrays([pa.array(c, pa.list_(pa.int64())) for c in columns], names=["path", "counts"])

    schema = ", ".join(["prefix_range long", *(f"{name} binary" for name in RANGE_FIELDS)])
    return docs.select("lang", "text").mapInArrow(build, schema).groupBy("prefix_range").applyInArrow(unite, "path array<long>, counts array<long>")


def named_words(counts: DataFrame) -> DataFrame:
    """Words with their symbols."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(symbols(lang, [word]).view(np.int64)[0]) for lang, word in zip(batch.column("lang").to_pylist(), batch.column("word").to_pylist())]
            yield batch.append_column("symbol", pa.array(found, pa.int64()))

    return counts.mapInArrow(name, "lang string, word binary, count long, symbol long")


def mine_phrases(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are put in lower case (A to Z), cut into pieces at punctuation and
    line ends, and into words at blanks. A phrase has two to four words and
    occurs ``least`` times or more. Cutting it in two gives ``l`` and ``r``, the
    occurrences of its parts; its score is 2,000,000 x ``a`` / (``l + r``),
    rounded down, for the cut that scores lowest (the first of equal ones).
    Phrases found mostly inside a longer frequent one are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of
    the language. A null language is ``und``; null and empty texts have no words.
    """
    counts = written(word_counts(docs), "word_counts")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n"))
    ranges = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS
    words = written(named_words(counts.filter(F.col("count") >= least)), "words")
    phrases = written(frequent_phrases(docs, ranges, least), "phrases").withColumn("a", F.element_at("counts", -1))

    longer = phrases.filter(F.size("path") > 2).select("a", "path", F.explode(F.sequence(F.lit(2), F.size("path") - 1)).alias("size"))
    inside = longer.select("a", F.explode(F.transform(F.sequence(F.lit(1), F.size("path") - F.col("size") + 1), lambda i: F.slice("path", i, F.col("size")))).alias("path"))
    absorbing = inside.groupBy("path").agg(F.max("a").alias("longest"))
    kept = phrases.join(absorbing, "path", "left").filter(F.coalesce(F.col("longest") * 100 < F.col("a") * ABSORBED_PERCENT, F.lit(True)))

    parts = words.select(F.array("symbol").alias("part"), F.col("count").alias("r")).unionByName(phrases.select(F.col("path").alias("part"), F.col("a").alias("r")))
    firsts = words.select(F.col("symbol").alias("first"), "lang", F.col("count").alias("of_first"))
    cuts = kept.select("path", "a", "counts", F.element_at("path", 1).alias("first"), F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.slice("path", F.col("k") + 1, F.size("path"))).join(parts, "part").join(firsts, "first")
    cuts = cuts.withColumn("l", F.when(F.col("k") == 1, F.col("of_first")).otherwise(F.get("counts", F.col("k") - 2)))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    # Equal ones are all kept until their words are known.
    scored = written(scored.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank"), "scored")

    spelled = scored.select("path", F.posexplode("path").alias("i", "symbol")).join(words.select("symbol", "word"), "symbol")
    spelled = spelled.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("i", F.decode("word", "UTF-8").alias("word")))).alias("words"))
    named = scored.join(spelled, "path").join(totals, "lang").withColumn("phrase", F.array_join("words.word", " "))
    final = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(final).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(documents(spark, tables_dir))
