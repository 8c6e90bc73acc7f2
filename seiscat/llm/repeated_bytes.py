"""Removing long byte strings that an earlier document already has.

Texts are cut into short overlapping segments that are dealt out by a hash of
their content, so that all places of a long string meet in one group. Each group
builds the Burrows-Wheeler transform of its segments. Backward extension, all
intervals of one prefix length at a time, then yields the common prefixes of
neighbouring suffixes in increasing length. It stops at the wanted length: what
is still undivided shares a string at least that long.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seiscat.llm.common import documents

LENGTH = 50
# Segments are dealt out by the 16-byte string with the least hash in a window.
GRAM = 16
# Bits for a place in the texts that are handled at once. Longer ones are handled
# in stretches of a sixteenth of that, which need less memory.
PLACE_BITS = 28
# Bits of a slot, which stands for a string beside a gram. So many more bits than the
# length of all texts takes are used that few different strings share a slot.
SLOT_BITS = 44
SPARE_BITS = 5
# Bytes of text that are handled at once, whose slots are counted together, and whose
# segments are ordered together. Up to so many groups of segments meet in one task.
BUCKET_BYTES = 3_000_000
COUNTED_BYTES = 32_000_000
GROUP_BYTES = 3_000_000
GROUPS_AT_ONCE = 16
# Copies of segments whose windows are looked at together.
COPIES_AT_ONCE = 1 << 17
# What goes along with each segment, in as few bytes as it needs.
PACKED = {"docs": np.int64, "texts": np.uint32, "starts": np.uint32, "counts": np.uint8, "grams": np.uint32}


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed by place value: all lowest bytes first, all highest last."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return places.T.copy().view(kind).ravel()


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    words = data.astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) + (words[8:] ^ words[8:] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def leading_grams(grams: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each window of ``length`` bytes, the place of its gram with the least
    hash, the leftmost if several have it."""
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    return (np.minimum(least[: len(least) - (width - span)], least[width - span :]) & place).astype(np.int64)


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows led by one gram: text number, first window, number of
    windows, hash of the gram, and a slot for what stands left and right of it.

    Windows never cross texts. A window that two documents share holds the gram
    and at least half of its other bytes on one side, so the documents also
    share that side's slot. Slots are -1 where a side leaves the text.
    """
    if sum(map(len, texts)) >> PLACE_BITS:
        return _segments_by_stretch(texts, 1 << PLACE_BITS - 4)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    grams = gram_hashes(data)
    leads = leading_grams(grams)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(leads)]
    usable = np.arange(len(leads)) + LENGTH <= ends[owner]
    new = np.ones(len(leads), bool)
    new[1:] = (leads[1:] != leads[:-1]) | (owner[1:] != owner[:-1]) | (usable[1:] != usable[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(leads)))
    first, count = first[usable[first]], count[usable[first]]
    lead, own = leads[first], owner[first]
    begin, half = (ends - sizes)[own], (LENGTH - GRAM) // 2
    sides = []
    for low, high, inside in ((lead - half, lead - half + GRAM, lead - half >= begin), (lead, lead + GRAM, lead + 2 * GRAM <= ends[own])):
        both = grams[np.clip(low, 0, len(grams) - 1)] * np.uint64(0x9E3779B97F4A7C15) ^ grams[np.clip(high, 0, len(grams) - 1)]
        both = (both ^ both >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        sides.append(np.where(inside, (both >> np.uint64(64 - SLOT_BITS)).astype(np.int64), -1))
    return own, first - begin, count, grams[lead], np.column_stack(sides)


def _segments_by_stretch(texts: list[bytes], stretch: int) -> tuple[np.ndarray, ...]:
    """Segments of texts cut into stretches. Each has the bytes that its last windows
    need from the next one, so every window is in exactly one stretch."""
    parts = []
    for i, text in enumerate(texts):
        for begin in range(0, max(1, len(text) - LENGTH + 1), stretch):
            own, start, *others = segments([text[begin : begin + stretch + LENGTH - 1]])
            parts.append((own + i, start + begin, *others))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _seen_slots(owner: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slots of some texts in order; those of two texts or more stand twice."""
    texts = int(owner[-1]) + 1 if len(owner) else 1
    pairs = (slots * texts + owner[:, None])[slots >= 0]
    pairs.sort()
    seen = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]] // texts
    # Twice is enough: drop a slot's third text and those after it.
    return seen[np.append([True, True], seen[2:] != seen[:-2])[: len(seen)]]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, a sorted array."""
    if not len(known):
        return np.zeros(values.shape, bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _shared_slots(lists: pa.Table) -> pa.Table:
    """For the slots of each bucket, a bit that tells whether another text has them."""
    own = [np.cumsum(_unpacked(v.as_py(), np.uint32), dtype=np.int64) for v in lists["slots"]]
    seen = np.concatenate(own)
    seen.sort()
    shared = seen[1:][seen[1:] == seen[:-1]]
    bits = [np.packbits(_among(slots, shared)).tobytes() for slots in own]
    return pa.table({"bucket": lists["bucket"], "part": lists["part"], "bits": pa.array(bits, pa.binary())})


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffixes of all segments in order; ``left`` counts the symbols up to each
    segment's end. Equal ones stand in order of their segments."""
    # Seven symbols fit in one number; 0 stands for the end.
    rank, known = np.zeros(len(text), np.int64), 7
    for i in range(known):
        symbol = np.zeros(len(text), np.int64)
        symbol[: max(0, len(text) - i)] = text[i:]
        rank = rank << 9 | np.where(left > i, symbol + 1, 0)
    while True:
        last = known >= left.max()
        # Equal suffixes need an order only in the end.
        order = np.argsort(rank, kind="stable" if last else None)
        if last:
            return order
        step = np.zeros(len(rank), np.int64)
        step[1:] = rank[order][1:] != rank[order][:-1]
        place = np.empty_like(rank)
        place[order] = np.cumsum(step) + 1
        after = np.zeros_like(rank)
        after[:-known] = place[known:]
        after[left <= known] = 0
        rank, known = place * (len(rank) + 2) + after, 2 * known


def long_string_classes(text: np.ndarray, left: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it begins a new class of suffixes
    that share their first ``length`` symbols.

    A suffix preceded by symbol c moves to a place that the transform tells.
    There, its common prefix with the suffix before is one longer than the
    least common prefix between their old places. So the boundaries of prefix
    length n+1 follow from those of length n, and only ``length`` rounds are run.
    """
    order = suffix_order(text, left)
    size = len(order)
    # The symbol before each suffix; segment starts have one of their own, 0.
    starts = np.append(True, left[:-1] == 1)
    before = np.where(starts[order], 0, text[order - 1].astype(np.int64) + 1)
    moved = np.argsort(before, kind="stable")
    moved = moved[np.count_nonzero(before == 0) :]
    # Where suffixes one symbol longer stand; suffixes of one symbol come from the ends.
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    target = place[order[moved] - 1]
    same = np.append(False, before[moved][1:] == before[moved][:-1])
    divided = np.zeros(size, bool)
    first = text[order]
    divided[0] = True
    divided[1:] = first[1:] != first[:-1]
    # A suffix that has ended differs from all longer ones.
    neighbours = np.append(False, target[1:] == target[:-1] + 1) & same
    open_ = np.flatnonzero(neighbours)
    low, high, goal = moved[open_ - 1], moved[open_], target[open_]
    alone = np.zeros(size, bool)
    alone[goal] = True
    # Next to a one-symbol suffix, the common prefix is that symbol.
    short = ~divided & ~alone
    for level in range(1, length):
        total = np.cumsum(divided)
        found = total[high] > total[low]
        divided[goal[found]] = True
        if level == 1:
            divided[short] = True
        low, high, goal = low[~found], high[~found], goal[~found]
    return order, divided


def _covered(part: pa.Table, groups: int) -> pa.Table:
    """Spans of texts that an earlier document has too: for each bucket, the places of
    the texts in it and where the spans start and end.

    Segments led by one gram are in one group; groups are handled one by one.
    """
    doc, place, start, count, gram = (np.concatenate([_unpacked(v.as_py(), kind) for v in part[c]]).astype(np.int64) for c, kind in PACKED.items())
    rows = [len(_unpacked(v.as_py(), PACKED["counts"])) for v in part["counts"]]
    text = np.repeat(part["bucket"].to_numpy(), rows) << 32 | place
    # Copies of a segment count once, with the smallest doc_id that has it.
    single: dict[bytes, int] = {}
    kind = np.fromiter((single.setdefault(body, len(single)) for body in _bodies(part)), np.int64, len(doc))
    bodies, group = list(single), gram % groups
    del single, place
    found = []
    for number in range(groups):
        own = np.flatnonzero(group == number)
        if len(own):
            kinds, which = np.unique(kind[own], return_inverse=True)
            first, earliest = _earliest_documents([bodies[k] for k in kinds.tolist()], which, doc[own], gram[own])
            for i in range(0, len(own), COPIES_AT_ONCE):
                c = own[i : i + COPIES_AT_ONCE]
                found.append(_later_copies(doc[c], text[c], start[c], count[c], first[i : i + COPIES_AT_ONCE], earliest))
    spans = pa.concat_tables(found)
    times = pc.binary_length(spans["spans"]).to_numpy() // 16
    text = np.repeat(spans["text_hash"].to_numpy(), times)
    edges = np.frombuffer(b"".join(spans["spans"].to_pylist()), np.int64).reshape(-1, 2)
    sort = np.lexsort((edges[:, 0], text))
    text, edges = text[sort], edges[sort].astype(np.uint32)
    cuts = np.flatnonzero(np.append(True, text[1:] >> 32 != text[:-1] >> 32)[: len(text)])
    parts = [slice(a, b) for a, b in zip(cuts, np.append(cuts[1:], len(text)))]
    columns = {"texts": text.astype(np.uint32), "starts": edges[:, 0].copy(), "ends": edges[:, 1].copy()}
    packed = {name: pa.array([_packed(v[p]) for p in parts], pa.binary()) for name, v in columns.items()}
    return pa.table({"bucket": pa.array(text[cuts] >> 32, pa.int64()), **packed})


def _earliest_documents(single: list[bytes], kind: np.ndarray, doc: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest doc_id that has each window of a group's segments, and where the
    windows of each copy begin in that list. ``kind`` tells which segment a copy is of."""
    least = np.full(len(single), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, doc)
    sizes = np.array([len(s) for s in single])
    stops = np.cumsum(sizes)
    earliest = np.repeat(least, sizes)
    # Only segments led by the same gram can share a window.
    lead = np.zeros(len(single), np.int64)
    lead[kind] = gram
    _, same, times = np.unique(lead, return_inverse=True, return_counts=True)
    crowd = times[same] > 1
    if crowd.any():
        text = np.frombuffer(b"".join(s for s, c in zip(single, crowd.tolist()) if c), np.uint8)
        left = (np.repeat(stops, sizes) - np.arange(sizes.sum()))[np.repeat(crowd, sizes)]
        order, new = long_string_classes(text, left)
        number = np.cumsum(new) - 1
        whole = left[order] >= LENGTH
        own = earliest[np.repeat(crowd, sizes)]
        firsts = np.full(number[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(firsts, number[whole], own[order[whole]])
        own[order[whole]] = firsts[number[whole]]
        earliest[np.repeat(crowd, sizes)] = own
    return (stops - sizes)[kind], earliest


def _bodies(group: pa.Table) -> Iterator[bytes]:
    """The bytes of every segment, unpacked one row at a time."""
    for body, counts in zip(group["body"], group["counts"]):
        data, at = zstandard.decompress(body.as_py()), 0
        for size in (_unpacked(counts.as_py(), PACKED["counts"]).astype(int) + LENGTH - 1).tolist():
            yield data[at : at + size]
            at += size


def _later_copies(doc: np.ndarray, text_hash: np.ndarray, start: np.ndarray, count: np.ndarray, first: np.ndarray, earliest: np.ndarray) -> pa.Table:
    """Spans of segments' windows that an earlier document has; ``first`` is where a
    segment's windows begin in ``earliest``, the smallest doc_id of each."""
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    hit = earliest[np.repeat(first, count) + inside] < np.repeat(doc, count)
    window = np.repeat(start, count) + inside
    place = np.repeat(np.arange(len(doc)), count)[hit]
    window = window[hit]
    if not len(window):
        return pa.table({"doc_id": pa.array([], pa.int64()), "text_hash": pa.array([], pa.int64()), "spans": pa.array([], pa.binary())})
    sort = np.lexsort((window, text_hash[place], doc[place]))
    place, window = place[sort], window[sort]
    other = np.append(True, (doc[place][1:] != doc[place][:-1]) | (text_hash[place][1:] != text_hash[place][:-1]))
    run = np.flatnonzero(other | np.append(True, window[1:] > window[:-1] + 1))
    spans = np.column_stack([window[run], window[np.append(run[1:], len(window)) - 1] + LENGTH])
    cut = np.flatnonzero(other[run])
    return pa.table({
        "doc_id": doc[place[run[cut]]],
        "text_hash": text_hash[place[run[cut]]],
        "spans": pa.array([s.tobytes() for s in np.split(spans, cut[1:])], pa.binary()),
    })


def _texts(bucket: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A bucket's rows and texts in an order that depends on nothing else; rows without
    a doc_id come last."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    return bucket, [t or b"" for t in bucket["text"].cast(pa.binary()).to_pylist()]


def repeated_spans(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Spans of texts that an earlier document has, for each bucket of ``rows``: packed
    lists of text places in the bucket, starts and ends. Spans may overlap.

    Most segments have strings that no other text has. The strings' slots are
    counted first, and each bucket is told which of its own are shared; only
    segments with a shared one are dealt out. What is counted and told grows with the
    texts, so the share of segments that are dealt out does not.
    """
    bits = min(n_bytes.bit_length() + SPARE_BITS, SLOT_BITS)
    counts = ceil(n_bytes / COUNTED_BYTES)
    width = -(-(1 << bits) // counts)
    # Few large parts keep lists long; small inputs still have a part for every core.
    groups = ceil(n_bytes / GROUP_BYTES)
    parts = max(ceil(groups / GROUPS_AT_ONCE), min(groups, 64))
    groups = ceil(groups / parts)

    def slotted(bucket: pa.Table) -> tuple[np.ndarray, ...]:
        bucket, data = _texts(bucket)
        owner, start, count, hashes, slots = segments(data[: len(data) - bucket["doc_id"].null_count])
        slots = slots >> SLOT_BITS - bits
        seen = _seen_slots(owner, slots)
        return bucket, data, owner, start, count, hashes, slots, seen, np.searchsorted(seen, np.arange(counts + 1) * width)

    def list_slots(bucket: pa.Table) -> pa.Table:
        *_, seen, cuts = slotted(bucket)
        used = np.flatnonzero(np.diff(cuts))
        # Sorted numbers: their differences are small and pack well.
        lists = [_packed(np.diff(seen[cuts[i] : cuts[i + 1]], prepend=i * width).astype(np.uint32)) for i in used]
        return pa.table({"part": used, "bucket": pa.array([bucket["bucket"][0].as_py()] * len(used), pa.int64()), "slots": pa.array(lists, pa.binary())})

    def deal(bucket: pa.Table, told: pa.Table) -> pa.Table:
        bucket, data, owner, start, count, hashes, slots, seen, cuts = slotted(bucket)
        shared = np.zeros(len(seen), bool)
        for i, known in zip(told["part"].to_pylist(), told["bits"].to_pylist()):
            shared[cuts[i] : cuts[i + 1]] = np.unpackbits(np.frombuffer(known, np.uint8), count=cuts[i + 1] - cuts[i])
        keep = np.flatnonzero(_among(slots, seen[shared]).any(axis=1))
        part = (hashes[keep] % np.uint64(parts)).astype(np.int64)
        sort = np.argsort(part, kind="stable")
        keep, part = keep[sort], part[sort]
        owner, start, count, grams = owner[keep], start[keep], count[keep], hashes[keep] >> np.uint64(32)
        bodies = [data[o][s : s + n + LENGTH - 1] for o, s, n in zip(owner.tolist(), start.tolist(), count.tolist())]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        ranges = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(part)]))
        doc_ids = bucket["doc_id"].fill_null(0).to_numpy()
        values = {name: v.astype(PACKED[name]) for name, v in zip(PACKED, (doc_ids[owner], owner, start, count, grams))}
        packed = {name: pa.array([_packed(v[a:b]) for a, b in ranges], pa.binary()) for name, v in values.items()}
        body = pa.array([zstandard.compress(b"".join(bodies[a:b]), 3) for a, b in ranges], pa.binary())
        return pa.table({"part": part[cuts], "bucket": pa.array([bucket["bucket"][0].as_py()] * len(cuts), pa.int64()), **packed, "body": body})

    lists = rows.groupBy("bucket").applyInArrow(list_slots, "part long, bucket long, slots binary")
    told = lists.groupBy("part").applyInArrow(_shared_slots, "bucket long, part long, bits binary")
    dealt = rows.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(deal, f"part long, bucket long, {', '.join(f'{name} binary' for name in PACKED)}, body binary")
    return dealt.groupBy("part").applyInArrow(lambda part: _covered(part, groups), "bucket long, texts binary, starts binary, ends binary")


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept``, the remaining bytes, of every row.

    A byte goes if a string of ``LENGTH`` bytes around it also starts in a
    document with a smaller doc_id. Rows with equal doc_ids don't affect each
    other, rows without one neither lose bytes nor cost others any. A null text
    counts as empty.
    """
    n_bytes, n_rows = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    buckets = ceil((n_bytes + 100 * n_rows + 1) / BUCKET_BYTES)
    # Every step takes the texts by bucket, so Spark shuffles them only once.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))

    def cut(bucket: pa.Table, spans: pa.Table) -> pa.Table:
        bucket, data = _texts(bucket)
        runs: list[list[list[int]]] = [[] for _ in data]
        columns = [np.concatenate([np.zeros(0, np.uint32), *(_unpacked(v, np.uint32) for v in spans[c].to_pylist())]) for c in ("texts", "starts", "ends")]
        sort = np.lexsort((columns[1], columns[0]))
        for place, a, b in zip(*(c[sort].tolist() for c in columns)):
            own = runs[place]
            if own and a <= own[-1][1]:
                own[-1][1] = max(b, own[-1][1])
            else:
                own.append([a, b])
        edges = [[0, *(e for run in own for e in run), len(text)] for own, text in zip(runs, data)]
        kept = [b"".join(text[a:b] for a, b in zip(e[::2], e[1::2])) for e, text in zip(edges, data)]
        sizes = [len(text) for text in data]
        return pa.table({
            "doc_id": bucket["doc_id"],
            "n_bytes": pa.array(sizes, pa.int64()),
            "n_removed": pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
            "n_spans": pa.array([len(own) for own in runs], pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        })

    spans = repeated_spans(rows, max(n_bytes, 1))
    return rows.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is cut from every document, and the checksum of what remains."""
    return cut_repeated_bytes(documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
