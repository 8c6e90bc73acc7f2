"""Encoding, the packed token store and sequence packing."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from seiscat.llm.packing import hilbert_keys, pack_documents, power_lengths
from seiscat.llm.token_store import pack_ids, read_ids, read_token_store, unpack_ids, write_token_store
from seiscat.llm.tokenizing import TextEncoder, tokenizer_json
from seiscat.session import new_work_dir


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json()


def whole(definition, text):
    return [*TextEncoder(definition).tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_words_encode_as_whole_texts_do(definition):
    encoder = TextEncoder(definition)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "​", "a", "B", "é", "1", "'s", "!", "|", "<|endoftext|>", "中", "\r\n", "\x00"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(20_000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_any_range_unpacks_to_the_packed_ids(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1003).astype("<u4")
    payload = pack_ids(ids, bits)
    assert len(payload) == (1003 * bits + 7) // 8
    for start, length in [(0, 1003), (5, 0), (1, 1), (17, 500), (1002, 1)]:
        assert (unpack_ids(payload, bits, start, length) == ids[start : start + length]).all()


def test_pack_refuses_ids_that_do_not_fit():
    with pytest.raises(ValueError):
        pack_ids(np.array([8]), 3)


def test_store_round_trip(spark, odd_docs, definition):
    path = new_work_dir(spark, "test-store")
    write_token_store(odd_docs, path, definition)
    rows = read_token_store(spark, path).orderBy("start").collect()
    source = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert [r.doc_id for r in rows] == [r.doc_id for r in source]
    start = 0
    for r in rows:
        assert (r.start, len(r.ids)) == (start, 4 * r.n_tokens)
        start += r.n_tokens
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == sorted((str(r.doc_id), whole(definition, r.text)) for r in source)
    every = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows])
    for low, length in [(0, 3), (7, 29_000), (start - 2, 10), (start, 5)]:
        assert (read_ids(spark, path, low, length) == every[low : low + length]).all()


def test_store_of_no_documents(spark, no_docs, definition):
    path = new_work_dir(spark, "test-empty-store")
    write_token_store(no_docs, path, definition)
    assert read_token_store(spark, path).collect() == []


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once_without_padding(odd_docs, definition):
    pieces = pack_documents(odd_docs.filter("doc_id is not null and text is distinct from 'again three'"), definition, length=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.text != "again three" and r.doc_id is not None}
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == whole(definition, texts[doc_id])
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 64 and total & (total - 1) == 0


def test_packing_of_no_documents_and_of_odd_rows(odd_docs, no_docs, definition):
    assert pack_documents(no_docs, definition).collect() == []
    assert {r.doc_id for r in pack_documents(odd_docs, definition).collect()} == {r.doc_id for r in odd_docs.collect()}


def test_power_lengths():
    assert power_lengths(0) == []
    assert power_lengths(700) == [512, 128, 32, 16, 8, 4]
