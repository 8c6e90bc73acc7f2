"""Encoding whole texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import json
import os
import re
from itertools import islice, pairwise

import numpy as np

from seiscat.llm.common import kept_in_worker

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
REMEMBERED_WORDS = 400_000

# A space between two white-space characters, or after one at the end of the text.
INNER_SPACE = re.compile(r"\s \s|\s \Z")

# The letter that byte-level vocabularies write a space as.
SPACE_LETTER = "\u0120"
WORDS_AT_ONCE = 20


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, read where the job is started.

    ``path`` defaults to the byte-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(definition: str) -> int:
    """One more than the largest id a tokenizer can return."""
    data = json.loads(definition)
    return 1 + max([*data["model"]["vocab"].values(), *(t["id"] for t in data["added_tokens"])])


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Byte-level tokenizers never join characters across a space that follows a
    word, so texts are cut there and the ids of each word are remembered: a
    word is encoded once, not at each of its occurrences. Texts in which a cut
    could change the ids (runs of white space around a space, special tokens)
    and all texts of other kinds of tokenizers are encoded whole.

    Words are kept in two generations. When the recent one is full it becomes
    the older one, whose words move back as they are met again: memory stays
    bounded, and frequent words are never forgotten.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        data = json.loads(definition)
        split = data.get("pre_tokenizer") or {}
        self.by_word = (
            data["model"]["type"] == "BPE"
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(data.get(part) for part in ("normalizer", "truncation", "padding"))
        )
        self.special = [t["content"] for t in data["added_tokens"]]
        self.starts_word = np.zeros(vocabulary_size(definition), bool)
        if self.by_word:
            self.starts_word[[i for token, i in data["model"]["vocab"].items() if token.startswith(SPACE_LETTER)]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Encode words as they stand after a space, many at a time: each word's
        ids begin at a token that holds its space."""
        plain = [word for word in words if word.split() == [word]]
        joined = ["".join(f" {word}" for word in plain[i : i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)]
        ids = np.frombuffer(b"".join(self._whole(joined)), "<u4")
        ends = [*(4 * np.flatnonzero(self.starts_word[ids])).tolist(), 4 * len(ids)]
        raw = ids.tobytes()
        self.recent.update((word, raw[start:end]) for word, (start, end) in zip(plain, pairwise(ends), strict=True))
        others = list(words.difference(plain))
        self.recent.update(zip(others, self._whole([f" {word}" for word in others])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, without special tokens added."""
        if len(self.recent) >= REMEMBERED_WORDS:
            self.recent, self.older = {}, self.recent
        whole = [not self.by_word or bool(INNER_SPACE.search(text)) or any(s in text for s in self.special) for text in texts]
        cut = [[text] if uncut else text.split(" ") for text, uncut in zip(texts, whole)]
        new = {word for words in cut for word in islice(words, 1, None) if word not in self.recent}
        known = new & self.older.keys()
        self.recent.update((word, self.older[word]) for word in known)
        self._learn(new - known)
        ids_of = self.recent.__getitem__
        return [head + b"".join(map(ids_of, islice(words, 1, None))) for head, words in zip(self._whole([words[0] for words in cut]), cut)]


def encoder(definition: str) -> TextEncoder:
    """The encoder of this worker process."""
    return kept_in_worker(("encoder", hash(definition)), lambda: TextEncoder(definition))
