from __future__ import annotations

import pytest

LONG_WORDS = 30_000

# Texts made up for these tests, with the shapes that break naive text code.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n \n",
    "one",
    "one two\nthree  four \n five",
    "one two\nthree  four \n five",
    "tab\tand no-break　wide\x00nul",
    "émile 😀 中文 ñandú",
    "<|endoftext|> in the text",
    " ".join(f"w{i % 977}" for i in range(LONG_WORDS)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, a null and a repeated doc_id,
    and extra columns named like those the operators use inside."""
    rows = [(i, t, "en", "s1", 0, 5, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "again three", None, None, None, None, None), (None, "no id", None, "s2", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, start long, payload string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
