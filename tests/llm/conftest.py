"""Rows that every operation on documents has to cope with."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: nulls in any column, no words, odd white space, ties, repeated rows and ids.
ODD_DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old stone bridge", "en", "a"),
    (2, "The quick  brown fox\njumps over the lazy dog near the old stone bridge", "en", "a"),
    (2, "The quick  brown fox\njumps over the lazy dog near the old stone bridge", "en", "a"),
    (3, None, "en", "b"), (4, "", "fr", "b"), (5, " \t\r\n ", None, None), (None, "no id here", "en", None),
    (6, "é ñ 中文 😀 <|endoftext|> the end", "de", "c"), (7, "word " * 3000, "en", "c"),
    (7, "another text under the same id", None, "c"), (8, "x", "en", None),
]


@pytest.fixture(scope="session")
def documents(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    # Names that the operations use for their own columns.
    return spark.createDataFrame([(*r, 1, "x", "y") for r in ODD_DOCUMENTS], schema + ", id int, row string, digest string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
