"""Token counts and token files against whole-text encoding, and a round trip through the files."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_DOCUMENTS
from tidemark.llm.pretokens import TextEncoder
from tidemark.llm.token_counts import TokenCounter, count_tokens, prove_whole_words
from tidemark.llm.token_files import read_tokens, write_token_files

# Pieces that meet in odd ways: white space of all kinds, marks, other scripts, special tokens.
PIECES = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u3000", "a", "Bc", "'s", "'", "12", "é", "ñ", "²", "ª",
          "ж", "中", "😀", "\u0301", "!", "...", "<|endoftext|>", "<|startoftext|>", "_", "\u200b", "thing", "\x00", "İ", "Σ", "ß"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(5000)]


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer_dir, texts):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    assert encoder.by_word
    assert [t for t in texts if encoder.encode(t) != encoder.whole(t)] == []


def test_counting_equals_encoding(tokenizer_dir, texts):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        setup = file.read()
    counter = TokenCounter(setup, prove_whole_words(Tokenizer.from_str(setup)))
    assert [t for t in texts if counter.count(t) != counter.encoded(t)] == []


def test_counts_of_odd_rows(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((str(i), len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t, *_ in ODD_DOCUMENTS)
    assert sorted((str(r.id), r.n_bytes, r.n_tokens) for r in count_tokens(documents, path).collect()) == expected
    assert count_tokens(documents.limit(0), path).collect() == []


def test_token_files_round_trip(documents, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    files = write_token_files(documents, path, end_id=0, folder=str(tmp_path / "tokens"))
    found = sorted(read_tokens(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    ids = [np.frombuffer(r.ids, "<u4") for r in found]
    assert [r.start for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert [r.id for r in found] == sorted((i for i, *_ in ODD_DOCUMENTS if i is not None)) + [None]
    decoded = sorted(tokenizer.decode(x[:-1].tolist(), skip_special_tokens=False) for x in ids)
    assert decoded == sorted(t or "" for _, t, *_ in ODD_DOCUMENTS) and all(x[-1] == 0 for x in ids)
    # The parts in order are one flat run of ids.
    flat = b"".join(p.read_bytes() for p in sorted((tmp_path / "tokens").glob("*.bin")))
    assert np.frombuffer(flat, files.dtype).tolist() == np.concatenate(ids).tolist()


def test_token_files_of_an_empty_table(documents, tokenizer_dir):
    files = write_token_files(documents.limit(0), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=0)
    assert read_tokens(files).collect() == []
