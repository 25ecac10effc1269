"""Repeated passages, source differences and vector codes against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import ODD_DOCUMENTS
from tidemark.llm import repeated_passages
from tidemark.llm.repeated_passages import cut_repeated_passages
from tidemark.llm.source_audit import audit_sources, share, shares
from tidemark.llm.vector_codes import compress_vectors, nearest


def removed_bytes(rows, length):
    """Per row, which bytes lie in a string that also begins under a smaller id."""
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], math.inf if doc_id is None else doc_id)
    for doc_id, text in rows:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < (math.inf if doc_id is None else doc_id):
                gone[at:at + length] = [True] * length
        yield doc_id, text, gone


def expected_cuts(rows, length):
    found = []
    for doc_id, text, gone in removed_bytes(rows, length):
        edges = [i for i in range(len(text) + 1) if (i > 0 and gone[i - 1]) != (i < len(text) and gone[i])]
        found.append((str(doc_id), len(text), list(zip(edges[::2], edges[1::2])),
                      bytes(b for b, out in zip(text, gone) if not out)))
    return sorted(found)


def cuts(docs, length=50):
    return sorted((str(r.doc_id), r.n_bytes, [(s["first"], s["end"]) for s in r.spans], bytes(r.kept))
                  for r in cut_repeated_passages(docs, length).collect())


def test_passages_of_odd_rows(spark, documents):
    rows = [(i, (text or "").encode()) for i, text, *_ in ODD_DOCUMENTS]
    assert cuts(documents) == expected_cuts(rows, 50)
    assert cuts(documents.limit(0)) == []


@pytest.mark.parametrize("length, alphabet", [(24, "ab"), (50, "abcdefgh é中"), (128, "ab")])
def test_passages_that_overlap_nest_and_repeat(spark, monkeypatch, length, alphabet):
    # Small stretches and batches, so that passages cross their edges.
    monkeypatch.setattr(repeated_passages, "_STRETCH", 700)
    monkeypatch.setattr(repeated_passages, "_PIECES", 100)
    rng = random.Random(length)
    word = lambda n: "".join(rng.choices(alphabet, k=n))
    pool = [word(rng.choice([20, 60, 200, 900])) for _ in range(12)] + [alphabet[0] * 400]
    texts = ["".join(rng.choice([word(rng.randrange(60)), rng.choice(pool)[rng.randrange(15):]]) for _ in range(rng.randrange(9)))
             for _ in range(60)]
    rows = [(rng.randrange(50), text) for text in texts]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    assert cuts(docs, length) == expected_cuts([(i, t.encode()) for i, t in rows], length)


def expected_audit(rows, least_docs, k):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        docs[lang or ""].update(set(words))
        uses[lang or "", source or ""].update(words)
    found = []
    for lang, source in uses:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: [c[t] for t in kept] for (x, s), c in uses.items() if x == lang}
        per_term = lambda counts: [1 + 10 ** 9 * (n + 5) // (sum(counts) + 5 * len(kept)) for n in counts]
        whole, p = per_term([sum(c) for c in zip(*own.values())]), per_term(own[source])
        pairs = [(sum(abs(a - b) for a, b in zip(p, per_term(own[s]))), s) for s in own if s != source]
        terms = [(a - b, t) for a, b, n, t in zip(p, whole, own[source], kept) if n and a > b]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:None if part == "pair" else k]
            found += [(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ranked)]
    return sorted(found)


def test_source_differences(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)] + ["Ça", "ça", "中文"]
    rows = [(" ".join(vocabulary[min(int(rng.expovariate(0.05)), 102)].upper() if rng.random() < 0.2 else rng.choice(vocabulary)
                      for _ in range(rng.randrange(40))), rng.choice(["en", "de", None]), rng.choice("abc")) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("once", "xx", None)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert sorted(map(tuple, audit_sources(docs, 12, 7).collect())) == expected_audit(rows, 12, 7)
    odd = [(r[1], r[2], r[3]) for r in ODD_DOCUMENTS]
    assert sorted(map(tuple, audit_sources(documents, 2, 3).collect())) == expected_audit(odd, 2, 3)
    assert audit_sources(documents.limit(0)).collect() == []


def test_shares_are_exact_for_large_counts(spark):
    cases = [(0, 0, 1), (7, 9, 3), (6 * 10 ** 11, 2 * 10 ** 13, 10 ** 6), (123_456_789_012, 123_456_789_012, 1)]
    expected = [1 + 10 ** 9 * (n + 5) // (words + 5 * kept) for n, words, kept in cases]
    n, words, kept = np.array(cases, np.int64).T
    assert shares(n, words + 5 * kept).tolist() == expected
    table = spark.createDataFrame(cases, "n bigint, words bigint, kept bigint")
    assert sorted(r[0] for r in table.select(share(table.n, table.words, table.kept)).collect()) == sorted(expected)


def test_nearest_entries_share_no_wrong_prefix():
    rng = np.random.default_rng(3)
    parts = np.unique(rng.integers(-3, 3, (20_000, 7)), axis=0)
    entries = rng.integers(-3, 3, (16, 7))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    codes, errors = nearest(parts, entries)
    assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_vector_codes(spark):
    rng = random.Random(8)
    good = [(i // 2, i % 3 or None, [rng.choice([-0.3, 0.0, 0.2, rng.random()]) for _ in range(8)]) for i in range(90)]
    odd = [(None, 1, [0.5] * 8), (0, 1, None), (1, 1, [0.1] * 7 + [None]), (2, 1, [0.1] * 7 + [math.nan]), (3, 1, [0.1] * 7 + [-math.inf])]
    table = spark.createDataFrame(good + odd, "vec_id int, label int, embedding array<double>")
    rows = sorted(([*r[:2], [math.floor(64 * x) for x in r[2]]] for r in good + odd[:1]), key=lambda r: (r[0] is None, r[0], r[2]))
    parts = np.array([r[2] for r in rows]).reshape(-1, 4, 2)
    books = parts[:5].transpose(1, 0, 2).copy()
    assign = lambda: ((parts[:, :, None] - books) ** 2).sum(axis=3)
    for _ in range(3):
        codes = assign().argmin(axis=2)
        for p, entry in np.ndindex(4, 5):
            if (own := parts[codes[:, p] == entry, p]).size:
                books[p, entry] = own.sum(axis=0) // len(own)
    found = compress_vectors(table, parts=4, entries=5, rounds=3, scale=64)
    assert (found.codebooks == books).all()
    expected = sorted((str(r[0]), str(r[1]), bytes(c.tolist()), int(d.min(axis=1).sum()))
                      for r, d in zip(rows, assign()) for c in [d.argmin(axis=1)])
    assert sorted((str(r.id), str(r.label), bytes(r.code), r.error) for r in found.codes.collect()) == expected


def test_vectors_that_cannot_be_compressed(spark):
    table = lambda *vectors: spark.createDataFrame([(i, 0, v) for i, v in enumerate(vectors)], "vec_id int, label int, embedding array<float>")
    assert compress_vectors(table(None)).codes.collect() == []
    for wrong in (table([1.0] * 8, [1.0] * 16), table([1.0] * 9), table([1e9] * 8)):
        with pytest.raises(ValueError):
            compress_vectors(wrong)
