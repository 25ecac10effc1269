"""The queries on whole tables against plain Python, on the copy of the tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tidemark.llm import queries
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_url_verdicts(spark, odd):
    def judge(url):
        start = (url or "").find("://")
        rest = url[start + 3:] if start >= 0 else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h) + len(p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                if (lower(host) == h or lower(host).endswith("." + h)) and path.startswith(p)]
        return (lower(host), path, *max(fits, default=(0, None, None))[1:])

    pages = {r.page_id: judge(r.url) for r in read_table(spark, odd, "pages").select("page_id", "url").collect()}
    found = queries.url_verdicts(spark, odd).collect()
    assert len(found) == len(pages)
    for r in found:
        host, path, rule, verdict = pages[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict is None or r.verdict == verdict


def test_exact_copies(spark, odd, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()].append(doc_id)
    expected = {(i, min(ids), len(ids), i == min(ids), digest) for digest, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_copies(spark, odd).collect()} == expected


def test_benchmark_leaks(spark, odd, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for r in read_table(spark, odd, "benchmark").collect():
        own = words(r.text)
        for at in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[at:at + 10])].add(r.item_id)
    sizes = sorted({len(w) for w in windows})
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at:at + size])) in windows:
                    hit.update(range(at, at + size))
                    items |= {str(i) for i in windows[window] if i is not None}
        r = found[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(items), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_token_files_and_counts(spark, odd, texts, tokenizer_dir):
    encoder = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    start, expected = 0, {}
    for doc_id in sorted(texts):
        ids = [*encoder.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_files(spark, odd).collect()} == expected
    counter = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    counts = {i: (len(t.encode()), len(counter.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    found = queries.token_counts(spark, odd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == counts
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)
