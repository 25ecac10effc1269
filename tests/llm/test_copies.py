"""Exact copies, near copies and connected components against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from tests.llm.conftest import ODD_DOCUMENTS
from tidemark.llm.components import connected_components
from tidemark.llm.exact_copies import find_exact_copies
from tidemark.llm.near_copies import (choose_thresholds, deal_bits, find_near_copies, fingerprint, link_bucket,
                                      near_copy_groups)


def components(nodes, linked):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_exact_copies_keep_the_smallest_id(spark, documents):
    groups = defaultdict(list)
    for doc_id, text, *_ in ODD_DOCUMENTS:
        squeezed = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(squeezed.encode()).hexdigest()].append(doc_id)
    expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), digest)
                      for digest, ids in groups.items() for i in ids)
    found = find_exact_copies(documents).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(groups)


def test_exact_copies_of_an_empty_table(documents):
    assert find_exact_copies(documents.limit(0)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    links = chain + star + [(200, 201), (201, 202), (202, 200), (300, 300), (-5, 300), (0, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = components({n for link in links for n in link}, links)
    groups = lambda roots: sorted(sorted(n for n in roots if roots[n] == r) for r in set(roots.values()))
    assert groups(found) == groups(expected)


def test_fingerprint_votes_bit_by_bit():
    text = "The Cat sat on the mat, the cat sat"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == expected
    assert fingerprint(b" \n ") == 0
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_thresholds_add_up_to_the_pigeonhole_bound():
    prints = np.random.default_rng(1).integers(0, 2, (500, 64))
    both = prints.T @ prints
    for parts in (1, 2, 3, 4):
        dealt = deal_bits(500, both, parts)
        assert sorted(b for bits in dealt for b in bits) == list(range(64))
        assert sum(choose_thresholds(500, both, dealt, 3)) == 3 - parts + 1


def test_near_copy_groups_lose_no_link(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains and crowds of fingerprints that differ in 1 to 5 bits
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    ids = {p: i for i, p in enumerate(sorted(set(prints), key=lambda p: xxhash.xxh64_intdigest(str(p))))}
    linked = [(ids[a], ids[b]) for a in ids for b in ids if a < b and (a ^ b).bit_count() <= 3]
    expected = components(ids.values(), linked)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    rows = spark.createDataFrame([(i, signed(p)) for p, i in ids.items()], "id bigint, fingerprint bigint")
    for parts, block_rows in ((2, 16_384), (2, 8), (3, 16_384)):  # blocks of 8 split every crowded bucket
        found = {r.fingerprint: r.component_id for r in near_copy_groups(rows, 3, parts, block_rows).collect()}
        assert found == {signed(p): expected[i] for p, i in ids.items()}


def test_bucket_links_are_no_more_than_its_fingerprints():
    crowd = np.unique(np.array([1 << b | 1 << c for b in range(64) for c in range(64)], np.uint64))
    groups = list(link_bucket(crowd, 3))
    assert sum(len(rest) + 1 for _, rest in groups) == len(crowd) and len(groups) == 1


def test_near_copies_of_odd_rows(documents):
    found = find_near_copies(documents).collect()
    assert len(found) == len(ODD_DOCUMENTS)
    by_id = {r.doc_id: r for r in found}
    assert by_id[3].fingerprint == "0" * 16 and {by_id[i].component_id for i in (3, 4, 5)} == {3}
    assert by_id[2].component_id == 1
    assert find_near_copies(documents.limit(0)).collect() == []
