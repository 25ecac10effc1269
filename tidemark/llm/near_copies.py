"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint sums up the word shingles of a text, so texts that share most
shingles get fingerprints that differ in few bits. Pairs are found by the
generalised pigeonhole principle: the 64 bits are dealt into parts, and if the
parts' thresholds add up to ``max_bits - parts + 1``, two fingerprints within
``max_bits`` lie within the threshold of at least one part. Correlated bits go
into one part, and the thresholds are chosen by dynamic programming so that the
fewest candidates are expected.

Candidates meet in buckets. A part's value goes to the bucket of every value it
turns into when up to ``threshold`` of its set bits are cleared: two values
within the threshold meet where both have cleared what the other lacks. A
bucket returns one link per fingerprint and not one per pair, and a crowded
bucket is split into blocks that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tasks import shards
from tidemark.sinks.files import materialize
from tidemark.sources.tables import spread

BITS = 64
SEED = 42
# Shingles whose bits are counted at once: bounds the memory that one long text takes.
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased word shingles of a UTF-8 text, as an unsigned integer.

    Only A-Z are lower-cased and only ASCII white space parts words. A text
    with fewer words is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, votes = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start:min(start + _CHUNK, total) + width - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` per row of ``docs``; the fingerprint is the 64-bit pattern as a bigint."""
    rows = spread(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            prints = np.array([fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            rows += len(values)
        if rows:
            cells = np.append(both.ravel(), rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    # At most 64 * 64 + 1 sums reach the driver.
    sums = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in prints.select("fingerprint").mapInArrow(run, "cell bigint, n bigint") \
            .groupBy("cell").agg(F.sum("n")).collect():
        sums[cell] = n
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def deal_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from the bits that correlate most with it."""
    share = both / max(rows, 1)
    spread_ = np.sqrt(np.maximum(np.diag(share) * (1 - np.diag(share)), 1e-9))
    tie = np.abs((share - np.outer(np.diag(share), np.diag(share))) / np.outer(spread_, spread_))
    left, dealt = list(range(BITS)), []
    for part in range(parts):
        own = [left.pop(0)]
        while len(own) < BITS // parts + (part < BITS % parts):
            own.append(left.pop(int(np.argmax(tie[np.ix_(own, left)].sum(axis=0)))))
        dealt.append(sorted(own))
    return dealt


def choose_thresholds(rows: int, both: np.ndarray, dealt: Sequence[Sequence[int]], max_bits: int) -> list[int]:
    """Thresholds per part that add up to ``max_bits - parts + 1`` at the lowest expected cost.

    A threshold of -1 leaves a part out. The cost of a part is the number of
    buckets that each fingerprint enters plus the candidates expected there,
    from how often two fingerprints differ in each of the part's bits.
    """
    ones = np.diag(both) / max(rows, 1)
    differ = 2 * ones * (1 - ones)
    budget = max_bits - len(dealt) + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
    for bits in dealt:
        near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2, ... of the bits so far
        for bit in bits:
            near = np.append(near, 0) * (1 - differ[bit]) + np.append(0, near) * differ[bit]
        ahead: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(max_bits, len(bits)) + 1):
                entered = sum(comb(round(ones[bits].sum()), k) for k in range(t + 1))
                total = cost + entered + rows * near[:t + 1].sum()
                if used + t + 1 <= budget + len(dealt) and total < ahead.get(used + t + 1, (np.inf,))[0]:
                    ahead[used + t + 1] = (total, [*chosen, t])
        best = ahead
    return best[budget + len(dealt)][1]


def _enter_buckets(prints: DataFrame, dealt: Sequence[Sequence[int]], thresholds: Sequence[int]) -> DataFrame:
    """``(fingerprint, bucket)``: each part's value with every choice of up to ``threshold`` set bits cleared."""

    def pattern(bits: Sequence[int]) -> int:
        return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))

    choices = [F.struct(F.lit(part).alias("part"), F.lit(pattern(bits)).alias("bits"), F.lit(pattern(c)).alias("off"))
               for part, (bits, most) in enumerate(zip(dealt, thresholds))
               for k in range(most + 1) for c in combinations(bits, k)]
    off, value = F.col("c.off"), F.col("fingerprint").bitwiseAND(F.col("c.bits"))
    return prints.select("fingerprint", F.explode(F.array(*choices)).alias("c")) \
        .where(value.bitwiseAND(off) == off) \
        .select("fingerprint", F.xxhash64("c.part", value.bitwiseXOR(off)).alias("bucket"))


def link_bucket(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of a bucket's distinct fingerprints that hang together: the first one and the rest.

    Each fingerprint is compared only with those that no group has taken yet,
    so a crowd of near copies is taken in a few steps.
    """
    rest = np.sort(prints)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        todo, taken = [first], []
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= max_bits
            if near.any():
                taken.append(rest[near])
                todo.extend(taken[-1])
                rest = rest[~near]
        if taken:
            yield first, np.concatenate(taken)


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket; rows come sorted by bucket, and a bucket can span batches."""
    held_keys, held = np.empty((0, 2), np.int64), np.empty(0, np.uint64)

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(keys))
        pair = starts[ends - starts == 2]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        a, b = [prints[pair]], [prints[pair + 1]]
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            for first, others in link_bucket(np.unique(prints[start:end]), max_bits):
                a.append(np.full(len(others), first))
                b.append(others)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "block")], axis=1)
        keys = np.concatenate([held_keys, keys])
        prints = np.concatenate([held, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)])
        if not len(keys):
            continue
        last = np.flatnonzero(np.any(keys != keys[-1], axis=1))
        done = last[-1] + 1 if len(last) else 0
        if done:
            yield linked(keys[:done], prints[:done])
        held_keys, held = keys[done:], prints[done:]
    if len(held):
        yield linked(held_keys, held)


def near_copy_groups(prints: DataFrame, max_bits: int = 3, parts: int = 2, block_rows: int = 16_384) -> DataFrame:
    """``(fingerprint, component_id)`` per distinct fingerprint of ``prints(id, fingerprint)``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Every link counts:
    a bucket with more than ``block_rows`` fingerprints is cut into blocks, and
    each two blocks meet in one task. Null ids are passed over unless a whole
    component has no other.
    """
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    rows, both = _bit_counts(distinct)
    dealt = deal_bits(rows, both, parts)
    thresholds = choose_thresholds(rows, both, dealt, max_bits)

    entered = _enter_buckets(distinct, dealt, thresholds)
    crowded = entered.groupBy("bucket").count().where(F.col("count") > block_rows) \
        .select("bucket", F.ceil(F.col("count") / (block_rows / 2)).alias("blocks"))
    own, blocks = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.coalesce("blocks", F.lit(1))
    own = F.coalesce(own, F.lit(0))
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    met = entered.join(crowded, "bucket", "left").select("bucket", F.explode(pairs).alias("block"), "fingerprint")
    links = met.repartition("bucket", "block").sortWithinPartitions("bucket", "block") \
        .mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint")

    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "root").select("fingerprint", "component_id")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and ``component_id``.

    Null and empty texts have fingerprint zero and are linked like any other.
    Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = near_copy_groups(prints, max_bits)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
