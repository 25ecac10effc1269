"""Finds benchmark passages inside training documents.

A benchmark item is cut into windows of consecutive words. Each task indexes
its shard of documents with an FM-index and searches all windows in it, so the
documents are read once and never shuffled. Words that no benchmark item
uses cannot be part of a window; the index holds only runs of the other words
that are long enough for one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fm_index import FMIndex
from tidemark.llm.tasks import shards
from tidemark.sinks.files import materialize
from tidemark.sources.tables import spread

# Benchmark words searched at once; a larger benchmark is searched block by block.
BLOCK_WORDS = 1 << 20
# Maps A-Z to a-z and every ASCII character that is no letter or digit to a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class Windows(NamedTuple):
    """Windows of a block of benchmark items, as right-aligned rows of word numbers from 1."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]  # the items that hold each window


def cut_windows(items: Iterable[tuple[str, bytes | None]], size: int, shortest_item: int) -> Windows:
    """All distinct windows of ``size`` words; an item with fewer words is one window."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        own = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
        if len(own) >= shortest_item:
            for start in range(max(len(own) - size, 0) + 1 if own else 0):
                owners.setdefault(tuple(own[start:start + size]), set()).add(item)
    lengths = np.fromiter(map(len, owners), np.int64, len(owners))
    patterns = np.zeros((len(owners), size), np.int64)
    for row, window in enumerate(owners):
        patterns[row, size - len(window):] = window
    return Windows(vocabulary, patterns, lengths, [sorted(x) for x in owners.values()])


def _runs(known: np.ndarray, shortest: int) -> np.ndarray:
    """Marks the positions in runs of at least ``shortest`` known words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= shortest
    marks = np.zeros(len(known) + 1, np.int64)
    marks[starts[long]] = 1
    marks[ends[long]] -= 1
    return np.cumsum(marks[:-1]).astype(bool)


def search_shard(texts: list[list[bytes]], windows: Windows) -> Iterator[tuple[int, int, int, int]]:
    """``(document, first word, end word, window)`` of every window that occurs in the texts."""
    if not len(windows.patterns):
        return
    # A separator stands before each text, so no run crosses from one into the next.
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    numbers = np.fromiter(chain.from_iterable(chain((0,), map(windows.vocabulary.get, t, repeat(0))) for t in texts),
                          np.int64, int(sizes.sum()))
    kept = _runs(numbers > 0, int(windows.lengths.min()))
    if not kept.any():
        return
    # One separator before each kept run.
    held = kept | np.append(kept[1:], False)
    places = np.flatnonzero(held)
    symbols = np.where(kept, numbers, 0)[places]
    window, at = FMIndex(symbols).find(windows.patterns, windows.lengths)
    at = places[at]
    text = np.searchsorted(starts, at, side="right") - 1
    first = at - starts[text] - 1
    yield from zip(text.tolist(), first.tolist(), (first + windows.lengths[window]).tolist(), window.tolist())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Joins spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_FOUND = "n_words bigint, spans array<struct<first:bigint,end:bigint>>, items array<string>"


def _write_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int, shortest_item: int) -> list[str]:
    """Cuts the benchmark into blocks of windows in Spark tasks and returns the shared files that hold them."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    n_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    most = BLOCK_WORDS

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(cut_windows(held, size, shortest_item)))],
                                                       pa.binary())], ["windows"])

        held, count = [], 0
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((item, text))
                count += len(words(text))
                if count >= most:
                    yield block()
                    held, count = [], 0
        if held:
            yield block()

    # About one block per task; a word and the space after it take some eight bytes.
    blocks = items.repartition(n_bytes // (8 * most) + 1).mapInArrow(cut, "windows binary")
    return sorted(materialize(blocks, "benchmark-windows").inputFiles())


def _read_blocks(files: list[str]) -> Iterator[Windows]:
    for uri in files:
        store, path = pafs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=1):
                yield from (Windows(*pickle.loads(block)) for block in batch.column(0).to_pylist())


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window_words: int = 10, shortest_item: int = 1) -> DataFrame:
    """``docs`` with ``n_words``, the merged word ``spans`` to remove and the ``items`` found.

    ``items`` are the ids, as strings in sorted order, of the items with a
    window in the document; an item without an id is found but not listed.
    Items with fewer than ``shortest_item`` words are not searched. Null and
    empty texts have no words and no spans. Columns of ``docs`` that share a
    name with a new one are replaced.

    Spark tasks cut the benchmark into blocks of about ``BLOCK_WORDS`` words in
    the shared checkpoint folder. A search task holds one block at a time, so
    the benchmark's size does not bound what can be searched.
    """
    docs = docs.drop("n_words", "spans", "items")
    files = _write_blocks(benchmark, item_col, item_text_col, window_words, shortest_item)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", " + _FOUND
    found_types = [pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # a benchmark of one block is read once
        for batch in shards(batches, text_col):
            texts = [words(t) for t in batch.column(text_col).cast(pa.binary()).to_pylist()]
            spans: list[set[tuple[int, int]]] = [set() for _ in texts]
            items: list[set[str]] = [set() for _ in texts]
            count, windows = 0, None
            for windows in _read_blocks(files) if kept is None else kept:
                count += 1
                for text, first, end, window in search_shard(texts, windows):
                    spans[text].add((first, end))
                    items[text].update(i for i in windows.owners[window] if i is not None)
            if count < 2:
                kept = [windows] if count else []
            found = [list(map(len, texts)), [[{"first": a, "end": b} for a, b in merge_spans(s)] for s in spans],
                     [sorted(i) for i in items]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found, found_types)],
                                             [*batch.schema.names, "n_words", "spans", "items"])

    return spread(docs).mapInArrow(run, schema)
