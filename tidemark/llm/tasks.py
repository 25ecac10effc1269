"""Helpers for work that runs in Python tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task. A single longer text is handled alone.
SHARD_BYTES = 4 << 20


def shards(batches: Iterable[pa.RecordBatch], text: str, limit: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``text`` column holds about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
