"""Writes documents as flat files of token ids that training jobs can memory-map.

Format, per part: ``part-00000.bin`` holds the ids of its documents one after
another as little-endian unsigned integers, of 16 bits where the vocabulary
fits and else of 32. ``part-00000.idx`` holds little-endian 64-bit offsets in
ids: where each document starts in ``.bin``, and last where the final one ends.
Parts follow one another in document order, so a part's place in the whole is
the sum of the sizes before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.pretokens import shared_encoder
from tidemark.llm.tasks import SHARD_BYTES, shards
from tidemark.session import scratch_path
from tidemark.sinks.files import materialize

_OFFSET = np.dtype("<i8")


class TokenFiles(NamedTuple):
    """Written token files: ``documents`` has ``id, part, row, base``, where ``base`` counts the ids of earlier parts."""

    folder: str
    dtype: np.dtype
    documents: DataFrame


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


class _PartWriter:
    """Writes one part under passing names and puts both files in place at the end.

    A repeated or doubled task writes the same bytes, and readers never see half a file.
    """

    def __init__(self, folder: str, part: int) -> None:
        self.files, root = _open(folder)
        self.names = [f"{root}/part-{part:05d}.{kind}" for kind in ("bin", "idx")]
        self.passing = [f"{name}.{uuid.uuid4().hex}" for name in self.names]
        self.files.create_dir(root, recursive=True)
        self.ids, self.offsets = map(self.files.open_output_stream, self.passing)
        self.offsets.write(np.zeros(1, _OFFSET).tobytes())
        self.end = 0

    def add(self, ids: bytes, width: int) -> None:
        self.end += len(ids) // width
        self.ids.write(ids)
        self.offsets.write(np.array([self.end], _OFFSET).tobytes())

    def close(self) -> None:
        for stream, passing, name in zip((self.ids, self.offsets), self.passing, self.names):
            stream.close()
            self.files.move(passing, name)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> TokenFiles:
    """Encode every text, end it with ``end_id`` and write all ids in ascending order of ``id_col``.

    Null and empty texts are written as the end id alone. Rows without an id
    come last; rows with one id follow each other in an order set by their
    text. ``folder`` has to be shared by all executors and defaults to a new one
    under the checkpoint folder. The tokenizer file is read once, here.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    dtype = shared_encoder(tokenizer.value).dtype
    ending = np.array([end_id], dtype).tobytes()
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer.value), TaskContext.get().partitionId()
        writer, row = None, 0
        for batch in shards(batches, "text"):
            writer = writer or _PartWriter(folder, part)
            for text in batch.column("text"):
                writer.add(encoder.encode(text.as_py()) + ending, dtype.itemsize)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(n, part)), pa.array(np.arange(row, row + n)),
                 pa.array(np.full(n, writer.end))], ["id", "part", "row", "end"])
            row += n
        if writer:
            writer.close()

    written = materialize(rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, part bigint, row bigint, end bigint"), "token-rows")
    # One row per part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written.groupBy("part").agg(F.max("end").alias("ids")) \
        .select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return TokenFiles(folder, dtype, written.drop("end").join(bases, "part"))


def _read(files: pafs.FileSystem, name: str) -> pa.NativeFile:
    """A memory map where the folder is mounted, else a remote file."""
    return pa.memory_map(name) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(name)


def read_tokens(files: TokenFiles) -> DataFrame:
    """``(id, start, ids)`` per written document, read from the files.

    ``start`` is the document's place in the whole, counted in ids; ``ids``
    holds its ids, the end id included, as little-endian 32-bit integers.
    """
    folder, dtype = files.folder, files.dtype

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        opened, ids, offsets = None, None, None
        for batch in batches:
            first_row, starts, contents, held = 0, [], [], 0
            places = zip(*(batch.column(c).to_pylist() for c in ("part", "row", "base")))
            for at, (part, row, base) in enumerate(places, 1):
                if part != opened:
                    opened = part
                    ids, offsets = (_read(store, f"{root}/part-{part:05d}.{kind}") for kind in ("bin", "idx"))
                first, end = np.frombuffer(offsets.read_at(2 * _OFFSET.itemsize, row * _OFFSET.itemsize), _OFFSET).tolist()
                found = np.frombuffer(ids.read_at((end - first) * dtype.itemsize, first * dtype.itemsize), dtype)
                starts.append(base + first)
                contents.append(found.astype("<u4").tobytes())
                held += len(contents[-1])
                if held > SHARD_BYTES or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(first_row, at - first_row), pa.array(starts, pa.int64()),
                         pa.array(contents, pa.binary())], ["id", "start", "ids"])
                    first_row, starts, contents, held = at, [], [], 0

    kind = files.documents.schema["id"].dataType.simpleString()
    return files.documents.mapInArrow(run, f"id {kind}, start bigint, ids binary")
