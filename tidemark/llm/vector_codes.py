"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is on whole numbers, so every run gives the same codes. The
codebooks are learned in rounds over the distinct parts. Sorted, these are the
leaves of a trie with one level per dimension. A walk in depth-first order adds up
the squared distances to all entries once for each common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.files import materialize

# Whole-number components stay below this, so that squared distances add up within 64 bits.
LARGEST = 1 << 27
_LEAVES = 8192


class VectorCodes(NamedTuple):
    """``codes``: ``id, label, code, error`` per kept vector, ``code`` with one byte per part.

    ``codebooks`` holds whole numbers by part, entry and dimension.
    """

    codes: DataFrame
    codebooks: np.ndarray


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (of equal ones the first) and its squared distance, for ``parts`` in lexicographic order.

    The walk holds the distances of one stretch of leaves and their prefixes at a time.
    """
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for first in range(0, len(parts), _LEAVES):
        leaves = parts[first:first + _LEAVES]
        opens = np.arange(len(leaves)) == 0
        node, sums = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for depth in range(leaves.shape[1]):
            # A leaf opens a new branch here if it differs from the one before in this or an earlier dimension.
            opens[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            heads = np.flatnonzero(opens)
            sums = sums[node[heads]] + (leaves[heads, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(opens) - 1
        best = sums.argmin(axis=1)
        codes[first:first + _LEAVES], errors[first:first + _LEAVES] = best[node], sums[np.arange(len(sums)), best][node]
    return codes, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _new_entries(leaves: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down."""
    parts, size, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            place, copies = (batch.column(c).to_numpy() for c in ("place", "copies"))
            values = _matrix(batch.column("part"), width)
            for p in np.unique(place):
                own = place == p
                codes, _ = nearest(values[own], codebooks[p])
                np.add.at(sums[p], codes, values[own] * copies[own, None])
                np.add.at(members[p], codes, copies[own])
        place, entry = np.nonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(place, width)), pa.array(np.repeat(entry, width)), pa.array(np.tile(np.arange(width), len(place))),
             pa.array(sums[place, entry].reshape(-1)), pa.array(np.repeat(members[place, entry], width))],
            ["place", "entry", "dimension", "total", "members"])

    found = leaves.mapInArrow(run, "place bigint, entry bigint, dimension bigint, total bigint, members bigint") \
        .groupBy("place", "entry", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    moved = codebooks.copy()
    for row in found.collect():  # one row per number of the codebooks
        moved[row.place, row.entry, row.dimension] = row.total // row.members
    return moved


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> VectorCodes:
    """Learn ``parts`` codebooks of up to 256 ``entries`` and encode every vector with them.

    A vector that is null or has a null, infinite or NaN component is left out. The
    others are multiplied by ``scale`` and rounded down. They must have one length, a
    multiple of ``parts``, and no component may reach ``LARGEST`` after scaling;
    otherwise a ``ValueError`` says so. The entries start as the vectors with the
    smallest ids (null last, equal ids by content). Repeated rows count again. An
    empty table gives no codes. Other columns are not read.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(value.isNotNull() & finite).withColumn("vector", F.transform(value, lambda x: F.floor(x * scale)))
    kept = materialize(whole, "whole-vectors")
    bounds = kept.agg(F.min(F.size("vector")).alias("shortest"), F.max(F.size("vector")).alias("longest"),
                      F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")).first()
    length = bounds.longest or 0
    if length != (bounds.shortest or 0) or length % parts:
        raise ValueError(f"vectors have {bounds.shortest} to {length} components, not one multiple of {parts}")
    if (bounds.largest or 0) >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST / scale:g}")
    width = length // parts
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    places = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice(value, p * width + 1, width))
    leaves = kept.select(F.posexplode(places).alias("place", "part")).groupBy("place", "part").agg(F.count("*").alias("copies")) \
        .sortWithinPartitions("place", "part")
    if width and first:
        leaves = materialize(leaves, "vector-parts")
        for _ in range(rounds):
            codebooks = _new_entries(leaves, codebooks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("vector"), length).reshape(-1, parts, width)
            codes, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for p in range(parts if width else 0):
                order = np.lexsort(values[:, p].T[::-1])
                found, distances = nearest(values[order, p], codebooks[p])
                codes[order, p] = found
                error[order] += distances
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(error)], ["id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return VectorCodes(materialize(kept.mapInArrow(
        encode, f"id {types['id']}, label {types['label']}, code binary, error bigint"), "vector-codes"), codebooks)
