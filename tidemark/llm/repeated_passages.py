"""Passages that another document already holds, cut out byte by byte.

Every string of ``length`` bytes has an anchor: the 12 bytes in it whose hash is
smallest. Equal strings have equal anchors in equal places. So the texts are cut
into pieces, each with all strings around one anchor, and pieces with the same
anchor are brought together. Lined up at their anchors, equal strings begin in
the same column.

Each collection of pieces is then sorted column by column, from the last to the
first. A round puts one more symbol before each piece's suffix. The symbols, read
in the present order of the suffixes, are the collection's Burrows-Wheeler
transform, and sorting them gives the next order. Beside it runs the column up to
which neighbours agree. Where that reaches ``length``, neighbours share a passage.
The pieces arrive as sequential shuffle files, one run of files per collection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tasks import shards

ANCHOR = 12
# Text per collection of pieces. Small inputs have as many collections as keep a cluster's cores busy.
COLLECTION_BYTES = 32 << 20
_COLLECTIONS = 32
_STRETCH = 1 << 20
# Pieces that a task hands on at once.
_PIECES = 3 << 17
_NO_ID = (1 << 63) - 1
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def _piece_type(length: int) -> np.dtype:
    """``at`` is where column 0 lies in the document; strings begin in the columns from ``first`` to ``last``."""
    return np.dtype([("doc", "<i8"), ("row", "<i8"), ("at", "<i4"), ("first", "u1"), ("last", "u1"),
                     ("text", "u1", 2 * length - ANCHOR)])


def _hash(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    mixed = (low * _MIX[0]) ^ (high * _MIX[1])
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX[2]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``text``, where its anchor begins. Of equal hashes the first counts."""
    words = _words(text)
    hashes = _hash(words[:8 - ANCHOR], words[ANCHOR - 8:])
    best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    covered, places = 1, length - ANCHOR + 1
    while covered < places:
        step = min(covered, places - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cut_pieces(text: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The pieces of the documents that lie in ``text`` between ``bounds``; ``doc`` is the document's place there."""
    reach = length - ANCHOR
    padded = np.concatenate([np.zeros(reach, np.uint8), text, np.zeros(length, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, reach + length)
    for begin in range(0, max(0, len(text) - length + 1), _STRETCH):
        anchor = begin + anchors(text[begin:begin + _STRETCH + length - 1], length)
        opens = np.ones(len(anchor), bool)
        opens[1:] = anchor[1:] != anchor[:-1]
        inside = bounds[(bounds >= begin) & (bounds < begin + len(anchor))]
        opens[inside - begin] = True
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(anchor)) - 1 + begin
        anchor, first = anchor[first], first + begin
        doc = np.searchsorted(bounds, first, "right") - 1
        last = np.minimum(last, bounds[doc + 1] - length)
        whole = last >= first
        anchor, first, last, doc = (a[whole] for a in (anchor, first, last, doc))
        pieces = np.zeros(len(doc), _piece_type(length))
        pieces["doc"], pieces["at"] = doc, anchor - reach - bounds[doc]
        pieces["first"], pieces["last"] = first - anchor + reach, last - anchor + reach
        pieces["text"] = rows[anchor] * _used(pieces, length)
        yield pieces


def _used(pieces: np.ndarray, length: int) -> np.ndarray:
    """Which columns of each piece belong to one of its strings; the others are zero."""
    column = np.arange(2 * length - ANCHOR, dtype=np.uint8)
    return (column >= pieces["first"][:, None]) & (column < pieces["last"][:, None] + np.uint8(length))


def _hash_columns(pieces: np.ndarray, first: int, end: int) -> np.ndarray:
    """A hash of the columns from ``first`` to ``end``, eight or more."""
    found = np.zeros(len(pieces), np.uint64)
    for at in (*range(first, end - 8, 8), end - 8):
        found = _hash(found, np.ascontiguousarray(pieces["text"][:, at:at + 8]).view("<u8")[:, 0])
    return found


def _pack(pieces: np.ndarray, length: int) -> bytes:
    """The pieces field by field, which compresses better than row by row."""
    fields = [pieces[name].tobytes() for name in pieces.dtype.names[:-1]]
    text = pieces["text"][_used(pieces, length)].tobytes()
    return pa.Codec("zstd", 3).compress(b"".join([*fields, text]), asbytes=True)


def _unpack(packed: pa.Buffer, n: int, size: int, length: int) -> np.ndarray:
    """``n`` pieces from the ``size`` bytes that were packed."""
    pieces = np.zeros(n, _piece_type(length))
    fields, at = pa.Codec("zstd").decompress(packed, size), 0
    for name in pieces.dtype.names[:-1]:
        pieces[name] = np.frombuffer(fields, pieces.dtype[name], n, at)
        at += pieces[name].nbytes
    pieces["text"][_used(pieces, length)] = np.frombuffer(fields, np.uint8, offset=at)
    return pieces


def _later_copies(pieces: np.ndarray) -> np.ndarray:
    """True for pieces that equal one of a document with a smaller id. All their strings are repeated."""
    place = pieces["first"].astype(np.uint64) << np.uint64(8) | pieces["last"]
    hashes = _hash(_hash_columns(pieces, 0, pieces["text"].shape[1]), place)
    order = np.lexsort((pieces["doc"], hashes))
    opens = np.ones(len(order), bool)
    opens[1:] = hashes[order[1:]] != hashes[order[:-1]]
    alike = np.flatnonzero(~opens)
    here, before = order[alike], order[alike - 1]
    opens[alike] = (place[here] != place[before]) | (pieces["text"][here] != pieces["text"][before]).any(axis=1)
    heads = np.flatnonzero(opens)
    earliest = np.repeat(pieces["doc"][order[heads]], np.diff(np.append(heads, len(order))))
    later = np.zeros(len(pieces), bool)
    later[order] = pieces["doc"][order] > earliest
    return later


def repeated_strings(pieces: np.ndarray, length: int) -> np.ndarray:
    """For each piece and column, whether the string there also begins in a document with a smaller id."""
    columns = np.ascontiguousarray(pieces["text"].T)
    order, doc = np.arange(len(pieces)), pieces["doc"]
    # The column at which each suffix stops agreeing with the one before it.
    agree = np.full(len(pieces) + 1, len(columns), np.int64)
    found = np.zeros((len(pieces), length - ANCHOR + 1), bool)
    for column in range(len(columns) - 1, -1, -1):
        transform = columns[column][order]
        moved = np.argsort(transform, kind="stable")
        symbols, next_agree = transform[moved], agree[moved]
        # Suffixes that were apart agree only as far as all those between them.
        apart = np.flatnonzero(moved[1:] != moved[:-1] + 1) + 1
        apart = apart[symbols[apart] == symbols[apart - 1]]
        if len(apart):
            spans = np.column_stack([moved[apart - 1] + 1, moved[apart] + 1]).reshape(-1)
            next_agree[apart] = np.minimum.reduceat(agree, spans)[::2]
        next_agree[1:][symbols[1:] != symbols[:-1]] = column
        next_agree[:1] = column
        order, agree[:-1] = order[moved], next_agree
        if column < found.shape[1]:
            begins = (pieces["first"][order] <= column) & (column <= pieces["last"][order])
            heads = np.flatnonzero(agree[:-1] < column + length)
            own = np.where(begins, doc[order], _NO_ID)
            earliest = np.repeat(np.minimum.reduceat(own, heads), np.diff(np.append(heads, len(order))))
            found[order, column] = begins & (earliest < own)
    return found


def _packed_size(pieces: np.ndarray, length: int) -> int:
    fields = sum(pieces.dtype[name].itemsize for name in pieces.dtype.names[:-1])
    return len(pieces) * (fields + length) + int((pieces["last"].astype(np.int64) - pieces["first"]).sum())


def _with_rivals(packed: list[tuple[pa.Buffer, int, int]], length: int) -> np.ndarray:
    """The pieces that may share a string with another document.

    A string holds the anchor and, on one side of it, at least half of its other bytes. So both pieces agree in these.
    Only hashes of all pieces are in memory at once.
    """
    if not packed:
        return np.zeros(0, _piece_type(length))
    half, reach = -((ANCHOR - length) // 2), length - ANCHOR
    sides = [[_hash_columns(pieces, reach - half, length), _hash_columns(pieces, reach, length + half), pieces["doc"].copy()]
             for pieces in (_unpack(*p, length) for p in packed)]
    *hashes, docs = (np.concatenate(side) for side in zip(*sides))
    rivals = np.zeros(len(docs), bool)
    for side in hashes:
        order = np.argsort(side, kind="stable")
        heads = np.flatnonzero(np.append(True, side[order[1:]] != side[order[:-1]]))
        own = docs[order]
        several = np.minimum.reduceat(own, heads) != np.maximum.reduceat(own, heads)
        rivals[order] |= np.repeat(several, np.diff(np.append(heads, len(order))))
    ends = np.cumsum([n for _, n, _ in packed])
    return np.concatenate([_unpack(*p, length)[rivals[end - p[1]:end]] for p, end in zip(packed, ends)])


def _packed_spans(pieces: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """One row per document with its spans as pairs of 32-bit integers."""
    order = np.lexsort((first, pieces["row"], pieces["doc"]))
    doc, row = pieces["doc"][order], pieces["row"][order]
    spans = np.column_stack([first, end]).astype("<i4")[order]
    heads = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]))[:len(doc)])
    packed = [s.tobytes() for s in np.split(spans, heads[1:])] if len(doc) else []
    return pa.RecordBatch.from_arrays([pa.array(doc[heads]), pa.array(row[heads]), pa.array(packed, pa.binary())],
                                      ["doc", "row", "spans"])


def _join_spans(packed: Iterable[bytes]) -> np.ndarray:
    """Spans that overlap or touch, joined and in order."""
    spans = np.frombuffer(b"".join(packed), "<i4").reshape(-1, 2).astype(np.int64)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1])[:len(spans)])
    return np.column_stack([spans[opens, 0], reach[np.append(opens[1:], len(spans)) - 1]]) if len(spans) else spans


def cut_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, spans, kept`` per row of ``docs``: its text without the bytes that repeat an earlier document.

    A byte goes if a string of ``length`` UTF-8 bytes around it also begins in a document
    with a smaller id. Strings are judged on the input, not on what is left, and do not
    cross documents. ``spans`` are the removed runs and ``kept`` holds the other bytes, which may start or end within a
    character. Null counts as empty. Ids are whole numbers; null ids come last, and rows with one id do not repeat
    each other. ``length`` runs from 24 to 128. Other columns are not read.
    """
    if not 24 <= length <= 128:
        raise ValueError("length must lie between 24 and 128")
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).select(
        "id", "text", F.coalesce(F.col("id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("row"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0]
    collections = max(_COLLECTIONS, (size or 0) // COLLECTION_BYTES)

    def hand_on(pieces: np.ndarray) -> Iterator[pa.RecordBatch]:
        names = ["collection", "doc", "row", "bytes", "size", "n"]
        later = _later_copies(pieces)
        done, pieces = pieces[later], pieces[~later]
        known = _packed_spans(done, done["at"] + done["first"].astype(np.int64), done["at"] + done["last"].astype(np.int64) + length)
        yield pa.RecordBatch.from_arrays([pa.array(known.column("doc").to_numpy() % collections), *known.columns,
                                          pa.nulls(len(known), pa.int64()), pa.nulls(len(known), pa.int64())], names)
        anchor = _hash_columns(pieces, length - ANCHOR, length)
        place = ((anchor >> np.uint64(8)) % np.uint64(collections)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        own, heads = np.unique(place[order], return_index=True)
        groups = [pieces[rows] for rows in np.split(order, heads[1:])] if len(own) else []
        blank = pa.nulls(len(own), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(own), blank, blank, pa.array([_pack(g, length) for g in groups], pa.binary()),
                                          pa.array([_packed_size(g, length) for g in groups], pa.int64()),
                                          pa.array(map(len, groups), pa.int64())], names)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in shards(batches, "text"):
            texts = batch.column("text")
            bounds = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
            text = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            doc, row = (batch.column(c).to_numpy() for c in ("doc", "row"))
            for pieces in cut_pieces(text, bounds, length):
                pieces["row"], pieces["doc"] = row[pieces["doc"]], doc[pieces["doc"]]
                held.append(pieces)
                n += len(pieces)
                if n >= _PIECES:
                    pieces, held, n = np.concatenate(held), [], 0
                    yield from hand_on(pieces)
        if held:
            yield from hand_on(np.concatenate(held))

    def compare(group: pa.Table) -> pa.Table:
        known = group.filter(pc.is_null(group["n"])).select(["doc", "row", "bytes"]).rename_columns(["doc", "row", "spans"])
        packed = group.filter(pc.is_valid(group["n"]))
        pieces = _with_rivals([(b.as_buffer(), n.as_py(), size.as_py())
                               for b, n, size in zip(packed["bytes"], packed["n"], packed["size"])], length)
        found = np.pad(repeated_strings(pieces, length), ((0, 0), (1, 1))) if len(pieces) else np.zeros((0, 2), bool)
        piece, first = np.nonzero(found[:, 1:] & ~found[:, :-1])
        _, end = np.nonzero(found[:, :-1] & ~found[:, 1:])
        own = pieces[piece]
        spans = _packed_spans(own, own["at"] + first, own["at"] + end - 1 + length)
        return pa.concat_tables([known, pa.Table.from_batches([spans])])

    pieces = source.select("doc", "row", "text").mapInArrow(cut, "collection bigint, doc bigint, row bigint, bytes binary, size bigint, n bigint")
    found = pieces.groupBy("collection").applyInArrow(compare, "doc bigint, row bigint, spans binary") \
        .groupBy("doc", "row").agg(F.collect_list("spans").alias("spans"))

    def squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in shards(batches, "text"):
            texts = [codec.compress(t.as_buffer(), asbytes=True) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("doc"), batch.column("row"), pa.array(texts, pa.binary()),
                                              pc.binary_length(batch.column("text")).cast(pa.int64())],
                                             ["id", "doc", "row", "text", "n_bytes"])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in shards(batches, "text"):
            all_spans, kept = [], []
            for text, size, packed in zip(batch.column("text"), batch.column("n_bytes"), batch.column("spans").to_pylist()):
                text = codec.decompress(text.as_buffer(), size.as_py(), asbytes=True)
                spans = _join_spans(packed or []).tolist()
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                all_spans.append([{"first": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"),
                 pa.array(all_spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"])

    id_type = source.schema["id"].dataType.simpleString()
    # Texts are compressed before they are shuffled.
    texts = source.mapInArrow(squeeze, f"id {id_type}, doc bigint, row bigint, text binary, n_bytes bigint")
    return texts.join(found, ["doc", "row"], "left").select("id", "text", "n_bytes", "spans").mapInArrow(
        remove, f"id {id_type}, n_bytes bigint, spans array<struct<first: bigint, end: bigint>>, kept binary") \
        .withColumnRenamed("id", id_col)
