"""Exact copies, found with a two-pass Bloom filter.

The first pass sets down which places of a bit array more than one text hits.
The second passes over the texts again: one whose places were not all hit
twice has no copy and goes straight through. Only the others are shuffled by
their digest and grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.files import materialize

# Size of the filter in bits: 16 per row, up to 2^28 (32 MB). Past that, more rows without a copy are
# shuffled too; the result is the same.
BITS_PER_ROW = 16
MOST_BITS = 1 << 28
_WORDS_PER_BLOCK = 1024


def squeeze_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; null becomes empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _places(bits: int) -> list[Column]:
    """The two places of a text in the filter, from separate parts of its digest."""
    return [F.pmod(F.conv(F.substring("digest", start, 12), 16, 10).cast("long"), F.lit(bits)) for start in (1, 13)]


def _hit_twice(digests: DataFrame, bits: int) -> DataFrame:
    """One row with the filter: blocks of 64-bit words whose set bits are the places hit more than once."""
    word = F.shiftright("place", 6)
    hit = digests.select(F.explode(F.array(*_places(bits))).alias("place")).groupBy("place").count() \
        .where("count > 1") \
        .select(word.alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits"))
    empty = digests.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = hit.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = lambda key, value: F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value])
    blocks = words.groupBy(F.floor(F.col("word") / _WORDS_PER_BLOCK).alias("block")) \
        .agg(in_order("word", "bits").alias("words"))
    return blocks.agg(in_order("block", "words"))


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after runs of ASCII white space become one
    space; null is the empty text. Of equal texts the row with the smallest id
    stays, one with a null id only if no other has one. Of rows that share that
    id, one stays. Other columns of ``docs`` are not read.
    """
    digests = materialize(docs.select(F.col(id_col).alias("id"), F.sha2(squeeze_spaces(F.col(text_col)), 256).alias("digest"),
                                      F.monotonically_increasing_id().alias("row")), "digests")
    bits = 1 << max(16, min(digests.count() * BITS_PER_ROW, MOST_BITS) - 1).bit_length()
    bits = min(max(bits, 1 << 16), MOST_BITS)
    twice = _hit_twice(digests, bits).scalar()
    hit = lambda place: F.getbit(
        twice[F.shiftright(place, 16).cast("int")][F.shiftright(place, 6).bitwiseAND(F.lit(_WORDS_PER_BLOCK - 1)).cast("int")],
        place.bitwiseAND(F.lit(63)).cast("int")) == 1
    first, second = _places(bits)
    marked = digests.withColumn("repeated", hit(first) & hit(second))

    single = marked.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    repeated = marked.where("repeated")
    # Written, so that the join below can split the rows of a text that is copied very often.
    groups = materialize(repeated.groupBy("digest").agg(
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("keep"), F.count("*").alias("group_size")), "copy-groups")
    grouped = repeated.join(groups, "digest").select(
        "id", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return single.union(grouped).withColumnsRenamed({"id": id_col, "digest": "text_sha256"})
