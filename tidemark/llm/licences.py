"""Recognises licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling. With these brought to one form, equal texts have equal
digests, and a join with the digests of known licences finds them.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.licence_texts import LEADS, LICENCE_DIGESTS, LICENCE_NAMES, LICENCE_TEXTS

# What a licence text says first, after the statement of who holds the rights.
_OPENINGS = ["permission is hereby granted", "permission to use copy", "redistribution and use", "licensed under the",
             "everyone is permitted to copy", "this program is free software", "this library is free software"]
# A statement of who holds the rights differs from copy to copy. It runs up to the licence's opening words, at most
# 1000 characters on, or stands at the end.
_HOLDER = (rf"\b(?:copyright(?! (?:notice|holder|owner|license))|c \d{{4}})\b.{{0,1000}}?(?=\b(?:{'|'.join(_OPENINGS)}))"
           r"|\b(?:copyright (?:c\b|\d{4})|c \d{4}).{0,100}$|\ball rights reserved\b")
# Spellings that mean the same.
_EQUIVALENT = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
               ("non commercial", "noncommercial"), ("favour", "favor"), ("https ", "http ")]
# The known licences are sent to all tasks up to this many digests, about 100 MB.
MOST_SENT = 1_000_000


def canonical(text: Column) -> Column:
    """The words of a text in lower case and one spelling, parted by one space, without copyright statements.

    Line breaks are white space like any other, so wrapping a text anew changes nothing.
    """
    lower = F.lower(text)
    words = F.regexp_replace(F.replace(F.replace(lower, F.lit("&"), F.lit(" and ")), F.lit("©"), F.lit(" c ")),
                             r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in _EQUIVALENT:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    # The search for statements is slow, and few texts have a word or mark of one.
    marked = reduce(or_, (F.contains(lower, F.lit(mark)) for mark in ("copyright", "(c)", "©", "reserved")))
    return F.trim(F.when(marked, F.regexp_replace(F.regexp_replace(words, _HOLDER, ""), " +", " ")).otherwise(words))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of the known licence texts, with and without title, and sentences that name one."""
    texts = [(spdx, f"{before}\n{text}") for spdx, title, text in LICENCE_TEXTS
             for before in ("", title, f"The {title}", f"{title} ({spdx})", f"The {title} ({spdx})")]
    texts += [(spdx, f"{lead} {article}{name}") for spdx, names in LICENCE_NAMES for name in names for lead in LEADS
              for article in ("", "the ") if lead or not article]
    digests = [(digest, spdx) for spdx, known in LICENCE_DIGESTS for digest in known]
    return spark.createDataFrame(texts, "licence string, text string") \
        .select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence") \
        .union(spark.createDataFrame(digests, "digest string, licence string")) \
        .groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, licence, named, text_digest``.

    ``licence`` is the known licence that the entire text is, or null. ``named``
    lists in sorted order the licences that a whole line of the text is or
    names. ``known(digest, licence)`` defaults to the built-in table. Null and
    empty texts match nothing. Other columns of ``docs`` are not read.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    known = F.broadcast(known) if known.count() <= MOST_SENT else known
    lines = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), canonical), lambda x: x != ""))
    part = lambda entire, words: F.struct(F.lit(entire).alias("entire"), F.sha2(words, 256).alias("digest"))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = numbered.select("row", "id", F.explode(F.concat(
        F.array(part(True, canonical(F.col("text")))), F.transform(lines, lambda x: part(False, x)))).alias("asked")) \
        .select("row", "id", "asked.*")
    # Only the row for the entire text and lines that are a licence leave their task.
    found = asked.join(known, "digest", "left").where("entire or licence is not null")
    return found.groupBy("row", "id").agg(
        F.max(F.when(F.col("entire"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("entire"), F.col("licence")))).alias("named"),
        F.max(F.when(F.col("entire"), F.col("digest"))).alias("text_digest")).drop("row") \
        .withColumnRenamed("id", id_col)
