"""How the sources of each language differ in their words.

Words are counted per source in one pass. Each share is smoothed and rounded down
to a whole number of billionths, so results are exact and do not depend on the
order of addition.

The most telling words of a source have a high count there and a low one in the
whole language. A word is dominated by another that is at least as good in both
and comes first in UTF-8. Whatever the totals, it then ranks behind the other.
Each partition keeps the words that fewer than k others dominate (the k-skyband).
Together, the partitions' skybands hold the first k words, which are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sinks.files import materialize

WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SMOOTHING = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK = 1024
_CELLS = 1 << 21


class TermCounts(NamedTuple):
    """``terms``: ``lang, term, total, uses``, where ``uses`` has ``source, n`` per source with the term.

    ``groups``: ``lang, source, words, lang_words, kept`` per source of a language; ``words`` counts its kept terms and
    ``kept`` is how many different terms the language keeps.
    """

    terms: DataFrame
    groups: DataFrame


def count_terms(docs: DataFrame, least_docs: int) -> TermCounts:
    """Counts the words that at least ``least_docs`` documents of their language hold.

    Null ``text``, ``lang`` and ``source`` count as empty; a source without words still is a group. Repeated rows count
    again. Other columns are not read.
    """
    text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    # Every use of a word, then each document's different words once.
    both = words.select("lang", "source", F.posexplode(F.array("words", F.array_distinct("words"))).alias("once", "words"))
    counted = materialize(both.select("lang", "source", "once", F.explode_outer("words").alias("term"))
                          .groupBy("lang", "source", "term")
                          .agg(F.count_if(F.col("once") == 0).alias("n"), F.sum("once").alias("docs")), "source-terms")
    terms = materialize(counted.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= least_docs).drop("docs"), "language-terms")
    sizes = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("words"))
    langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count("*").alias("kept"))
    groups = counted.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    return TermCounts(terms, materialize(groups.na.fill(0), "source-sizes"))


def share(count: Column, words: Column, kept: Column) -> Column:
    """The smoothed share of a term in billionths, from 1 up."""
    whole = lambda c: c.cast("decimal(20,0)")
    parts = F.lit(1_000_000_000).cast("decimal(10,0)") * whole(count + SMOOTHING)
    return F.floor(F.call_function("div", parts, whole(words + kept * SMOOTHING))).cast("long") + 1


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """:func:`share` for arrays, by long division in steps of a thousand; exact for sizes up to 9e15."""
    result, rest = np.zeros(np.broadcast_shapes(count.shape, size.shape), np.int64), count + SMOOTHING
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        result = result * 1000 + digit
    return result + 1


def compare_sources(counts: TermCounts) -> DataFrame:
    """``lang, source, other, value``: the summed difference of all shares, for each two sources of a language.

    The sources are sent to every task. They are few beside the result, which has a row for each two of them.
    """
    spark = counts.groups.sparkSession
    profiles: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    for g in counts.groups.orderBy("lang", "source").collect():
        places, sizes = profiles.setdefault(g.lang, ({}, []))
        places[g.source] = len(places)
        sizes.append(g.words + SMOOTHING * g.kept)
    sent = spark.sparkContext.broadcast({k: (places, np.array(sizes)) for k, (places, sizes) in profiles.items()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                uses = batch.filter(pc.equal(batch.column("lang"), lang)).column("uses")
                places, sizes = sent.value[lang]
                total = sums.setdefault(lang, np.zeros((len(sizes), len(sizes)), np.int64))
                step = max(1, _CELLS // len(sizes))
                for first in range(0, len(uses), step):
                    part = uses.slice(first, step)
                    flat = part.flatten()
                    count = np.zeros((len(part), len(sizes)), np.int64)
                    count[pc.list_parent_indices(part).to_numpy(), [places[s] for s in flat.field("source").to_pylist()]] = \
                        flat.field("n").to_numpy()
                    found = shares(count, sizes)
                    for place in range(len(sizes)):
                        total[place] += np.abs(found - found[:, place:place + 1]).sum(axis=0)
        for lang, total in sums.items():
            names = list(sent.value[lang][0])
            for name, row in zip(names, total):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [name] * len(names),
                                                  "other": names, "value": row})

    found = counts.terms.select("lang", "uses").mapInArrow(run, "lang string, source string, other string, value bigint") \
        .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = counts.groups.select("lang", "source").join(counts.groups.select("lang", F.col("source").alias("other")), "lang") \
        .where("source <> other")
    return pairs.join(found, ["lang", "source", "other"], "left").na.fill(0, ["value"])


def skyband(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows that fewer than ``k`` earlier rows of their source match or beat in ``n`` (more) and ``total`` (less).

    Rows come sorted by ``lang, source, term``. It is enough to look at the rows kept so far: of a row's rivals, the
    first k are among them.
    """
    group, n, total = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        names = [batch.column(c) for c in ("lang", "source")]
        changes = [pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in names]
        cuts = [0, *(np.flatnonzero(changes[0] | changes[1]) + 1), batch.num_rows]
        stays = np.zeros(batch.num_rows, bool)
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            if (own := tuple(c[int(first)].as_py() for c in names)) != group:
                group, n, total = own, n[:0], total[:0]
            for at in range(first, end, _BLOCK):
                rows = slice(at, min(at + _BLOCK, end))
                new_n, new_total = (batch.column(c).to_numpy()[rows] for c in ("n", "total"))
                rivals = ((n >= new_n[:, None]) & (total <= new_total[:, None])).sum(axis=1)
                rivals += np.tril((new_n >= new_n[:, None]) & (new_total <= new_total[:, None]), -1).sum(axis=1)
                stays[rows] = keep = rivals < k
                n, total = np.append(n, new_n[keep]), np.append(total, new_total[keep])
        yield batch.filter(pa.array(stays))


def telling_terms(counts: TermCounts, k: int) -> DataFrame:
    """``lang, source, term, value``: the first ``k`` terms by how far their share exceeds the language's."""
    uses = counts.terms.select("lang", F.explode("uses").alias("use"), "term", "total") \
        .select("lang", "use.source", "term", "use.n", "total").sortWithinPartitions("lang", "source", "term")
    candidates = uses.mapInArrow(lambda batches: skyband(batches, k), uses.schema).join(counts.groups, ["lang", "source"])
    value = share(F.col("n"), F.col("words"), F.col("kept")) - share(F.col("total"), F.col("lang_words"), F.col("kept"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return candidates.withColumn("value", value).where("value > 0").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("lang", "source", "term", "value", "rank")


def audit_sources(docs: DataFrame, least_docs: int = 30, k: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    ``pair`` rows compare it with every other source, ``term`` rows name its first ``k`` telling words. An empty table
    gives no rows.
    """
    counts = count_terms(docs, least_docs)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other")
    pairs = compare_sources(counts).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value",
                                           F.row_number().over(order).alias("rank"))
    terms = telling_terms(counts, k).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value",
                                            "rank")
    return pairs.union(terms)
