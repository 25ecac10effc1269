"""Allows or blocks URLs by host and path rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could
name, and these are joined with the rules by a short hash. Matches are confirmed
by the full digest, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of the digest that rules and URLs are joined by.
_SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and
    the path from there to the next ``?`` or ``#``.
    """
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _ASCII_UPPER, _ASCII_LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules(host, path, verdict)`` fit their host and all subdomains where the
    URL's path starts with theirs. The longest fitting rule wins; of equally
    long ones the one with the longer host, and of repeated ones the verdict
    first in the alphabet. Without a rule, ``rule`` is null and the verdict is
    ``default``. A URL that is null or has no ``://`` fits no rule. Columns of
    ``pages`` that share a name with a new one are replaced.
    """
    rules = rules.where("host is not null and path is not null and host <> ''").select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("depth"))
    digest = F.sha2("rule", 256)
    rules = rules.withColumns({"digest": digest, "short": F.left(digest, F.lit(_SHORT))})
    # As many shapes as rules differ in their number of labels and length of path, not as there are rules.
    shapes = [tuple(r) for r in rules.select("labels", "depth").distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    pages = pages.drop(*(c for c in ("host", "path", "rule", "verdict") if c != url_col)).withColumns({"host": host, "path": path})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Only as much of the path as rules look at: pages of one site share a few such heads.
    head = F.left("path", F.lit(max(depth for _, depth in shapes)))
    places = pages.select("host", head.alias("__head")).distinct()
    fits = F.explode(F.array(*(F.struct(F.lit(n).alias("labels"), F.lit(d).alias("depth")) for n, d in shapes)))
    asked = places.withColumn("shape", fits) \
        .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("__head") >= F.col("shape.depth"))) \
        .select("host", "__head", F.sha2(F.concat(F.expr("substring_index(host, '.', -shape.labels)"),
                                                F.left("__head", F.col("shape.depth"))), 256).alias("asked"))
    found = asked.withColumn("short", F.left("asked", F.lit(_SHORT))).join(rules, "short").where("asked = digest")
    rank = F.struct(F.length("rule").alias("length"), "host_length")
    best = found.groupBy("host", "__head", "rule").agg(F.min("verdict").alias("verdict"), F.max(rank).alias("rank")) \
        .groupBy("host", "__head").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best"))
    return pages.withColumn("__head", head).join(best, ["host", "__head"], "left").select(
        *(F.col(f"`{c}`") for c in pages.columns), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
