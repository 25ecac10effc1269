"""Queries over lines of text: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rows import tokenize, word_counts
from tidemark.sinks.files import materialize
from tidemark.sources.tables import read_feed

WORD_WINDOW = "5 seconds"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text-line feed of ``folder``."""
    return read_feed(spark, folder, "text_lines")


def windowed_counts(df: DataFrame) -> DataFrame:
    """Occurrences of each word per 5 s arrival window."""
    counted = word_counts(df, window=F.window("arrival_time", WORD_WINDOW))
    return counted.select("word", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "count")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single-space token of each line, with its position."""
    return tokenize(lines(spark, folder), keep=["seq"]).select("seq", "pos", "word", "one")


def word_count_total(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all lines."""
    return word_counts(lines(spark, folder))


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token per 5 s arrival window."""
    return windowed_counts(lines(spark, folder))


def text_line_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each line that repeats an earlier one exactly, with the ``seq`` of the first."""
    lines = read_feed(spark, folder, "text_lines").select("seq", "line")
    repeated = lines.groupBy("line").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Written, so that the join can split the rows of a very common line.
    repeated = materialize(repeated, "repeated-lines")
    return lines.join(repeated, "line").where("seq > first_seq").select("seq", "first_seq", "line")
