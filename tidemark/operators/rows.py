"""Row-level operators: exact-match filter, threshold filter, two-row expansion, tokenising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.convert import linear_convert
from tidemark.functions.text import tokens


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case, spaces and Unicode matter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_at_least(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows whose ``column`` is at least ``threshold`` (an alert on an aggregate)."""
    return df.where(F.col(column) >= F.lit(threshold))


def expand_converted(df: DataFrame, value_col: str, mul: float, div: float, offset: float,
                     keep: list[str], out_col: str = "value", copy_col: str = "copy") -> DataFrame:
    """Each row twice: copy 0 keeps ``value_col``, copy 1 holds ``value * mul / div + offset``.

    ``inline`` over a two-element array is a Generate node inside whole-stage
    code generation; no shuffle, no Python.
    """
    pair = F.array(
        F.struct(F.lit(0).alias(copy_col), F.col(value_col).alias(out_col)),
        F.struct(F.lit(1).alias(copy_col),
                 linear_convert(F.col(value_col), mul, div, offset).alias(out_col)),
    )
    return df.select(*keep, F.inline(pair)).select(
        *keep[:1], copy_col, *keep[1:], out_col)


def tokenize(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
             word_col: str = "word", pos_col: str = "pos") -> DataFrame:
    """One row per token of ``line_col`` with its 0-based position and a constant ``one``."""
    keep = keep or []
    return (df.select(*keep, F.posexplode(tokens(F.col(line_col))).alias(pos_col, word_col))
            .withColumn("one", F.lit(1)))


def word_counts(df: DataFrame, line_col: str = "line", window: Column | None = None) -> DataFrame:
    """Occurrences of each token, optionally per window; hot words are pre-aggregated per task."""
    words = df.select(*( [window.alias("window")] if window is not None else []),
                      F.explode(tokens(F.col(line_col))).alias("word"))
    keys = ["word"] + (["window"] if window is not None else [])
    return words.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
