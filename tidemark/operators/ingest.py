"""Ingestion: raw comma-separated lines into typed rows, with a quarantine for bad lines.

A line format is a list of ``(name, kind)`` fields read from the front of the
line; fields after the last one are ignored. Kinds:

* ``long`` / ``int``: strict integer literal that fits 64 / 32 bits;
* ``decimal``: trimmed decimal literal, NaN or Infinity, read as a double;
* ``text``: the field exactly as written.

The whole parse is one projection of column expressions, so it runs inside
whole-stage code generation and splits freely across tasks. Every input row
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    is_decimal_literal,
    is_integer_literal,
    parse_decimal,
    split_fields,
    trim_edges,
)

LineFormat = list[tuple[str, str]]

SENSOR_LINE: LineFormat = [("ts", "long"), ("sensor_id", "text"), ("temperature", "decimal")]
CAR_LINE: LineFormat = [("ts", "long"), ("car_id", "long"), ("value", "decimal")]
SCAN_LINE: LineFormat = [("ts_ms", "long"), ("product_id", "int"), ("customer_id", "int")]

_INTEGER_TYPES = {"long": "bigint", "int": "int"}


class ParsedLines(NamedTuple):
    good: DataFrame
    bad: DataFrame


def _field_check(field: Column, kind: str, trimmed: Column | None = None) -> Column:
    if kind in _INTEGER_TYPES:
        return is_integer_literal(field, _INTEGER_TYPES[kind])
    if kind == "decimal":
        return is_decimal_literal(field, trimmed)
    if kind == "text":
        return field.isNotNull()
    raise ValueError(f"unknown field kind {kind!r}")


def _field_value(field: Column, kind: str, trimmed: Column | None = None) -> Column:
    if kind in _INTEGER_TYPES:
        return field.try_cast(_INTEGER_TYPES[kind])
    if kind == "decimal":
        return parse_decimal(field, trimmed)
    return field


def line_is_valid(line: Column, fmt: LineFormat) -> Column:
    """Boolean column: the line has enough fields and each one passes its check."""
    parts = split_fields(line)
    ok = F.size(parts) >= F.lit(len(fmt))
    for i, (_, kind) in enumerate(fmt):
        ok = ok & _field_check(F.get(parts, i), kind)
    return F.coalesce(ok, F.lit(False))


def first_bad_field(line: Column, fmt: LineFormat) -> Column:
    """The number, from 1, of the first field that is missing or fails its check; null for a good line."""
    parts = split_fields(line)
    return F.coalesce(*(F.when(~F.coalesce(_field_check(F.get(parts, i), kind), F.lit(False)), F.lit(i + 1))
                        for i, (_, kind) in enumerate(fmt)))


def check_lines(lines: DataFrame, fmt: LineFormat, line_col: str = "line",
                keep: tuple[str, ...] = ("seq", "arrival_time")) -> DataFrame:
    """The ``keep`` columns, the typed fields, the original line, and ``good``, which is false for a bad line.

    The split fields and trimmed decimals are computed once per line, and the
    checks and typed values read them from there.
    """
    keep_cols = [c for c in keep if c in lines.columns]
    # Each derived value comes out of a one-row Generate, which filters cannot be pushed
    # below: the split and the trims then run once per line instead of once per use.
    staged = lines.select(*keep_cols, F.col(line_col),
                          F.inline(F.array(F.struct(split_fields(F.col(line_col)).alias("_f")))))
    decimals = [i for i, (_, kind) in enumerate(fmt) if kind == "decimal"]
    if decimals:
        staged = staged.select("*", F.inline(F.array(F.struct(
            *[trim_edges(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in decimals]))))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    def trimmed(i: int, kind: str) -> Column | None:
        return F.col(f"_t{i}") if kind == "decimal" else None

    ok = F.size(F.col("_f")) >= F.lit(len(fmt))
    for i, (_, kind) in enumerate(fmt):
        ok = ok & _field_check(field(i), kind, trimmed(i, kind))
    flagged = staged.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    typed = [_field_value(field(i), kind, trimmed(i, kind)).alias(name) for i, (name, kind) in enumerate(fmt)]
    return flagged.select(*keep_cols, *typed, F.col(line_col), F.col("_ok").alias("good"))


def split_checked(checked: DataFrame, fmt: LineFormat, line_col: str = "line") -> ParsedLines:
    """The good and the bad rows of :func:`check_lines`, each with its own columns."""
    fields = [name for name, _ in fmt]
    keep_cols = [c for c in checked.columns if c not in (*fields, line_col, "good")]
    return ParsedLines(checked.where("good").select(*keep_cols, *fields), checked.where("NOT good").select(*keep_cols, line_col))


def parse_lines(lines: DataFrame, fmt: LineFormat, line_col: str = "line",
                keep: tuple[str, ...] = ("seq", "arrival_time")) -> ParsedLines:
    """Split ``lines`` into typed good rows and quarantined bad lines.

    ``good`` holds the ``keep`` columns followed by the typed fields; ``bad``
    holds the ``keep`` columns and the original line.
    """
    return split_checked(check_lines(lines, fmt, line_col, keep), fmt, line_col)


def ingest_lines(lines: DataFrame, fmt: LineFormat, path: str, mode: str = "errorifexists") -> ParsedLines:
    """Parse the lines once, write them as one table with the folders ``good=true`` and ``good=false``, and read it back.

    The text is only kept for bad lines.
    """
    checked = check_lines(lines, fmt)
    checked = checked.withColumn("line", F.when(~F.col("good"), F.col("line")))
    checked.write.mode(mode).partitionBy("good").parquet(path)
    return split_checked(lines.sparkSession.read.schema(checked.schema).parquet(path), fmt)
