"""File sinks.

Lines are written as text so that nothing is quoted or trimmed: a CSV line is
``concat_ws(',', ...)`` of the fields, with doubles in their shortest
round-trip form (``1.0``, ``NaN``) and nulls as empty fields. Output is a
folder of part files, written in parallel; nothing is coalesced to one task.

``mode`` is Spark's save mode: ``"overwrite"`` replaces the target,
``"errorifexists"`` refuses to touch an existing one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import plain_field
from tidemark.session import scratch_path


def csv_lines(df: DataFrame, columns: Sequence[str], out_col: str = "value") -> DataFrame:
    """One unquoted, comma-joined line per row."""
    return df.select(F.concat_ws(",", *[plain_field(F.col(c)) for c in columns]).alias(out_col))


def write_text(df: DataFrame, path: str, mode: str = "overwrite", column: str | None = None) -> None:
    """Write one string column as a text folder, one line per row, unchanged."""
    col = column or df.columns[0]
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)


def write_csv_lines(df: DataFrame, columns: Sequence[str], path: str, mode: str = "overwrite") -> None:
    """Write headerless, unquoted CSV lines of ``columns``."""
    csv_lines(df, columns).write.mode(mode).text(path)


def materialize(df: DataFrame, label: str = "result") -> DataFrame:
    """Write ``df`` once to a Parquet table in the shared checkpoint folder and read it back.

    Later actions start from the written table: the plan above it runs once,
    and a lost executor re-reads files instead of recomputing the lineage.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def refuse_existing(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``AnalysisException`` if any of ``paths`` exists."""
    for path in paths:
        try:
            spark.read.text(path)
        except AnalysisException as missing:
            if missing.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        raise AnalysisException(f"{path} already exists")


def fan_out(df: DataFrame, targets: Mapping[str, tuple[Sequence[str], str, str]],
            label: str = "fanout") -> DataFrame:
    """Compute ``df`` once and write several projections of it.

    ``targets`` maps an output name to ``(columns, path, mode)``; names are
    explicit so paths never collide. If a target with mode ``errorifexists``
    exists, nothing is written. Returns the materialized result.
    """
    paths = [path for _, path, _ in targets.values()]
    if len(set(paths)) != len(paths):
        raise ValueError("fan-out targets must have distinct paths")
    refuse_existing(df.sparkSession, [path for _, path, mode in targets.values() if mode == "errorifexists"])
    result = materialize(df, label)
    for columns, path, mode in targets.values():
        write_csv_lines(result, columns, path, mode)
    return result
