"""Typed feed tables stored as Parquet, read with explicit schemas.

Each feed lands twice: raw comma-separated ``*_lines`` and a typed table. The
schemas below are fixed so that a reader never infers types, and so that a
streaming reader (which requires a schema) uses the same definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FEED_SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("ts", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
    ]),
    "car_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("ts", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "scans": T.StructType([
        T.StructField("ts_ms", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "sensor_lines": _LINES,
    "car_lines": _LINES,
    "scan_lines": _LINES,
    "text_lines": _LINES,
    "text_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; feed tables get their fixed schema."""
    reader = spark.read
    if name in FEED_SCHEMAS:
        reader = reader.schema(FEED_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the ordered feeds with its explicit schema."""
    if name not in FEED_SCHEMAS:
        raise KeyError(f"unknown feed {name!r}; known: {sorted(FEED_SCHEMAS)}")
    return read_table(spark, folder, name)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    A feed stored in a few files is scanned by few tasks, which then also run
    all per-row work up to the first shuffle (parsing, tokenising, Python
    functions). When it has fewer files than the cluster has cores, a
    round-robin repartition hands that work to every core; other inputs and
    streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if 0 < len(df.inputFiles()) < target else df
