"""Streaming readers for the feeds and for landing folders of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import FEED_SCHEMAS


def read_landing(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream over the files arriving in ``path``; each new file is read once.

    New files are taken in order of modification time, so a producer that
    appends a feed in ``seq`` order must close each file before starting the
    next; files with equal times may be read in any order.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table ``<folder>/<name>.parquet``, one file or a folder of them, read as a stream."""
    # As a pattern, the path may name a file; a plain path has to be a folder.
    return read_landing(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", FEED_SCHEMAS[name],
                        max_files_per_trigger=max_files_per_trigger)


def read_text_stream(spark: SparkSession, path: str, arrival_col: str = "arrival_time",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving plain-text files as a stream of ``line`` rows, stamped with their file's arrival.

    This replaces a socket line source: producers drop files into ``path``
    and every line of a file arrives at the file's modification time.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("_metadata.file_modification_time").alias(arrival_col),
                                    F.col("value").alias("line"))
