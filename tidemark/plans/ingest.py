"""Ingestion of the raw landing feeds into typed tables with a quarantine.

:func:`run_ingest` is the job: it reads a landing feed with its explicit schema,
parses each line once and writes typed rows and bad lines as one table in two
parts. Every input ``seq`` lands in exactly one of them. The query functions run
the job into a new folder under the checkpoint folder and return the typed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import CAR_LINE, SCAN_LINE, SENSOR_LINE, ParsedLines, check_lines, ingest_lines, parse_lines
from tidemark.session import scratch_path
from tidemark.sinks.release import publish
from tidemark.sources.tables import read_feed

FORMATS = {"sensor_lines": SENSOR_LINE, "car_lines": CAR_LINE, "scan_lines": SCAN_LINE}


def parse_feed(spark: SparkSession, folder: str, feed: str) -> ParsedLines:
    """Typed rows and quarantined lines of one landing feed."""
    return parse_lines(read_feed(spark, folder, feed), FORMATS[feed])


def run_ingest(spark: SparkSession, folder: str, feed: str, path: str, mode: str = "overwrite") -> ParsedLines:
    """Write one landing feed to ``path``: typed rows in ``good=true`` and the quarantine in ``good=false``."""
    return ingest_lines(read_feed(spark, folder, feed), FORMATS[feed], path, mode)


def _ingest_anew(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return run_ingest(spark, folder, feed, scratch_path(spark, feed)).good


def ingest_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed probe readings from the raw sensor lines, written with their quarantine to a new folder."""
    return _ingest_anew(spark, folder, "sensor_lines")


def ingest_car_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed car readings from the raw car lines, written with their quarantine to a new folder."""
    return _ingest_anew(spark, folder, "car_lines")


def ingest_scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed unit scans from the raw scan lines, written with their quarantine to a new folder."""
    return _ingest_anew(spark, folder, "scan_lines")


def publish_feeds(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Publish all feeds, each with its quarantine, as one release under ``target`` and return the size of its tables."""
    def write(path: str) -> None:
        for feed in FORMATS:
            run_ingest(spark, folder, feed, f"{path}/{feed}", mode="errorifexists")

    release = publish(spark, target, write)
    kinds = spark.createDataFrame([("good",), ("bad",)], "part string")
    sizes = []
    for feed, fmt in FORMATS.items():
        schema = check_lines(read_feed(spark, folder, feed), fmt).schema
        table = spark.read.schema(schema).parquet(f"{release}/{feed}").select("seq", F.when(F.col("good"), "good").otherwise("bad").alias("part"))
        found = table.groupBy("part").agg(F.count("*").alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        sizes.append(kinds.join(found, "part", "left").select(F.lit(feed).alias("feed"), "part", F.coalesce("rows", F.lit(0)).alias("rows"),
                                                             "first_seq", "last_seq"))
    return reduce(DataFrame.unionByName, sizes)


def feed_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds and their quarantines, published together in a new folder: rows and first and last ``seq`` per table."""
    return publish_feeds(spark, folder, scratch_path(spark, "feeds"))
