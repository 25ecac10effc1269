"""Queries over checkout scans: one row per scanned unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.rows import filter_at_least
from tidemark.operators.windows import session_aggregate
from tidemark.sources.tables import read_feed

PURCHASE_KEY = ["ts_ms", "product_id", "customer_id"]
SESSION_GAP = "10 seconds"
BULK_THRESHOLD = 10


def scans(spark: SparkSession, folder: str) -> DataFrame:
    """The checkout-scan feed of ``folder``: one row per scanned unit."""
    return read_feed(spark, folder, "scans")


def unit_sessions(df: DataFrame) -> DataFrame:
    """Units per (purchase time, product, customer) per arrival session with a 10 s gap."""
    return session_aggregate(df, PURCHASE_KEY, F.col("arrival_time"), SESSION_GAP,
                             {"quantity": ("rows", None)}, carry=None)


def bulk_alerts(df: DataFrame, threshold: int = BULK_THRESHOLD) -> DataFrame:
    """Sessions of at least ``threshold`` units of one product."""
    return filter_at_least(unit_sessions(df), "quantity", threshold)


def session_purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (purchase time, product, customer) per 10 s arrival session."""
    return unit_sessions(scans(spark, folder))


def filter_threshold_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sessions of ten or more units of one product."""
    return bulk_alerts(scans(spark, folder))


def purchase_line_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per composite key over the whole input, without sessions."""
    return scans(spark, folder).groupBy(*PURCHASE_KEY).agg(F.count(F.lit(1)).alias("quantity"))
