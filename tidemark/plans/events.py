"""Queries over the shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.clocks import ntz_as_utc
from tidemark.operators.windows import window_aggregate
from tidemark.sources.tables import read_table


def event_type_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean event value per event type per 3-hour event-time window (ts read as UTC wall time).

    A row without a time belongs to no window and is left out.
    """
    events = read_table(spark, folder, "events").select("ts", "event_type", "value")
    return window_aggregate(events, ["event_type"], ntz_as_utc(F.col("ts")), "3 hours",
                            {"avg_value": ("avg", "value")}, carry=None)
