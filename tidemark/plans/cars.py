"""Queries over the typed car-speed feed ``car_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import clocks
from tidemark.operators.rolling import sliding_count_all
from tidemark.operators.windows import session_aggregate, window_aggregate
from tidemark.sources.tables import read_feed

WINDOW_S = 3
DELAY_S = 1
SESSION_GAP = "2 seconds"
TRIP_GAP = "120 seconds"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed car feed of ``folder``."""
    return read_feed(spark, folder, "car_readings")


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each car reading with its event time (epoch seconds as a timestamp) beside its arrival time."""
    df = clocks.with_event_time(readings(spark, folder), "ts", "event_time")
    return df.select("seq", "car_id", "event_time", "arrival_time")


def sliding_three_sum(df: DataFrame) -> DataFrame:
    """Unkeyed: after each reading, the speed sum over it and the two readings before it."""
    return sliding_count_all(df, "value", size=3, carry=("ts", "car_id"), out_col="value_sum")


def event_window_sum(df: DataFrame) -> DataFrame:
    """Speed sum per car per 3 s event-time window with a 1 s watermark delay; ts of the first arrival."""
    kept = clocks.drop_late(df, WINDOW_S, DELAY_S)
    return window_aggregate(kept, ["car_id"], F.timestamp_seconds("ts"), f"{WINDOW_S} seconds",
                            {"value_sum": ("sum", "value")}, carry="first")


def arrival_session_sum(df: DataFrame) -> DataFrame:
    """Speed sum per car per arrival session (new session after more than 2 s of silence)."""
    return session_aggregate(df, ["car_id"], F.col("arrival_time"), SESSION_GAP,
                             {"value_sum": ("sum", "value")}, carry="first")


def count_window_sliding_all(spark: SparkSession, folder: str) -> DataFrame:
    """Unkeyed: after each car reading, the speed sum over it and the two readings before it."""
    return sliding_three_sum(readings(spark, folder))


def tumbling_event_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Speed sum per car per 3 s event-time window, 1 s watermark delay."""
    return event_window_sum(readings(spark, folder))


def session_arrival_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Speed sum per car per arrival session (new session after more than 2 s)."""
    return arrival_session_sum(readings(spark, folder))


def car_trip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per car, its trips: readings without more than two minutes of silence, with duration and mean speed.

    The device's error code -1.0 counts as a reading but not as a speed.
    """
    speed = F.when(F.col("value") != -1.0, F.col("value"))
    trips = session_aggregate(readings(spark, folder), ["car_id"], F.timestamp_seconds("ts"), TRIP_GAP, {
        "first": ("min", "ts"), "last": ("max", "ts"), "readings": ("rows", None), "mean_speed": ("avg", speed)},
        carry=None, cut_s=3600)
    return trips.select("car_id", F.timestamp_seconds("first").alias("trip_start"),
                        F.timestamp_seconds("last").alias("trip_end"), (F.col("last") - F.col("first")).alias("duration_s"),
                        "readings", "mean_speed")
