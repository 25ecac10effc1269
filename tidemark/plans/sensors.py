"""Queries over the typed temperature-probe feed ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import clocks, rolling as roll, rows
from tidemark.operators.keys import count_by_key, site_of
from tidemark.operators.scan import running
from tidemark.operators.timers import timer_average
from tidemark.operators.windows import window_aggregate
from tidemark.sinks.files import materialize
from tidemark.sources.tables import read_feed

HOT_PROBE = "hq/cold-room-0/th-main"
# Coefficients of the double-emit conversion value * 9 / 12 + 32, as the jobs specify (not 9/5 Fahrenheit).
CONVERSION = (9.0, 12.0, 32.0)
WINDOW_S = 3
# What a probe reports right after it restarts.
RESET_VALUE = 85.0


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """The typed probe feed of ``folder``."""
    return read_feed(spark, folder, "sensor_readings")


def filter_equals(spark: SparkSession, folder: str, probe: str = HOT_PROBE) -> DataFrame:
    """Every reading of one probe, matched exactly; the filter is pushed into the Parquet scan."""
    return rows.filter_equals(readings(spark, folder), "sensor_id", probe)


def expand_unit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading twice: as recorded (copy 0) and linearly converted (copy 1)."""
    mul, div, offset = CONVERSION
    return rows.expand_converted(readings(spark, folder), "temperature", mul, div, offset,
                                 keep=["seq", "ts", "sensor_id"])


def dedup_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without redelivered copies: of rows with equal ts, sensor_id and temperature, keep the
    first arrival (lowest seq). Each copy group is pre-aggregated per task before the shuffle."""
    df = readings(spark, folder)
    return (df.groupBy("ts", "sensor_id", "temperature")
            .agg(F.min("seq").alias("seq"), F.min_by("arrival_time", "seq").alias("arrival_time"))
            .select("seq", "arrival_time", "ts", "sensor_id", "temperature"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each redelivered copy (same ts, sensor_id and temperature as an earlier row) with the seq of the
    first copy and how many seconds after it the copy arrived.

    The first copy comes from the block-split running scan over each copy
    group in seq order, so even a very large group of copies is split.
    """
    df = readings(spark, folder)
    first = running(df, ["ts", "sensor_id", "temperature"], "seq",
                    {"first_seq": ("first", "seq"), "_first_arrival": ("first", "arrival_time")})
    delay = (F.unix_micros("arrival_time") - F.unix_micros("_first_arrival")) / F.lit(1_000_000.0)
    return (first.where(F.col("seq") != F.col("first_seq"))
            .select("seq", "first_seq", "ts", "sensor_id", "temperature", delay.alias("delay_s")))


def late_rows_per_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Per probe: its rows, how many 3 s event-time windows drop as late (delay 0), and the largest lag."""
    flagged = clocks.flag_late(readings(spark, folder).select("seq", "sensor_id", "ts"), WINDOW_S, 0)
    return flagged.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("late").cast("long")).alias("late_rows"),
        F.max(F.when(F.col("late"), F.col("prior_max_ts") - F.col("ts"))).alias("max_behind_s"))


def readings_per_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per probe id, ids compared exactly."""
    return count_by_key(readings(spark, folder), "sensor_id")


def readings_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per site: the part of the probe id before its first '/'."""
    sited = readings(spark, folder).withColumn("site", site_of("sensor_id"))
    return count_by_key(sited, "site", count_col="n")


def _rolling(spark, folder, stat, carry):
    return roll.rolling(readings(spark, folder), "sensor_id", "temperature", [stat], carry=carry)


def rolling_sum_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of each probe's temperatures in arrival order, with the current row's ts."""
    return _rolling(spark, folder, "sum", "last")


def rolling_min_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum of each probe's temperatures in arrival order, with the current row's ts."""
    return _rolling(spark, folder, "min", "last")


def rolling_max_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum of each probe's temperatures in arrival order, with the current row's ts."""
    return _rolling(spark, folder, "max", "last")


def rolling_sum_first(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of each probe's temperatures, stamped with the probe's first-arrived ts."""
    return _rolling(spark, folder, "sum", "first")


def rolling_min_first(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum of each probe's temperatures, stamped with the probe's first-arrived ts."""
    return _rolling(spark, folder, "min", "first")


def rolling_max_first(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum of each probe's temperatures, stamped with the probe's first-arrived ts."""
    return _rolling(spark, folder, "max", "first")


def rolling_stats(df: DataFrame, carry: str = "last") -> DataFrame:
    """Running sum, minimum and maximum per probe in one pass."""
    out = roll.rolling(df, "sensor_id", "temperature", ["sum", "min", "max"], carry=carry)
    return out.select("seq", "ts", "sensor_id", "running_sum", "running_min", "running_max")


def rolling_stats_export(spark: SparkSession, folder: str) -> DataFrame:
    """The single result behind the three-way CSV export: running sum, min and max per reading."""
    return rolling_stats(readings(spark, folder), carry="last")


def count_trigger_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """On every third reading of a probe, the sum of all its readings so far."""
    return roll.count_trigger(readings(spark, folder), "sensor_id", "temperature", n=3)


def count_window_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Sums of each probe's disjoint runs of three readings; an incomplete last run is withheld."""
    return roll.count_window(readings(spark, folder), "sensor_id", "temperature", n=3)


def watermark_bounded_delay(spark: SparkSession, folder: str, delay_s: int = 0) -> DataFrame:
    """The feed-wide watermark after each reading, in epoch milliseconds."""
    return clocks.watermark_trace(readings(spark, folder), delay_s=delay_s)


def drop_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Readings a 3 s event-time window still accepts when they arrive (delay 0)."""
    return clocks.drop_late(readings(spark, folder), WINDOW_S, 0)


def late_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dropped as late by 3 s event-time windows, with how far behind they were."""
    return clocks.late_report(readings(spark, folder), WINDOW_S, 0)


def event_window_min(df: DataFrame, delay_s: int = 0) -> DataFrame:
    """Minimum per probe per 3 s event-time window, after dropping late rows; ts of the first arrival."""
    kept = clocks.drop_late(df, WINDOW_S, delay_s)
    return window_aggregate(kept, ["sensor_id"], F.timestamp_seconds("ts"), f"{WINDOW_S} seconds",
                            {"min_temperature": ("min", "temperature")}, carry="first")


def event_window_avg(df: DataFrame, delay_s: int = 0) -> DataFrame:
    """Mean per probe per 3 s event-time window, after dropping late rows."""
    kept = clocks.drop_late(df, WINDOW_S, delay_s)
    return window_aggregate(kept, ["sensor_id"], F.timestamp_seconds("ts"), f"{WINDOW_S} seconds",
                            {"avg_temperature": ("avg", "temperature")}, carry=None)


def arrival_window_min(df: DataFrame) -> DataFrame:
    """Minimum per probe per 3 s arrival-time window; ts of the first arrival."""
    return window_aggregate(df, ["sensor_id"], F.col("arrival_time"), f"{WINDOW_S} seconds",
                            {"min_temperature": ("min", "temperature")}, carry="first")


def sliding_arrival_mean(df: DataFrame) -> DataFrame:
    """Mean per probe over 3 s arrival windows starting every second; ts of the last arrival."""
    return window_aggregate(df, ["sensor_id"], F.col("arrival_time"), f"{WINDOW_S} seconds",
                            {"avg_temperature": ("avg", "temperature")}, slide="1 second", carry="last")


def tumbling_event_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per probe per 3 s event-time window, late rows ignored."""
    return event_window_min(readings(spark, folder))


def tumbling_event_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per probe per 3 s event-time window, late rows ignored."""
    return event_window_avg(readings(spark, folder))


def tumbling_arrival_min(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum temperature per probe per 3 s arrival-time window, ts of the first arrival."""
    return arrival_window_min(readings(spark, folder))


def closed_windows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-time window minima of windows that closed before the last arrival, which the same scan finds."""
    last = Observation()
    df = readings(spark, folder).observe(last, F.max(F.unix_micros("arrival_time")).alias("arrival"))
    windows = materialize(arrival_window_min(df), "arrival-windows")
    return windows.where(F.unix_micros("window_end") <= F.lit(last.get["arrival"]))


def sliding_arrival_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per probe over 3 s arrival windows starting every second."""
    return sliding_arrival_mean(readings(spark, folder))


def timer_cumulative_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct (probe, ts): the probe's mean over readings with ts up to 3 s later."""
    return timer_average(readings(spark, folder), horizon="timer")


def timer_cumulative_avg_end_of_input(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct (probe, ts): the probe's mean over the whole input."""
    return timer_average(readings(spark, folder), horizon="end_of_input")


def probe_reset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per probe and hour, how many readings are the 85.0 that a probe reports after a reset, and their share."""
    hour = F.timestamp_seconds(F.col("ts") - F.pmod(F.col("ts"), F.lit(3600)))
    counts = readings(spark, folder).groupBy("sensor_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("temperature") == RESET_VALUE).alias("resets"))
    return counts.withColumn("reset_share", F.col("resets") / F.col("readings"))


def site_records(df: DataFrame) -> DataFrame:
    """The readings that are warmer than all earlier ones of their site, with the record they break."""
    measured = df.where(~F.isnan("temperature")).withColumn("site", site_of("sensor_id"))
    known = running(measured, ["site"], "seq", {"previous_high": ("max", "temperature")}, exclusive=True)
    return known.where(F.col("previous_high").isNull() | (F.col("temperature") > F.col("previous_high"))).select(
        "seq", "site", "sensor_id", "ts", "temperature", "previous_high")


def watermark_delay_tradeoff(spark: SparkSession, folder: str,
                             delays_s: tuple[int, ...] = (0, 1, 10, 60, 600)) -> DataFrame:
    """Per watermark delay, how many readings and whole 3 s windows would be lost as late.

    Each reading is lost up to a certain delay, so one pass serves all delays.
    """
    flagged = clocks.flag_late(readings(spark, folder).select("seq", "sensor_id", "ts"), WINDOW_S)
    lost_up_to = F.coalesce(F.col("prior_max_ts") - F.col("window_start_s") - WINDOW_S, F.lit(-1))
    windows = flagged.withColumn("lost", lost_up_to).groupBy("sensor_id", "window_start_s").agg(
        F.count("*").alias("n"), F.min("lost").alias("all_lost"),
        *(F.count_if(F.col("lost") >= d).alias(f"late_{d}") for d in delays_s))
    totals = windows.agg(F.sum("n").alias("n"), *(F.sum(f"late_{d}").alias(f"late_{d}") for d in delays_s),
                         *(F.count_if(F.col("all_lost") >= d).alias(f"windows_{d}") for d in delays_s))
    return totals.select(F.inline(F.array(*(F.struct(
        F.lit(d).cast("long").alias("delay_s"), F.coalesce(f"late_{d}", F.lit(0)).alias("late_readings"),
        F.try_divide(f"late_{d}", "n").alias("late_share"), F.col(f"windows_{d}").alias("lost_windows"))
        for d in delays_s))))
