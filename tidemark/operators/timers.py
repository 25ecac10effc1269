"""Timer-driven cumulative means: every reading sets a timer ``delay`` after its time.

Timers of one key and one time merge, so there is one result per distinct
``(key, time)``. The mean never resets.

* ``horizon="timer"``: the timer at ``t + delay`` sees every row of the key
  with time ``<= t + delay``, whatever its arrival order.
* ``horizon="end_of_input"``: all timers fire after the whole input, so each
  carries the key's overall mean.

Both first reduce the feed to one row per ``(key, time)`` with a partially
aggregated ``groupBy``. For the timer horizon, when every key has few enough
distinct times (the hot-key bound of :func:`tidemark.operators.scan.assign_blocks`),
a range frame per key computes the means directly. Otherwise the block-split
prefix scan gives a running sum over each key's times, and for every time
``t`` an equi-join on ``(key, candidate time)`` finds the prefix at the last
time ``<= t + delay``, so no task holds a whole hot key. ``delay`` is a whole
number of time units, so each time has ``delay + 1`` candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BLOCK_ROWS, assign_blocks, running


def _per_time(df: DataFrame, key: str, time_col: str, value: str) -> DataFrame:
    return df.groupBy(key, time_col).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))


def _mean(sum_col, count_col):
    return F.when(count_col > 0, sum_col / count_col)


def timer_average(df: DataFrame, key: str = "sensor_id", time_col: str = "ts",
                  value: str = "temperature", delay: int = 3, horizon: str = "timer",
                  out_col: str = "avg_temperature", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per distinct ``(key, time)`` with the key's mean when that time's timer fires."""
    per_time = _per_time(df, key, time_col, value)
    if horizon == "timer":
        if not assign_blocks(per_time, [key], time_col, block_rows).split:
            frame = Window.partitionBy(key).orderBy(time_col).rangeBetween(Window.unboundedPreceding, delay)
            return per_time.select(
                key, time_col, (F.col(time_col) + F.lit(delay)).alias("fire_ts"),
                _mean(F.sum("_s").over(frame), F.sum("_c").over(frame)).alias(out_col))
        prefix = running(per_time, [key], time_col, {"_cs": ("sum", "_s"), "_cc": ("sum", "_c")},
                         block_rows=block_rows)
        candidates = per_time.select(
            key, time_col, F.explode(F.sequence(F.col(time_col), F.col(time_col) + F.lit(delay))).alias("_probe"))
        ends = prefix.select(F.col(key).alias("_key"), F.col(time_col).alias("_end"), "_cs", "_cc")
        found = candidates.join(ends, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_probe") == F.col("_end")))
        latest = found.groupBy(key, time_col).agg(F.max_by("_cs", "_probe").alias("_cs"),
                                                  F.max_by("_cc", "_probe").alias("_cc"))
        return latest.select(key, time_col, (F.col(time_col) + F.lit(delay)).alias("fire_ts"),
                             _mean(F.col("_cs"), F.col("_cc")).alias(out_col))
    if horizon == "end_of_input":
        # One row per key; Spark broadcasts it when its measured size allows, else a
        # sort-merge join whose skewed partitions AQE splits.
        totals = df.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias("_ts"), F.count(value).alias("_tc"))
        return per_time.join(totals, F.col(key).eqNullSafe(F.col("_key"))).select(key, time_col, _mean(F.col("_ts"), F.col("_tc")).alias(out_col))
    raise ValueError("horizon must be 'timer' or 'end_of_input'")
