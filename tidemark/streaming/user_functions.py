"""User functions on streams: folds, aggregates and whole sessions that go on across micro-batches.

What the user's code has built up so far is carried to the next micro-batch as a
table (see :func:`tidemark.streaming.batches.save_state`), so a stop and restart at
any batch changes nothing. Rows must arrive in ascending order.

The ``*_results`` functions add what is still open to what was emitted, as if the
input ended there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import udfs
from tidemark.operators.clocks import flag_late
from tidemark.streaming.batches import batch_folder, last_batch, save_state, saved_state, start_batches
from tidemark.streaming.event_time import move_clock, stream_clock


def fold_stream(rows: DataFrame, job: str, key: str, reducer: Callable[[tuple, tuple], tuple], row_cols: list[str],
                order: str = "seq") -> StreamingQuery:
    """The running left fold of :func:`tidemark.operators.udfs.fold_by_key`, one accumulator per key for the whole stream.

    ``<job>/folded`` gets one row per input row.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(order, F.col(key).alias("_key"), *row_cols, F.lit(False).alias("_lead"))
        held = saved_state(batch.sparkSession, f"{job}/state", batch_id)
        # A key's accumulator comes before its new rows, as their seed.
        start = fresh if held is None else fresh.unionByName(held.withColumn("_lead", F.lit(True)))
        folded = udfs.fold_by_key(start, ["_key"], order, lambda acc, row: (*row[:2], *reducer(acc[2:], row[2:])),
                                  ["_key", "_lead", *row_cols]).persist()
        folded.where("NOT _lead").select(order, *row_cols).write.mode("overwrite").parquet(batch_folder(f"{job}/folded", batch_id))
        latest = folded.groupBy("_key").agg(F.max_by(F.struct(order, *row_cols), order).alias("_acc"))
        save_state(latest.select("_key", "_acc.*"), f"{job}/state", batch_id)
        folded.unpersist()

    return start_batches(rows, each, f"{job}/checkpoint")


def aggregate_stream(rows: DataFrame, job: str, key: str, value: str, agg: udfs.Aggregate, result: T.StructField,
                     size_s: int = 3) -> StreamingQuery:
    """A user aggregate per key and tumbling event-time window; a row whose window has closed is left out.

    Each window's accumulator waits until the clock reaches the window's end. Then its result is emitted once.
    """
    place = [key, "window_start_s"]

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = stream_clock(spark, job, batch_id)
        flagged = flag_late(batch.select("seq", key, "ts", value), size_s, since=before).persist()
        now = move_clock(flagged, job, batch_id, before)
        accumulators = udfs.accumulate(flagged.where(~F.col("late")), place, [value], agg)
        held = saved_state(spark, f"{job}/windows", batch_id)
        if held is not None:
            accumulators = accumulators.unionByName(held.where("NOT closed").drop("closed"))
        closed = F.coalesce(F.col("window_start_s") + size_s <= F.lit(now), F.lit(False))
        merged = save_state(udfs.merge_accumulators(accumulators, place, agg).withColumn("closed", closed), f"{job}/windows", batch_id)
        udfs.finish_accumulators(merged.where("closed").drop("closed"), place, agg, result) \
            .write.mode("overwrite").parquet(batch_folder(f"{job}/closed", batch_id))
        flagged.unpersist()

    return start_batches(rows, each, f"{job}/checkpoint")


def aggregate_results(spark: SparkSession, job: str, key: str, agg: udfs.Aggregate, result: T.StructField,
                      size_s: int = 3) -> DataFrame:
    """All windows of :func:`aggregate_stream`: those emitted and those still open."""
    still_open = saved_state(spark, f"{job}/windows", last_batch(spark, f"{job}/closed") + 1).where("NOT closed").drop("closed")
    found = spark.read.parquet(f"{job}/closed").drop("batch_id") \
        .unionByName(udfs.finish_accumulators(still_open, [key, "window_start_s"], agg, result))
    return found.select(key, F.timestamp_seconds("window_start_s").alias("window_start"),
                        F.timestamp_seconds(F.col("window_start_s") + size_s).alias("window_end"), result.name)


class SessionFunction:
    """A user function that gets each session of a key with all its rows, see :func:`tidemark.operators.udfs.window_apply`."""

    def __init__(self, keys: list[str], time_col: str, gap_s: float,
                 fn: Callable[[tuple, tuple, list[tuple]], Iterable[tuple]], row_cols: list[str], out_schema: T.StructType):
        self.keys, self.time_col, self.gap_s = keys, time_col, gap_s
        self.fn, self.row_cols, self.out_schema = fn, row_cols, out_schema

    def _apply(self, rows: DataFrame) -> DataFrame:
        return udfs.window_apply(rows, self.keys, self.time_col, self.gap_s, self.fn, self.row_cols, self.out_schema)

    def start(self, rows: DataFrame, job: str) -> StreamingQuery:
        """Calls the function once per session, when a row of any key comes after the session's end.

        Rows of open sessions are carried on. Rows must arrive in ascending time.
        """
        columns = list(dict.fromkeys([*self.keys, self.time_col, *self.row_cols]))

        def each(batch: DataFrame, batch_id: int) -> None:
            waiting = saved_state(batch.sparkSession, f"{job}/rows", batch_id)
            rows = batch.select(columns)
            if waiting is not None:
                rows = rows.unionByName(waiting.where("NOT closed").select(columns))
            rows = rows.persist()
            now = rows.agg(F.max(self.time_col)).first()[0]
            tagged = udfs.assign_sessions(rows, self.keys, self.time_col, self.gap_s, end_col="_session_end")
            closed = F.coalesce(F.col("_session_end") < F.lit(now), F.lit(False))
            tagged = save_state(tagged.select(*columns, closed.alias("closed")), f"{job}/rows", batch_id)
            self._apply(tagged.where("closed").select(columns)).write.mode("overwrite").parquet(batch_folder(f"{job}/closed", batch_id))
            rows.unpersist()

        return start_batches(rows, each, f"{job}/checkpoint")

    def results(self, spark: SparkSession, job: str) -> DataFrame:
        """What the function returned for closed sessions, and what it returns for those still open."""
        waiting = saved_state(spark, f"{job}/rows", last_batch(spark, f"{job}/closed") + 1)
        return spark.read.parquet(f"{job}/closed").drop("batch_id").unionByName(
            self._apply(waiting.where("NOT closed").drop("closed")))
