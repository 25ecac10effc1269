"""Event-time windows and timers on streams, decided reading by reading.

The clock stands at the largest event time of all rows with a lower ``seq``,
so a row is late, and a timer due, at the same row however the stream is cut
into micro-batches. Each micro-batch runs as an ordinary DataFrame; open
windows, pending timers and running totals are carried to the next one as small
tables (see :func:`tidemark.streaming.batches.save_state`).

Nothing has to mark the end of the input: the ``*_results`` functions add what
is still open to what was emitted, as if the input ended there, and a later run
goes on from the checkpoint.

Rows must arrive in ascending ``seq``; event times are whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.clocks import flag_late, latest_time
from tidemark.operators.scan import DEFAULT_BLOCK_ROWS, running
from tidemark.streaming.batches import batch_folder, last_batch, save_state, saved_state, start_batches


def stream_clock(spark: SparkSession, job: str, batch_id: int) -> int | None:
    """The largest event time before micro-batch ``batch_id``."""
    saved = saved_state(spark, f"{job}/clock", batch_id)
    return None if saved is None else saved.first()["now"]


def move_clock(batch: DataFrame, job: str, batch_id: int, before: int | None) -> int | None:
    """The largest event time up to and with micro-batch ``batch_id``, kept for the next one."""
    times = [t for t in (before, latest_time(batch, "ts")) if t is not None]
    now = max(times, default=None)
    save_state(batch.sparkSession.createDataFrame([(now,)], "now bigint"), f"{job}/clock", batch_id)
    return now


def window_minimums(rows: DataFrame, job: str, key: str = "sensor_id", value: str = "temperature", size_s: int = 3,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Minimum per key and tumbling event-time window, with the late rows as a side output.

    A window is emitted once, when the clock reaches its end. A row whose window
    has closed by then goes to the late rows; every other row counts.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = stream_clock(spark, job, batch_id)
        flagged = flag_late(batch.select("seq", key, "ts", value), size_s, block_rows=block_rows, since=before).persist()
        flagged.where("late").select(
            "seq", key, "ts", value, F.timestamp_seconds("window_start_s").alias("window_start"),
            (F.col("prior_max_ts") - F.col("ts")).alias("behind_s")) \
            .write.mode("overwrite").parquet(batch_folder(f"{job}/late", batch_id))
        now = move_clock(flagged, job, batch_id, before)

        windows = flagged.where(~F.col("late")).select(
            key, "window_start_s", F.struct("seq", "ts").alias("first"), F.col(value).alias("least"))
        held = saved_state(spark, f"{job}/windows", batch_id)
        if held is not None:
            windows = windows.unionByName(held.where(~F.col("closed")).drop("closed"))
        merged = windows.groupBy(key, "window_start_s").agg(F.min("first").alias("first"), F.min("least").alias("least"))
        closed = F.coalesce(F.col("window_start_s") + size_s <= F.lit(now), F.lit(False))
        merged = save_state(merged.withColumn("closed", closed), f"{job}/windows", batch_id)
        merged.where("closed").drop("closed").write.mode("overwrite").parquet(batch_folder(f"{job}/closed", batch_id))
        flagged.unpersist()

    return start_batches(rows, each, f"{job}/checkpoint")


def window_results(spark: SparkSession, job: str, key: str = "sensor_id", out_col: str = "min_temperature",
                   size_s: int = 3) -> DataFrame:
    """All windows of :func:`window_minimums`: those emitted and those still open."""
    still_open = saved_state(spark, f"{job}/windows", last_batch(spark, f"{job}/closed") + 1).where(~F.col("closed"))
    found = spark.read.parquet(f"{job}/closed").drop("batch_id").unionByName(still_open.drop("closed"))
    return found.select(key, F.timestamp_seconds("window_start_s").alias("window_start"),
                        F.timestamp_seconds(F.col("window_start_s") + size_s).alias("window_end"),
                        F.col("first.ts").alias("ts"), F.col("least").alias(out_col))


def late_rows(spark: SparkSession, job: str) -> DataFrame:
    """The side output of :func:`window_minimums`."""
    return spark.read.parquet(f"{job}/late").drop("batch_id")


def _fire_rows(batch: DataFrame, times: DataFrame, before: int | None, block_rows: int) -> DataFrame:
    """``(due, fire_seq)`` per time in ``times(due)``: the first row with a later event time, or null.

    ``fire_seq`` lies below every ``seq`` of the batch when the clock was past the time before it.
    """
    first = batch.groupBy(F.col("ts").alias("due")).agg(F.min("seq").alias("first_seq"))
    if before is not None:
        first = first.unionByName(batch.sparkSession.createDataFrame([(before, -(1 << 62))], first.schema))
    points = first.unionByName(times.withColumn("first_seq", F.lit(None).cast("long"))) \
        .groupBy("due").agg(F.min("first_seq").alias("first_seq")).withColumn("back", -F.col("due"))
    return running(points, [], "back", {"fire_seq": ("min", "first_seq")}, exclusive=True,
                   block_rows=block_rows).select("due", "fire_seq")


def timer_means(rows: DataFrame, job: str, key: str = "sensor_id", value: str = "temperature", delay_s: int = 3,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """The key's running mean whenever a timer fires, ``delay_s`` after each of its event times.

    A timer fires at the first row, of any key, that is later than it, with the
    key's mean up to that row. Timers of one key and time are one. A row whose
    timer the clock has already passed sets none. So a key never has more than
    ``delay_s + 1`` pending timers.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = stream_clock(spark, job, batch_id)
        batch = batch.select("seq", key, "ts", value).persist()
        move_clock(batch, job, batch_id, before)

        timers = batch.select(key, "ts", F.col("seq").alias("set_seq"))
        held = saved_state(spark, f"{job}/timers", batch_id)
        if held is not None:
            timers = timers.unionByName(held.where("fire_seq IS NULL").select(timers.columns))
        timers = timers.groupBy(key, "ts").agg(F.min("set_seq").alias("set_seq")) \
            .withColumn("due", F.col("ts") + delay_s)
        fired_at = _fire_rows(batch, timers.select("due").distinct(), before, block_rows)
        timers = save_state(timers.join(fired_at, "due").where("fire_seq IS NULL OR set_seq < fire_seq"),
                            f"{job}/timers", batch_id)

        # A timer reads the totals just after the row at which it fires.
        readings = batch.select(key, (F.col("seq") * 2).alias("at"), F.col(value).alias("total"),
                                F.col(value).isNotNull().cast("long").alias("n"))
        totals = saved_state(spark, f"{job}/totals", batch_id)
        if totals is not None:
            readings = readings.unionByName(totals)
        fired = timers.where("fire_seq IS NOT NULL").groupBy(key, (F.col("fire_seq") * 2 + 1).alias("at")) \
            .agg(F.collect_list("ts").alias("times"))
        means = running(readings.unionByName(fired, allowMissingColumns=True), [key], "at",
                        {"sum": ("sum", "total"), "count": ("sum", "n")}, block_rows=block_rows)
        means.where("times IS NOT NULL").select(key, F.explode("times").alias("ts"), "sum", "count") \
            .write.mode("overwrite").parquet(batch_folder(f"{job}/fired", batch_id))
        save_state(readings.groupBy(key).agg(F.max("at").alias("at"), F.sum("total").alias("total"), F.sum("n").alias("n")),
                   f"{job}/totals", batch_id)
        batch.unpersist()

    return start_batches(rows, each, f"{job}/checkpoint")


def timer_results(spark: SparkSession, job: str, key: str = "sensor_id", out_col: str = "avg_temperature",
                  delay_s: int = 3) -> DataFrame:
    """All timers of :func:`timer_means`; those still pending fire with the key's mean so far."""
    after = last_batch(spark, f"{job}/fired") + 1
    totals = saved_state(spark, f"{job}/totals", after).select(
        F.col(key).alias("of"), F.col("total").alias("sum"), F.col("n").alias("count"))
    pending = saved_state(spark, f"{job}/timers", after).where("fire_seq IS NULL") \
        .join(totals, F.col(key).eqNullSafe(F.col("of"))).select(key, "ts", "sum", "count")
    fired = spark.read.parquet(f"{job}/fired").drop("batch_id").unionByName(pending)
    return fired.select(key, "ts", (F.col("ts") + delay_s).alias("fire_ts"),
                        F.try_divide("sum", "count").alias(out_col))
