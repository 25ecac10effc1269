"""What a fleet is doing now, from arriving lines: each car's latest reading, and cars that have fallen silent.

Both jobs carry one row per car from one micro-batch to the next. Lines must arrive
in ascending ``seq``. Bad lines go to ``<job>/quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ingest import CAR_LINE, parse_lines
from tidemark.operators.scan import running
from tidemark.streaming.batches import batch_folder, last_batch, save_state, saved_state, start_batches


def _quarantine(lines: DataFrame, job: str, batch_id: int) -> DataFrame:
    parsed = parse_lines(lines, CAR_LINE)
    parsed.bad.write.mode("overwrite").parquet(batch_folder(f"{job}/quarantine", batch_id))
    return parsed.good


def keep_fleet_state(lines: DataFrame, job: str) -> StreamingQuery:
    """Keeps a table with each car's reading of the largest ``ts``, and how many of its readings came late."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _quarantine(batch, job, batch_id).select(
            "car_id", "seq", "ts", "value", F.lit(1).cast("long").alias("readings"), F.lit(0).cast("long").alias("late_readings"))
        held = saved_state(batch.sparkSession, f"{job}/cars", batch_id)
        # A car's state stands before its new lines. Its latest reading has the largest time so far.
        rows = new.withColumn("at", F.col("seq"))
        if held is not None:
            rows = rows.unionByName(held.withColumn("at", F.lit(-(1 << 62))))
        known = running(rows, ["car_id"], "at", {"latest_ts": ("max", "ts")}, exclusive=True)
        latest = F.max(F.struct("ts", "seq", "value")).alias("latest")
        cars = known.groupBy("car_id").agg(latest, F.sum("readings").alias("readings"), F.sum(
            F.col("late_readings") + F.coalesce(F.col("ts") < F.col("latest_ts"), F.lit(False)).cast("long")).alias("late_readings"))
        save_state(cars.select("car_id", "latest.seq", "latest.ts", "latest.value", "readings", "late_readings"), f"{job}/cars", batch_id)
        batch.unpersist()

    return start_batches(lines, each, f"{job}/checkpoint")


def fleet_state(spark: SparkSession, job: str) -> DataFrame:
    """The table of :func:`keep_fleet_state` after the latest micro-batch."""
    return saved_state(spark, f"{job}/cars", last_batch(spark, f"{job}/quarantine") + 1)


def _next_clock(clocks: DataFrame, due: DataFrame) -> DataFrame:
    """``due, alerted`` per time in ``due``: the first value of ``clocks(clock)`` after it."""
    points = clocks.select(F.col("clock").alias("due"), "clock").unionByName(due.withColumn("clock", F.lit(None).cast("long"))) \
        .groupBy("due").agg(F.min("clock").alias("clock")).withColumn("back", -F.col("due"))
    return running(points, [], "back", {"alerted": ("min", "clock")}, exclusive=True).select("due", "alerted")


def watch_silent_cars(lines: DataFrame, job: str, silence_s: int = 120) -> StreamingQuery:
    """Alerts once the feed has gone on for more than ``silence_s`` seconds since a car was last heard.

    The clock is the latest arrival of any line so far. ``<job>/alerts`` gets a row
    while the car is silent, and ``<job>/returns`` one when it is back.
    """
    silence = silence_s * 1_000_000

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        saved = saved_state(spark, f"{job}/clock", batch_id)
        before = None if saved is None else saved.first()["now"]
        timed = running(batch.withColumn("arrival", F.unix_micros("arrival_time")), [], "seq", {"clock": ("max", "arrival")}) \
            .withColumn("clock", F.greatest("clock", F.lit(before).cast("long"))).persist()
        now = timed.agg(F.max("clock")).first()[0]
        clocks = timed.select("clock").distinct()

        heard = _quarantine(timed, job, batch_id).select("car_id", "seq").join(timed.select("seq", "clock"), "seq") \
            .withColumn("alerted", F.lit(False))
        held = saved_state(spark, f"{job}/heard", batch_id)
        if held is not None:
            heard = heard.unionByName(held)
        # The clock never goes back, so the largest value before a line is the car's last one.
        steps = running(heard, ["car_id"], "seq", {"since": ("max", "clock")}, exclusive=True).persist()
        back = steps.where(F.col("clock") - F.col("since") > silence).select("car_id", "since", F.col("clock").alias("back"))
        last = steps.groupBy("car_id").agg(F.max("seq").alias("seq"), F.max("clock").alias("clock"), F.max_by("alerted", "seq").alias("alerted"))
        last = last.withColumn("silent", F.lit(now) - F.col("clock") > silence).persist()
        known = steps.where("alerted").select("car_id", F.col("clock").alias("since"))
        silences = back.select("car_id", "since").union(last.where("silent").select("car_id", "clock")) \
            .join(known, ["car_id", "since"], "left_anti").withColumn("due", F.col("since") + silence)
        silences.join(_next_clock(clocks, silences.select("due").distinct()), "due").select("car_id", "since", "alerted") \
            .write.mode("overwrite").parquet(batch_folder(f"{job}/alerts", batch_id))
        back.write.mode("overwrite").parquet(batch_folder(f"{job}/returns", batch_id))
        save_state(last.select("car_id", "seq", "clock", F.col("silent").alias("alerted")), f"{job}/heard", batch_id)
        save_state(spark.createDataFrame([(now,)], "now bigint"), f"{job}/clock", batch_id)
        for table in (timed, steps, last):
            table.unpersist()

    return start_batches(lines, each, f"{job}/checkpoint")


def silent_cars(spark: SparkSession, job: str) -> DataFrame:
    """All silences of :func:`watch_silent_cars`; ``back_at`` is null while a car is silent."""
    alerts, returns = (spark.read.parquet(f"{job}/{name}").drop("batch_id") for name in ("alerts", "returns"))
    return alerts.join(returns, ["car_id", "since"], "left").select("car_id", *(
        F.timestamp_micros(c).alias(name) for c, name in (("since", "silent_since"), ("alerted", "alerted_at"), ("back", "back_at"))))
