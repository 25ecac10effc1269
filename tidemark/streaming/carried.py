"""Keyed running state carried across micro-batches as a table, for hot keys on streams.

``applyInPandasWithState`` hands all of a key's rows in a micro-batch to one
Python call. Here each micro-batch is a plain DataFrame instead: the state
of the previous batch (one row per key: row count, running sum / min / max,
first time) is put in front of the batch as one leading row per key, and the
block-split running aggregate of :mod:`tidemark.operators.scan` computes the
batch's running values in parallel on the JVM, hot keys included. The new
state is the last running value of every key. Output goes to ``batch_id=<n>``
folders with overwrite, so a replayed batch rewrites the same files
(exactly-once together with the checkpointed source offsets).

Rows of each key must arrive in ascending ``order`` across micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ingest import LineFormat, parse_lines
from tidemark.operators.scan import DEFAULT_BLOCK_ROWS, running
from tidemark.streaming.batches import batch_folder, save_state, saved_state, start_batches

STATS = ("sum", "min", "max")


def carried_running(batch: DataFrame, state: DataFrame | None, key: str | list[str], value: str, order: str = "seq",
                    time_col: str = "ts", block_rows: int = DEFAULT_BLOCK_ROWS,
                    keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Running count, sum, min, max and first time per key over ``state`` followed by ``batch``.

    ``key`` is one column or several. Returns ``(rows, new_state)``: one row per
    batch row with the ``keep`` columns, ``_rows``, ``running_sum``,
    ``running_min``, ``running_max`` and ``_first_time``, and the state table
    ``(key, last_seq, rows, sum, min, max, first_time)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    real = batch.select(F.col(order), *keys, *keep, F.col(time_col), F.lit(1).cast("long").alias("_w"),
                        *[F.col(value).alias(f"_v_{s}") for s in STATS], F.lit(False).alias("_state"))
    rows = real
    if state is not None:
        # The key's last seq so far sorts before all of its rows in this batch.
        lead = state.select(F.col("last_seq").alias(order), *keys,
                            F.col("first_time").alias(time_col), F.col("rows").alias("_w"),
                            *[F.col(s).alias(f"_v_{s}") for s in STATS], F.lit(True).alias("_state"))
        rows = real.unionByName(lead, allowMissingColumns=True)
    aggs = {"_rows": ("sum", "_w"), "_first_time": ("first", time_col),
            **{f"running_{s}": (s, f"_v_{s}") for s in STATS}}
    done = running(rows, keys, order, aggs, block_rows=block_rows)
    last = F.max_by(F.struct("_rows", *[f"running_{s}" for s in STATS], "_first_time"), order)
    new_state = (done.groupBy(*keys).agg(last.alias("_last"), F.max(order).alias("last_seq"))
                 .select(*keys, "last_seq", F.col("_last._rows").alias("rows"),
                         *[F.col(f"_last.running_{s}").alias(s) for s in STATS],
                         F.col("_last._first_time").alias("first_time")))
    return done.where(~F.col("_state")), new_state


def _run(rows: DataFrame, emit, key: str, value: str, out_path: str, state_path: str, checkpoint: str,
         available_now: bool, block_rows: int) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = saved_state(spark, state_path, batch_id)
        done, new_state = carried_running(batch, state, key, value, block_rows=block_rows)
        emit(done).write.mode("overwrite").parquet(batch_folder(out_path, batch_id))
        save_state(new_state, state_path, batch_id)

    return start_batches(rows, each, checkpoint, available_now)


def rolling_sum_batches(rows: DataFrame, out_path: str, state_path: str, checkpoint: str,
                        key: str = "sensor_id", value: str = "temperature", available_now: bool = True,
                        block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Running sum per key, one output row per input row, with the row's own ts."""
    def emit(done: DataFrame) -> DataFrame:
        return done.select("seq", key, "ts", "running_sum")
    return _run(rows, emit, key, value, out_path, state_path, checkpoint, available_now, block_rows)


def count_trigger_batches(rows: DataFrame, out_path: str, state_path: str, checkpoint: str, n: int = 3,
                          key: str = "sensor_id", value: str = "temperature", available_now: bool = True,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """On every ``n``-th row of a key, its cumulative sum and first time."""
    def emit(done: DataFrame) -> DataFrame:
        return (done.where(F.col("_rows") % F.lit(n) == 0)
                .select(key, F.col("_rows").alias("k"), F.col("_first_time").alias("ts"),
                        F.col("running_sum").alias("total")))
    return _run(rows, emit, key, value, out_path, state_path, checkpoint, available_now, block_rows)


def count_window_step(batch: DataFrame, consumed: DataFrame | None, pending: DataFrame | None, key: str,
                      value: str, n: int = 3, order: str = "seq", time_col: str = "ts",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One micro-batch of tumbling ``n``-row windows per key.

    ``consumed`` is ``(key, consumed_seq, consumed)``: rows already in emitted
    runs; ``pending`` holds the rows of each key's incomplete run. Returns the last
    row of each complete run and all rows of the incomplete ones, with the ``run``,
    its number of rows ``_size``, its first time ``_first_time`` and its ``total``.
    """
    fresh = batch.select(order, key, time_col, value)
    rows = fresh if pending is None else fresh.unionByName(pending.select(order, key, time_col, value))
    rows = rows.withColumn("_w", F.lit(1).cast("long")).withColumn("_lead", F.lit(False))
    if consumed is not None:
        lead = consumed.select(F.col("consumed_seq").alias(order), key, F.lit(None).cast("long").alias(time_col),
                               F.lit(None).cast("double").alias(value), F.col("consumed").alias("_w"),
                               F.lit(True).alias("_lead"))
        rows = rows.unionByName(lead)
    numbered = running(rows, [key], order, {"_rn": ("sum", "_w")}, block_rows=block_rows).where(~F.col("_lead"))
    runs = numbered.withColumn("run", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long") + 1)
    # A run holds at most n rows, so this window never gathers more than n rows per group.
    of_run = Window.partitionBy(key, "run")
    sized = runs.select(order, key, time_col, value, "run", "_rn", F.count(F.lit(1)).over(of_run).alias("_size"),
                        F.min_by(time_col, order).over(of_run).alias("_first_time"), F.sum(value).over(of_run).alias("total"))
    return sized.where((F.col("_size") < F.lit(n)) | (F.col("_rn") % F.lit(n) == 0)).drop("_rn")


def count_window_batches(rows: DataFrame, out_path: str, state_path: str, checkpoint: str, n: int = 3,
                         key: str = "sensor_id", value: str = "temperature", available_now: bool = True,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Sums of disjoint runs of ``n`` rows per key on a stream; incomplete runs wait as pending rows."""
    consumed_path, pending_path = f"{state_path}/consumed", f"{state_path}/pending"

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        consumed = saved_state(spark, consumed_path, batch_id)
        pending = saved_state(spark, pending_path, batch_id)
        # The output and both parts of the state are taken from one pass over the batch, kept on disk meanwhile.
        runs = count_window_step(batch, consumed, pending, key, value, n, block_rows=block_rows).persist(StorageLevel.DISK_ONLY)
        complete = runs.where(F.col("_size") == F.lit(n))
        complete.select(key, "run", F.col("_first_time").alias("ts"), "total") \
            .write.mode("overwrite").parquet(batch_folder(out_path, batch_id))
        progress = complete.select(key, F.col("seq").alias("consumed_seq"), (F.col("run") * n).alias("consumed"))
        if consumed is not None:
            progress = progress.unionByName(consumed.select(key, "consumed_seq", "consumed"))
        save_state(progress.groupBy(key).agg(F.max("consumed_seq").alias("consumed_seq"), F.max("consumed").alias("consumed")),
                   consumed_path, batch_id)
        save_state(runs.where(F.col("_size") < F.lit(n)).select("seq", key, "ts", value), pending_path, batch_id)
        runs.unpersist()

    return start_batches(rows, each, checkpoint, available_now)


def line_job_batches(lines: DataFrame, fmt: LineFormat, job: str, key: str | list[str], value: str, time_col: str,
                     emit: Callable[[DataFrame], dict[str, DataFrame]], available_now: bool = True,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> StreamingQuery:
    """Running values per key over arriving raw lines; bad lines go to ``<job>/quarantine``.

    ``emit`` gets the rows of :func:`carried_running` with all parsed columns
    and returns what to append, by the name of the folder under ``job``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_lines(batch, fmt)
        parsed.bad.write.mode("overwrite").parquet(batch_folder(f"{job}/quarantine", batch_id))
        rows = parsed.good.withColumn("_time", F.col(time_col)).withColumn("_value", F.col(value).cast("double"))
        keys = [key] if isinstance(key, str) else key
        keep = tuple(c for c in parsed.good.columns if c not in ("seq", *keys))
        done, new_state = carried_running(rows, saved_state(batch.sparkSession, f"{job}/state", batch_id), key, "_value",
                                          time_col="_time", block_rows=block_rows, keep=keep)
        save_state(new_state, f"{job}/state", batch_id)
        done = done.persist()
        for name, output in emit(done).items():
            output.write.mode("overwrite").parquet(batch_folder(f"{job}/{name}", batch_id))
        done.unpersist()
        batch.unpersist()

    return start_batches(lines, each, f"{job}/checkpoint", available_now)
