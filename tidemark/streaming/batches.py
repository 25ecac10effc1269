"""Per-micro-batch streaming logic with ``foreachBatch``.

Each micro-batch is an ordinary DataFrame, so the batch operators run on it
in parallel. Outputs go to ``<path>/batch_id=<n>`` with overwrite: if a batch
is replayed after a failure it rewrites the same folder, which makes the
output exactly-once together with the checkpointed source offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ingest import LineFormat, parse_lines
from tidemark.operators.rolling import sliding_count_all


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_folder(path: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def last_batch(spark: SparkSession, path: str) -> int:
    """The number of the latest micro-batch with a folder under ``path``; only names are listed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folders = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [f.getPath().getName() for f in folders]
    return max(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def save_state(table: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Keeps ``table`` for the next micro-batch and returns the written copy.

    Two folders take turns: a batch that is run again after a failure still
    finds what the batch before it left, and older state takes no space.
    """
    slot = f"{path}/{batch_id % 2}"
    table.write.mode("overwrite").parquet(slot)
    return table.sparkSession.read.schema(table.schema).parquet(slot)


def saved_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the micro-batch before ``batch_id`` kept under ``path``; None for the first one."""
    return spark.read.parquet(f"{path}/{(batch_id - 1) % 2}") if batch_id else None


def start_batches(rows: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, every: str = "0 seconds") -> StreamingQuery:
    """Runs ``each(batch, batch_id)`` per micro-batch: over what is there now, or ``every`` so often until stopped."""
    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def ingest_stream(lines: DataFrame, fmt: LineFormat, typed_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving lines; append typed rows and quarantined lines, one folder per micro-batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_lines(batch, fmt)
        parsed.good.write.mode("overwrite").parquet(batch_folder(typed_path, batch_id))
        parsed.bad.write.mode("overwrite").parquet(batch_folder(quarantine_path, batch_id))
        batch.unpersist()

    return start_batches(lines, each, checkpoint, available_now)


def sliding_all_stream(rows: DataFrame, value: str, out_path: str, state_path: str, checkpoint: str,
                       size: int = 3, order: str = "seq", carry: tuple[str, ...] = ("ts", "car_id"),
                       out_col: str = "value_sum", available_now: bool = True) -> StreamingQuery:
    """Unkeyed sliding count window on a stream in ascending ``order``.

    The last ``size - 1`` rows of each micro-batch are kept in a small state
    table, so windows that straddle micro-batches see the rows before them.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = batch.select(order, value, *carry)
        saved = saved_state(spark, state_path, batch_id)
        tail = None if saved is None else saved.select(order, value, *carry)
        combined = current if tail is None else current.unionByName(tail)
        combined = combined.persist()
        result = sliding_count_all(combined, value, size=size, order=order, carry=carry, out_col=out_col)
        if tail is not None:
            tail_max = tail.agg(F.max(order)).first()[0]
            result = result.where(F.col(order) > F.lit(tail_max))
        result.write.mode("overwrite").parquet(batch_folder(out_path, batch_id))
        # The carried state is exactly the last size - 1 rows: a top-k is the feature here.
        save_state(combined.orderBy(F.col(order).desc()).limit(size - 1), state_path, batch_id)
        combined.unpersist()

    return start_batches(rows, each, checkpoint, available_now)


def fan_out_stream(rows: DataFrame, targets: dict[str, tuple[list[str], str]], checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Write several projections of one stream, computed once per micro-batch.

    ``targets`` maps a name to ``(columns, path)``; each micro-batch is
    cached once and written as headerless CSV lines to
    ``<path>/batch_id=<n>`` for every target.
    """
    from tidemark.sinks.files import write_csv_lines

    paths = [path for _, path in targets.values()]
    if len(set(paths)) != len(paths):
        raise ValueError("fan-out targets must have distinct paths")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for columns, path in targets.values():
            write_csv_lines(batch, columns, batch_folder(path, batch_id), mode="overwrite")
        batch.unpersist()

    return start_batches(rows, each, checkpoint, available_now)
