"""Windows and sessions on arrival time, kept as a table that every micro-batch brings up to date.

The table holds each window in mergeable parts, in stretches of time. A
micro-batch reads and rewrites only the stretches that its rows fall into. So a
row counts however far arrival steps back, and what lies further back costs
nothing. A row between two sessions joins them.

Each stretch has two folders that take turns, and a small index names the valid
ones. It is written last: a micro-batch that fails and runs again starts from the
same folders and counts no row twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.windows import Parts, join_pieces, join_stretches, session_pieces
from tidemark.streaming.batches import save_state, saved_state, start_batches

STRETCH_S = 600


class Windows(NamedTuple):
    """Rows per key and tumbling or sliding window; with ``gap``, per session that ends after more silence than that."""

    keys: list[str]
    aggs: dict[str, tuple[str, str | None]]
    size: str | None = None
    slide: str | None = None
    gap: str | None = None
    carry: str | None = None
    order: str = "seq"
    time_col: str = "ts"
    arrival: str = "arrival_time"

    @property
    def parts(self) -> Parts:
        return Parts(self.aggs, self.carry, self.order, self.time_col)

    def pieces(self, rows: DataFrame) -> DataFrame:
        if self.gap:
            return session_pieces(rows, self.keys, F.col(self.arrival), self.gap, self.parts, STRETCH_S)
        # The start alone stands for a window in the grouping: what is sorted and shuffled is narrower without its end.
        start = F.window(self.arrival, self.size, self.slide).getField("start")
        length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {self.size}"))
        stretch = F.floor(F.unix_micros("_start") / F.lit(STRETCH_S * 1_000_000)).cast("long")
        return rows.groupBy(*self.keys, start.alias("_start")).agg(*self.parts.made).select(
            *self.keys, stretch.alias("_cut"), "_start", F.timestamp_micros(F.unix_micros("_start") + length).alias("_end"), *self.parts.names)

    def merged(self, pieces: DataFrame) -> DataFrame:
        if self.gap:
            return join_pieces(pieces, [*self.keys, "_cut"], self.parts)
        return pieces.groupBy(*self.keys, "_cut", "_start", "_end").agg(*self.parts.merged)

    def results(self, pieces: DataFrame) -> DataFrame:
        if self.gap:
            return join_stretches(pieces, self.keys, self.gap, self.parts, STRETCH_S)
        return pieces.select(*self.keys, F.col("_start").alias("window_start"), F.col("_end").alias("window_end"),
                             *self.parts.results)


def _read(spark: SparkSession, job: str, slots: dict[int, int]) -> DataFrame:
    folders = [f"{job}/windows/_in={cut}/_slot={slot}" for cut, slot in slots.items()]
    return spark.read.parquet(*folders)


def update_windows(rows: DataFrame, job: str, windows: Windows, available_now: bool = True,
                   every: str = "0 seconds") -> StreamingQuery:
    """Keeps the table of ``windows`` under ``job`` up to date with a stream of rows."""

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        saved = saved_state(spark, f"{job}/index", batch_id)
        before = [] if saved is None else saved.collect()
        slots = {r.cut: r.slot for r in before}
        pieces = windows.pieces(batch).where("_cut IS NOT NULL").persist()
        touched = [r._cut for r in pieces.select("_cut").distinct().collect()]
        if held := {cut: slots[cut] for cut in touched if cut in slots}:
            merged = windows.merged(pieces.unionByName(_read(spark, job, held)))
        else:
            merged = pieces
        slots |= {cut: 1 - slots.get(cut, 1) for cut in touched}
        second = F.col("_cut").isin([cut for cut in touched if slots[cut]])
        merged.withColumn("_in", F.col("_cut")).withColumn("_slot", second.cast("int")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_in", "_slot").parquet(f"{job}/windows")
        clock = max((t for t in (*(r.clock for r in before), batch.agg(F.max(F.unix_micros(windows.arrival))).first()[0])
                     if t is not None), default=None)
        save_state(spark.createDataFrame([(batch_id, clock, *s) for s in slots.items()],
                                         "batch_id bigint, clock bigint, cut bigint, slot int"), f"{job}/index", batch_id)
        pieces.unpersist()

    return start_batches(rows, each, f"{job}/checkpoint", available_now, every)


def window_results(spark: SparkSession, job: str, windows: Windows, still_open: bool = True) -> DataFrame:
    """All windows so far, each once; without ``still_open`` only those that end by the latest arrival."""
    index = spark.read.parquet(f"{job}/index/*")
    latest = index.where(F.col("batch_id") == index.agg(F.max("batch_id")).first()[0]).collect()
    found = windows.results(_read(spark, job, {r.cut: r.slot for r in latest}))
    end = "session_end" if windows.gap else "window_end"
    return found if still_open else found.where(F.col(end) <= F.timestamp_micros(F.lit(latest[0].clock)))
