"""Clocks: event time, the bounded-delay watermark, late-data rules and closed windows.

The watermark tracks progress over the whole feed (all keys together): after
a row it stands at the largest event time seen so far minus the delay. On a
batch table that is a running maximum over ``seq``; it is computed with the
parallel prefix scan, never in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BLOCK_ROWS, running


# Years 1 to 9999 in epoch seconds.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def is_possible_time(seconds: str = "ts") -> Column:
    """Whether a timestamp can hold this epoch second; one that cannot would also end the watermark for good."""
    return F.coalesce(F.col(seconds).between(FIRST_SECOND, LAST_SECOND), F.lit(False))


def with_event_time(df: DataFrame, ts_col: str = "ts", out_col: str = "event_time",
                    unit: str = "s") -> DataFrame:
    """Add an event-time timestamp from an epoch number in seconds (``s``) or milliseconds (``ms``)."""
    if unit == "s":
        return df.withColumn(out_col, F.timestamp_seconds(F.col(ts_col)))
    if unit == "ms":
        return df.withColumn(out_col, F.timestamp_millis(F.col(ts_col)))
    raise ValueError("unit must be 's' or 'ms'")


def with_arrival_time(df: DataFrame, how: str = "paced", out_col: str = "arrival_time",
                      start=None, step_ms: int = 500, order: str = "seq", source: str | None = None) -> DataFrame:
    """Stamp each row with the time it arrived, for processing-time windows.

    * ``"paced"``: ``start + (order - 1) * step_ms``, a replay at a fixed rate,
      which makes arrival windows reproducible;
    * ``"column"``: copy an existing timestamp column ``source``;
    * ``"now"``: the wall clock when the query runs.
    """
    if how == "paced":
        start_us = 0 if start is None else int(start.timestamp() * 1_000_000)
        stamp = F.timestamp_micros(F.lit(start_us) + (F.col(order) - 1) * F.lit(step_ms * 1000))
    elif how == "column":
        stamp = F.col(source)
    elif how == "now":
        stamp = F.current_timestamp()
    else:
        raise ValueError("how must be 'paced', 'column' or 'now'")
    return df.withColumn(out_col, stamp)


def ntz_as_utc(col: Column) -> Column:
    """A TIMESTAMP_NTZ wall-clock value read as UTC, independent of the session time zone."""
    return F.make_timestamp(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                            F.minute(col), F.extract(F.lit("SECOND"), col), F.lit("UTC"))


def watermark_trace(df: DataFrame, time_col: str = "ts", order: str = "seq", delay_s: int = 0,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per row: the largest event time so far and the watermark in epoch milliseconds.

    ``watermark_ms = max_ts * 1000 - delay - 1``, the bounded out-of-orderness rule.
    """
    out = running(df.select(order, time_col), [], order, {"max_ts": ("max", time_col)},
                  block_rows=block_rows)
    return out.select(order, "max_ts",
                      (F.col("max_ts") * 1000 - F.lit(delay_s * 1000) - 1).alias("watermark_ms"))


def flag_late(df: DataFrame, size_s: int, delay_s: int = 0, time_col: str = "ts", order: str = "seq",
              block_rows: int = DEFAULT_BLOCK_ROWS, since: int | None = None) -> DataFrame:
    """Add ``window_start_s``, ``prior_max_ts`` and ``late`` to every row.

    ``prior_max_ts`` is the largest event time among rows with a lower
    ``order``. A row is late when its tumbling window ``[s, s + size)`` ends
    at or before ``prior_max_ts - delay``: the watermark had already closed
    that window. A row behind the watermark whose window is still open is kept.
    ``since`` is the largest event time of earlier input, if ``df`` continues one.
    """
    out = running(df, [], order, {"prior_max_ts": ("max", time_col)}, exclusive=True,
                  block_rows=block_rows)
    if since is not None:
        out = out.withColumn("prior_max_ts", F.greatest("prior_max_ts", F.lit(since)))
    start = F.floor(F.col(time_col) / F.lit(size_s)).cast("long") * F.lit(size_s)
    return (out.withColumn("window_start_s", start)
            .withColumn("late", F.coalesce(
                (F.col("window_start_s") + F.lit(size_s)) <= (F.col("prior_max_ts") - F.lit(delay_s)),
                F.lit(False))))


def drop_late(df: DataFrame, size_s: int, delay_s: int = 0, time_col: str = "ts", order: str = "seq",
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows an event-time window would still accept, unchanged."""
    flagged = flag_late(df, size_s, delay_s, time_col, order, block_rows)
    return flagged.where(~F.col("late")).select(*df.columns)


def late_report(df: DataFrame, size_s: int, delay_s: int = 0, key: str = "sensor_id",
                time_col: str = "ts", order: str = "seq",
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows dropped as late, with their window and how far behind the maximum they were."""
    flagged = flag_late(df.select(order, key, time_col), size_s, delay_s, time_col, order, block_rows)
    return (flagged.where(F.col("late"))
            .select(order, key, time_col,
                    F.timestamp_seconds("window_start_s").alias("window_start"),
                    "prior_max_ts",
                    (F.col("prior_max_ts") - F.col(time_col)).alias("behind_s")))


def closed_only(windows: DataFrame, as_of, end_col: str = "window_end") -> DataFrame:
    """Windows that had closed by ``as_of`` (``end <= as_of``), as a bounded processing-time source emits."""
    return windows.where(F.col(end_col) <= F.lit(as_of))


def latest_time(df: DataFrame, time_col: str):
    """The largest value of ``time_col``: one partially aggregated scalar."""
    return df.agg(F.max(time_col).alias("m")).first()["m"]
