"""Time windows (tumbling and sliding) and sessions, on event time or arrival time.

Windows are half-open ``[start, end)`` and aligned to the epoch. Every
function groups by the key plus Spark's own ``window`` / ``session_window``
expression. Windows are aggregated in part before the shuffle, and sliding
windows are planned as one ``Expand``. Results carry ``window_start`` and
``window_end`` (``session_start`` / ``session_end`` for sessions).

``carry`` picks the row that supplies ``time_col`` in the output: ``"first"``
is the lowest ``order`` row of the window, ``"last"`` the highest, ``None``
leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "avg": F.avg,
    "count": F.count,
}


def _agg(kind: str, value: str) -> Column:
    if kind == "rows":
        return F.count(F.lit(1))
    return _AGGS[kind](value)


def _carry(carry: str | None, time_col: str, order: str) -> list[Column]:
    if carry is None:
        return []
    if carry == "first":
        return [F.min_by(time_col, order).alias(time_col)]
    if carry == "last":
        return [F.max_by(time_col, order).alias(time_col)]
    raise ValueError("carry must be 'first', 'last' or None")


def window_aggregate(df: DataFrame, keys: list[str], time: Column, size: str, aggs: dict[str, tuple[str, str]],
                     slide: str | None = None, carry: str | None = "first", order: str = "seq",
                     time_col: str = "ts") -> DataFrame:
    """Aggregate each key's rows per tumbling (or, with ``slide``, sliding) window of ``time``."""
    win = F.window(time, size, slide) if slide else F.window(time, size)
    grouped = df.groupBy(*keys, win.alias("_w")).agg(
        *_carry(carry, time_col, order), *[_agg(k, v).alias(n) for n, (k, v) in aggs.items()])
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          *([time_col] if carry else []), *aggs.keys())


# A result is put together from parts: (name suffix, how a part is made, how parts are merged).
_PARTS = {
    "min": [("", F.min, F.min)],
    "max": [("", F.max, F.max)],
    "sum": [("", F.sum, F.sum)],
    "count": [("", F.count, F.sum)],
    "rows": [("", lambda _: F.count(F.lit(1)), F.sum)],
    "avg": [("_sum", F.sum, F.sum), ("_n", F.count, F.sum)],
}


class Parts:
    """Aggregates of a window in parts that can be merged, and the results they give."""

    def __init__(self, aggs: dict[str, tuple[str, str | Column | None]], carry: str | None = "first", order: str = "seq",
                 time_col: str = "ts"):
        if carry not in ("first", "last", None):
            raise ValueError("carry must be 'first', 'last' or None")
        parts = [(f"_part_{name}{suffix}", make(column), merge) for name, (kind, column) in aggs.items()
                 for suffix, make, merge in _PARTS[kind]]
        if carry:
            pick = F.min if carry == "first" else F.max
            parts.append(("_carried", pick(F.struct(order, time_col)), pick))
        self.names = [name for name, _, _ in parts]
        self.made = [made.alias(name) for name, made, _ in parts]
        self.merged = [merge(name).alias(name) for name, _, merge in parts]
        self.results = [F.col(f"_carried.{time_col}").alias(time_col)] if carry else []
        self.results += [F.try_divide(f"_part_{name}_sum", f"_part_{name}_n").alias(name) if kind == "avg"
                         else F.col(f"_part_{name}").alias(name) for name, (kind, _) in aggs.items()]


def session_pieces(df: DataFrame, keys: list[str], time: Column, gap: str, parts: Parts, cut_s: int) -> DataFrame:
    """``keys, _cut, _start, _end`` and the parts of each session inside a stretch of ``cut_s`` seconds."""
    cut = F.floor(F.unix_micros(time) / F.lit(cut_s * 1_000_000)).cast("long")
    return df.groupBy(*keys, cut.alias("_cut"), F.session_window(time, gap).alias("_s")).agg(*parts.made).select(
        *keys, "_cut", F.col("_s.start").alias("_start"), F.col("_s.end").alias("_end"), *parts.names)


def join_pieces(pieces: DataFrame, group: list[str], parts: Parts) -> DataFrame:
    """``group, _start, _end`` and the parts, with pieces that overlap or touch made one."""
    earlier = Window.partitionBy(*group).orderBy("_start", "_end")
    starts = F.coalesce(F.col("_start") > F.max("_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return pieces.withColumn("_new", starts.cast("long")) \
        .withColumn("_id", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*group, "_id").agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), *parts.merged).drop("_id")


def join_stretches(pieces: DataFrame, keys: list[str], gap: str, parts: Parts, cut_s: int) -> DataFrame:
    """Whole sessions from :func:`session_pieces`; only a stretch's first and last one can go on in another."""
    opens, closes = (F.timestamp_seconds((F.col("_cut") + i) * cut_s) for i in (0, 1))
    at_edge = (F.col("_start") < opens + F.expr(f"INTERVAL {gap}")) | (F.col("_end") >= closes)
    whole = join_pieces(pieces.withColumn("_group", F.when(~at_edge, F.col("_cut"))), [*keys, "_group"], parts)
    return whole.select(*keys, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"), *parts.results)


def session_aggregate(df: DataFrame, keys: list[str], time: Column, gap: str,
                      aggs: dict[str, tuple[str, str | Column | None]], carry: str | None = "first",
                      order: str = "seq", time_col: str = "ts", cut_s: int = 600) -> DataFrame:
    """Aggregate each key's rows per session: a new session starts after more than ``gap`` of silence.

    Two rows exactly ``gap`` apart stay in one session. ``session_end`` is the
    last row's time plus the gap.

    Sessions are first built inside stretches of ``cut_s`` seconds, so a busy
    key is shared out over many tasks. Only the first and last session of a
    stretch can go on in another one; those few meet in one task per key.
    """
    parts = Parts(aggs, carry, order, time_col)
    return join_stretches(session_pieces(df, keys, time, gap, parts, cut_s), keys, gap, parts, cut_s)
