"""Rolling aggregates and count windows over each key's rows in arrival order.

All of them are built on :func:`tidemark.operators.scan.running`, so a key
that holds a large share of the feed is split across tasks.

``carry`` says which row the non-aggregated time comes from: ``"last"`` is the
current row, ``"first"`` is the key's first-arrived row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_BLOCK_ROWS, assign_blocks, running

_STAT_NAMES = {"sum": "running_sum", "min": "running_min", "max": "running_max"}


def rolling(df: DataFrame, key: str, value: str, stats: list[str], carry: str = "last",
            order: str = "seq", time_col: str = "ts", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per input row with running ``sum`` / ``min`` / ``max`` of ``value`` per ``key``.

    Output columns: ``order``, ``key``, ``time_col`` and ``running_<stat>`` for
    each requested stat. Nulls are skipped (only nulls give null); NaN ranks
    above every number, so it poisons sums and maxima but is a minimum only
    when nothing else has arrived.
    """
    if carry not in ("first", "last"):
        raise ValueError("carry must be 'first' or 'last'")
    aggs = {_STAT_NAMES[s]: (s, value) for s in stats}
    if carry == "first":
        aggs["_first_time"] = ("first", time_col)
    out = running(df.select(order, key, time_col, value), [key], order, aggs, block_rows=block_rows)
    time = F.col("_first_time") if carry == "first" else F.col(time_col)
    return out.select(order, key, time.alias(time_col), *[_STAT_NAMES[s] for s in stats])


def count_trigger(df: DataFrame, key: str, value: str, n: int = 3, order: str = "seq",
                  time_col: str = "ts", count_col: str = "k",
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """On every ``n``-th row of a key, the sum of all its rows so far (never resets).

    ``ts`` comes from the key's first row. Rows with a null value still count.
    """
    out = running(df.select(order, key, time_col, value), [key], order,
                  {"_k": ("rows", None), "total": ("sum", value), "_first_time": ("first", time_col)},
                  block_rows=block_rows)
    return (out.where(F.col("_k") % F.lit(n) == 0)
            .select(key, F.col("_k").alias(count_col), F.col("_first_time").alias(time_col), "total"))


def count_window(df: DataFrame, key: str, value: str, n: int = 3, order: str = "seq",
                 time_col: str = "ts", run_col: str = "run",
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sums of disjoint runs of ``n`` rows per key; an incomplete last run is withheld.

    The run number comes from a running row count, then each run (``n`` rows)
    is its own small group, so no task ever holds a whole key.
    """
    numbered = running(df.select(order, key, time_col, value), [key], order,
                       {"_rn": ("rows", None)}, block_rows=block_rows)
    runs = numbered.withColumn(run_col, F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long") + 1)
    return (runs.groupBy(key, run_col)
            .agg(F.count(F.lit(1)).alias("_size"), F.min_by(time_col, order).alias(time_col),
                 F.sum(value).alias("total"))
            .where(F.col("_size") == F.lit(n))
            .select(key, run_col, time_col, "total"))


def sliding_count_all(df: DataFrame, value: str, size: int = 3, order: str = "seq",
                      carry: tuple[str, ...] = ("ts", "car_id"), out_col: str = "value_sum",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Unkeyed: after each row, the sum over it and the ``size - 1`` rows before it.

    Rows are cut into contiguous ``order`` blocks and each block runs a
    ``rowsBetween(-(size - 1), 0)`` window in parallel, which is final for every
    row at position ``size`` or later in its block. Only the first and last
    ``size - 1`` rows of each block (a table bounded by the number of blocks)
    are windowed again in global order; that fixes the rows whose window
    reaches into earlier blocks, since all of their predecessors are among
    those rows. One shuffle of the data, no single task with row-level data.
    The first partial windows are emitted too; carried columns come from the
    window's oldest row.
    """
    blocks = assign_blocks(df.select(order, value, *carry), [], order, block_rows)
    tagged, block = blocks.tagged, blocks.block
    frame = Window.partitionBy(block).orderBy(order).rowsBetween(-(size - 1), 0)
    forward = Window.partitionBy(block).orderBy(order)
    backward = Window.partitionBy(block).orderBy(F.col(order).desc())
    windowed = tagged.select(
        order, value, *carry,
        F.row_number().over(forward).alias("_pos"), F.row_number().over(backward).alias("_rpos"),
        F.sum(value).over(frame).alias(out_col), *[F.first(c).over(frame).alias(f"_old_{c}") for c in carry])
    inner = windowed.where(F.col("_pos") >= F.lit(size)).select(
        order, *[F.col(f"_old_{c}").alias(c) for c in carry], out_col)
    edges = windowed.where((F.col("_pos") < F.lit(size)) | (F.col("_rpos") < F.lit(size)))
    # At most 2 * (size - 1) rows per block meet here.
    glob = Window.orderBy(order).rowsBetween(-(size - 1), 0)
    heads = (edges.select(order, "_pos", F.sum(value).over(glob).alias(out_col),
                          *[F.first(c).over(glob).alias(c) for c in carry])
             .where(F.col("_pos") < F.lit(size)).select(order, *carry, out_col))
    return inner.unionByName(heads)
