"""Running (prefix) aggregates per key in arrival order, safe for hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task. Feeds have hot keys (one probe or one car sends a large share of
all rows), so this operator splits them:

1. Rows are counted per key with a partially aggregated ``groupBy``; only one
   row per key is shuffled.
2. A key with more than ``block_rows`` rows is *hot*. Its rows are counted per
   narrow range of ``order``. ``order`` is unique within a key, so a range
   holds no more rows than it is wide, however the rows are spread.
3. Neighbouring ranges are joined into blocks of at most ``block_rows / 2``
   rows; other keys form a single block.
4. A window over ``(key, block)`` gives the in-block running values in
   parallel, and a prefix over the small block-total table supplies what all
   earlier blocks of the key contributed.

With no key at all (an unkeyed stream) every row belongs to one key, which
is always split into at least ``spark.default.parallelism`` blocks.

The supported aggregates are associative, so the split changes nothing but
floating-point rounding order:

* ``sum`` and ``count`` of a column (nulls skipped; sum of only nulls is null;
  NaN propagates), ``rows`` (count of rows, nulls included),
* ``min`` / ``max`` (NaN ranks above every number, as in Spark SQL),
* ``first``: the column's value on the key's lowest-``order`` row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.files import materialize

DEFAULT_BLOCK_ROWS = 1 << 20
# A range of ``order`` is this many times narrower than ``block_rows``.
RANGES_PER_BLOCK = 4
_KINDS = ("sum", "count", "rows", "min", "max", "first")


def _combine(kind: str, before: Column, within: Column, before_rows: Column) -> Column:
    if kind == "sum":
        return (F.when(before.isNull(), within).when(within.isNull(), before)
                .otherwise(before + within))
    if kind in ("count", "rows"):
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(before, within)
    if kind == "max":
        return F.greatest(before, within)
    if kind == "first":
        return F.when(F.coalesce(before_rows, F.lit(0)) > 0, before).otherwise(within)
    raise ValueError(kind)


def _window_agg(kind: str, col: str | None, spec) -> Column:
    if kind == "sum":
        return F.sum(col).over(spec)
    if kind == "count":
        return F.count(col).over(spec)
    if kind == "rows":
        return F.count(F.lit(1)).over(spec)
    if kind == "min":
        return F.min(col).over(spec)
    if kind == "max":
        return F.max(col).over(spec)
    if kind == "first":
        return F.first(col, ignorenulls=False).over(spec)
    raise ValueError(kind)


def _block_agg(kind: str, col: str | None, order: str) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "count":
        return F.count(col)
    if kind == "rows":
        return F.count(F.lit(1))
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    if kind == "first":
        return F.min_by(col, order)
    raise ValueError(kind)


def _prefix_of_blocks(kind: str, col: str, spec) -> Column:
    if kind in ("sum", "count", "rows"):
        return F.sum(col).over(spec)
    if kind == "min":
        return F.min(col).over(spec)
    if kind == "max":
        return F.max(col).over(spec)
    if kind == "first":
        return F.first(col, ignorenulls=False).over(spec)
    raise ValueError(kind)


class Blocks:
    """Rows tagged with a block column, and how the blocks were cut.

    ``keys`` are the columns to partition and join by: the caller's keys, or
    non-null stand-ins for them when some key value is null (so every join
    stays a plain equi-join on the window's own partitioning).
    """

    def __init__(self, tagged: DataFrame, keys: list[str], split: bool, hot_flag: Column,
                 block: str = "_blk"):
        self.tagged = tagged
        self.keys = keys
        self.split = split
        self.hot_flag = hot_flag
        self.block = block

    @property
    def partition_cols(self) -> list[str]:
        return self.keys + ([self.block] if self.split else [])


def _filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def _non_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by (value or filler, is-null flag): equal exactly when the keys are null-safe equal."""
    names = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), _filler(dtype))).withColumn(f"_kn{i}", F.col(k).isNull())
        names += [f"_kv{i}", f"_kn{i}"]
    return df, names


def _cut_ranges(df: DataFrame, keys: list[str], position: Column, width: int) -> DataFrame:
    """``(_hk0, ..., _at, _cut)``: the block of each range of ``order`` that has rows.

    Blocks are numbered along each key and hold at most ``2 * width`` rows. The
    table has one row per range and is written, so its measured size decides
    whether Spark broadcasts it.
    """
    ranges = df.groupBy(*keys, position.alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return materialize(ranges.select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(keys)], "_at",
        F.floor((F.sum("_n").over(along) - F.col("_n")) / F.lit(width)).alias("_cut")), "blocks")


def assign_blocks(df: DataFrame, keys: list[str], order: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Blocks:
    """Tag rows with ``_blk``: contiguous ``order`` ranges of a hot key, else one block per key."""
    block, width = "_blk", max(1, block_rows // RANGES_PER_BLOCK)
    part_keys, busy = list(keys), df
    if keys:
        stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        null_key = F.greatest(F.lit(False), F.lit(False), *[F.col(k).isNull() for k in keys])
        summary = stats.agg(F.max("_n").alias("largest"), F.max(null_key).alias("null_key")).first()
        if (summary["largest"] or 0) <= block_rows:
            return Blocks(df, part_keys, False, F.lit(False), block)
        if summary["null_key"]:
            df, part_keys = _non_null_keys(df, keys)
            stats, _ = _non_null_keys(stats, keys)
        hot = stats.where(F.col("_n") > F.lit(block_rows)).select(*part_keys)
        busy = df.join(hot, part_keys, "left_semi")
    else:
        total = df.count()
        if not total:
            return Blocks(df.withColumn(block, F.lit(0).cast("long")), [], False, F.lit(True), block)
        # Small feeds are still cut into a block per core.
        width = min(width, math.ceil(total / df.sparkSession.sparkContext.defaultParallelism))
    position = F.col(order) - F.pmod(F.col(order), F.lit(width))
    cuts = _cut_ranges(busy, part_keys, position, width)
    cond = position == F.col("_at")
    for i, k in enumerate(part_keys):
        cond = cond & (F.col(k) == F.col(f"_hk{i}"))
    tagged = (df.join(cuts, cond, "left")
              .withColumn(block, F.coalesce("_cut", F.lit(0).cast("long")))
              .withColumn("_hot", F.col("_cut").isNotNull())
              .drop(*[f"_hk{i}" for i in range(len(part_keys))], "_at", "_cut"))
    return Blocks(tagged, part_keys, True, F.col("_hot"), block)


def running(df: DataFrame, keys: list[str], order: str, aggs: dict[str, tuple[str, str | None]],
            exclusive: bool = False, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add running aggregates over each key's rows in ascending ``order``.

    ``aggs`` maps an output column to ``(kind, input column)``. With
    ``exclusive=False`` a row's value covers the key's rows up to and
    including itself; with ``exclusive=True`` only the rows strictly before it
    (null, or 0 for counts, on the key's first row). ``order`` must be unique
    within a key.
    """
    for name, (kind, _) in aggs.items():
        if kind not in _KINDS:
            raise ValueError(f"{name}: unsupported running aggregate {kind!r}")
    blocks = assign_blocks(df, keys, order, block_rows)
    tagged, block = blocks.tagged, blocks.block
    frame_end = -1 if exclusive else 0
    spec = (Window.partitionBy(*blocks.partition_cols).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    inner = {name: _window_agg(kind, col, spec) for name, (kind, col) in aggs.items()}
    if not blocks.split:
        return tagged.select(*df.columns, *[c.alias(n) for n, c in inner.items()])

    within = tagged.select("*", *[c.alias(f"_in_{n}") for n, c in inner.items()])
    part_keys = blocks.keys
    block_totals = (tagged.where(blocks.hot_flag).groupBy(*part_keys, block)
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         *[_block_agg(kind, col, order).alias(f"_bt_{n}")
                           for n, (kind, col) in aggs.items()]))
    earlier = Window.partitionBy(*part_keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefixes = block_totals.select(
        *part_keys, block, F.sum("_rows").over(earlier).alias("_pre_rows"),
        *[_prefix_of_blocks(kind, f"_bt_{n}", earlier).alias(f"_pre_{n}")
          for n, (kind, _) in aggs.items()])
    # One row per hot block, joined on the window's own partitioning so the large
    # side is not shuffled again; Spark broadcasts the small side when its measured
    # size is under the broadcast threshold.
    joined = within.join(prefixes, [*part_keys, block], "left")
    combined = [
        _combine(kind, F.col(f"_pre_{n}"), F.col(f"_in_{n}"), F.col("_pre_rows")).alias(n)
        for n, (kind, _) in aggs.items()
    ]
    return joined.select(*df.columns, *combined)
