"""Key selection: one field by name or position, several fields, or an expression.

Every keyed operator accepts any of these forms and turns it into a list of
named columns, so grouping, window partitioning and state keys all agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeySpec = str | int | Column | Sequence[str | int | Column]


def with_key(df: DataFrame, key: KeySpec, prefix: str = "key") -> tuple[DataFrame, list[str]]:
    """Add any computed key columns to ``df`` and return the key column names.

    Strings and integers pick existing columns (by name or position); a
    Column is evaluated and stored as ``key`` (or ``key_1``, ``key_2``... for
    several expressions).
    """
    items = [key] if isinstance(key, (str, int, Column)) else list(key)
    names: list[str] = []
    exprs = 0
    for item in items:
        if isinstance(item, int):
            names.append(df.columns[item])
        elif isinstance(item, str):
            names.append(item)
        else:
            exprs += 1
            name = prefix if exprs == 1 and len(items) == 1 else f"{prefix}_{exprs}"
            df = df.withColumn(name, item)
            names.append(name)
    return df, names


def site_of(probe_id: Column | str) -> Column:
    """The site of a probe path: the text before its first '/', or the whole id."""
    col = F.col(probe_id) if isinstance(probe_id, str) else probe_id
    return F.substring_index(col, "/", 1)


def count_by_key(df: DataFrame, key: KeySpec, count_col: str = "n") -> DataFrame:
    """Rows per key. Partial aggregation runs before the shuffle, so a hot key costs nothing extra."""
    keyed, names = with_key(df, key)
    return keyed.groupBy(*names).agg(F.count(F.lit(1)).alias(count_col))
