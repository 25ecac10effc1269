"""Text rules: single-space tokenising and the plain number format of CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Tokens of a line: drop trailing ' ' characters, then split on each single ' '.

    Leading and inner empty tokens are kept, an empty line gives one empty
    token, and a non-empty line made only of spaces gives none. Tabs, case,
    punctuation and Unicode form are left as they are.
    """
    col = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(col)
    return (F.when((col != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def java_double_string(value: Column) -> Column:
    """Shortest round-trip text of a double, with '.0' on whole numbers; null becomes ''."""
    return F.coalesce(value.cast("string"), F.lit(""))


def plain_field(value: Column) -> Column:
    """A CSV field written without quoting; nulls become empty fields."""
    return F.coalesce(value.cast("string"), F.lit(""))
