"""Validation and parsing of comma-separated feed fields, as JVM-side column expressions.

The rules follow the strict line parser the feeds were designed for:

* integers are an optional sign followed by ASCII digits, nothing else, and
  must fit the target width;
* decimals are trimmed of surrounding spaces and control characters first,
  then must be a plain decimal (sign, digits, optional fraction and exponent)
  or ``NaN`` / ``Infinity`` with an optional sign.

Spark's own casts are more lenient (they trim spaces and accept ``inf``), so
each cast is guarded by a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole value: Java's $ would also match before a trailing line break.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Characters a strict trim removes: space and the C0 control characters.
_EDGE_JUNK = r"^[\x00-\x20]+|[\x00-\x20]+$"


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line on a literal separator, keeping empty fields."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, "\\" + sep if sep in ".[]()*+?^$|\\{}" else sep, -1)


def is_integer_literal(field: Column, type_name: str = "bigint") -> Column:
    """True when ``field`` is a strict integer literal that fits ``type_name``."""
    return field.isNotNull() & field.rlike(INTEGER_PATTERN) & _try_cast(field, type_name).isNotNull()


def _try_cast(field: Column, type_name: str) -> Column:
    return field.try_cast(type_name)


def trim_edges(field: Column) -> Column:
    """The field without leading and trailing spaces and control characters."""
    return F.regexp_replace(field, _EDGE_JUNK, "")


def is_decimal_literal(field: Column, trimmed: Column | None = None) -> Column:
    """True when ``field``, trimmed of spaces and control characters, is a decimal literal.

    ``trimmed`` may pass an already trimmed copy of the field.
    """
    cleaned = trim_edges(field) if trimmed is None else trimmed
    return field.isNotNull() & cleaned.rlike(DECIMAL_PATTERN)


def parse_decimal(field: Column, trimmed: Column | None = None) -> Column:
    """The double value of a field that passed :func:`is_decimal_literal`."""
    cleaned = trim_edges(field) if trimmed is None else trimmed
    unsigned = F.regexp_replace(cleaned, r"^[+-]", "")
    negative = cleaned.startswith("-")
    return (F.when(unsigned == "NaN", F.lit(float("nan")))
            .when((unsigned == "Infinity") & negative, F.lit(float("-inf")))
            .when(unsigned == "Infinity", F.lit(float("inf")))
            .otherwise(cleaned.try_cast("double")))
