"""Linear unit conversion as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_convert(value: Column, mul: float, div: float, offset: float) -> Column:
    """``value * mul / div + offset``, evaluated left to right in double arithmetic."""
    return value * F.lit(float(mul)) / F.lit(float(div)) + F.lit(float(offset))
