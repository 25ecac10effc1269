"""Column-level building blocks: line validation, tokenising, conversion and formatting."""

from tidemark.functions.parse import (
    is_decimal_literal,
    is_integer_literal,
    parse_decimal,
    split_fields,
)
from tidemark.functions.text import java_double_string, tokens
from tidemark.functions.convert import linear_convert

__all__ = [
    "is_decimal_literal", "is_integer_literal", "parse_decimal", "split_fields",
    "java_double_string", "tokens", "linear_convert",
]
