"""Column expressions shared by the jobs; all are built-in Spark expressions (JVM side)."""

from tablewright.functions.parsing import (
    BOOLEAN_FALSE_WORDS,
    BOOLEAN_TRUE_WORDS,
    parse_boolean_text,
    parse_day_month_year,
    parse_decimal_text,
    parse_int_text,
    parse_year_month_day,
    strip_space,
)
from tablewright.functions.numeric import exact_mean, name_key

__all__ = [
    "BOOLEAN_FALSE_WORDS",
    "BOOLEAN_TRUE_WORDS",
    "exact_mean",
    "name_key",
    "parse_boolean_text",
    "parse_day_month_year",
    "parse_decimal_text",
    "parse_int_text",
    "parse_year_month_day",
    "strip_space",
]
