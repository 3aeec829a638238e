"""Strict text parsers for dates and change parameters.

Each parser returns NULL for text it does not accept, so callers can route such rows to a
quarantine or a bad-record report instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day.month.year with a 1 or 2 digit day and month and a 4 digit year, nothing else.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$"
# Year-month-day with 4, 2 and 2 digits, nothing else.
YEAR_MONTH_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A plain decimal number with an optional sign; no exponent, no thousands separator.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# The white space stripped around parameters: space, tab, line feed, vertical tab, form feed,
# carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Text accepted as a boolean, compared case-insensitively after stripping white space
# (the spellings a PostgreSQL boolean input accepts).
BOOLEAN_TRUE_WORDS = ("true", "t", "tr", "tru", "yes", "ye", "y", "on", "1")
BOOLEAN_FALSE_WORDS = ("false", "f", "fa", "fal", "fals", "no", "n", "off", "of", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A character-set trim rather than a regular expression: it is evaluated wherever the
    optimizer inlines it (a filter on a parsed value repeats it), so it must be cheap."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_day_month_year(c: Column | str) -> Column:
    """Parse ``d.m.yyyy`` text to a DATE; NULL when the text is not a real calendar date."""
    text = _col(c)
    return F.when(
        text.rlike(DAY_MONTH_YEAR_PATTERN),
        F.try_to_date(text, "d.M.yyyy"),
    )


def parse_year_month_day(c: Column | str) -> Column:
    """Parse ``yyyy-mm-dd`` text to a DATE; NULL when the text is not a real calendar date."""
    text = _col(c)
    return F.when(text.rlike(YEAR_MONTH_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_decimal_text(c: Column | str, precision: int = 38, scale: int = 15) -> Column:
    """Parse a signed decimal number (surrounding white space allowed) or return NULL."""
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_int_text(c: Column | str) -> Column:
    """Parse a signed integer that fits a 32-bit INT (white space allowed) or return NULL."""
    text = strip_space(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_boolean_text(c: Column | str) -> Column:
    """Parse boolean text such as ``True``, ``f``, ``yes`` or ``0``; NULL for anything else."""
    word = F.lower(strip_space(c))
    return (
        F.when(word.isin(*BOOLEAN_TRUE_WORDS), F.lit(True))
        .when(word.isin(*BOOLEAN_FALSE_WORDS), F.lit(False))
    )
