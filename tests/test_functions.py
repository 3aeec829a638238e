"""Strict parsers for dates and change parameters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.functions import (
    parse_boolean_text,
    parse_day_month_year,
    parse_decimal_text,
    parse_int_text,
    strip_space,
)


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_month_year(spark):
    values = ["3.4.2020", "03.04.2020", "31.02.2020", "2021-03-04", "", None, "1.1.19",
              "29.2.2024", "29.2.2023", " 3.4.2020", "3.4.2020x", "3..4.2020"]
    got = _one(spark, values, parse_day_month_year)
    april = dt.date(2020, 4, 3)
    assert got == [april, april, None, None, None, None, None, dt.date(2024, 2, 29),
                   None, None, None, None]


def test_decimal_text(spark):
    got = _one(spark, ["-63.43", " 12 ", "1.5", "12,50", "ten", "", None, "+.5", "1e3", "5."],
               parse_decimal_text)
    assert got == [Decimal("-63.43"), Decimal(12), Decimal("1.5"), None, None, None, None,
                   Decimal("0.5"), None, Decimal(5)]


def test_int_text(spark):
    got = _one(spark, ["53", " -7 ", "1.5", "ten", "", None, "+4", "99999999999"], parse_int_text)
    assert got == [53, -7, None, None, None, None, 4, None]


def test_boolean_text(spark):
    got = _one(spark, ["True", "f", "yes", "0", " ON ", "of", "tru", "maybe", "", None, "nope"],
               parse_boolean_text)
    assert got == [True, False, True, False, True, False, True, None, None, None, None]


def test_strip_space_removes_the_c_white_space_set_only(spark):
    cases = {
        " \t\n\x0b\x0c\r12 \r\n": "12",
        "a b": "a b",
        "\u00a0x\u00a0": "\u00a0x\u00a0",  # a no-break space is not stripped
        "   ": "",
        "": "",
        None: None,
    }
    assert _one(spark, list(cases), strip_space) == list(cases.values())
