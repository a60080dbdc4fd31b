"""Parsers take exact text only, and money sums never lose an amount."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercantil.functions.money import money_sum
from mercantil.functions.parse import parse_decimal, parse_int, parse_timestamp


def test_a_line_break_after_a_value_is_not_part_of_it(spark):
    df = spark.createDataFrame([("5", "1.5", "2020-01-02 03:04:05"), ("5\n", "1.5\n", "2020-01-02 03:04:05\n")], "i string, d string, t string")
    good, bad = df.select(parse_int("i"), parse_decimal("d"), parse_timestamp("t")).collect()
    assert None not in good and tuple(bad) == (None, None, None)


def test_an_oversized_amount_raises(spark):
    amounts = spark.createDataFrame([(5.0,), (float("nan"),), (None,)], "x double")
    assert float(amounts.select(money_sum("x")).first()[0]) == 5.0
    with pytest.raises(Exception, match="too large"):
        amounts.union(amounts.select(F.lit(1e17))).select(money_sum("x")).collect()


def test_only_whole_words_name_special_numbers(spark):
    df = spark.createDataFrame([(x,) for x in ("Infinity", "-Infinity", "NaN", "Inf", "inf", "nan")], "d string")
    assert [r[0] is not None for r in df.select(parse_decimal("d")).collect()] == [True, True, True, False, False, False]
