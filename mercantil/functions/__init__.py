"""Scalar column functions shared by all layers (parsing, money, calendar, hashing)."""

from mercantil.functions.parse import (
    parse_decimal,
    parse_int,
    parse_timestamp,
    is_finite,
)
from mercantil.functions.money import cents, money_sum
from mercantil.functions.calendar import calendar_columns, month_parts

__all__ = [
    "parse_decimal",
    "parse_int",
    "parse_timestamp",
    "is_finite",
    "cents",
    "money_sum",
    "calendar_columns",
    "month_parts",
]
