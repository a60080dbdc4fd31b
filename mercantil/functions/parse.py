"""Strict, null-on-failure parsing of the raw text feed.

The feed delivers every column as text.  Typing must never raise (a bad
value is reported by the quality gate, not by a crashed task) and must never
guess: a value that does not have the declared shape becomes null.

All three parsers are a shape test (``rlike``) followed by ``try_cast``, so
they stay inside whole-stage codegen and are independent of the session time
zone and of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends the text itself; $ would also accept a line break after it.
# Text form of a timestamp in the feed: date, one blank, time, whole seconds.
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An integer: optional sign and digits only ("1.5" and "1e3" are not integers).
INT_SHAPE = r"\A[+-]?[0-9]+\z"
# A decimal: digits with an optional dot fraction and optional exponent, or
# the special words NaN and Infinity that floating point parsing accepts.
DECIMAL_SHAPE = (
    r"\A([+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN)\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` naming a real instant -> TIMESTAMP_NTZ, else null.

    ``try_cast`` alone would accept a bare date and other ISO variants, so
    the shape is tested first; ``try_cast`` then rejects impossible values
    such as February 30 or month 13.  No time zone is involved.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def parse_int(c: str | Column) -> Column:
    """Optional sign and digits -> INT (out of range -> null), else null."""
    c = _col(c)
    return F.when(c.rlike(INT_SHAPE), c.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """A plain or exponent number, NaN or Infinity -> DOUBLE, else null.

    ``12,50`` and ``abc`` are null; ``NaN`` is NaN and ``-0.01`` stays negative.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_SHAPE), c.try_cast("double"))


def is_finite(c: str | Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = _col(c)
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )
