"""Money arithmetic: amounts are stored as doubles and summed as decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercantil.functions.parse import is_finite

MONEY_TYPE = "decimal(18,2)"


def cents(c: str | Column) -> Column:
    """A finite double rounded half up to cents as decimal(18,2); null otherwise.

    NaN and infinities (which parse from the feed) contribute nothing to a
    sum.  A finite amount too large for the type is an error, in ANSI mode or
    not: as a null it would silently vanish from every sum.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), F.coalesce(
        F.round(c, 2).try_cast(MONEY_TYPE),
        F.raise_error(F.concat(F.lit("amount too large for money: "), c.cast("string"))).cast(MONEY_TYPE)))


def money_sum(c: str | Column) -> Column:
    """Sum of per-value cent-rounded amounts, as decimal(18,2); 0 without any valid amount."""
    return F.coalesce(F.sum(cents(c)), F.lit(0)).cast(MONEY_TYPE)
