"""Rounding and ratio helpers.

Reports fix how each figure rounds, because rounded values feed later filters
and means.  Spark's ``round`` rounds halves away from zero and ``bround``
rounds halves to even; both work on the shortest decimal form of a double, so
2.675 rounds to 2.68.  Both keep the computation inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` places (negative = tens, hundreds ...), halves away from zero."""
    return F.round(col_of(c).cast("double"), digits)


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round to ``digits`` places, halves to the even neighbour."""
    return F.bround(col_of(c).cast("double"), digits)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """Ratio of two counts computed in decimal arithmetic, then as a double.

    Dividing ``decimal(20,0)`` values keeps 18 fractional digits, so a later
    rounding to a few places sees the exact quotient rather than a binary
    approximation of it.
    """
    return F.try_divide(
        col_of(num).cast("decimal(20,0)"), col_of(den).cast("decimal(20,0)")
    )


def rounded_share(num: str | Column, den: str | Column, digits: int) -> Column:
    """``num / den`` of two counts rounded to ``digits`` places, halves away from zero."""
    return F.round(exact_ratio(num, den), digits).cast("double")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 when none)."""
    return F.count_if(cond).cast("long")
