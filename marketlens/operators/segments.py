"""Labelling rows into segments and measuring flags per segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import col_of


def bucketize(value: str | Column, ranges: Sequence[tuple[float, float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first inclusive ``(low, high, label)`` range it falls in.

    Values in no range - nulls and values falling between ranges such as 30.5 -
    get ``otherwise``.
    """
    v = col_of(value)
    expr = None
    for lo, hi, label in ranges:
        cond = v.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def one_vs_rest(value: str | Column, match, label: str, rest: str) -> Column:
    """``label`` where ``value`` equals ``match`` exactly, else ``rest`` (nulls too)."""
    return F.when(col_of(value) == F.lit(match), label).otherwise(rest)


def payer_group(payer: str | Column = "payer", unknown: str = "unknown") -> Column:
    """'payer' for flag 1, 'non-payer' for 0, ``unknown`` for anything else."""
    p = col_of(payer)
    return F.when(p == 1, "payer").when(p == 0, "non-payer").otherwise(unknown)


def top_tile_keys(counts: DataFrame, key: str, count_col: str, tiles: int = 2) -> DataFrame:
    """Keys in the first of ``tiles`` equal tiles by ``count_col`` descending.

    Ties are broken by the key ascending (binary order), so with ``n`` keys
    the first ``ceil(n / tiles)`` are kept.  ``counts`` has one row per key and
    is small (one row per town), so ranking it in one partition is cheap.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return counts.withColumn("_tile", F.ntile(tiles).over(w)).where(F.col("_tile") == 1).drop("_tile")
