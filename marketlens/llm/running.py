"""Running totals over groups of any size, without one task per group.

A window over a whole group would put a source that holds a third of all rows
into one task.  Rows are ordered by an evenly spread key instead, the key's
range is cut into equal slices, and a table with one row per group and slice
carries each slice's starting total.  Only the rows of one slice of one group
meet in a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def hash_key(seed: int, *columns: str) -> Column:
    """An evenly spread, repeatable 64-bit sort key."""
    return F.xxhash64(F.lit(seed), *columns)


def hash_slice(key: Column, bits: int = SLICE_BITS) -> Column:
    """The slice of a hash key's range, rising with the key."""
    return F.shiftright(key, 64 - bits)


def with_total_before(
    df: DataFrame,
    group: str | None,
    slice_of: Column,
    order: Sequence[str],
    amount: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows before each row.

    Rows count as before within their ``group`` (null is a group of its own;
    None: all rows are one group), by ``order``.  ``slice_of`` must not fall
    along ``order``.  ``df`` is read twice.
    """
    group_col = F.lit(0) if group is None else F.col(group)
    sliced = df.withColumns({"_group": group_col, "_slice": slice_of, "_amount": amount.cast("long")})
    earlier = Window.partitionBy("_g").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(F.col("_group").alias("_g"), F.col("_slice").alias("_s"))
        .agg(F.sum("_amount").alias("_sum"))
        .select("_g", "_s", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    joined = sliced.join(
        starts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s"))
    )
    inside = (
        Window.partitionBy("_group", "_slice").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))
    return joined.select(*df.columns, total.alias(out))
