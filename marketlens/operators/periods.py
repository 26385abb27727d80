"""Validity periods from a log of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(spans: DataFrame, changes: DataFrame, key: str, order: Sequence[str] = ()) -> DataFrame:
    """What a value was over each key's span, from when until when.

    ``spans`` has ``key``, start, end (null: open) and value, which holds where
    there are no changes.  ``changes`` has ``key``, at, old and new, all within
    the spans; those of one moment follow each other by ``order``.  Returns
    ``key``, valid_from, valid_to (null: open) and value.  The first period has
    the first change's old value.  Periods of no length are left out, so that
    the rest covers each span without gap or overlap.
    """
    none = F.lit(None)
    starts = spans.select(
        key, F.col("start").alias("at"), F.lit(0).alias("is_change"), *[none.alias(c) for c in order],
        none.alias("old"), F.col("value").alias("new"), "end",
    )
    moves = changes.select(key, "at", F.lit(1).alias("is_change"), *order, "old", "new", none.alias("end"))
    in_order = Window.partitionBy(key).orderBy("at", "is_change", *order)
    following = F.lead(F.struct("at", "old")).over(in_order)
    # The end stands on the first row, which every later one sees.
    end = F.first("end").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    value = F.when(F.col("is_change") == 1, F.col("new")).otherwise(F.coalesce("following.old", "new"))
    periods = starts.union(moves).withColumns({"following": following, "last": end}).select(
        key, F.col("at").alias("valid_from"), F.coalesce("following.at", "last").alias("valid_to"), value.alias("value")
    )
    return periods.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def covers(moment: Column) -> Column:
    """Whether a period holds at ``moment``: its start counts, its end doesn't."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
