"""Every most frequent value per group, ties kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.percentiles import join_on_keys


def grouped_modes(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str | None = None,
    count_out: str = "mode_count",
    keep_all_null: bool = True,
) -> DataFrame:
    """One row per (group, modal value) of the non-null ``value``.

    Values are counted per (group, value) with a map-side combined
    aggregation; the window that finds the largest count runs over those
    counts, never over raw rows.  A group whose values are all null yields one
    row with a null mode and count 0 when ``keep_all_null``, else no row.
    """
    keys = list(keys)
    out = out or value
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias(count_out))
    )
    w = Window.partitionBy(*keys)
    modes = (
        counts.withColumn("_top", F.max(count_out).over(w))
        .where(F.col(count_out) == F.col("_top"))
        .select(*keys, F.col(value).alias(out), count_out)
    )
    if not keep_all_null:
        return modes
    groups = df.select(*keys).distinct()
    return join_on_keys(groups, modes, keys, "left").select(
        *keys, out, F.coalesce(F.col(count_out), F.lit(0)).cast("long").alias(count_out)
    )
