"""Percentile cut-offs and outlier trimming.

Cut-offs are one row, found by counting values in ever smaller ranges.  Applying
them is a filter against that row, so trimming never shuffles the fact table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.percentiles import approx_percentiles
from marketlens.operators.selection import exact_percentiles


def percentile_bounds(
    df: DataFrame,
    spec: Mapping[str, tuple[str, float]],
    types: Mapping[str, str] | None = None,
    approximate: bool = False,
    accuracy: int | None = None,
) -> DataFrame:
    """One row of discrete percentile cut-offs.

    ``spec`` maps an output column to ``(input column, level)``; ``types`` casts
    outputs back to the input column types.  With ``approximate`` the cut-offs
    come from one sketch pass over ``df``, each within ``1 / accuracy`` of its
    rank.
    """
    names, types = list(spec), types or {}
    if not approximate:
        found = exact_percentiles(df, {name: (c, p, "discrete") for name, (c, p) in spec.items()})
        return df.sparkSession.range(1).select(
            *[F.lit(found[n]).cast("double").cast(types.get(n, "double")).alias(n) for n in names]
        )
    # Stack each input column once, even when several cut-offs read it.
    columns = list(dict.fromkeys(c for c, _ in spec.values()))
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("m"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("_s")
    ).select(F.col("_s.m").alias("_measure"), F.col("_s.v").alias("_value"))
    probs = sorted({float(p) for _, p in spec.values()})
    table = approx_percentiles(stacked, ["_measure"], "_value", probs, accuracy or 10_000, out="_pv")
    # Fold the long table into one row; a measure with no values stays null.
    row = table.agg(
        *[
            F.max(
                F.when(
                    (F.col("_measure") == spec[name][0]) & (F.col("p") == float(spec[name][1])),
                    F.col("_pv"),
                )
            ).alias(name)
            for name in names
        ]
    )
    return row.select(*[F.col(n).cast(types.get(n, "double")).alias(n) for n in names])


def outlier_checks(
    upper: Mapping[str, tuple[str, str, bool]],
    between: Mapping[str, tuple[str, str, str]] = (),
) -> dict[str, Column]:
    """Boolean failure flags, one per check, never null.

    ``upper`` maps a flag name to ``(column, bound column, null_fails)``: the
    check fails when the value is >= the bound, or is null and nulls fail.
    ``between`` maps a flag to ``(column, low bound, high bound)``: a non-null
    value fails unless strictly between the bounds; nulls pass.
    A missing bound (no values at all) fails every non-null value.
    """
    flags: dict[str, Column] = {}
    for name, (c, bound, null_fails) in upper.items():
        ok = F.col(c) < F.col(bound)
        fail = F.when(F.col(c).isNull(), F.lit(null_fails)).otherwise(~F.coalesce(ok, F.lit(False)))
        flags[name] = fail
    for name, (c, lo, hi) in dict(between).items():
        ok = (F.col(c) > F.col(lo)) & (F.col(c) < F.col(hi))
        flags[name] = F.when(F.col(c).isNull(), F.lit(False)).otherwise(~F.coalesce(ok, F.lit(False)))
    return flags


def with_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row ``bounds`` to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(bounds))
