"""Exact and approximate percentiles per group.

Exact percentiles
-----------------
Spark's exact percentile aggregates keep every distinct value of a group in
one hash map, and its ``percentile_disc`` computes the rank as ``ceil(p * n)``
in binary floating point (the 0.07 percentile of 1..100 comes out as 8).  The
operators here are exact, distributed and bounded in memory whatever the
number of distinct values or the size of a group:

1. One aggregation per group computes ``n`` and two mergeable quantile sketches
   (``percentile_approx``) just below and just above each requested level.
   Their values bracket the wanted rank: the sketch's rank error is ``n /
   accuracy`` and the bracket is ten times wider.
2. Each row is tagged, per level, as "below the bracket", "inside" or
   "above"; rows above are dropped and rows below collapse into one count.
   Only values inside the bracket survive, as (value, count) pairs, after a
   map-side partial aggregation.
3. A running count over the few values inside each bracket finds the exact
   rank.  The window holds only the bracketed distinct values, so a hot group
   holding a third of the rows never lands in one task.

The discrete percentile of level ``p`` is the smallest value whose share of
non-null values at or below it reaches ``p``: the value at rank
``ceil(p * n)``, with ``p * n`` computed in decimal arithmetic.  The
interpolated percentile is the value at 0-based position ``(n - 1) * p``,
linearly interpolated between its two neighbours.

Approximate percentiles
-----------------------
:func:`approx_percentiles` is a single ``percentile_approx`` aggregation, whose
result is always a member of the data with rank error at most ``n /
accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import col_of

DEFAULT_ACCURACY = 1_000
# Width of the bracket around each level, as a multiple of the sketch error.
BRACKET_FACTOR = 10


def _levels(probs: Sequence[float]) -> list[float]:
    out = [float(p) for p in probs]
    for p in out:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"percentile level {p} outside [0, 1]")
    return out


def _decimal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(Decimal(repr(v))).cast("decimal(12,10)") for v in values])


def _target_ranks(kind: str, p: Column, n: Column) -> tuple[Column, Column, Column]:
    """1-based ranks (low, high) and the interpolation fraction for level ``p``."""
    n_dec = n.cast("decimal(20,0)")
    if kind == "discrete":
        k = F.greatest(F.ceil(p * n_dec), F.lit(1)).cast("long")
        return k, k, F.lit(0.0)
    if kind == "interpolated":
        pos = p * (n_dec - 1)
        lo = F.floor(pos).cast("long")
        hi = F.ceil(pos).cast("long")
        return lo + 1, hi + 1, (pos - lo).cast("double")
    raise ValueError(f"unknown percentile kind {kind!r}")


def percentile_table(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    kind: str = "discrete",
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "value",
    bounded_domain: bool = False,
) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``.

    Returns one row per (group with at least one non-null value, level):
    the ``keys``, ``p`` (double), ``out`` (the percentile, as a double) and
    ``n`` (the group's non-null count).  Groups with no non-null value are
    absent; callers outer-join to keep them.

    ``bounded_domain`` is for values whose set of possible values is small by
    construction (a price rounded to hundreds within a band, a month):
    values are then counted per group and ranked by a running sum over the
    distinct values, in two shuffles instead of four.  Without that bound
    the sketch-bracketed path keeps every window small.
    """
    if bounded_domain:
        return _percentiles_by_value_counts(df, keys, value, probs, kind, out)
    levels = _levels(probs)
    keys = list(keys)
    margin = BRACKET_FACTOR / accuracy
    lows = [max(0.0, p - margin) for p in levels]
    highs = [min(1.0, p + margin) for p in levels]

    vals = df.select(*keys, col_of(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )

    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", lows, accuracy).alias("_lo"),
        F.percentile_approx("_v", highs, accuracy).alias("_hi"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # At the extremes the bracket is open: use the group's min and max.
    stats = stats.select(
        *keys,
        "_n",
        F.array(
            *[
                F.col("_min") if lows[i] == 0.0 else F.col("_lo")[i]
                for i in range(len(levels))
            ]
        ).alias("_lo"),
        F.array(
            *[
                F.col("_max") if highs[i] == 1.0 else F.col("_hi")[i]
                for i in range(len(levels))
            ]
        ).alias("_hi"),
    )

    if keys:
        tagged = join_on_keys(vals, stats, keys, "inner")
    else:
        tagged = vals.crossJoin(F.broadcast(stats))

    # Per level: null marks "below the bracket", the value marks "inside",
    # and rows above the bracket are left out.
    idx = F.sequence(F.lit(0), F.lit(len(levels) - 1))
    marks = F.filter(
        F.transform(
            idx,
            lambda i: F.struct(
                i.alias("i"),
                F.when(F.col("_v") < F.col("_lo")[i], F.lit(None).cast("double"))
                .otherwise(F.col("_v"))
                .alias("v"),
                (F.col("_v") <= F.col("_hi")[i]).alias("keep"),
            ),
        ),
        lambda m: m["keep"],
    )
    exploded = tagged.select(*keys, "_n", F.explode(marks).alias("_m")).select(
        *keys, "_n", F.col("_m.i").alias("_i"), F.col("_m.v").alias("_bv")
    )
    counted = exploded.groupBy(*keys, "_n", "_i", "_bv").agg(F.count("*").alias("_c"))

    w = (
        Window.partitionBy(*keys, "_i")
        .orderBy(F.col("_bv").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    p_col = _decimal_array(levels)[F.col("_i")]
    k_lo, k_hi, frac = _target_ranks(kind, p_col, F.col("_n"))
    ranked = counted.withColumn("_cum", F.sum("_c").over(w)).select(
        *keys,
        "_n",
        "_i",
        "_bv",
        (F.col("_cum") - F.col("_c")).alias("_before"),
        "_cum",
        k_lo.alias("_klo"),
        k_hi.alias("_khi"),
        frac.alias("_frac"),
    )

    def pick(k: str) -> Column:
        hit = (
            F.col("_bv").isNotNull()
            & (F.col("_before") < F.col(k))
            & (F.col("_cum") >= F.col(k))
        )
        return F.max(F.when(hit, F.col("_bv")))

    picked = ranked.groupBy(*keys, "_i").agg(
        F.first("_n").alias("n"),
        pick("_klo").alias("_vlo"),
        pick("_khi").alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    # (1 - f) * lo + f * hi: the midpoint comes out as exactly (lo + hi) / 2.
    result = (1.0 - F.col("_frac")) * F.col("_vlo") + F.col("_frac") * F.col("_vhi")
    if kind == "discrete":
        result = F.col("_vlo")
    levels_arr = F.array(*[F.lit(p) for p in levels])
    return picked.select(
        *keys,
        levels_arr[F.col("_i")].alias("p"),
        result.alias(out),
        F.col("n").cast("long").alias("n"),
    )


def _percentiles_by_value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    kind: str,
    out: str,
) -> DataFrame:
    levels = _levels(probs)
    keys = list(keys)
    counts = (
        df.select(*keys, col_of(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count("*").alias("_c"))
    )
    cum = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    # Running and total counts first; the levels are exploded afterwards so
    # that they do not multiply the counts.
    ranked = counts.select(
        *keys,
        "_v",
        "_c",
        F.sum("_c").over(cum).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    ).withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(len(levels) - 1))))
    k_lo, k_hi, frac = _target_ranks(kind, _decimal_array(levels)[F.col("_i")], F.col("_n"))

    def pick(k: Column) -> Column:
        return F.max(F.when((F.col("_cum") - F.col("_c") < k) & (F.col("_cum") >= k), F.col("_v")))

    picked = ranked.groupBy(*keys, "_i").agg(
        F.first("_n").alias("n"),
        pick(k_lo).alias("_vlo"),
        pick(k_hi).alias("_vhi"),
        F.first(frac).alias("_frac"),
    )
    result = F.col("_vlo") if kind == "discrete" else (
        (1.0 - F.col("_frac")) * F.col("_vlo") + F.col("_frac") * F.col("_vhi")
    )
    levels_arr = F.array(*[F.lit(p) for p in levels])
    return picked.select(
        *keys,
        levels_arr[F.col("_i")].alias("p"),
        result.alias(out),
        F.col("n").cast("long").alias("n"),
    )


def percentile_columns(
    df: DataFrame,
    keys: Sequence[str],
    specs: dict[str, tuple[str | Column, float, str]],
    accuracy: int = DEFAULT_ACCURACY,
    bounded_domain: bool = False,
) -> DataFrame:
    """Several exact percentiles per group as one wide row per group.

    ``specs`` maps an output column to ``(value, p, kind)``.  All specs are
    computed in one pass by stacking the measures into a long (measure, value)
    layout first, so the input is scanned twice in total however many
    percentiles are asked for.  The result has one row per group that has a
    non-null value in at least one measure; missing percentiles are null.
    """
    keys = list(keys)
    names = list(specs)
    by_kind: dict[str, list[str]] = {}
    for name in names:
        by_kind.setdefault(specs[name][2], []).append(name)

    parts = []
    for kind, members in by_kind.items():
        stacked = df.select(
            *keys,
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(m).alias("m"),
                            col_of(specs[m][0]).cast("double").alias("v"),
                        )
                        for m in members
                    ]
                )
            ).alias("_s"),
        ).select(*keys, F.col("_s.m").alias("_measure"), F.col("_s.v").alias("_value"))
        probs = sorted({float(specs[m][1]) for m in members})
        table = percentile_table(
            stacked, keys + ["_measure"], "_value", probs, kind, accuracy, out="_pv",
            bounded_domain=bounded_domain,
        )
        wanted = F.array(
            *[
                F.struct(F.lit(m).alias("m"), F.lit(float(specs[m][1])).alias("p"))
                for m in members
            ]
        )
        table = table.where(
            F.exists(
                wanted,
                lambda s: (s["m"] == F.col("_measure")) & (s["p"] == F.col("p")),
            )
        )
        parts.append(
            table.groupBy(*keys).agg(
                *[
                    F.max(
                        F.when(
                            (F.col("_measure") == m) & (F.col("p") == float(specs[m][1])),
                            F.col("_pv"),
                        )
                    ).alias(m)
                    for m in members
                ]
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = join_on_keys(result, part, keys, "full")
    return result


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two per-group tables on ``keys``, treating null keys as equal.

    Report groups may have null keys (for example rooms unknown); a plain
    equi-join would drop them.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_rk_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    out: str = "value",
) -> DataFrame:
    """One-pass approximate percentiles per group, one row per (group, level).

    Each result is a value of the group, and its rank is within ``n /
    accuracy`` of the requested one.  Also returns ``n``, the exact non-null
    count of the group.
    """
    levels = _levels(probs)
    keys = list(keys)
    agg = (
        df.select(*keys, col_of(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("_v").alias("n"),
            F.percentile_approx("_v", levels, accuracy).alias("_q"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in levels]).alias("p"), F.col("_q").alias("q"))
    return agg.select(*keys, "n", F.explode(pairs).alias("_pq")).select(
        *keys,
        F.col("_pq.p").alias("p"),
        F.col("_pq.q").alias(out),
        F.col("n").cast("long").alias("n"),
    )
