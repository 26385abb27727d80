"""Chances of an end within some days, learned from lives that may still go on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lives at the common rate that each age is smoothed with.
PRIOR_LIVES = 5.0


def cumulative_hazard(lives: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """``keys``, age (0 to ``longest``) and hazard: the sum of daily rates of ending up to that age.

    ``lives`` has ``keys``, days (how long a life was seen, a whole number) and
    ended (whether it ended then; if not, it lasted longer than that).  A day's
    rate is the share of those still there that end on it, drawn towards the
    common rate where few are left.  ``lives`` is first reduced to one row for
    each age.
    """
    counts = lives.groupBy(*keys, F.least("days", F.lit(longest)).alias("age")).agg(
        F.count("*").alias("seen"), F.count_if("ended").alias("ends")
    )
    ages = lives.select(*keys).distinct().withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(longest))))
    onward = Window.partitionBy(*keys).orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    whole, up_to = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("age")
    there = ages.join(counts, [*keys, "age"], "left").fillna(0, ["seen", "ends"]).withColumn(
        "there", F.sum("seen").over(onward)
    )
    common = F.sum("ends").over(whole) / F.greatest(F.sum("there").over(whole), F.lit(1))
    rate = (F.col("ends") + PRIOR_LIVES * F.col("common")) / (F.col("there") + PRIOR_LIVES)
    return there.withColumn("common", common).select(
        *keys, "age", F.sum(-F.log1p(-F.least(rate, F.lit(0.999)))).over(up_to).alias("hazard")
    )


def chance_of_end(now: Column, later: Column) -> Column:
    """The chance that a life that lasts beyond one age ends by a later one, from both cumulative hazards."""
    return 1 - F.exp(now - later)
