"""Forecasts, each with a backtest: the same forecast for an earlier day whose outcome is known.

What is learned for a day follows only from what was known on it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import event_date
from marketlens.operators.survival import chance_of_end, cumulative_hazard
from marketlens.plans.prices import exposures
from marketlens.plans.purchases import distinct_transactions, positive

#: Longest time on the market that is told apart, in days.
LONGEST = 2_500
#: Buyers at the common share that each group is smoothed with.
PRIOR_BUYERS = 10.0


def open_listing_forecast(
    sample: DataFrame,
    days: Sequence[dt.date] = (dt.date(2019, 7, 1), dt.date(2018, 7, 1)),
    within: int = 90,
) -> DataFrame:
    """For each listing on the market on a day, the chance that it is removed soon after.

    Chances follow from the rates at which listings of a region were removed at
    each age.  Listings that were still open count as lasting at least so long.
    """
    as_of = F.explode(F.array(*[F.lit(day) for day in days])).alias("as_of")
    lives = exposures(sample).join(sample.select("id", "region"), "id").select("*", as_of)
    lives = lives.where(F.col("first_day") <= F.col("as_of")).select(
        "as_of", "id", "region", F.coalesce(F.col("end_day") <= F.col("as_of"), F.lit(False)).alias("ended"),
        F.datediff(F.least("end_day", "as_of"), "first_day").alias("days"),
    )
    keys = ["as_of", "region"]
    hazard = cumulative_hazard(lives, keys, LONGEST)
    now, later = (hazard.select(*keys, F.col("age").alias(a), F.col("hazard").alias(h)) for a, h in (("a", "now"), ("b", "later")))
    open_ones = lives.where(~F.col("ended")).select(
        *keys, "id", "days", F.least("days", F.lit(LONGEST - within)).alias("a"),
        F.least(F.col("days") + within, F.lit(LONGEST)).alias("b"),
    )
    return open_ones.join(now, [*keys, "a"]).join(later, [*keys, "b"]).select(
        "as_of", "id", F.col("days").alias("days_listed"), chance_of_end(F.col("now"), F.col("later")).alias("removed_in_90")
    )


def _known_buyers(bought: DataFrame, day: Column) -> DataFrame:
    """Each buyer's purchases that were known before ``day``."""
    known = bought.where((F.col("day") < day) & (F.col("received_at") < day.cast("timestamp_ntz")))
    return known.groupBy("id").agg(F.count("*").alias("purchases"), F.max("day").alias("last_purchase"))


def _habit(day: Column) -> list[Column]:
    """Groups of buyers by how long ago and how often they bought."""
    ago = F.datediff(day, "last_purchase")
    return [
        F.least(F.floor(F.log2(ago.cast("double")) * 2), F.lit(15)).alias("ago"),
        F.least(F.floor(F.log2(F.col("purchases").cast("double"))), F.lit(8)).alias("often"),
    ]


def buyer_return_forecast(
    purchases: DataFrame, days: Sequence[dt.date] = (dt.date(2025, 1, 1), dt.date(2024, 10, 1)), within: int = 90
) -> DataFrame:
    """For each buyer known on a day, the chance that they buy again soon after.

    It is the share that came back of those with the same habits, seen
    ``within`` days earlier.
    """
    bought = distinct_transactions(
        purchases.where(positive()).select("transaction_id", "id", event_date().alias("day"), "received_at")
    )
    forecasts = []
    for day in days:
        now, earlier = F.lit(day), F.lit(day - dt.timedelta(days=within))
        back = bought.where(
            F.col("day").between(earlier, F.date_sub(now, 1)) & (F.col("received_at") < now.cast("timestamp_ntz"))
        ).select("id").distinct().withColumn("back", F.lit(1.0))
        seen = _known_buyers(bought, earlier).join(back, "id", "left").select(*_habit(earlier), F.coalesce("back", F.lit(0.0)).alias("back"))
        groups = seen.groupBy("ago", "often").agg(F.sum("back").alias("back"), F.count("*").alias("n"))
        common = groups.agg((F.coalesce(F.sum("back"), F.lit(0.0)) + 1).alias("all_back"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("all_n"))
        share = F.col("all_back") / F.col("all_n")
        chance = (F.coalesce("back", F.lit(0.0)) + PRIOR_BUYERS * share) / (F.coalesce("n", F.lit(0)) + PRIOR_BUYERS)
        forecasts.append(
            _known_buyers(bought, now).select("*", *_habit(now)).join(groups, ["ago", "often"], "left")
            .crossJoin(F.broadcast(common))
            .select(now.alias("as_of"), "id", "purchases", "last_purchase", chance.alias("buys_in_90"))
        )
    result = forecasts[0]
    for more in forecasts[1:]:
        result = result.union(more)
    return result
