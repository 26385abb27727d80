"""Reports on who buys, how often, and what goes together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import event_date
from marketlens.functions.numeric import ratio
from marketlens.operators.baskets import basket_patterns, best_additions, item_counts, lift, pair_counts
from marketlens.operators.checkpoints import materialize
from marketlens.operators.independence import independence_tests
from marketlens.operators.percentiles import percentile_columns
from marketlens.operators.reach import reach_levels, rolling_distinct
from marketlens.plans.purchases import distinct_transactions, positive

#: Days that count for each figure, the day itself included.
ACTIVITY_DAYS = {"buyers_day": 1, "buyers_week": 7, "buyers_month": 30}


def rolling_active_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct buyers of each day, of the week and of the 30 days ending with it."""
    bought = purchases.where(positive()).select("id", event_date().alias("day"))
    counts = rolling_distinct(bought, "id", "day", ACTIVITY_DAYS)
    return counts.withColumn("stickiness", ratio("buyers_day", "buyers_month"))


def buyer_reach_levels(purchases: DataFrame) -> DataFrame:
    """Purchases and distinct buyers of each item and of all, by day, by month and in all."""
    typed = purchases.where(positive()).select("transaction_id", "id", "item_code", event_date().alias("day"))
    levels = reach_levels(distinct_transactions(typed), "id", "item_code", "day")
    return levels.select(
        "item_code", "period", "period_start", F.col("rows").alias("purchases"), F.col("entities").alias("buyers")
    )


def items_bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of items that players buy on one day, and how much more often than chance."""
    bought = purchases.where(positive()).select("id", "date", "item_code")
    patterns = materialize(basket_patterns(bought, ["id", "date"], "item_code"))
    ones = item_counts(patterns)
    one, other = (
        ones.select(F.col("item").alias(f"item_{s}"), F.col("baskets").alias(f"baskets_{s}")) for s in "ab"
    )
    total = patterns.agg(F.sum("baskets").alias("n"))
    return (
        pair_counts(patterns).join(one, "item_a").join(other, "item_b").crossJoin(F.broadcast(total))
        .select(
            "item_a", "item_b", "baskets", "baskets_a", "baskets_b",
            lift(F.col("baskets"), F.col("baskets_a"), F.col("baskets_b"), F.col("n")).alias("lift"),
        )
    )


def item_recommendations(purchases: DataFrame, items: DataFrame, most: int = 5) -> DataFrame:
    """For every buyer, the items they haven't bought that go best with what they have.

    Two items are as similar as the share of their buyers that they have in
    common.  Scores are worked out once for each set of items that someone has
    bought, however many buyers share it.
    """
    known = purchases.where(positive()).join(items.select("item_code"), "item_code", "left_semi")
    owned = materialize(known.groupBy("id").agg(F.array_sort(F.collect_set("item_code")).alias("items")))
    patterns = materialize(
        owned.groupBy("items").agg(F.count("*").alias("baskets")).withColumn("set", F.monotonically_increasing_id())
    )
    ones = item_counts(patterns)
    one, other = (ones.select(F.col("item").alias(f"item_{s}"), F.col("baskets").alias(f"n_{s}")) for s in "ab")
    similar = pair_counts(patterns).join(one, "item_a").join(other, "item_b").select(
        "item_a", "item_b", (F.col("baskets") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity")
    )
    both_ways = materialize(similar.union(similar.select("item_b", "item_a", "similarity")))
    by_items = patterns.select("set", "items").join(best_additions(patterns, both_ways, most), "set")
    ranked = owned.join(by_items, "items").select("id", F.posexplode("best").alias("place", "b"))
    names = items.select("item_code", F.col("game_items").alias("item"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), F.col("b.item").alias("item_code"), "b.below").join(
        names, "item_code"
    ).select("id", "rank", "item_code", "item", (-F.col("below")).alias("score"))


def repeat_buyer_intervals(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, the median days between a buyer's repeat purchases of it.

    Purchases of a day are counted first: all but one are intervals of no days.
    """
    typed = purchases.where(positive()).select("transaction_id", "id", "item_code", event_date().alias("day"))
    days = distinct_transactions(typed).groupBy("item_code", "id", "day").agg(F.count("*").alias("n"))
    before = F.lag("day").over(Window.partitionBy("item_code", "id").orderBy("day"))
    gaps = days.select("item_code", "id", "n", F.datediff("day", before).alias("gap"))
    first, same_day = F.col("gap").isNotNull().cast("long"), F.col("n") - 1
    per_buyer = gaps.groupBy("item_code", "id").agg(F.sum(first + same_day).alias("intervals"))
    totals = per_buyer.where(F.col("intervals") > 0).groupBy("item_code").agg(
        F.count("*").alias("repeat_buyers"), F.sum("intervals").alias("intervals")
    )
    each = gaps.select("item_code", F.explode(F.concat(
        F.when(F.col("gap").isNotNull(), F.array("gap")).otherwise(F.array().cast("array<int>")),
        F.array_repeat(F.lit(0), same_day.cast("int")),
    )).alias("gap"))
    # Gaps are days within the log's span, so an item has few distinct ones.
    median = percentile_columns(each, ["item_code"], {"median_days": ("gap", 0.5, "interpolated")}, bounded_domain=True)
    return totals.join(median, "item_code").join(items, "item_code").select(
        "item_code", F.col("game_items").alias("item"), "repeat_buyers", "intervals", "median_days"
    )


def purchase_factor_tests(players: DataFrame, races: DataFrame, purchases: DataFrame) -> DataFrame:
    """Whether character race or device makes a difference to paying and to buying."""
    buyers = purchases.where(positive()).select("id").distinct().withColumn("buys", F.lit(True))
    marked = players.join(buyers, "id", "left").select(
        F.when(F.col("race_id").isNotNull(), F.col("race_id").cast("string")).alias("race"), "tech_type",
        (F.col("payer") == 1).alias("payer"), F.coalesce("buys", F.lit(False)).alias("buyer"),
    )
    counts = materialize(marked.groupBy("race", "tech_type", "payer", "buyer").agg(F.count("*").alias("n")))
    known = counts.join(races.select(F.col("race_id").cast("string").alias("race")).distinct(), "race", "left_semi")
    tests = [
        rows.select(
            F.lit(attribute).alias("attribute"), F.lit(outcome).alias("test"), F.col(column).alias("value"),
            F.col(outcome).alias("outcome"), "n",
        )
        for attribute, column, rows in (("race", "race", known), ("device", "tech_type", counts))
        for outcome in ("payer", "buyer")
    ]
    stacked = tests[0]
    for more in tests[1:]:
        stacked = stacked.union(more)
    tested = independence_tests(stacked.where(F.col("value").isNotNull() & F.col("outcome").isNotNull()), ["attribute", "test"])
    # A test without any players still has its row.
    names = players.sparkSession.createDataFrame(
        [(a, o) for a in ("race", "device") for o in ("payer", "buyer")], "attribute string, test string"
    )
    return names.join(tested, ["attribute", "test"], "left").select(
        "attribute", F.col("test").alias("outcome"), F.coalesce("n", F.lit(0)).cast("long").alias("players"),
        "chi_square", F.coalesce("degrees", F.lit(0)).alias("degrees"), "p_value",
    )
