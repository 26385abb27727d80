"""Properties that must hold whatever the data layout."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlens.plans import purchases as P
from marketlens.sources.tables import load_purchase_tables


def test_tiers_do_not_depend_on_partitioning(spark, tables_dir):
    t = load_purchase_tables(spark, tables_dir)
    base = {r.id: r.tier for r in P.frequency_tier_assignment(t.players, t.purchases).collect()}
    shuffled = t.purchases.repartition(7, "transaction_id")
    again = {r.id: r.tier for r in P.frequency_tier_assignment(t.players.repartition(3), shuffled).collect()}
    assert base == again


def test_sales_shares_add_up_to_one(spark, tables_dir):
    t = load_purchase_tables(spark, tables_dir)
    total = P.item_popularity(t.game_items, t.purchases, t.players).agg(F.sum("sales_share")).first()[0]
    assert math.isclose(total, 1.0, rel_tol=1e-9)
    per_race = P.item_popularity_by_race(t.game_items, t.purchases, t.players, t.races)
    for r in per_race.groupBy("race").agg(F.sum("sales_share").alias("s")).collect():
        assert math.isclose(r.s, 1.0, rel_tol=1e-9)


def test_medians_do_not_depend_on_partitioning(spark, tables_dir):
    t = load_purchase_tables(spark, tables_dir)
    a = {r.item_code: r.median for r in P.item_amount_stats(t.purchases, t.game_items).collect()}
    b = {r.item_code: r.median for r in P.item_amount_stats(t.purchases.repartition(11), t.game_items).collect()}
    assert a == b


def test_mean_gap_is_mean_of_daily_gaps(spark, tables_dir):
    # Over all rows as stored, the mean of consecutive day gaps telescopes to
    # (last - first) / (rows - 1); check it against an explicit lag.
    from pyspark.sql import Window

    t = load_purchase_tables(spark, tables_dir)
    regular = P.regular_buyer_gaps(t.players, t.purchases)
    d = F.to_date("date")
    w = Window.partitionBy("id").orderBy(d)
    gaps = t.purchases.select("id", F.datediff(d, F.lag(d).over(w)).alias("g"))
    mean = gaps.groupBy("id").agg(F.avg("g").alias("m"))
    rows = regular.join(mean, "id").collect()
    assert rows
    for r in rows:
        assert r.mean_gap == float(math.floor(r.m + 0.5))
