"""Approximate jobs meet their stated tolerances against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.plans import approx as A
from marketlens.plans import jobs
from marketlens.plans import listings as L
from marketlens.plans import purchases as P
from marketlens.sources.tables import read_table


def _rank_ok(values, v, p, tol):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below <= p + tol and at_or_below >= p - tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_one_percent(spark, folder):
    from tests.conftest import data_dir

    pur = read_table(spark, f"{data_dir()}/{folder}", "purchases")
    values = [r.amount for r in P.distinct_transactions(pur).where(F.col("amount").isNotNull()).collect()]
    rows = A.approx_amount_quantiles(pur).collect()
    assert [r.p for r in rows] == list(A.AMOUNT_LEVELS)
    for r in rows:
        assert r["values"] == len(values)
        assert r.amount_at_p in set(values)
        assert _rank_ok(values, r.amount_at_p, r.p, 0.01)


def test_distinct_buyer_estimates_within_five_percent(spark, tables_dir):
    pur = read_table(spark, tables_dir, "purchases")
    pos = pur.where(F.col("amount") > 0)
    exact = {r.item_code: (r.b, r.t) for r in pos.groupBy("item_code").agg(
        F.count_distinct("id").alias("b"), F.count_distinct("transaction_id").alias("t")).collect()}
    for r in A.approx_buyers_per_item(pur).collect():
        b, t = exact[r.item_code]
        assert abs(r.buyers_estimate - b) <= max(1, 0.05 * b)
        assert r.purchases == t
    daily = {r.d: r.b for r in pos.groupBy(F.to_date("date").alias("d")).agg(F.count_distinct("id").alias("b")).collect()}
    daily[None] = pos.select("id").distinct().count()
    got = {r.event_date: r.buyers_estimate for r in A.approx_daily_distinct_buyers(pur).collect()}
    assert set(got) == set(daily)
    for d, b in daily.items():
        assert abs(got[d] - b) <= max(1, 0.05 * b)


def test_top_items_shares(spark, tables_dir):
    pur = read_table(spark, tables_dir, "purchases")
    items = read_table(spark, tables_dir, "game_items")
    txns = P.distinct_transactions(pur).where(F.col("amount") > 0)
    total = txns.count()
    exact = {r.item_code: r["count"] / total for r in txns.groupBy("item_code").count().collect()}
    got = {r.item_code: r.share_estimate for r in A.approx_top_items(pur, items).collect()}
    for code, share in exact.items():
        if share >= 0.01:
            assert code in got
        if share < 0.005:
            assert code not in got
    for code, est in got.items():
        assert abs(est - exact[code]) <= 0.001


def test_unit_price_quantiles_by_city(spark, tables_dir):
    sample = jobs._sample(spark, tables_dir)
    by_city = {}
    for r in sample.select("city", "unit_price").collect():
        by_city.setdefault(r.city, []).append(r.unit_price)
    rows = L.approx_unit_price_quantiles_by_city(sample).collect()
    assert len(rows) == 3 * len(by_city)
    for r in rows:
        values = by_city[r.city]
        assert r.listings == len(values)
        assert r.price_at_p in set(values)
        assert _rank_ok(values, r.price_at_p, r.p, 0.01)


def test_outlier_bounds_approx_within_a_tenth_of_a_percent(spark, tables_dir):
    flats = read_table(spark, tables_dir, "flats")
    approx = L.flat_outlier_bounds(flats, approximate=True).first().asDict()
    cols = {"area_p99": ("total_area", 0.99), "rooms_p99": ("rooms", 0.99), "balcony_p99": ("balcony", 0.99),
            "ceiling_p99": ("ceiling_height", 0.99), "ceiling_p1": ("ceiling_height", 0.01)}
    for name, (col, p) in cols.items():
        values = [r[0] for r in flats.select(col).where(F.col(col).isNotNull()).collect()]
        assert approx[name] in set(values)
        assert _rank_ok(values, approx[name], p, 0.001)
