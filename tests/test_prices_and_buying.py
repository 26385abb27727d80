"""Price periods, forecasts and buying reports on small cases.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets
from marketlens.operators.independence import chi_square_tail, independence_tests
from marketlens.operators.reach import reach_levels, rolling_distinct
from marketlens.plans import buying, forecasts, jobs, prices
from marketlens.sources.tables import read_table
from tests.conftest import data_dir

ADS = "id long, first_day_exposition date, days_exposition double, last_price double"
CHANGES = "change_id long, id long, changed_at timestamp_ntz, old_price double, new_price double"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2018, 1, day, hour)


def test_periods_on_the_edges_of_the_exposure(spark):
    first = dt.date(2018, 1, 2)
    ads = spark.createDataFrame([(1, first, 10.5, 90.0), (2, first, None, 50.0), (3, first, 0.5, 7.0)], ADS)
    changes = spark.createDataFrame([
        (1, 1, at(2), 100.0, 95.0),  # as the exposure starts: the first period has no length
        (2, 1, at(5, 3), 95.0, 95.0),  # saved without a change
        (4, 1, at(7), 96.0, 90.0), (3, 1, at(7), 95.0, 96.0),  # at one moment, by id
        (5, 1, at(12), 90.0, 80.0),  # as the exposure ends: 10.5 days round to 10
        (6, 2, at(1, 23), 60.0, 50.0), (7, 9, at(5), 1.0, 2.0), (8, 3, at(2), 1.0, 2.0),
    ], CHANGES)
    periods = sorted(tuple(r) for r in prices.listing_price_timeline(ads, changes).collect())
    assert periods == [(1, at(2), at(7), 95.0), (1, at(7), at(12), 90.0), (2, at(2), None, 50.0)]
    rejected = {r["change_id"]: r["reason"] for r in prices.rejected_changes(ads, changes).collect()}
    outside, unknown = prices.OUTSIDE_EXPOSURE, prices.UNKNOWN_LISTING
    assert rejected == {5: outside, 6: outside, 7: unknown, 8: outside}


def test_periods_cover_every_exposure(spark, tables_dir):
    timeline = jobs.listing_price_timeline(spark, tables_dir)
    ads = read_table(spark, tables_dir, "advertisement")
    per_listing = defaultdict(list)
    for r in timeline.collect():
        per_listing[r["id"]].append((r["valid_from"], r["valid_to"]))
    for r in prices.exposures(ads).collect():
        periods = sorted(per_listing.pop(r["id"], []), key=lambda p: p[0])
        if r["end_day"] is None or r["end_day"] > r["first_day"]:
            assert periods[0][0].date() == r["first_day"]
            assert periods[-1][1] == (r["end_day"] and dt.datetime.combine(r["end_day"], dt.time()))
            assert all(a[1] == b[0] for a, b in zip(periods, periods[1:]))
        else:
            assert not periods
    assert not per_listing


def test_index_counts_a_listing_on_its_first_month_end_but_not_on_its_last(spark):
    sample = spark.createDataFrame([(1, "a", 10.0), (2, "a", 20.0), (3, "b", 1.0)], "id long, region string, total_area double")
    end = dt.datetime(2018, 1, 31)
    timeline = spark.createDataFrame(
        [(1, end, dt.datetime(2018, 2, 28), 100.0), (2, at(1), end, 60.0), (2, end, None, 50.0), (4, at(1), None, 1.0)],
        "id long, valid_from timestamp_ntz, valid_to timestamp_ntz, price double",
    )
    index = prices.asking_price_index(sample, timeline, dt.date(2017, 12, 1), dt.date(2018, 2, 28))
    found = {(r[0], r[1].month): tuple(r)[2:] for r in index.collect()}
    assert found == {
        ("a", 12): (0, None, None), ("a", 1): (2, 6.25, 2.5), ("a", 2): (1, 2.5, 2.5),
        **{("b", m): (0, None, None) for m in (12, 1, 2)},
    }


def test_distinct_counts_without_copied_rows(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, *range(2, 40)]), rng.choice("pqr"), dt.date(2024, 1, 1) + dt.timedelta(int(rng.expovariate(0.03))))
            for _ in range(1500)]
    df = spark.createDataFrame(rows, "who long, what string, day date")
    first, last = min(r[2] for r in rows), max(r[2] for r in rows)
    counts = {r[0]: tuple(r)[1:] for r in rolling_distinct(df, "who", "day", {"d": 1, "w": 7, "m": 30}).collect()}
    assert len(counts) == (last - first).days + 1
    for day, found in counts.items():
        assert found == tuple(
            len({w for w, _, d in rows if day - dt.timedelta(n) < d <= day}) for n in (1, 7, 30)
        )
    whole = {(r["what"], r["period"], r["period_start"]): (r["rows"], r["entities"]) for r in reach_levels(df, "who", "what", "day").collect()}
    expected = defaultdict(list)
    for who, what, day in rows:
        for part in (what, None):
            for period, start in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                expected[part, period, start].append(who)
    assert whole == {key: (len(found), len(set(found))) for key, found in expected.items()}
    assert rolling_distinct(df.limit(0), "who", "day", {"d": 1}).count() == 0


def test_a_huge_basket_is_paired_in_parts(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART", 7)
    rows = [(1, i) for i in range(100)] * 2 + [(2, 3), (2, 5), (3, 3), (4, None)]
    patterns = baskets.basket_patterns(spark.createDataFrame(rows, "b long, i long"), ["b"], "i")
    pairs = {tuple(r)[:2]: r["baskets"] for r in baskets.pair_counts(patterns).collect()}
    assert len(pairs) == 100 * 99 // 2
    assert {p for p, n in pairs.items() if n > 1} == {(3, 5)}


@pytest.mark.parametrize("scored, held, cells", [(512, 1 << 19, 1 << 22), (4, 30, 40)])
def test_best_additions_match_plain_sums(spark, monkeypatch, scored, held, cells):
    for name, value in (("SCORED", scored), ("TASK_ITEMS", held), ("CELLS", cells)):
        monkeypatch.setattr(baskets, name, value)
    rng = random.Random(6)
    # Few different similarities, so that many scores tie; item 99 is like nothing.
    alike = {(a, b): rng.choice([0.25, 0.5]) for a in range(20) for b in range(a) if rng.random() < 0.4}
    alike |= {(b, a): s for (a, b), s in alike.items()}
    sets = [sorted(rng.sample(range(20), rng.randint(1, 8))) for _ in range(30)] + [[99], list(range(20))]
    found = baskets.best_additions(
        spark.createDataFrame(list(enumerate(sets)), "set long, items array<long>"),
        spark.createDataFrame([(*p, s) for p, s in alike.items()], "item_a long, item_b long, similarity double"), 5,
    )
    expected = {}
    for i, items in enumerate(sets):
        scores = {b: sum(alike.get((a, b), 0) for a in items) for b in range(20) if b not in items}
        if best := sorted((-score, b) for b, score in scores.items() if score > 0)[:5]:
            expected[i] = best
    assert {r["set"]: [tuple(b) for b in r["best"]] for r in found.collect()} == expected


@pytest.mark.parametrize("value, degrees, tail", [
    (3.841, 1, 0.05), (5.991, 2, 0.05), (6.635, 1, 0.01), (15.086, 5, 0.01), (18.307, 10, 0.05), (124.342, 100, 0.05),
    (0.0, 3, 1.0), (2000.0, 1, 0.0),
])
def test_chi_square_tail_matches_tables(value, degrees, tail):
    assert chi_square_tail(value, degrees) == pytest.approx(tail, abs=5e-5)


def test_independence_of_a_known_table(spark):
    # The grid 10, 20 / 30, 40 has chi-square 100 * (10 * 40 - 20 * 30)^2 / (30 * 70 * 40 * 60).
    rows = [("t", "x", "yes", 10), ("t", "x", "no", 20), ("t", "y", "yes", 30), ("t", "y", "no", 40),
            ("none", "x", "yes", 5), ("none", "y", "yes", 6), ("empty cell", "x", "yes", 5), ("empty cell", "y", "no", 5)]
    found = {r[0]: tuple(r)[1:] for r in independence_tests(
        spark.createDataFrame(rows, "test string, value string, outcome string, n long"), ["test"]).collect()}
    assert found["t"] == (100, pytest.approx(100 * 200**2 / (30 * 70 * 40 * 60)), 1, pytest.approx(0.3729, abs=1e-4))
    assert found["none"] == (11, None, 0, None)
    assert found["empty cell"][:3] == (10, pytest.approx(10.0), 1)


def test_factor_tests_match_a_plain_table(spark, tables_dir):
    players, races, purchases = (read_table(spark, tables_dir, n).toPandas() for n in ("players", "races", "purchases"))
    players["buyer"] = players["id"].isin(purchases[purchases["amount"] > 0]["id"])
    for r in jobs.purchase_factor_tests(spark, tables_dir).collect():
        own = players[players["race_id"].isin(races["race_id"])] if r["attribute"] == "race" else players
        own = own[own["payer"].notna()] if r["outcome"] == "payer" else own
        values = own["race_id" if r["attribute"] == "race" else "tech_type"]
        table = own.groupby([values, own[r["outcome"]] == 1]).size().unstack(fill_value=0).to_numpy()
        expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0) / table.sum()
        assert r["players"] == table.sum() and r["degrees"] == (len(table) - 1) * (table.shape[1] - 1)
        assert r["chi_square"] == pytest.approx(((table - expected) ** 2 / expected).sum())


def test_listing_forecast_beats_the_share_removed_and_knows_nothing_later(spark):
    day = dt.date(2018, 7, 1)
    root = f"{data_dir()}/sf0.1"
    sample = jobs._sample(spark, root)
    forecast = forecasts.open_listing_forecast(sample, [day]).toPandas().set_index("id")["removed_in_90"]
    end = prices.exposures(sample).toPandas().set_index("id")["end_day"].reindex(forecast.index)
    outcome = np.array([e is not None and e == e and (e - day).days <= 90 for e in end], float)
    assert len(forecast) >= 1000 and forecast.between(0, 1).all()
    assert ((forecast - outcome) ** 2).mean() < outcome.var()
    # Everything after the day is made different.
    end_day = F.date_add("first_day_exposition", F.bround("days_exposition").cast("int"))
    later = sample.where(F.col("first_day_exposition") <= day).withColumn(
        "days_exposition", F.when(end_day <= F.lit(day), F.col("days_exposition"))
    )
    again = forecasts.open_listing_forecast(later, [day]).toPandas().set_index("id")["removed_in_90"]
    assert np.allclose(again.reindex(forecast.index), forecast, atol=1e-12)


def test_buyer_forecast_beats_the_share_that_came_back_and_knows_nothing_later(spark):
    day = dt.date(2024, 10, 1)
    purchases = read_table(spark, f"{data_dir()}/sf0.1", "purchases")
    forecast = forecasts.buyer_return_forecast(purchases, [day]).toPandas().set_index("id")["buys_in_90"]
    back = purchases.where((F.col("amount") > 0) & F.col("date").between("2024-10-01", "2024-12-29")).select("id").distinct().toPandas()["id"]
    outcome = forecast.index.isin(back).astype(float)
    assert len(forecast) >= 1000 and forecast.between(0, 1).all()
    assert ((forecast - outcome) ** 2).mean() < outcome.var()
    known = purchases.where(F.col("received_at") < F.lit(day).cast("timestamp_ntz"))
    again = forecasts.buyer_return_forecast(known, [day]).toPandas().set_index("id")["buys_in_90"]
    assert np.allclose(again.reindex(forecast.index), forecast, atol=1e-12)


def test_recommendations_leave_out_what_was_bought(spark, tables_dir):
    purchases, items = (read_table(spark, tables_dir, n) for n in ("purchases", "game_items"))
    found = buying.item_recommendations(purchases, items)
    owned = purchases.where("amount > 0").select("id", "item_code")
    assert found.count() > 0 and found.join(owned, ["id", "item_code"]).count() == 0
