"""Models checked against brute force or held-out data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.plans import models as M
from marketlens.sources.schemas import PLAYERS, PURCHASES


def test_regression_matches_numpy_least_squares(spark, tables_dir):
    sample = jobs._sample(spark, tables_dir)
    got = {r.term: r.estimate for r in M.unit_price_regression(sample).collect()}
    rows = sample.where(F.col("days_exposition").isNotNull() & F.col("rooms").isNotNull()).select(
        "unit_price", "total_area", "rooms", "region"
    ).collect()
    x = np.array([[1.0, math.log(r.total_area), r.rooms, 1.0 if r.region == "Nordgrad" else 0.0] for r in rows])
    y = np.array([math.log(r.unit_price) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for term, b in zip(M.TERMS, beta):
        assert math.isclose(got[term], b, rel_tol=1e-6, abs_tol=1e-9)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)
    assert got["rows"] == len(rows)


def test_regression_singular_design(spark):
    schema = "id long, city string, region string, total_area double, rooms int, balcony int, " \
             "first_day_exposition date, days_exposition double, last_price double, unit_price double, duration string"
    import datetime as dt

    rows = [(i, "A", "province", 40.0 + i, 2, 1, dt.date(2018, 1, 1), 10.0, 1e6, 30000.0 + i, "x") for i in range(10)]
    got = {r.term: r.estimate for r in M.unit_price_regression(spark.createDataFrame(rows, schema)).collect()}
    assert got["intercept"] is None and got["rows"] == 10.0


def _lloyd(points, centres, rounds=100):
    assign = None
    for _ in range(rounds):
        new = [min(range(len(centres)), key=lambda k: ((p[0] - centres[k][0]) ** 2 + (p[1] - centres[k][1]) ** 2, k)) for p in points]
        if new == assign:
            break
        assign = new
        for k in range(len(centres)):
            members = [p for p, a in zip(points, assign) if a == k]
            if members:
                centres[k] = (sum(m[0] for m in members) / len(members), sum(m[1] for m in members) / len(members))
    return assign, centres


def test_kmeans_matches_plain_lloyd(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    players = [(i, i % 2, 1, "m") for i in range(1, 41)]
    purchases = []
    t = 0
    for pid in range(1, 41):
        for _ in range(rng.randint(1, 30)):
            t += 1
            purchases.append((t, pid, "2024-01-01", "00:00:00", 1, round(rng.uniform(1, 500), 2), dt.datetime(2024, 1, 1)))
    pl = spark.createDataFrame(players, PLAYERS)
    pu = spark.createDataFrame(purchases, PURCHASES)
    got = {r.cluster: r for r in M.buyer_spend_clusters(pu, pl).collect()}

    spend = {}
    count = {}
    for _, pid, _, _, _, amount, _ in purchases:
        spend[pid] = spend.get(pid, 0.0) + amount
        count[pid] = count.get(pid, 0) + 1
    buyers = sorted(spend, key=lambda p: (spend[p], p))
    points = [(math.log1p(count[p]), math.log1p(spend[p])) for p in buyers]
    sizes = [10, 10, 10, 10]
    centres, pos = [], 0
    for s in sizes:
        grp = points[pos: pos + s]
        centres.append((sum(g[0] for g in grp) / s, sum(g[1] for g in grp) / s))
        pos += s
    assign, centres = _lloyd(points, centres)
    for k in range(4):
        assert got[k + 1].buyers == assign.count(k)
        assert math.isclose(got[k + 1].centre_log_spend, centres[k][1], rel_tol=1e-9)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_payer_model_beats_chance_on_held_out_players(spark, tables_dir):
    scored = jobs.payer_propensity_model(spark, tables_dir)
    test = scored.where((F.col("split") == "test") & F.col("payer").isin(0, 1)).collect()
    assert len(test) > 50
    assert _auc([r.score for r in test], [r.payer for r in test]) > 0.55


def test_payer_model_reads_the_purchase_log_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    players = spark.createDataFrame(
        [(i, i % 2, i % 3, "pc" if i % 5 else "phone") for i in range(60)], "id long, payer int, race_id int, tech_type string"
    )
    races = spark.createDataFrame([(0, "elf"), (1, "orc")], "race_id int, race string")
    rows = [(t, t % 40, t % 7, float(t % 4), f"2021-01-{t % 28 + 1:02}") for t in range(200)]
    kinds = "transaction_id long, id long, item_code long, amount double, date string"
    purchases = spark.createDataFrame(rows, kinds).mapInArrow(count, kinds)
    assert M.payer_propensity_model(players, races, purchases).count() == 60
    assert read.value == 200


def test_days_model_beats_constant_on_held_out_listings(spark, tables_dir):
    pred = jobs.days_on_market_model(spark, tables_dir)
    train_mean = pred.where(F.col("split") == "train").agg(F.avg(F.log1p("days_exposition"))).first()[0]
    test = pred.where(F.col("split") == "test").collect()
    model_err = sum((math.log1p(r.predicted_days) - math.log1p(r.days_exposition)) ** 2 for r in test)
    const_err = sum((train_mean - math.log1p(r.days_exposition)) ** 2 for r in test)
    assert model_err < const_err
