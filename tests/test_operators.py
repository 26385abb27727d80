"""Operators checked against brute-force Python on small frames built here."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlens.operators.modes import grouped_modes
from marketlens.operators.percentiles import approx_percentiles, percentile_table
from marketlens.operators.positions import equal_tiers
from marketlens.operators import selection
from marketlens.operators.selection import exact_percentiles, value_at
from marketlens.operators.segments import bucketize


def _disc(values, p):
    vs = sorted(values)
    k = max(1, math.ceil(Fraction(str(p)) * len(vs)))
    return vs[k - 1]


def _median(values):
    vs = sorted(values)
    n = len(vs)
    return vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2


def test_discrete_and_interpolated_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    # Group sizes from one value to a hot group with many ties; a null key too.
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 2500), ("hot", 30000), (None, 40)]:
        for i in range(n):
            v = rng.choice([1.0, 2.0, 2.0, 5.5]) if g == "hot" and i % 3 else round(rng.random() * 1000, 2)
            rows.append((g, v))
    rows += [("a", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.07, 0.1, 0.5, 0.99]
    disc = {(r.g, r.p): r.value for r in percentile_table(df, ["g"], "v", probs).collect()}
    interp = {r.g: r.value for r in percentile_table(df, ["g"], "v", [0.5], "interpolated").collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    for g, vs in by.items():
        for p in probs:
            assert disc[(g, p)] == _disc(vs, p), (g, p)
        assert interp[g] == _median(vs), g
    assert ("empty", 0.5) not in disc


def test_value_count_path_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [(g, float(rng.randint(0, 30) * 100)) for g, n in [("a", 1), ("b", 4), ("c", 999)] for _ in range(n)]
    rows += [(None, 500.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.07, 0.1, 0.5, 0.99]
    disc = {(r.g, r.p): r.value for r in percentile_table(df, ["g"], "v", probs, bounded_domain=True).collect()}
    interp = {r.g: r.value for r in percentile_table(df, ["g"], "v", [0.5], "interpolated", bounded_domain=True).collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    assert set(interp) == set(by)
    for g, vs in by.items():
        for p in probs:
            assert disc[(g, p)] == _disc(vs, p)
        assert interp[g] == _median(vs)


def test_edge_case_percentiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    got = {r.p: r.value for r in percentile_table(df, [], "v", [0.01, 0.5, 0.99]).collect()}
    assert got == {0.01: 1.0, 0.5: 2.0, 0.99: 4.0}
    med = percentile_table(df, [], "v", [0.5], "interpolated").first().value
    assert med == 2.5


def test_approx_percentiles_within_rank_tolerance(spark):
    values = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    vs = sorted(values)
    n = len(vs)
    for r in approx_percentiles(df, [], "v", [0.1, 0.5, 0.9], accuracy=1000).collect():
        below = sum(1 for x in vs if x < r.value) / n
        at_or_below = sum(1 for x in vs if x <= r.value) / n
        assert below <= r.p + 0.001 and at_or_below >= r.p - 0.001
        assert r.value in set(values)


@pytest.mark.parametrize("parts", [2, 4096])
def test_distributed_tiers_equal_ntile(spark, monkeypatch, parts):
    monkeypatch.setattr(selection, "PARTS", parts)
    rng = random.Random(5)
    # A third of the rows share one sort value, so a tier ends inside it.
    data = [(i, float(rng.choice([3, 3, 3, 1, 2, 4, 5, 6, 7]))) for i in range(1, 301)]
    df = spark.createDataFrame(data, "id long, gap double")
    tiers = equal_tiers(df, "gap", "id", ["low", "moderate", "high"], ascending=False)
    got = {r.id: r.tier for r in tiers.collect()}
    ordered = sorted(data, key=lambda x: (-x[1], x[0]))
    n = len(ordered)
    q, r = divmod(n, 3)
    sizes = [q + 1 if i < r else q for i in range(3)]
    expect = {}
    pos = 0
    for label, size in zip(["low", "moderate", "high"], sizes):
        for row in ordered[pos: pos + size]:
            expect[row[0]] = label
        pos += size
    assert got == expect


@pytest.mark.parametrize("parts", [2, 4096])
def test_value_at_every_kind_of_position(spark, monkeypatch, parts):
    monkeypatch.setattr(selection, "PARTS", parts)
    rng = random.Random(8)
    values = sorted([7.5] * 900 + [rng.gauss(0, 100) for _ in range(2100)])
    df = spark.createDataFrame([(v,) for v in rng.sample(values, len(values))], "v double")
    for at in (0, 1, 999, 1500, 2998, 2999):
        assert value_at(df, F.col("v"), at) == (values[at], sum(v < values[at] for v in values))


def test_search_between_two_common_values_ends(spark, monkeypatch):
    """Rare values between two very common ones, numbers far apart, and passes counted."""
    passes = []
    count = selection._part
    monkeypatch.setattr(selection, "_part", lambda *a: passes.append(1) or count(*a))
    rows = spark.range(300_000).select(
        F.when(F.col("id") < 145_000, 1.0).when(F.col("id") >= 155_000, 2.0)
        .otherwise(1 + (F.col("id") - 144_999) / 10_002).alias("v"),
        F.when(F.col("id") % 2 == 0, F.lit(-(2**62)) - F.col("id")).otherwise(F.lit(2**62) + F.col("id")).alias("k"),
    )
    assert value_at(rows, F.col("v"), 150_000) == (1 + 5001 / 10_002, 150_000)
    assert value_at(rows, F.col("k"), 149_999) == (-(2**62), 149_999)
    assert value_at(rows, F.col("k"), 150_000) == (2**62 + 1, 150_000)
    assert len(passes) <= 12


def test_percentiles_of_several_columns(spark):
    rng = random.Random(3)
    big = [10.0 ** rng.uniform(-300, 300) for _ in range(400)] + [float("inf"), float("-inf")]
    rows = [(v, rng.randint(0, 5) if i % 3 else None, None) for i, v in enumerate(big)]
    df = spark.createDataFrame(rows, "a double, b int, c double")
    levels = [0.01, 0.07, 0.5, 0.99]
    got = exact_percentiles(df, {f"{c}{p}": (c, p, "discrete") for c in "abc" for p in levels})
    for at, c in enumerate("ab"):
        for p in levels:
            assert got[f"{c}{p}"] == _disc([r[at] for r in rows if r[at] is not None], p)
    assert {got[f"c{p}"] for p in levels} == {None}
    assert exact_percentiles(df, {"m": ("b", 0.5, "interpolated")})["m"] == _median([r[1] for r in rows if r[1] is not None])


def test_cut_offs_neither_shuffle_nor_sort_rows(spark):
    """The plan only compares rows with the cut-offs, even where nothing may be broadcast by its size."""
    from marketlens.plans.listings import trimmed_flats
    from marketlens.sources.tables import read_table
    from tests.conftest import data_dir

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = trimmed_flats(read_table(spark, f"{data_dir()}/sf0.001", "flats"))._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    physical = plan.split("== Physical Plan ==")[1]
    assert "hashpartitioning" not in physical and "SortMergeJoin" not in physical and "Sort [" not in physical


def test_tiers_of_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, v double")
    tiers = equal_tiers(df, "v", "id", ["a", "b", "c"])
    assert sorted(tuple(r) for r in tiers.select("id", "tier").collect()) == [(1, "a"), (2, "b")]
    assert equal_tiers(df.limit(0), "v", "id", ["a", "b", "c"]).collect() == []


def test_tied_modes_and_all_null_groups(spark):
    df = spark.createDataFrame(
        [("x", 1), ("x", 1), ("x", 2), ("x", 2), ("y", None), ("y", None), ("z", 3)], "g string, v int"
    )
    got = sorted((r.g, r.v, r.mode_count) for r in grouped_modes(df, ["g"], "v").collect())
    assert got == [("x", 1, 2), ("x", 2, 2), ("y", None, 0), ("z", 3, 1)]
    kept = sorted(r.g for r in grouped_modes(df, ["g"], "v", keep_all_null=False).collect())
    assert "y" not in kept


def test_duration_buckets(spark):
    days = [30.0, 30.5, 31.0, 90.0, 91.0, 180.0, 181.0, None]
    df = spark.createDataFrame([(d,) for d in days], "d double")
    from marketlens.plans.listings import DURATION_BUCKETS, DURATION_OTHER

    labels = [r.b for r in df.select(bucketize("d", DURATION_BUCKETS, DURATION_OTHER).alias("b")).collect()]
    assert labels == [
        "under a month", "over half a year", "up to a quarter", "up to a quarter",
        "up to half a year", "up to half a year", "over half a year", "over half a year",
    ]


def test_rounding_helpers(spark):
    from marketlens.functions.numeric import round_half_away, round_half_even, rounded_share

    row = spark.range(1).select(
        round_half_away(F.lit(19949.9), -2).alias("a"),
        round_half_away(F.lit(19950.0), -2).alias("b"),
        round_half_even(F.lit(2.5), 0).alias("c"),
        rounded_share(F.lit(2), F.lit(3), 2).alias("d"),
        rounded_share(F.lit(1), F.lit(8), 2).alias("e"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e) == (19900.0, 20000.0, 2.0, 0.67, 0.13)


def test_purchase_gaps_match_sorted_log(spark):
    from marketlens.plans import purchases as P

    rng = random.Random(9)
    # Player 1 holds most rows; a few are copies.
    rows = [
        (i, 1 if rng.random() < 0.6 else rng.randint(2, 6), f"2024-03-{rng.randint(1, 30):02d}", f"{rng.randint(0, 3):02d}:00:00")
        for i in range(150)
    ]
    df = spark.createDataFrame(rows + rows[:20], "transaction_id long, id long, date string, time string")
    got = {r.transaction_id: r.gap_days for r in P.purchase_gaps(df).collect()}
    expect, last = {}, {}
    for pid, date, _, tid in sorted((p, d, t, i) for i, p, d, t in rows):
        day = int(date[-2:])
        expect[tid] = day - last[pid] if pid in last else None
        last[pid] = day
    assert got == expect
