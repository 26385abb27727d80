"""Report semantics on small tables built in the test (edge cases by hand)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import listings as L
from marketlens.plans import purchases as P
from marketlens.sources.schemas import ADVERTISEMENT, FLATS, GAME_ITEMS, PLAYERS, PURCHASES, RACES, SETTLEMENT_KINDS, SETTLEMENTS
from marketlens.sources.tables import ListingTables

D = dt.date


def _flats(spark, rows):
    full = [r + (None,) * (len(FLATS.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, FLATS)


def _sample(spark, rows):
    schema = "id long, city string, region string, total_area double, rooms int, balcony int, " \
             "first_day_exposition date, days_exposition double, last_price double, unit_price double, duration string"
    return spark.createDataFrame(rows, schema)


def test_bounds_come_from_all_flats_and_are_strict(spark):
    # Town flats of 30 and 40 m2 pass because the bound comes from every flat (500).
    flats = _flats(spark, [(1, 1, 1, 30.0, 1), (2, 1, 1, 40.0, 2), (3, 2, 2, 500.0, 3)])
    bounds = L.flat_outlier_bounds(flats).first()
    assert bounds.area_p99 == 500.0
    kept = sorted(r.id for r in L.trimmed_flats(flats).collect())
    assert kept == [1, 2]
    q = {r.id: r for r in L.flat_outlier_quarantine(flats).collect()}
    assert list(q) == [3] and q[3].area_fail and q[3].rooms_fail and not q[3].ceiling_fail


def test_null_area_fails_other_nulls_pass(spark):
    flats = _flats(spark, [(1, 1, 1, 10.0, None), (2, 1, 1, None, 1), (3, 1, 1, 99.0, 5)])
    kept = sorted(r.id for r in L.trimmed_flats(flats).collect())
    assert kept == [1]


def test_listing_sample_band_and_region(spark):
    flats = _flats(spark, [(i, 1 if i < 3 else 2, 1, 1.0, 1) for i in range(1, 6)] + [(9, 1, 1, 1000.0, 9)])
    ads = spark.createDataFrame(
        [(1, D(2018, 1, 1), None, 19949.9), (2, D(2018, 1, 1), 10.0, 19950.0),
         (3, D(2018, 1, 1), 30.5, 340049.9), (4, D(2018, 1, 1), 5.0, 340050.0), (5, D(2018, 1, 1), 7.0, 50000.0)],
        ADVERTISEMENT,
    )
    settlements = spark.createDataFrame([(1, "Nordgrad"), (2, "Elsewhere")], SETTLEMENTS)
    kinds = spark.createDataFrame([(1, "town")], SETTLEMENT_KINDS)
    tables = ListingTables(flats, ads, settlements, kinds)
    rows = {r.id: r for r in L.listing_sample(tables).collect()}
    assert sorted(rows) == [2, 3, 5]
    assert rows[2].unit_price == 20000.0 and rows[3].unit_price == 340000.0
    assert rows[2].region == "Nordgrad" and rows[3].region == "province"
    assert rows[3].duration == "over half a year"
    bands = {(r.region, r.band): r.listings for r in L.price_band_checks(tables).collect()}
    assert bands[("Nordgrad", "below")] == 1 and bands[("province", "above")] == 1
    assert len(bands) == 8


def test_duration_profile_multiplies_tied_modes(spark):
    rows = [
        (i, "A", "province", 50.0, r, b, D(2018, 1, 1), 10.0, 1e6, 20000.0, "under a month")
        for i, (r, b) in enumerate([(1, 0), (1, 0), (2, 1), (2, 1)])
    ]
    # A group with only unknown balconies is absent.
    rows += [(10, "A", "Nordgrad", 50.0, 1, None, D(2018, 1, 1), 10.0, 1e6, 20000.0, "under a month")]
    out = L.listing_duration_profile(_sample(spark, rows)).collect()
    assert len(out) == 4
    assert {(r.rooms_mode, r.balcony_mode) for r in out} == {(1, 0), (1, 1), (2, 0), (2, 1)}
    assert all(r.region == "province" and r.listings == 4 for r in out)


def test_seasonality_year_range_and_end_month(spark):
    rows = [
        (1, "A", "province", 50.0, 1, 1, D(2014, 12, 31), 5.0, 1e6, 20000.0, "x"),
        (2, "A", "province", 50.0, 1, 1, D(2015, 1, 1), 0.5, 1e6, 20000.0, "x"),
        (3, "A", "province", 50.0, 1, 1, D(2018, 12, 31), 1.0, 1e6, 20000.0, "x"),
        (4, "A", "province", 50.0, 1, 1, D(2019, 1, 1), 5.0, 1e6, 20000.0, "x"),
    ]
    out = {r.month: r for r in L.listing_seasonality(_sample(spark, rows)).collect()}
    # 2015-01-01 + round_half_even(0.5) stays in January; 2018-12-31 + 1 day ends in January.
    assert set(out) == {"January"}
    assert out["January"].published == 1 and out["January"].removed == 2


def test_city_summary_keeps_top_half_and_dispersion(spark):
    counts = {"A": 5, "B": 4, "C": 3, "D": 3, "E": 1}
    rows = []
    i = 0
    for city, n in counts.items():
        for _ in range(n):
            i += 1
            rows.append((i, city, "province", 50.0, 1, 1, D(2018, 1, 1), 10.0 if i % 2 else None, 1e6, 20000.0, "x"))
    summary = L.city_market_summary(_sample(spark, rows))
    assert [r.city for r in summary.collect()] == ["A", "B", "C"]
    means = spark.createDataFrame([(100.0, 50.0), (200.0, 50.0), (300.0, 50.0)], "price_mean double, area_mean double")
    d = L.city_dispersion(means).first()
    assert (d.price_mean, d.price_cv_pct, d.area_cv_pct) == (200.0, 50.0, 0.0)


def test_amount_statistics(spark):
    rows = [(i, 1, "2024-01-01", "00:00:00", 1, a, dt.datetime(2024, 1, 1)) for i, a in enumerate([0.0, 10.0, 20.0, 50.0, None])]
    pur = spark.createDataFrame(rows, PURCHASES)
    s = P.purchase_amount_stats(pur).first()
    assert (s.events, s.total, s.min, s.max, s.mean, s.median, s.stddev) == (5, 80.0, 0.0, 50.0, 20.0, 15.0, 21.6)
    checks = {r.check: r.events for r in P.amount_anomaly_counts(pur).collect()}
    assert checks == {"zero": 1, "null": 1}
    assert P.zero_amount_share(pur).first().zero_share == 0.2
    empty = spark.createDataFrame([], PURCHASES)
    assert P.zero_amount_share(empty).first().zero_share is None


def test_payer_groups_keep_null_flag_apart(spark):
    players = spark.createDataFrame([(1, 0, 1, "mobile"), (2, None, 1, "mobile"), (3, 1, 1, "pc")], PLAYERS)
    rows = [(10 + i, pid, "2024-01-01", "00:00:00", 1, 5.0, dt.datetime(2024, 1, 1)) for i, pid in enumerate([1, 2, 3, 3])]
    pur = spark.createDataFrame(rows, PURCHASES)
    out = sorted((r.payer_group, r.buyers, r.purchases_per_buyer) for r in P.payer_activity(players, pur).collect())
    assert out == [("non-payer", 1, 1), ("non-payer", 1, 1), ("payer", 1, 2)]


def test_race_share_without_payers_is_null(spark):
    races = spark.createDataFrame([(1, "Ashen"), (2, "Veil")], RACES)
    players = spark.createDataFrame([(1, 0, 1, "m"), (2, 0, 1, "m")], PLAYERS)
    out = {r.race: r for r in P.payer_share_by_race(players, races).collect()}
    assert out["Ashen"].players == 2 and out["Ashen"].payers is None and out["Ashen"].payer_share is None
    assert out["Veil"].players == 0


def test_item_popularity_zero_items_vanish(spark):
    items = spark.createDataFrame([(1, "W"), (2, "X"), (3, "Y"), (4, "Z")], GAME_ITEMS)
    players = spark.createDataFrame([(1, 0, 1, "m")], PLAYERS)
    rows = [(1, 1, "2024-01-01", "00:00:00", 1, 10.0, dt.datetime(2024, 1, 1)),
            (2, 1, "2024-01-01", "00:00:00", 1, 0.0, dt.datetime(2024, 1, 1)),
            (3, 1, "2024-01-01", "00:00:00", 3, 0.0, dt.datetime(2024, 1, 1)),
            (4, 1, "2024-01-01", "00:00:00", 4, None, dt.datetime(2024, 1, 1))]
    pur = spark.createDataFrame(rows, PURCHASES)
    out = {r.item: r.sales for r in P.item_popularity(items, pur, players).collect()}
    assert out == {"W": 1, "X": 0, "Z": 1}


def test_frequency_gaps_and_tiers(spark):
    players = spark.createDataFrame([(i, i % 2, 1, "m") for i in range(1, 8)], PLAYERS)
    rows = []
    t = 0
    for pid in range(1, 8):
        for k in range(25):
            t += 1
            rows.append((t, pid, f"2024-01-{1 + (k * pid) % 28:02d}", "00:00:00", 1, 1.0, dt.datetime(2024, 2, 1)))
        # One zero-amount purchase each: counted in gaps, not in qualification.
        t += 1
        rows.append((t, pid, "2024-03-01", "00:00:00", 1, 0.0, dt.datetime(2024, 3, 1)))
    pur = spark.createDataFrame(rows, PURCHASES)
    tiers = P.frequency_tier_assignment(players, pur).collect()
    sizes = {}
    for r in tiers:
        sizes[r.tier] = sizes.get(r.tier, 0) + 1
    assert sizes == {"low": 3, "moderate": 2, "high": 2}
    gaps = {r.id: r.mean_gap for r in tiers}
    assert gaps[1] == round((dt.date(2024, 3, 1) - dt.date(2024, 1, 1)).days / 25)


def test_purchase_gaps_same_day_zero(spark):
    rows = [(1, 7, "2024-01-01", "10:00:00", 1, 1.0, dt.datetime(2024, 1, 1)),
            (2, 7, "2024-01-01", "11:00:00", 1, 1.0, dt.datetime(2024, 1, 1)),
            (3, 7, "2024-01-06", "09:00:00", 1, 1.0, dt.datetime(2024, 1, 6)),
            (3, 7, "2024-01-06", "09:00:00", 1, 1.0, dt.datetime(2024, 1, 6))]
    pur = spark.createDataFrame(rows, PURCHASES)
    gaps = {r.transaction_id: r.gap_days for r in P.purchase_gaps(pur).collect()}
    assert gaps == {1: None, 2: 0, 3: 5}


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_no_python_evaluation_in_report_plans(spark, tables_dir):
    from marketlens.plans import jobs

    for name in ["item_amount_stats", "purchase_frequency_tiers", "listing_duration_profile"]:
        plan = _plan(getattr(jobs, name)(spark, tables_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, tables_dir):
    from marketlens.plans import jobs

    plan = _plan(jobs.payer_share_by_device(spark, tables_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("race_id" not in line for line in schemas)
    sample_plan = _plan(L.listing_sample(
        ListingTables(*[spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ["flats", "advertisement", "settlements", "settlement_kinds"]])
    ))
    schemas = [line for line in sample_plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("airports_nearest" not in line for line in schemas)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,town)" in sample_plan


def test_batch_sessions_match_sorted_log(spark, tables_dir):
    from marketlens.sources.tables import read_table

    pur = read_table(spark, tables_dir, "purchases")
    got = sorted(tuple(r) for r in P.purchase_sessions(pur).select("id", "session_start", "session_end", "purchases").collect())
    rows = {r.transaction_id: (r.id, dt.datetime.fromisoformat(f"{r.date} {r.time}")) for r in pur.collect()}
    expect = []
    for pid, at in sorted(rows.values()):
        if expect and expect[-1][0] == pid and at - expect[-1][2] < dt.timedelta(minutes=30):
            expect[-1][2:] = [at, expect[-1][3] + 1]
        else:
            expect.append([pid, at, at, 1])
    assert got == [tuple(e) for e in expect]


def test_no_window_spans_a_players_purchases(spark, tables_dir):
    """Windows see one row per player and day, or one player's day, and no plan sorts to drop copies."""
    from marketlens.sources.tables import read_table

    pur = read_table(spark, tables_dir, "purchases")
    plan = _plan(P.purchase_gaps(pur))
    assert "SortAggregate" not in plan and "SinglePartition" not in plan
    assert "Python" not in plan


def test_items_without_any_purchase_log_have_no_sales(spark):
    purchases = spark.createDataFrame([], "transaction_id long, id long, item_code long, amount double")
    items = spark.createDataFrame([(1, "sword"), (2, "shield")], "item_code long, game_items string")
    players = spark.createDataFrame([(1,)], "id long")
    rows = P.item_popularity(items, purchases, players).collect()
    assert [tuple(r) for r in rows] == [("shield", 0, None, 0, 0.0), ("sword", 0, None, 0, 0.0)]


def test_item_popularity_and_payer_activity_by_hand(spark):
    purchases = spark.createDataFrame(
        [(1, 10, 1, 5.0), (1, 10, 1, 5.0), (2, 11, 1, None), (3, 10, 2, 4.0), (4, 12, 2, -1.0), (5, 12, 3, 0.0), (6, 99, 1, 2.0)],
        "transaction_id long, id long, item_code long, amount double",
    )
    items = spark.createDataFrame([(1, "sword"), (2, "shield"), (3, "gift"), (4, "crown")], "item_code long, game_items string")
    players = spark.createDataFrame([(10, 1), (11, 0), (12, None), (13, 0)], "id long, payer int")
    rows = [tuple(r) for r in P.item_popularity(items, purchases, players).collect()]
    # Most sold first; the gift was only given away, the crown never bought.
    assert rows == [("sword", 4, 0.8, 3, 0.75), ("shield", 1, 0.2, 1, 0.25), ("crown", 0, 0.0, 0, 0.0)]
    rows = [tuple(r) for r in P.payer_activity(players, purchases).collect()]
    assert rows == [("payer", 1, 2, 14.0)]


def test_load_checks_on_empty_tables(spark):
    empty = ListingTables(
        spark.createDataFrame([], FLATS),
        spark.createDataFrame([], ADVERTISEMENT),
        spark.createDataFrame([], SETTLEMENTS),
        spark.createDataFrame([], SETTLEMENT_KINDS),
    )
    rows = {r.check: (r.rows, r.share) for r in L.listing_load_checks(empty).collect()}
    assert len(rows) == 11
    assert all(v == (0, None) for v in rows.values())
