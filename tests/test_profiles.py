"""Summaries called on a made-up table of parcels, whose columns no report knows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import profiles as O

DAY = dt.date(2020, 2, 27)


@pytest.fixture(scope="module")
def parcels(spark):
    rows = [
        # depot, sender, parcel, kilos, insured, sent, arrived in
        ("north", 1, 11, 2.0, 1, DAY, "may"), ("north", 1, 12, 4.0, 0, DAY + dt.timedelta(3), "may"),
        ("north", 1, 12, 9.0, None, DAY + dt.timedelta(4), "june"), ("north", 2, 13, None, 1, DAY, "june"),
        (None, 3, 14, 5.0, 0, DAY, "july"), (None, 3, 15, 5.0, 0, DAY, "may"),
    ]
    schema = "depot string, sender long, parcel long, kilos double, insured int, sent date, arrived string"
    return spark.createDataFrame(rows, schema)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda row: ["" if v is None else str(v) for v in row])


def test_flag_rate(parcels):
    assert rows_of(O.flag_rate(parcels, ["depot"], "insured")) == [(None, 2, 0, 2, 0.0), ("north", 4, 2, 3, 2 / 3)]
    assert rows_of(O.flag_rate(parcels.limit(0), [], "insured")) == [(0, 0, 0, None)]


def test_describe_measures(parcels):
    kilos, insured = O.describe_measures(parcels, ["kilos", "insured"]).collect()
    assert tuple(kilos)[:8] == ("kilos", 6, 1, 25.0, 2.0, 9.0, 5.0, 5.0)
    assert kilos["stddev"] == pytest.approx((26 / 4) ** 0.5) and insured["median"] == 0.0
    assert tuple(O.describe_measures(parcels.limit(0), ["kilos"]).first()) == ("kilos", 0, 0, *[None] * 6)


def test_anomaly_counts(parcels):
    checks = {"heavy": F.col("kilos") > 4, "unweighed": F.col("kilos").isNull()}
    assert rows_of(O.anomaly_counts(parcels, checks)) == [("heavy", 3, 0.5), ("unweighed", 1, 1 / 6)]


def test_activity_and_gaps(parcels):
    assert rows_of(O.entity_activity(parcels, "sender", "parcel", "kilos")) == [(1, 3, 2, 15.0), (2, 1, 1, None), (3, 2, 2, 10.0)]
    assert rows_of(O.active_entities(parcels, "sender", F.col("kilos") > 3, 2)) == [(1, 2), (3, 2)]
    gaps = O.mean_event_gap(parcels, "sender", F.col("sent"), F.max("kilos").alias("most"))
    assert rows_of(gaps) == [(1, 9.0, 2.0), (2, None, None), (3, 5.0, 0.0)]


def test_share_reach_and_funnel(parcels):
    per_depot = parcels.groupBy("depot").agg(F.count("*").alias("n"), F.count_distinct("sender").alias("senders"))
    population = parcels.agg(F.count_distinct("sender"))
    assert rows_of(O.share_and_reach(per_depot, "n", "senders", population)) == [
        (None, 2, 1, 2 / 6, 1 / 3), ("north", 4, 2, 4 / 6, 2 / 3)]
    stages = {"all": F.lit(True), "weighed": F.col("kilos") > 0, "heavy": F.col("kilos") > 4}
    assert rows_of(O.conversion_funnel(parcels, ["depot"], stages, F.sum("kilos").alias("k"))) == [
        (None, 2, 2, 2, 10.0), ("north", 4, 3, 1, 15.0)]


def test_groups_and_periods(parcels):
    assert rows_of(O.tier_summary(parcels, "depot", "insured", "kilos")) == [(None, 2, 0, 5.0, 5.0), ("north", 4, 2, 5.0, 2.0)]
    profile = O.grouped_profile(parcels, ["depot"], {"w": "kilos"}, {"w": "kilos"})
    assert profile.columns == ["depot", "rows", "w_mean", "w_stddev", "w_median"]
    assert rows_of(profile) == [(None, 2, 5.0, 0.0, 5.0), ("north", 4, 5.0, pytest.approx(13**0.5), 4.0)]
    months = parcels.withColumn("left", F.when(F.col("parcel") > 12, "june").otherwise("may"))
    assert rows_of(O.ranked_flow_counts(months, [], "left", "arrived")) == [("june", 3, 1, 2, 2), ("may", 3, 1, 3, 1)]
    assert rows_of(O.period_means(parcels, "arrived", {"kilos": 0})) == [("july", 5.0), ("june", 9.0), ("may", 4.0)]
    spread = parcels.agg(O.coefficient_of_variation(F.lit(1.5), F.avg("kilos")), O.coefficient_of_variation(F.lit(1), F.lit(0)))
    assert tuple(spread.first()) == (30.0, None)
