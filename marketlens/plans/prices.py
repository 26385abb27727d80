"""Reports on how asking prices change while listings are on the market.

A listing's exposure runs from its first day to its end date (the first day
plus its days on the market, rounded), both at midnight; an open listing's has
no end.  Changes of price count within the exposure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import add_rounded_days
from marketlens.functions.numeric import ratio
from marketlens.operators.percentiles import join_on_keys, percentile_columns
from marketlens.operators.periods import covers, validity_periods
from marketlens.operators.profiles import describe_measures
from marketlens.operators.segments import bucketize

UNKNOWN_LISTING = "unknown listing"
OUTSIDE_EXPOSURE = "outside exposure"
#: Ages at a price cut, in days.
CUT_AGES = [(0, 30, "under a month"), (31, 90, "up to a quarter"), (91, 180, "up to half a year")]
CUT_AGE_OTHER = "over half a year"
FLAT_MEASURES = (
    "total_area", "rooms", "ceiling_height", "floors_total", "living_area", "floor", "kitchen_area", "balcony",
    "airports_nearest", "parks_around3000",
)
LISTING_MEASURES = ("days_exposition", "last_price")


def exposures(advertisement: DataFrame) -> DataFrame:
    """id, last_price, first_day and end_day (null while open) of each listing."""
    return advertisement.select(
        "id", "last_price", F.col("first_day_exposition").alias("first_day"),
        add_rounded_days("first_day_exposition", "days_exposition").alias("end_day"),
    )


def judged_changes(advertisement: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Changes with their listing's exposure and what is wrong with them (``reason``, null: nothing).

    Rows that leave the price as it was are no changes and are left out.
    """
    within = (F.col("changed_at") >= F.col("first_day")) & (
        F.col("end_day").isNull() | (F.col("changed_at") < F.col("end_day"))
    )
    reason = F.when(F.col("first_day").isNull(), UNKNOWN_LISTING).when(~within, OUTSIDE_EXPOSURE)
    real = price_changes.where(~F.col("old_price").eqNullSafe(F.col("new_price")))
    return real.join(exposures(advertisement), "id", "left").withColumn("reason", reason)


def counting_changes(advertisement: DataFrame, price_changes: DataFrame) -> DataFrame:
    return judged_changes(advertisement, price_changes).where(F.col("reason").isNull())


def rejected_changes(advertisement: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Changes of unknown listings or outside the exposure, with the reason."""
    judged = judged_changes(advertisement, price_changes).where(F.col("reason").isNotNull())
    return judged.select(*price_changes.columns, "reason")


def listing_price_timeline(advertisement: DataFrame, price_changes: DataFrame) -> DataFrame:
    """What each listing asked, from when until when; its periods cover its exposure."""
    spans = exposures(advertisement).select(
        "id", F.col("first_day").cast("timestamp_ntz").alias("start"),
        F.col("end_day").cast("timestamp_ntz").alias("end"), F.col("last_price").alias("value"),
    )
    changes = counting_changes(advertisement, price_changes).select(
        "id", "change_id", F.col("changed_at").alias("at"), F.col("old_price").alias("old"),
        F.col("new_price").alias("new"),
    )
    periods = validity_periods(spans, changes, "id", ["change_id"])
    return periods.select("id", "valid_from", "valid_to", F.col("value").alias("price"))


def listing_price_changes(advertisement: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Per listing with a change: how often its price changed, which way and how far."""
    place = F.struct("changed_at", "change_id")
    per_listing = counting_changes(advertisement, price_changes).groupBy("id").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("new_price") < F.col("old_price")).alias("cuts"),
        F.min_by("old_price", place).alias("first_price"),
        F.max_by("new_price", place).alias("final_price"),
        F.datediff(F.min("changed_at").cast("date"), F.first("first_day")).alias("first_change_days"),
    )
    return per_listing.select(
        "id", "changes", "cuts", "first_price", "final_price",
        (ratio("final_price", "first_price") - 1).alias("price_change"), "first_change_days",
    )


def asking_price_index(
    sample: DataFrame,
    timeline: DataFrame,
    first: dt.date = dt.date(2014, 7, 1),
    last: dt.date = dt.date(2019, 6, 30),
) -> DataFrame:
    """Unit price asked for the listings on the market at each month end, per region.

    ``first`` and ``last`` are days of the first and the last month.  A period
    of asking price counts for the month ends that it covers, which follow from
    its two ends, so no period is compared with months that it doesn't touch.
    """
    keys = ["region", "month_end"]
    bounds = [F.lit(first), F.last_day(F.lit(last))]
    until = F.coalesce(F.col("valid_to").cast("date"), bounds[1])
    # Starts of months from the first to the last that may be covered; their ends are checked below.
    months = F.sequence(
        F.trunc(F.greatest(F.col("valid_from").cast("date"), bounds[0]), "month"),
        F.trunc(F.least(until, bounds[1]), "month"), F.expr("interval 1 month"),
    )
    possible = (F.col("valid_from").cast("date") <= bounds[1]) & (until >= bounds[0])
    asked = (
        timeline.where(possible).join(sample.select("id", "region", "total_area"), "id")
        .select("*", F.explode(months).alias("month")).withColumn("month_end", F.last_day("month"))
        .where(covers(F.col("month_end").cast("timestamp_ntz")))
        .select(*keys, ratio("price", "total_area").alias("unit"))
    )
    stats = asked.groupBy(*keys).agg(F.count("*").alias("listings"), F.avg("unit").alias("price_mean"))
    median = percentile_columns(asked, keys, {"price_median": ("unit", 0.5, "discrete")})
    month = F.explode(F.sequence(F.trunc(bounds[0], "month"), F.trunc(bounds[1], "month"), F.expr("interval 1 month")))
    calendar = sample.select("region").distinct().select("region", month.alias("m")).select(
        "region", F.last_day("m").alias("month_end")
    )
    return calendar.join(stats, keys, "left").join(median, keys, "left").select(
        *keys, F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "price_mean", "price_median"
    )


def price_cut_effect(
    sample: DataFrame, price_changes: DataFrame, within: int = 30, known_until: dt.date = dt.date(2019, 7, 1)
) -> DataFrame:
    """Share of listings removed within some days of a first price cut, and of their peers.

    Peers of a cut are the region's listings of the same age, still on the
    market, whose price has not changed.  What they do depends on the region and
    the age alone, so they are counted once for each: a listing is a peer from
    age 0 up to some age, which adds one start and one end.
    """
    place = F.struct("changed_at", "change_id")
    firsts = counting_changes(sample, price_changes).groupBy("id").agg(
        F.min("changed_at").cast("date").alias("changed"),
        (F.min_by("new_price", place) < F.min_by("old_price", place)).alias("is_cut"),
    )
    lives = exposures(sample).join(sample.select("id", "region"), "id").join(firsts, "id", "left")
    known = F.datediff(F.lit(known_until), "first_day") - within
    lives = lives.select(
        "region", "is_cut", F.datediff("changed", "first_day").alias("change_age"),
        F.datediff("end_day", "first_day").alias("days"), known.alias("known"),
    )
    # The last age at which a listing is a peer, and the first from which it is removed in time.
    last = F.least(F.col("known"), F.col("days") - 1, F.col("change_age") - 1)
    soon = F.when(F.col("days").isNotNull(), F.greatest(F.col("days") - within, F.lit(0)))

    def step(age: Column, peers: int, gone: int) -> Column:
        return F.struct(age.alias("age"), F.lit(peers).alias("peers"), F.lit(gone).alias("gone"))

    after = F.col("last") + 1
    stays = F.array(step(F.lit(0), 1, 0), step(after, -1, 0))
    leaves = F.when(F.col("soon") <= F.col("last"), F.array(step(F.col("soon"), 0, 1), step(after, 0, -1)))
    steps = F.concat(stays, F.coalesce(leaves, F.array().cast("array<struct<age:int,peers:int,gone:int>>")))
    up_to = Window.partitionBy("region").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        lives.where(F.col("is_cut") & (F.col("change_age") <= F.col("known"))).groupBy("region", F.col("change_age").alias("age"))
        .agg(F.count("*").alias("cuts"), F.count_if(F.col("days") <= F.col("change_age") + within).alias("removed"))
    )
    changes = (
        lives.withColumns({"last": last, "soon": soon}).where(F.col("last") >= 0)
        .select("region", F.explode(steps).alias("s")).select("region", "s.*")
        .groupBy("region", "age").agg(F.sum("peers").alias("peers"), F.sum("gone").alias("gone"))
    )
    # Ages of cuts and of changes among peers in one order; both are few.
    ages = changes.join(cuts, ["region", "age"], "full").select(
        "region", "age", "cuts", "removed", F.sum("peers").over(up_to).alias("peers"), F.sum("gone").over(up_to).alias("gone")
    )
    met = ages.where((F.col("cuts") > 0) & (F.col("peers") > 0))
    return met.groupBy("region", bucketize("age", CUT_AGES, CUT_AGE_OTHER).alias("listed")).agg(
        F.sum("cuts").alias("cuts"),
        (F.sum("removed") / F.sum("cuts")).alias("removed_share"),
        (F.sum(F.col("cuts") * F.col("gone") / F.col("peers")) / F.sum("cuts")).alias("peer_share"),
    )


def listing_price_appraisal(sample: DataFrame) -> DataFrame:
    """How each open listing's unit price compares with closed ones of the same town and room count."""
    keys = ["city", "rooms"]
    closed = sample.where(F.col("days_exposition").isNotNull())
    counts = closed.groupBy(*keys).agg(F.count("*").alias("comparables"))
    median = percentile_columns(closed, keys, {"reference_price": ("unit_price", 0.5, "discrete")}, bounded_domain=True)
    references = join_on_keys(counts, median, keys)
    open_ones = sample.where(F.col("days_exposition").isNull()).select("id", *keys, "unit_price")
    return join_on_keys(open_ones, references, keys).select(
        "id", "unit_price", F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"), "reference_price",
        (ratio("unit_price", "reference_price") - 1).alias("deviation"),
    )


def listing_measure_profile(flats: DataFrame, advertisement: DataFrame) -> DataFrame:
    """The profile of every numeric measure of flats and listings."""
    return describe_measures(flats, FLAT_MEASURES).union(describe_measures(advertisement, LISTING_MEASURES))
