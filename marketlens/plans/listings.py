"""Property-listing reports.

Every report starts from the *listing sample*: flats trimmed of outliers (cut-
offs taken over all flats), kept only in settlements of the town kind, joined
to their sale listing, with a unit price rounded to hundreds and banded.

Plan shape at scale: the cut-offs are one broadcast row; the two settlement
dimensions hold a fixed number of rows (360 places, 8 kinds), so they are
broadcast; flats and listings - the two growing tables - meet in one shuffle
join on the flat id, which is unique on both sides, so a metro city holding
most flats causes no join skew.  Reports then aggregate per small key
(region, town, month, bucket) with map-side partial aggregation, and only
windows over those already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import add_rounded_days, month_name, month_start
from marketlens.functions.numeric import count_where, ratio, round_half_away, round_half_even, rounded_share
from marketlens.operators.modes import grouped_modes
from marketlens.operators.percentiles import (
    approx_percentiles,
    join_on_keys,
    percentile_columns,
)
from marketlens.operators.profiles import coefficient_of_variation, grouped_profile, period_means, ranked_flow_counts
from marketlens.operators.segments import bucketize, one_vs_rest, top_tile_keys
from marketlens.operators.trimming import outlier_checks, percentile_bounds, with_bounds
from marketlens.sources.tables import ListingTables

METRO = "Nordgrad"
PROVINCE = "province"
TOWN = "town"
# Unit prices are whole hundreds inside the band, so a group holds at most
# 3,201 distinct unit prices: a proven bound that lets unit-price percentiles
# use the value-count path (``bounded_domain=True``).
PRICE_BAND = (20_000, 340_000)

# Time-on-market buckets: inclusive day ranges; anything else (open listings,
# fractions such as 30.5 between ranges, longer stays) is the last bucket.
DURATION_BUCKETS = [
    (float("-inf"), 30, "under a month"),
    (31, 90, "up to a quarter"),
    (91, 180, "up to half a year"),
]
DURATION_OTHER = "over half a year"

BOUND_SPEC = {
    "area_p99": ("total_area", 0.99),
    "rooms_p99": ("rooms", 0.99),
    "balcony_p99": ("balcony", 0.99),
    "ceiling_p99": ("ceiling_height", 0.99),
    "ceiling_p1": ("ceiling_height", 0.01),
}
BOUND_TYPES = {"rooms_p99": "int", "balcony_p99": "int"}


# --------------------------------------------------------------------------
# Outlier trimming
# --------------------------------------------------------------------------


def flat_outlier_bounds(flats: DataFrame, approximate: bool = False) -> DataFrame:
    """The five cut-offs over every flat, one row.

    Exact discrete percentiles by default; ``approximate`` gives the one-pass
    sketch estimate, within a tenth of a percent of rank.
    """
    return percentile_bounds(
        flats, BOUND_SPEC, BOUND_TYPES, approximate=approximate,
        accuracy=10_000 if approximate else None,
    )


# Failure flags of the outlier checks, against the cut-off columns.
FLAT_CHECKS = dict(
    upper={
        "area_fail": ("total_area", "area_p99", True),
        "rooms_fail": ("rooms", "rooms_p99", False),
        "balcony_fail": ("balcony", "balcony_p99", False),
    },
    between={"ceiling_fail": ("ceiling_height", "ceiling_p1", "ceiling_p99")},
)


def flagged_flats(flats: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Flats with one boolean failure flag per outlier check."""
    bounds = bounds if bounds is not None else flat_outlier_bounds(flats)
    attached = with_bounds(flats, bounds)
    flags = outlier_checks(**FLAT_CHECKS)
    return attached.select(*flats.columns, *[c.alias(n) for n, c in flags.items()])


def trimmed_flats(flats: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Flats passing every outlier check."""
    flagged = flagged_flats(flats, bounds)
    ok = ~(F.col("area_fail") | F.col("rooms_fail") | F.col("balcony_fail") | F.col("ceiling_fail"))
    return flagged.where(ok).select(*flats.columns)


def flat_outlier_quarantine(flats: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Flats failing at least one check, with every flag."""
    flagged = flagged_flats(flats, bounds)
    failed = F.col("area_fail") | F.col("rooms_fail") | F.col("balcony_fail") | F.col("ceiling_fail")
    return flagged.where(failed).select(
        "id", "area_fail", "rooms_fail", "balcony_fail", "ceiling_fail"
    )


# --------------------------------------------------------------------------
# The listing sample
# --------------------------------------------------------------------------


def unit_price(price: str = "last_price", area: str = "total_area") -> Column:
    """Price per square metre rounded to hundreds, halves away from zero."""
    return round_half_away(ratio(price, area), -2)


def duration_bucket(days: str = "days_exposition") -> Column:
    return bucketize(days, DURATION_BUCKETS, DURATION_OTHER)


def priced_flats(
    tables: ListingTables,
    kind: str | None = TOWN,
    metro: str = METRO,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Trimmed flats in known settlements (of ``kind`` if given) joined to listings.

    Carries the settlement kind ``type``, ``region`` and the unrounded-band
    ``unit_price``; no price band applied yet.
    """
    flats = trimmed_flats(tables.flats, bounds).select(
        "id", "city_id", "type_id", "total_area", "rooms", "balcony"
    )
    kinds = tables.settlement_kinds
    if kind is not None:
        kinds = kinds.where(F.col("type") == kind)
    placed = flats.join(tables.settlements, "city_id").join(kinds, "type_id")
    listed = placed.join(tables.advertisement, "id")
    return listed.select(
        "id",
        "city",
        "type",
        one_vs_rest("city", metro, metro, PROVINCE).alias("region"),
        "total_area",
        "rooms",
        "balcony",
        "first_day_exposition",
        "days_exposition",
        "last_price",
        unit_price().alias("unit_price"),
    )


def in_band(band: tuple[float, float] = PRICE_BAND) -> Column:
    return F.col("unit_price").between(band[0], band[1])


def listing_sample(
    tables: ListingTables,
    metro: str = METRO,
    town: str = TOWN,
    band: tuple[float, float] = PRICE_BAND,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Outlier-trimmed town flats joined to their listings, priced and bucketed.

    One row per kept listing, open and closed alike; each report decides
    which it needs.
    """
    rows = priced_flats(tables, town, metro, bounds).where(in_band(band))
    return rows.select(
        "id",
        "city",
        "region",
        "total_area",
        "rooms",
        "balcony",
        "first_day_exposition",
        "days_exposition",
        "last_price",
        "unit_price",
        duration_bucket().alias("duration"),
    )


def _closed(sample: DataFrame) -> DataFrame:
    return sample.where(F.col("days_exposition").isNotNull())


# --------------------------------------------------------------------------
# Reports over the sample
# --------------------------------------------------------------------------


def listing_duration_profile(sample: DataFrame) -> DataFrame:
    """Statistics of closed listings by time-on-market bucket and region.

    Tied room and balcony modes multiply rows: one row per (room mode,
    balcony mode) pair.  A group with only unknown balconies is absent; one
    with only unknown rooms keeps a null room mode.
    """
    keys = ["duration", "region"]
    closed = _closed(sample)
    stats = grouped_profile(
        closed, keys, {"price": "unit_price", "area": "total_area"},
        {"price": "unit_price", "area": "total_area", "balcony": "balcony", "rooms": "rooms"},
    )
    room_modes = grouped_modes(closed, keys, "rooms", "rooms_mode", keep_all_null=False).drop("mode_count")
    balcony_modes = grouped_modes(closed, keys, "balcony", "balcony_mode", keep_all_null=False).drop("mode_count")
    # Every group is in ``stats``: a left join gives a null room mode to a
    # group whose rooms are all unknown; the inner join drops groups whose
    # balconies are all unknown.
    out = (
        stats.join(balcony_modes, keys, "inner")
        .join(room_modes, keys, "left")
    )
    return out.select(
        "duration",
        "region",
        F.col("rows").alias("listings"),
        round_half_away("price_mean").alias("price_mean"),
        round_half_away("price_stddev").alias("price_stddev"),
        F.col("price_median").cast("double"),
        round_half_even("area_mean").alias("area_mean"),
        round_half_even("area_stddev").alias("area_stddev"),
        F.col("area_median").cast("double"),
        F.col("balcony_median").cast("int"),
        F.col("rooms_median").cast("int"),
        F.col("balcony_mode").cast("int"),
        F.col("rooms_mode").cast("int"),
    ).orderBy("duration", F.col("region").desc(), "rooms_mode", "balcony_mode")


def year_range(d: str, first: int, last: int) -> Column:
    """Whole calendar years ``first``..``last``, as a plain range the scan can use."""
    return (F.col(d) >= F.lit(dt.date(first, 1, 1))) & (F.col(d) < F.lit(dt.date(last + 1, 1, 1)))


def _seasonal_rows(sample: DataFrame, years: tuple[int, int]) -> DataFrame:
    closed = _closed(sample).where(year_range("first_day_exposition", *years))
    return closed.select(
        "region",
        "unit_price",
        "total_area",
        month_name("first_day_exposition").alias("start_month"),
        month_name(add_rounded_days("first_day_exposition", "days_exposition")).alias("end_month"),
    )


def _ranked_flows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Published and removed counts per month, densely ranked within ``keys``.

    At most twelve months per key, so the ranking windows are tiny.
    """
    flows = ranked_flow_counts(rows, keys, "start_month", "end_month")
    return flows.toDF(*keys, "month", "published", "published_rank", "removed", "removed_rank")


def listing_seasonality(sample: DataFrame, years: tuple[int, int] = (2015, 2018)) -> DataFrame:
    """Monthly publication and removal counts with dense ranks, years pooled."""
    rows = _seasonal_rows(sample, years)
    flows = _ranked_flows(rows, [])
    means = period_means(rows, "end_month", {"unit_price": -3, "total_area": 0}).toDF("month", "price_mean", "area_mean")
    return flows.join(means, "month").select(
        "month", "published", "published_rank", "removed", "removed_rank", "price_mean", "area_mean"
    ).orderBy("published_rank", "removed_rank", "month")


def seasonality_by_region(sample: DataFrame, years: tuple[int, int] = (2015, 2018)) -> DataFrame:
    """The monthly flow ranking computed separately per region."""
    rows = _seasonal_rows(sample, years)
    return _ranked_flows(rows, ["region"]).orderBy("region", "published_rank", "month")


def city_market_summary(sample: DataFrame, tiles: int = 2) -> DataFrame:
    """Volume, closure share, price, area and days on market of the busier provincial towns.

    Towns are ranked by listings (ties by name, binary order) and the first
    of ``tiles`` equal tiles is kept - with ``n`` towns, the first
    ``ceil(n / tiles)``.
    """
    province = sample.where(F.col("region") == PROVINCE)
    per_city = province.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.count("days_exposition").alias("_closed"),
        F.avg("unit_price").alias("_price"),
        F.avg("total_area").alias("_area"),
        F.avg("days_exposition").alias("_days"),
    )
    kept = top_tile_keys(per_city, "city", "listings", tiles)
    return kept.select(
        "city",
        F.col("listings").cast("long"),
        rounded_share("_closed", "listings", 2).alias("closed_share"),
        round_half_away("_price", -2).alias("price_mean"),
        round_half_even("_area", 0).alias("area_mean"),
        F.ceil("_days").cast("long").alias("days_mean"),
    ).orderBy(F.col("listings").desc(), "city")


def city_dispersion(summary: DataFrame) -> DataFrame:
    """Mean and coefficient of variation of town price and area, towns weighted equally."""
    agg = summary.agg(
        round_half_away(F.avg("price_mean"), 0).alias("price_mean"),
        round_half_away(F.stddev_samp("price_mean"), 0).alias("_price_sd"),
        round_half_even(F.avg("area_mean"), 0).alias("area_mean"),
        round_half_away(F.stddev_samp("area_mean"), 2).alias("_area_sd"),
    )

    return agg.select(
        "price_mean",
        coefficient_of_variation("_price_sd", "price_mean").alias("price_cv_pct"),
        "area_mean",
        coefficient_of_variation("_area_sd", "area_mean").alias("area_cv_pct"),
    )


def listing_lifecycle(sample: DataFrame) -> DataFrame:
    """Each sample listing with its status, end date, and start and end months."""
    end = add_rounded_days("first_day_exposition", "days_exposition")
    return sample.select(
        "id",
        F.col("days_exposition").isNotNull().alias("closed"),
        "first_day_exposition",
        end.alias("end_date"),
        F.year("first_day_exposition").cast("int").alias("start_year"),
        month_name("first_day_exposition").alias("start_month"),
        month_name(end).alias("end_month"),
    )


def city_price_monthly(sample: DataFrame) -> DataFrame:
    """Listings, mean and discrete median unit price per town and publication month."""
    rows = sample.select("city", month_start("first_day_exposition").alias("month"), "unit_price")
    keys = ["city", "month"]
    stats = rows.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.avg("unit_price").alias("price_mean")
    )
    med = percentile_columns(rows, keys, {"price_median": ("unit_price", 0.5, "discrete")}, bounded_domain=True)
    return join_on_keys(stats, med, keys, "left").select(
        "city", "month", F.col("listings").cast("long"), "price_mean", "price_median"
    )


def listing_monthly_inventory(
    sample: DataFrame,
    first_month: dt.date = dt.date(2014, 7, 1),
    last_month: dt.date = dt.date(2019, 6, 1),
) -> DataFrame:
    """Listings on the market at each month end, and closures within the month, per region.

    Computed from flows rather than by pairing listings with months: starts
    and ends are counted per (region, month), and a running sum over the
    months gives the stock.  Only monthly aggregates reach the window.
    """
    end = add_rounded_days("first_day_exposition", "days_exposition")
    rows = sample.select(
        "region",
        F.last_day("first_day_exposition").alias("_start_me"),
        F.last_day(end).alias("_end_me"),
    )
    starts = rows.groupBy("region", F.col("_start_me").alias("month_end")).agg(
        F.count("*").alias("_starts")
    )
    ends = (
        rows.where(F.col("_end_me").isNotNull())
        .groupBy("region", F.col("_end_me").alias("month_end"))
        .agg(F.count("*").alias("_ends"))
    )
    months = F.transform(
        F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH")),
        lambda m: F.last_day(m),
    )
    calendar = (
        rows.select("region").distinct()
        .select("region", F.explode(months).alias("month_end"))
        .withColumn("_in_calendar", F.lit(True))
    )
    flows = (
        starts.join(ends, ["region", "month_end"], "full")
        .join(calendar, ["region", "month_end"], "full")
        .fillna(0, ["_starts", "_ends"])
    )
    w = Window.partitionBy("region").orderBy("month_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stock = flows.select(
        "region",
        "month_end",
        "_in_calendar",
        (F.sum("_starts").over(w) - F.sum("_ends").over(w)).alias("active"),
        F.col("_ends").alias("closed"),
    )
    return stock.where(F.col("_in_calendar")).select(
        "region", "month_end", F.col("active").cast("long"), F.col("closed").cast("long")
    )


def time_on_market_survival(
    sample: DataFrame,
    horizons: tuple[int, ...] = (30, 60, 90, 180, 365),
    censor_date: dt.date = dt.date(2019, 7, 1),
) -> DataFrame:
    """Kaplan-Meier share of listings still listed after each horizon, per region.

    Closed listings end at their days on market; open ones are censored at
    the snapshot date.  Listings are first reduced to (region, time) counts;
    the risk sets are running sums over those distinct times only.
    """
    t = F.when(
        F.col("days_exposition").isNotNull(), F.col("days_exposition")
    ).otherwise(
        F.greatest(F.datediff(F.lit(censor_date), F.col("first_day_exposition")), F.lit(0)).cast("double")
    )
    per_time = sample.groupBy("region", t.alias("t")).agg(
        F.count("*").alias("_all"),
        F.count("days_exposition").alias("_ended"),
    )
    w = Window.partitionBy("region").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    risk = per_time.withColumn("_at_risk", F.sum("_all").over(w))
    factor = F.lit(1.0) - F.col("_ended") / F.col("_at_risk")
    hz = F.array(*[F.lit(h) for h in horizons])
    contrib = risk.select(
        "region",
        "t",
        "_all",
        factor.alias("_factor"),
        F.explode(hz).alias("days"),
    )
    per_h = contrib.groupBy("region", "days").agg(
        F.product(F.when(F.col("t") <= F.col("days"), F.col("_factor"))).alias("_s"),
        F.sum(F.when(F.col("t") > F.col("days"), F.col("_all"))).alias("_risk"),
    )
    return per_h.select(
        "region",
        F.col("days").cast("int"),
        F.coalesce(F.col("_s"), F.lit(1.0)).alias("still_listed"),
        F.coalesce(F.col("_risk"), F.lit(0)).cast("long").alias("at_risk"),
    ).orderBy("region", "days")


def price_profile_by_rooms(sample: DataFrame) -> DataFrame:
    """Unit price and area profile of closed listings by region and rooms."""
    keys = ["region", "rooms"]
    closed = _closed(sample)
    stats = closed.groupBy(*keys).agg(
        F.count("*").alias("listings"),
        F.avg("unit_price").alias("price_mean"),
        F.stddev_samp("unit_price").alias("price_stddev"),
        F.avg("total_area").alias("area_mean"),
    )
    med = percentile_columns(closed, keys, {"price_median": ("unit_price", 0.5, "discrete")}, bounded_domain=True)
    return join_on_keys(stats, med, keys, "left").select(
        "region",
        F.col("rooms").cast("int"),
        F.col("listings").cast("long"),
        "price_mean",
        "price_stddev",
        "price_median",
        "area_mean",
    )


def duration_profile_by_year(sample: DataFrame) -> DataFrame:
    """Closed listings per publication year, region and bucket, with their share of the year."""
    rows = _closed(sample).select(
        F.year("first_day_exposition").cast("int").alias("year"),
        "region",
        "duration",
        "unit_price",
        "days_exposition",
    )
    keys = ["year", "region", "duration"]
    stats = rows.groupBy(*keys).agg(
        F.count("*").alias("listings"), F.avg("unit_price").alias("price_mean")
    )
    med = percentile_columns(rows, keys, {"days_median": ("days_exposition", 0.5, "discrete")})
    w = Window.partitionBy("year", "region")
    out = join_on_keys(stats, med, keys, "left")
    return out.select(
        "year",
        "region",
        "duration",
        F.col("listings").cast("long"),
        "price_mean",
        "days_median",
        (F.col("listings") / F.sum("listings").over(w)).alias("share"),
    )


def listing_closure_funnel(sample: DataFrame) -> DataFrame:
    """Per town: listings, closed within 30, 90 and 180 days, closed at all."""
    d = F.col("days_exposition")
    agg = sample.groupBy("city").agg(
        F.count("*").alias("listings"),
        count_where(d <= 30).alias("within_30"),
        count_where(d <= 90).alias("within_90"),
        count_where(d <= 180).alias("within_180"),
        F.count(d).alias("closed"),
    )
    return agg.select(
        "city",
        F.col("listings").cast("long"),
        "within_30",
        "within_90",
        "within_180",
        F.col("closed").cast("long"),
        rounded_share("closed", "listings", 2).alias("closed_share"),
    )


def settlement_kind_profile(
    tables: ListingTables,
    band: tuple[float, float] = PRICE_BAND,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Listings, closures and unit price per settlement kind, all kinds kept."""
    rows = priced_flats(tables, None, METRO, bounds).where(in_band(band))
    stats = rows.groupBy("type").agg(
        F.count("*").alias("listings"),
        F.count("days_exposition").alias("closed"),
        F.avg("unit_price").alias("price_mean"),
    )
    med = percentile_columns(rows, ["type"], {"price_median": ("unit_price", 0.5, "discrete")}, bounded_domain=True)
    return join_on_keys(stats, med, ["type"], "left").select(
        "type",
        F.col("listings").cast("long"),
        F.col("closed").cast("long"),
        "price_mean",
        "price_median",
    )


def rooms_modes_by_city(sample: DataFrame) -> DataFrame:
    """Every most frequent room count per town, ties kept."""
    modes = grouped_modes(sample, ["city"], "rooms", "rooms", count_out="listings", keep_all_null=True)
    return modes.select("city", F.col("rooms").cast("int"), F.col("listings").cast("long"))


def city_price_stats(sample: DataFrame) -> DataFrame:
    """Unit-price summary per town with the exact interpolated median."""
    stats = sample.groupBy("city").agg(
        F.count("*").alias("listings"),
        F.sum("unit_price").alias("total"),
        F.min("unit_price").alias("min"),
        F.max("unit_price").alias("max"),
        F.avg("unit_price").alias("mean"),
        F.stddev_samp("unit_price").alias("stddev"),
    )
    med = percentile_columns(sample, ["city"], {"median": ("unit_price", 0.5, "interpolated")}, bounded_domain=True)
    return join_on_keys(stats, med, ["city"], "left").select(
        "city",
        F.col("listings").cast("long"),
        "total",
        "min",
        "max",
        "mean",
        "median",
        "stddev",
    )


def price_band_checks(
    tables: ListingTables,
    band: tuple[float, float] = PRICE_BAND,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Trimmed town listings below, inside and above the unit-price band, per region.

    One conditional aggregation per region, then unpivoted, so every band
    appears for each region even when empty.
    """
    rows = priced_flats(tables, TOWN, METRO, bounds)
    up = F.col("unit_price")
    agg = rows.groupBy("region").agg(
        count_where(up < band[0]).alias("below"),
        count_where(up.between(band[0], band[1])).alias("inside"),
        count_where(up > band[1]).alias("above"),
        count_where(up.isNull()).alias("unknown"),
    )
    return agg.unpivot("region", ["below", "inside", "above", "unknown"], "band", "listings").select(
        "region", "band", F.col("listings").cast("long")
    )


def listing_load_checks(tables: ListingTables) -> DataFrame:
    """Data-quality counts over the listing tables, one row per check.

    Flats are checked in one pass (left joins to listing ids and to the two
    broadcast dimensions), listings in another.
    """
    flats = tables.flats
    ads = tables.advertisement
    ad_ids = ads.select("id").withColumn("_listed", F.lit(True))
    city_ids = tables.settlements.select("city_id").withColumn("_city_ok", F.lit(True))
    kind_ids = tables.settlement_kinds.select("type_id").withColumn("_kind_ok", F.lit(True))
    f = (
        flats.select("id", "city_id", "type_id", "total_area", "rooms", "balcony", "ceiling_height")
        .join(ad_ids, "id", "left")
        .join(city_ids, "city_id", "left")
        .join(kind_ids, "type_id", "left")
    )
    flat_counts = f.agg(
        F.count("*").alias("_n"),
        count_where(F.col("_listed").isNull()).alias("flat_without_listing"),
        count_where(F.col("_city_ok").isNull()).alias("unknown_city"),
        count_where(F.col("_kind_ok").isNull()).alias("unknown_kind"),
        count_where(F.col("total_area").isNull()).alias("null_area"),
        count_where(F.col("rooms").isNull()).alias("null_rooms"),
        count_where(F.col("balcony").isNull()).alias("null_balcony"),
        count_where(F.col("ceiling_height").isNull()).alias("null_ceiling"),
    )
    flat_ids = flats.select("id").withColumn("_has_flat", F.lit(True))
    d = F.col("days_exposition")
    a = ads.join(flat_ids, "id", "left")
    ad_counts = a.agg(
        F.count("*").alias("_n"),
        count_where(F.col("_has_flat").isNull()).alias("listing_without_flat"),
        count_where(d.isNull()).alias("open_listing"),
        count_where(d.isNotNull() & (d != F.floor(d))).alias("fractional_days"),
        count_where(F.col("last_price") <= 0).alias("nonpositive_price"),
    )
    flat_checks = ["flat_without_listing", "unknown_city", "unknown_kind", "null_area", "null_rooms", "null_balcony", "null_ceiling"]
    ad_checks = ["listing_without_flat", "open_listing", "fractional_days", "nonpositive_price"]

    def long_form(counts: DataFrame, names: list[str]) -> DataFrame:
        return counts.unpivot("_n", names, "check", "rows").select(
            "check",
            F.col("rows").cast("long"),
            ratio("rows", "_n").alias("share"),
        )

    return long_form(flat_counts, flat_checks).unionByName(long_form(ad_counts, ad_checks))


# --------------------------------------------------------------------------
# Approximate variants
# --------------------------------------------------------------------------


def approx_unit_price_quantiles_by_city(
    sample: DataFrame, probs: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """10th, 50th and 90th unit-price percentile per town from one sketch pass."""
    table = approx_percentiles(sample, ["city"], "unit_price", probs, accuracy, out="price_at_p")
    return table.select("city", "p", "price_at_p", F.col("n").alias("listings"))
