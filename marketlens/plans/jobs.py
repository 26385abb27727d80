"""Named jobs: each takes a Spark session and the folder holding the tables.

These are the functions a scheduler calls.  Each reads the tables it needs
with their declared schemas and returns the job's result as a DataFrame.
Jobs whose result is a published table (reports, cleaned tables, quarantines
and check tables) write it under the output root (see
:func:`marketlens.sources.outputs.output_root`) and return the written table,
read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import approx as A
from marketlens.plans import buying as B
from marketlens.plans import forecasts
from marketlens.plans import listings as L
from marketlens.plans import models as M
from marketlens.plans import prices
from marketlens.plans import purchases as P
from marketlens.operators.checkpoints import materialize
from marketlens.plans.runs import run_listing_reports, run_purchase_reports
from marketlens.sources.outputs import input_key, output_root, write_table
from marketlens.sources.tables import load_listing_tables, load_purchase_tables, read_table


def publish(
    spark: SparkSession,
    root: str,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    order: Sequence[Column] = (),
    large: bool = False,
) -> DataFrame:
    """Write ``df`` as the output ``name`` and return it, columns in order.

    Outputs of different table folders lie apart, so that a run on one leaves
    the results of another as they are.  The returned rows are a copy of their
    own, which outlasts later runs.  ``large`` tables are written only once and
    read back from their folder, which the next run replaces.
    """
    path = f"{output_folder(spark, root)}/{name}"
    kept = df if large else materialize(df)
    write_table(kept, path, partition_by)
    out = spark.read.parquet(path).select(*df.columns) if large else kept
    return out.orderBy(*order) if order else out


def output_folder(spark: SparkSession, root: str) -> str:
    """Where jobs on the tables in ``root`` write."""
    return f"{output_root(spark)}/{input_key(root.rstrip('/'))}"


def _sample(spark: SparkSession, root: str) -> DataFrame:
    """The listing sample, materialised once: reports read it several times
    (statistics, medians, modes), and recomputing it would repeat the
    outlier cut-offs and the flats-listings shuffle join each time."""
    return materialize(L.listing_sample(load_listing_tables(spark, root)))


# --------------------------------------------------------------------------
# Listings
# --------------------------------------------------------------------------


def listing_sample(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "listing_sample", L.listing_sample(load_listing_tables(spark, root)), large=True)


def flat_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    return L.flat_outlier_bounds(read_table(spark, root, "flats"))


def flat_outlier_bounds_approx(spark: SparkSession, root: str) -> DataFrame:
    return L.flat_outlier_bounds(read_table(spark, root, "flats"), approximate=True)


def flat_outlier_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return publish(
        spark, root, "flat_outlier_quarantine", L.flat_outlier_quarantine(read_table(spark, root, "flats")),
        large=True,
    )


def listing_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    df = L.listing_duration_profile(_sample(spark, root))
    return publish(spark, root, "listing_duration_profile", df)


def listing_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "listing_seasonality", L.listing_seasonality(_sample(spark, root)))


def city_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "city_market_summary", L.city_market_summary(_sample(spark, root)))


def city_dispersion(spark: SparkSession, root: str) -> DataFrame:
    summary = L.city_market_summary(_sample(spark, root))
    return publish(spark, root, "city_dispersion", L.city_dispersion(summary))


def listing_reports_run(spark: SparkSession, root: str) -> DataFrame:
    tables = load_listing_tables(spark, root)
    return run_listing_reports(spark, tables, f"{output_folder(spark, root)}/listing_reports")


def listing_load_checks(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "listing_load_checks", L.listing_load_checks(load_listing_tables(spark, root)))


def listing_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_lifecycle(_sample(spark, root))


def city_price_monthly(spark: SparkSession, root: str) -> DataFrame:
    return L.city_price_monthly(_sample(spark, root))


def listing_monthly_inventory(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_monthly_inventory(_sample(spark, root))


def time_on_market_survival(spark: SparkSession, root: str) -> DataFrame:
    return L.time_on_market_survival(_sample(spark, root))


def price_profile_by_rooms(spark: SparkSession, root: str) -> DataFrame:
    return L.price_profile_by_rooms(_sample(spark, root))


def seasonality_by_region(spark: SparkSession, root: str) -> DataFrame:
    return L.seasonality_by_region(_sample(spark, root))


def duration_profile_by_year(spark: SparkSession, root: str) -> DataFrame:
    return L.duration_profile_by_year(_sample(spark, root))


def listing_closure_funnel(spark: SparkSession, root: str) -> DataFrame:
    return L.listing_closure_funnel(_sample(spark, root))


def settlement_kind_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.settlement_kind_profile(load_listing_tables(spark, root))


def rooms_modes_by_city(spark: SparkSession, root: str) -> DataFrame:
    return L.rooms_modes_by_city(_sample(spark, root))


def city_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return L.city_price_stats(_sample(spark, root))


def price_band_checks(spark: SparkSession, root: str) -> DataFrame:
    return L.price_band_checks(load_listing_tables(spark, root))


def approx_unit_price_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    return L.approx_unit_price_quantiles_by_city(_sample(spark, root))


def unit_price_regression(spark: SparkSession, root: str) -> DataFrame:
    return M.unit_price_regression(_sample(spark, root))


def days_on_market_model(spark: SparkSession, root: str) -> DataFrame:
    return M.days_on_market_model(_sample(spark, root))


def _listings_and_changes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "advertisement"), read_table(spark, root, "price_changes")


def listing_price_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Write what every listing asked and when; changes that don't count go to a quarantine table."""
    tables = _listings_and_changes(spark, root)
    publish(spark, root, "price_changes_quarantine", prices.rejected_changes(*tables), large=True)
    return publish(spark, root, "listing_price_timeline", prices.listing_price_timeline(*tables), large=True)


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return prices.listing_price_changes(*_listings_and_changes(spark, root))


def asking_price_index(spark: SparkSession, root: str) -> DataFrame:
    timeline = prices.listing_price_timeline(*_listings_and_changes(spark, root))
    return prices.asking_price_index(_sample(spark, root), timeline)


def price_cut_effect(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_cut_effect(_sample(spark, root), read_table(spark, root, "price_changes"))


def listing_price_appraisal(spark: SparkSession, root: str) -> DataFrame:
    return prices.listing_price_appraisal(_sample(spark, root))


def listing_measure_profile(spark: SparkSession, root: str) -> DataFrame:
    return prices.listing_measure_profile(read_table(spark, root, "flats"), read_table(spark, root, "advertisement"))


def open_listing_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.open_listing_forecast(_sample(spark, root))


# --------------------------------------------------------------------------
# Players and purchases
# --------------------------------------------------------------------------


class _Tables:
    """The purchase tables in a folder; each is opened when a job asks for it."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self._spark, self._root, name)


def _t(spark: SparkSession, root: str) -> _Tables:
    return _Tables(spark, root)


def payer_share(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "payer_share", P.payer_share(_t(spark, root).players))


def payer_share_by_race(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(spark, root, "payer_share_by_race", P.payer_share_by_race(t.players, t.races))


def purchase_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "purchase_amount_stats", P.purchase_amount_stats(_t(spark, root).purchases))


def amount_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "amount_anomaly_counts", P.amount_anomaly_counts(_t(spark, root).purchases))


def zero_amount_share(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root, "zero_amount_share", P.zero_amount_share(_t(spark, root).purchases))


def payer_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return publish(spark, root, "payer_activity", P.payer_activity(t.players, t.purchases))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    df = P.item_popularity(t.game_items, t.purchases, t.players)
    return publish(spark, root, "item_popularity", df, order=[F.col("sales").desc(), F.col("item")])


def race_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    df = P.race_activity(t.players, t.races, t.purchases)
    return publish(spark, root, "race_activity", df, order=[F.col("buyers").desc(), F.col("race_id")])


def purchase_frequency_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    df = P.purchase_frequency_tiers(t.players, t.purchases)
    return publish(spark, root, "purchase_frequency_tiers", df, order=[F.col("days_between"), F.col("frequency")])


def purchase_reports_run(spark: SparkSession, root: str) -> DataFrame:
    return run_purchase_reports(spark, _t(spark, root), f"{output_folder(spark, root)}/purchase_reports")


def players_load(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    players = P.players_with_race(t.players, t.races)
    loaded = publish(spark, root, "players", players, large=True)
    publish(spark, root, "players_quarantine", loaded.where(~F.col("valid")), large=True)
    return loaded


def purchases_load(spark: SparkSession, root: str) -> DataFrame:
    clean = P.clean_purchases(_t(spark, root).purchases)
    # Range-partitioning on (date, id) gives each task a contiguous slice of
    # days, so each writes files for only a few date folders, and a very
    # busy day is still split across tasks.
    ranged = clean.repartitionByRange("event_date", "transaction_id")
    return publish(spark, root, "purchases_clean", ranged, partition_by=["event_date"], large=True)


def purchases_quarantine(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    df = P.purchases_quarantine(t.purchases, t.players, t.game_items)
    return publish(spark, root, "purchases_quarantine", df, large=True)


def purchase_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    df = P.purchase_integrity_checks(t.purchases, t.players, t.races, t.game_items)
    return publish(spark, root, "purchase_integrity_checks", df)


def player_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.player_purchase_summary(t.players, t.purchases)


def purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return P.purchase_gaps(_t(spark, root).purchases)


def purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    return P.purchase_sessions(_t(spark, root).purchases)


def active_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.active_buyers(t.players, t.purchases)


def frequency_tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.frequency_tier_assignment(t.players, t.purchases).select("id", "payer", "mean_gap", "tier")


def item_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.item_sales_summary(t.game_items, t.purchases)


def payer_share_by_device(spark: SparkSession, root: str) -> DataFrame:
    return P.payer_share_by_device(_t(spark, root).players)


def daily_purchase_activity(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_purchase_activity(_t(spark, root).purchases)


def item_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.item_amount_stats(t.purchases, t.game_items)


def payer_share_by_race_and_device(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.payer_share_by_race_and_device(t.players, t.races)


def item_popularity_by_race(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.item_popularity_by_race(t.game_items, t.purchases, t.players, t.races)


def monthly_revenue_by_payer_group(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.monthly_revenue_by_payer_group(t.purchases, t.players)


def first_purchase_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return P.first_purchase_cohort_retention(_t(spark, root).purchases)


def race_frequency_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.race_frequency_tiers(t.players, t.races, t.purchases)


def item_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.item_repeat_purchase_rate(t.purchases, t.game_items)


def spend_percentiles_by_payer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.spend_percentiles_by_payer(t.purchases, t.players)


def top_items_per_race(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.top_items_per_race(t.game_items, t.purchases, t.players, t.races)


def weekday_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    return P.weekday_hour_activity(_t(spark, root).purchases)


def conversion_funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.conversion_funnel_by_device(t.players, t.purchases)


def buyer_spend_tiers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return P.buyer_spend_tiers(t.purchases, t.players)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_amount_quantiles(_t(spark, root).purchases)


def approx_buyers_per_item(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_buyers_per_item(_t(spark, root).purchases)


def approx_daily_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_distinct_buyers(_t(spark, root).purchases)


def approx_top_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return A.approx_top_items(t.purchases, t.game_items)


def buyer_spend_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return M.buyer_spend_clusters(t.purchases, t.players)


def payer_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return M.payer_propensity_model(t.players, t.races, t.purchases)


def rolling_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    return B.rolling_active_buyers(_t(spark, root).purchases)


def buyer_reach_levels(spark: SparkSession, root: str) -> DataFrame:
    return B.buyer_reach_levels(_t(spark, root).purchases)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return B.items_bought_together(_t(spark, root).purchases)


def item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.item_recommendations(t.purchases, t.game_items)


def repeat_buyer_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.repeat_buyer_intervals(t.purchases, t.game_items)


def purchase_factor_tests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return B.purchase_factor_tests(t.players, t.races, t.purchases)


def buyer_return_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.buyer_return_forecast(_t(spark, root).purchases)
