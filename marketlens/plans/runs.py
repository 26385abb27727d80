"""Batch entry points that write outputs.

Each run reads its domain's tables once (declared schemas), computes every
report from that one read, and writes each report to its own folder under an
output root with ``mode("overwrite")``: a rerun after a stop replaces earlier
outputs and leaves exactly one complete copy of each.  The listing sample,
which every listing report reads, is written first and the reports are
computed from the written table, so the trimming and joins run once.
Every report of a run uses the same DataFrames, whose file listing is taken
once when they are created: all reports see one snapshot of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.checkpoints import materialize
from marketlens.plans import listings as L
from marketlens.plans import purchases as P
from marketlens.sources.outputs import write_and_count
from marketlens.sources.tables import ListingTables, PurchaseTables


def _manifest(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, rows bigint")


def run_listing_reports(spark: SparkSession, tables: ListingTables, out_root: str) -> DataFrame:
    """Write the listing sample and the four listing reports; return (output, rows)."""
    root = out_root.rstrip("/")
    counts = []
    sample_path = f"{root}/listing_sample"
    counts.append(("listing_sample", write_and_count(spark, L.listing_sample(tables), sample_path)))
    sample = spark.read.parquet(sample_path)
    summary_path = f"{root}/city_market_summary"
    reports = [
        ("listing_duration_profile", L.listing_duration_profile(sample)),
        ("listing_seasonality", L.listing_seasonality(sample)),
        ("city_market_summary", L.city_market_summary(sample)),
    ]
    for name, df in reports:
        counts.append((name, write_and_count(spark, df, f"{root}/{name}")))
    dispersion = L.city_dispersion(spark.read.parquet(summary_path))
    counts.append(("city_dispersion", write_and_count(spark, dispersion, f"{root}/city_dispersion")))
    return _manifest(spark, counts)


def run_purchase_reports(spark: SparkSession, tables: PurchaseTables, out_root: str) -> DataFrame:
    """Write the nine player and purchase reports; return (output, rows)."""
    root = out_root.rstrip("/")
    pl, ra, it = tables.players, tables.races, tables.game_items
    # The log is read once; all reports read the few columns that they need from this copy.
    pu = materialize(tables.purchases.select("transaction_id", "id", "date", "item_code", "amount"))
    reports = [
        ("payer_share", P.payer_share(pl)),
        ("payer_share_by_race", P.payer_share_by_race(pl, ra)),
        ("purchase_amount_stats", P.purchase_amount_stats(pu)),
        ("amount_anomaly_counts", P.amount_anomaly_counts(pu)),
        ("zero_amount_share", P.zero_amount_share(pu)),
        ("payer_activity", P.payer_activity(pl, pu)),
        ("item_popularity", P.item_popularity(it, pu, pl)),
        ("race_activity", P.race_activity(pl, ra, pu)),
        ("purchase_frequency_tiers", P.purchase_frequency_tiers(pl, pu)),
    ]
    counts = [(name, write_and_count(spark, df, f"{root}/{name}")) for name, df in reports]
    return _manifest(spark, counts)
