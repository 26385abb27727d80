"""One-pass approximate summaries of the purchase log.

Each uses a mergeable sketch that Spark aggregates map-side: quantile
summaries (``percentile_approx``) and HyperLogLog++ (``approx_count_distinct``).
Sketch sizes are fixed by the accuracy asked for, not by the data, so a hot
item or a busy day costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import event_date
from marketlens.operators.percentiles import approx_percentiles
from marketlens.plans.purchases import distinct_transactions, positive

AMOUNT_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# Relative standard error of the distinct counts: 1% keeps every estimate
# well inside a 5% tolerance (five standard errors).
DISTINCT_RSD = 0.01


def approx_amount_quantiles(purchases: DataFrame, probs=AMOUNT_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of the amount over distinct transactions, rank error <= 1 / accuracy."""
    txns = distinct_transactions(purchases).select("amount")
    table = approx_percentiles(txns, [], "amount", probs, accuracy, out="amount_at_p")
    return table.select("p", "amount_at_p", F.col("n").alias("values"))


def approx_buyers_per_item(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per item code, with exact distinct positive transactions.

    The sketch and the exact count run as two aggregations joined on the
    item: in one aggregate, Spark's rewrite of the exact distinct count would
    carry a sketch buffer for every (item, transaction) pair.
    """
    pos = purchases.where(positive())
    buyers = pos.groupBy("item_code").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("buyers_estimate")
    )
    txns = distinct_transactions(pos).groupBy("item_code").agg(
        F.count("*").cast("long").alias("purchases")
    )
    return buyers.join(txns, "item_code").select("item_code", "buyers_estimate", "purchases")


def approx_daily_distinct_buyers(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per event date, plus a whole-period row (null date).

    A rollup computes both levels from the same per-day sketches in one pass.
    """
    pos = purchases.where(positive()).select(event_date("date").alias("event_date"), "id")
    return pos.rollup("event_date").agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("buyers_estimate")
    )


def approx_top_items(
    purchases: DataFrame, items: DataFrame, min_share: float = 0.01, floor_share: float = 0.005
) -> DataFrame:
    """Items holding at least ``min_share`` of positive transactions, with their share.

    The item key space is small and fixed, so counts per item are exact and
    come from one partially aggregated pass; the cut is set midway between the
    share that must appear and the share that must not.
    """
    txns = distinct_transactions(purchases).where(positive())
    per_item = txns.groupBy("item_code").agg(F.count("*").alias("_n"))
    total = txns.agg(F.count("*").alias("_total"))
    cut = (min_share + floor_share) / 2
    shares = per_item.crossJoin(F.broadcast(total)).select(
        "item_code", (F.col("_n") / F.col("_total")).alias("share_estimate")
    )
    return (
        shares.where(F.col("share_estimate") >= cut)
        .join(items, "item_code", "left")
        .select("item_code", F.col("game_items").alias("item"), "share_estimate")
    )
