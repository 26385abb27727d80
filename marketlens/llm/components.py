"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import free_shuffles, materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b); the component is its smallest id.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest id among them.  Long chains shrink by a constant
    factor a round, and no node's neighbours ever meet in one task: smallest
    neighbours are aggregated before the shuffle and joined back.
    """
    links = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct()
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.col("n"), F.min("b")).alias("low"))
        larger = (
            both.where("b > a").join(lowest, F.col("a") == F.col("n"))
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("low"))
        smaller = larger.join(least, F.col("a") == F.col("n"))
        links = materialize(
            smaller.select("b", "low").where("b <> low").toDF("a", "b")
            .union(least.toDF("a", "b")).distinct()
        )
        before, now = now, _state(links)
        free_shuffles(links.sparkSession)
    return links.toDF("id", "component").union(links.select("b", "b").distinct())
