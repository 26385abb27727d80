"""Shards that each hold the whole corpus' mixture of sources.

Rows of each source get seeded random ranks.  Sorted by fractional rank
(rank over the source's size), every stretch of the order holds each source
in proportion, so cutting the order into equal stretches gives shards whose
row counts differ by at most one and whose mixture matches the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.running import SLICE_BITS, hash_key, hash_slice, with_total_before
from marketlens.operators.checkpoints import materialize


def interleave_into_shards(
    rows: DataFrame, shards: int, stratum: str, key: str, seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 upwards, without gaps).

    ``key`` identifies a row; rows that share a key are ordered by their other
    columns.  A null stratum is a stratum of its own.  An empty input gives an
    empty result; with fewer rows than shards some shards stay empty.  Pass
    narrow rows: all columns are shuffled.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = rows.columns
    keyed = materialize(rows.withColumn("_key", hash_key(seed, key)))
    ranked = with_total_before(
        keyed, stratum, hash_slice(F.col("_key")), ["_key", *names], F.lit(1), "_rank"
    )
    sizes = keyed.groupBy(F.col(stratum).alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    fractional = materialize(
        ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_of")))
        .withColumn("_at", (F.col("_rank") + 0.5) / F.col("_rows"))
        .select(*names, "_key", "_at")
    )
    total = keyed.count()
    placed = with_total_before(
        fractional, None, F.floor(F.col("_at") * (1 << SLICE_BITS)), ["_at", "_key", *names],
        F.lit(1), "_position",
    )
    shard = F.expr(f"(_position * {shards}L) div {max(total, 1)}L").cast("int")
    first = F.expr(f"(_shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("_shard", shard).select(
        *names, F.col("_shard").alias("shard"), (F.col("_position") - first).alias("slot")
    )
