"""Sessionisation: bursts of events separated by a minimum gap.

A player can hold a large part of all events, so no window spans all of a
player's events.  Those of a day are joined first; that leaves at most one
session per gap and day, and only these are joined across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30


def sessions_of(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per player from (id, event_time, amount, transaction_id) rows.

    A new session starts at a player's first transaction and wherever the
    gap to the previous one is ``gap_minutes`` or more.
    """
    return _joined(_event_intervals(events), gap_minutes)


def merge_sessions(
    sessions: DataFrame, events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge new events into existing sessions.

    ``sessions`` has (id, session_start, session_end, purchases, spend) -
    sessions already separated by at least ``gap_minutes``; ``events`` has
    (transaction_id, id, event_time, amount).
    """
    known = sessions.select(
        "id", F.col("session_start").alias("_s"), F.col("session_end").alias("_e"),
        F.col("purchases").cast("long").alias("_n"), F.col("spend").alias("_spend"),
    )
    return _joined(known.unionByName(_event_intervals(events)), gap_minutes)


def _event_intervals(events: DataFrame) -> DataFrame:
    return events.select(
        "id", F.col("event_time").alias("_s"), F.col("event_time").alias("_e"),
        F.lit(1).cast("long").alias("_n"),
        F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0.0)).alias("_spend"),
    )


def _joined(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Join a player's intervals that start less than the gap after the latest end so far.

    Intervals are first added up per player and start, as equal starts always
    belong together.  All steps of a day use the same shuffle.
    """
    days = intervals.withColumn("_day", F.to_date("_s")).where(F.col("id").isNotNull() & F.col("_day").isNotNull())
    starts = days.repartition("id", "_day").groupBy("id", "_day", "_s").agg(
        F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.sum("_spend").alias("_spend")
    )
    within_days = _joined_within(starts, ["id", "_day"], gap_minutes)
    return _joined_within(within_days, ["id"], gap_minutes).select(
        "id", F.col("_s").alias("session_start"), F.col("_e").alias("session_end"),
        F.col("_n").alias("purchases"), F.col("_spend").alias("spend"),
    )


def _joined_within(intervals: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("_s")
    latest = F.max("_e").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.col("_s") >= latest + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals.withColumn("_opened", F.when(opens, F.col("_s")))
        .withColumn("_opened", F.max("_opened").over(so_far))
        .groupBy(*keys, "_opened")
        .agg(F.max("_e").alias("_e"), F.sum("_n").alias("_n"), F.sum("_spend").alias("_spend"))
        .withColumnRenamed("_opened", "_s")
    )
