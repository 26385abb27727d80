"""Summaries of any table: shares, funnels, activity, centre and spread.

``keys`` may be empty for one row over everything.  Counts are longs; shares
and means are unrounded unless digits are given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import col_of, count_where, ratio, round_half_away
from marketlens.operators.percentiles import join_on_keys, percentile_columns
from marketlens.operators.selection import exact_percentiles


def flag_rate(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``keys``, population, flagged (flag 1), known (flag not null) and share (mean flag of the known)."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("population"), count_where(F.col(flag) == 1).alias("flagged"),
        F.count(flag).alias("known"), F.avg(flag).alias("share"),
    )


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per numeric column: measure, rows, nulls, total, min, max, mean, median and stddev.

    The median is interpolated and exact; figures over no values are null.
    """
    medians = exact_percentiles(df, {m: (m, 0.5, "interpolated") for m in measures})

    def described(m: str) -> Column:
        v = F.col(m).cast("double")
        return F.struct(
            F.lit(m).alias("measure"), F.count("*").alias("rows"), count_where(v.isNull()).alias("nulls"),
            F.sum(v).alias("total"), F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
            F.lit(medians[m]).cast("double").alias("median"), F.stddev_samp(v).alias("stddev"),
        )

    return df.agg(F.array(*map(described, measures)).alias("m")).select(F.explode("m").alias("m")).select("m.*")


def anomaly_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check: check, rows that it is true for, and their share of all rows.  One scan for all."""
    counted = df.agg(F.count("*").alias("all"), F.array(*[
        F.struct(F.lit(name).alias("check"), count_where(wrong).alias("rows")) for name, wrong in checks.items()
    ]).alias("checks"))
    return counted.select("all", F.explode("checks").alias("c")).select("c.*", ratio("c.rows", "all").alias("share"))


def entity_activity(rows: DataFrame, entity: str, transaction: str, amount: str) -> DataFrame:
    """Per entity: rows, distinct transactions and the total amount."""
    return rows.groupBy(entity).agg(
        F.count("*").alias("rows"), F.count_distinct(transaction).alias("transactions"), F.sum(amount).alias("amount")
    )


def share_and_reach(per_key: DataFrame, events: str, entities: str, population: DataFrame) -> DataFrame:
    """Add share (of all events) and reach (of the ``population``, one row with one number).

    ``per_key`` has one row per key, so the totals are those of a small table.
    """
    total = F.sum(events).over(Window.partitionBy())
    people = population.toDF("_population")
    return per_key.crossJoin(F.broadcast(people)).select(
        *per_key.columns, ratio(F.col(events), total).alias("share"), ratio(entities, "_population").alias("reach")
    )


def conversion_funnel(entities: DataFrame, keys: Sequence[str], stages: Mapping[str, Column], *also: Column) -> DataFrame:
    """``keys``, and how many entities (one row each) reach each stage.  ``also`` adds aggregates of the same pass."""
    return entities.groupBy(*keys).agg(*[count_where(reached).alias(name) for name, reached in stages.items()], *also)


def active_entities(rows: DataFrame, entity: str, counts: Column, least: int) -> DataFrame:
    """Entities with at least ``least`` rows for which ``counts`` is true, and that number as ``events``."""
    return rows.where(counts).groupBy(entity).agg(F.count("*").alias("events")).where(F.col("events") >= least)


def mean_event_gap(rows: DataFrame, entity: str, day: Column, *also: Column) -> DataFrame:
    """Per entity the mean days between consecutive events as ``mean_gap`` (whole days; null for one event).

    Gaps telescope: their mean is (last - first) / (events - 1), so nothing is
    sorted.  ``also`` adds aggregates of the same pass.
    """
    ends = rows.groupBy(entity).agg(F.count("*").alias("_n"), F.min(day).alias("_first"), F.max(day).alias("_last"), *also)
    gap = round_half_away(F.try_divide(F.datediff("_last", "_first").cast("double"), F.col("_n") - 1), 0)
    return ends.withColumn("mean_gap", gap).drop("_n", "_first", "_last")


def tier_summary(tiers: DataFrame, tier: str, flag: str, measure: str) -> DataFrame:
    """Per tier: members, flagged, and the mean and least of a measure."""
    return tiers.groupBy(tier).agg(
        F.count("*").alias("members"), count_where(F.col(flag) == 1).alias("flagged"),
        F.avg(measure).alias("mean"), F.min(measure).alias("least"),
    )


def grouped_profile(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str], medians: Mapping[str, str]) -> DataFrame:
    """``keys``, rows, {name}_mean and {name}_stddev of ``measures``, and {name}_median of ``medians``.

    Both map names to columns.  Medians are discrete: values that occur.
    """
    stats = df.groupBy(*keys).agg(F.count("*").alias("rows"), *[
        figure(column).alias(f"{name}_{what}")
        for name, column in measures.items() for what, figure in (("mean", F.avg), ("stddev", F.stddev_samp))
    ])
    middle = percentile_columns(df, keys, {f"{name}_median": (column, 0.5, "discrete") for name, column in medians.items()})
    return join_on_keys(stats, middle, keys, "left")


def ranked_flow_counts(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """``keys``, period, started and ended, each densely ranked within ``keys``, the largest first.

    ``start`` and ``end`` hold a row's periods.  Only periods with both are
    kept; there are few, as the ranking takes those of a key together.
    """
    started, ended = (
        df.groupBy(*keys, F.col(column).alias("period")).agg(F.count("*").alias(name))
        for column, name in ((start, "started"), (end, "ended"))
    )

    def rank(name: str) -> Column:
        return F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc(name))).cast("int").alias(f"{name}_rank")

    return started.join(ended, [*keys, "period"]).select(
        *keys, "period", "started", rank("started"), "ended", rank("ended")
    )


def period_means(df: DataFrame, period: str, digits: Mapping[str, int]) -> DataFrame:
    """``period`` and the mean of each column in ``digits``, rounded to so many places."""
    return df.groupBy(period).agg(*[round_half_away(F.avg(c), d).alias(c) for c, d in digits.items()])


def coefficient_of_variation(stddev: str | Column, mean: str | Column, digits: int = 1) -> Column:
    """The standard deviation as a percentage of the mean, in decimal arithmetic; null for a mean of 0."""
    percent = F.try_divide(col_of(stddev).cast("decimal(24,2)") * F.lit(100), col_of(mean).cast("decimal(24,2)"))
    return F.round(percent, digits).cast("double")
