"""Exact distinct counts at many levels and over sliding periods, from single rows.

Nothing is copied once for each level or day: a row is marked where an entity
comes for the first time, and the marks are added up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_distinct(rows: DataFrame, entity: str, day: str, widths: Mapping[str, int]) -> DataFrame:
    """Distinct entities in the days ending with each day, from the first to the last.

    ``widths`` maps each output column to the days that it looks back over, the
    day itself included.  An entity seen on a day counts for as many days from
    then on; where its last sight still counts, only the days beyond are new.
    So each day of an entity adds one start and one end for each width, however
    wide that is.
    """
    days = rows.select(entity, F.col(day).alias("day")).where(F.col("day").isNotNull()).distinct()
    seen = days.withColumn("before", F.lag("day").over(Window.partitionBy(entity).orderBy("day")))
    steps = [
        step
        for at, width in enumerate(widths.values())
        for step in (
            F.struct(F.greatest("day", F.date_add("before", width)).alias("day"), F.lit(at).alias("w"), F.lit(1).alias("n")),
            F.struct(F.date_add("day", width).alias("day"), F.lit(at).alias("w"), F.lit(-1).alias("n")),
        )
    ]
    changes = (
        seen.select(F.explode(F.array(*steps)).alias("s")).select("s.*").groupBy("day")
        .agg(*[F.sum(F.when(F.col("w") == at, F.col("n")).otherwise(0)).alias(name) for at, name in enumerate(widths)])
    )
    ends = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each calendar day from here on.
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(up_to), F.lit(0)).cast("long").alias(name) for name in widths]
    )


def reach_levels(rows: DataFrame, entity: str, part: str, day: str) -> DataFrame:
    """Rows and distinct entities of each part and of all parts, by day, by month and in all.

    Returns ``part`` (null: all), period (day, month or all), period_start
    (null: all), rows and entities.  Each (entity, part, day) is marked where it
    is the entity's first of that part, month or day; every level adds up its
    own marks of one small table by part and day.
    """
    month = F.trunc("day", "month")
    single = rows.groupBy(entity, part, F.col(day).alias("day")).agg(F.count("*").alias("rows"))
    of_part = Window.partitionBy(entity, part).orderBy("day")
    of_entity = Window.partitionBy(entity).orderBy("day", part)
    before = {"part": F.lag("day").over(of_part), "entity": F.lag("day").over(of_entity)}

    def new(column: str, ends: Column) -> Column:
        return (F.col(column).isNull() | ends).cast("long")

    marked = single.withColumns({f"{k}_before": v for k, v in before.items()}).select(
        part, "day", "rows", F.lit(1).alias("part_day"),
        new("part_before", F.trunc("part_before", "month") < month).alias("part_month"),
        new("part_before", F.lit(False)).alias("part_all"),
        new("entity_before", F.col("entity_before") < F.col("day")).alias("all_day"),
        new("entity_before", F.trunc("entity_before", "month") < month).alias("all_month"),
        new("entity_before", F.lit(False)).alias("all_all"),
    )
    marks = ["rows", *[f"{p}_{t}" for p in ("part", "all") for t in ("day", "month", "all")]]
    by_day = marked.groupBy(part, "day").agg(*[F.sum(m).alias(m) for m in marks])
    period = {"day": F.col("day"), "month": month, "all": F.lit(None).cast("date")}
    whole = F.lit(None).cast(rows.schema[part].dataType)
    levels = F.array(*[
        F.struct(
            (F.col(part) if of == "part" else whole).alias(part), F.lit(name).alias("period"),
            start.alias("period_start"), F.col(f"{of}_{name}").alias("entities"),
        )
        for of in ("part", "all") for name, start in period.items()
    ])
    # ``all`` levels of a null part would look like it, so the level is part of the key.
    return (
        by_day.select("rows", F.posexplode(levels).alias("level", "l")).select("rows", "level", "l.*")
        .groupBy("level", part, "period", "period_start")
        .agg(F.sum("rows").alias("rows"), F.sum("entities").alias("entities")).drop("level")
    )
