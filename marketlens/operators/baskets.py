"""How often things occur together."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of a basket that are paired in one task.
PART = 256
#: Most items that are scored in one task, and about how many items the sets there hold.
SCORED = 512
TASK_ITEMS = 1 << 19
#: Cells of the tables of sets and items that a task multiplies at once.
CELLS = 1 << 22


def basket_patterns(rows: DataFrame, basket: list[str], item: str) -> DataFrame:
    """Each set of items that some basket holds (``items``, rising), and how many ``baskets`` hold it.

    Most baskets are small and alike, so there are far fewer sets than baskets.
    Repeated rows and null items change nothing.
    """
    sets = rows.where(F.col(item).isNotNull()).groupBy(*basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
    return sets.groupBy("items").agg(F.count("*").alias("baskets"))


def pair_counts(patterns: DataFrame) -> DataFrame:
    """item_a, item_b (the greater) and the number of ``baskets`` with both.

    A large set is paired in parts, each in a task of its own.
    """
    size = F.size("items")
    parts = patterns.where(size > 1).select(
        "items", "baskets", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / PART).cast("int"))).alias("part")
    ).repartition(F.xxhash64("items"), F.col("part"))
    first = F.posexplode(F.slice("items", F.col("part") * PART + 1, PART)).alias("place", "item_a")
    later = F.slice("items", F.col("part") * PART + F.col("place") + 2, size)
    return (
        parts.select("items", "baskets", "part", first)
        .select("baskets", "item_a", F.explode(later).alias("item_b"))
        .groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
    )


def item_counts(patterns: DataFrame) -> DataFrame:
    """Each item and the number of ``baskets`` with it."""
    return patterns.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(
        F.sum("baskets").alias("baskets")
    )


def lift(both: Column, one: Column, other: Column, all_baskets: Column) -> Column:
    """How much more often than chance two items share a basket; 1 is chance."""
    return both.cast("double") * all_baskets / (one.cast("double") * other)


def best_additions(patterns: DataFrame, similar: DataFrame, most: int) -> DataFrame:
    """For each ``set``, the ``most`` items outside it that are most similar to its ``items``.

    An item's score is the sum of its similarities to the set's items, to nine
    decimals.  ``similar`` has item_a, item_b and similarity, both ways round.
    Returns set and best, an array of (below, item) with the score negated:
    scores above zero, highest first, ties by smaller item.

    Sets meet a slice of the similarities in each task and are multiplied with
    it, so that no row is made for a set and an item that it might get.
    """
    held = patterns.agg(F.sum(F.size("items"))).first()[0] or 1
    blocks = math.ceil((similar.agg(F.count_distinct("item_b")).first()[0] or 1) / SCORED)
    parts = math.ceil(held / TASK_ITEMS)
    sets = patterns.select(
        "set", "items", F.pmod(F.xxhash64("set"), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    slices = similar.select(
        "item_a", "item_b", "similarity", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.pmod(F.xxhash64("item_b"), F.lit(blocks)).cast("int").alias("block"),
    )

    def score(some: pa.Table, near: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(some) and len(near):
            (rows, row), (columns, column) = (
                np.unique(near[c].to_numpy(), return_inverse=True) for c in ("item_a", "item_b")
            )
            weights = np.zeros((len(rows), len(columns)))
            weights[row, column] = near["similarity"].to_numpy()
            ids, lists = some["set"].to_numpy(), some["items"].combine_chunks()
            items, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            step = max(1, CELLS // max(weights.shape))
            for at in range(0, len(ids), step):
                ends = cuts[at : at + step + 1]
                held, of = items[ends[0] : ends[-1]], np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                has = np.zeros((len(ends) - 1, len(rows)))
                _mark(has, of, held, rows, 1)
                scores = np.round(has @ weights, 9)
                _mark(scores, of, held, columns, 0)
                # Columns rise by item, so a stable order settles ties.
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                values = np.take_along_axis(scores, best, axis=1)
                new = values > 0
                found.append((np.repeat(ids[at : at + step], new.sum(axis=1)), columns[best[new]], -values[new]))
        return pa.table(dict(zip(("set", "item", "below"), map(np.concatenate, zip(*found)))))

    scored = sets.groupBy("part", "block").cogroup(slices.groupBy("part", "block")).applyInArrow(
        score, "set long, item long, below double"
    )
    best = F.array_sort(F.collect_list(F.struct("below", "item")))
    return scored.groupBy("set").agg(F.slice(best, 1, most).alias("best"))


def _mark(table: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray, value: float) -> None:
    """Set the cells of (row, item) pairs whose item is among the rising ``columns``."""
    place = np.minimum(np.searchsorted(columns, items), len(columns) - 1)
    known = columns[place] == items
    table[rows[known], place[known]] = value
