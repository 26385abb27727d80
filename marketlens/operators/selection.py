"""Exact values at given ranks of whole columns, without sorting or joining rows.

A pass over the table counts each column's values in equal parts of a range;
the part that holds the wanted rank is the next range.  Ranges start from
quantile sketches, so two or three passes are usual.  The smallest and the
largest value of a range never share a part, so every pass leaves fewer
distinct values and the search always ends, whatever the values are.  What
reaches the driver is one row for each part, however large the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import col_of

#: Parts that a range is counted in.
PARTS = 4_096
#: Quantiles in the sketches that ranges start from.
SKETCH_STEPS = 200


def _part(value: Column, low, high) -> Column:
    """The part of ``low``..``high`` that a value lies in: -1 below it, PARTS above."""
    if isinstance(low, int) and high - low < 1 << 62:
        share = (value - F.lit(low)).cast("double") / float(high - low)
    else:
        # Halves, so that a difference does not overflow.
        half = float(high) / 2 - float(low) / 2
        share = (value.cast("double") / 2 - F.lit(float(low) / 2)) / F.lit(half)
    inner = F.floor(F.nanvl(share, F.lit(0.5)) * PARTS)
    return (
        F.when(value < low, -1).when(value > high, PARTS).when(value == high, PARTS - 1).when(value == low, 0)
        .otherwise(F.greatest(F.lit(0), F.least(inner, F.lit(PARTS - 1))))
    )


def _starting_ranges(df: DataFrame, columns: list[Column]) -> list[tuple[int, list]]:
    """For each column the number of values that are not null and their approximate quantiles."""
    grid = [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)]
    found = df.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
        *[F.percentile_approx(c, grid, 10 * SKETCH_STEPS).alias(f"q{i}") for i, c in enumerate(columns)],
    ).first()
    return [(found[f"n{i}"], found[f"q{i}"]) for i in range(len(columns))]


def _search(df: DataFrame, columns: list[Column], wanted: list[tuple[int, int]], ranges: list[tuple]) -> list[tuple]:
    """For each (column's place, position) its value and the number of smaller ones."""
    found: list[tuple | None] = [None] * len(wanted)
    while None in found:
        still = [i for i, value in enumerate(found) if value is None]
        # Ranks that look at the same range of a column are counted once.
        looks = list(dict.fromkeys((wanted[i][0], *ranges[i]) for i in still))
        values = [
            F.struct(F.lit(at).alias("look"), _part(columns[column], low, high).cast("int").alias("part"),
                     columns[column].alias("v"))
            for at, (column, low, high) in enumerate(looks)
        ]
        parts = (
            df.select(F.explode(F.array(*values)).alias("r")).select("r.*").where(F.col("v").isNotNull())
            .groupBy("look", "part").agg(F.count("*"), F.min("v"), F.max("v"), F.min("v") == F.max("v")).collect()
        )
        for i in still:
            look, before = looks.index((wanted[i][0], *ranges[i])), 0
            for _, _, count, low, high, single in sorted((r for r in parts if r[0] == look), key=lambda r: r[1]):
                if wanted[i][1] < before + count:
                    ranges[i] = low, high
                    found[i] = (low, before) if single else None
                    break
                before += count
            else:
                raise ValueError(f"position {wanted[i][1]} lies outside the table")
    return found


def values_at(df: DataFrame, value: Column, positions: Sequence[int]) -> list[tuple]:
    """For each 0-based position in rising order its value, and the number of smaller values.

    ``value`` is numeric; nulls do not count.  Positions lie within the table,
    which is read several times, for all of them together.
    """
    if not positions:
        return []
    (count, grid), = _starting_ranges(df, [value])
    return _search(df, [value], [(0, at) for at in positions], [_range(grid, at, count) for at in positions])


def value_at(df: DataFrame, value: Column, position: int) -> tuple:
    """The value at one position; see :func:`values_at`."""
    return values_at(df, value, [position])[0]


def _range(grid: list, position: int, count: int) -> tuple:
    at = position * SKETCH_STEPS // max(1, count)
    return grid[max(0, at - 1)], grid[min(SKETCH_STEPS, at + 2)]


def exact_percentiles(df: DataFrame, wanted: Mapping[str, tuple[str | Column, float, str]]) -> dict[str, float | None]:
    """Percentiles of whole columns, as doubles; None where a column has no values.

    ``wanted`` maps a name to ``(column, level, kind)``.  The ``discrete`` kind
    is the smallest value whose share of values at or below it reaches the
    level; ``interpolated`` lies between the two values nearest to it.  All are
    found together; ``df`` is read several times.
    """
    names = list(dict.fromkeys(str(c) for c, _, _ in wanted.values()))
    columns = {str(c): col_of(c).cast("double") for c, _, _ in wanted.values()}
    starts = dict(zip(names, _starting_ranges(df, [columns[n] for n in names])))
    ranks, ranges, places = [], [], {}
    for name, (column, level, kind) in wanted.items():
        count, grid = starts[str(column)]
        if not count:
            continue
        # Ranks in decimal arithmetic: 0.07 of 100 values is the 7th, not the 8th.
        at = Decimal(repr(float(level))) * (count if kind == "discrete" else count - 1)
        ends = [max(ceil(at) - 1, 0)] if kind == "discrete" else [floor(at), ceil(at)]
        places[name] = (len(ranks), len(ends), float(at - floor(at)))
        ranks += [(names.index(str(column)), end) for end in ends]
        ranges += [_range(grid, end, count) for end in ends]
    found = [value for value, _ in _search(df, [columns[n] for n in names], ranks, ranges)] if ranks else []
    result = {}
    for name in wanted:
        first, number, share = places.get(name, (0, 0, 0.0))
        values = found[first : first + number]
        result[name] = (1 - share) * values[0] + share * values[1] if number == 2 else values[0] if values else None
    return result
