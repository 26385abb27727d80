"""Pearson's chi-square test of independence between two attributes."""

from __future__ import annotations

from math import erfc, exp, lgamma, log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chi_square_tail(value: float, degrees: int) -> float:
    """The probability that a chi-square variable with ``degrees`` of freedom reaches ``value``."""
    if value <= 0:
        return 1.0
    half, odd = value / 2, degrees % 2
    # The tail in closed form: a sum of Poisson terms at whole places for even degrees, at halves for odd ones.
    terms = (exp(-half + (i + odd / 2) * log(half) - lgamma(i + odd / 2 + 1)) for i in range((degrees - odd) // 2))
    return min(1.0, (erfc(sqrt(half)) if odd else 0.0) + sum(terms))


def independence_tests(counts: DataFrame, test: list[str]) -> DataFrame:
    """One test for each combination of the ``test`` columns.

    ``counts`` has the ``test`` columns, value, outcome and n (rows with both).
    Returns the ``test`` columns, n (all rows), chi_square, degrees and p_value;
    with a single value or outcome there is nothing to test, so degrees is 0 and
    the others are null.
    """
    cells = counts.groupBy(*test, "value", "outcome").agg(F.sum("n").alias("n"))
    by_value = cells.groupBy(*test, "value").agg(F.sum("n").alias("of_value"))
    by_outcome = cells.groupBy(*test, "outcome").agg(F.sum("n").alias("of_outcome"))
    totals = by_value.groupBy(*test).agg(F.sum("of_value").alias("of_all"), F.count("*").alias("values"))
    outcomes = by_outcome.groupBy(*test).agg(F.count("*").alias("outcomes"))
    # Every value meets every outcome, as cells without rows count too.
    grid = by_value.join(by_outcome, test).join(totals, test).join(outcomes, test)
    expected = F.col("of_value").cast("double") * F.col("of_outcome") / F.col("of_all")
    found = grid.join(cells, [*test, "value", "outcome"], "left").groupBy(*test).agg(
        F.first("of_all").alias("n"),
        F.sum((F.coalesce("n", F.lit(0)) - expected) ** 2 / expected).alias("chi_square"),
        ((F.first("values") - 1) * (F.first("outcomes") - 1)).cast("int").alias("degrees"),
    )

    @F.pandas_udf("double")
    def tail(value: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(v, d) if d else None for v, d in zip(value, degrees)], dtype=float)

    tested = F.col("degrees") > 0
    return found.select(
        *test, "n", F.when(tested, F.col("chi_square")).alias("chi_square"), "degrees",
        F.when(tested, tail("chi_square", "degrees")).alias("p_value"),
    )
