"""Exact ranks and equal-sized tiers without sorting the whole table.

``ntile`` over an unpartitioned window moves every row into one task.  A tier
only needs the rows at its edges, which :mod:`marketlens.operators.selection`
finds with a few aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.selection import value_at, values_at


def equal_tiers(
    df: DataFrame, value: str, key: str, labels: Sequence[str], ascending: bool = True, out: str = "tier"
) -> DataFrame:
    """Cut ``df``, ordered by ``value`` and then by the unique number ``key``, into consecutive tiers.

    Tier sizes differ by at most one, larger tiers first, as SQL ``NTILE``
    assigns them; tier i gets ``labels[i]``.  ``key`` always rises.  ``df`` is
    read several times and ``value`` is never null.
    """
    ordered = F.col(value) if ascending else -F.col(value)
    size, larger = divmod(df.count(), len(labels))
    ends = [(label, size * (i + 1) + min(i + 1, larger)) for i, label in enumerate(labels[:-1])]
    ends = [(label, end) for label, end in ends if end]
    edges = []
    for (label, end), (last, before) in zip(ends, values_at(df, ordered, [end - 1 for _, end in ends])):
        last_key, _ = value_at(df.where(ordered == F.lit(last)), F.col(key), end - 1 - before)
        edges.append((label, (ordered < F.lit(last)) | ((ordered == F.lit(last)) & (F.col(key) <= last_key))))
    tier = F.lit(labels[-1])
    for label, inside in reversed(edges):
        tier = F.when(inside, label).otherwise(tier)
    return df.withColumn(out, tier)
