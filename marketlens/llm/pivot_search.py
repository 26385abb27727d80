"""Exact top-k inner products of whole-number vectors by pivot tables.

Every vector's distances to some pivots are computed once.  By the triangle
inequality, the largest difference between a query's and a vector's distances
to a pivot is a lower bound for how far the two are apart, which is an upper
bound for their inner product.  Vectors are evaluated in the order of their
bounds, first a few and then all whose bound still reaches the k-th best product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import best, sampled, search_blocks, usable_vectors

PIVOTS = 24
FIRST_EVALUATED = 512


def to_pivots(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to pivots, of vectors that get one more part ``extra``; pivots have none."""
    square = (vectors**2).sum(axis=1) + extra**2
    apart = square[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(0, apart))


def highest_products(rows: DataFrame, is_query, k: int, scale: int) -> DataFrame:
    """Each query's ``k`` highest products of vectors whose parts x become floor(``scale`` * x).

    Returns query_id, rank, vec_id, score.  Null vectors and those with null or
    non-finite parts take no part; zero vectors do.
    """
    whole = usable_vectors(rows).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("embedding")
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest = whole.agg(F.max(square)).first()[0] or 0.0
    pivots = sampled(whole, PIVOTS)

    def search(queries, query_ids, stored, ids, k):
        # With one more part all stored vectors are equally long, and distance orders as the product does.
        table = to_pivots(stored, np.sqrt(longest - (stored**2).sum(axis=1)), pivots).astype(np.float32).T.copy()
        asked = to_pivots(queries, np.zeros(len(queries)), pivots).astype(np.float32)
        results = []
        for query, query_id, distances in zip(queries, query_ids, asked):
            apart = np.abs(table[0] - distances[0])
            for of_pivot, distance in zip(table[1:], distances[1:]):
                np.maximum(apart, np.abs(of_pivot - distance), out=apart)
            # Room for rounding: bounds are single precision, products are whole numbers.
            length = (query**2).sum() + longest
            bounds = (length - apart.astype(float) ** 2) / 2 + 1e-5 * length + 0.5
            bounds[ids == query_id] = -np.inf
            # The best bounds first; after them, only what still reaches the k-th best product.
            first = min(FIRST_EVALUATED, len(ids))
            kept = np.argpartition(-bounds, first - 1)[:first]
            kept = kept[bounds[kept] > -np.inf]
            scores = stored[kept] @ query
            top = best(ids[kept], scores, k)
            reached = scores[top[-1]] if len(top) == k else -np.inf
            bounds[kept] = -np.inf
            more = np.flatnonzero((bounds >= reached) & (bounds > -np.inf))
            # Multiplying all rows in place is cheaper than copying a large part of them.
            products = (stored @ query)[more] if 4 * len(more) > len(ids) else stored[more] @ query
            kept, scores = np.append(kept, more), np.append(scores, products)
            top = best(ids[kept], scores, k)
            kept, scores = kept[top], scores[top]
            results.append((kept, scores.astype(np.int64)))
        return results

    return search_blocks(whole, is_query, k, search, "long")
