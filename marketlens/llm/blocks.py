"""Search a stated set of query vectors against all vectors, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.running import hash_key
from marketlens.operators.checkpoints import materialize

#: Most vectors and most queries that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048

#: (queries, query ids, vectors, their ids, k) -> for each query its best rows and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without null and empty vectors and those with null or non-finite parts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    )


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def sampled(vectors: DataFrame, rows: int) -> np.ndarray:
    """The first vectors in a hash order, as a matrix."""
    first = vectors.orderBy(hash_key(3, "vec_id"), "vec_id").limit(rows).toArrow()
    return as_matrix(first["embedding"]) if len(first) else np.empty((0, 1))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def search_blocks(vectors: DataFrame, is_query, k: int, search: Search, score_type: str) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` best other vectors.

    Every block of queries meets every block of vectors in a task of its own;
    each task returns its best ``k``, and the best of those are the result.
    Ids must be unique and vectors of one length.
    """
    vectors = materialize(vectors)
    count, asked = vectors.count(), vectors.where(is_query).count()
    parts, turns = (max(1, math.ceil(n / size)) for n, size in ((count, BLOCK_VECTORS), (asked, BLOCK_QUERIES)))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.withColumn(own, F.pmod(hash_key(5, "vec_id"), F.lit(own_blocks)).cast("int")).withColumn(other, spread)

    def meet(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(stored):
            asked_ids, ids = (t["vec_id"].to_numpy() for t in (queries, stored))
            found = search(as_matrix(queries["embedding"]), asked_ids, as_matrix(stored["embedding"]), ids, k)
            for query_id, (places, scores) in zip(asked_ids, found):
                out[0].append(np.full(len(places), query_id))
                out[1].append(ids[places])
                out[2].append(scores)
        columns = [np.concatenate(c) if c else [] for c in out]
        kinds = (pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    found = (
        dealt(vectors.where(is_query), "turn", turns, "part", parts).groupBy("turn", "part")
        .cogroup(dealt(vectors, "part", parts, "turn", turns).groupBy("turn", "part"))
        .applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
