"""Approximate nearest neighbours by multi-index hashing.

A rotation learned from a sample turns vectors into binary codes whose
distance follows the angle.  Codes are cut into substrings with an index each.
Two codes that differ in at most r bits differ in few bits in at least one
substring, so looking up each substring's close values finds every code within
the radius.  Those are ranked by their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import best, sampled, search_blocks, usable_vectors

#: Vectors that the rotation and the radius are fitted to.
SAMPLE = 4000
#: Share of a sampled query's nearest vectors that the radius must take in.
COVERAGE = 0.98
PART_BITS = 8
_VALUES = np.arange(1 << PART_BITS, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


@dataclass(frozen=True)
class Codes:
    """``longest``: the greatest length of any vector; shorter ones get a further part
    that makes all equally long, so that the angle orders as the inner product does."""

    rotation: np.ndarray
    longest: float
    radius: int

    def of(self, vectors: np.ndarray, stored: bool = True) -> np.ndarray:
        """A row of bytes for each vector."""
        rest = np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)) * stored
        bits = np.hstack([vectors, np.sqrt(rest)[:, None]]) @ self.rotation > 0
        return np.packbits(bits, axis=1)


def learn_codes(sample: np.ndarray, longest: float, k: int) -> Codes:
    """Turn the main axes so that codes lose least, then find the radius on the sample itself.

    Among fewer vectors the nearest lie further off, so the radius errs to the safe side.
    """
    if not len(sample):
        return Codes(np.zeros((2, PART_BITS)), longest, 0)
    rest = np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(axis=1)))
    full = np.hstack([sample, rest[:, None]])
    width = -(-sample.shape[1] // PART_BITS) * PART_BITS
    axes = np.linalg.eigh(full.T @ full)[1][:, ::-1][:, :width]
    random = np.random.default_rng(11)
    axes = np.hstack([axes, random.normal(size=(len(axes), width - axes.shape[1])) / len(axes) ** 0.5])
    turn = np.linalg.qr(random.normal(size=(width, width)))[0]
    for _ in range(30):
        u, _, v = np.linalg.svd(np.where(full @ axes @ turn > 0, 1.0, -1.0).T @ (full @ axes))
        turn = (u @ v).T
    codes = Codes(axes @ turn, longest, 0)
    stored, asked = codes.of(sample), codes.of(sample[:300], stored=False)
    scores = sample[:300] @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    apart = np.bitwise_count(asked[:, None, :] ^ stored[near]).sum(axis=2)
    radius = int(np.quantile(apart, COVERAGE)) if apart.size else width
    return Codes(codes.rotation, longest, radius)


class MultiIndex:
    """The rows of a block by the value of each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[o, i], np.arange(257)) for i, o in enumerate(self.order.T)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        share, more = divmod(radius, len(code))
        for i, value in enumerate(code):
            # If no substring were this close, the differences would add up to more than the radius.
            for near in np.flatnonzero(_APART[value] <= (share if i <= more else share - 1)):
                found[self.order[self.starts[i][near] : self.starts[i][near + 1], i]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_by_codes(rows: DataFrame, is_query, k: int) -> DataFrame:
    """Each query's ``k`` largest inner products found, as query_id, rank, vec_id, score.

    Null and zero vectors and those with null or non-finite parts take no
    part.  Where the radius holds fewer than ``k`` vectors it grows until it
    does not, so small tables give all there are.
    """
    vectors = usable_vectors(rows).where(F.exists("embedding", lambda x: x != 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.agg(F.sqrt(F.max(square))).first()[0] or 0.0
    codes = learn_codes(sampled(vectors, SAMPLE), longest, k)

    def search(queries, query_ids, stored, ids, k):
        index, short = MultiIndex(codes.of(stored)), stored.astype(np.float32)
        results = []
        for query, query_id, code in zip(queries, query_ids, codes.of(queries, stored=False)):
            radius, found = codes.radius, np.empty(0, int)
            while True:
                found = index.within(code, radius)
                found = found[ids[found] != query_id]
                if len(found) >= k or radius >= 8 * len(code):
                    break
                radius += 4
            if len(found) > 4 * k:
                # Rough products leave a few times as many as needed for the exact ones.
                rough = short[found] @ query.astype(np.float32)
                slack = 1e-5 * np.linalg.norm(query) * codes.longest
                found = found[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - slack]
            scores = (stored[found] * query).sum(axis=1)
            top = best(ids[found], scores, k)
            results.append((found[top], scores[top]))
        return results

    return search_blocks(vectors, is_query, k, search, "double")
