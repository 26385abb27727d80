"""A quality classifier that learns from good texts and unlabelled ones.

Only some good documents are known as such; everything else is a mix of good
and bad.  A linear model over hashed pairs of neighbouring bytes and a few
traits of the text is fitted to the non-negative unbiased risk: the error on known good texts counts with the
share of good texts in the corpus (the class prior), and the error of calling
unlabelled texts bad is reduced by what the good ones among them account for,
but never below zero.  The prior is estimated from the same samples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of hashed byte pairs: 2**10, as the hash keeps ten bits.
PAIRS = 1024
#: Most good and most unlabelled documents that the model is fitted to.
SAMPLE = 8000


def _kinds() -> np.ndarray:
    """For each byte: 1 capital letter, 2 ASCII sign other than usual punctuation, else 0."""
    kinds = np.zeros(256, np.uint8)
    kinds[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"?!-()"]] = 2
    kinds[ord("A") : ord("Z") + 1] = 1
    return kinds


_KINDS = _kinds()


def traits(text: bytes, data: np.ndarray) -> list[float]:
    """Shares, each from 0 to 1, that tell how a text is made whatever its language.

    Word pairs that occurred before, capitals, unusual signs, and lines that
    occurred before.
    """
    words, lines = text.split(), text.split(b"\n")
    pairs = len(words) - 1
    kinds = np.bincount(_KINDS[data], minlength=3) / max(1, len(data))
    return [
        1 - len(set(zip(words, words[1:]))) / pairs if pairs > 0 else 0.0,
        float(kinds[1]), float(kinds[2]), 1 - len(set(lines)) / len(lines),
    ]


#: Shares from which a trait falls into the next class.
STEPS = np.array([0.01, 0.02, 0.04, 0.08, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8])
WIDTH = PAIRS + 4 * (len(STEPS) + 1)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs over a whole text, and its traits' classes."""
    counts = np.zeros(PAIRS)
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - 1, 1 << 20):
        part = data[at : at + (1 << 20) + 1].astype(np.uint32)
        pairs = (part[:-1] << 8 | part[1:]) * np.uint32(2654435761) >> np.uint32(22)
        counts += np.bincount(pairs, minlength=PAIRS)
    classes = np.zeros((4, len(STEPS) + 1), np.float32)
    classes[range(4), np.searchsorted(STEPS, traits(text, data), "right")] = 0.5
    shares = np.sqrt(counts / max(1, len(data) - 1)).astype(np.float32)
    return np.concatenate([shares, classes.ravel()])


#: Features of documents, and which of them are kept from fitting.
Sample = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(features(text) @ self.weights + self.bias, -30, 30))))


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that tell the two apart.

    Among the highest scores almost all unlabelled texts are good ones, so
    there the two samples' shares stand in the ratio of the prior.  The lowest
    ratio is taken, with room for chance in small samples.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.9, 60))
    of_good = np.array([(good >= c).mean() for c in cuts])
    of_all = np.array([(unlabelled >= c).mean() for c in cuts])
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = int(np.argmin((of_all + chance) / of_good))
    return float(np.clip(of_all[best] / of_good[best], 0.05, 0.95))


def _descend(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Fit weights (the bias last) to the non-negative risk with the logistic loss."""
    weights = np.zeros(good.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    middle = np.append(good.mean(axis=0), np.float32(1))

    def called_bad(x: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean loss of calling all of ``x`` bad, and its gradient."""
        z = x @ weights[:-1] + weights[-1]
        called = 1 / (1 + np.exp(-z))
        return float(np.logaddexp(0, z).mean()), np.append(x.T @ called, called.sum()) / len(x)

    for step in range(1, steps + 1):
        loss_good, bad_good = called_bad(good)
        loss_all, bad_all = called_bad(unlabelled)
        # Calling a good text good costs log(1 + exp(-z)), which is the loss of calling it bad less z.
        gradient = prior * (bad_good - middle)
        rest = loss_all - prior * loss_good
        gradient = gradient + (bad_all - prior * bad_good) if rest >= 0 else prior * bad_good - bad_all
        gradient += 1e-4 * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def best_cut(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The score that separates good texts from bad ones with the fewest errors.

    Good texts below the cut are missed; bad ones above it are what the
    unlabelled texts there exceed the good ones by.
    """
    good, unlabelled = np.sort(good), np.sort(unlabelled)
    scores = np.unique(np.concatenate([good, unlabelled]))
    missed = np.searchsorted(good, scores) / len(good)
    above = 1 - np.searchsorted(unlabelled, scores) / len(unlabelled)
    best = int(np.argmin(2 * prior * missed + above))
    return float(scores[max(0, best - 1) : best + 1].mean())


def fit(good: Sample, unlabelled: Sample) -> Model:
    """Fit to one half of the documents; the other gives the prior and where scores pass one half.

    A good document can be in both samples, so it is in the same half of each.
    """
    if any(not half.any() or half.all() for _, half in (good, unlabelled)):
        return Model(np.zeros(WIDTH, np.float32), 0.0, 0.5)
    (good, good_kept), (unlabelled, all_kept) = ((x[~half], x[half]) for x, half in (good, unlabelled))
    apart = _descend(good, unlabelled, 0.5)[:-1]
    prior = estimated_prior(good_kept @ apart, all_kept @ apart)
    weights = _descend(good, unlabelled, prior)[:-1]
    return Model(weights, -best_cut(good_kept @ weights, all_kept @ weights, prior), prior)


def sample_features(docs: DataFrame, ids: DataFrame) -> Sample:
    """The ``SAMPLE`` documents that come first in a hash order of the given ids."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features((t.as_py() or "").encode()).tobytes() for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "features"])

    rows = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(chosen), "doc_id", "left_semi")
        .mapInArrow(derive, "doc_id long, features binary").toArrow()
    )
    # One matrix, filled row by row: the sample is held once beside what arrived.
    found = np.empty((len(rows), WIDTH), np.float32)
    half = np.empty(len(rows), bool)
    ids, features_of = rows["doc_id"].to_pylist(), rows["features"].combine_chunks()
    order = sorted(range(len(ids)), key=lambda at: (ids[at], features_of[at].as_py()))
    for row, at in enumerate(order):
        found[row] = np.frombuffer(features_of[at].as_buffer(), np.float32)
        half[row] = zlib.crc32(b"half %d" % ids[at]) % 2 == 1
    return found, half


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether labels of a document are kept for measuring, never for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learn_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to documents labelled good (quality 1) and to others without regard to their labels."""
    known = labels.where((F.col("quality") == 1) & ~held_out())
    return fit(
        sample_features(docs, known.select(F.col("doc_id").cast("long"))),
        sample_features(docs, docs.where(~held_out()).select(F.col("doc_id").cast("long"))),
    )


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better) for each whole text; null counts as empty."""
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score((t.as_py() or "").encode()) for t in batch["text"]]
            yield pa.record_batch(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"]
            )

    return docs.mapInArrow(add, schema)
