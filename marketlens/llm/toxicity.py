"""A toxicity classifier that also learns which terms are toxic together.

A factorization machine over hashed words: each word has a weight and a short
vector, and every two words of a text add the product of their vectors to its
score.  So an insult can weigh more beside the mention of a group than both do
alone, which a sum of weights can't express.

Words are hashed to ``BUCKETS`` terms.  The model keeps the ``TERMS`` of them
that tell toxic from other texts best.  Terms and weights are learned from at
most ``SAMPLE`` labelled texts; every text is scored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import materialize

BUCKETS = 1 << 20
TERMS = 512
#: Texts that a term must occur in to be kept.
LEAST_TEXTS = 4
#: Most labelled documents that the model is fitted to.
SAMPLE = 40_000
#: Length of a term's vector.
FACTORS = 6

#: Letters only, so that signs around or after a word do not hide it.
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> set[int]:
    """The hashed words of a whole text, whatever their case."""
    return {zlib.crc32(word.encode()) % BUCKETS for word in set(_WORD.findall((text or "").lower()))}


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's labels are kept for measuring, never for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


@dataclass(frozen=True)
class Model:
    """Bias, weights and vectors of the terms in ``places``."""

    places: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str | None) -> float:
        at = sorted(self.places[t] for t in self.places.keys() & terms(text))
        found = self.vectors[at]
        pairs = (np.square(found.sum(axis=0)) - np.square(found).sum(axis=0)).sum() / 2
        z = self.bias + self.weights[at].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def telling_terms(labelled: DataFrame, most: int = TERMS) -> list[int]:
    """The terms whose share of toxic texts is furthest from chance, by the chi-square measure.

    ``labelled`` holds text and toxic (0 or 1).
    """
    everything = -1  # counted once for each text

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                found = terms(text.as_py()) | {everything}
                texts.update(found)
                if label:
                    toxic.update(found)
        columns = list(texts), list(texts.values()), [toxic[term] for term in texts]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["term", "texts", "toxic"])

    counts = materialize(
        labelled.mapInArrow(count, "term long, texts long, toxic long").groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(F.col("texts") >= LEAST_TEXTS)
    )
    total = counts.where(F.col("term") == everything).first()
    if total is None or total["toxic"] in (0, total["texts"]):
        return []
    share = total["toxic"] / total["texts"]
    expected = F.col("texts") * share
    spread = expected * (1 - share) * (1.0 + 1e-9 - F.col("texts") / total["texts"])
    best = counts.where(F.col("term") != everything).orderBy(
        F.desc((F.col("toxic") - expected) ** 2 / spread), "term"
    )
    return sorted(r["term"] for r in best.limit(most).collect())


def marked_terms(labelled: DataFrame, places: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Which terms each text has, packed as bits, and its label."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                row = np.zeros(len(places), bool)
                row[[places[t] for t in places.keys() & terms(text.as_py())]] = True
                rows.append(np.packbits(row).tobytes())
            columns = [batch["doc_id"], batch["toxic"], pa.array(rows, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "toxic", "bits"])

    rows = (
        labelled.select("doc_id", "toxic", "text").mapInArrow(mark, "doc_id long, toxic int, bits binary")
        .toArrow().sort_by([("doc_id", "ascending"), ("bits", "ascending")])
    )
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(rows), -1)
    return bits, rows["toxic"].to_numpy().astype(np.float32)


def fit(bits: np.ndarray, labels: np.ndarray, count: int, steps: int = 3000, batch: int = 256) -> tuple:
    """Bias, weights and vectors with the least logistic loss, by Adam over small batches."""
    random = np.random.default_rng(11)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    values = np.zeros((count + 1, FACTORS + 1), np.float32)  # weights first, then vectors; the last row is the bias
    values[:-1, 1:] = random.normal(0, 0.02, (count, FACTORS))
    values[-1, 0] = np.log(share / (1 - share))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    decay = np.array([1e-4] + [1e-3] * FACTORS, np.float32)
    for step in range(1, steps + 1):
        rows = random.integers(0, len(labels), batch)
        x = np.unpackbits(bits[rows], axis=1, count=count).astype(np.float32)
        weights, vectors = values[:-1, 0], values[:-1, 1:]
        sums = x @ vectors
        z = values[-1, 0] + x @ weights + (np.square(sums) - x @ np.square(vectors)).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) / batch
        gradient = decay * values
        gradient[-1] = error.sum(), *[0] * FACTORS
        pulled = x.T @ error
        gradient[:-1, 0] += pulled
        gradient[:-1, 1:] += x.T @ (error[:, None] * sums) - pulled[:, None] * vectors
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        rate = 0.03 * (1 - step / steps)
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return float(values[-1, 0]), values[:-1, 0].copy(), values[:-1, 1:].copy()


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit to the documents that ``labels`` marks as toxic (1) or not (0).

    Labels of held-out documents and null labels are not used; a document with
    several labels is toxic if one of them says so.  Of more than ``SAMPLE``
    labelled documents, the first in a hash order are taken.  Without both kinds,
    every text gets the same score.
    """
    known = (
        labels.where(~held_out() & F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    )
    known = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    labelled = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")
    places = {term: place for place, term in enumerate(telling_terms(labelled))}
    if not places:
        toxic = known.agg(F.avg("toxic")).first()[0] or 0.0
        z = float(np.log((toxic + 1e-3) / (1 - toxic + 1e-3)))
        return Model({}, z, np.zeros(0, np.float32), np.zeros((0, FACTORS), np.float32))
    bits, marks = marked_terms(labelled, places)
    return Model(places, *fit(bits, marks, len(places)))


def score_toxicity(docs: DataFrame, model: Model, out: str = "score") -> DataFrame:
    """Add ``out`` (0 to 1, higher: toxic likelier) for each whole text; null counts as empty.

    All rows stay, repeated ones too.  A column named ``out`` is replaced.
    """
    docs = docs.drop(out)
    schema = docs.select("*", F.lit(0.0).alias(out)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, out])

    return docs.mapInArrow(add, schema)
