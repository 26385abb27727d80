"""Toxicity, whitening and conversation repair against plain versions.  All texts are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import conversation_repair, queries, toxicity
from marketlens.llm.conversation_repair import repair_conversations
from marketlens.llm.toxicity import held_out, learn_toxicity, score_toxicity
from marketlens.llm.whitening import leading_eigenvectors, whiten
from tests.llm.plain_repair import plain_repair

TURNS = "conv_id long, turn long, role string, text string, pos string"


def made_up_turns():
    """Short conversations of all kinds, one long one, and odd roles, nulls, ties and repeats."""
    random = np.random.default_rng(8)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Hi.", "Why?", "no end", "", " \t", None, "Yes!\n"]
    rows = []
    for conv_id in [None, *range(150)]:
        for at in range(90 if conv_id == 7 else random.integers(1, 7)):
            role = random.choice(roles, p=[0.1, 0.4, 0.4, 0.04, 0.03, 0.03])
            text = str(random.integers(0, 50)) + "." if random.random() < 0.6 else random.choice(texts)
            rows.append((conv_id, None if random.random() < 0.05 else int(at // 1.1), role, text, "x"))
    return rows


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_repairs_are_the_first_of_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    rows = made_up_turns()
    ids = spark.createDataFrame([(1000,), (None,), *[(i,) for i in range(150)]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, TURNS), ids).collect()}
    expected = {1000: plain_repair([])}
    for conv_id in {r[0] for r in rows}:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        expected[conv_id] = plain_repair(own)
    assert found == expected


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_insult_weighs_more_beside_a_group(spark):
    """Neither word alone is toxic here; both together are, which no sum of weights can tell."""
    random = np.random.default_rng(2)
    rows = []
    for doc_id in range(4000):
        found = random.random(2) < 0.5
        words = list(random.choice(["tea", "road", "green", "walks", "seven"], 12))
        words += [word for word, there in zip(("Zorbish", "grumbling!!"), found) if there]
        rows.append((doc_id, " ".join(random.permutation(words)), int(found.all())))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scored = score_toxicity(docs.where(held_out()), model).select("score", "toxic").collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.99


def test_toxicity_of_odd_rows(spark):
    rows = [(1, None, "s"), (1, "", "s"), (None, "idiot " * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (1, 1), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = score_toxicity(docs, learn_toxicity(docs, known)).collect()
        assert len(scored) == 3 and all(0 <= r["score"] <= 1 for r in scored)
    assert score_toxicity(docs.limit(0), learn_toxicity(docs.limit(0), labels)).count() == 0


def test_toxicity_scores_do_not_depend_on_held_out_labels(spark, tables_dir):
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    changed = labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    models = [learn_toxicity(docs, known) for known in (labels, changed)]
    assert models[0].places == models[1].places and (models[0].weights == models[1].weights).all()
    rows = queries.toxicity_scores(spark, tables_dir).join(labels, "doc_id").collect()
    hits = [r["predicted"] == r["toxic"] for r in rows if r["held_out"]]
    assert len(hits) > 50 and np.mean(hits) > 0.85
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)


@pytest.mark.parametrize("size, wanted", [(3, 16), (64, 16), (250, 5)])
def test_eigenvectors_to_double_precision(size, wanted):
    random = np.random.default_rng(size)
    turns = np.linalg.qr(random.normal(size=(size, size)))[0]
    values = np.exp(-np.arange(size) / 20)
    values[1] = values[0] * (1 - 1e-7)
    matrix = (turns * values) @ turns.T
    found, vectors = leading_eigenvectors(lambda x: matrix @ x, size, wanted)
    assert np.abs(found - values[:wanted]).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitened_vectors_follow_the_covariance(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(300, 20)) * np.linspace(3, 0.1, 20)).tolist()
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(5, vectors[5], 1), (301, vectors[9], 1)]
    odd = [None, [], [1.0], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1e300] * 20]
    table = spark.createDataFrame(rows + [(400 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, x int")
    found = whiten(table).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    off = x * len(fit) - fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    plain = off / len(fit) @ parts[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    for component, own in found.groupby("component"):
        order = np.argsort([i for i, _, _ in rows], kind="stable")
        got, expected = own.sort_values("vec_id")["whitened"].to_numpy(), plain[order, component - 1]
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-8
        assert sorted(own["deviation"]) == sorted(np.square(off).sum(axis=1))
    assert set(found["component"]) == set(range(1, 17)) and set(found["n"]) == {len(fit)}
    assert found["identity_error"].max() < 1e-9


def test_vectors_without_spread_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema))
    assert {r["component"] for r in line.collect()} == {1}
