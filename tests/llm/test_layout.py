"""Operators that order, place and search rows, against plain versions over small tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import tokens
from marketlens.llm.hashed_search import nearest_by_codes
from marketlens.llm.mixing import mix_sources, repeat_taken, word_count
from marketlens.llm.packing import best_fit_plan, pack_pieces
from marketlens.llm.pivot_search import highest_products
from marketlens.llm.queries import TOKENIZER
from marketlens.llm.sharding import interleave_into_shards
from marketlens.llm.tokens import token_pieces


def sourced(spark, n=500):
    """Nine sources, one with a third of all rows and one null."""
    rows = [(i, ("hot" if i % 3 == 0 else [None, *"abcdefg"][i % 8]), " ".join(["w"] * (i % 37))) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


@pytest.mark.parametrize("shards", [1, 7, 600])
def test_shards_hold_the_mixture(spark, shards):
    rows = interleave_into_shards(sourced(spark), shards, "source", "doc_id").collect()
    slots, mixture, sizes = defaultdict(list), defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
        sizes[r["source"]] += 1
    assert len(rows) == 500 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[i]) for i in range(shards)]
    assert max(counts) - min(counts) <= 1
    for source, by_shard in mixture.items():
        assert all(abs(by_shard[i] - sizes[source] / shards) <= 2 for i in range(shards))


def test_mix_meets_targets_to_the_word(spark):
    docs = sourced(spark).withColumn("size", word_count("text"))
    mixed = mix_sources(docs, (5, 2, 1), 3)
    by_source = defaultdict(list)
    for r in mixed.collect():
        by_source[r["source"]].append(r)
        assert 0 <= r["taken"] <= 3 * r["size"]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = {s: sum(r["size"] for r in rows) for s, rows in by_source.items()}
    # The same rule step by step: share by weight, cap, share again.
    target, free = {}, dict(weights)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        full = [s for s in free if left * free[s] / sum(free.values()) >= 3 * sizes[s]]
        if not full:
            target |= {s: left * w / sum(free.values()) for s, w in free.items()}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        free = {s: w for s, w in free.items() if s not in full}
    for source, rows in by_source.items():
        assert rows[0]["target"] == pytest.approx(target[source])
        assert sum(r["taken"] for r in rows) == round(rows[0]["target"])
    words = repeat_taken(mixed).agg(F.sum(word_count("text"))).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]


def test_plan_places_every_piece_once():
    random = np.random.default_rng(1)
    counts = {int(k): int(n) for k, n in zip(random.permutation(100)[:60] + 1, random.integers(1, 500, 60))}
    filled, seen = defaultdict(list), defaultdict(list)
    for p in best_fit_plan(counts, 100):
        seen[p.length] += range(p.first, p.first + p.number)
        for i in range(p.number):
            filled[p.sequence + i].append((p.offset, p.length))
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in counts.items()}
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    # One piece at a time into the fullest sequence that has room.
    rooms = [0] * 101
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = next((r for r in range(length, 100) if rooms[r]), 100)
            rooms[room] -= room < 100
            rooms[room - length] += 1
    assert len(filled) <= sum(rooms)


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [None, "", "It's a\x0btest <|endoftext|> ÀÉ́ Σ12", "ab cd\n" * 300, "ab cd\n" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = token_pieces(docs, path, 1, 64)
    rows = defaultdict(list)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert (r["start"], r["length"]) == (len(rows[r["doc_id"]]), len(r["ids"]) // 4) and r["length"] <= 64
        rows[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    whole = Tokenizer.from_file(path)
    assert dict(rows) == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    packed = pack_pieces(pieces.drop("ids"), 64).collect()
    assert len(packed) == len({(r["sequence_id"], r["offset"]) for r in packed}) == pieces.count()


def test_what_the_tokenizer_remembers_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ids = tokens.TokenIds(path)
    for i in range(50):
        text = f"One more text, the {i}th, with word{i} and it's new{i} words."
        whole = ids._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.packed(text), "<u4").tolist() == whole
        assert max(len(ids._words), len(ids._known)) <= 10


def vectors(spark):
    """Clusters, repeated vectors, and rows that take no part."""
    random = np.random.default_rng(2)
    found = random.normal(size=(8, 16))[random.integers(0, 8, 400)] + random.normal(size=(400, 16))
    found[100:140] = found[100]
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    rows += [(1000, None), (1020, []), (1040, [None] * 16), (1060, [float("nan")] * 16), (1080, [float("inf")] * 16)]
    return found, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def top_plainly(found, k):
    for i in range(0, len(found), 20):
        scores = found @ found[i]
        scores[i] = -np.inf
        yield i, np.lexsort((np.arange(len(found)), -scores))[:k].tolist(), scores


def by_query(rows):
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        lists[r["query_id"]].append(r)
    return lists


def test_pivots_give_the_exact_top(spark):
    found, rows = vectors(spark)
    lists = by_query(highest_products(rows, F.col("vec_id") % 20 == 0, 10, 64).collect())
    assert len(lists) == 20
    for i, best, scores in top_plainly(np.floor(64 * found.astype(np.float32).astype(float)), 10):
        assert [(r["vec_id"], r["score"]) for r in lists[i]] == [(b, scores[b]) for b in best]


def test_codes_find_nine_of_ten_neighbours(spark):
    found, rows = vectors(spark)
    lists = by_query(nearest_by_codes(rows, F.col("vec_id") % 20 == 0, 10).collect())
    hits = [len({r["vec_id"] for r in lists[i]} & set(best)) for i, best, _ in top_plainly(found, 10)]
    assert len(lists) == 20 and np.mean(hits) >= 9


@pytest.mark.parametrize("operator", [
    lambda s: interleave_into_shards(sourced(s).limit(0), 4, "source", "doc_id"),
    lambda s: mix_sources(sourced(s).limit(0).withColumn("size", word_count("text")), (5, 2, 1), 3),
    lambda s: pack_pieces(s.createDataFrame([], "doc_id long, piece int, length long"), 8),
    lambda s: nearest_by_codes(vectors(s)[1].limit(0), F.lit(True), 3),
    lambda s: highest_products(vectors(s)[1].limit(0), F.lit(True), 3, 64),
])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark).collect() == []
