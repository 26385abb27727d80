"""Near duplicates by b-bit MinHash.

1. Each text's shingle set gives ``MINIMA`` minima.  Stretches of the first
   ones make band keys; of each minimum only the low ``BITS`` bits are kept, as bit
   planes packed into longs.
2. Texts with equal sets form a class and go on as its smallest id.
3. Classes that share a band key are candidates.  Their packed signatures
   estimate the similarity by counting bits, corrected for minima that agree
   in their low bits by chance; pairs clearly below the threshold go.
4. The rest is confirmed on full sets, and links join into components.

Groups of copies can hold a large part of a corpus, so their pairs are never
all listed.  First every class is compared with one partner of each of its
bands and linked to the likeliest; most groups are whole after that.  Then all
texts that may still have a link to another component are compared in full,
block by block; of the links found in a task only those that join something go on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shingles import shingle_set
from marketlens.operators.checkpoints import TEXT_BYTES, free_shuffles, materialize

#: Enough to tell most pairs just below a threshold from those above it without their full sets.
MINIMA = 512
BANDS = 25
BAND_ROWS = 5
BITS = 4
#: Standard deviations that an estimate may lie below the threshold before a pair is given up.
SLACK = 4
#: Times that every text is compared with a few others before all that are still apart are.
ROUNDS = 2
#: Most texts of a band in a block, and about how many rows meet in one task.
BLOCK = 1024
TASK_ROWS = 8192
#: Bits that mark the texts to compare in full: at most 2**18 rows of 32.
FILTER_BITS = 1 << 23
#: About how many pairs are confirmed in one task.
TILE_PAIRS = 16_384
#: Most shingles of texts compared in full in a block, and about how many meet in one task.
SET_BLOCK = 1 << 18
TASK_SHINGLES = 1 << 19
#: What a comparison needs of each text.
SIDE = ("n_shingles", "planes", "component")

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, MINIMA, np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``MINIMA`` hash functions over a non-empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        values = short[None, at : at + 4096] * _FACTORS[:, None] + _TERMS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    rows = lowest[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        key = (key ^ column) * np.uint64(0x9FB21C651E98DF25)
        key ^= key >> np.uint64(28)
    return key.view(np.int64)


def bit_planes(lowest: np.ndarray) -> np.ndarray:
    """Bit i of every minimum, packed, for each of the low ``BITS`` bits."""
    planes = (lowest[None, :] >> np.arange(BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.int64).ravel()


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, band keys and bit planes of every text."""
    names = ["doc_id", "n_shingles", "digest", "bands", "planes"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingle_set((text.as_py() or "").encode(), words)
                if len(found):
                    low = minima(found)
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((doc_id, len(found), digest, band_keys(low), bit_planes(low)))
                else:
                    rows.append((doc_id, 0, None, None, None))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>, planes array<long>"
    )


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity by the share of equal low bits, less what agrees by chance; one pair a row."""
    differ = np.bitwise_or.reduce((a ^ b).reshape(-1, BITS, MINIMA // 64), axis=1)
    chance = 2.0**-BITS
    # bitwise_count takes the absolute value of signed numbers.
    return (1 - np.bitwise_count(differ.view(np.uint64)).sum(axis=1) / MINIMA - chance) / (1 - chance)


def _estimated(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(estimated_similarity(np.stack(a), np.stack(b)) if len(a) else [], dtype="float64")


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of ``ids`` and perhaps some others, without a shuffle of texts.

    Hashes of the ids are marked in a bitmap of fixed size, which every task gets.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 5), slot % 32
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(F.pow(F.lit(2.0), bit).cast("long")).alias("marks"))
    found = docs.withColumns({"word": word, "bit": bit.cast("int")}).join(F.broadcast(marks), "word")
    return found.where(F.getbit("marks", F.col("bit")) == 1).drop("word", "bit", "marks")


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The full shingle sets (id, found) of the documents of ``ids``, and perhaps of some others."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set((t.as_py() or "").encode(), words).view(np.int64) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["id", "found"])

    return _likely_among(docs.select(F.col("doc_id").cast("long"), "text"), ids).mapInArrow(
        sets, "id long, found array<long>"
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = _shingle_sets(docs, ends, words)
    # Pairs lie in a square of ids; a text goes to the few tiles of it that it has pairs in, not to each pair.
    side = math.ceil(math.sqrt(pairs.count() / TILE_PAIRS)) or 1
    tile = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    tiled = pairs.withColumn("tile", tile)
    wanted = tiled.select(F.col("tile").alias("part"), F.explode(F.array("a", "b")).alias("id")).distinct()

    def confirm(some: pa.Table, texts: pa.Table) -> pa.Table:
        place = {doc_id: at for at, doc_id in enumerate(texts["id"].to_pylist())}
        lists = texts["found"].combine_chunks()
        # Hashes were rising as unsigned numbers.
        values, cuts = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        similar = []
        for a, b in zip(some["a"].to_pylist(), some["b"].to_pylist()):
            one, other = (values[cuts[place[i]] : cuts[place[i] + 1]] for i in (a, b))
            both = np.sort(np.concatenate([one, other]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            similar.append(100 * shared >= percent * (len(both) - shared))
        return some.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return tiled.groupBy("tile").cogroup(found.join(wanted, "id").groupBy("part")).applyInArrow(confirm, "a long, b long")


def _in_blocks(rows: DataFrame, key: str, weight: Column, block: int, task: int) -> DataFrame:
    """Deal the rows of each ``key`` into blocks, of which each two meet in one ``part``.

    A crowded key so spreads over many tasks of bounded size.
    """
    sizes = materialize(
        rows.groupBy(key).agg(F.sum(weight).alias("n")).withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    )
    parts = math.ceil((sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 1) / task)
    return (
        rows.join(sizes.select(key, "blocks"), key)
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .drop("other", "blocks")
        .withColumn("part", F.pmod(F.xxhash64(key, "low", "high"), F.lit(parts)))
    )


def _joining_pairs(
    part: pa.Table, key: str, sizes: np.ndarray, joined: np.ndarray, percent: int,
    alike: Callable[[int, np.ndarray], np.ndarray],
) -> pa.Table:
    """Pairs (a, b) of a part's texts that are ``alike``, without those whose ends others already join.

    ``part`` is sorted by its blocks; ``joined`` tells for each row what it already belongs to.
    """
    keys = np.stack([part[c].to_numpy() for c in (key, "low", "high", "own")])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
    rows = np.split(np.arange(len(part)), cuts)
    blocks = {tuple(keys[:, block[0]].tolist()): block for block in rows if len(block)}
    found = []
    for (of, low, high, own), block in blocks.items():
        other = blocks.get((of, low, high, high), ())
        if own != low or not len(other):
            continue
        for at, row in enumerate(block):
            rest = other[at + 1 :] if low == high else other
            n, size = sizes[rest], sizes[row]
            may = (100 * np.minimum(n, size) >= percent * np.maximum(n, size)) & (joined[rest] != joined[row])
            rest = rest[may]
            if len(rest):
                rest = rest[alike(row, rest)]
                for new in rest[np.unique(joined[rest], return_index=True)[1]]:
                    found.append((row, new))
                    joined[joined == joined[new]] = joined[row]
    ends = np.array(found, np.int64).reshape(-1, 2)
    ids = part["doc_id"].to_numpy()
    return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})


def _by_block(part: pa.Table, key: str) -> pa.Table:
    return part.sort_by([(c, "ascending") for c in (key, "low", "high", "own")])


def _all_apart(rest: DataFrame, limit: float, percent: int) -> DataFrame:
    """Pairs (a, b) that hold together all texts which may be linked across components.

    Any two texts that share a band, lie in different components and may be
    linked by their sizes and signatures are joined by these pairs, if not
    directly then through others.  There are fewer of them than texts in a task.
    """

    def compare(part: pa.Table) -> pa.Table:
        part = _by_block(part, "band")
        component = part["component"].to_numpy()
        planes = part["planes"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)

        def alike(row: int, others: np.ndarray) -> np.ndarray:
            may = component[others] != component[row]
            if may.any():
                may[may] = estimated_similarity(planes[others[may]], planes[row]) >= limit
            return may

        texts = np.unique(part["doc_id"].to_numpy(), return_inverse=True)[1]
        return _joining_pairs(part, "band", part["n_shingles"].to_numpy(), texts, percent, alike)

    columns = rest.select("band", "doc_id", "n_shingles", "component", "planes")
    dealt = _in_blocks(columns, "band", F.lit(1), BLOCK, TASK_ROWS)
    return dealt.groupBy("part").applyInArrow(compare, "a long, b long")


def _links_between(rest: DataFrame, near: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) by full shingle sets that join all components which such links join.

    ``near`` (id, component) has the texts that may be linked, in groups beyond which none has a link.
    """
    texts = materialize(
        rest.select("doc_id", "component").distinct().join(near.distinct().toDF("doc_id", "near"), "doc_id")
        .join(rest.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id")
    )
    sets = _shingle_sets(docs, texts.select("doc_id"), words).where(F.size("found") > 0)

    def confirm(part: pa.Table) -> pa.Table:
        part = _by_block(part, "near")
        lists = part["found"].combine_chunks()
        cuts = lists.offsets.to_numpy()
        values, shingles = np.unique(lists.values.to_numpy(), return_inverse=True)
        sizes, marked = np.diff(cuts), np.zeros(len(values), np.uint8)

        def alike(row: int, others: np.ndarray) -> np.ndarray:
            own, first, last = shingles[cuts[row] : cuts[row + 1]], others[0], others[-1] + 1
            marked[own] = 1
            both = marked[shingles[cuts[first] : cuts[last]]]
            shared = np.add.reduceat(both, cuts[first:last] - cuts[first], dtype=np.int64)[others - first]
            marked[own] = 0
            return 100 * shared >= percent * (sizes[others] + sizes[row] - shared)

        return _joining_pairs(part, "near", sizes, part["component"].to_numpy().copy(), percent, alike)

    dealt = _in_blocks(texts, "near", F.col("n_shingles"), SET_BLOCK, TASK_SHINGLES).drop("n_shingles")
    return dealt.join(sets.withColumnRenamed("id", "doc_id"), "doc_id").groupBy("part").applyInArrow(
        confirm, "a long, b long"
    )


def _still_apart(candidates: DataFrame, links: DataFrame | None) -> DataFrame:
    """Candidates in bands that more than one component has part in, with their component."""
    if links is None:
        return candidates.withColumn("component", F.col("doc_id"))
    placed = candidates.join(
        connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left"
    ).withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(mixed.where("low < high").select("band"), "band")


def _one_partner_each(
    candidates: DataFrame, heads: DataFrame, turn: int, limit: float, percent: int
) -> DataFrame:
    """For each text, the likeliest link (a, b) to one or two chosen texts of each of its bands.

    One is the text that meets most others, so that a group gathers round few
    texts; the other changes with the turn.
    """
    candidates = materialize(candidates)
    chosen = candidates.groupBy("band").agg(
        F.max_by("doc_id", F.struct("crowd", "doc_id")).alias("first"),
        F.min_by("doc_id", F.xxhash64(F.lit(turn), "component", "doc_id")).alias("last"),
    )
    pairs = candidates.select("band", "doc_id").join(chosen, "band").select(
        F.col("doc_id").alias("a"), F.explode(F.array("first", "last")).alias("b")
    ).where("a <> b").distinct()
    texts = heads.join(candidates.select("doc_id", "component").distinct(), "doc_id")
    left, right = (
        texts.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in SIDE])
        for side in "ab"
    )
    sizes = [F.col("n_shingles_a"), F.col("n_shingles_b")]
    estimated = F.pandas_udf(_estimated, "double")
    return (
        pairs.join(left, "a").join(right, "b")
        .where("component_a <> component_b")
        .where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        .select("a", "b", estimated("planes_a", "planes_b").alias("alike")).where(F.col("alike") >= limit)
        .groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b"))
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the document with that
    id.  Null and empty texts, and texts of white space alone, are linked with
    nothing.  Ids must be unique for ``kept`` to leave one row of each group.
    """
    agree = percent / 100 + (1 - percent / 100) * 2.0**-BITS
    limit = percent / 100 - SLACK * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - 2.0**-BITS)
    signed = materialize(signatures(docs, words), TEXT_BYTES)
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = materialize(
        signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    heads = materialize(signed.where("n_shingles > 0").join(
        members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"
    ))
    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(shared, "band")
    # The text that a group's others were copied from meets more of them than they meet each other.
    crowds = met.groupBy("doc_id").agg(F.sum("n").alias("crowd"))
    candidates = materialize(met.drop("n").join(crowds, "doc_id"))
    free_shuffles(docs.sparkSession)

    links = None
    for turn in range(ROUNDS):
        likely = _one_partner_each(_still_apart(candidates, links), heads, turn, limit, percent)
        found = _confirmed(materialize(likely), docs, words, percent)
        links = materialize(found if links is None else links.union(found), TEXT_BYTES)
        free_shuffles(docs.sparkSession)
    rest = materialize(_still_apart(candidates, links).join(heads, "doc_id"))
    near = connected_components(_all_apart(rest, limit, percent))
    more = _links_between(rest, near, docs, words, percent)
    final = connected_components(links.union(more)).withColumnRenamed("id", "class_id")
    component = F.coalesce("component", "class_id")
    return members.join(final, "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )
