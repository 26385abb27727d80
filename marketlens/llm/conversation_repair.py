"""Repair of the structure of conversations with the cheapest edits.

A sound conversation is an optional system message followed by pairs of user
and assistant messages.  Rows may be kept, given another role or deleted, and
empty messages inserted; :data:`COSTS` holds the prices.  A node is a place between
two rows and the role that came last; edits are arcs between nodes.  Costs to
the end come from dynamic programming.  Among the cheapest edits, the path
whose audit (the edits' initials) comes first in the alphabet is found by
prefix doubling: nodes are ranked by the next 1, 2, 4, ... letters, and each
node points as many letters ahead.

Conversations can be of any length.  Rows are worked on in blocks of consecutive
ones; between blocks, a conversation is carried on by the costs from each role
to each other.  Only the final hash, which is sequential by definition, reads a
whole conversation in one task, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import materialize

COSTS = {"rerole": 2, "delete": 3, "insert": 2, "truncated": 1}
#: Consecutive rows that are worked on together: 2**12.
BLOCK_BITS = 12
#: Initials of edits in alphabetical order.
LETTERS = "DIKR"
#: What came last: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each, as a state; a conversation may end after nothing or an assistant.
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40
#: Costs at the end of a conversation, with missing messages inserted.
AT_END = np.array([0, 2 * COSTS["insert"], COSTS["insert"], 0])
#: Faults of rows.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
WHITE_SPACE = " \t\n\v\f\r"


def ordered_rows(rows: DataFrame) -> DataFrame:
    """Rows with ``pos``, which rises by conversation, turn (null first), role and text.

    Ranges of the order are sorted apart, so that a long conversation is more than one task's work.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    start = F.substring(text, 1, 32)
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    sort = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role")]
    return materialize(
        rows.repartitionByRange(*sort, start.asc()).sortWithinPartitions(*sort, "text")
        .withColumn("pos", F.monotonically_increasing_id())
    )


def faults(ordered: DataFrame) -> DataFrame:
    """conv_id, turn, pos, role's initial and fault of each row, without its text."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1)).alias("last")
    first = (
        ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("pos").alias("pos"))
        .select("pos", F.lit(True).alias("first"))
    )
    kind = (
        F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    return (
        ordered.select("conv_id", "turn", "pos", F.substring("role", 1, 1).alias("initial"), last)
        .join(first, "pos", "left")
        .select("conv_id", "turn", "pos", "initial", kind.cast("int").alias("fault"))
    )


class Pieces:
    """The parts of conversations in a block, as arrays over rows in order and over parts."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("pos")
        conv = table["conv_id"].combine_chunks()
        known = conv.is_valid().to_numpy(zero_copy_only=False)
        ids = conv.fill_null(0).to_numpy()
        new = np.ones(len(table), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])
        self.table = table
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], len(table))
        self.conv_ids = conv.take(pa.array(self.starts))
        self.positions = table["pos"].to_numpy()[self.starts]
        self.fault = table["fault"].to_numpy()
        initials = table["initial"].to_pylist()
        self.state = np.array([{"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(i, NOTHING) for i in initials])
        #: Node of each row's place: rows and an end for each part, in order.
        self.layers = np.arange(len(table)) + np.cumsum(new) - 1
        self.end_layers = self.layers[self.ends - 1] + 1

    def arcs(self, rows: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """For each edit of the ``rows`` from each state: its price and the state that it leads to."""
        state, fault = self.state[rows, None], self.fault[rows, None]
        stays = np.broadcast_to(np.arange(4), (len(rows), 4))
        follows = np.broadcast_to(FOLLOWING, (len(rows), 4))
        whole = np.where(fault >= DUPLICATE, NEVER, np.where(fault == TRUNCATED, COSTS["truncated"], 0))
        fits = (state == follows) | ((state == SYSTEM) & (stays == NOTHING))
        return {
            "D": (np.full_like(stays, COSTS["delete"]), stays),
            "K": (np.where(fits, whole, NEVER), np.broadcast_to(state, stays.shape)),
            "R": (whole + COSTS["rerole"] + np.zeros_like(stays), follows),
        }

    def costs(self, ends: np.ndarray) -> np.ndarray:
        """The least cost from every node to the ends, whose own costs are ``ends`` (part, state, case)."""
        costs = np.full((len(self.table) + len(self.starts), 4, ends.shape[2]), NEVER)
        costs[self.end_layers] = ends
        lengths = self.ends - self.starts
        longest_first = np.argsort(-lengths, kind="stable")
        for back in range(1, lengths.max(initial=0) + 1):
            rows = self.ends[longest_first[: np.searchsorted(-lengths[longest_first], -back, "right")]] - back
            after = costs[self.layers[rows] + 1]
            best = np.full_like(after, NEVER)
            for price, to in self.arcs(rows).values():
                best = np.minimum(best, price[..., None] + np.take_along_axis(after, to[..., None], axis=1))
            # Messages inserted before the row: at most two follow each other on a cheapest path.
            for _ in range(2):
                best = np.minimum(best, COSTS["insert"] + best[:, FOLLOWING])
            costs[self.layers[rows]] = np.minimum(best, NEVER)
        return costs


def least_paths(pieces: Pieces, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part and state at its start: the first audit of the cheapest, and the state at its end.

    ``costs`` has the least cost to the end of the conversation for each node.
    """
    here, after = costs[pieces.layers], costs[pieces.layers + 1]
    layer, nodes = pieces.layers[:, None], np.arange(costs.size).reshape(-1, 4)
    edits = {
        letter: (price + np.take_along_axis(after, to, axis=1), nodes[layer + 1, to])
        for letter, (price, to) in pieces.arcs(np.arange(len(layer))).items()
    }
    edits["I"] = (COSTS["insert"] + here[:, FOLLOWING], nodes[layer, FOLLOWING])
    # An edit leads from a node to one other, so the rank by one letter settles which arc is taken.
    ranks, ahead = np.full(costs.shape, len(LETTERS)), nodes.copy()
    for rank in reversed(range(len(LETTERS))):
        cost, to = edits[LETTERS[rank]]
        cheapest = (cost == here) & (here < NEVER)
        ranks[pieces.layers] = np.where(cheapest, rank, ranks[pieces.layers])
        ahead[pieces.layers] = np.where(cheapest, to, ahead[pieces.layers])
    letters, ranks, pointers = ranks.ravel(), ranks.ravel(), [ahead.ravel()]
    lengths = (letters < len(LETTERS)).astype(np.int64)
    while True:
        # Ranks by twice as many letters: those from here, then those from where they end.
        lengths = lengths + lengths[pointers[-1]]
        ranks = np.unique(ranks * np.int64(ranks.max() + 1) + ranks[pointers[-1]], return_inverse=True)[1]
        onward = pointers[-1][pointers[-1]]
        if (onward == pointers[-1]).all():
            break
        pointers.append(onward)

    starts = nodes[pieces.layers[pieces.starts]].ravel()
    # Starts of equal rank have equal audits, so each audit is spelled once.
    _, one, which = np.unique(ranks[starts], return_index=True, return_inverse=True)
    spelled, named = np.empty(len(one), object), np.array([*LETTERS, ""])
    reach = np.ceil(np.log2(np.maximum(lengths[starts[one]], 1))).astype(int)
    for doublings in np.unique(reach):
        chosen = np.flatnonzero(reach == doublings)
        path = starts[one[chosen]][:, None]
        for step in reversed(pointers[:doublings]):
            path = np.stack([path, step[path]], axis=2).reshape(len(chosen), -1)
        spelled[chosen] = ["".join(row) for row in named[letters[path]]]
    return spelled[which].reshape(-1, 4), (pointers[-1][starts] % 4).reshape(-1, 4)


def _transfers(table: pa.Table) -> pa.Table:
    """For each part of a conversation in a block, the costs from each state before it to each after it."""
    pieces = Pieces(table)
    ends = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, NEVER), (len(pieces.starts), 4, 4))
    costs = pieces.costs(ends)[pieces.layers[pieces.starts]].reshape(len(pieces.starts), 16)
    return pa.table([pieces.conv_ids, pa.array(pieces.positions), pa.array(costs.tolist(), pa.list_(pa.int64()))],
                    ["conv_id", "pos", "costs"])


def _carry_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs to the end of the conversation after each part; parts come last first."""
    current, costs = ..., AT_END
    for batch in batches:
        after = []
        for conv_id, part in zip(batch["conv_id"].to_pylist(), batch["costs"].to_pylist()):
            if conv_id != current:
                current, costs = conv_id, AT_END
            after.append(costs.tolist())
            costs = np.minimum((np.array(part).reshape(4, 4) + costs).min(axis=1), NEVER)
        yield pa.record_batch([batch["pos"], pa.array(after, pa.list_(pa.int64()))], ["pos", "after"])


_PART = "cost long, faults array<long>, states array<int>, turns array<long>, audits array<string>, ends array<int>"


def _audits(table: pa.Table, after: pa.Table) -> pa.Table:
    """Each part's audits from all states, and what is counted in it."""
    pieces = Pieces(table)
    ends = np.array(after.sort_by("pos")["after"].to_pylist()).reshape(-1, 4, 1)
    costs = pieces.costs(ends)[..., 0]
    audits, states = least_paths(pieces, costs)
    turn = pieces.table["turn"].to_pylist()
    rows = []
    for part, (at, end) in enumerate(zip(pieces.starts, pieces.ends)):
        fault, state = pieces.fault[at:end], pieces.state[at:end]
        counts = np.bincount(fault, minlength=4)
        legal = (state[1:] == FOLLOWING[state[:-1]]) & (state[:-1] != NOTHING)
        turns = sorted({t for t in turn[at:end] if t is not None})
        rows.append({
            "conv_id": pieces.conv_ids[part].as_py(), "pos": int(pieces.positions[part]),
            "cost": int(costs[pieces.layers[at], NOTHING]),
            "faults": [int(counts[BLANK]), int(counts[DUPLICATE]), int(counts[TRUNCATED]), int((~legal).sum())],
            "states": [int(state[0]), int(state[-1])],
            "turns": [turns[0], turns[-1], len(turns)] if turns else None,
            "audits": audits[part].tolist(), "ends": states[part].tolist(),
        })
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()),
             pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32())]
    names = ["conv_id", "pos", "cost", "faults", "states", "turns", "audits", "ends"]
    return pa.table([pa.array([r[n] for r in rows], kind) for n, kind in zip(names, kinds)], names)


class _Repair:
    """One conversation as it is read: its parts' counts and audits, and the hash of what is left."""

    def __init__(self):
        self.faults, self.cost, self.audits = np.zeros(4, np.int64), None, []
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.last_state, self.entry, self.state, self.edits = None, NOTHING, NOTHING, iter("")
        self.hash, self.lines = hashlib.sha256(), 0

    def part(self, part: dict) -> None:
        self.cost = part["cost"] if self.cost is None else self.cost
        self.faults += part["faults"]
        first, last = part["states"]
        if self.last_state is not None and (self.last_state == NOTHING or FOLLOWING[self.last_state] != first):
            self.faults[3] += 1
        self.last_state = last
        if part["turns"]:
            low, high, count = part["turns"]
            self.turns += count - (low == self.last_turn)
            self.first_turn = low if self.first_turn is None else self.first_turn
            self.last_turn = high
        audit = part["audits"][self.entry]
        self.entry, self.edits = part["ends"][self.entry], iter(audit)
        self.audits.append(audit)

    def write(self, role: str, text: str) -> None:
        self.hash.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
        self.lines += 1

    def follow(self, text: str) -> None:
        """Write a message in the role that is due."""
        self.state = int(FOLLOWING[self.state])
        self.write("user" if self.state == USER else "assistant", text)

    def message(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit == "I":
                self.follow("")
                continue
            if edit == "R":
                self.follow(text)
            elif edit == "K":
                self.write(role, text)
                self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            return

    def result(self) -> list:
        while self.state in (SYSTEM, USER):
            self.follow("")
            self.audits.append("I")
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return [gaps, *self.faults.tolist(), self.cost, "".join(self.audits), self.hash.hexdigest()]


RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _read_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations, whose parts and messages come in order."""
    names = [column.split()[0] for column in RESULT.split(", ")]
    current, repair, rows = ..., None, []

    def found() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        columns = list(zip(*rows)) or [[] for _ in names]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    for batch in batches:
        parts = batch["part"].to_pylist()
        for conv_id, part, role, text in zip(batch["conv_id"].to_pylist(), parts, batch["role"].to_pylist(), batch["text"]):
            if conv_id != current:
                if repair:
                    rows.append([current, *repair.result()])
                current, repair = conv_id, _Repair()
            if part:
                repair.part(part)
            else:
                repair.message(role, text.as_py())
        yield found()
        rows = []
    if repair:
        rows.append([current, *repair.result()])
        yield found()


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Count each conversation's faults and repair it with the cheapest edits.

    ``rows`` has conv_id, turn, role and text; null roles and texts count as one
    space.  Rows are taken by turn (null first), then role and text.  A row is
    blank, else a duplicate (role and text came before), else truncated (its
    last character is no ``.!?``), or sound.  Blank and duplicate rows must be
    deleted; truncated ones that stay cost extra.

    Returns conv_id, gaps (turns missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow
    each other), cost, audit (initials of the edits Delete, Insert, Keep and
    Rerole; the first in the alphabet of the cheapest) and repaired_sha256 (of
    the lines ``role:text``).  A null conv_id is a conversation of its own.
    Conversations of ``ids`` without rows get zeros and the hash of an empty text.
    """
    ordered = ordered_rows(rows)
    block = F.shiftright("pos", BLOCK_BITS).alias("block")
    flagged = materialize(faults(ordered).select("*", block))
    after = (
        flagged.groupBy("block").applyInArrow(_transfers, "conv_id long, pos long, costs array<long>")
        .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("pos"))
        .mapInArrow(_carry_back, "pos long, after array<long>").select("*", block)
    )
    parts = flagged.groupBy("block").cogroup(after.groupBy("block")).applyInArrow(
        _audits, f"conv_id long, pos long, {_PART}"
    )
    fields = [column.split()[0] for column in _PART.split(", ")]
    parts = parts.select("conv_id", "pos", F.struct(*fields).alias("part"), F.lit("").alias("role"), F.lit("").alias("text"))
    messages = ordered.select("conv_id", "pos", F.lit(None).cast(parts.schema["part"].dataType).alias("part"), "role", "text")
    repaired = (
        parts.unionByName(messages).repartition("conv_id")
        .sortWithinPartitions("conv_id", "pos", F.col("part").isNull()).mapInArrow(_read_through, RESULT)
    )
    if ids is None:
        return repaired
    all_ids = ids.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    zero = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (
        all_ids.join(repaired, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
        .select(F.col("_id").alias("conv_id"), *repaired.columns[1:])
        .fillna(zero | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}, subset=repaired.columns[1:])
    )
