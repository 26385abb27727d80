"""Pack pieces of text into training sequences by best fit over length counts.

Which document fills a place does not matter to the fit, only its length.  So
the plan is made from the number of pieces of each length, which are at most
as many numbers as a sequence has places, and pieces then take planned places
by their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.running import hash_key, hash_slice, with_total_before


class Places(NamedTuple):
    """``number`` pieces of one length, from rank ``first``, take one place each in
    as many consecutive sequences."""

    length: int
    first: int
    number: int
    sequence: int
    offset: int


def best_fit_plan(counts: Mapping[int, int], capacity: int) -> list[Places]:
    """Longest first, put pieces where the least room is left over.

    Sequences with equal room are filled together, so the work follows the
    number of different lengths, not of pieces.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("lengths must lie between 1 and the capacity")
    plan: list[Places] = []
    rooms: list[int] = []  # the different amounts of room, rising
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, number
    sequences = 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in open_runs:
                open_runs[room] = []
                insort(rooms, room)
            open_runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, number = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            used = min(left, number)
            plan.append(Places(length, placed, used, first, capacity - room))
            leave(room - length, first, used)
            leave(room, first + used, number - used)
            placed += used
    return plan


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 31) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    ``pieces`` has doc_id and piece, is read several times and should be
    narrow.  Repeated rows take places of their own; an empty input gives an
    empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    # The plan has a few rows for each length, whatever the number of pieces.
    places = F.broadcast(
        pieces.sparkSession.createDataFrame(
            plan, "_length long, _first long, _number long, _sequence long, _offset long"
        )
    )
    keyed = pieces.withColumn("_key", hash_key(seed, "doc_id", "piece"))
    ranked = with_total_before(
        keyed, "length", hash_slice(F.col("_key")), ["_key", *pieces.columns], F.lit(1), "_rank"
    )
    here = (
        (F.col("length") == F.col("_length"))
        & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_number"))
    )
    return ranked.join(places, here).select(
        *pieces.columns,
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        F.col("_offset").alias("offset"),
    )
