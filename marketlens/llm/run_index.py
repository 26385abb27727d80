"""A run-compressed Burrows-Wheeler index that finds long strings of earlier documents."""

from __future__ import annotations

import numpy as np


class RunIndex:
    """Indexes texts and keeps one entry for each run of equal letters in their transform.

    Suffixes that start with the same ``length`` bytes stand together in the
    sorted order.  Where such a stretch ends, the smallest document in it is
    sampled.  The suffix array itself is dropped after building.
    """

    def __init__(self, texts: np.ndarray, ends: np.ndarray, documents: np.ndarray, length: int):
        """``texts``: all bytes in a row; ``ends``: where each text ends; each text belongs to a document."""
        self.documents, self.length, count = documents, length, len(ends)
        self.lengths = np.diff(ends, prepend=0)
        # Every text gets an end of its own, below all letters, so that no two suffixes are equal.
        letters = np.insert(texts.astype(np.int64) + count, ends, np.arange(count))
        owner = np.repeat(documents, self.lengths + 1)
        rank, deep, width = np.unique(letters, return_inverse=True)[1], None, 1
        while rank.max() + 1 < len(rank) or deep is None:
            # Ranks by twice as many letters; half the length and more is kept to compare stretches.
            if 2 * width > length and deep is None:
                deep = (rank, width)
            after = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            width *= 2
        order = np.empty(len(rank), np.int64)
        order[rank] = np.arange(len(rank))

        by_half, half = deep
        second = np.minimum(order + length - half, len(rank) - 1)
        alike = (np.diff(by_half[order]) == 0) & (np.diff(by_half[second]) == 0)
        self.stretches = np.append(0, np.flatnonzero(~alike) + 1)
        self.smallest = np.minimum.reduceat(owner[order], self.stretches)

        before = letters[order - 1]
        before[before < count] = 0
        self.runs = np.append(0, np.flatnonzero(np.diff(before)) + 1)
        # A run's rows keep their order and distance when one letter is put in front of each.
        sizes, heads = np.diff(self.runs, append=len(before)), before[self.runs]
        by_letter = np.argsort(heads, kind="stable")
        self.to = np.empty(len(heads), np.int64)
        self.to[by_letter] = np.cumsum(sizes[by_letter]) - sizes[by_letter]

    def earlier_matches(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, start) of every string of ``length`` bytes that a smaller document has too.

        All texts are streamed from their ends, a letter at a time, each step
        moving a text's row to that of its next longer suffix.
        """
        texts, rows = np.arange(len(self.lengths)), np.arange(len(self.lengths))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for matched in range(1, int(self.lengths.max(initial=0)) + 1):
            going = self.lengths[texts] >= matched
            texts, rows = texts[going], rows[going]
            run = np.searchsorted(self.runs, rows, "right") - 1
            rows = self.to[run] + rows - self.runs[run]
            if matched >= self.length:
                stretch = np.searchsorted(self.stretches, rows, "right") - 1
                hit = texts[self.smallest[stretch] < self.documents[texts]]
                found.append((hit, self.lengths[hit] - matched))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([t for t, _ in found]), np.concatenate([s for _, s in found])
