"""Sets of word shingles as arrays of 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text with fewer words than a shingle has its whole word sequence as
its only shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as texts have needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < length:
            size = 2 * length
            cls.up, cls.down = (
                np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                for base in (_BASE, _BASE_INVERSE)
            )
        return cls.up[:length], cls.down[:length]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text, as rising hashes."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    plain = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    ends = np.flatnonzero(plain == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(parts) >= words:
        starts, ends = starts[: len(starts) - words + 1], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    # The hash of any stretch is a difference of two prefix sums, moved to position 0.
    up, down = _Powers.to(len(plain))
    before = np.concatenate([[np.uint64(0)], np.cumsum(plain * up, dtype=np.uint64)])
    hashes = (before[ends] - before[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return np.unique(hashes)
