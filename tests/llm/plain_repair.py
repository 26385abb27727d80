"""A plain version of conversation repair: all cheapest edits of a short conversation, one row at a time."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache


def plain_repair(rows: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and hash for (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        characters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not characters else "duplicate" if (role, text) in seen else (
            "sound" if characters[-1] in ".!?" else "truncated")
        faults.append(fault)
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    @lru_cache(None)
    def best(at: int, last: str, inserts: int) -> tuple:
        """Least (cost, audit, lines) from a row on, after a message of role ``last``."""
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]

        def add(price, letter, line, rest):
            options.append((price + rest[0], letter + rest[1], line + rest[2]))

        if inserts < 3:
            add(2, "I", (f"{name}:",), best(at, due, inserts + 1))
        if at < len(rows):
            _, role, text = rows[at]
            add(3, "D", (), best(at + 1, last, 0))
            if faults[at] in ("sound", "truncated"):
                extra = faults[at] == "truncated"
                if role[:1] == due or (role[:1] == "s" and last == ""):
                    add(extra, "K", (f"{role}:{text}",), best(at + 1, role[:1], 0))
                add(2 + extra, "R", (f"{name}:{text}",), best(at + 1, due, 0))
        return min(options, default=(1 << 40, "", ()))

    cost, audit, lines = best(0, "", 0)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())
