"""Token ids of whole documents."""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most words, and as many pieces of them, whose ids a worker remembers.  Frequent ones come
#: early, so what comes once this is full is worked out anew each time.
REMEMBERED = 60_000
#: Characters that lower-casing and letter classes treat alike everywhere: printable
#: ASCII, white space, and Latin, Greek and Cyrillic letters without combining marks.
_PLAIN = re.compile("[\t-\r -~\u00c0-\u024f\u0391-\u03a1\u03a4-\u03a9\u03b1-\u03c9\u0410-\u044f\u2010-\u2026]*")
_SPACE = re.compile("[\t-\r]")


class TokenIds:
    """Ids of texts, packed as unsigned 32-bit little-endian numbers.

    Most time in a tokenizer goes into cutting texts into pieces.  Where the
    vocabulary file asks for the usual steps (lower-case text, pieces by a
    pattern, each one's bytes merged on their own), plain texts are cut here
    instead: into words between spaces, whose ids are remembered, and new words
    into pieces, which far more words share.  All other texts and files take the
    tokenizer's own way, with the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._words: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        cut = steps["pre_tokenizer"] or {}
        parts = [(s["type"], s.get("behavior"), s.get("invert"), s.get("use_regex"), s.get("add_prefix_space"))
                 for s in cut.get("pretokenizers", [])]
        usual = parts == [("Split", "Removed", True, None, None), ("ByteLevel", None, None, False, False)]
        lowered = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self._pieces = regex.compile(cut["pretokenizers"][0]["pattern"]["Regex"]).findall if usual and lowered else None
        self._special = [token["content"] for token in steps["added_tokens"]]

    def packed(self, text: str) -> bytes:
        if not (self._pieces and _PLAIN.fullmatch(text)) or any(s in text for s in self._special):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words, known = _SPACE.sub(" ", text).split(" "), self._words
        new = set(words).difference(known)
        if new:
            self._learn(list(new))
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED:
            _forget(known, new)
        return ids

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of plain words."""
        # Only a capital sigma's lower case depends on what follows it.
        cut = [self._pieces(word.replace("\u03a3", "\u03c3").lower()) for word in words]
        known = self._known
        new = list(set(chain.from_iterable(cut)).difference(known))
        if new:
            # Spaces are bytes too; here they only keep the pieces apart.
            as_bytes = self._as_bytes(" ".join(new))[0][0].split(self._as_bytes(" ")[0][0])
            for piece, signs in zip(new, as_bytes):
                known[piece] = struct.pack(f"<{len(ids)}I", *ids) if (ids := [t.id for t in self._merge(signs)]) else b""
        for word, pieces in zip(words, cut):
            self._words[word] = known[pieces[0]] if len(pieces) == 1 else b"".join([known[p] for p in pieces])
        if len(known) > REMEMBERED:
            _forget(known, new)


def _forget(known: dict[str, bytes], some: Iterable[str]) -> None:
    for key in some:
        del known[key]


@lru_cache(maxsize=2)
def _token_ids(path: str) -> TokenIds:
    """What one worker process knows; its later tasks go on with it."""
    return TokenIds(path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, longest: int, with_ids: bool = True
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``longest``.

    Returns doc_id, piece (from 0), start (ids before it), length, ids_crc32
    and, ``with_ids``, ids as packed unsigned 32-bit little-endian numbers.
    Only documents longer than ``longest`` are cut.  A null text counts as
    empty: one piece that holds the end alone.  ``tokenizer_path`` must exist
    on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * longest
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        fields.append(("ids", pa.binary()))
        kinds += ", ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _token_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = known.packed(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.record_batch(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, kinds)
