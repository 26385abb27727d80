"""Remove passages that an earlier document already has, to the byte.

A string of ``LENGTH`` bytes is compared with others only where it can match.
Of the short grams inside it, the one with the smallest hash is its anchor, so
equal strings have equal anchors.  Neighbouring strings mostly share theirs and
travel as one segment to the anchor's bucket:

1. Tasks that read documents keep each different segment once, for the smallest
   document that has it; the others' copies are found repeated on the spot.  So
   a passage that a third of all documents share is sent once per chunk of text.
2. In a bucket, equal segments are settled the same way.  What is left and
   shares an anchor with another document goes into a run-compressed index, and
   streaming it through that index gives the remaining repeats.
3. Spans join their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.run_index import RunIndex

LENGTH = 50
#: Bytes of an anchor, 9 to 16.  Shorter ones make longer segments, and fewer bytes travel.
GRAM = 12
#: Steps of the two looks for segments that can match, a quick and a close one.
COARSE, FINE = 18, 4
#: Places whose anchors are found together, few enough for a processor's cache.
STRETCH = 1 << 15
#: Text that a task looks at together, in bytes.
CHUNK = 2 << 20
#: Text of documents for each bucket of segments, and for each group of documents, in bytes.
BUCKET = 6 << 20

_PLACE = np.uint64((1 << 24) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as numbers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _anchors(eight: np.ndarray) -> np.ndarray:
    """The place of the anchor of each string of ``LENGTH`` bytes."""
    window = LENGTH - GRAM + 1
    gram = eight[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) + eight[GRAM - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    gram = (gram ^ (gram >> np.uint64(32))) * np.uint64(0x7FB5D329728EA185)
    least, width = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64), 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return (np.minimum(least[: width - window], least[window - width :]) & _PLACE).astype(np.int64)


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts, laid in a row, into segments: (text, start, size, place of the anchor inside)."""
    lengths = np.diff(ends, prepend=0)
    eight = _words(np.append(data, np.zeros(LENGTH, np.uint8)))
    more = LENGTH - 8
    anchor = np.concatenate([
        at + _anchors(eight[at : min(at + STRETCH, len(data)) + more]) for at in range(0, len(data), STRETCH)
    ])
    text = np.repeat(np.arange(len(ends), dtype=np.int32), lengths)
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    of = text[first]
    # Strings start no later than LENGTH before their text's end.
    last = np.minimum(np.append(first[1:] - 1, len(data) - 1), ends[of] - LENGTH)
    whole = last >= first
    first, of = first[whole], of[whole]
    return of, first, last[whole] - first + LENGTH, anchor[first] - first


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all segments in a row."""
    before = np.cumsum(sizes) - sizes
    return data[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data`` (eight bytes or more), read eight bytes at a time."""
    eight = _words(data)
    digest = _mixed(eight[starts + sizes - 8] + sizes.astype(np.uint64))
    for at in range(0, int(sizes.max(initial=0)) - 8, 8):
        more = np.where(sizes > at + 8, eight[np.minimum(starts + at, len(eight) - 1)], np.uint64(at))
        digest = (digest ^ more) * np.uint64(0x9FB21C651E98DF25)
        digest ^= digest >> np.uint64(29)
    return digest


def may_match(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray,
              documents: np.ndarray, step: int) -> np.ndarray:
    """Which segments can have a string in common with another document.

    A common string holds the anchor.  Of the places that lie a multiple of
    ``step`` before the anchor, one is among the string's first ``step``, and
    the rest of the string from there is common too.
    """
    size = np.full(len(starts), LENGTH - step + 1)
    found = np.zeros(len(starts), bool)
    for back in range(0, LENGTH - GRAM + 1, step):
        inside = np.flatnonzero((anchors >= back) & (anchors - back + size <= sizes))
        if len(inside):
            digests = _digests(data, starts[inside] + anchors[inside] - back, size[inside])
            _, same = np.unique(digests, return_inverse=True)
            low, high = (np.full(same.max() + 1, limit) for limit in (np.iinfo(np.int64).max, np.iinfo(np.int64).min))
            np.minimum.at(low, same, documents[inside])
            np.maximum.at(high, same, documents[inside])
            found[inside] |= (low < high)[same]
    return found


def settle_equal(digests: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which segments a smaller document has as they are."""
    _, same = np.unique(digests, return_inverse=True)
    smallest = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, same, documents)
    return smallest[same] < documents


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.tobytes() for a in arrays), 1)


def _spans(documents: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: int) -> Iterator[tuple[int, bytes]]:
    """Spans by group of documents, those of one document that touch joined."""
    order = np.lexsort((starts, documents))
    documents, starts, stops = documents[order], starts[order], (starts + sizes)[order]
    if not len(documents):
        return
    new = np.flatnonzero((np.diff(documents) != 0) | (starts[1:] > stops[:-1])) + 1
    documents, starts, stops = documents[np.append(0, new)], starts[np.append(0, new)], stops[np.append(new - 1, len(stops) - 1)]
    group = group_of(documents, groups)
    for g in np.unique(group):
        of = group == g
        yield int(g), _pack(documents[of], starts[of], stops[of])


def group_of(documents: np.ndarray, groups: int) -> np.ndarray:
    return np.mod(documents, groups).astype(np.int32)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents' ids, bytes in a row, and ends, a chunk of text at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        data = (text.as_py() or "").encode()
        if len(data) >= LENGTH:
            ids.append(doc_id)
            texts.append(data)
            size += len(data)
        if size >= CHUNK:
            yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
            ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (array of start and stop) and kept (bytes) of every document.

    Removed is every byte covered by a string of ``LENGTH`` bytes that also
    starts in a document with a smaller id.  Strings are judged on the input
    and never cross documents.  Null texts count as empty; rows that share an
    id count as one document's parts and do not repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = groups = math.ceil((total + 1) / BUCKET)
    kinds = "bucket int, found binary, texts binary, sizes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, ends in _chunks(batch):
                text, first, sizes, anchors = segments(data, ends)
                if not len(text):
                    continue
                documents, starts = ids[text], first - (ends - np.diff(ends, prepend=0))[text]
                repeated = settle_equal(_digests(data, first, sizes), documents)
                grams = _digests(data, first + anchors, np.full(len(first), GRAM))
                bucket = (_mixed(grams) % np.uint64(buckets)).astype(np.int32)
                rows = []
                for g, packed in _spans(documents[repeated], starts[repeated], sizes[repeated], groups):
                    rows.append((g % buckets, packed, None, g.to_bytes(4, "little")))
                order = np.flatnonzero(~repeated)
                order = order[np.argsort(bucket[order], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                for part in np.split(order, cuts) if len(order) else []:
                    fields = (np.diff(documents[part], prepend=0), starts[part].astype(np.int32),
                              anchors[part].astype(np.uint8))
                    rows.append((
                        int(bucket[part[0]]), _pack(*fields),
                        _pack(_gather(data, first[part], sizes[part])), _pack(sizes[part].astype(np.uint8)),
                    ))
                columns = list(zip(*rows)) if rows else [[]] * 4
                types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "found", "texts", "sizes"]
                )

    def match(table: pa.Table) -> pa.Table:
        rows, parts = [], []
        for found, texts, sizes in zip(*(table[c].to_pylist() for c in ("found", "texts", "sizes"))):
            if texts is None:
                rows.append((int.from_bytes(sizes, "little"), found))
            else:
                sizes = np.frombuffer(zstandard.decompress(sizes), np.uint8).astype(np.int64)
                fields, count = zstandard.decompress(found), len(sizes)
                parts.append((
                    np.cumsum(np.frombuffer(fields, np.int64, count)),
                    np.frombuffer(fields, np.int32, count, 8 * count).astype(np.int64),
                    np.frombuffer(fields, np.uint8, count, 12 * count).astype(np.int64),
                    np.frombuffer(zstandard.decompress(texts), np.uint8), sizes,
                ))
        if parts:
            documents, starts, anchors, data, sizes = map(np.concatenate, zip(*parts))
            offsets = np.cumsum(sizes) - sizes
            repeated = settle_equal(_digests(data, offsets, sizes), documents)
            rows += _spans(documents[repeated], starts[repeated], sizes[repeated], groups)
            left = np.flatnonzero(~repeated)
            for step in COARSE, FINE:
                left = left[may_match(data, offsets[left], sizes[left], anchors[left], documents[left], step)]
            if len(left):
                index = RunIndex(_gather(data, offsets[left], sizes[left]), np.cumsum(sizes[left]), documents[left], LENGTH)
                text, at = index.earlier_matches()
                of = left[text]
                rows += _spans(documents[of], starts[of] + at, np.full(len(of), LENGTH), groups)
        columns = list(zip(*rows)) if rows else [[], []]
        return pa.table([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary())], ["part", "spans"])

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zstandard.compress((t.as_py() or "").encode(), 1) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])

    def finish(texts: pa.Table, spans: pa.Table) -> pa.Table:
        found = [np.frombuffer(zstandard.decompress(s), np.int64).reshape(3, -1) for s in spans["spans"].to_pylist()]
        documents, starts, stops = np.hstack(found) if found else np.empty((3, 0), np.int64)
        order = np.argsort(documents, kind="stable")
        documents, starts, stops = documents[order], starts[order], stops[order]
        rows = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"]):
            data = np.frombuffer(zstandard.decompress(text.as_py()), np.uint8)
            of = slice(*np.searchsorted(documents, [doc_id, doc_id + 1]))
            change = np.bincount(starts[of], minlength=len(data) + 1) - np.bincount(stops[of], minlength=len(data) + 1)
            gone = np.cumsum(change[: len(data) + 1]) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
            removed = [{"start": int(a), "stop": int(b)} for a, b in edges]
            rows.append((doc_id, len(data), removed, data[~gone[: len(data)]].tobytes()))
        columns = list(zip(*rows)) if rows else [[]] * 4
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        types = (pa.int64(), pa.int64(), span, pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "removed", "kept"])

    spans = docs.mapInArrow(cut, kinds).groupBy("bucket").applyInArrow(match, "part int, spans binary")
    part = F.pmod("doc_id", F.lit(groups)).cast("int")
    return (
        docs.mapInArrow(shrink, "doc_id long, text binary").withColumn("part", part).groupBy("part").cogroup(spans.groupBy("part"))
        .applyInArrow(finish, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
    )
