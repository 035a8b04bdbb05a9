"""Removes passages that repeat an earlier document word for word.

Every document's words are cut into non-overlapping blocks, half a window long, which are
indexed by hash. Every rolling run of that length probes the index. A repeat of a whole
window holds a complete block of the earlier document wherever it starts, so no repeat is
missed. Each hit is then extended to the windows around its block, and only windows that
an earlier document really holds count; together they cover the maximal exact repeats.

Blocks, probes and windows travel as packed arrays, one row for each batch of texts and
bucket of hashes, which takes about six bytes a word instead of thirty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from listenlab.llm.storage import written
from listenlab.llm.words import WHITE_SPACE, WordHasher, ngrams

#: Words whose hashes are handled at once, and windows that a bucket is sized for.
BATCH_WORDS = 400_000
BUCKET_WINDOWS = 2_000_000
_LAST = np.iinfo(np.int64).max


def _words(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(WHITE_SPACE)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes, first bytes first: the high ones repeat and compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(data: bytes, kind: type, count: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, count).T).view(kind).ravel()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Word hashes of several documents at a time: (hashes, first word of each document
    and the end, doc ids, the rest of each row)."""
    hasher = WordHasher()
    hashes, ids, rest, size = [], [], [], 0
    for batch in batches:
        for doc_id, text, *more in zip(*(column.to_pylist() if i != 1 else column for i, column in enumerate(batch.columns))):
            hashes.append(hasher(_words(text.as_py())))
            ids.append(doc_id)
            rest.append(more)
            size += len(hashes[-1])
            if size >= BATCH_WORDS:
                yield np.concatenate(hashes), np.cumsum([0, *map(len, hashes)]), np.array(ids, np.int64), rest
                hashes, ids, rest, size = [], [], [], 0
    if ids:
        yield np.concatenate(hashes), np.cumsum([0, *map(len, hashes)]), np.array(ids, np.int64), rest


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts entries by bucket, keeping theirs, and each bucket's start."""
    at = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.min_scalar_type(buckets))
    return np.argsort(at, kind="stable"), np.concatenate(([0], np.cumsum(np.bincount(at, minlength=buckets))))


def _packed(hashes: np.ndarray, owner: np.ndarray, ids: np.ndarray, place: np.ndarray, more: list, buckets: int) -> pa.RecordBatch | None:
    """A row for each bucket that has entries: document ids with their numbers of
    entries, then the entries' places and further values."""
    order, starts = _dealt(hashes, buckets)
    rows = []
    for bucket in np.flatnonzero(np.diff(starts)):
        chosen = order[starts[bucket] : starts[bucket + 1]]
        docs = owner[chosen]
        first = np.flatnonzero(np.diff(docs, prepend=-1))
        counts = np.diff(first, append=len(docs)).astype(np.uint32)
        rows.append((int(bucket), len(first), len(docs), _planes(ids[docs[first]]), _planes(counts), _planes(place[chosen].astype(np.uint32)), *(_planes(x[chosen]) for x in more)))
    names = ["bucket", "n_docs", "n_entries", "ids", "counts", "places", *(f"more{i}" for i in range(len(more)))]
    kinds = [pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * (3 + len(more))]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names) if rows else None


def _unpacked(group: pa.Table, kinds: list[type]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Document id, place and further values of every entry of a bucket."""
    ids, places, more = [], [], [[] for _ in kinds]
    for row in group.to_batches():
        for _, n_docs, n, doc, counts, place, *values in zip(*(c.to_pylist() for c in row.columns)):
            ids.append(np.repeat(_values(doc, np.int64, n_docs), _values(counts, np.uint32, n_docs)))
            places.append(_values(place, np.uint32, n))
            for out, value, kind in zip(more, values, kinds):
                out.append(_values(value, kind, n))
    return np.concatenate(ids), np.concatenate(places), [np.concatenate(x) for x in more]


def _earliest(keys: np.ndarray, ids: np.ndarray, indexed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the smallest document among the indexed entries of its key, and
    the largest among all."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sizes = np.diff(first, append=len(keys))
    docs = ids[order]
    known = docs if indexed is None else np.where(indexed[order], docs, _LAST)
    low, high = np.empty_like(ids), np.empty_like(ids)
    low[order] = np.repeat(np.minimum.reduceat(known, first), sizes)
    high[order] = np.repeat(np.maximum.reduceat(docs, first), sizes)
    return low, high


def repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``(doc_id, hits)``: for each document that repeats a window of ``window`` words of
    a document with a smaller id, the blocks found and the windows around them that
    repeat. ``hits`` holds ``place``, the block's first word, and ``windows``, a bit for
    each window from the one that ends with the block to the one that starts with it."""
    block = (window + 1) // 2
    around = window - block + 1
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // (6 * BUCKET_WINDOWS)))

    def probes(batches):
        for words, starts, ids, _ in _hashed(batches):
            keys = ngrams(words, block)
            owner = np.repeat(np.arange(len(ids)), np.diff(starts))[: len(keys)]
            whole = np.arange(len(keys)) + block <= starts[owner + 1]
            keys, owner, place = keys[whole], owner[whole], (np.arange(len(keys)) - starts[owner])[whole]
            if (rows := _packed(keys, owner, ids, place, [keys.astype(np.uint32)], buckets)) is not None:
                yield rows

    def meet(group: pa.Table) -> pa.Table:
        ids, places, (keys,) = _unpacked(group, [np.uint32])
        indexed = places % block == 0
        low, high = _earliest(keys, ids, indexed)
        found = (low < ids) | (indexed & (high > ids))
        return pa.table({"doc_id": ids[found], "place": places[found].astype(np.int32)})

    packed = "bucket int, n_docs int, n_entries int, ids binary, counts binary, places binary, more0 binary"
    hits = texts.mapInArrow(probes, packed).groupBy("bucket").applyInArrow(meet, "doc_id long, place int")
    hits = written(hits.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "block_hits")

    def windows(batches):
        for words, starts, ids, rest in _hashed(batches):
            keys, runs = ngrams(words, block), ngrams(words, window)
            places = [np.sort(np.array(x[0], np.int64)) for x in rest]
            owner = np.repeat(np.arange(len(ids)), [len(x) for x in places])
            place = np.concatenate(places)
            at = starts[owner] + place
            values = []
            for back in range(around - 1, -1, -1):  # from the window that ends with the block
                start = at - back
                inside = (start >= starts[owner]) & (start + window <= starts[owner + 1])
                value = np.zeros(len(at), np.uint64)
                value[inside] = runs[start[inside]] | np.uint64(1)
                values.append(value)
            if (rows := _packed(keys[at], owner, ids, place, values, buckets)) is not None:
                yield rows

    def extend(group: pa.Table) -> pa.Table:
        ids, places, values = _unpacked(group, [np.uint64] * around)
        indexed, bits = places % block == 0, np.zeros(len(ids), np.int64)
        for i, keys in enumerate(values):
            low, _ = _earliest(keys, ids, indexed)
            bits |= ((low < ids) & (keys != 0)).astype(np.int64) << i
        found = bits != 0
        return pa.table({"doc_id": ids[found], "place": places[found].astype(np.int32), "windows": bits[found]})

    packed = ", ".join([packed, *(f"more{i} binary" for i in range(1, around))])
    near = texts.join(hits, "doc_id").select("doc_id", "text", "places")
    return (near.mapInArrow(windows, packed).groupBy("bucket").applyInArrow(extend, "doc_id long, place int, windows long")
            .groupBy("doc_id").agg(F.collect_list(F.struct("place", "windows")).alias("hits")))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, its other words joined by one space.

    Words are runs without ASCII white space. A word goes if it lies in a run of
    ``window`` words that also starts in a document with a smaller id; runs are judged on
    the input. Repeats within one document stay, so rows that share an id keep theirs. A
    NULL or empty text has no words; a row without an id is kept whole and removes
    nothing elsewhere. Columns besides ``doc_id`` and ``text`` are not read."""
    block = (window + 1) // 2
    around = window - block + 1
    hits = written(repeated_passages(docs, window), "repeated_passages")

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, places, bits in zip(*(batch.column(i) for i in range(4))):
                words = _words(text.as_py()).split()
                gone = np.zeros(len(words) + 1, np.int32)
                if places.is_valid:
                    place, bit = np.array(places.as_py(), np.int64), np.array(bits.as_py(), np.int64)
                    for i in range(around):
                        start = place[(bit >> i & 1) == 1] - (around - 1 - i)
                        np.add.at(gone, start, 1)
                        np.add.at(gone, start + window, -1)
                    kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                    text = b" ".join([words[i] for i in kept.tolist()])
                    out.append((doc_id.as_py(), len(words), len(words) - len(kept), text))
                else:
                    out.append((doc_id.as_py(), len(words), 0, b" ".join(words)))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.select("doc_id", "text").join(hits, "doc_id", "left")
            .select("doc_id", "text", "hits.place", "hits.windows")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text binary")
            .withColumn("kept_text", F.col("kept_text").cast("string")))
