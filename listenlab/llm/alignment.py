"""Links between the tokens that two tokenizers give the same text.

Each tokenizer's tokens and the text's bytes form an incidence matrix of ones, kept in
compressed rows. The product of one matrix with the other's transpose counts the bytes that
two tokens share; the same product over groups, the shortest stretches that both cut alike,
links all tokens of a group. Both use Gustavson's order: each row of the first matrix adds up
the rows of the second that its entries name, so only tokens that really meet cost anything.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from listenlab.llm.packing import byte_letters, encoder
from listenlab.llm.storage import measured, written

#: Bytes of a text that are multiplied at once, cut where both tokenizers cut.
BLOCK_BYTES = 1 << 20


@dataclass
class Incidence:
    """A matrix of ones in compressed rows: row i names the columns
    ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Incidence(np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=width)))), rows[np.argsort(self.columns, kind="stable")])


def row_products(a: Incidence, b: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of the product of two matrices, row by row: row, column and value."""
    sizes = np.diff(b.starts)[a.columns]
    rows = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), sizes)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = b.columns[np.repeat(b.starts[a.columns], sizes) + within]
    keys = rows * (int(columns.max(initial=0)) + 1) + columns
    if np.any(keys[1:] < keys[:-1]):
        order = np.argsort(keys, kind="stable")
        rows, columns, keys = rows[order], columns[order], keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return rows[first], columns[first], np.diff(first, append=len(keys))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The byte offsets at which tokens of both end: the ends of the groups."""
    ends = np.zeros(1 + max(a_ends.max(initial=0), b_ends.max(initial=0)), bool)
    ends[b_ends] = True
    return a_ends[ends[a_ends]]


def _tokens_by_byte(ends: np.ndarray) -> Incidence:
    return Incidence(np.concatenate(([0], ends)), np.arange(ends[-1] if len(ends) else 0))


def _tokens_by_group(ends: np.ndarray, groups: np.ndarray) -> Incidence:
    return Incidence(np.arange(len(ends) + 1), np.searchsorted(groups, ends))


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share bytes: their places, and how many bytes."""
    groups, parts, done = common_ends(a_ends, b_ends), [], 0
    while done < (a_ends[-1] if len(a_ends) else 0):
        stop = groups[min(np.searchsorted(groups, done + BLOCK_BYTES), len(groups) - 1)]
        (i, a), (j, b) = ((first := np.searchsorted(ends, done, "right"), ends[first : np.searchsorted(ends, stop, "right")] - done) for ends in (a_ends, b_ends))
        rows, columns, shared = row_products(_tokens_by_byte(a), _tokens_by_byte(b).transposed(stop - done))
        parts.append((rows + i, columns + j, shared))
        done = stop
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, int),) * 3


def shared_group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens in the same group, by their places."""
    groups = common_ends(a_ends, b_ends)
    return row_products(_tokens_by_group(a_ends, groups), _tokens_by_group(b_ends, groups).transposed(len(groups)))[:2]


def _ending_together(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, b, _ = overlap_links(a_ends, b_ends)
    together = a_ends[a] == b_ends[b]
    return a[together], b[together]


#: What links two tokens: ending at the same byte, sharing bytes, or sharing a group.
LINKS = {"end": _ending_together, "overlap": lambda a, b: overlap_links(a, b)[:2], "group": shared_group_links}


@cache
def byte_level_tokens(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """The encoder of a byte-level ``tokenizers`` file, and every token's bytes. Strings of
    control tokens are ordinary text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, control = byte_letters(), {t["content"] for t in spec.get("added_tokens", [])}
    tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in spec["model"]["vocab"].items():
        if token not in control:
            tokens[i] = bytes(letters[c] for c in token)
    return encoder(path, control_tokens=False), tokens


@cache
def piece_tokens(path: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """The encoder of a ``sentencepiece`` model, and every piece's bytes."""
    model = SentencePieceProcessor(model_file=path)

    def piece(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        text = model.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode()

    return lambda text: np.array(model.encode(text, num_threads=1), np.int64), [piece(i) for i in range(len(model))]


@cache
def _numerals(count: int) -> np.ndarray:
    """Every id below ``count`` in decimal, once for each sign that can follow it."""
    return np.array([f"{i}{sign}" for i in range(count) for sign in ",|;"], "S")


def _groups_as_text(ids: list[np.ndarray], stops: list[np.ndarray], numerals: np.ndarray) -> str:
    """``a1,a2|b1;a3|b2,b3`` for tokens whose groups end before the places in ``stops``."""
    out = np.empty(sum(map(len, ids)), numerals.dtype)
    others = [np.concatenate(([0], stops[1][:-1])), stops[0]]  # tokens of the other side before each group
    for sign, found, stop, other in zip((1, 2), ids, stops, others):
        at = found.astype(np.int64) * 3
        at[stop - 1] += sign
        out[np.arange(len(found)) + np.repeat(other, np.diff(stop, prepend=0))] = numerals[at]
    return out.tobytes().replace(b"\0", b"").decode()[:-1]


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, links: str = "end") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, the ``groups`` as text and ``pairs``, an array of ``a``, ``b`` and
    ``times``: how often a token id of either is linked.

    A is the byte-level vocabulary, which reads a space and the text, and B the
    ``sentencepiece`` model, which adds that space itself. ``groups`` lists the ids of each,
    as in ``a1,a2|b1;a3|b2,b3``. ``links`` is a key of ``LINKS``. NULL and empty texts have
    no tokens, nor have texts that B changes, so that its pieces don't spell them. Both
    files must be readable on every executor. Other columns are not read."""
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
    counts = ["n_a", "n_b", "n_groups", "n_links"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [byte_level_tokens(byte_level_path), piece_tokens(pieces_path)]
        sizes = [np.array([len(t) for t in tokens]) for _, tokens in sides]
        numerals, pieces = _numerals(max(map(len, sizes))), sides[1][1]

        def one(text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
            ids = [encode(said) for (encode, _), said in zip(sides, (f" {text}", text))] if text else []
            # Byte-level tokens always spell the text.
            if not ids or b"".join([pieces[i] for i in ids[1].tolist()]) != f" {text}".encode():
                return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
            ends = [np.cumsum(size[found]) for size, found in zip(sizes, ids)]
            shared = common_ends(*ends)
            groups = _groups_as_text(ids, [np.searchsorted(end, shared) + 1 for end in ends], numerals)
            at_a, at_b = LINKS[links](*ends)
            linked = np.sort(ids[0][at_a].astype(np.int64) << 32 | ids[1][at_b].astype(np.int64))
            first = np.flatnonzero(np.diff(linked, prepend=-1))
            return *map(len, (*ids, shared, at_a)), groups, linked[first], np.diff(first, append=len(linked))

        for batch in batches:
            rows = [one(text.as_py()) for text in batch.column(1)]
            linked, times = (np.concatenate([r[i] for r in rows]) for i in (5, 6))
            values = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (linked >> 32, linked & 0xFFFFFFFF, times)], fields=list(pair))
            pairs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(r[5]) for r in rows)]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(4)), pa.array([r[4] for r in rows], pa.string()), pairs],
                                             ["doc_id", *counts, "groups", "pairs"])

    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, groups string, pairs array<struct<a: int, b: int, times: int>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, links, best)``: how often two token ids are linked in all of ``aligned``,
    and whether no other A id is linked more often with that B id."""
    counted = written(aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.times").alias("links")), "token_pairs")
    most = counted.groupBy("b").agg(F.max("links").alias("most"))
    return counted.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links between ids that are linked most often for
    their B id, and ``count_sum``, all links' counts added up.

    The table of pairs is copied to the executors if it is small enough, else both sides are
    shuffled."""
    rows = written(aligned.select(F.monotonically_increasing_id().alias("_row"), "*"), "aligned_texts")
    known = measured(written(pair_counts(rows), "token_pairs"), 32)
    sums = (rows.select("_row", F.explode("pairs").alias("p")).select("_row", "p.*").join(known, ["a", "b"])
            .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("links")).alias("count_sum")))
    return rows.join(sums, "_row", "left").select(*aligned.columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")))
