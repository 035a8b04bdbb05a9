"""Packs tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: each piece goes into the open sequence that it fills best,
and only a fixed number of sequences are open. The free spaces that occur are the bits of
one integer, so the best fit is its lowest bit from the piece's length on. When one too
many is open, the fullest closes.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Documents that are tokenised and placed together, the longest pieces first.
BATCH_DOCUMENTS = 2_000
BATCH_CHARACTERS = 8 << 20

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space in one run from which on ``tiktoken``, which searches backwards from its end,
#: runs out of stack.
LONGEST_SPACE = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(path: str, control_tokens: bool = True) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the ``tokenizers`` file at ``path``, without added tokens.
    Where a text holds a control token's string, it becomes that token, or is ordinary text
    if ``control_tokens`` is false.

    A plain byte-level vocabulary whose ids follow its merges runs in ``tiktoken``, which
    gives the same ids in a fifth of the time; any other runs in ``tokenizers``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model.get("merges", [])]
    plain = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
             and not spec.get("normalizer") and not model.get("ignore_merges") and merged == sorted(merged) and -1 not in merged)
    @cache
    def tokenizer() -> Tokenizer:
        read = Tokenizer.from_file(path)
        read.encode_special_tokens = not control_tokens
        return read

    def slowly(text: str) -> np.ndarray:
        return np.array(tokenizer().encode(text, add_special_tokens=False).ids, np.uint32)

    if not plain:
        return slowly
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special if control_tokens else {})

    def quickly(text: str) -> np.ndarray:
        if len(text) > LONGEST_SPACE and any(len(m[0]) > LONGEST_SPACE for m in re.finditer(r"\s+", text)):
            return slowly(text)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return quickly


class OpenSequences:
    """The sequences that still take pieces, by free space."""

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self._free = 0  # bit f is set if a sequence with f free places is open
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens, and the piece's offset there."""
        fitting = self._free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if free > size:
            self._by_free[free - size].append(sequence)
            self._free |= 1 << (free - size)
            self._open += 1
            if self._open > self.most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return sequence, self.length - free

    def _take(self, free: int) -> int:
        sequences = self._by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self._free &= ~(1 << free)
        self._open -= 1
        return sequence


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, most_open: int = 4096) -> DataFrame:
    """One row for each piece of each row of ``docs``: ``doc_id``, ``piece`` from 0,
    ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset``, its place in that sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read. Each
    document ends with ``end_id``. Only documents longer than a sequence are cut, the
    first piece being the shorter one, so all others fill a sequence each. A NULL or empty
    text is the end id alone. Repeated rows are packed once each. Each task packs its own
    rows and leaves its last sequences partly filled. Other columns are not read."""
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        task = TaskContext.get()
        bins = OpenSequences(length, most_open, (task.partitionId() if task else 0) << 40)
        end = np.array([end_id], "<u4")
        for ids, texts in _groups(batches):
            rows, short = [], []
            for doc_id, text in zip(ids, texts):
                tokens = np.concatenate((encode(text), end)).astype("<u4", copy=False)
                first = len(tokens) % length or length
                for piece, start in enumerate((0, *range(first, len(tokens), length))):
                    stop = first if not piece else start + length
                    row = [doc_id, piece, start, stop - start, tokens[start:stop].tobytes(), None, 0]
                    rows.append(row)
                    if stop - start == length:
                        row[5], bins.next_id = bins.next_id, bins.next_id + 1
                    else:
                        short.append(row)
            for row in sorted(short, key=lambda r: -r[3]):
                row[5], row[6] = bins.place(row[3])
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(packed, schema)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if len(ids) >= BATCH_DOCUMENTS or size >= BATCH_CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
