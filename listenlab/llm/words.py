"""Word hashes of whole texts as numpy arrays, without a Python object per word.

A text is UTF-8 bytes in which every separator is a space. The hash of a word is a
polynomial over its bytes modulo 2**64, taken from running sums, then mixed.
"""

from __future__ import annotations

import numpy as np
import xxhash

BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Maps the ASCII white space \x09-\x0D to a space and keeps every other byte.
WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of a text; the same word gives the same hash in every process."""

    def __init__(self):
        self._up = _powers(int(_BASE), BLOCK)
        self._down = _powers(pow(int(_BASE), -1, 1 << 64), BLOCK)
        self._byte = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

    def __call__(self, data: bytes, heads: tuple[int, ...] = ()) -> np.ndarray:
        """One row per word. ``heads`` adds a column for each length: the hash of the
        word's first so many bytes (of the whole word where it is shorter)."""
        parts, start, size = [], 0, len(data)
        while start < size:
            if size - start < BLOCK:
                end = size
            else:
                end = data.rfind(b" ", start, start + BLOCK) + 1
                if not end:  # a word as long as a block
                    end = data.find(b" ", start + BLOCK)
                    end = size if end < 0 else end
                    word = data[start:end]
                    parts.append(np.array([[xxhash.xxh64_intdigest(word[:k]) for k in (None, *heads)]], np.uint64))
                    start = end
                    continue
            parts.append(self._block(np.frombuffer(data, np.uint8, end - start, start), heads))
            start = end
        out = np.concatenate(parts) if parts else np.empty((0, 1 + len(heads)), np.uint64)
        return out if heads else out[:, 0]

    def _block(self, raw: np.ndarray, heads: tuple[int, ...]) -> np.ndarray:
        edges = np.flatnonzero(np.diff(np.concatenate(([True], raw == 32, [True]))))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self._byte[raw] * self._up[: len(raw)], out=sums[1:])
        at, down = sums[starts], self._down[starts]
        out = np.empty((len(starts), 1 + len(heads)), np.uint64)
        for column, head in enumerate((None, *heads)):
            stop = ends if head is None else np.minimum(starts + head, ends)
            out[:, column] = mix((sums[stop] - at) * down)
        return out


def ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, by its first word."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out *= _BASE
        out += words[i : i + count]
    return mix(out)
