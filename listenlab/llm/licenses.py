"""Finds short licence notices in texts, misspelt ones included.

A notice with at most k edits, cut into k + 1 pieces, holds one of the pieces unchanged.
So exact searches for the pieces find every place that can match; only there does the
``regex`` library look for the notice with bounded errors, and tell its span and edits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, functions as F

#: Bytes of words: lower-cased ASCII letters, digits and everything beyond ASCII. All
#: others separate words.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


@dataclass(frozen=True)
class Notice:
    """A notice in words separated by one space, and the edits it may have after ``start``,
    which must be as it is."""

    label: str
    text: str
    edits: int = 0
    start: str = ""

    def pieces(self) -> list[tuple[int, bytes]]:
        """``edits + 1`` pieces of about equal length, with their places."""
        cuts = [round(i * len(self.text) / (self.edits + 1)) for i in range(self.edits + 2)]
        return [(a, self.text[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


#: Notices that count wherever their words stand.
PHRASES = (Notice("gpl", "gnu general public license"), Notice("apache", "apache license"), Notice("cc-by", "cc by"), Notice("mit", "mit license"))

#: Notices that are searched with edits. Short ones get few, so that ordinary words near
#: "license" don't match; "mit" alone gets none, or "permit license" would be near.
FUZZY = (
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("mit", "mit license", 1, start="mit "),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 5),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
)


def _patterns(notices: tuple[Notice, ...]) -> list[tuple[Notice, list[tuple[int, bytes]], regex.Pattern]]:
    def pattern(n: Notice) -> regex.Pattern:
        rest = regex.escape(n.text.removeprefix(n.start), literal_spaces=True)
        return regex.compile(rf"(?b)(?<!\S){n.start}(?:{rest}){{e<={n.edits}}}(?!\S)")

    return [(n, n.pieces(), pattern(n)) for n in notices]


def _spaces_before(words: bytes) -> Callable[[int], int]:
    """Counts the spaces before a place. Theirs are looked up once, when first needed."""
    places = []

    def count(at: int) -> int:
        if not places:
            places.append(np.flatnonzero(np.frombuffer(words, np.uint8) == 32))
        return int(np.searchsorted(places[0], at))

    return count


def _exact(words: bytes, notices: tuple[Notice, ...], spaces: Callable[[int], int]) -> list[tuple[str, int, int, int]]:
    found = []
    for notice in notices:
        phrase = b" " + notice.text.encode() + b" "
        at = words.find(phrase)
        while at >= 0:
            first = spaces(at)
            found.append((notice.label, first, first + notice.text.count(" "), 0))
            at = words.find(phrase, at + 1)
    return found


def _near(words: bytes, patterns: list, spaces: Callable[[int], int]) -> list[tuple[str, int, int, int]]:
    """Matches with at most the notice's edits, or none: around each piece, the best one in
    the stretch of text that a notice with that piece can cover."""
    found = set()
    for notice, pieces, pattern in patterns:
        length = len(notice.text)
        for place, piece in pieces:
            at = words.find(piece)
            while at >= 0:
                # Cut at spaces, so that no character is split and words stay whole.
                low = words.rfind(b" ", 0, max(0, at - place - notice.edits) + 1) + 1
                high = words.find(b" ", at - place + length + notice.edits)
                part = words[low : high if high >= 0 else len(words)].decode("utf-8", "replace")
                if match := pattern.search(part):
                    first = spaces(low) - 1 + part.count(" ", 0, match.start())
                    found.add((notice.label, first, first + match[0].strip().count(" "), sum(match.fuzzy_counts)))
                at = words.find(piece, at + 1)
    # A notice within a longer one of its label is the same place.
    kept, reach = [], {}
    for label, first, last, edits in sorted(found, key=lambda f: (f[1], -f[2], f[3])):
        if last > reach.get(label, -1):
            kept.append((label, first, last, edits))
            reach[label] = last
    return sorted(kept, key=lambda f: f[1:])


def find_notices(text: str | None, phrases: tuple[Notice, ...] = PHRASES, patterns: list | None = None) -> tuple[int, list[tuple[str, int, int, int]]]:
    """The number of words of a text, and ``(label, first word, last word, edits)`` of
    every notice in it; words count from 0. Places of ``phrases`` come first.

    Case, punctuation and line breaks don't matter. A place that a phrase matches exactly
    isn't reported again. NULL and empty texts have no words."""
    n, exact, near = _find(text, phrases, _patterns(FUZZY) if patterns is None else patterns)
    return n, exact + near


def _find(text: str | None, phrases: tuple[Notice, ...], patterns: list) -> tuple[int, list[tuple[str, int, int, int]], list[tuple[str, int, int, int]]]:
    """``find_notices`` with the places of phrases and all others apart."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    words = b" " + b" ".join(raw) + b" "
    spaces = _spaces_before(words)
    exact = _exact(words, phrases, spaces)
    taken = {label: sorted(n[1:3] for n in exact if n[0] == label) for label in {n[0] for n in exact}}
    ends = {label: [-1, *accumulate((last for _, last in places), max)] for label, places in taken.items()}
    near = [n for n in _near(words, patterns, spaces)
            if n[0] not in taken or ends[n[0]][bisect_right(taken[n[0]], n[2], key=lambda place: place[0])] < n[1]]
    return len(raw), exact, near


def notices(text: Column | str) -> Column:
    """``find_notices`` of a column: ``n_words`` and ``found``, an array of ``label``,
    ``first_word``, ``last_word``, ``edits``, ``start`` and ``end`` in the text's
    characters, end exclusive, and ``phrase``, whether it is a place of ``PHRASES``."""
    @F.pandas_udf("n_words long, found array<struct<label: string, first_word: long, last_word: long, edits: int, start: long, end: long, phrase: boolean>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        patterns, rows = _patterns(FUZZY), []
        for text in texts:
            n, exact, near = _find(text, PHRASES, patterns)
            found = exact + near
            spans = [m.span() for m in _WORD.finditer(text)] if found else []
            rows.append((n, [{"label": label, "first_word": a, "last_word": b, "edits": e, "start": spans[a][0], "end": spans[b][1], "phrase": i < len(exact)}
                             for i, (label, a, b, e) in enumerate(found)]))
        return pd.DataFrame(rows, columns=["n_words", "found"])

    return of(text)


_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
