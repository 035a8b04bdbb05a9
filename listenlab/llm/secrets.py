"""Finds and masks secrets in texts: known forms, and strings too random to be words.

For the latter, a window slides over each long unbroken string and its Shannon entropy is
kept by counts that change by one character at a time. Each character class has its own
threshold. An allow list suppresses random-looking strings that are no secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Known forms, in the order in which spans that start together are listed. A match counts
#: from so many characters on, taken of the given group.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_ASSIGNED = (b"passw", b"secret", b"token", b"api")

#: Character classes: name, what a string is made of, and the bits a character that a
#: window must reach. Random strings of 20 characters have 3.3 (of 16) and 4.0 (of 64).
CLASSES = (
    ("entropy_hex", re.compile(r"[0-9a-fA-F-]+"), 2.9),
    ("entropy_alphanumeric", re.compile(r"[0-9A-Za-z]+"), 3.6),
    ("entropy_base64", re.compile(r"[0-9A-Za-z+/_-]+={0,2}"), 3.7),
)
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % WINDOW)

#: Random-looking strings that are no secrets: UUIDs, digests named as such, and keys that
#: documentation gives as examples.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(sha(1|256|384|512)|md5)[-=_].*|.*EXAMPLE.*")

#: A part of an address, a name or a date: letters, up to four digits, and what ends it.
_PART = re.compile(r"([A-Za-z]*+)[0-9]{0,4}+(?:[+/_-]|={0,2}\Z)")
_JOINED_WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)*+[A-Za-z]?")

KINDS = [name for name, *_ in FORMS] + [name for name, *_ in CLASSES]


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` consecutive
    characters (of the whole string if it is shorter; 0 if it is empty)."""
    size = min(window, len(text))
    if not size:
        return 0.0
    weight = [0.0, *(c * math.log2(c) for c in range(1, size + 1))]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, new in enumerate(text):
        c = counts.get(new, 0)
        counts[new] = c + 1
        total += weight[c + 1] - weight[c]
        if i >= size:
            c = counts[text[i - size]]
            counts[text[i - size]] = c - 1
            total += weight[c - 1] - weight[c]
        if i >= size - 1:
            least = min(least, total)
    return math.log2(size) - least / size


def _after_words(text: str) -> int:
    """Where the words end with which ``text`` begins, also in capitals or joined by them.
    Random letters have more capitals than joined words do."""
    at = 0
    while at < len(text) and (part := _PART.match(text, at)):
        letters = part[1]
        if not _JOINED_WORDS.fullmatch(letters) and 4 * sum(map(str.isupper, letters)) > len(letters):
            break
        at = part.end()
    return at


def _random(text: str) -> Iterator[tuple[str, int, int]]:
    for match in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(match[0]):
            continue
        start = match.start() + _after_words(match[0])
        found = text[start : match.end()]
        mixed = re.search("[0-9]", found) or found != found.upper() and found != found.lower()
        if len(found) < WINDOW or not mixed or not re.search("[A-Za-z]", found) or ALLOWED.fullmatch(found):
            continue
        kind, threshold = next((name, bits) for name, form, bits in CLASSES if form.fullmatch(found))
        if highest_entropy(found) >= threshold:
            yield kind, start, match.end()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then kind.

    Spans of different kinds may overlap. NULL and empty texts have none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    lower = raw.lower()
    found = []
    for name, form, group, least in FORMS:
        if name == "access" and b"AKIA" not in raw or name == "assign" and not any(word in lower for word in _ASSIGNED):
            continue
        found += [(name, m.start(), m.end()) for m in form.finditer(text or "") if len(m[group]) >= least]
    if any(len(word) >= WINDOW for word in raw.split()):
        found += _random(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str) -> Column:
    """``find_secrets`` of a column, as an array of ``kind``, ``start`` and ``end``."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts], dtype=object)

    return of(text)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, overlapping ones once.

    All rows and columns stay; ``n_chars``, if there is such a column, follows the new
    text. NULL texts stay NULL."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, mask) for t in texts], dtype=object)

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(kind)))
    return out


def _masked(text: str | None, mask: str) -> str | None:
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text
