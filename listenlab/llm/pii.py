"""Finds and masks personal data in texts.

Regular expressions propose spans, checksums confirm those that have one (Luhn for payment
cards, mod 97 for bank accounts), and words nearby raise or lower the score. Forms that many
harmless numbers share count only where such words speak for them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Characters of the part of an address before the @, and what may follow it.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20/.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9-])")
_SOCIAL_SECURITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DATE = re.compile(r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])")

#: Kinds in the order in which spans that start together are listed: score by itself, and
#: words that speak for it. The first four are always reported, whatever their score.
KINDS = {
    "email": (0.9, r"e-?mail|contact|kontakt|correo|courriel"),
    "ip": (0.6, r"ip|address|adresse|host|server|login"),
    "card": (0.8, r"card|credit|debit|visa|mastercard|karte|tarjeta|carte"),
    "phone": (0.7, r"phone|call|mobile|fax|tel|telefon|tel[eé]fono|t[eé]l[eé]phone|handy"),
    "iban": (0.8, r"iban|account|bank|konto|cuenta|compte"),
    "national_phone": (0.3, r"phone|call|mobile|fax|tel|telefon|tel[eé]fono|t[eé]l[eé]phone|handy"),
    "social_security": (0.3, r"ssn|social security"),
    "birth_date": (0.2, r"born|birth|birthday|dob|geboren|geburtsdatum|nacid[oa]|nacimiento|n[eé]e?|naissance"),
}
ALWAYS = ("email", "ip", "card", "phone")
THRESHOLD = 0.5
#: Words that speak against a number, and the characters before and after it that are read.
_AGAINST = re.compile(r"(?<!\w)(?:version|release|isbn|issn|order|invoice|part|serial|rechnung|pedido|commande)(?!\w)")
_FOR = {kind: re.compile(rf"(?<!\w)(?:{words})(?!\w)") for kind, (_, words) in KINDS.items()}
BEFORE, AFTER = 40, 20


@dataclass(frozen=True)
class Span:
    """A piece of personal data: its place in code points, end exclusive, and how likely
    it is one, from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international bank account number, without spaces, has valid check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ backwards, so that long strings without one cost nothing."""
    free = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        if size := len(before) - len(before.rstrip(_LOCAL)):
            yield at - size, match.end()
            free = match.end()


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if 14 <= match.end() - match.start() <= 37:
            digits = re.sub("[ -]", "", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield match.span()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Words in capitals may follow an account number, so it may end at any space."""
    for match in _IBAN.finditer(text):
        ends = [len(match[0]), *(m.start() for m in re.finditer(" ", match[0]))]
        for end in sorted(ends, reverse=True):
            account = match[0][:end].replace(" ", "")
            if len(account) >= 15 and passes_mod_97(account):
                yield match.start(), match.start() + end
                break


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    if sum(map(text.count, "0123456789")) < 4:
        return
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            yield "ip", *match.span()
    yield from (("card", *span) for span in _cards(text))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(match[0].count, "0123456789")) <= 15:
                yield "phone", *match.span()
    yield from (("iban", *span) for span in _accounts(text))
    for kind, form in (("national_phone", _NATIONAL_PHONE), ("social_security", _SOCIAL_SECURITY), ("birth_date", _DATE)):
        yield from ((kind, *match.span()) for match in form.finditer(text))


def _score(text: str, kind: str, start: int, end: int) -> float:
    around = text[max(0, start - BEFORE) : start].lower() + "\n" + text[end : end + AFTER].lower()
    score = KINDS[kind][0] + 0.4 * bool(_FOR[kind].search(around)) - 0.3 * bool(_AGAINST.search(around))
    return round(min(1.0, max(0.0, score)), 2)


def find_personal_data(text: str | None, threshold: float = THRESHOLD) -> list[Span]:
    """The personal data of a text by start, then kind.

    Kinds in ``ALWAYS`` are listed with any score, and spans of these may overlap. Others
    need ``threshold`` and a place that no such span touches. NULL and empty texts have
    none."""
    found = [Span(kind, start, end, _score(text, kind, start, end)) for kind, start, end in _proposed(text or "")]
    kept = sorted((s for s in found if s.kind in ALWAYS), key=lambda s: s.start)
    starts, reach = [s.start for s in kept], [0, *accumulate((s.end for s in kept), max)]
    kept += [s for s in found if s.kind not in ALWAYS and s.score >= threshold and reach[bisect_left(starts, s.end)] <= s.start]
    order = list(KINDS)
    return sorted(kept, key=lambda s: (s.start, order.index(s.kind)))


def personal_data(text: Column | str) -> Column:
    """``find_personal_data`` of a column, as an array of ``kind``, ``start``, ``end`` and
    ``score``."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[vars(span) for span in find_personal_data(t)] for t in texts], dtype=object)

    return of(text)


def mask_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the personal data in ``text`` that reaches ``threshold`` replaced by
    its kind in brackets; of overlapping spans the first one counts.

    All rows and columns stay, and NULL texts stay NULL."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, threshold) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text"))


def _masked(text: str | None, threshold: float) -> str | None:
    parts, at = [], 0
    for span in find_personal_data(text, threshold):
        if span.score >= threshold:
            if span.start >= at:
                parts += [text[at : span.start], f"[{span.kind}]"]
            at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text
