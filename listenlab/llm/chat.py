"""Formats conversations with a chat template and finds out what it did with each turn.

The template is a black box: a function from turns to text. It renders one turn more each
time; what the longer output adds is that turn's span. A second rendering with a marker in
place of the turn's text shows where inside the span the text stands, which is what a loss
mask needs. An output that doesn't continue the one before rewrites history, and its
earlier spans can't be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

START, END = "<|im_start|>", "<|im_end|>\n"
#: A character for private use, which no template treats specially.
_MARKER = "\ue000"


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and one more
    where it has some already, so that ``unescape`` gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_markup(turns: Turns) -> str:
    """The default template: each turn's role and text between control strings."""
    return "".join(f"{START}{escape(_line(role))}\n{escape(text)}{END}" for role, text in turns)


def read_markup(formatted: str) -> Turns:
    """The turns that ``chat_markup`` formatted."""
    turns = [part.removesuffix(END).split("\n", 1) for part in formatted.split(START)[1:]]
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)) for role, text in turns]


def _line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


@dataclass
class Turn:
    """A turn in the formatted conversation: its span, and its text's span if the template
    keeps the text in one piece. ``stable`` is false if a later turn changed it."""

    start: int
    end: int
    text_start: int | None
    text_end: int | None
    stable: bool = True


def locate_turns(turns: Turns, template: Template = chat_markup) -> tuple[str, list[Turn], int | None]:
    """The formatted conversation, where its turns are, and the first turn, from 0, whose
    rendering rewrites earlier ones (None if none does).

    Rendering every prefix takes time that grows with the square of a conversation's
    length; memory holds three renderings."""
    formatted, found, rewrites = "", [], None
    for n in range(1, len(turns) + 1):
        longer = template(turns[:n])
        start = len(formatted)
        if not longer.startswith(formatted):
            rewrites = n - 1 if rewrites is None else rewrites
            start = next((i for i, (a, b) in enumerate(zip(formatted, longer)) if a != b), min(len(formatted), len(longer)))
            for turn in found:
                turn.stable &= turn.end <= start
        marked = template([*turns[: n - 1], (turns[n - 1][0], _MARKER)])
        text_start = marked.find(_MARKER, start)
        text_end = len(longer) - (len(marked) - text_start - 1)
        kept = start <= text_start <= text_end and longer.startswith(marked[:text_start]) and longer.endswith(marked[text_start + 1 :])
        found.append(Turn(start, len(longer), *((text_start, text_end) if kept else (None, None))))
        formatted = longer
    return formatted, found, rewrites


def format_conversations(conversations: DataFrame, template: Template = chat_markup, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations(conv_id, turn, role, text)``:
    ``n_turns``, the ``formatted`` text, ``loss_mask`` (an array of ``start`` and ``end``
    in code points: the texts of ``loss_roles``) and ``rewrites_at``, the first turn from
    0 that rewrites history, else NULL.

    Turns go by ``turn``, then role and text; repeated rows are turns of their own, and
    rows without a turn number come first. NULL roles and texts count as empty. Texts that
    a template doesn't keep in one piece or a later turn rewrites are left out of the mask. A conversation
    becomes one row, so it must fit in memory. Other columns are not read."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    @F.pandas_udf("formatted string, loss_mask array<struct<start: int, end: int>>, rewrites_at int")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for turns in (list(zip(r, t)) for r, t in zip(roles, texts)):
            text, places, rewrites = locate_turns(turns, template)
            mask = [{"start": p.text_start, "end": p.text_end} for p, (role, _) in zip(places, turns)
                    if role in loss_roles and p.stable and p.text_start is not None]
            rows.append((text, mask, rewrites))
        return pd.DataFrame(rows, columns=["formatted", "loss_mask", "rewrites_at"]).astype({"rewrites_at": "Int32"})

    return (gathered.select("conv_id", F.size("turns").alias("n_turns"), formatted("turns.role", "turns.text").alias("out"))
            .select("conv_id", "n_turns", "out.*"))
