"""Finds texts that differ by a few letters without comparing all of them.

Two texts at most k edits apart: cut the shorter one into k + 1 pieces, and one of them
stands unchanged in the longer one, moved by no more places than edits allow. So each text
is stored under its pieces and looked up under the stretches of its own that could be a
piece of a text of similar length. Only texts that meet there need comparing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text may take one edit for each so many characters.
CHARACTERS_PER_EDIT = 5


def _moves(edits: int, longer: int, piece: int) -> list[int]:
    """How far a piece can have moved when the other text is ``longer`` by so much: nothing
    changes before the first piece or after the last one."""
    allowed = [d for d in range(-edits, edits + 1) if abs(d) + abs(longer - d) <= edits]
    return [d for d in allowed if (piece > 0 or d == 0) and (piece < edits or d == longer)]


def _stretches(text: Column, options: list[tuple[int, int, int, int]], every: bool = False) -> Column:
    """Hashes of stretches of ``text``, one for each option that applies: (edits, how much
    longer the text is than the one looked for, piece, move). An option applies if its edits
    are the most that the shorter text may take, or, with ``every``, any number up to that."""
    size, most = F.char_length(text), max(o[0] for o in options)

    def stretch(option: Column) -> Column:
        cuts, piece, other = option["edits"] + 1, option["piece"], size - option["longer"]
        allowed = F.least(F.floor(F.least(size, other) / CHARACTERS_PER_EDIT), F.lit(most))
        start, end = (F.floor((piece + i) * other / cuts).cast("int") for i in (0, 1))
        applies = option["edits"] <= allowed if every else option["edits"] == allowed
        return F.when(applies, F.xxhash64(option["edits"], other, piece, F.substring(text, start + option["move"] + 1, end - start)))

    listed = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("edits", "longer", "piece", "move"), o))) for o in options))
    return F.array_distinct(F.array_compact(F.transform(listed, stretch)))


def stored_under(text: Column, edits: int) -> Column:
    """Hashes of the text's pieces, for lookups with at most ``edits`` edits. Without edits,
    of the whole text; texts too short for one edit have none otherwise."""
    if edits == 0:
        return F.array(F.xxhash64(text))
    return _stretches(text, [(k, 0, piece, 0) for k in range(1, edits + 1) for piece in range(k + 1)], every=True)


def looked_up_under(text: Column, edits: int, longer_too: bool = True) -> Column:
    """Hashes under which every text at most ``edits`` edits from ``text`` is stored, or only
    those that aren't longer."""
    if edits == 0:
        return F.array(F.xxhash64(text))
    return _stretches(text, [(k, longer, piece, move) for k in range(1, edits + 1) for longer in range(-k if longer_too else 0, k + 1)
                             for piece in range(k + 1) for move in _moves(k, longer, piece)])
