"""Repeatable pseudo-random draws and digests computed from row content.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on the same data but
a different file layout draws differently. A hash of a seed and key columns gives the
same draw for the same row on any layout, and rows with equal keys move together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def row_digest(*cols: str) -> Column:
    """16 bytes that stand for the texts of a row, NULL and an empty text kept apart.

    Rows can be matched by it without moving their texts."""
    given = [x for c in cols for x in (F.isnull(c), F.col(c))]  # a hash passes over NULLs
    return F.struct(*(F.xxhash64(F.lit(seed), *given).alias(f"h{seed}") for seed in (0, 1)))


def unit_draw(seed: int, salt: str, *cols: Column | str) -> Column:
    """A number in [0, 1) from 53 bits of ``xxhash64(seed, salt, cols...)``."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *exprs)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))
