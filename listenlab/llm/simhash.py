"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a Hamming distance are found by meeting in the middle: every distinct
fingerprint emits all variants within half the distance, so any two that are close enough
share a variant. Copies count once, because only distinct fingerprints emit variants.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType

from listenlab.llm.storage import measured, written
from listenlab.operators.components import connected_components

BITS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of one text: a bit is set if more than half of the shingle
    hashes (XXH64, seed 42) have it.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; one without words (or NULL) has the fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((digest(join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].astype(">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` of a column, as a signed 64-bit integer with the same bits."""
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def _flips(distance: int) -> list[int]:
    """Every mask of at most ``distance`` bits, as signed 64-bit integers."""
    masks = [sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(BITS), k)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` between nodes of ``prints(node, fingerprint)``, one node for each
    distinct fingerprint. They connect exactly those that pairs within ``max_distance``
    bits connect.

    Each fingerprint emits its variants within half the distance, rounded up. Those
    within half rounded down are anchors: whatever meets an anchor at a variant is close
    enough. Linking each variant's members to its smallest anchor therefore loses no
    connection and makes no group's pairs. A variant has as many members at most as there
    are masks."""
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks = F.array(*(F.lit(m).cast("long") for m in _flips(far)))
    variants = (prints.withColumn("mask", F.explode(masks))
                .select("node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                        (F.bit_count("mask") <= near).alias("anchor")))
    low = F.min(F.when(F.col("anchor"), F.struct("node", "fingerprint"))).over(Window.partitionBy("variant"))
    return (variants.withColumn("low", low)
            .where(F.col("node") != F.col("low.node"))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("low.fingerprint"))) <= max_distance)
            .select(F.col("low.node").alias("a"), F.col("node").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``fingerprint`` (signed 64 bits)
    and ``component_id``, the smallest id reachable over links of at most ``max_distance``
    bits, its own included.

    NULL and empty texts have the fingerprint 0 and link like any other. Repeated rows
    give repeated results; a NULL id keeps its row and never names a component unless
    every member's id is NULL. Other columns are not read. No rows give no rows."""
    prints = written(docs.select(F.col(id_column).alias("doc_id"), fingerprint(text_column, shingle_words).alias("fingerprint")),
                     "fingerprints")
    nodes = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    members = connected_components(close_pairs(nodes, max_distance))
    named = (nodes.join(members, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates, with
    all its columns. Rows without an id are kept; so are repeated rows of a kept id."""
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = written(groups.where("doc_id > component_id").select("doc_id").distinct(), "near_copies")
    return docs.join(measured(dropped, 16), "doc_id", "left_anti").select(*docs.columns)
