"""The trie of all conversations: every distinct beginning is a node, with totals of what
lies below it, such as the tokens that a shared prefix cache would save.

The trie is built as a van Emde Boas layout is: sequences are cut at half the depth, each
distinct upper half gets a name, and the lower halves hang below that name as sequences of
tries of their own. All tries of one height are cut together, and equal halves merge before
the next cut, so a beginning that many conversations share is soon a single row. Totals of
lower tries are then grafted onto the nodes above their cut, the lowest tries first. A
corpus takes about two passes for each doubling of its longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.storage import written

#: Ids that one row of an end list holds at most.
IDS_PER_CHUNK = 1 << 16

#: The name of the node without turns.
_ROOT = bytearray(1)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` from ``conversations(conv_id, turn, role, text)``: each
    conversation's turns as an array of ``role`` and ``text``.

    Turns go by ``turn``, then role and text; those without a number come first, and
    repeated rows are turns of their own. NULL roles and texts are empty. Rows without a
    ``conv_id`` are left out."""
    row = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    lists = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _named(node: Column, key: Column) -> Column:
    """The name of the node that a turn leads to."""
    return _digest(node, key)


def _cut(rows: DataFrame, half: int) -> tuple[DataFrame, DataFrame]:
    """Cuts the sequences of tries of height ``2 * half``: those of all tries of height
    ``half``, merged where equal, and the ``root`` of each lower trie with the names of the
    nodes ``above`` it, its own included, in the upper one."""
    names = F.aggregate(F.slice("turns", 1, half), F.array("trie"), lambda path, turn: F.concat(path, F.array(_named(F.element_at(path, -1), turn["key"]))))
    deep = F.size("turns") > half
    named = written(rows.select("*", F.when(deep, names).alias("path")), "trie_cuts")
    upper = named.select("trie", "depth", F.slice("turns", 1, half).alias("turns"), "members", "first")
    lower = named.where(deep).select(F.element_at("path", -1).alias("trie"), (F.col("depth") + half).alias("depth"),
                                     F.slice("turns", half + 1, F.size("turns")).alias("turns"), "members", "first")
    merged = upper.union(lower).groupBy("trie", "depth", "turns").agg(F.sum("members").alias("members"), F.min("first").alias("first"))
    cuts = named.where(deep).select(F.element_at("path", -1).alias("root"), F.slice("path", 2, half).alias("above")).distinct()
    return merged, cuts


def _grafted(totals: DataFrame, cuts: DataFrame) -> DataFrame:
    """``totals`` with those of each lower trie added to all nodes above its root."""
    below = totals.groupBy(F.col("trie").alias("root")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    added = (cuts.join(below, "root").select(F.explode("above").alias("node"), "more_leaves", "more_saved")
             .groupBy("node").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved")))
    more = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]
    kept = [c for c in totals.columns if c not in ("leaves", "saved")]
    return written(totals.join(added, "node", "left").select(*kept, *more), "trie_totals")


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the ids in ``ends(node, conv_id)``, ascending
    and joined by commas. Ids travel in bounded pieces and are digested as they come, so
    very many equal conversations need no more memory than a few."""
    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])

        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece")
    return ordered.select("node", "ids").mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of ``conversations(conv_id,
    turns)``, the empty one included: the trie's nodes.

    ``conv_id`` is the smallest id that starts so and ``parent_conv_id`` that of the node
    one turn shorter (NULL for the root); ``depth`` counts turns and ``n_convs`` the
    conversations that start so. ``n_children`` are the nodes one turn longer, ``n_leaves``
    the childless nodes from here down. ``saved_tokens`` adds up, from here down, the words
    of each node's last turn times the conversations beyond the first that share it.
    ``ends_sha256`` digests the ids of conversations that end here, ascending and joined by
    commas.

    ``turns`` is an array of ``role`` and ``text``; a NULL one is empty, as are NULL roles
    and texts. Rows that share an id count once each, those without an id not at all. No
    conversations give no nodes. Other columns are not read."""
    def key(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.struct(_digest(F.encode(F.concat(F.length(role), F.lit(" "), role, text), "utf-8")).alias("key"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))

    turns = F.coalesce(F.transform("turns", key), F.array().cast("array<struct<key: binary, words: bigint>>"))
    rows = written(conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")), "trie_sequences")
    ends = rows.select("conv_id", F.aggregate("turns", F.lit(_ROOT), lambda node, turn: _named(node, turn["key"])).alias("node"))
    sequences = (rows.where(F.size("turns") > 0).groupBy(F.lit(_ROOT).alias("trie"), F.lit(1).alias("depth"), "turns")
                 .agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first")))

    height, cuts = 1, []
    while height < (rows.agg(F.max(F.size("turns"))).first()[0] or 0):
        height *= 2
    while height > 1:
        height //= 2
        sequences, cut = _cut(sequences, height)
        cuts.append(cut)

    turn = F.col("turns")[0]
    nodes = written(sequences.select(_named(F.col("trie"), turn["key"]).alias("node"), "trie", "depth", "members", "first",
                                     ((F.col("members") - 1) * turn["words"]).alias("saved")), "trie_nodes")
    children = nodes.groupBy(F.col("trie").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    totals = nodes.join(children, "node", "left").withColumn("leaves", F.when(F.col("n_children").isNull(), 1).otherwise(0))
    totals = written(totals, "trie_totals")
    for cut in reversed(cuts):
        totals = _grafted(totals, cut)

    below = totals.where(F.col("depth") == 1).agg(F.count(F.lit(1)), F.coalesce(F.sum("leaves"), F.lit(1)), F.coalesce(F.sum("saved"), F.lit(0))).first()
    root = (rows.agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first")).where("members > 0")
            .select(F.lit(_ROOT).alias("node"), F.lit(None).cast("binary").alias("trie"), F.lit(0).alias("depth"), "members", "first",
                    *(F.lit(value).alias(name) for name, value in zip(("n_children", "leaves", "saved"), below))))
    every = totals.unionByName(root)
    parents = every.where("n_children > 0").select(F.col("node").alias("trie"), F.col("first").alias("parent_conv_id"))
    return (every.join(parents, "trie", "left").join(_end_digests(ends), "node", "left")
            .select(F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", F.col("members").alias("n_convs"),
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("leaves").cast("long").alias("n_leaves"),
                    F.col("saved").cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
