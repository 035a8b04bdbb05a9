"""Even shards by sampled splitters.

Texts are ordered by their hash. A sample of keys, drawn in proportion to size, gives the
quantiles that cut the order into ranges of about equal bytes; a range that the copies of
one text overfill is subdivided by document. Consecutive ranges then fill the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from listenlab.llm.storage import written

#: Ranges for each shard, and sampled keys for each range.
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 40


def _splitters(sized: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that cut the bytes into about ``ranges`` equal parts.

    Each row is drawn once for every full sampling step of its size, and once more with
    the chance that the rest of a step gives it. The sample's expected length is fixed."""
    steps = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    chance = F.xxhash64(F.lit("sample"), "doc_id", "key").bitwiseAND((1 << 52) - 1) / float(1 << 52)
    draws = F.floor(steps + chance).cast("int")
    sample = sized.withColumn("draws", draws).where("draws > 0").select("key", F.explode(F.sequence(F.lit(1), "draws")))
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    return sorted(set(cuts or []))


def shard_by_size(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the row's place in its shard, from 0
    without gaps. Shards hold nearly equal bytes.

    Equal texts share a shard unless a boundary falls in their range because it is
    overfull. NULL texts count as empty. Repeated rows and rows without an id each get a
    slot of their own. Few or very large texts can leave shards empty. Other columns are
    not read."""
    text = F.coalesce("text", F.lit(""))
    sized = written(docs.select("doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
                                F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sized_documents")
    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    cuts = F.array(*map(F.lit, _splitters(sized, total, ranges))).cast("array<bigint>")
    ranged = sized.withColumn("range", F.size(F.filter(cuts, lambda cut: cut < F.col("key"))))

    full = total / ranges
    parts = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
             .select("range", F.when(F.col("bytes") > 2 * full, F.ceil(F.col("bytes") / full)).otherwise(1).cast("int").alias("parts")))
    # There are as many ranges at most as the splitters make, whatever the input's size.
    placed = written(ranged.join(F.broadcast(parts), "range")
                     .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts"), "ranged_documents")

    in_order = Window.orderBy("range", "part")
    before = (F.sum("bytes").over(in_order) - F.col("bytes") / 2) * shards / total
    cells = (placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
             .withColumn("shard", F.least(F.floor(before), F.lit(shards - 1)).cast("int"))
             .withColumn("first_slot", F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows"))
             .select("range", "part", "shard", "first_slot"))
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("doc_id", "key")) - 1
    return (placed.withColumn("place", place).join(F.broadcast(cells), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))
