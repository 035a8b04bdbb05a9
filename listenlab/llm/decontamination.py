"""Finds benchmark passages in training documents, word substitutions included.

Spaced seeds: a mask picks some word positions of a short span and ignores the others, so
a replaced word at an ignored position leaves the hash as it is. Documents and benchmark
meet on equal hashes, and each hit is verified by counting equal words in every passage
around it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm.storage import measured, written

#: Word positions that each mask hashes. For every 8 to 24 words with up to a fifth of them
#: replaced, wherever those are, one of the two masks still matches.
MASKS = ((0, 1, 4, 6), (0, 2, 3, 4, 5))

#: The same for items too short for those. They count only as they stand, so one will do.
SHORT_MASKS = ((0, 1, 2, 4),)

#: Most seeds of a benchmark whose surroundings are copied to every executor; a row takes
#: about 500 bytes.
COPIED_SEEDS = 50_000

#: Bits of the table that tells which seeds a larger benchmark may have: 4 MB, in words of 64.
FILTER_BITS = 25


def _word_hashes(text: str) -> Column:
    """Hashes of the text's words: lower-cased runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: str, masks: tuple[tuple[int, ...], ...]) -> Column:
    """For each mask in turn, one hash for each word; at the end of a text it has fewer
    words, which verification sorts out."""
    places = F.sequence(F.lit(0), F.size(words) - 1)

    def under(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(places, lambda i: F.xxhash64(F.lit(number), *(F.get(words, i + step) for step in mask)))

    return F.concat(*(under(number, mask) for number, mask in enumerate(masks)))


def _surroundings(items: DataFrame, passage_words: int, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """A row for each seed of the items: ``near``, the words of all passages that hold the
    seed's first word, ``before``, how many of them precede it, and the passages' ``length``."""
    n = F.size("words")
    length, at = F.least(n, F.lit(passage_words)), F.col("item_at") % n
    before = F.least(at, length - 1)
    return (items.select("item_id", "words", F.posexplode_outer(_seeds("words", masks)).alias("item_at", "seed"))
            .select("item_id", "item_at", "seed", F.slice("words", at - before + 1, before + length).alias("near"), before.alias("before"), length.alias("length")))


def _filter_place(seed: str) -> tuple[Column, Column]:
    """The word of the filter table that a seed falls into, and its bit there."""
    place = F.shiftrightunsigned(seed, 64 - FILTER_BITS)
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))


def _hits(hashed: DataFrame, index: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """The words of each document beside the surroundings of every seed that it shares with a
    benchmark of any size.

    A table of fixed size drops nearly all seeds that the benchmark doesn't have, so few of
    them are shuffled; the words are fetched for the documents that are left."""
    word, bit = _filter_place("seed")
    known = index.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    seeds = hashed.select("doc_id", _seeds("words", masks).alias("seeds")).select("doc_id", F.posexplode_outer("seeds").alias("at", "seed"))
    possible = seeds.withColumns({"word": word, "bit": bit}).join(F.broadcast(known), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    shared = written(possible.select("doc_id", "at", "seed").join(index, "seed").drop("seed", "item_at"), "shared_seeds")
    return hashed.join(shared, "doc_id")


def _overlaps(hashed: DataFrame, items: DataFrame, masks: tuple[tuple[int, ...], ...], min_share: float, passage_words: int) -> DataFrame:
    """Documents and items that share a seed and hold a passage with ``min_share`` equal words."""
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    index = _surroundings(items, passage_words, masks)
    # The outer form of explode keeps Spark from moving these array functions into the scan's
    # filter or the join, where they'd run per word. The share is tested right behind one, so
    # that only passages which count are sorted for grouping, not every shared seed.
    if total * len(masks) <= COPIED_SEEDS:
        probes = hashed.select("doc_id", "words", _seeds("words", masks).alias("seeds")).select("doc_id", "words", F.posexplode_outer("seeds").alias("at", "seed"))
        hits = probes.join(F.broadcast(index.drop("item_at")), "seed")
    else:
        hits = _hits(hashed, written(index, "benchmark_seeds"), masks)

    def equal(start: Column | int, length: Column) -> Column:
        return F.size(F.filter(F.sequence(F.lit(0) + start, start + length - 1), lambda i: F.get("words", F.col("first") + i) == F.get("near", i)))

    # Passages are compared one by one only where all words around the hit hold enough equal ones.
    starts = F.sequence(F.lit(0), F.size("near") - F.col("length"))
    passages = F.transform(starts, lambda s: F.struct((equal(s, F.col("length")) / F.col("length")).alias("share"), (-F.col("first") - s).alias("early")))
    best_near = F.when(equal(0, F.size("near")) / F.col("length") >= min_share, F.array_max(passages))
    return (hits.select("doc_id", "item_id", "words", "near", "length", (F.col("at") % F.size("words") - F.col("before")).alias("first"))
            .select("doc_id", "item_id", F.explode_outer(F.array(best_near)).alias("best"))
            .where(F.col("best.share") >= min_share)
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.early")).alias("first_word")))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8, passage_words: int = 24, min_words: int = 8) -> DataFrame:
    """One row for each document and benchmark item that overlap: ``doc_id``, ``item_id``,
    ``share`` of the best passage's words that the document holds in place, and
    ``first_word``, where that passage starts among the document's words.

    A passage is a whole item or, of longer ones, any ``passage_words`` words in a row,
    wherever they start; it counts from ``min_share`` equal words on. Case and punctuation
    don't matter. Items under ``min_words`` words count only word for word, and those
    under five are no evidence and are not searched. Of items that share an id, each is
    searched and the best passage reported. NULL texts have no words, rows without an id
    are left out, repeated rows report once, and clean documents have no row. Other
    columns are not read.

    What each executor holds doesn't grow with the benchmark, nor does the number of passes
    over the documents: one for small benchmarks, two for all others, and as many again if
    there are items under ``min_words`` words."""
    shortest = 1 + max(max(mask) for mask in SHORT_MASKS)
    items = benchmark.where("item_id is not null").select("item_id", _word_hashes("text").alias("words")).where(F.size("words") >= shortest)
    items = written(items, "benchmark_items")
    hashed = docs.where("doc_id is not null and text is not null").select("doc_id", _word_hashes("text").alias("words"))
    found = _overlaps(hashed, items.where(F.size("words") >= min_words), MASKS, min_share, passage_words)
    short = items.where(F.size("words") < min_words)
    if short.isEmpty():
        return found
    exact = found.union(_overlaps(hashed, short, SHORT_MASKS, 1.0, passage_words))
    best = F.max(F.struct("share", (-F.col("first_word")).alias("early"))).alias("best")
    return exact.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.share", (-F.col("best.early")).alias("first_word"))


#: Masks by the least and most words of the items that they find with up to a fifth of the
#: words replaced, which is none below five words; 8 stands for all longer items too.
ITEM_MASKS = (((1, 1), (0,)), ((2, 2), (0, 1)), ((3, 3), (0, 1, 2)), ((4, 4), (0, 1, 2, 3)),
              ((5, 7), (0, 1, 3)), ((5, 7), (0, 2, 3)), *(((8, 8), mask) for mask in MASKS))


def held_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds as a whole: ``doc_id``,
    ``item_id`` and ``share``, the item's words that the document has in place, 0.8 or more.

    The item's words lie beside the document's, from any word on; words that stick out at
    either end are not in place. Words are runs of letters, marks and digits, whatever their
    case. Items of any length count. NULL texts and texts without words have no rows, nor do
    rows without an id; of rows that share an id the best share is given. Other columns are
    not read.

    Every long item that is in place to four fifths has a part of 8 to 24 words that is, so
    the masks of ``contaminated`` find it."""
    def hashed(text: str) -> Column:
        words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+"), "")
        return F.transform(words, lambda w: F.xxhash64(w))

    items = benchmark.where("item_id is not null and text is not null").select("item_id", hashed("text").alias("item")).where(F.size("item") > 0)
    items = written(items.distinct().withColumn("item_key", F.xxhash64("item")), "benchmark_items")
    n, n_words = F.size("item"), F.size("words")
    capped = F.least(n, F.lit(8))  # longer items share their masks
    lengths = items.agg(F.collect_set(capped)).first()[0] or [8]
    used = [(low, high, mask) for (low, high), mask in ITEM_MASKS if any(low <= x <= high for x in lengths)]
    masks = tuple(mask for *_, mask in used)

    number, before = F.floor(F.col("at") / n), F.col("at") % n
    fits = [(number == i) & capped.between(low, high) & (before + max(mask) < n) for i, (low, high, mask) in enumerate(used)]
    index = (items.select("item_key", "item", F.posexplode_outer(_seeds("item", masks)).alias("at", "seed"))
             .where(reduce(or_, fits)).select("seed", "item_key", before.alias("before")).distinct())
    index = written(index, "benchmark_seeds")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", hashed("text").alias("words"))
    if index.count() <= COPIED_SEEDS:
        seeds = texts.select("doc_id", "words", _seeds("words", masks).alias("seeds")).select("doc_id", "words", F.posexplode_outer("seeds").alias("at", "seed"))
        hits = seeds.join(F.broadcast(index), "seed")
    else:
        hits = _hits(texts, index, masks)

    first = F.col("at") % n_words - F.col("before")
    in_place = F.size(F.filter(F.transform("item", lambda w, i: w == F.get("words", F.col("first") + i)), lambda same: same))
    return (hits.select("doc_id", "words", "item_key", first.alias("first"))
            .join(measured(items, 8 * n + 32), "item_key")
            .select("doc_id", "item_id", (in_place / n).alias("share"))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")).where("share >= 0.8"))


#: The items that ``held_items`` finds, by counting equal words at every position.
HELD_ITEMS_SQL = r"""
WITH doc_words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS at
  FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS words FROM documents)
), item_words AS (
  SELECT item, item_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS at
  FROM (SELECT row_number() OVER () AS item, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+') AS words FROM benchmark)
), beside AS (
  SELECT doc_id, item_id, count(*) / n AS share
  FROM doc_words d JOIN item_words i USING (word)
  GROUP BY doc_id, item_id, item, n, d.at - i.at
)
SELECT doc_id, item_id, max(share) AS share FROM beside GROUP BY doc_id, item_id HAVING max(share) >= 0.8
"""


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. Rows without
    an id stay."""
    leaks = written(contaminated(docs, benchmark, **options).select("doc_id").distinct(), "contaminated")
    return docs.join(measured(leaks, 16), "doc_id", "left_anti").select(*docs.columns)
