"""Rejects documents whose text statistics are outliers for their language and source.

The normal range of each language and source is a minimum-covariance-determinant
estimate: the mean and covariance of the half of its texts whose covariance has the
smallest determinant, refined by all texts that lie near it. Junk doesn't widen that range, however much of it there is up to
half. Equal texts count once, so copies don't narrow it either. A document is rejected by
its Mahalanobis distance from the mean.

Only aggregates meet the data: each step reads the written statistics and gives one small
row for each group.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from listenlab.llm import storage
from listenlab.llm.storage import written

#: The transformed statistics, and the least standard deviation that each is taken to
#: have. Most texts have no symbols and no repeats, so their spread alone would be zero.
STATISTICS = ("log_words", "log_word_length", "symbol_share", "repeat_share")
LEAST_SPREAD = (0.25, 0.05, 0.05, 0.08)

CORE = 0.5  # share of a group's texts that the estimate rests on
NORMAL = 0.975  # share of normal texts within the distance that the final estimate takes in
STEPS = 3  # concentration steps from each start
GROUP_BYTES = 400  # of both estimates of a group, at most
MIN_GROUP = 60  # different texts from which on a group has an estimate of its own

_SPACE = " \t\n\x0b\f\r"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in runs of three that occur again in the text, the first
    time included). Words are runs without ASCII white space; a NULL text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    hashed = F.transform(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))
    base = docs.select("*", F.struct(hashed.alias("words"), lines.alias("lines")).alias("_parts"),
                       F.length(F.translate(text, _SPACE, "")).alias("word_chars"),
                       (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"))
    words = F.col("_parts.words")
    runs = F.when(F.size(words) > 2, F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                                                 lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    base = base.select("*", runs.alias("_hashes"))
    # Only texts in which a run occurs again are sorted to find where.
    placed = F.sort_array(F.transform("_hashes", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    base = base.select("*", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed).alias("_runs"))
    again = F.filter("_runs", lambda x, i: (x["run"] == F.get("_runs", i - 1)["run"]) | (x["run"] == F.get("_runs", i + 1)["run"]))
    covered = F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return base.select(*docs.columns, F.size(words).cast("long").alias("n_words"), F.col("word_chars").cast("long"), F.col("n_symbols").cast("long"),
                       (F.size("_parts.lines") - F.size(F.array_distinct("_parts.lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"))


def _vector() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), F.log((F.col("word_chars") + 1) / (words + 1)),
            F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 1)), F.sqrt(F.col("n_repeat_words") / words)]


def _normal_distance(share: float, degrees: int) -> float:
    """The squared distance within which ``share`` of normal vectors of even dimension lie."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _normal_share(middle, degrees) < share else (low, middle)
    return low


def _normal_share(distance: float, degrees: int) -> float:
    return 1 - math.exp(-distance / 2) * sum((distance / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _estimate(rows: DataFrame, keys: list[str], share: float = CORE) -> DataFrame:
    """Mean and covariance of each group, the latter as its Cholesky factor, with the
    logarithm of its determinant. ``rows`` are the nearest ``share`` of normal texts,
    whose covariance is smaller than that of all by a known factor; the least spread is
    added to that of all."""
    n = len(STATISTICS)
    shrunk = _normal_share(_normal_distance(share, n), n + 2) / share
    moments = rows.groupBy(*keys).agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)),
                                      *(F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)))
    for j in range(n):
        for i in range(j, n):
            rest = F.col(f"c{i}{j}") / shrunk + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    size = sum((F.log(f"l{i}{i}") for i in range(n)), F.lit(0.0))
    return moments.select(*keys, *(f"m{i}" for i in range(n)), *(f"l{i}{j}" for i in range(n) for j in range(i + 1)), size.alias("log_det"))


def _distance(rows: DataFrame, estimates: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from their estimate."""
    found, kept = rows.join(estimates, keys, how), rows.columns
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        found = found.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    return found.select(*kept, sum((F.col(f"y{i}") ** 2 for i in range(len(STATISTICS))), F.lit(0.0)).alias("distance"))


def _core(rows: DataFrame, keys: list[str], side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of each group whose distance is among the smallest ``CORE`` share. ``side``
    marks tables of a row or two for each group for their join."""
    limits = rows.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
    return rows.join(side(limits), keys).where(F.col("distance") <= F.col("limit")).drop("limit", "distance")


def normal_ranges(vectors: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``stratum`` of ``vectors``.

    Two starts, the documents nearest to the median in all statistics and those nearest in
    word length and symbols alone, are concentrated step by step: estimate, keep the
    nearest ones, repeat. The smaller determinant wins, and all texts within its normal
    distance give the final estimate, which half of them would give less exactly."""
    keys = ["stratum", "start"]
    middle = vectors.groupBy("stratum").agg(*(F.percentile_approx(x, 0.5, 10_000).alias(f"m{i}") for i, x in enumerate(STATISTICS)))
    middle = written(middle, "statistic_medians")
    # Groups are few beside their texts, which then needn't be shuffled to meet them.
    side = F.broadcast if middle.count() * GROUP_BYTES <= storage.BROADCAST_BYTES else lambda table: table
    scaled = [F.abs(F.col(x) - F.col(f"m{i}")) / s for i, (x, s) in enumerate(zip(STATISTICS, LEAST_SPREAD))]
    starts = F.explode(F.array(F.struct(F.lit(0).alias("start"), sum(scaled[1:], scaled[0]).alias("distance")),
                               F.struct(F.lit(1).alias("start"), (scaled[1] + scaled[2]).alias("distance"))))
    both = vectors.join(side(middle), "stratum").select("stratum", *STATISTICS, starts.alias("s")).select("stratum", "s.start", *STATISTICS, "s.distance")
    estimates = written(_estimate(_core(both, keys, side), keys), "normal_ranges")
    doubled = vectors.select("stratum", *STATISTICS, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))
    for _ in range(STEPS):
        estimates = written(_estimate(_core(_distance(doubled, side(estimates), keys), keys, side), keys), "normal_ranges")
    columns = [c for c in estimates.columns if c not in keys]
    best = estimates.groupBy("stratum").agg(F.min_by(F.struct(*columns), "log_det").alias("best")).select("stratum", "best.*")
    near = _distance(vectors, side(best), ["stratum"]).where(F.col("distance") <= _normal_distance(NORMAL, len(STATISTICS)))
    return written(_estimate(near, ["stratum"], NORMAL), "normal_ranges")


def flag_outliers(docs: DataFrame, normal_share: float = 1 - 1e-5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts of ``text_statistics``,
    ``distance`` (squared, in units of the normal range) and ``outlier``.

    Normal documents are outliers with a chance of one in 100,000, were they normally
    distributed. Languages and sources with fewer than ``MIN_GROUP`` different texts are judged
    together with the other small groups of their language, then with all that remain;
    if even those are too few, nothing is an outlier and the distance is NULL. NULL is a
    language and a source like any other, and a NULL text has no words. Repeated rows
    count and report once each. Other columns are not read."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = text_statistics(docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("text_hash"))).drop("text")
    measured = written(measured.select("*", *(x.alias(name) for x, name in zip(_vector(), STATISTICS))), "text_statistics")

    language = F.to_json(F.struct("lang"))
    sizes = measured.groupBy("lang", "source").agg(F.count_distinct("text_hash").alias("n"))
    sizes = sizes.withColumn("stratum", F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct("lang", "source"))))
    small = sizes.where("stratum is null").groupBy("lang").agg(F.sum("n").alias("all_n"))
    strata = written(sizes.join(small.withColumnRenamed("lang", "small_lang"), F.col("lang").eqNullSafe(F.col("small_lang")), "left")
                     .select(F.col("lang").alias("l"), F.col("source").alias("s"),
                             F.coalesce("stratum", F.when(F.col("all_n") >= MIN_GROUP, language), F.lit("rest")).alias("stratum"), "n"), "strata")
    rows = measured.join(strata.drop("n"), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    known = strata.groupBy("stratum").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_GROUP).select("stratum")
    vectors = written(rows.join(known, "stratum").select("stratum", "text_hash", *STATISTICS).distinct().drop("text_hash"), "statistic_vectors")

    limit = _normal_distance(normal_share, len(STATISTICS))
    judged = _distance(rows.select("doc_id", "stratum", *counts, *STATISTICS), storage.measured(normal_ranges(vectors), GROUP_BYTES), ["stratum"], "left")
    return judged.select("doc_id", *counts, "distance", F.coalesce(F.col("distance") > limit, F.lit(False)).alias("outlier"))
