"""Approximate reports from mergeable, bounded-size summaries.

* Distinct listeners use DataSketches HLL sketches (``hll_sketch_agg``): a few KB per
  group at most, small lists for small groups, merged map-side before the shuffle.
  ``lgConfigK=12`` gives a relative standard error of about 1.6%.
* Quantiles of plays per listener use ``percentile_approx`` (a mergeable quantile
  summary) with rank error 1/accuracy.
* Heavy hitters use a frequent-items summary of fixed size (``approx_top_k``), whose best
  candidates are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.operators.aggregates import count_rows, not_null, top_k
from listenlab.plans.trends import with_day
from listenlab.sources import tables

HLL_LG_K = 12
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Counters of the heavy-hitter summary, and how many of its best tracks are recounted.
TRACKED_ITEMS = 16_384
CANDIDATES = 2_000
TOP_K = 100


def distinct_estimate(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long")


def approx_track_listeners(plays: DataFrame) -> DataFrame:
    """Per track: estimated distinct listeners and exact plays."""
    return not_null(plays, "track_id").groupBy("track_id").agg(
        distinct_estimate("user_id").alias("listeners_est"), F.count(F.lit(1)).alias("plays"))


def approx_daily_listeners(plays: DataFrame) -> DataFrame:
    """Per calendar day: estimated distinct listeners and exact plays."""
    return with_day(plays).groupBy("day").agg(
        distinct_estimate("user_id").alias("listeners_est"), F.count(F.lit(1)).alias("plays"))


def approx_plays_per_user_quantiles(plays: DataFrame, quantiles: Sequence[float] = QUANTILES,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile: an actual per-listener play count near that rank."""
    per_user = count_rows(not_null(plays, "user_id"), "user_id")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = per_user.agg(F.percentile_approx("plays", qs, accuracy).alias("_v"))
    rows = F.transform(qs, lambda q, i: F.struct(q.alias("quantile"), F.get(F.col("_v"), i).alias("plays")))
    return summary.select(F.inline(rows)).select("quantile", F.col("plays").cast("long"))


def approx_top_tracks(plays: DataFrame, k: int = TOP_K, candidates: int = CANDIDATES,
                      tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The k most played tracks among the candidates of a bounded summary, counted exactly.

    The summary keeps ``tracked`` counters whatever the number of tracks, and misses a
    count by at most 3.5 / ``tracked`` of all plays. Its best ``candidates`` are counted
    exactly through a broadcast semi-join, whose build side has as many rows at most."""
    rows = not_null(plays, "track_id").select("track_id")
    best = (rows.agg(F.expr(f"approx_top_k(track_id, {candidates}, {tracked})").alias("top"))
            .select(F.explode("top.item").alias("track_id")))
    exact = count_rows(rows.join(F.broadcast(best), "track_id", "left_semi"), "track_id", "plays_est")
    order = [F.col("plays_est").desc(), F.col("track_id").asc()]
    ranked = top_k(exact, order, k)
    # Numbering k rows in one task.
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "track_id", "plays_est")


# Runners --------------------------------------------------------------------------------

def approx_track_listeners_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_track_listeners` over the tables in ``tables_dir``."""
    return approx_track_listeners(tables.read_listens(spark, tables_dir))


def approx_daily_listeners_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_daily_listeners` over the tables in ``tables_dir``."""
    return approx_daily_listeners(tables.read_listens(spark, tables_dir))


def approx_plays_per_user_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_plays_per_user_quantiles` over the tables in ``tables_dir``."""
    return approx_plays_per_user_quantiles(tables.read_listens(spark, tables_dir))


def approx_top_tracks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`approx_top_tracks` over the tables in ``tables_dir``."""
    return approx_top_tracks(tables.read_listens(spark, tables_dir))
