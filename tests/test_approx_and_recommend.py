"""Approximate reports against exact brute force, and the recommender on planted data."""

from __future__ import annotations

import random
import threading

from pyspark.sql import functions as F

from listenlab.plans import approx
from listenlab.sources import tables


def test_approx_track_listeners_within_bound(spark, tables_dir):
    plays = tables.read_listens(spark, tables_dir)
    est = approx.approx_track_listeners(plays)
    exact = plays.where("track_id IS NOT NULL").groupBy("track_id").agg(
        F.count_distinct("user_id").alias("L"), F.count(F.lit(1)).alias("n"))
    bad = est.join(exact, "track_id").where(
        (F.abs(F.col("listeners_est") - F.col("L")) > F.greatest(F.lit(2), 0.1 * F.col("L")))
        | (F.col("plays") != F.col("n")))
    assert bad.count() == 0 and est.count() == exact.count()


def test_approx_quantiles_rank_bound(spark, tables_dir):
    plays = tables.read_listens(spark, tables_dir)
    counts = sorted(r[0] for r in plays.where("user_id IS NOT NULL").groupBy("user_id").count()
                    .select("count").collect())
    n = len(counts)
    for row in approx.approx_plays_per_user_quantiles(plays).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.plays]
        assert any(abs(r - row.quantile * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_top_tracks_bounds(spark, tables_dir):
    plays = tables.read_listens(spark, tables_dir)
    exact = {r.track_id: r.n for r in plays.where("track_id IS NOT NULL").groupBy("track_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = approx.approx_top_tracks(plays.repartition(6)).collect()
    assert len(got) == min(100, len(exact)) and len({r.track_id for r in got}) == len(got)
    assert [r.rank for r in got] == sorted(r.rank for r in got)
    for r in got:
        assert exact[r.track_id] <= r.plays_est <= exact[r.track_id] + 0.001 * total
    hundredth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    listed = {r.track_id for r in got}
    assert all(t in listed for t, c in exact.items() if c > hundredth + 0.001 * total)
