"""Popular periods of tracks, measured against all listening at the time."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.functions.time import week_end
from listenlab.operators.joins import attach_bounded
from listenlab.plans.trends import weekly_track_counts
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables


def popular_periods(weeks: np.ndarray, plays: np.ndarray, totals: np.ndarray, share: float) -> list[tuple[int, int, int, float]]:
    """``(first week, last week, plays, strength)`` of one track's popular periods.

    ``weeks`` numbers the weeks, in order, in which it was played ``plays`` times, and
    ``totals`` adds up all plays before each week of the log, and after the last one.
    Popular weeks have twice the track's overall ``share``; a period's strength is how much
    better that explains them. Starting one costs the logarithm of the number of weeks. The
    best explanation is found week by week (Viterbi); a week without the track is only ever
    popular between two others."""
    start_cost, absent = math.log(len(totals) - 1), math.log((1 - 2 * share) / (1 - share))
    # Best explanations that end quiet or popular: score, popular weeks (fewer win ties), periods.
    quiet: tuple = (0.0, 0, ())
    popular: tuple = (-math.inf, 0, ())
    last = -1
    for week, heard in zip(weeks.tolist(), plays.tolist()):
        gain = heard * math.log(2) + (totals[week + 1] - totals[week] - heard) * absent
        gap, between = week - last - 1, (totals[week] - totals[last + 1]) * absent
        ended = max(quiet, popular, key=lambda x: (x[0], -x[1]))
        before = ended if gap else quiet
        begun = (before[0] + gain - start_cost, before[1] + 1, (before[2], week, week, heard, gain))
        goes_on = begun
        if popular[2]:
            earlier, first, _, count, strength = popular[2]
            goes_on = (popular[0] + between + gain, popular[1] + gap + 1, (earlier, first, week, count + heard, strength + between + gain))
        quiet, popular, last = ended, max(begun, goes_on, key=lambda x: (x[0], -x[1])), week
    found, chain = [], max(quiet, popular, key=lambda x: (x[0], -x[1]))[2]
    while chain:
        chain, *period = chain
        found.append(tuple(period))
    return found


def track_bursts(plays: DataFrame) -> DataFrame:
    """Start, end (exclusive), plays and strength of every period in which a track was about
    twice as popular as overall. Tracks with half of all plays or more have none.

    A track's row holds one number per week at most, so it stays small."""
    spark = plays.sparkSession
    counts = sinks.write_and_reload(weekly_track_counts(plays).select("week_start", "track_id", "plays"), fresh_path(spark, "weekly_counts"))
    # One row per week of the calendar.
    weeks = counts.groupBy("week_start").agg(F.sum("plays").alias("total")).select(
        "week_start", "total", (F.row_number().over(Window.orderBy("week_start")) - 1).alias("week"))
    series = weeks.orderBy("week").collect()
    totals = np.cumsum([0, *(r.total for r in series)])

    @F.pandas_udf("array<struct<first: int, last: int, plays: long, strength: double>>")
    def periods(numbers: pd.Series, heard: pd.Series) -> pd.Series:
        def of(week: np.ndarray, count: np.ndarray) -> list[dict]:
            order = np.argsort(week)
            share = count.sum() / totals[-1]
            found = popular_periods(week[order], count[order], totals, share) if 2 * share < 1 else []
            return [dict(zip(("first", "last", "plays", "strength"), period)) for period in found]

        return pd.Series([of(w, c) for w, c in zip(numbers, heard)], dtype=object)

    tracks = attach_bounded(counts, weeks.select("week_start", "week"), "week_start").groupBy("track_id").agg(F.collect_list(F.struct("week", "plays")).alias("w"))
    starts = F.array(*(F.lit(r.week_start) for r in series)) if series else F.array().cast("array<date>")
    found = tracks.select("track_id", F.inline(periods("w.week", "w.plays")))
    return found.select("track_id", F.get(starts, F.col("first")).alias("burst_start"), week_end(F.get(starts, F.col("last"))).alias("burst_end"), "plays", "strength")


def track_bursts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`track_bursts` over the log in ``tables_dir``."""
    return track_bursts(tables.read_listens(spark, tables_dir))
