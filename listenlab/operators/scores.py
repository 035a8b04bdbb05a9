"""Scores of a factor model: which tracks rate highest for a listener, without rating them all.

A rating is the dot product of a listener's and a track's factors, so it is never above the
product of their lengths. Tracks lie on shelves by length. Once a listener has a least rating
of interest, only shelves long enough to reach it are searched; few tracks are long."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlab.operators.aggregates import count_rows, deal_out
from listenlab.session import fresh_path
from listenlab.sources.sinks import write_and_reload

# Rows of factors that one task compares at once.
BLOCK_ROWS = 4_096
# The longest tracks, which every listener is compared with, and the shelves for each doubling of length.
LEADING_TRACKS = 4_096
SHELVES = 8


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All dot products of the rows of two matrices, each added up in the same order, so that
    equal rows give equal products."""
    out = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        out += a[:, i, None] * b[None, :, i]
    return out


def length(features: str) -> Column:
    return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _least_ratings(users: DataFrame, tracks: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """``users`` with ``least``: the rating of their ``size``-th best track that is not in
    ``known(user_index, track_index)``, among the longest tracks."""
    leading = tracks.orderBy(F.col("length").desc(), "track_index").limit(LEADING_TRACKS).select("track_index", "features").collect()
    matrix = np.array([r.features for r in leading], float)
    columns = users.sparkSession.createDataFrame([(r.track_index, i) for i, r in enumerate(leading)], "track_index int, place int")
    passed = known.join(F.broadcast(columns), "track_index").groupBy("user_index").agg(F.collect_set("place").alias("passed"))

    @F.pandas_udf("double")
    def least(features: pd.Series, passed: pd.Series) -> pd.Series:
        out = np.full(len(features), -np.inf)
        for start in range(0, len(features) if len(matrix) >= size else 0, 256):
            values = products(np.stack(features.iloc[start : start + 256]).astype(float), matrix)
            for row, places in enumerate(passed.iloc[start : start + 256]):
                values[row, places] = -np.inf
            out[start : start + 256] = np.partition(values, -size, axis=1)[:, -size]
        return pd.Series(out)

    passed_or_none = F.coalesce("passed", F.array().cast("array<int>"))
    return users.join(passed, "user_index", "left").select("user_index", "features", "length", least("features", passed_or_none).alias("least"))


def best_unknown_tracks(users: DataFrame, tracks: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """``(user_index, track_index, rating)`` of each listener's best tracks, deep enough to hold
    the ``size`` best that are not in ``known(user_index, track_index)``.

    ``users(user_index, features)`` and ``tracks(track_index, features)`` are a model's factors.
    The result is exact, and besides the known tracks it holds little more than the lists."""
    spark = users.sparkSession
    tracks = write_and_reload(tracks.select("track_index", "features", length("features").alias("length")), fresh_path(spark, "track_lengths"))
    users = write_and_reload(_least_ratings(users.withColumn("length", length("features")), tracks, known, size), fresh_path(spark, "least_ratings"))

    # Factors are 32-bit numbers, so there are some hundreds of shelves at most.
    shelf = F.when(F.col("length") > 0, F.floor(F.log2("length") * SHELVES)).otherwise(-10_000).cast("int")
    tracks = tracks.withColumn("shelf", shelf)
    shelves = tracks.groupBy("shelf").agg(F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    # A little more than the bound, for rounding.
    searched = users.join(F.broadcast(shelves.select("shelf", "longest")), F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least")).drop("longest", "length")
    groups = count_rows(searched, "shelf", "n").select("shelf", F.ceil(F.col("n") / BLOCK_ROWS).alias("groups"))

    listeners = searched.join(F.broadcast(groups), "shelf").groupBy("shelf", F.pmod(F.xxhash64("user_index"), "groups").alias("group")).agg(
        F.collect_list(F.struct("user_index", "features", "least")).alias("listeners"))
    stored = (tracks.join(F.broadcast(shelves.select("shelf", "blocks")), "shelf").groupBy("shelf", F.pmod(F.xxhash64("track_index"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("track_index", "features")).alias("tracks")).join(F.broadcast(groups), "shelf")
              .select("shelf", "tracks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group")))

    def rated(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                ids, known = np.array(row.track_ids), np.stack(row.track_features).astype(float)
                for start in range(0, len(row.user_ids), 256):
                    some = slice(start, start + 256)
                    values = products(np.stack(row.user_features[some]).astype(float), known)
                    user, track = np.nonzero(values >= np.array(row.least[some])[:, None])
                    yield pd.DataFrame({"user_index": np.array(row.user_ids[some])[user], "track_index": ids[track], "rating": values[user, track]})

    # Comparing is the work here, not the bytes, so the groups stay dealt over many tasks.
    blocks = deal_out(listeners, "shelf", "group").join(deal_out(stored, "shelf", "group"), ["shelf", "group"]).select(
        F.col("listeners.user_index").alias("user_ids"), F.col("listeners.features").alias("user_features"), F.col("listeners.least").alias("least"),
        F.col("tracks.track_index").alias("track_ids"), F.col("tracks.features").alias("track_features"))
    return blocks.mapInPandas(rated, "user_index int, track_index int, rating double")
