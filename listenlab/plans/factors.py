"""What the recommendation model's track factors give besides recommendations: tracks that
are alike, and recommendations for listeners that the model was not trained on."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.operators.aggregates import not_null, top_n_per_group
from listenlab.operators.scores import BLOCK_ROWS, length, products
from listenlab.plans import recommend
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

TOP_N = 10
# Tracks of a cell on average, most cells, and how many cells are searched for each track.
CELL_TRACKS = 1_000
MOST_CELLS = 1 << 16
CELLS_SEARCHED = 12
# Of more tracks than that whose factors point the same way, the first by id stand for all.
SAME_DIRECTION = 1_000


def _best(values: np.ndarray, size: int) -> np.ndarray:
    """Columns of each row's largest values, the first ones among equals."""
    if size < values.shape[1]:
        # Only the values kept are sorted: those above the last place, then the first at it.
        last = np.partition(values, -size, axis=1)[:, -size, None]
        kept, level = values > last, values == last
        free = size - kept.sum(axis=1)
        tied = level.sum(axis=1) > free
        level[tied] &= np.cumsum(level[tied], axis=1) <= free[tied, None]
        columns = np.nonzero(kept | level)[1].reshape(-1, size)
        return np.take_along_axis(columns, np.argsort(-np.take_along_axis(values, columns, axis=1), axis=1, kind="stable"), axis=1)
    return np.argsort(-values, axis=1, kind="stable")


def nearest_tracks(factors: DataFrame, size: int = TOP_N, cells_searched: int = CELLS_SEARCHED, cell_tracks: int = CELL_TRACKS) -> DataFrame:
    """For each track of ``factors(track_id, features)`` the ``size`` tracks with the highest
    cosine similarity, found without comparing all of them.

    Some tracks, drawn by a hash, are the centres of cells; every track lies in the cell of
    the centre most like it and is compared with those in the ``cells_searched`` cells
    nearest to it. So a few neighbours across a far border are missed, and up to
    ``cells_searched * cell_tracks`` tracks none. Tracks without any factor take no part."""
    spark = factors.sparkSession
    units = factors.select("track_id", "features", length("features").alias("length")).where("length > 0")
    units = sinks.write_and_reload(units.select("track_id", F.transform("features", lambda x: x.cast("double") / F.col("length")).alias("unit")),
                                   fresh_path(spark, "track_directions"))
    cells = min(MOST_CELLS, math.ceil(units.count() / cell_tracks))
    centres = np.array([r.unit for r in units.orderBy(F.xxhash64("track_id")).limit(cells).collect()])

    @F.pandas_udf("array<int>")
    def nearest_cells(unit: pd.Series) -> pd.Series:
        rows = [_best(np.stack(unit[i : i + 256]) @ centres.T, cells_searched) for i in range(0, len(unit), 256)]
        return pd.Series([cell for block in rows for cell in block], dtype=object)

    placed = sinks.write_and_reload(units.withColumn("cells", nearest_cells("unit")), fresh_path(spark, "track_cells"))
    direction = F.xxhash64(F.transform("unit", lambda x: F.round(x, 6)))
    members = top_n_per_group(placed.select("track_id", "unit", F.col("cells")[0].alias("cell"), direction.alias("direction")), "direction", [F.col("track_id")], SAME_DIRECTION)
    queries = placed.select("track_id", "unit", F.explode("cells").alias("cell"))
    # One row per cell. What is looked up in a crowded cell is dealt over several tasks.
    parts = queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (BLOCK_ROWS * 4)).alias("parts"))
    queries = queries.join(F.broadcast(parts), "cell").select("cell", F.pmod(F.xxhash64("track_id"), "parts").alias("part"), "track_id", "unit")
    members = members.join(F.broadcast(parts), "cell").select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                                                     F.col("track_id").alias("stored_id"), F.col("unit").alias("stored_unit"))

    def compare(looked_up: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(looked_up):
            stored = stored.sort_values("stored_id")
            ids, units = stored.stored_id.to_numpy(), np.stack(stored.stored_unit)
            place = {track: i for i, track in enumerate(ids)}
            for start in range(0, len(looked_up), 256):
                block = looked_up.iloc[start : start + 256]
                values = products(np.stack(block.unit), units)
                for row, track in enumerate(block.track_id):
                    if track in place:
                        values[row, place[track]] = -np.inf
                best = _best(values, size)
                found.append(pd.DataFrame({"track_id": np.repeat(block.track_id.to_numpy(), best.shape[1]), "similar_track_id": ids[best.ravel()],
                                           "similarity": np.take_along_axis(values, best, axis=1).ravel()}))
        out = pd.concat(found) if found else pd.DataFrame(columns=["track_id", "similar_track_id", "similarity"])
        return out[out.similarity > -np.inf]

    pairs = queries.groupBy("cell", "part").cogroup(members.groupBy("cell", "part")).applyInPandas(compare, "track_id string, similar_track_id string, similarity double")
    return top_n_per_group(pairs, "track_id", [F.col("similarity").desc(), F.col("similar_track_id").asc()], size).select(
        "track_id", "rank", "similar_track_id", "similarity")


def listener_factors(plays: DataFrame, factors: DataFrame, reg_param: float, alpha: float = recommend.ALPHA) -> DataFrame:
    """``(user_id, features)`` of the listeners in ``plays(user_id, track_id, plays)``: what
    training would give them with the tracks' factors left as they are.

    That is the solution of one small system of linear equations for each listener. Its sums
    are combined aggregates, so the heaviest listener is no more work for a task than any."""
    size = recommend.RANK
    cells = [(i, j) for i in range(size) for j in range(i + 1)]

    def product(i: int, j: int) -> Column:
        return F.col("features")[i].cast("double") * F.col("features")[j]

    common = np.zeros((size, size))
    for (i, j), value in zip(cells, factors.agg(*(F.sum(product(i, j)) for i, j in cells)).first()):
        common[i, j] = common[j, i] = value or 0.0
    weight = alpha * F.col("plays")
    sums = plays.join(factors, "track_id").groupBy("user_id").agg(
        F.array(*(F.sum(weight * product(i, j)) for i, j in cells)).alias("own"),
        F.array(*(F.sum((1 + weight) * F.col("features")[i]) for i in range(size))).alias("wanted"), F.count(F.lit(1)).alias("tracks"))

    @F.pandas_udf("array<double>")
    def solved(own: pd.Series, wanted: pd.Series, tracks: pd.Series) -> pd.Series:
        system = np.tile(common, (len(own), 1, 1))
        for (i, j), values in zip(cells, np.stack(own).T):
            system[:, i, j] += values
            if i != j:
                system[:, j, i] += values
        system += reg_param * tracks.to_numpy()[:, None, None] * np.eye(size)
        # Sums may differ in their last digits by the order of rows; listeners who played
        # the same should still get the same.
        found = np.linalg.solve(system, np.stack(wanted)[:, :, None])[:, :, 0].astype(np.float32)
        return pd.Series(list(found.astype(float)), dtype=object)

    return sums.select("user_id", solved("own", "wanted", "tracks").alias("features"))


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Bounded arrays of rows, to be compared block by block."""
    blocks = 1 + rows.count() // BLOCK_ROWS
    return rows.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(key, "features")).alias("rows")).select(F.col("rows").alias(f"{key}s"))


def best_tracks(listeners: DataFrame, factors: DataFrame, size: int = TOP_N) -> DataFrame:
    """The ``size`` tracks with the highest rating for each of ``listeners(user_id,
    features)``. As in the model's own recommendations, every rating is worked out, in blocks
    of listeners and tracks."""
    @F.pandas_udf("array<struct<user_id: string, track_id: string, rating: float>>")
    def rated(users: pd.Series, user_factors: pd.Series, tracks: pd.Series, track_factors: pd.Series) -> pd.Series:
        out = []
        for names, given, ids, known in zip(users, user_factors, tracks, track_factors):
            known, found = np.stack(known).astype(float), []
            for start in range(0, len(names), 256):
                values = products(np.stack(given[start : start + 256]).astype(float), known).astype(np.float32)
                found += [{"user_id": name, "track_id": ids[i], "rating": row[i]} for name, row, best in zip(names[start : start + 256], values, _best(values, size)) for i in best]
            out.append(found)
        return pd.Series(out, dtype=object)

    blocks = _in_blocks(listeners, "user_id").crossJoin(_in_blocks(factors, "track_id"))
    ratings = blocks.select(F.inline(rated("user_ids.user_id", "user_ids.features", "track_ids.track_id", "track_ids.features")))
    return top_n_per_group(ratings, "user_id", [F.col("rating").desc(), F.col("track_id").asc()], size).select("user_id", "rank", "track_id", "rating")


# Runs -----------------------------------------------------------------------------------

def _trained(spark: SparkSession, tables_dir: str, base: str) -> tuple[recommend.PreparedData, DataFrame, float]:
    """The data and the track factors of the model that recommendations come from, with its
    regularisation. The factors are written under ``base``."""
    data = recommend.PreparedData(spark, tables_dir, f"{base}/data")
    settings, model = recommend.tune_grid(data.train, recommend.DEFAULT_GRID)
    factors = model.itemFactors.join(data.tracks, F.col("id") == F.col("track_index")).select("track_id", "features")
    return data, sinks.write_and_reload(factors, f"{base}/track_factors"), settings.where("best").first().reg_param


def nearest_tracks_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the recommendation model, write its track factors and list each track's nearest."""
    return nearest_tracks(_trained(spark, tables_dir, out_path or fresh_path(spark, "nearest_tracks"))[1])


def new_listener_recommendations_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Fit the recommendation model, write its track factors, and list ten tracks for every
    listener who played a trained track but was not trained on."""
    base = out_path or fresh_path(spark, "new_listener_recommendations")
    data, factors, reg_param = _trained(spark, tables_dir, base)
    trained = data.train.select("user_index").distinct().join(data.users, "user_index").select("user_id")
    plays = not_null(recommend.user_track_plays(tables.read_listens(spark, tables_dir)), "user_id").join(trained, "user_id", "left_anti")
    listeners = sinks.write_and_reload(listener_factors(plays, factors, reg_param), f"{base}/new_listeners")
    return best_tracks(listeners, factors)
