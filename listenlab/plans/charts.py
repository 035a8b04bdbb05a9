"""Whole-log charts: most played tracks and artists, heaviest listeners, reach, the track
catalog and the long-tail share.

Each chart is a ``DataFrame -> DataFrame`` function plus a runner that reads a table
folder, writes the report the chart scripts consume and returns the written rows.
Top-k lists break count ties by id in binary order, so exactly k rows come back and
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab.operators.aggregates import count_rows, not_null, one_label_per_key, top_k
from listenlab.operators.joins import attach_bounded
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

TOP_K = 100

TOP_TRACKS_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("plays", T.LongType()),
    T.StructField("track_name", T.StringType()),
])
TOP_ARTISTS_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("plays", T.LongType()),
    T.StructField("artist_name", T.StringType()),
])
HEAVY_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("plays", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("registered", T.StringType()),
])


def top_by_plays(plays: DataFrame, key: str, label: str, k: int = TOP_K) -> DataFrame:
    """The k keys with most rows (NULL keys excluded), with one label seen with each."""
    counted = one_label_per_key(not_null(plays, key), key, label, count_name="plays")
    return top_k(counted, [F.col("plays").desc(), F.col(key).asc()], k).select(key, "plays", label)


def top_tracks(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most played tracks by exact track id: track_id, plays, track_name."""
    return top_by_plays(plays, "track_id", "track_name", k)


def top_artists(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most played artists by exact artist id: artist_id, plays, artist_name."""
    return top_by_plays(plays, "artist_id", "artist_name", k)


def heavy_users(plays: DataFrame, profiles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k heaviest listeners, cut to k *before* the join to their profile rows.

    Users without a profile drop out (so fewer than k may remain); a user with several
    profile rows appears once per row. Profile columns are copied as raw text."""
    per_user = count_rows(not_null(plays, "user_id"), "user_id")
    top = top_k(per_user, [F.col("plays").desc(), F.col("user_id").asc()], k)
    prof = profiles.select(F.col("id").alias("user_id"), "gender", "age", "country", "registered")
    # The top list has at most k rows whatever the data size.
    return attach_bounded(prof, top, "user_id").select(
        "user_id", "plays", "gender", "age", "country", "registered")


def track_reach(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k tracks with most distinct listeners: track_id, listeners, plays."""
    per_track = not_null(plays, "track_id").groupBy("track_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    return top_k(per_track, [F.col("listeners").desc(), F.col("plays").desc(), F.col("track_id").asc()], k)


def artist_reach(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k artists with most distinct listeners: artist_id, listeners, plays, artist_name."""
    rows = not_null(plays, "artist_id")
    per_artist = rows.groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    top = top_k(per_artist, [F.col("listeners").desc(), F.col("plays").desc(), F.col("artist_id").asc()], k)
    # Names only for the k listed artists: the log is cut to them by a broadcast
    # semi-join (k rows) before names are aggregated.
    listed = rows.join(F.broadcast(top.select("artist_id")), "artist_id", "left_semi")
    names = one_label_per_key(listed, "artist_id", "artist_name")
    return attach_bounded(names, top, "artist_id").select("artist_id", "listeners", "plays", "artist_name")


def _smallest_value(c: str):
    """Smallest non-NULL value of ``c``; NULL only when all are NULL."""
    return F.min(F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"), F.col("_n").alias("_n")))["v"]


def track_catalog(plays: DataFrame) -> DataFrame:
    """One row per track id: a display name, an artist, total plays and name variants."""
    rows = not_null(plays, "track_id")
    pairs = rows.groupBy("track_id", "track_name", "artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("track_id").agg(
        _smallest_value("track_name").alias("track_name"),
        _smallest_value("artist_id").alias("artist_id"),
        _smallest_value("artist_name").alias("artist_name"),
        F.sum("_n").cast("long").alias("plays"),
        F.count_distinct("track_name").alias("name_variants"),
    )


def long_tail_share(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row: plays with a track id, distinct tracks, plays of the top k tracks and
    their share of all plays."""
    per_track = count_rows(not_null(plays, "track_id"), "track_id")
    head = top_k(per_track, [F.col("plays").desc(), F.col("track_id").asc()], k).select(
        "track_id", F.lit(True).alias("_head"))
    flagged = per_track.join(F.broadcast(head), "track_id", "left")
    totals = flagged.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays"),
        F.count(F.lit(1)).alias("tracks"),
        F.coalesce(F.sum(F.when(F.col("_head"), F.col("plays"))), F.lit(0)).cast("long").alias("head_plays"))
    return totals.withColumn(
        "head_share",
        F.when(F.col("plays") > 0, F.col("head_plays").cast("double") / F.col("plays")))


# Runners --------------------------------------------------------------------------------

def _report_csv(spark: SparkSession, name: str, result: DataFrame, order, schema: T.StructType,
                out_path: str | None) -> DataFrame:
    path = out_path or fresh_path(spark, name)
    sinks.write_sorted_csv(result, path, order, header=False)
    return sinks.read_csv_exact(spark, path, schema, header=False)


def top_tracks_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Top 100 tracks of the log, written as headerless CSV parts by plays descending."""
    result = top_tracks(tables.read_listens(spark, tables_dir))
    return _report_csv(spark, "top_tracks", result, [F.col("plays").desc(), F.col("track_id")],
                       TOP_TRACKS_SCHEMA, out_path)


def top_artists_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Top 100 artists of the log, written as headerless CSV parts by plays descending."""
    result = top_artists(tables.read_listens(spark, tables_dir))
    return _report_csv(spark, "top_artists", result, [F.col("plays").desc(), F.col("artist_id")],
                       TOP_ARTISTS_SCHEMA, out_path)


def heavy_users_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Top 100 listeners with their profile rows, written as headerless CSV parts."""
    result = heavy_users(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir))
    return _report_csv(spark, "heavy_users", result, [F.col("plays").desc(), F.col("user_id")],
                       HEAVY_USERS_SCHEMA, out_path)


def track_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`track_reach` over the tables in ``tables_dir``."""
    return track_reach(tables.read_listens(spark, tables_dir))


def artist_reach_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`artist_reach` over the tables in ``tables_dir``."""
    return artist_reach(tables.read_listens(spark, tables_dir))


def track_catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`track_catalog` over the tables in ``tables_dir``."""
    return track_catalog(tables.read_listens(spark, tables_dir))


def long_tail_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`long_tail_share` over the tables in ``tables_dir``."""
    return long_tail_share(tables.read_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

TOP_TRACKS_SQL = """
SELECT track_id, count(*) AS plays, min(track_name) AS track_name
FROM listens WHERE track_id IS NOT NULL
GROUP BY track_id ORDER BY plays DESC, track_id LIMIT 100
"""

TOP_ARTISTS_SQL = """
SELECT artist_id, count(*) AS plays, min(artist_name) AS artist_name
FROM listens WHERE artist_id IS NOT NULL
GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 100
"""

HEAVY_USERS_SQL = """
WITH top AS (
  SELECT user_id, count(*) AS plays FROM listens WHERE user_id IS NOT NULL
  GROUP BY user_id ORDER BY plays DESC, user_id LIMIT 100)
SELECT t.user_id, t.plays, p.gender, p.age, p.country, p.registered
FROM top t JOIN profiles p ON p.id = t.user_id
"""

TRACK_REACH_SQL = """
SELECT track_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM listens WHERE track_id IS NOT NULL
GROUP BY track_id ORDER BY listeners DESC, plays DESC, track_id LIMIT 100
"""

ARTIST_REACH_SQL = """
SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays,
       min(artist_name) AS artist_name
FROM listens WHERE artist_id IS NOT NULL
GROUP BY artist_id ORDER BY listeners DESC, plays DESC, artist_id LIMIT 100
"""

TRACK_CATALOG_SQL = """
SELECT track_id, min(track_name) AS track_name, min(artist_id) AS artist_id,
       min(artist_name) AS artist_name, count(*) AS plays,
       count(DISTINCT track_name) AS name_variants
FROM listens WHERE track_id IS NOT NULL GROUP BY track_id
"""

LONG_TAIL_SHARE_SQL = """
WITH t AS (SELECT track_id, count(*) AS plays FROM listens WHERE track_id IS NOT NULL GROUP BY track_id),
     h AS (SELECT plays FROM t ORDER BY plays DESC, track_id LIMIT 100)
SELECT CAST(coalesce((SELECT sum(plays) FROM t), 0) AS BIGINT) AS plays,
       (SELECT count(*) FROM t) AS tracks,
       CAST(coalesce((SELECT sum(plays) FROM h), 0) AS BIGINT) AS head_plays,
       CAST(coalesce((SELECT sum(plays) FROM h), 0) AS DOUBLE)
         / nullif((SELECT sum(plays) FROM t), 0) AS head_share
"""
