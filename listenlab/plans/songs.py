"""Songs behind split track ids and spellings, misspelt names, what is played after each
track and where such chains lead, and artists with a common audience."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.functions.hashing import row_digest
from listenlab.functions.text import strip_space
from listenlab.operators.aggregates import count_rows, deal_out, not_null, top_n_per_group
from listenlab.operators.components import connected_components
from listenlab.operators.sessions import epoch_seconds
from listenlab.operators.spelling import CHARACTERS_PER_EDIT, looked_up_under, stored_under
from listenlab.plans.ingest import PLAY_TIME_SQL, with_play_time
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

TOP_PER_GROUP = 10
FOLLOW_SECONDS = 30 * 60
DAY_SECONDS = 24 * 60 * 60
MIN_COMMON_LISTENERS = 2
MAX_EDITS = 2
# How often a walk over the tracks follows what is played next, and its steps per write.
FOLLOW_SHARE = 0.85
STEPS_PER_WRITE = 5
# About how many of a listener's artists one task pairs with all the others.
ARTISTS_PER_CHUNK = 1000


def _follow_counts(plays: DataFrame, gap_seconds: int) -> DataFrame:
    """``(track_id, next_track_id, times)`` for every pair of plays in a row."""
    second, day = F.col("second"), F.floor(F.col("second") / DAY_SECONDS)
    timed = with_play_time(plays.where(F.col("user_id").isNotNull())).select(
        "user_id", "track_id", epoch_seconds("played_at").alias("second"), row_digest(*schemas.PLAY_COLUMNS).alias("row"))
    # Plays are ordered within a listener's day, so the heaviest listener is many small
    # groups. Early plays also stand at the end of the day before, whose last play they
    # may follow.
    days = F.when(F.pmod(second, F.lit(DAY_SECONDS)) < gap_seconds, F.array(day, day - 1)).otherwise(F.array(day))
    following = F.lead(F.struct("second", "track_id")).over(Window.partitionBy("user_id", "day").orderBy("second", "track_id"))
    # Repeated deliveries fall into the same day, so they are dropped where the day is put in
    # order, and each play moves once, without its names.
    placed = deal_out(timed.withColumn("day", F.explode(days)), "user_id", "day").distinct()
    pairs = (placed.withColumn("next", following)
             .where((F.col("day") == day) & (F.col("next.second") - second <= gap_seconds))
             .select("track_id", F.col("next.track_id").alias("next_track_id")))
    return count_rows(not_null(pairs, ["track_id", "next_track_id"]), ["track_id", "next_track_id"], "times")


def next_tracks(plays: DataFrame, size: int = TOP_PER_GROUP, gap_seconds: int = FOLLOW_SECONDS) -> DataFrame:
    """For each track the ``size`` tracks most often played right after it, within
    ``gap_seconds`` (at most a day), with their share of all that follows it.

    Repeated deliveries count once. Plays at the same second are ordered by track id. A
    play without a track id follows nothing, but still stands between its neighbours."""
    counted = _follow_counts(plays, gap_seconds)
    totals = counted.groupBy("track_id").agg(F.sum("times").alias("total"))
    best = top_n_per_group(counted, "track_id", [F.col("times").desc(), F.col("next_track_id").asc()], size)
    return best.join(totals, "track_id").select(
        "track_id", "rank", "next_track_id", "times", (F.col("times") / F.col("total")).alias("share"))


def similar_artists(plays: DataFrame, size: int = TOP_PER_GROUP, min_common: int = MIN_COMMON_LISTENERS) -> DataFrame:
    """For each artist the ``size`` artists whose listeners overlap most with its own:
    listeners of both, divided by listeners of either.

    Every pair of artists that a listener plays is counted. A listener's artists are cut
    into chunks that meet all the others in tasks of their own, so one who plays a large
    part of the catalog holds up no task."""
    spark = plays.sparkSession
    heard = not_null(plays, ["user_id", "artist_id"]).select("user_id", "artist_id").distinct()
    chunks = F.ceil(F.count(F.lit(1)) / ARTISTS_PER_CHUNK).cast("int")
    # An artist with fewer listeners than that has them in common with nobody.
    audiences = count_rows(heard, "artist_id", "audience").where(F.col("audience") >= min_common)
    # Pairs are many, so numbers in the order of the ids stand for these until the end.
    audiences = sinks.write_and_reload(audiences.orderBy("artist_id").withColumn("artist", F.monotonically_increasing_id()),
                                       fresh_path(spark, "artist_numbers"))
    heard = sinks.write_and_reload(
        heard.join(audiences, "artist_id").drop("artist_id")
        .join(heard.groupBy("user_id").agg(chunks.alias("chunks")), "user_id"),
        fresh_path(spark, "artist_audiences"))
    one = heard.select("user_id", F.pmod(F.xxhash64("artist"), "chunks").cast("int").alias("chunk"), "artist", "audience")
    other = heard.select("user_id", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                         F.col("artist").alias("other"), F.col("audience").alias("other_audience"))
    pairs = (one.join(other, ["user_id", "chunk"]).where("artist < other")
             .groupBy("artist", "other", "audience", "other_audience")
             .agg(F.count(F.lit(1)).alias("common_listeners")).where(F.col("common_listeners") >= min_common))
    similarity = F.col("common_listeners") / (F.col("audience") + F.col("other_audience") - F.col("common_listeners"))
    # Each pair is listed from both ends.
    ends = F.array(F.struct(F.col("artist").alias("a"), F.col("other").alias("b")),
                   F.struct(F.col("other").alias("a"), F.col("artist").alias("b")))
    listed = (pairs.select(F.explode(ends).alias("ends"), "common_listeners", similarity.alias("similarity"))
              .select(F.col("ends.a").alias("artist"), F.col("ends.b").alias("similar"), "common_listeners", "similarity"))
    best = top_n_per_group(listed, "artist", [F.col("similarity").desc(), F.col("common_listeners").desc(), F.col("similar").asc()], size)
    similar = audiences.select(F.col("artist").alias("similar"), F.col("artist_id").alias("similar_artist_id"))
    return best.join(audiences.select("artist", "artist_id"), "artist").join(similar, "similar").select(
        "artist_id", "rank", "similar_artist_id", "common_listeners", "similarity")


def _clean_name() -> tuple[Column, Column]:
    """Artist and track name without outer white space, in lower case; NULL if blank."""
    artist, title = (F.nullif(F.lower(strip_space(c)), F.lit("")) for c in ("artist_name", "track_name"))
    return artist, title


def song_members(plays: DataFrame) -> DataFrame:
    """The ``song`` of every track id and of every name, with the plays counted under it.

    A name is the artist's and the track's, without outer white space and in lower case;
    blank ids and names are none. A row with both ties them together, and whatever is
    tied, in any number of steps, is one song. ``song`` is its smallest track id, or a
    digest of the name if no id carries it. Each row holds either a track id or a name;
    a play counts under its id, or under its name if it has no id."""
    track = F.when(strip_space("track_id") != "", F.col("track_id"))
    artist, title = _clean_name()
    named = artist.isNotNull() & title.isNotNull()
    seen = sinks.write_and_reload(
        count_rows(plays.select(track.alias("track_id"), F.when(named, artist).alias("artist_name"), F.when(named, title).alias("track_name")),
                   ["track_id", "artist_name", "track_name"]),
        fresh_path(plays.sparkSession, "song_spellings"))
    name = ["artist_name", "track_name"]
    ids = seen.where("track_id is not null").groupBy("track_id").agg(F.sum("plays").alias("plays"))
    names = not_null(seen, name).groupBy(*name).agg(
        F.min("track_id").alias("first_id"), F.sum(F.when(F.col("track_id").isNull(), F.col("plays")).otherwise(0)).alias("plays"))
    # Each id links to the first one of its name, so only names with several ids make links.
    links = seen.join(names.drop("plays"), name).select(F.col("track_id").alias("a"), F.col("first_id").alias("b"))
    digest = F.sha2(F.to_json(F.array(*name)), 256)
    members = (ids.select("track_id", *(F.lit(None).cast("string").alias(c) for c in name), "plays", F.col("track_id").alias("node"))
               .unionByName(names.select(F.lit(None).cast("string").alias("track_id"), *name, "plays",
                                         F.coalesce("first_id", digest).alias("node"))))
    return members.join(connected_components(links), "node", "left").select(
        F.coalesce("component", "node").alias("song"), "track_id", *name, "plays")


def song_labels(members: DataFrame) -> DataFrame:
    """One row per ``song`` of :func:`song_members`: its smallest id and name, how many of
    each it has, and its plays."""
    name = F.min(F.when(F.col("artist_name").isNotNull(), F.struct("artist_name", "track_name")))
    return members.groupBy("song").agg(
        F.min("track_id").alias("track_id"), name.alias("name"), F.count("track_id").alias("track_ids"),
        F.count("artist_name").alias("names"), F.sum("plays").alias("plays")).select(
        "song", "track_id", "name.artist_name", "name.track_name", "track_ids", "names", "plays")


def unify_songs(members: DataFrame) -> DataFrame:
    """The songs of :func:`song_members` by their labels alone."""
    return song_labels(members).drop("song")


def numbered_songs(plays: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``plays`` with their ids and names replaced by the ``song_number`` of the song they
    belong to, and the songs: ``song_number`` with ``track_id``, ``artist_name`` and
    ``track_name``. Plays with neither an id nor a name have no number.

    Names are long, so plays move between tasks with a digest of them and then the number."""
    def spelling(track: Column, artist: Column, title: Column) -> Column:
        named = artist.isNotNull() & title.isNotNull()
        spelt = F.when(track.isNotNull(), F.array(track)).when(named, F.array(artist, title))
        return F.unhex(F.md5(F.to_json(spelt)))

    labels = ["track_id", "artist_name", "track_name"]
    songs = sinks.write_and_reload(song_labels(members).select("song", F.monotonically_increasing_id().alias("song_number"), *labels),
                                   fresh_path(plays.sparkSession, "song_numbers"))
    known = members.select("song", spelling(*(F.col(c) for c in labels)).alias("_spelling")).join(songs.select("song", "song_number"), "song").drop("song")
    track = F.when(strip_space("track_id") != "", F.col("track_id"))
    spelt = plays.withColumn("_spelling", spelling(track, *_clean_name())).drop(*labels)
    return spelt.join(known, "_spelling", "left").drop("_spelling"), songs.drop("song")


def similar_titles(plays: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of names (artist and track) that differ by ``max_edits`` letters at most, the
    one with more plays first: likely typing errors.

    Neither text may take more than one edit for every five characters of its shorter
    version, so short words stay apart. Names meet only where pieces of both texts agree."""
    artist, title = _clean_name()
    name = ["artist_name", "track_name"]
    names = count_rows(not_null(plays.select(artist.alias("artist_name"), title.alias("track_name")), name), name)
    names = sinks.write_and_reload(names.select(F.xxhash64(*name).alias("node"), *name, "plays"), fresh_path(plays.sparkSession, "spellings"))

    def keys(artists: Column, titles: Column, edits: int) -> Column:
        return F.flatten(F.transform(artists, lambda a: F.transform(titles, lambda t: F.xxhash64(F.lit(edits), a, t))))

    # All edits in one text or the other, or divided between them.
    divided = [(k, max_edits - k) for k in range(max_edits + 1)]
    stored = F.concat(*(keys(stored_under(F.col("artist_name"), a), stored_under(F.col("track_name"), t), a) for a, t in divided))
    looked_up = F.concat(*(keys(looked_up_under(F.col("artist_name"), a, t > 0), looked_up_under(F.col("track_name"), t, False), a) for a, t in divided))
    meeting = names.select("node", F.explode(stored).alias("key")).join(names.select(F.col("node").alias("other"), F.explode(looked_up).alias("key")), "key")
    pairs = meeting.where("node <> other").select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
    other = names.select(F.col("node").alias("other"), *(F.col(c).alias(f"other_{c}") for c in (*name, "plays")))
    edits = [F.levenshtein(c, f"other_{c}", max_edits) for c in name]
    shorter = [F.least(F.char_length(c), F.char_length(f"other_{c}")) for c in name]
    compared = (pairs.join(names, "node").join(other, "other").select("*", *(e.alias(f"{c}_edits") for e, c in zip(edits, name)))
                .where(" and ".join(f"{c}_edits >= 0" for c in name))
                .where(F.col("artist_name_edits") + F.col("track_name_edits") <= max_edits))
    for c, size in zip(name, shorter):
        compared = compared.where(F.col(f"{c}_edits") * CHARACTERS_PER_EDIT <= size)
    one, two = (F.struct((-F.col(f"{p}plays")).alias("less"), *(F.col(f"{p}{c}").alias(c) for c in name)) for p in ("", "other_"))
    return compared.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), (F.col("artist_name_edits") + F.col("track_name_edits")).alias("edits")).select(
        *(F.col(f"a.{c}") for c in name), (-F.col("a.less")).alias("plays"),
        *(F.col(f"b.{c}").alias(f"similar_{c}") for c in name), (-F.col("b.less")).alias("similar_plays"), "edits")


def central_tracks(plays: DataFrame, follow: float = FOLLOW_SHARE, error: float = 1e-9, gap_seconds: int = FOLLOW_SECONDS) -> DataFrame:
    """The share of an endless walk that each track takes (PageRank): from a track the walk
    goes on to one of those played next, in proportion to how often, with probability
    ``follow``, else to any track. From a track that nothing follows it goes to any.

    Visits are added up over walks that start at every track and end at the first jump; their
    shares are those of the endless walk. Steps are written in groups until one changes the
    shares by less than ``error`` in all. Each step is a join and a combined sum over the
    distinct pairs of tracks."""
    def written(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_and_reload(df, fresh_path(plays.sparkSession, name))

    counted = written(_follow_counts(plays, gap_seconds), "followed_tracks")
    totals = counted.groupBy("track_id").agg(F.sum("times").alias("total"))
    # A number stands for each track, and the steps stay where their first track is, so that
    # only visits move.
    tracks = written(counted.select(F.explode(F.array("track_id", "next_track_id")).alias("track_id")).distinct()
                     .select("track_id", F.xxhash64("track_id").alias("track")), "walked_tracks")
    steps = (counted.join(totals, "track_id").select(
        F.xxhash64("track_id").alias("track"), F.xxhash64("next_track_id").alias("to"), (follow * F.col("times") / F.col("total")).alias("share"))
        .repartition("track").persist(StorageLevel.DISK_ONLY))
    starts = tracks.select("track", F.lit(1.0).alias("visits"))

    def shares(visits: DataFrame) -> DataFrame:
        total = visits.agg(F.sum("visits")).first()[0]
        return visits.select("track", (F.col("visits") / F.lit(total)).alias("score"))

    visits, scores, change = starts, shares(starts), 1.0
    while change > error:
        for _ in range(STEPS_PER_WRITE):
            moved = steps.join(visits, "track").select(F.col("to").alias("track"), (F.col("visits") * F.col("share")).alias("visits"))
            visits = moved.union(starts).groupBy("track").agg(F.sum("visits").alias("visits"))
        visits, before = written(visits, "track_visits"), scores
        scores = shares(visits)
        change = scores.join(before.withColumnRenamed("score", "before"), "track").agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    steps.unpersist()
    return tracks.join(scores, "track").select("track_id", "score")


# Runs -----------------------------------------------------------------------------------

def next_tracks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`next_tracks` over the log in ``tables_dir``."""
    return next_tracks(tables.read_listens(spark, tables_dir))


def similar_artists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`similar_artists` over the log in ``tables_dir``."""
    return similar_artists(tables.read_listens(spark, tables_dir))


def unify_songs_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the song of every track id and name as a table, and return the songs."""
    members = song_members(tables.read_listens(spark, tables_dir))
    return unify_songs(sinks.write_and_reload(members, out_path or fresh_path(spark, "songs")))


def similar_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`similar_titles` over the log in ``tables_dir``."""
    return similar_titles(tables.read_listens(spark, tables_dir))


def central_tracks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`central_tracks` over the log in ``tables_dir``."""
    return central_tracks(tables.read_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

NEXT_TRACKS_SQL = f"""
WITH v AS (SELECT user_id, {PLAY_TIME_SQL} AS t, track_id FROM (SELECT DISTINCT * FROM listens)),
     f AS (SELECT track_id, t, lead(track_id) OVER w AS next_track_id, lead(t) OVER w AS next_t
           FROM v WHERE user_id IS NOT NULL AND t IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY t, track_id NULLS FIRST)),
     c AS (SELECT track_id, next_track_id, count(*) AS times FROM f
           WHERE next_t - t <= INTERVAL 30 MINUTE AND track_id IS NOT NULL AND next_track_id IS NOT NULL GROUP BY ALL)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_track_id) AS rank,
       next_track_id, times, times / sum(times) OVER (PARTITION BY track_id) AS share
FROM c QUALIFY rank <= 10
"""

SIMILAR_ARTISTS_SQL = """
WITH h AS (SELECT DISTINCT user_id, artist_id FROM listens WHERE user_id IS NOT NULL AND artist_id IS NOT NULL),
     n AS (SELECT artist_id, count(*) AS n FROM h GROUP BY 1),
     p AS (SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS common_listeners
           FROM h a JOIN h b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL HAVING count(*) >= 2),
     s AS (SELECT p.*, common_listeners / (a.n + b.n - common_listeners) AS similarity
           FROM p JOIN n a USING (artist_id) JOIN n b ON b.artist_id = similar_artist_id)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, common_listeners DESC, similar_artist_id) AS rank,
       similar_artist_id, common_listeners, similarity
FROM s QUALIFY rank <= 10
"""
