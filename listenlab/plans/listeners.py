"""Per-listener and per-segment reports: listening summaries, favourite tracks and
artists, country and age-range charts, gender and sign-up cohorts, repeat listening and
sessions.

Plays are always counted per (user, item) before they meet the profile table, so the
join sees one row per pair, and a listener with a large share of the log reaches the
join as at most one row per distinct item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.functions.text import age_bucket
from listenlab.functions.time import WEEK_DAYS, play_day, signup_date, week_end
from listenlab.operators.aggregates import (count_rows, leaders_with_ties, not_null, one_label_per_key,
                                            top_n_per_group)
from listenlab.operators.joins import with_profiles
from listenlab.operators.sessions import epoch_seconds, session_bounds, sessionize
from listenlab.plans.ingest import PLAY_TIME_SQL, load_listens
from listenlab.sources import tables

TOP_PER_GROUP = 10
SESSION_GAP_SECONDS = 30 * 60
WEEK_SECONDS = WEEK_DAYS * 24 * 60 * 60


def user_listening_summary(plays: DataFrame) -> DataFrame:
    """Per listener: plays, distinct tracks and artists, first and last day, active days."""
    rows = not_null(plays, "user_id").withColumn("day", play_day("ts"))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("artist_id").alias("artists"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.count_distinct("day").alias("active_days"))


def user_top_artist(plays: DataFrame) -> DataFrame:
    """Each listener's most played artist or artists (ties kept), with a name."""
    rows = not_null(plays, ["user_id", "artist_id"])
    leaders = leaders_with_ties(count_rows(rows, ["user_id", "artist_id"]), "user_id", "plays")
    names = one_label_per_key(not_null(plays, "artist_id"), "artist_id", "artist_name")
    return leaders.join(names, "artist_id").select("user_id", "artist_id", "plays", "artist_name")


def user_top_tracks(plays: DataFrame, size: int = TOP_PER_GROUP) -> DataFrame:
    """Each listener's ``size`` most played tracks, ranked (ties by track id)."""
    rows = not_null(plays, ["user_id", "track_id"])
    ranked = top_n_per_group(count_rows(rows, ["user_id", "track_id"]), "user_id",
                             [F.col("plays").desc(), F.col("track_id").asc()], size, "rank")
    names = one_label_per_key(not_null(plays, "track_id"), "track_id", "track_name")
    return ranked.join(names, "track_id").select("user_id", "rank", "track_id", "plays", "track_name")


def top_tracks_by_country(plays: DataFrame, profiles: DataFrame, size: int = TOP_PER_GROUP) -> DataFrame:
    """The ``size`` most played tracks among listeners of each raw profile country."""
    pairs = count_rows(not_null(plays, ["user_id", "track_id"]), ["user_id", "track_id"])
    per_country = with_profiles(pairs, profiles, keep=("country",)).groupBy("country", "track_id").agg(
        F.sum("plays").cast("long").alias("plays"))
    return top_n_per_group(per_country, "country", [F.col("plays").desc(), F.col("track_id").asc()],
                           size, "rank").select("country", "rank", "track_id", "plays")


def top_artists_by_age_bucket(plays: DataFrame, profiles: DataFrame, size: int = TOP_PER_GROUP) -> DataFrame:
    """The ``size`` most played artists within each age range of the age chart."""
    pairs = count_rows(not_null(plays, ["user_id", "artist_id"]), ["user_id", "artist_id"])
    prof = profiles.withColumn("age_bucket", age_bucket("age"))
    per_bucket = with_profiles(pairs, prof, keep=("age_bucket",)).groupBy("age_bucket", "artist_id").agg(
        F.sum("plays").cast("long").alias("plays"))
    return top_n_per_group(per_bucket, "age_bucket", [F.col("plays").desc(), F.col("artist_id").asc()],
                           size, "rank").select("age_bucket", "rank", "artist_id", "plays")


def plays_by_gender(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays and distinct listeners per raw profile gender value."""
    per_user = count_rows(not_null(plays, "user_id"), "user_id")
    return with_profiles(per_user, profiles, keep=("gender",)).groupBy("gender").agg(
        F.sum("plays").cast("long").alias("plays"), F.count_distinct("user_id").alias("listeners"))


def registration_cohorts(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays and distinct listeners by sign-up year and listening year."""
    rows = not_null(plays, "user_id").select("user_id", F.year(play_day("ts")).alias("play_year"))
    per_user_year = count_rows(rows.where(F.col("play_year").isNotNull()), ["user_id", "play_year"])
    prof = profiles.withColumn("signup_year", F.year(signup_date("registered")))
    return with_profiles(per_user_year, prof, keep=("signup_year",)).groupBy("signup_year", "play_year").agg(
        F.sum("plays").cast("long").alias("plays"), F.count_distinct("user_id").alias("listeners"))


def repeat_listen_share(plays: DataFrame) -> DataFrame:
    """Per listener: plays, distinct tracks and the share of plays that repeat a track."""
    rows = not_null(plays, ["user_id", "track_id"])
    per_user = count_rows(rows, ["user_id", "track_id"], "_n").groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("plays"), F.count(F.lit(1)).alias("tracks"))
    return per_user.withColumn("repeat_share", F.lit(1.0) - F.col("tracks").cast("double") / F.col("plays"))


def listening_sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per listener: a gap of more than ``gap_seconds`` starts a new one."""
    typed = load_listens(plays)
    return sessionize(typed, "user_id", "played_at", "track_id", gap_seconds, rows=plays.count())


SESSION_BUCKET_MINUTES = 10


def session_length_histogram(plays: DataFrame, bucket_minutes: int = SESSION_BUCKET_MINUTES) -> DataFrame:
    """Sessions and their plays per duration bucket: ``duration_minutes`` is the bucket's
    lower bound (0 for sessions shorter than ``bucket_minutes``), with no upper cap."""
    sessions = listening_sessions(plays)
    seconds = epoch_seconds("session_end") - epoch_seconds("session_start")
    bucket = (F.floor(seconds / F.lit(60 * bucket_minutes)) * F.lit(bucket_minutes)).cast("int")
    return sessions.groupBy(bucket.alias("duration_minutes")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("plays").cast("long").alias("plays"))


def weekly_session_hours(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Hours that each listener spent in sessions, per week from Thursday to Thursday (UTC).

    A session lasts from its first to its last play, so one play alone takes no time, but
    its week still has a row. A session that crosses into another week is divided there."""
    bounds = session_bounds(load_listens(plays), gap_seconds=gap_seconds, rows=plays.count()).select(
        "user_id", epoch_seconds("session_start").alias("start"), epoch_seconds("session_end").alias("end"))
    # Seconds count from a Thursday. A pause is far shorter than a week, so every week
    # between the first and the last play holds one.
    first, last = (F.floor(F.col(c) / WEEK_SECONDS) for c in ("start", "end"))
    week = F.col("week")
    seconds = F.least("end", (week + 1) * WEEK_SECONDS) - F.greatest("start", week * WEEK_SECONDS)
    weeks = bounds.select("*", F.explode(F.sequence(first, last)).alias("week")).groupBy("user_id", "week").agg(F.sum(seconds).alias("seconds"))
    start = F.date_from_unix_date((week * WEEK_DAYS).cast("int"))
    return weeks.select("user_id", start.alias("week_start"), week_end(start).alias("week_end"), (F.col("seconds") / 3600).alias("hours"))


# Runners --------------------------------------------------------------------------------

def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_listens(spark, tables_dir)


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_profiles(spark, tables_dir)


def user_listening_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`user_listening_summary` over the tables in ``tables_dir``."""
    return user_listening_summary(_listens(spark, tables_dir))


def user_top_artist_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`user_top_artist` over the tables in ``tables_dir``."""
    return user_top_artist(_listens(spark, tables_dir))


def user_top_tracks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`user_top_tracks` over the tables in ``tables_dir``."""
    return user_top_tracks(_listens(spark, tables_dir))


def top_tracks_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`top_tracks_by_country` over the tables in ``tables_dir``."""
    return top_tracks_by_country(_listens(spark, tables_dir), _profiles(spark, tables_dir))


def top_artists_by_age_bucket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`top_artists_by_age_bucket` over the tables in ``tables_dir``."""
    return top_artists_by_age_bucket(_listens(spark, tables_dir), _profiles(spark, tables_dir))


def plays_by_gender_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plays_by_gender` over the tables in ``tables_dir``."""
    return plays_by_gender(_listens(spark, tables_dir), _profiles(spark, tables_dir))


def registration_cohorts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`registration_cohorts` over the tables in ``tables_dir``."""
    return registration_cohorts(_listens(spark, tables_dir), _profiles(spark, tables_dir))


def repeat_listen_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`repeat_listen_share` over the tables in ``tables_dir``."""
    return repeat_listen_share(_listens(spark, tables_dir))


def session_length_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`session_length_histogram` over the tables in ``tables_dir``."""
    return session_length_histogram(_listens(spark, tables_dir))


def listening_sessions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`listening_sessions` over the tables in ``tables_dir``."""
    return listening_sessions(_listens(spark, tables_dir))


def weekly_session_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_session_hours` over the tables in ``tables_dir``."""
    return weekly_session_hours(_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

_DAY = ("CASE WHEN regexp_matches(substr(ts, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "AND substr(ts, 1, 4) <> '0000' THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END")

USER_LISTENING_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks, count(DISTINCT artist_id) AS artists,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days
FROM (SELECT *, {_DAY} AS day FROM listens) WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_TOP_ARTIST_SQL = """
WITH c AS (SELECT user_id, artist_id, count(*) AS plays FROM listens
           WHERE user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL),
     m AS (SELECT *, max(plays) OVER (PARTITION BY user_id) AS top FROM c),
     n AS (SELECT artist_id, min(artist_name) AS artist_name FROM listens WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT m.user_id, m.artist_id, m.plays, n.artist_name FROM m JOIN n USING (artist_id) WHERE plays = top
"""

USER_TOP_TRACKS_SQL = """
WITH c AS (SELECT user_id, track_id, count(*) AS plays FROM listens
           WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL),
     r AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_id) AS INTEGER) AS rank FROM c) WHERE rank <= 10),
     n AS (SELECT track_id, min(track_name) AS track_name FROM listens WHERE track_id IS NOT NULL GROUP BY 1)
SELECT r.user_id, r.rank, r.track_id, r.plays, n.track_name FROM r JOIN n USING (track_id)
"""

TOP_TRACKS_BY_COUNTRY_SQL = """
WITH c AS (SELECT p.country, l.track_id, count(*) AS plays FROM listens l JOIN profiles p ON p.id = l.user_id
           WHERE l.track_id IS NOT NULL GROUP BY ALL)
SELECT country, rank, track_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY plays DESC, track_id) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""

_AGE = ("TRY_CAST(CASE WHEN regexp_matches(trim(age, E' \\t\\n\\r'), '^-?[0-9]+$') "
        "THEN trim(age, E' \\t\\n\\r') END AS HUGEINT)")

AGE_BUCKET_SQL = f"""CASE WHEN age IS NULL THEN 'Not set' WHEN {_AGE} IS NULL THEN 'Error'
                      WHEN {_AGE} <= 20 THEN '0 - 20' WHEN {_AGE} <= 30 THEN '21 - 30'
                      WHEN {_AGE} <= 40 THEN '31 - 40' WHEN {_AGE} <= 50 THEN '41 - 50'
                      WHEN {_AGE} <= 65 THEN '51 - 65' ELSE '65+' END"""

TOP_ARTISTS_BY_AGE_BUCKET_SQL = f"""
WITH p AS (SELECT id, {AGE_BUCKET_SQL} AS age_bucket FROM profiles),
     c AS (SELECT p.age_bucket, l.artist_id, count(*) AS plays FROM listens l JOIN p ON p.id = l.user_id
           WHERE l.artist_id IS NOT NULL GROUP BY ALL)
SELECT age_bucket, rank, artist_id, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY age_bucket ORDER BY plays DESC, artist_id) AS INTEGER) AS rank FROM c)
WHERE rank <= 10
"""

PLAYS_BY_GENDER_SQL = """
SELECT p.gender, count(*) AS plays, count(DISTINCT l.user_id) AS listeners
FROM listens l JOIN profiles p ON p.id = l.user_id GROUP BY p.gender
"""

REGISTRATION_COHORTS_SQL = f"""
SELECT CAST(year(try_strptime(p.registered, '%b %-d, %Y')) AS INTEGER) AS signup_year,
       CAST(year(l.day) AS INTEGER) AS play_year, count(*) AS plays, count(DISTINCT l.user_id) AS listeners
FROM (SELECT user_id, {_DAY} AS day FROM listens) l JOIN profiles p ON p.id = l.user_id
WHERE l.day IS NOT NULL GROUP BY ALL
"""

REPEAT_LISTEN_SHARE_SQL = """
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       1.0 - CAST(count(DISTINCT track_id) AS DOUBLE) / count(*) AS repeat_share
FROM listens WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id
"""

LISTENING_SESSIONS_SQL = f"""
WITH v AS (SELECT user_id, {PLAY_TIME_SQL} AS t, track_id FROM listens),
     g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
           FROM v WHERE user_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t, s DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS plays,
       count(DISTINCT track_id) AS tracks
FROM n GROUP BY user_id, sid
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL})
SELECT CAST(floor(date_diff('second', session_start, session_end) / 600) * 10 AS INTEGER) AS duration_minutes,
       count(*) AS sessions, CAST(sum(plays) AS BIGINT) AS plays
FROM s GROUP BY 1
"""

WEEKLY_SESSION_HOURS_SQL = f"""
WITH s AS ({LISTENING_SESSIONS_SQL}),
     w AS (SELECT user_id, session_start, session_end,
                  unnest(generate_series(time_bucket(INTERVAL 7 DAY, session_start, TIMESTAMP '1970-01-01'), session_end, INTERVAL 7 DAY)) AS week FROM s)
SELECT user_id, CAST(week AS DATE) AS week_start, CAST(week AS DATE) + 7 AS week_end,
       sum(date_diff('second', greatest(session_start, week), least(session_end, week + INTERVAL 7 DAY))) / 3600 AS hours
FROM w GROUP BY user_id, week
"""
