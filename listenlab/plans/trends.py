"""Time series of the log: days, hours, weekdays, months and Thursday-aligned weeks,
weekly charts and the weeks whose number one jumps.

Weekly counts are a hash aggregate on (week, track); each week's leaders come from a
ranked window that Spark cuts to the top rows per map task before shuffling. The jump
test compares each week's leader with the previous week's through ``lag`` over one row
per week: that window runs in a single task, which is safe because its input is bounded
by the number of weeks in the calendar span, not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlab.functions.time import iso_weekday, month_start, play_day, week_end, week_start
from listenlab.plans.ingest import MERGE_LISTEN_DROPS_SQL, PLAY_TIME_SQL, new_rows_of_drop, parse_listen_lines, with_play_time
from listenlab.operators.aggregates import (count_rows, leaders_with_ties, not_null, one_label_per_key,
                                            one_leader_per_group, top_n_per_group)
from listenlab.session import fresh_path
from listenlab.operators.joins import attach_bounded
from listenlab.sources import sinks, tables

HIT_FACTOR = 1.5
CHART_SIZE = 10

WEEKLY_TRACK_COLUMNS = ("week_start", "week_end", "track_id", "plays", "track_name", "artist_name")


def with_day(plays: DataFrame) -> DataFrame:
    """Rows that have a calendar day in the first ten characters of ``ts``, with it as
    ``day``. As in :func:`listenlab.plans.ingest.with_play_time`, the day comes out of a
    one-element generator so that the NULL filter does not re-run the parse."""
    parsed = plays.select("*", F.explode(F.array(play_day("ts"))).alias("day"))
    return parsed.where(F.col("day").isNotNull())


def weekly_counts(plays: DataFrame, key: str) -> DataFrame:
    """Rows per (Thursday week, key) for rows with a day and a non-NULL key."""
    rows = not_null(with_day(plays), key).select(week_start("day").alias("week_start"), key)
    counts = count_rows(rows, ["week_start", key])
    return counts.select("week_start", week_end("week_start").alias("week_end"), key, "plays")


def weekly_track_counts(plays: DataFrame) -> DataFrame:
    """Plays per track per week: week_start, week_end, track_id, plays."""
    return weekly_counts(plays, "track_id")


def _track_labels(plays: DataFrame) -> DataFrame:
    """Track and artist name of one log row per track id (any row, with or without a day)."""
    return one_label_per_key(not_null(plays, "track_id"), "track_id", ["track_name", "artist_name"])


def _artist_labels(plays: DataFrame) -> DataFrame:
    return one_label_per_key(not_null(plays, "artist_id"), "artist_id", "artist_name")


def _named(listed: DataFrame, plays: DataFrame, key: str, labels: str | list[str]) -> DataFrame:
    """``listed`` with names from the log. The calendar bounds its rows, so the log is cut
    to its ids by a broadcast before names are collected."""
    rows = not_null(plays, key).join(F.broadcast(listed.select(key).distinct()), key, "left_semi")
    return attach_bounded(one_label_per_key(rows, key, labels), listed, key)


def weekly_top_tracks(plays: DataFrame) -> DataFrame:
    """Each week's most played track or tracks (ties kept), with names, in week order."""
    leaders = leaders_with_ties(weekly_track_counts(plays), "week_start", "plays")
    return leaders.join(_track_labels(plays), "track_id").select(*WEEKLY_TRACK_COLUMNS).orderBy("week_start", "track_id")


def _hits(leaders: DataFrame, factor: float) -> DataFrame:
    """Leader rows (one per week) worth at least ``factor`` times the previous leader."""
    previous = F.lag("plays").over(Window.orderBy("week_start"))
    return (leaders.withColumn("_previous", previous)
            .where(F.col("plays") >= F.lit(float(factor)) * F.col("_previous")).drop("_previous"))


def weekly_hits(plays: DataFrame, factor: float = HIT_FACTOR) -> DataFrame:
    """Weeks whose leader (smallest track id among ties) was played at least ``factor``
    times as often as the previous week's leader; the first week never qualifies."""
    leaders = one_leader_per_group(weekly_track_counts(plays), "week_start", "plays", "track_id")
    return _named(_hits(leaders, factor), plays, "track_id", ["track_name", "artist_name"]).select(*WEEKLY_TRACK_COLUMNS)


def weekly_leader_revisions(plays: DataFrame, lines: DataFrame) -> DataFrame:
    """Weeks whose most played track changes once newly delivered lines are merged: the
    old and the new leader with their counts (no old one where the week had no plays).

    Lines that the log already holds add nothing. The new lines are counted on their own
    and added to the log's counts, so the log is counted once."""
    added = new_rows_of_drop(parse_listen_lines(lines), plays)
    keys = ["week_start", "track_id"]
    before = weekly_track_counts(plays).select(*keys, "plays")
    after = (before.unionByName(weekly_track_counts(added).select(*keys, "plays"))
             .groupBy(*keys).agg(F.sum("plays").alias("plays")))

    def leaders(counts: DataFrame, name: str) -> DataFrame:
        return one_leader_per_group(counts, "week_start", "plays", "track_id").select(
            "week_start", F.col("track_id").alias(f"{name}_track_id"), F.col("plays").alias(f"{name}_plays"))

    revised = leaders(after, "new").join(leaders(before, "old"), "week_start", "left")
    return (revised.where(~F.col("new_track_id").eqNullSafe(F.col("old_track_id")))
            .select("week_start", "old_track_id", "old_plays", "new_track_id", "new_plays"))


def weekly_top_artists(plays: DataFrame) -> DataFrame:
    """Each week's most played artist or artists (ties kept), with a name."""
    leaders = leaders_with_ties(weekly_counts(plays, "artist_id"), "week_start", "plays")
    return leaders.join(_artist_labels(plays), "artist_id").select(
        "week_start", "week_end", "artist_id", "plays", "artist_name")


def artist_weekly_hits(plays: DataFrame, factor: float = HIT_FACTOR) -> DataFrame:
    """Weeks whose leading artist (smallest id among ties) jumped by ``factor``."""
    leaders = one_leader_per_group(weekly_counts(plays, "artist_id"), "week_start", "plays", "artist_id")
    return _named(_hits(leaders, factor), plays, "artist_id", "artist_name").select(
        "week_start", "week_end", "artist_id", "plays", "artist_name")


def weekly_chart_positions(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Weekly top-``size`` chart with each entry's position the week before (NULL when it
    was not charted then)."""
    chart = top_n_per_group(weekly_track_counts(plays), "week_start",
                            [F.col("plays").desc(), F.col("track_id").asc()], size, "position")
    # Each track's chart entries in week order: at most one per week, so the window is
    # bounded by the calendar, and the log is read once.
    by_track = Window.partitionBy("track_id").orderBy("week_start")
    last_week = F.lag("week_start").over(by_track)
    previous = F.when(last_week == F.date_sub("week_start", 7), F.lag("position").over(by_track))
    return chart.select("week_start", "position", "track_id", "plays",
                        previous.cast("int").alias("previous_position"))


def monthly_top_artists(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The ``size`` most played artists of each calendar month, ranked."""
    rows = not_null(with_day(plays), "artist_id").select(month_start("day").alias("month"), "artist_id")
    ranked = top_n_per_group(count_rows(rows, ["month", "artist_id"]), "month",
                             [F.col("plays").desc(), F.col("artist_id").asc()], size, "rank")
    return _named(ranked, plays, "artist_id", "artist_name").select("month", "rank", "artist_id", "plays",
                                                                  "artist_name")


def daily_listening_totals(plays: DataFrame) -> DataFrame:
    """Plays, distinct listeners and distinct tracks per calendar day."""
    return with_day(plays).groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("track_id").alias("tracks"))


def monthly_active_listeners(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per calendar month of the written day."""
    return with_day(plays).groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def plays_by_hour(plays: DataFrame) -> DataFrame:
    """Plays per UTC hour of day, for rows whose time is readable."""
    timed = with_play_time(plays.select("ts"))
    return count_rows(timed.select(F.hour("played_at").cast("int").alias("hour")), "hour")


def plays_by_weekday(plays: DataFrame) -> DataFrame:
    """Plays per ISO weekday (1 Monday .. 7 Sunday) of the written day."""
    return count_rows(with_day(plays).select(iso_weekday("day").alias("weekday")), "weekday")


# Runners --------------------------------------------------------------------------------

def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_listens(spark, tables_dir)


def weekly_track_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_track_counts` over the tables in ``tables_dir``."""
    return weekly_track_counts(_listens(spark, tables_dir))


def weekly_top_tracks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_top_tracks` over the tables in ``tables_dir``."""
    return weekly_top_tracks(_listens(spark, tables_dir))


def weekly_hits_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Weekly hits, written as one UTF-8 CSV file with a header in week order."""
    path = out_path or fresh_path(spark, "weekly_hits")
    hits = weekly_hits(_listens(spark, tables_dir))
    sinks.write_single_csv(hits, path, [F.col("week_start")], header=True)
    return sinks.read_csv_exact(spark, path, hits.schema, header=True)


def weekly_leader_revisions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_leader_revisions` over the tables in ``tables_dir``."""
    return weekly_leader_revisions(_listens(spark, tables_dir), tables.read_listen_lines(spark, tables_dir))


def weekly_top_artists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_top_artists` over the tables in ``tables_dir``."""
    return weekly_top_artists(_listens(spark, tables_dir))


def artist_weekly_hits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`artist_weekly_hits` over the tables in ``tables_dir``."""
    return artist_weekly_hits(_listens(spark, tables_dir))


def weekly_chart_positions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weekly_chart_positions` over the tables in ``tables_dir``."""
    return weekly_chart_positions(_listens(spark, tables_dir))


def monthly_top_artists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`monthly_top_artists` over the tables in ``tables_dir``."""
    return monthly_top_artists(_listens(spark, tables_dir))


def daily_listening_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`daily_listening_totals` over the tables in ``tables_dir``."""
    return daily_listening_totals(_listens(spark, tables_dir))


def monthly_active_listeners_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`monthly_active_listeners` over the tables in ``tables_dir``."""
    return monthly_active_listeners(_listens(spark, tables_dir))


def plays_by_hour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plays_by_hour` over the tables in ``tables_dir``."""
    return plays_by_hour(_listens(spark, tables_dir))


def plays_by_weekday_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plays_by_weekday` over the tables in ``tables_dir``."""
    return plays_by_weekday(_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

DAY_SQL = ("CASE WHEN regexp_matches(substr(ts, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
        "AND substr(ts, 1, 4) <> '0000' THEN TRY_CAST(substr(ts, 1, 10) AS DATE) END")
_WEEK = "(day - CAST(((day - DATE '1970-01-01') % 7 + 7) % 7 AS INTEGER))"
_DAYS = f"(SELECT *, {DAY_SQL} AS day FROM listens)"
_TRACK_LABELS = """(SELECT track_id, arg_min(track_name, (track_name IS NULL, track_name, artist_name IS NULL, artist_name)) AS track_name,
                           arg_min(artist_name, (track_name IS NULL, track_name, artist_name IS NULL, artist_name)) AS artist_name
                    FROM listens WHERE track_id IS NOT NULL GROUP BY track_id)"""
_WEEKLY_TRACKS = (f"(SELECT {_WEEK} AS week_start, track_id, count(*) AS plays FROM {_DAYS} "
                  "WHERE day IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL)")

WEEKLY_TRACK_COUNTS_SQL = f"""
SELECT week_start, CAST(week_start + 7 AS DATE) AS week_end, track_id, plays FROM {_WEEKLY_TRACKS}
"""

WEEKLY_TOP_TRACKS_SQL = f"""
WITH c AS {_WEEKLY_TRACKS},
     m AS (SELECT *, max(plays) OVER (PARTITION BY week_start) AS top FROM c)
SELECT m.week_start, CAST(m.week_start + 7 AS DATE) AS week_end, m.track_id, m.plays, n.track_name, n.artist_name
FROM m JOIN {_TRACK_LABELS} n USING (track_id) WHERE plays = top
"""

WEEKLY_HITS_SQL = f"""
WITH c AS {_WEEKLY_TRACKS},
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS r FROM c) WHERE r = 1),
     h AS (SELECT *, lag(plays) OVER (ORDER BY week_start) AS prev FROM l)
SELECT h.week_start, CAST(h.week_start + 7 AS DATE) AS week_end, h.track_id, h.plays, n.track_name, n.artist_name
FROM h JOIN {_TRACK_LABELS} n USING (track_id) WHERE h.plays >= 1.5 * h.prev
"""

_WEEKLY_ARTISTS = (f"(SELECT {_WEEK} AS week_start, artist_id, count(*) AS plays FROM {_DAYS} "
                   "WHERE day IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL)")
_ARTIST_LABELS = "(SELECT artist_id, min(artist_name) AS artist_name FROM listens WHERE artist_id IS NOT NULL GROUP BY artist_id)"

WEEKLY_TOP_ARTISTS_SQL = f"""
WITH c AS {_WEEKLY_ARTISTS}, m AS (SELECT *, max(plays) OVER (PARTITION BY week_start) AS top FROM c)
SELECT m.week_start, CAST(m.week_start + 7 AS DATE) AS week_end, m.artist_id, m.plays, n.artist_name
FROM m JOIN {_ARTIST_LABELS} n USING (artist_id) WHERE plays = top
"""

ARTIST_WEEKLY_HITS_SQL = f"""
WITH c AS {_WEEKLY_ARTISTS},
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id) AS r FROM c) WHERE r = 1),
     h AS (SELECT *, lag(plays) OVER (ORDER BY week_start) AS prev FROM l)
SELECT h.week_start, CAST(h.week_start + 7 AS DATE) AS week_end, h.artist_id, h.plays, n.artist_name
FROM h JOIN {_ARTIST_LABELS} n USING (artist_id) WHERE h.plays >= 1.5 * h.prev
"""

WEEKLY_CHART_POSITIONS_SQL = f"""
WITH c AS {_WEEKLY_TRACKS},
     r AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, track_id) AS INTEGER) AS position FROM c) WHERE position <= 10)
SELECT a.week_start, a.position, a.track_id, a.plays, b.position AS previous_position
FROM r a LEFT JOIN r b ON b.track_id = a.track_id AND b.week_start = a.week_start - 7
"""

MONTHLY_TOP_ARTISTS_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, artist_id, count(*) AS plays FROM {_DAYS}
           WHERE day IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL),
     r AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id) AS INTEGER) AS rank FROM c) WHERE rank <= 10)
SELECT r.month, r.rank, r.artist_id, r.plays, n.artist_name FROM r JOIN {_ARTIST_LABELS} n USING (artist_id)
"""

DAILY_LISTENING_TOTALS_SQL = f"""
SELECT day, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM {_DAYS} WHERE day IS NOT NULL GROUP BY day
"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS plays FROM {_DAYS} WHERE day IS NOT NULL GROUP BY 1
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays
FROM (SELECT {PLAY_TIME_SQL} AS t FROM listens) WHERE t IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT day, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM {_DAYS} WHERE day IS NOT NULL GROUP BY day
"""

MONTHLY_ACTIVE_LISTENERS_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {_DAYS} WHERE day IS NOT NULL GROUP BY 1
"""

_LEADERS = "SELECT week_start, arg_min(track_id, (-plays, track_id)) AS track_id, max(plays) AS plays FROM {counts} GROUP BY week_start"

WEEKLY_LEADER_REVISIONS_SQL = f"""
WITH added AS ({MERGE_LISTEN_DROPS_SQL}),
     old AS ({_LEADERS.format(counts=_WEEKLY_TRACKS)}),
     new AS ({_LEADERS.format(counts=_WEEKLY_TRACKS.replace("FROM listens", "FROM (SELECT ts, track_id FROM listens UNION ALL SELECT ts, track_id FROM added)"))})
SELECT week_start, old.track_id, old.plays, new.track_id, new.plays
FROM new LEFT JOIN old USING (week_start) WHERE old.track_id IS DISTINCT FROM new.track_id
"""
