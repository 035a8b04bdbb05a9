"""Delivery-quality reports over the play log and its link to the profile export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.functions.time import play_day
from listenlab.operators.aggregates import count_rows, not_null
from listenlab.sources import tables

_BLANK = r"(?U)^\s*$"


def listens_quality_report(plays: DataFrame) -> DataFrame:
    """Per log column: rows, NULLs, blank values and distinct non-NULL values.

    The columns are unpivoted into (column, value) rows and reduced per distinct
    value with a map-side combine, so each column's distinct count costs one shuffle of
    distinct values rather than one distinct aggregate per column. Play times are nearly all
    different: combining them first would only hold them in memory, so they are dealt out
    before they are counted."""
    cols = list(schemas.PLAY_COLUMNS)
    long = plays.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols if c != "ts"])).alias("_kv"))
    per_value = count_rows(long.select("_kv.column", "_kv.value"), ["column", "value"], "_n").unionByName(
        count_rows(plays.select(F.col("ts").alias("value")).repartition("value"), "value", "_n").withColumn("column", F.lit("ts")))
    stats = per_value.groupBy("column").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_rows"),
        F.sum(F.when(F.col("value").rlike(_BLANK), F.col("_n")).otherwise(0)).cast("long").alias("blank_rows"),
        F.count(F.col("value")).alias("distinct_values"))
    # Every row gives each column one value, so a column's value counts sum to the row
    # count. The fixed list of six names keeps all columns when the table is empty.
    names = plays.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(F.broadcast(stats), "column", "left")
            .select("column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("rows", "null_rows", "blank_rows", "distinct_values")]))


def invalid_play_times(plays: DataFrame) -> DataFrame:
    """Raw time texts (NULL included) that give no calendar day, with their row counts."""
    return count_rows(plays.where(play_day("ts").isNull()), "ts", "rows")


def name_conflicts(plays: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Ids shown under two or more distinct non-NULL names (compared exactly), with the
    sorted names and the id's total plays. Names are gathered per id only after a hash
    aggregate on (id, name), so a list holds one entry per name variant."""
    pairs = count_rows(not_null(plays, id_col), [id_col, name_col], "_n")
    per_id = pairs.groupBy(id_col).agg(
        F.sort_array(F.collect_list(name_col)).alias("names"), F.sum("_n").cast("long").alias("plays"))
    return per_id.where(F.size("names") >= 2).select(id_col, "names", "plays")


def track_name_conflicts(plays: DataFrame) -> DataFrame:
    """Track ids shown under two or more names, with the sorted names and total plays."""
    return name_conflicts(plays, "track_id", "track_name")


def artist_name_conflicts(plays: DataFrame) -> DataFrame:
    """Artist ids shown under two or more names (case variants included)."""
    return name_conflicts(plays, "artist_id", "artist_name")


def users_without_profile(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listeners with plays but no profile row, with their play counts."""
    per_user = count_rows(not_null(plays, "user_id"), "user_id")
    # Distinct ids: a repeated profile id cannot pile up on the anti join's build side.
    ids = profiles.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    return per_user.join(ids, "user_id", "left_anti")


# Runners --------------------------------------------------------------------------------

def listens_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`listens_quality_report` over the tables in ``tables_dir``."""
    return listens_quality_report(tables.read_listens(spark, tables_dir))


def invalid_play_times_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`invalid_play_times` over the tables in ``tables_dir``."""
    return invalid_play_times(tables.read_listens(spark, tables_dir))


def track_name_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`track_name_conflicts` over the tables in ``tables_dir``."""
    return track_name_conflicts(tables.read_listens(spark, tables_dir))


def artist_name_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`artist_name_conflicts` over the tables in ``tables_dir``."""
    return artist_name_conflicts(tables.read_listens(spark, tables_dir))


def users_without_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`users_without_profile` over the tables in ``tables_dir``."""
    return users_without_profile(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

_DAY_SQL = ("CASE WHEN regexp_matches(substr({c}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            "AND substr({c}, 1, 4) <> '0000' THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END")
DAY_OF_TS_SQL = _DAY_SQL.format(c="ts")

INVALID_PLAY_TIMES_SQL = f"SELECT ts, count(*) AS rows FROM listens WHERE ({DAY_OF_TS_SQL}) IS NULL GROUP BY ts"

TRACK_NAME_CONFLICTS_SQL = """
SELECT track_id, list_sort(list_distinct(list(track_name))) AS names, count(*) AS plays
FROM listens WHERE track_id IS NOT NULL GROUP BY track_id
HAVING count(DISTINCT track_name) >= 2
"""

USERS_WITHOUT_PROFILE_SQL = """
SELECT user_id, count(*) AS plays FROM listens
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM profiles WHERE id IS NOT NULL)
GROUP BY user_id
"""

LISTENS_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) - count({c}) AS null_rows, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) AS blank_rows, "
    f"count(DISTINCT {c}) AS distinct_values FROM listens"
    for c in schemas.PLAY_COLUMNS)

ARTIST_NAME_CONFLICTS_SQL = """
SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names, count(*) AS plays
FROM listens WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING count(DISTINCT artist_name) >= 2
"""
