"""Profile export jobs: the age chart, the typed profile table and conflicting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.functions.text import age_bucket, plain_pair_line, whole_number
from listenlab.functions.time import signup_date
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables, text


def age_histogram(profiles: DataFrame) -> DataFrame:
    """Profile rows per age range label (every row counts once, NULL ids included)."""
    return profiles.groupBy(age_bucket("age").alias("age_bucket")).agg(F.count(F.lit(1)).alias("users"))


def _versions(profiles: DataFrame) -> DataFrame:
    """Distinct full profile rows (NULL equal to NULL) with their row counts."""
    return profiles.groupBy(*schemas.PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def load_profiles(profiles: DataFrame) -> DataFrame:
    """One row per non-NULL id: row and version counts, and the typed columns of one of
    its rows (all taken from the same row)."""
    versions = _versions(profiles.where(F.col("id").isNotNull()))
    picked = F.min(F.struct(*[F.col(c) for c in ("gender", "age", "country", "registered")]))
    per_id = versions.groupBy("id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"), picked.alias("_row"))
    return per_id.select(
        "id", "rows", "versions",
        F.col("_row.gender").alias("gender"),
        whole_number(F.col("_row.age"), "int").alias("age_years"),
        F.col("_row.country").alias("country"),
        signup_date(F.col("_row.registered")).alias("registered"))


def conflicting_profiles(profiles: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many rows and how many distinct versions."""
    versions = _versions(profiles.where(F.col("id").isNotNull()))
    per_id = versions.groupBy("id").agg(F.sum("_n").cast("long").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("rows") >= 2)


# Runners --------------------------------------------------------------------------------

def age_histogram_job(spark: SparkSession, profiles_tsv: str, out_path: str | None = None,
                      null_value: str = "") -> DataFrame:
    """Read the tab-separated profile export, count rows per age range, and write one
    ``label,count`` line per range ordered by label. Returns the counts table."""
    base = out_path or fresh_path(spark, "age_histogram")
    counts = sinks.write_and_reload(age_histogram(text.read_profiles_tsv(spark, profiles_tsv, null_value)), f"{base}/table")
    sinks.write_text(counts, plain_pair_line("age_bucket", "users"), f"{base}/lines",
                     order_by=[F.col("age_bucket")])
    return counts


def load_profiles_job(spark: SparkSession, profiles_tsv: str, out_path: str | None = None,
                      null_value: str = "") -> DataFrame:
    """Read the tab-separated profile export by position and write the typed profiles
    table (one row per id). Returns the written table."""
    path = out_path or fresh_path(spark, "profiles")
    return sinks.write_and_reload(load_profiles(text.read_profiles_tsv(spark, profiles_tsv, null_value)), path)


def conflicting_profiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`conflicting_profiles` over the tables in ``tables_dir``."""
    return conflicting_profiles(tables.read_profiles(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT age, TRY_CAST(CASE WHEN regexp_matches(trim(age, E' \\t\\n\\r'), '^-?[0-9]+$')
                                      THEN trim(age, E' \\t\\n\\r') END AS HUGEINT) AS n FROM profiles)
SELECT CASE WHEN age IS NULL THEN 'Not set' WHEN n IS NULL THEN 'Error'
            WHEN n <= 20 THEN '0 - 20' WHEN n <= 30 THEN '21 - 30' WHEN n <= 40 THEN '31 - 40'
            WHEN n <= 50 THEN '41 - 50' WHEN n <= 65 THEN '51 - 65' ELSE '65+' END AS age_bucket,
       count(*) AS users
FROM a GROUP BY 1
"""

CONFLICTING_PROFILES_SQL = """
WITH v AS (SELECT id, gender, age, country, registered, count(*) AS n
           FROM profiles WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions FROM v GROUP BY id HAVING sum(n) >= 2
"""
