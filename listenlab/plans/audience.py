"""The audience as a whole: how long listeners stay and who is about to leave, how many are
active, who they are by country, age and month, and panels drawn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from listenlab.functions.hashing import unit_draw
from listenlab.functions.text import age_bucket
from listenlab.functions.time import month_start, play_day
from listenlab.operators.aggregates import count_rows, not_null, top_k
from listenlab.operators.joins import with_profiles
from listenlab.plans.approx import HLL_LG_K
from listenlab.plans.listeners import AGE_BUCKET_SQL
from listenlab.plans.trends import DAY_SQL, with_day
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

# A day that stands for a missing time, and days without a play after which a listener has left.
NO_TIME = "1970-01-01"
AWAY_DAYS = 28
WINDOW_DAYS = 28
PANEL_SIZE = 20
# Forecasts made, one for each span of AWAY_DAYS back from the log's last day.
FORECASTS = 14
# A group of listeners is trusted like this many observations of listeners at large.
PRIOR_LISTENERS = 5


def listener_retention(plays: DataFrame, away_days: int = AWAY_DAYS) -> DataFrame:
    """The share of listeners still active n whole weeks after their first play (Kaplan and
    Meier's product-limit estimate).

    Who played in the log's last ``away_days`` may well go on, so such histories count as
    long as they were seen and not as ended. One row per week up to the longest history."""
    days = with_day(plays).where(F.col("day") != F.lit(NO_TIME).cast("date"))
    spans = sinks.write_and_reload(days.groupBy("user_id").agg(F.min("day").alias("first"), F.max("day").alias("last")),
                                   fresh_path(plays.sparkSession, "listener_spans"))
    end = F.lit(spans.agg(F.max("last")).first()[0]).cast("date")
    weeks = F.floor(F.datediff("last", "first") / 7).cast("int")
    ended = (not_null(spans, "user_id").groupBy(weeks.alias("week"))
             .agg(F.count(F.lit(1)).alias("listeners"), F.count_if(F.datediff(end, "last") > away_days).alias("left_now")))
    every = ended.agg(F.max("week").alias("longest")).where("longest is not null").select(F.explode(F.sequence(F.lit(0), "longest")).alias("week"))
    # One row per week of the calendar, so these windows are small.
    later, earlier = Window.orderBy(F.col("week").desc()), Window.orderBy("week")
    counted = every.join(ended, "week", "left").select("week", F.sum(F.coalesce("listeners", F.lit(0))).over(later).alias("at_risk"), F.coalesce("left_now", F.lit(0)).alias("left_now"))
    return counted.select("week", "at_risk", "left_now", F.product(1 - F.col("left_now") / F.col("at_risk")).over(earlier).alias("retained"))


def lapse_forecast(plays: DataFrame, forecasts: int = FORECASTS, away_days: int = AWAY_DAYS) -> DataFrame:
    """How likely each active listener is to play nothing in the next ``away_days``, and
    whether that came true; ``lapsed`` is NULL for the last forecast, made on the log's end.

    The log is cut into spans of ``away_days``, counted back from its last day. Who played
    in a span gets a forecast on its last day: the share that lapsed among listeners with
    about as many active days, and as long without a play by then, in all spans whose
    outcome was known. Small groups lean towards the overall share."""
    days = sinks.write_and_reload(with_day(plays).select("user_id", "day").distinct(), fresh_path(plays.sparkSession, "active_days"))
    end = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    # Span 0 is the latest. A listener's spans are bounded by the calendar, whatever they play.
    ago = F.datediff(end, "day")
    heard = not_null(days, "user_id").where(F.col("day") != F.lit(NO_TIME).cast("date"))
    spans = heard.groupBy("user_id", F.floor(ago / away_days).cast("int").alias("span")).agg(F.count(F.lit(1)).alias("days"), F.min(ago % away_days).alias("quiet"))
    next_span = F.lag("span").over(Window.partitionBy("user_id").orderBy("span"))
    lapsed = F.when(F.col("span") > 0, F.coalesce(next_span != F.col("span") - 1, F.lit(True)))
    spans = sinks.write_and_reload(
        spans.select("user_id", "span", F.floor(F.log2("days")).alias("activity"), F.floor(F.log2(F.col("quiet") + 1)).alias("silence"), lapsed.alias("lapsed")),
        fresh_path(plays.sparkSession, "active_spans"))

    # From here on there is a row for each span and kind of listener, a few for each month.
    kind = ["activity", "silence"]
    seen = spans.groupBy("span", *kind).agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("gone"))
    order = F.col("span").desc()
    everyone = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy(*kind).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)

    def known(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    overall = (known("gone", everyone) + 1) / (known("n", everyone) + 2)
    chance = (known("gone", alike) + PRIOR_LISTENERS * overall) / (known("n", alike) + PRIOR_LISTENERS)
    return spans.where(F.col("span") < forecasts).join(seen.select("span", *kind, chance.alias("probability")), ["span", *kind]).select(
        F.date_sub(end, F.col("span") * away_days).alias("cutoff"), "user_id", "lapsed", "probability")


def rolling_active_listeners(plays: DataFrame, window_days: int = WINDOW_DAYS, lg_k: int = HLL_LG_K) -> DataFrame:
    """For each day, estimated distinct listeners and exact plays of the ``window_days`` that
    end with it. Days without plays have a row if their window holds any.

    Each day's listeners are summarised once; the windows merge these summaries."""
    daily = sinks.write_and_reload(with_day(plays).groupBy("day").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"), F.count(F.lit(1)).alias("plays")),
                                   fresh_path(plays.sparkSession, "daily_sketches"))
    end = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    seen_on = F.explode(F.sequence("day", F.least(F.date_add("day", window_days - 1), end)))
    return daily.select(seen_on.alias("day"), "sketch", "plays").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("listeners_est"), F.sum("plays").alias("plays"))


def plays_cube(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays and distinct listeners by country, age range and month, with all subtotals.

    ``all_countries``, ``all_ages`` and ``all_months`` tell a merged column from a missing
    value; both are NULL. Plays are counted per listener and month before they meet the
    profiles, each of which counts them again."""
    months = plays.select("user_id", month_start(play_day("ts")).alias("month"))
    matched = with_profiles(count_rows(not_null(months, "user_id"), ["user_id", "month"]), profiles, keep=("country", "age"))
    keys = ["country", "age_bucket", "month"]
    merged = [F.grouping(key).cast("boolean").alias(name) for key, name in zip(keys, ("all_countries", "all_ages", "all_months"))]
    return matched.withColumn("age_bucket", age_bucket("age")).cube(*keys).agg(*merged, F.sum("plays").alias("plays"), F.count_distinct("user_id").alias("listeners"))


def weighted_listener_sample(plays: DataFrame, size: int = PANEL_SIZE, seed: int = 42) -> DataFrame:
    """``size`` different listeners in the order drawn, each draw in proportion to the plays
    of those left; all of them if there are fewer.

    Every listener waits a random time that is shorter the more they played, and the first
    ones make the panel, which gives just those chances. Times follow from the seed and the
    listener's id, so the layout of the input doesn't matter."""
    counted = count_rows(not_null(plays, "user_id"), "user_id")
    waits = counted.withColumn("wait", -F.log(1 - unit_draw(seed, "panel", "user_id")) / F.col("plays"))
    order = [F.col("wait"), F.col("user_id")]
    return top_k(waits, order, size).select(F.row_number().over(Window.orderBy(*order)).alias("draw"), "user_id", "plays")


# Runs -----------------------------------------------------------------------------------

def listener_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`listener_retention` over the log in ``tables_dir``."""
    return listener_retention(tables.read_listens(spark, tables_dir))


def lapse_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`lapse_forecast` over the log in ``tables_dir``."""
    return lapse_forecast(tables.read_listens(spark, tables_dir))


def rolling_active_listeners_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`rolling_active_listeners` over the log in ``tables_dir``."""
    return rolling_active_listeners(tables.read_listens(spark, tables_dir))


def plays_cube_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`plays_cube` over the tables in ``tables_dir``."""
    return plays_cube(tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir))


def weighted_listener_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`weighted_listener_sample` over the log in ``tables_dir``."""
    return weighted_listener_sample(tables.read_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

LISTENER_RETENTION_SQL = f"""
WITH d AS (SELECT user_id, {DAY_SQL} AS day FROM listens),
     s AS (SELECT user_id, min(day) AS first, max(day) AS last, (SELECT max(day) FROM d WHERE day <> DATE '1970-01-01') AS final
           FROM d WHERE day <> DATE '1970-01-01' AND user_id IS NOT NULL GROUP BY ALL),
     w AS (SELECT (last - first) // 7 AS weeks, final - last > 28 AS gone FROM s),
     n AS (SELECT unnest(range(max(weeks) + 1)) AS week FROM w),
     c AS (SELECT week, count(*) FILTER (weeks >= week) AS at_risk, count(*) FILTER (weeks = week AND gone) AS left_now FROM n, w GROUP BY week)
SELECT CAST(week AS INTEGER) AS week, at_risk, left_now, product(1 - left_now / at_risk) OVER (ORDER BY week) AS retained FROM c
"""

PLAYS_CUBE_SQL = f"""
WITH m AS (SELECT p.country, {AGE_BUCKET_SQL} AS age_bucket, CAST(date_trunc('month', {DAY_SQL}) AS DATE) AS month, user_id
           FROM listens JOIN profiles p ON p.id = user_id)
SELECT country, age_bucket, month, grouping(country) = 1 AS all_countries, grouping(age_bucket) = 1 AS all_ages, grouping(month) = 1 AS all_months,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM m GROUP BY CUBE (country, age_bucket, month) HAVING count(*) > 0
"""
