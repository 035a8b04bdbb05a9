"""Ingest jobs: typing the log, parsing raw delivered lines, removing repeated deliveries
and merging new drops into the log table.

Jobs that split rows into accepted and quarantined write both as one table partitioned by
``outcome``; readers take the partition they need and Spark prunes the other folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenlab import schemas
from listenlab.functions.hashing import row_digest
from listenlab.functions.time import play_day, play_time
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
TYPED_COLUMNS = ("user_id", "played_at", "artist_id", "artist_name", "track_id", "track_name")
LINE_COLUMNS = ("source", "line_no") + schemas.PLAY_COLUMNS
FIELD_COUNT = len(schemas.PLAY_COLUMNS)


# Typed log -----------------------------------------------------------------------------

def classify_listens(plays: DataFrame) -> DataFrame:
    """Every log row with ``played_at`` (UTC) and an outcome: accepted, or quarantined
    with reason 'no user' (checked first) or 'bad time'."""
    # The play time is selected once; the reason reads the column, so the parse is not
    # repeated inside the CASE branches.
    timed = plays.select(*schemas.PLAY_COLUMNS, play_time("ts").alias("played_at"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("no user"))
               .when(F.col("played_at").isNull(), F.lit("bad time")))
    return timed.select(*schemas.PLAY_COLUMNS, "played_at", reason.alias("reason")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)))


def typed_listens(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == ACCEPTED).select(*TYPED_COLUMNS)


def quarantined_listens(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == QUARANTINED).select(*schemas.PLAY_COLUMNS, "reason")


def with_play_time(rows: DataFrame, name: str = "played_at") -> DataFrame:
    """Rows whose ``ts`` reads as a UTC play time, with that time as ``name``.

    The time comes out of a one-element ``explode``: a NULL filter after a generator is
    not pushed below it, so the parse runs once per row instead of once in the filter
    and again in the projection."""
    parsed = rows.select("*", F.explode(F.array(play_time("ts"))).alias(name))
    return parsed.where(F.col(name).isNotNull())


def load_listens(plays: DataFrame) -> DataFrame:
    """Accepted rows of the log with their UTC play time (repeats stay repeated)."""
    return with_play_time(plays.where(F.col("user_id").isNotNull())).select(*TYPED_COLUMNS)


# Raw lines -----------------------------------------------------------------------------

def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each delivered line on tabs, quotes being ordinary characters.

    Lines with exactly six fields (after dropping one trailing carriage return) are
    accepted with empty fields as NULL; others are quarantined with their field count
    (0 for an empty line)."""
    body = _strip_one_cr(F.col("line"))
    fields = F.split(body, "\t", -1)
    count = F.when(body == F.lit(""), F.lit(0)).otherwise(F.size(fields))
    parsed = [F.when(count == FIELD_COUNT, F.nullif(F.get(fields, i), F.lit(""))).alias(c)
              for i, c in enumerate(schemas.PLAY_COLUMNS)]
    return lines.select("source", "line_no", "line", *parsed, count.cast("int").alias("field_count")).withColumn(
        "outcome", F.when(F.col("field_count") == FIELD_COUNT, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)))


def parsed_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == ACCEPTED).select(*LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == QUARANTINED).select("source", "line_no", "line", "field_count")


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines in the play schema, keyed by (source, line_no)."""
    return parsed_lines(classify_lines(lines))


def late_deliveries(lines: DataFrame, drops: DataFrame, days: int = 7) -> DataFrame:
    """Per delivered file: its plays, those without a valid day, and those dated more than
    ``days`` days before the delivery.

    Files that are only noted in ``drops`` have zeros; for files that are not, the day of
    delivery and the late plays are NULL. Plays are counted per file and day before they
    meet the deliveries, so a large file is a few rows there."""
    counts = (classify_lines(lines).select("source", (F.col("outcome") == ACCEPTED).cast("long").alias("play"), play_day("ts").alias("day"))
              .groupBy("source", "day").agg(F.sum("play").alias("n")))
    noted = drops.select("source", F.to_date("delivered_at").alias("drop_day"))
    dated = noted.join(counts, "source", "full")
    late = F.coalesce(F.sum(F.when(F.col("day") < F.date_sub("drop_day", days), F.col("n"))), F.lit(0))
    return (dated.groupBy("source", "drop_day")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("plays"), F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).alias("undated_plays"),
                 late.alias("late"))
            .select("source", "drop_day", "plays", "undated_plays", F.when(F.col("drop_day").isNotNull(), F.col("late")).alias("late_plays")))


# Repeated deliveries -------------------------------------------------------------------

def dedupe_listens(plays: DataFrame) -> DataFrame:
    """One row per distinct log row (all six columns, NULL equal to NULL).

    Few rows are repeated, so they are dealt out before they are compared: doing it in each
    part of the log first would hold nearly all of that part in memory."""
    return plays.select(*schemas.PLAY_COLUMNS).repartition(*schemas.PLAY_COLUMNS).distinct()


def duplicate_listens(plays: DataFrame) -> DataFrame:
    """Rows delivered two or more times, with the number of copies.

    As for :func:`dedupe_listens`, rows are dealt out before they are counted."""
    return (plays.repartition(*schemas.PLAY_COLUMNS).groupBy(*schemas.PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


# The log table is partitioned by the month of the play day written in ts ('none' when
# there is no day), so a merge reads only the months a drop touches. Months rather than
# days: a drop spans weeks of late plays, and month folders stay large enough to avoid
# small files while still pruning all but a few percent of a multi-year log.
LOG_PARTITION = "log_month"


def log_month(ts: Column | str = "ts") -> Column:
    """Partition value of a log row: the month of its play day as YYYY-MM, or 'none'."""
    return F.coalesce(F.date_format(play_day(ts), "yyyy-MM"), F.lit("none"))


def write_log_table(plays: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write plays as a log table partitioned by play month.

    Rows are rebalanced by month first, so each month is written by few tasks instead
    of every task writing a small file into every month; adaptive execution still
    splits a month that holds a large share of the rows."""
    (plays.select(*schemas.PLAY_COLUMNS).withColumn(LOG_PARTITION, log_month())
     .hint("rebalance", LOG_PARTITION)
     .write.mode(mode).partitionBy(LOG_PARTITION).parquet(path))


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The log table with its ``log_month`` partition column."""
    schema = T.StructType(list(schemas.PLAYS.fields) + [T.StructField(LOG_PARTITION, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def unseen_rows(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """``rows`` whose six columns match none in ``seen`` (NULL equal to NULL). Both carry their
    ``log_month``, and ``seen`` holds no row twice.

    Rows are compared by hash first, so that sorting them rarely compares texts."""
    left, right = (df.withColumn("_hash", F.xxhash64(*schemas.PLAY_COLUMNS)).alias(name) for df, name in ((rows, "l"), (seen, "r")))
    equal = reduce(Column.__and__, (F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in (LOG_PARTITION, *schemas.PLAY_COLUMNS)),
                   F.col("l._hash") == F.col("r._hash"))
    return left.join(right, equal, "left_anti").drop("_hash")


def new_rows_of_drop(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Parsed lines whose six columns match no log row (NULL equal to NULL); of equal new
    lines only the one with the smallest (source, line_no) is kept.

    The log takes part with a digest of each row, since it is far larger than a drop."""
    digest = row_digest(*schemas.PLAY_COLUMNS).alias("_row")
    keyed = parsed.select("*", digest)
    # The log is first cut to rows that the drop holds, and only those are made distinct:
    # copies of one play must not all land on one task of the anti join, whose right side
    # cannot be split.
    known = log.select(digest).join(keyed.select("_row").distinct(), "_row", "left_semi").distinct()
    unseen = keyed.join(known, "_row", "left_anti")
    first = unseen.groupBy(*schemas.PLAY_COLUMNS).agg(
        F.min(F.struct("source", "line_no")).alias("_first"))
    return first.select(F.col("_first.source").alias("source"), F.col("_first.line_no").alias("line_no"),
                        *schemas.PLAY_COLUMNS)


def merge_listen_drops(spark: SparkSession, lines: DataFrame, log_path: str, run_path: str) -> DataFrame:
    """Merge a drop of raw lines into the month-partitioned log table at ``log_path``.

    Lines are parsed (malformed ones quarantined under ``run_path``), lines already in
    the log are skipped, and the new rows are appended. Only the log partitions of
    months the drop holds are read: the month list has one entry per calendar month, a
    bound set by the calendar, not the data. Re-running the same drop adds nothing, since its rows
    are then in the log. Returns the rows this run appended."""
    classified = sinks.write_and_reload(classify_lines(lines), f"{run_path}/lines")
    parsed = parsed_lines(classified)
    months = [r[0] for r in parsed.select(log_month().alias("m")).distinct().collect()]
    log = read_log_table(spark, log_path).where(F.col(LOG_PARTITION).isin(months))
    new = sinks.write_and_reload(new_rows_of_drop(parsed, log), f"{run_path}/new")
    write_log_table(new, log_path, mode="append")
    return new


# Runners --------------------------------------------------------------------------------

def write_split(df: DataFrame, path: str) -> DataFrame:
    """Write classified rows as one table partitioned by outcome, and return it; read
    with the schema given, so that a table without rows can be read back.

    Each outcome is written on its own. One write for both would sort every task's rows by
    outcome in memory, which costs more than reading the input a second time."""
    for outcome in (ACCEPTED, QUARANTINED):
        df.where(F.col("outcome") == outcome).drop("outcome").write.parquet(f"{path}/outcome={outcome}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_listens_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the play log and write it, with its quarantine, as one table partitioned by
    outcome. Returns the typed rows."""
    path = out_path or fresh_path(spark, "listens_typed")
    return typed_listens(write_split(classify_listens(tables.read_listens(spark, tables_dir)), path))


def parse_listen_lines_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the delivered raw lines and write them, with the quarantine, as one table
    partitioned by outcome. Returns the parsed rows."""
    path = out_path or fresh_path(spark, "listen_lines_parsed")
    return parsed_lines(write_split(classify_lines(tables.read_listen_lines(spark, tables_dir)), path))


def late_deliveries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`late_deliveries` over the tables in ``tables_dir``."""
    return late_deliveries(tables.read_listen_lines(spark, tables_dir), tables.read_table(spark, tables_dir, "drops"))


def dedupe_listens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`dedupe_listens` over the tables in ``tables_dir``."""
    return dedupe_listens(tables.read_listens(spark, tables_dir))


def duplicate_listens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`duplicate_listens` over the tables in ``tables_dir``."""
    return duplicate_listens(tables.read_listens(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) -------------------------------

LATE_DELIVERIES_SQL = """
WITH bodies AS (SELECT source, CASE WHEN line LIKE '%' || chr(13) THEN left(line, -1) ELSE line END AS line FROM listen_lines),
plays AS (SELECT source, len(string_split(line, chr(9))) = 6 AS play, try_cast(CASE WHEN regexp_full_match(left(string_split(line, chr(9))[2], 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND left(string_split(line, chr(9))[2], 4) <> '0000' THEN left(string_split(line, chr(9))[2], 10) END AS DATE) AS day FROM bodies)
SELECT coalesce(d.source, p.source) AS source, d.delivered_at::DATE AS drop_day, count(*) FILTER (play) AS plays, count(*) FILTER (play AND day IS NULL) AS undated_plays,
  CASE WHEN d.delivered_at IS NOT NULL THEN count(*) FILTER (play AND day < d.delivered_at::DATE - 7) END AS late_plays
FROM drops d FULL JOIN plays p ON d.source = p.source GROUP BY 1, 2, d.delivered_at
"""

DEDUPE_LISTENS_SQL = "SELECT DISTINCT user_id, ts, artist_id, artist_name, track_id, track_name FROM listens"

DUPLICATE_LISTENS_SQL = """
SELECT user_id, ts, artist_id, artist_name, track_id, track_name, count(*) AS copies
FROM listens GROUP BY ALL HAVING count(*) >= 2
"""

PARSE_LISTEN_LINES_SQL = r"""
WITH b AS (SELECT source, line_no,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS body
           FROM listen_lines),
     s AS (SELECT source, line_no, string_split(body, chr(9)) AS f FROM b WHERE body <> '')
SELECT source, line_no, nullif(f[1], '') AS user_id, nullif(f[2], '') AS ts, nullif(f[3], '') AS artist_id,
       nullif(f[4], '') AS artist_name, nullif(f[5], '') AS track_id, nullif(f[6], '') AS track_name
FROM s WHERE len(f) = 6
"""

# UTC play time of ts in DuckDB, as functions.time.play_time reads it.
PLAY_TIME_SQL = """CASE
  WHEN substr(ts, 1, 4) = '0000' THEN NULL
  WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    OR regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
    AND CAST(substr(ts, 21, 2) AS INTEGER) <= 23 AND CAST(substr(ts, 24, 2) AS INTEGER) <= 59
    THEN try_strptime(substr(ts, 1, 10) || ' ' || substr(ts, 12, 8), '%Y-%m-%d %H:%M:%S')
         - to_minutes((CASE WHEN substr(ts, 20, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(ts, 21, 2) AS INTEGER) * 60 + CAST(substr(ts, 24, 2) AS INTEGER)))
END"""

LOAD_LISTENS_SQL = f"""
SELECT user_id, played_at, artist_id, artist_name, track_id, track_name
FROM (SELECT *, {PLAY_TIME_SQL} AS played_at FROM listens)
WHERE user_id IS NOT NULL AND played_at IS NOT NULL
"""

MERGE_LISTEN_DROPS_SQL = f"""
WITH p AS ({PARSE_LISTEN_LINES_SQL}),
     n AS (SELECT * FROM p WHERE NOT EXISTS (
             SELECT 1 FROM listens l WHERE l.user_id IS NOT DISTINCT FROM p.user_id AND l.ts IS NOT DISTINCT FROM p.ts
               AND l.artist_id IS NOT DISTINCT FROM p.artist_id AND l.artist_name IS NOT DISTINCT FROM p.artist_name
               AND l.track_id IS NOT DISTINCT FROM p.track_id AND l.track_name IS NOT DISTINCT FROM p.track_name)),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ts, artist_id, artist_name, track_id, track_name
                                        ORDER BY source, line_no) AS rn FROM n)
SELECT source, line_no, user_id, ts, artist_id, artist_name, track_id, track_name FROM r WHERE rn = 1
"""
