"""Artists that many listeners play in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab.operators.aggregates import count_rows, not_null
from listenlab.operators.sessions import session_items
from listenlab.plans.ingest import load_listens
from listenlab.plans.listeners import SESSION_GAP_SECONDS
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables

MIN_PERCENT = 1
MIN_LISTENERS = 2


def listening_sequences(plays: DataFrame, min_percent: int = MIN_PERCENT, min_listeners: int = MIN_LISTENERS,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sequences of two or more different artists that at least ``min_percent`` of all
    listeners, and ``min_listeners``, play in that order within a session.

    Other plays may lie between, and how often a listener repeats a sequence doesn't
    matter. Plays at the same second are ordered by artist id. Sequences have any length.

    Each pass makes the sequences found so far longer by one artist. A sequence can only be
    common if it is without its first and without its last artist, so few are tried. Of a
    sequence's places in a session only the one that ends first is kept: whatever follows
    a later one follows it too."""
    def written(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_and_reload(df, fresh_path(plays.sparkSession, name))

    heard = written(session_items(load_listens(plays), gap_seconds=gap_seconds, rows=plays.count()), "session_artists")
    listeners = heard.select("user_id").distinct().count()
    least = max(min_listeners, -(-listeners * min_percent // 100))

    def common(held: DataFrame) -> DataFrame:
        counted = count_rows(held.select("user_id", "artist_ids").distinct(), "artist_ids", "listeners")
        return written(counted.where(F.col("listeners") >= least), "common_sequences")

    heard = not_null(heard, "artist_id")
    place = ["user_id", "session"]
    held = heard.groupBy(*place, F.array("artist_id").alias("artist_ids")).agg(F.min("second").alias("end"))
    found = [common(held)]
    heard = heard.join(found[0].select(F.col("artist_ids")[0].alias("artist_id")), "artist_id", "left_semi")
    while not found[-1].isEmpty():
        known = found[-1].select("artist_ids")
        last = F.element_at("artist_ids", -1)
        after = (F.col("second") > F.col("end")) | ((F.col("second") == F.col("end")) & (F.col("artist_id") > last))
        longer = (held.join(known, "artist_ids", "left_semi").join(heard, place)
                  .where(after & ~F.array_contains("artist_ids", F.col("artist_id")))
                  .select(*place, F.concat("artist_ids", F.array("artist_id")).alias("artist_ids"), "second"))
        rest = F.slice("artist_ids", 2, len(found))
        tried = longer.withColumn("rest", rest).join(known.withColumnRenamed("artist_ids", "rest"), "rest", "left_semi")
        held = written(tried.groupBy(*place, "artist_ids").agg(F.min("second").alias("end")), "held_sequences")
        found.append(common(held))
    return reduce(DataFrame.unionByName, found[1:] or found)


# Runs -----------------------------------------------------------------------------------

def listening_sequences_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`listening_sequences` over the log in ``tables_dir``."""
    return listening_sequences(tables.read_listens(spark, tables_dir))
