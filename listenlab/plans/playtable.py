"""The clean play table: the log and its late deliveries merged, typed, freed of repeats and
labelled with songs and countries in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.plans import countries, ingest, songs
from listenlab.session import fresh_path
from listenlab.sources import sinks, tables


def clean_plays(typed: DataFrame, members: DataFrame, places: DataFrame) -> DataFrame:
    """One row for each listener, play time and song, however often and in whatever
    spelling it was delivered; ``deliveries`` counts the rows it stands for.

    ``members`` are the songs' ids and names, ``places`` the countries of each listener's
    profile rows. A listener without a country, or with several, has none here. Names join
    last, when each play is one row."""
    plays, known = songs.numbered_songs(typed.select("user_id", "played_at", "track_id", "artist_name", "track_name"), members)
    counted = plays.groupBy("user_id", "played_at", "song_number").agg(F.count(F.lit(1)).alias("deliveries"))
    homes = places.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("iso_a3").alias("iso_a3")).where("n = 1").drop("n")
    return counted.join(homes, "user_id", "left").join(known, "song_number", "left").select(
        "user_id", "played_at", "track_id", "artist_name", "track_name", "iso_a3", "deliveries")


def build_play_table_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the clean play table from the tables in ``tables_dir`` and return it.

    Under ``out_path``, ``plays`` holds the result. ``lines`` and ``rows`` hold the
    delivered lines and the log rows by outcome, those refused with the reason."""
    base = out_path or fresh_path(spark, "play_table")
    log = tables.read_listens(spark, tables_dir).select(*schemas.PLAY_COLUMNS)
    lines = ingest.write_split(ingest.classify_lines(tables.read_listen_lines(spark, tables_dir)), f"{base}/lines")
    added = ingest.new_rows_of_drop(ingest.parsed_lines(lines), log).select(*schemas.PLAY_COLUMNS)
    rows = ingest.write_split(ingest.classify_listens(log.unionByName(added)), f"{base}/rows")
    # Refused rows have no play, but their ids and names still tell which songs are the same.
    members = sinks.write_and_reload(songs.song_members(rows), f"{base}/songs")
    places = countries.listener_countries(tables.read_profiles(spark, tables_dir), tables.read_country_names(spark, tables_dir),
                                          tables.read_country_codes(spark, tables_dir), tables.read_world(spark, tables_dir))
    return sinks.write_and_reload(clean_plays(ingest.typed_listens(rows), members, places), f"{base}/plays")
