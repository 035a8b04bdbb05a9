"""Odd input that once gave wrong rows: late copies, new checkpoints, malformed answers,
line breaks, very long numbers, empty tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.functions.geocode import country_code_from_answer
from listenlab.functions.text import age_bucket
from listenlab.functions.time import play_time
from listenlab.plans import approx, countries, ingest, profiles, trends
from listenlab.sources import text
from tests.conftest import as_multiset

PLAY = ("u1", "2005-01-06T10:00:00Z", "a", "A", "t1", "T1")


def values(spark, rows, column):
    return [r[0] for r in spark.createDataFrame([(x,) for x in rows], "x string").select(column).collect()]


def deliver(spark, inbox, rows):
    spark.createDataFrame(rows, schemas.PLAYS).write.mode("append").parquet(inbox)


def test_malformed_geocoder_answers(spark):
    good = '[{"types": ["country"], "address_components": [{"short_name": "FR", "types": ["country"]}]}]'
    malformed = [good + " tail", good[1:-1], good[:-5], good[:-1], good + "}", good + ', "a": 1', good + ", []", good + "]", "[" + good, good + good, "[]", "", None]
    assert values(spark, [good, *malformed], country_code_from_answer("x")) == ["FR"] + [None] * len(malformed)


def test_play_times_with_line_breaks_and_far_offsets(spark):
    texts = ["2005-01-06T10:00:00Z", "2005-01-06T10:00:00Z\n", "2005-01-06 10:00:00\n", "2005-01-06T10:00:00+01:00\n", "9999-12-31T23:30:00-01:00", "0001-01-01T00:30:00+01:00"]
    assert values(spark, texts, play_time("x")) == [datetime.datetime(2005, 1, 6, 10)] + [None] * 5


def test_ages_of_any_length(spark):
    texts = ["9" * 40, "-" + "9" * 40, "0" * 50 + "7x", "65", "66"]
    assert values(spark, texts, age_bucket("x")) == ["65+", "0 - 20", "Error", "51 - 65", "65+"]


def test_padded_counts_keep_any_character(spark):
    lines = spark.createDataFrame([('"a b", "3"',), ('"a\nb", "4"',)], "line string")
    assert [tuple(r) for r in text.parse_padded_counts(lines).collect()] == [("a b", 3), ("a\nb", 4)]


def test_empty_tables_are_written_and_read(spark):
    base = tempfile.mkdtemp()
    for name, schema in (("listens", schemas.PLAYS), ("listen_lines", schemas.LISTEN_LINES)):
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    assert ingest.load_listens_job(spark, base).count() == ingest.parse_listen_lines_job(spark, base).count() == 0


def test_weekly_leaders_come_in_order(spark):
    rows = [("u", f"2005-{m:02d}-{d:02d}T00:00:00Z", "a", "A", f"t{d}", "T") for m in range(1, 13) for d in range(1, 28)]
    plays = spark.createDataFrame(rows, schemas.PLAYS).repartition(8)
    got = [(r.week_start, r.track_id) for r in trends.weekly_top_tracks(plays).collect()]
    assert got == sorted(got) and len(got) > 50


def test_profiles_are_typed(spark):
    rows = [("u1", "f", " 33 ", "X", "Mar 1, 2009"), ("u2", None, "abc", None, "soon")]
    rows += [("u1", "f", " 33 ", "X", "Mar 1, 2009"), (None, "m", "40", "X", None)]
    got = sorted(tuple(r) for r in profiles.load_profiles(spark.createDataFrame(rows, schemas.PROFILES)).collect())
    assert got == [("u1", 2, 1, "f", 33, "X", datetime.date(2009, 3, 1)), ("u2", 1, 1, None, None, None, None)]


def test_daily_listener_estimates(spark, tables_dir):
    plays = spark.read.schema(schemas.PLAYS).parquet(f"{tables_dir}/listens.parquet")
    exact = {r.day: r for r in trends.daily_listening_totals(plays).collect()}
    got = approx.approx_daily_listeners(plays).collect()
    assert {r.day for r in got} == set(exact)
    assert all(r.plays == exact[r.day].plays and abs(r.listeners_est - exact[r.day].listeners) <= 1 + 0.08 * exact[r.day].listeners for r in got)


def test_heavy_hitters_with_more_tracks_than_counters(spark):
    tracks = spark.range(60_000).select(F.concat(F.lit("t"), F.col("id") % 9000).alias("track_id")).union(
        spark.range(4000).select(F.concat(F.lit("hot"), F.col("id") % 10).alias("track_id")))
    got = approx.approx_top_tracks(tracks, k=10, candidates=50, tracked=4096).collect()
    assert as_multiset((r.track_id, r.plays_est) for r in got) == as_multiset((f"hot{i}", 400) for i in range(10))


def test_lookup_files_and_plain_counts(spark):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/codes.csv", "w") as file:
        file.write('"English name", "Alpha-3 code", "Alpha-2 code"\n"Namibia", "NAM", "NA"\n"x", " a""b ", ""\n')
    assert [tuple(r) for r in text.read_country_codes(spark, f"{folder}/codes.csv").collect()] == [(1, "NA", "NAM"), (2, "", ' a"b ')]
    with open(f"{folder}/ages.txt", "w") as file:
        file.write("21 - 30,183\nNot set,2\na,b,3\njunk\n")
    assert [tuple(r) for r in text.read_plain_counts(spark, f"{folder}/ages.txt").collect()] == [("21 - 30", 183), ("Not set", 2), ("a,b", 3), (None, None)]


def test_late_deliveries(spark, tables_dir, duck):
    got = ingest.late_deliveries_report(spark, tables_dir).collect()
    assert as_multiset(got) == as_multiset(duck.sql(ingest.LATE_DELIVERIES_SQL).fetchall()) and sum(r.late_plays or 0 for r in got) > 0


def test_leader_revisions(spark, tables_dir, duck):
    got = trends.weekly_leader_revisions_report(spark, tables_dir).collect()
    assert as_multiset(got) == as_multiset(duck.sql(trends.WEEKLY_LEADER_REVISIONS_SQL).fetchall()) and got


def test_signature_artists(spark, tables_dir, duck):
    got = countries.signature_artists_report(spark, tables_dir).collect()
    assert as_multiset(got) == as_multiset(duck.sql(countries.SIGNATURE_ARTISTS_SQL).fetchall()) and got
