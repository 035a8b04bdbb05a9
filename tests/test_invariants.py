"""Laws that tie the jobs together: totals reconcile, subsets hold, layout does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listenlab.plans import countries, ingest, profiles, trends
from listenlab.sources import tables


@pytest.fixture(scope="module")
def data(spark, tables_dir):
    t = {n: tables.read_table(spark, tables_dir, n)
         for n in ("listens", "profiles", "country_names", "country_codes", "world")}
    return t


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_profile_counts_sum_to_profile_rows(data):
    n = data["profiles"].count()
    assert _total(profiles.age_histogram(data["profiles"]), "users") == n
    assert _total(countries.users_by_country(data["profiles"]), "users") == n
    mapped = _total(countries.users_map_table(data["profiles"], data["country_names"], data["country_codes"],
                                              data["world"]), "users")
    unmatched = _total(countries.unmatched_countries(data["profiles"], data["country_names"],
                                                     data["country_codes"], data["world"]), "users")
    assert mapped + unmatched == n


def test_country_plays_sum_to_matched_pairs(data):
    plays, prof = data["listens"], data["profiles"]
    pairs = plays.where("user_id IS NOT NULL").join(prof, plays["user_id"] == prof["id"]).count()
    assert _total(countries.plays_by_country(plays, prof), "plays") == pairs


def test_map_table_has_one_row_per_world_country(data):
    got = countries.plays_map_table(data["listens"], data["profiles"], data["country_names"],
                                    data["country_codes"], data["world"])
    assert got.count() == data["world"].count() and got.where("plays < 0").count() == 0


def test_hits_are_rows_of_the_weekly_leaders(data):
    plays = data["listens"]
    assert trends.weekly_hits(plays).exceptAll(trends.weekly_top_tracks(plays)).count() == 0
    assert trends.artist_weekly_hits(plays).exceptAll(trends.weekly_top_artists(plays)).count() == 0


def test_weekly_counts_cover_every_dated_play_with_a_track(data):
    plays = data["listens"]
    dated = trends.with_day(plays).where("track_id IS NOT NULL").count()
    assert _total(trends.weekly_track_counts(plays), "plays") == dated


def test_copies_reconcile_with_dedupe(data):
    plays = data["listens"]
    extra = _total(ingest.duplicate_listens(plays), "copies") - ingest.duplicate_listens(plays).count()
    assert extra == plays.count() - ingest.dedupe_listens(plays).count()
