"""Small made-up logs (invented for these tests) that pin the tie, name, join and week rules."""

from __future__ import annotations

import datetime as dt

from listenlab import schemas
from listenlab.plans import charts, countries, listeners, quality, trends


def plays_df(spark, rows):
    full = [tuple(r) + (None,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.PLAYS)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PROFILES)


def test_top_k_breaks_ties_by_id_and_skips_null(spark):
    rows = ([("u", "2024-01-01", None, None, "a")] * 3 + [("u", "2024-01-01", None, None, "c")] * 2
            + [("u", "2024-01-01", None, None, "b")] * 2 + [("u", "2024-01-01", None, None, None)] * 9)
    got = [(r.track_id, r.plays) for r in charts.top_tracks(plays_df(spark, rows), k=2).collect()]
    assert got == [("a", 3), ("b", 2)]


def test_name_pick_prefers_a_set_name(spark):
    rows = [("u", "t", "x", None, "t1", None), ("u", "t", "x", "b", "t1", "z"), ("u", "t", "x", "c", "t1", "a")]
    out = charts.top_artists(plays_df(spark, rows)).first()
    assert out.artist_name in {"b", "c"}
    labels = trends._track_labels(plays_df(spark, rows)).first()
    assert (labels.track_name, labels.artist_name) in {("z", "b"), ("a", "c")}


def test_heavy_users_cut_before_join(spark):
    rows = [("u1", "t")] * 3 + [("u2", "t")] * 2 + [("u3", "t")]
    prof = profiles_df(spark, [("u2", "m", "30", "Xland", "Mar 1, 2009"), ("u3", "f", None, None, None)])
    got = [(r.user_id, r.plays) for r in charts.heavy_users(plays_df(spark, rows), prof, k=2).collect()]
    assert got == [("u2", 2)]


def test_repeated_profile_repeats_the_listener(spark):
    rows = [("u1", "t")] * 2
    prof = profiles_df(spark, [("u1", "m", "30", "X", None)] * 2)
    assert charts.heavy_users(plays_df(spark, rows), prof).count() == 2
    per_country = countries.plays_by_country(plays_df(spark, rows), prof).collect()
    assert [(r.country, r.plays) for r in per_country] == [("X", 4)]


def test_null_country_is_one_group(spark):
    prof = profiles_df(spark, [("a", None, None, None, None), ("b", None, None, None, None)])
    got = countries.country_count_lines(countries.users_by_country(prof)).collect()
    assert [r.line for r in got] == ['"None", "2"']


def test_aliases_add_up_on_the_map(spark):
    prof = profiles_df(spark, [(f"u{i}", None, None, "Xland", None) for i in range(2)]
                       + [(f"v{i}", None, None, " republic of xland ", None) for i in range(3)])
    names = spark.createDataFrame([("Xland", "XL"), ("Republic of Xland", "XL")], schemas.COUNTRY_NAMES)
    codes = spark.createDataFrame([(1, "XL", "XLD"), (2, "XL", "BAD")], schemas.COUNTRY_CODES)
    world = spark.createDataFrame([("XLD", "Xland", "Y", 1), ("ZZZ", "Z", "Y", 1)], schemas.WORLD)
    got = sorted(tuple(r) for r in countries.users_map_table(prof, names, codes, world).collect())
    assert got == [("XLD", 5), ("ZZZ", 0)]


def _week_rows():
    day = {"2024-01-04": "a=2,b=1", "2024-01-11": "b=3", "2024-01-18": "a=4", "2024-01-25": "b=6,c=6",
           "2024-02-08": "c=8", "2024-02-15": "a=1", "2024-02-22": "a=2"}
    rows = []
    for d, spec in day.items():
        for part in spec.split(","):
            track, n = part.split("=")
            rows += [("u", f"{d}T12:00:00Z", "ar", "Artist", track, track.upper())] * int(n)
    # Boundary plays: the last second of the first week and the first of the second.
    rows[0] = ("u", "2024-01-10T23:59:59Z", "ar", "Artist", "a", "A")
    rows.append(("u", "2024-01-11T00:00:00Z", "ar", "Artist", "b", "B"))
    rows.remove(("u", "2024-01-11T12:00:00Z", "ar", "Artist", "b", "B"))
    return rows


def test_weekly_leaders_and_hits(spark):
    plays = plays_df(spark, _week_rows())
    leaders = sorted((r.week_start, r.track_id) for r in trends.weekly_top_tracks(plays).collect())
    weeks = [dt.date(2024, 1, 4), dt.date(2024, 1, 11), dt.date(2024, 1, 18), dt.date(2024, 1, 25),
             dt.date(2024, 2, 8), dt.date(2024, 2, 15), dt.date(2024, 2, 22)]
    assert leaders == [(weeks[0], "a"), (weeks[1], "b"), (weeks[2], "a"), (weeks[3], "b"), (weeks[3], "c"),
                       (weeks[4], "c"), (weeks[5], "a"), (weeks[6], "a")]
    hits = sorted((r.week_start, r.track_id, r.plays) for r in trends.weekly_hits(plays).collect())
    assert hits == [(weeks[1], "b", 3), (weeks[3], "b", 6), (weeks[6], "a", 2)]


def test_empty_log_gives_empty_results(spark):
    empty = plays_df(spark, [])
    prof = profiles_df(spark, [])
    assert trends.weekly_hits(empty).count() == 0
    assert charts.top_tracks(empty).count() == 0
    assert countries.plays_by_country(empty, prof).count() == 0
    assert listeners.listening_sessions(empty).count() == 0
    report = sorted(tuple(r) for r in quality.listens_quality_report(empty).collect())
    assert report == sorted((c, 0, 0, 0, 0) for c in schemas.PLAY_COLUMNS)
    tail = charts.long_tail_share(empty).first()
    assert (tail.plays, tail.tracks, tail.head_plays, tail.head_share) == (0, 0, 0, None)
