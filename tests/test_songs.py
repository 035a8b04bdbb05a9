"""Songs, what follows a track and similar artists, against SQL and brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from listenlab import schemas
from listenlab.operators import scores
from listenlab.plans import listeners, songs
from tests.conftest import as_multiset

# Invented plays: one song under two ids and three spellings, one without an id, blanks.
SPELLINGS = [
    ("t1", "Band", "Song"), ("t2", " band ", "SONG"), ("t2", "Band", "Song (live)"), (None, "BAND", "song (LIVE) "),
    ("t2", None, "Song"), (" ", "Other", "Tune"), (None, "other", "tune"), ("t9", "", "x"), (None, None, "x"), (None, "a", " "),
]


def _plays(spark, rows):
    return spark.createDataFrame([(u, ts, a, an, t, tn) for u, ts, a, an, t, tn in rows], schemas.PLAYS)


def _songs_by_union(rows):
    """Songs by merging sets, one row at a time."""
    clean = lambda text: (text or "").strip().lower()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    plays = Counter()
    for track, artist, title in rows:
        nodes = [("id", track)] if (track or "").strip() else []
        nodes += [("name", clean(artist), clean(title))] if clean(artist) and clean(title) else []
        for node in nodes:
            parent[root(node)] = root(nodes[0])
        plays.update(nodes[:1])
    groups = defaultdict(list)
    for node in parent:
        groups[root(node)].append(node)
    found = []
    for nodes in groups.values():
        ids, names = (sorted(n[1:] for n in nodes if n[0] == kind) for kind in ("id", "name"))
        found.append((ids[0] if ids else (None,)) + (names[0] if names else (None, None)) + (len(ids), len(names), sum(plays[n] for n in nodes)))
    return found


def test_split_ids_and_spellings_are_one_song(spark):
    rows = [("u", "t", "a", artist, track, title) for track, artist, title in SPELLINGS]
    found = songs.unify_songs(songs.song_members(_plays(spark, rows))).collect()
    assert as_multiset(found) == as_multiset([("t1", "band", "song", 2, 2, 5), (None, "other", "tune", 0, 1, 2), ("t9", None, None, 1, 0, 1)])


def test_songs_of_the_log_match_merged_sets(spark, tables_dir, duck):
    rows = duck.sql("SELECT track_id, artist_name, track_name FROM listens").fetchall()
    assert as_multiset(songs.unify_songs_job(spark, tables_dir).collect()) == as_multiset(_songs_by_union(rows))


@pytest.mark.parametrize("job,sql", [(songs.next_tracks_report, songs.NEXT_TRACKS_SQL),
                                     (songs.similar_artists_report, songs.SIMILAR_ARTISTS_SQL)], ids=["next", "similar"])
def test_job_matches_reference_sql(spark, tables_dir, duck, job, sql):
    assert as_multiset(job(spark, tables_dir).collect()) == as_multiset(duck.sql(sql).fetchall())


def test_following_across_midnight_and_gaps(spark):
    times = [("a", "2024-01-01T23:50:00Z"), ("b", "2024-01-02T00:20:00Z"), ("c", "2024-01-02T00:50:01Z"),
             (None, "2024-01-02T00:51:00Z"), ("a", "2024-01-02T00:52:00Z"), ("a", "2024-01-02T00:53:00Z")]
    found = songs.next_tracks(_plays(spark, [("u", ts, None, None, t, None) for t, ts in times] * 2)).collect()
    assert as_multiset(found) == as_multiset([("a", 1, "a", 1, 0.5), ("a", 2, "b", 1, 0.5)])


def test_hour_skipped_by_summer_time_in_the_session_zone(spark):
    """02:10 doesn't exist on this day in Los Angeles; play times are UTC all the same."""
    plays = _plays(spark, [("u", f"2024-03-10T{clock}:00Z", None, None, t, None) for t, clock in (("a", "01:59"), ("b", "02:10"), ("c", "03:10"))])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert as_multiset(songs.next_tracks(plays).collect()) == as_multiset([("a", 1, "b", 1, 1.0)])
        assert listeners.listening_sessions(plays).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_artists_in_many_chunks(spark, tables_dir, duck, monkeypatch):
    monkeypatch.setattr(songs, "ARTISTS_PER_CHUNK", 7)
    assert as_multiset(songs.similar_artists_report(spark, tables_dir).collect()) == as_multiset(duck.sql(songs.SIMILAR_ARTISTS_SQL).fetchall())


def test_empty_log(spark):
    empty = _plays(spark, [])
    assert songs.next_tracks(empty).count() == songs.similar_artists(empty).count() == 0
    assert songs.unify_songs(songs.song_members(empty)).count() == 0


def test_few_tracks_are_rated_to_find_the_best(spark, monkeypatch):
    draw = np.random.default_rng(3)
    # Made-up factors: few tracks are long, some are equal, one has no factors.
    tastes, tracks = draw.normal(size=(40, 10)).astype(np.float32), (draw.normal(size=(3000, 10)) * draw.pareto(1.5, size=(3000, 1))).astype(np.float32)
    tracks[7], tracks[100:130] = 0, tracks[100]
    known = {u: set(draw.choice(3000, 5 + 20 * u, replace=False).tolist()) for u in range(39)}
    monkeypatch.setattr(scores, "LEADING_TRACKS", 200)
    monkeypatch.setattr(scores, "BLOCK_ROWS", 16)
    found = defaultdict(dict)
    for r in scores.best_unknown_tracks(spark.createDataFrame([(u, x.tolist()) for u, x in enumerate(tastes)], "user_index int, features array<float>"),
                                        spark.createDataFrame([(t, x.tolist()) for t, x in enumerate(tracks)], "track_index int, features array<float>"),
                                        spark.createDataFrame([(u, t) for u, ts in known.items() for t in ts], "user_index int, track_index int"), 10).collect():
        assert r.track_index not in found[r.user_index]
        found[r.user_index][r.track_index] = r.rating
    every = scores.products(tastes.astype(float), tracks.astype(float))
    for u in range(40):
        ranked = sorted(range(3000), key=lambda t: (-every[u, t], t))
        deep = next(i for i in range(3000) if len(set(ranked[: i + 1]) - known.get(u, set())) == 10)
        assert sorted(found[u], key=lambda t: (-found[u][t], t))[: deep + 1] == ranked[: deep + 1]
    assert sum(map(len, found.values())) < 0.2 * every.size
