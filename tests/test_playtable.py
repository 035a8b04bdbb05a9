"""The clean play table against its steps done row by row."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from listenlab import schemas
from listenlab.plans import countries, ingest, playtable, songs
from listenlab.sources import tables
from tests.conftest import as_multiset, duck_views


def test_play_table_of_the_log(spark, small_tables_dir, tmp_path):
    duck = duck_views(small_tables_dir)
    columns = ", ".join(schemas.PLAY_COLUMNS)
    every = f"(SELECT {columns} FROM listens UNION ALL SELECT {columns} FROM ({ingest.MERGE_LISTEN_DROPS_SQL}))"
    rows = duck.sql(f"SELECT user_id, {ingest.PLAY_TIME_SQL} AS t, track_id, artist_name, track_name FROM {every}").fetchall()
    clean = lambda text: (text or "").strip().lower()

    # Songs by repeated relabelling: whatever shares a song's id or name takes its smallest label.
    tied = {((("id", t),) if clean(t) else ()) + ((("name", clean(a), clean(n)),) if clean(a) and clean(n) else ()) for _, _, t, a, n in rows}
    label = {node: node for nodes in tied for node in nodes}
    changed = True
    while changed:
        changed = False
        for nodes in tied:
            best = min((label[n] for n in nodes), default=None)
            changed |= any(label[n] != best for n in nodes)
            label.update(dict.fromkeys(nodes, best))
    members = defaultdict(list)
    for node, song in label.items():
        members[song].append(node)

    def labels(track, artist, title):
        node = ("id", track) if clean(track) else ("name", clean(artist), clean(title))
        if node not in label:
            return None, None, None
        ids, names = (sorted(n[1:] for n in members[label[node]] if n[0] == kind) for kind in ("id", "name"))
        return (ids[0] if ids else (None,)) + (names[0] if names else (None, None))

    homes = defaultdict(set)
    placed = countries.listener_countries(*(tables.read_table(spark, small_tables_dir, t) for t in ("profiles", "country_names", "country_codes", "world")))
    for user, country in placed.collect():
        homes[user].add(country)
    counted = Counter((user, t, *labels(*song)) for user, t, *song in rows if user is not None and t is not None)
    expected = [(*key, min(homes[key[0]]) if len(homes[key[0]]) == 1 else None, n) for key, n in counted.items()]

    out = os.path.join(tmp_path, "table")
    built = playtable.build_play_table_job(spark, small_tables_dir, out)
    assert as_multiset(built.collect()) == as_multiset(expected)
    refused = spark.read.parquet(f"{out}/rows").where("outcome = 'quarantined'")
    assert refused.count() == len(rows) - sum(counted.values()) > 0 and refused.where("reason is null").count() == 0
    assert spark.read.parquet(f"{out}/lines").where("outcome = 'quarantined'").count() > 0


def test_spellings_and_time_formats_of_one_play(spark):
    rows = [("u", "2007-03-01T10:00:00Z", "x", "Band", "t1", "Song"), ("u", "2007-03-01 10:00:00", "x", " BAND", "t2", "song "),
            ("u", "2007-03-01T12:00:00+02:00", None, "band", None, "SONG"), ("u", "2007-03-01T10:00:00Z", None, None, None, None),
            ("u", "2007-03-01T10:00:00Z", None, "band", " ", None)]
    plays = spark.createDataFrame(rows, schemas.PLAYS)
    places = spark.createDataFrame([("u", "FRA"), ("v", "FRA"), ("v", "DEU")], "user_id string, iso_a3 string")
    built = playtable.clean_plays(ingest.load_listens(plays), songs.song_members(plays), places).drop("played_at")
    assert as_multiset(built.collect()) == as_multiset([("u", "t1", "band", "song", "FRA", 3), ("u", None, None, None, "FRA", 2)])


def test_names_are_not_moved_with_every_play(spark, small_tables_dir):
    plays = tables.read_listens(spark, small_tables_dir)
    typed = ingest.load_listens(plays)
    numbered, known = songs.numbered_songs(typed.select("user_id", "track_id", "artist_name", "track_name"), songs.song_members(plays))
    assert numbered.columns == ["user_id", "song_number"] and numbered.count() == typed.count()
    assert known.count() == known.select("song_number").distinct().count() == songs.unify_songs_job(spark, small_tables_dir).count()
