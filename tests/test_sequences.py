"""Sequences of artists, time spent in sessions, and forecasts of who stops listening."""

from __future__ import annotations

import datetime
from collections import defaultdict

from listenlab import schemas
from listenlab.operators import aggregates
from listenlab.plans import audience, listeners, sequences
from listenlab.plans.ingest import PLAY_TIME_SQL
from tests.conftest import as_multiset


def _sequences_one_by_one(plays, gap=1800):
    """Common sequences of ``(user, second, artist)`` rows, by trying all longer ones."""
    sessions, before = [], None
    for user, second, artist in sorted(plays, key=lambda p: (p[0], p[1], p[2] or "")):
        if before is None or user != before[0] or second - before[1] > gap:
            sessions.append((user, []))
        before = user, second
        sessions[-1][1].extend([artist] if artist is not None else [])
    least = max(2, -(-len({user for user, _ in sessions}) // 100))
    found, held = {}, {(): [(i, 0) for i in range(len(sessions))]}
    while held:
        longer = defaultdict(dict)
        for names, places in held.items():
            for i, start in places:
                for at, artist in enumerate(sessions[i][1][start:], start + 1):
                    if artist not in names:
                        longer[(*names, artist)].setdefault(i, at)
        counts = {names: len({sessions[i][0] for i in places}) for names, places in longer.items()}
        held = {names: places.items() for names, places in longer.items() if counts[names] >= least}
        found |= {names: counts[names] for names in held if len(names) > 1}
    return [(list(names), n) for names, n in found.items()]


def test_sequences_of_the_log(spark, tables_dir, duck):
    rows = duck.sql(f"SELECT user_id, CAST(epoch(t) AS BIGINT), artist_id FROM (SELECT *, {PLAY_TIME_SQL} AS t FROM listens) WHERE user_id IS NOT NULL AND t IS NOT NULL").fetchall()
    found = sequences.listening_sequences_report(spark, tables_dir).collect()
    assert max(len(r.artist_ids) for r in found) > 3
    assert as_multiset(found) == as_multiset(_sequences_one_by_one(rows))


def test_sequences_with_ties_returns_and_gaps(spark):
    # Made-up plays: minutes and artists of each listener.
    heard = {"u1": [(0, "b"), (0, "a"), (5, None), (9, "a"), (12, "c")], "u2": [(0, "a"), (30, "b"), (60, "a"), (90, "c"), (121, "d")], "u3": [(0, "c"), (31, "d")]}
    start = datetime.datetime(2007, 3, 1, 23)
    rows = [(user, f"{start + datetime.timedelta(minutes=m)}", a, None, None, None) for user, plays in heard.items() for m, a in plays] * 2
    found = sequences.listening_sequences(spark.createDataFrame(rows, schemas.PLAYS)).collect()
    assert {tuple(r.artist_ids): r.listeners for r in found} == dict.fromkeys([("a", "b"), ("b", "a"), ("a", "c"), ("b", "c"), ("a", "b", "c"), ("b", "a", "c")], 2)


def test_session_hours_match_reference_sql(spark, tables_dir, duck):
    assert as_multiset(listeners.weekly_session_hours_report(spark, tables_dir).collect()) == as_multiset(duck.sql(listeners.WEEKLY_SESSION_HOURS_SQL).fetchall())


def test_sessions_are_divided_between_weeks(spark):
    # Thursdays begin new weeks; the last session is one play at such a midnight.
    times = ["2007-03-07 23:45:00", "2007-03-08 00:15:00", "2007-03-08 00:30:00", "2007-03-15 00:00:00"]
    rows = listeners.weekly_session_hours(spark.createDataFrame([("u", t, *[None] * 4) for t in times], schemas.PLAYS)).collect()
    day = datetime.date
    assert as_multiset(rows) == as_multiset([("u", day(2007, 3, 1), day(2007, 3, 8), 0.25), ("u", day(2007, 3, 8), day(2007, 3, 15), 0.5), ("u", day(2007, 3, 15), day(2007, 3, 22), 0.0)])


def test_forecasts_name_every_active_listener(spark, tables_dir, duck):
    heard = defaultdict(set)
    for user, day in duck.sql(f"SELECT user_id, {audience.DAY_SQL} FROM listens WHERE {audience.DAY_SQL} IS NOT NULL").fetchall():
        heard[day].add(user)
    end, span = max(heard), datetime.timedelta(28)

    def active(last):
        return set().union(*(heard[last - datetime.timedelta(i)] for i in range(28))) - {None}

    cutoffs = [end - i * span for i in range(14)]
    expected = [(c, u, None if c == end else u not in active(c + span)) for c in cutoffs for u in active(c)]
    rows = audience.lapse_forecast_report(spark, tables_dir).collect()
    assert as_multiset((r.cutoff, r.user_id, r.lapsed) for r in rows) == as_multiset(expected)
    known = [r for r in rows if r.lapsed is not None]
    share = sum(r.lapsed for r in known) / len(known)
    assert sum((r.probability - r.lapsed) ** 2 for r in known) < 0.95 * sum((share - r.lapsed) ** 2 for r in known)


def test_forecasts_ignore_later_plays(spark, tables_dir):
    plays = spark.read.schema(schemas.PLAYS).parquet(f"{tables_dir}/listens.parquet")
    whole = audience.lapse_forecast(plays).collect()
    cutoff = sorted({r.cutoff for r in whole})[-4]
    early = audience.lapse_forecast(plays.where(f"substr(ts, 1, 10) <= '{cutoff}'")).collect()
    assert {r.user_id: r.probability for r in early if r.cutoff == cutoff} == {r.user_id: r.probability for r in whole if r.cutoff == cutoff}


def test_empty_logs(spark):
    plays = spark.createDataFrame([], schemas.PLAYS)
    for report in (sequences.listening_sequences, listeners.weekly_session_hours, audience.lapse_forecast):
        assert report(plays).count() == 0


def test_larger_logs_are_dealt_into_more_parts(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_PART", 10)
    plays = spark.createDataFrame([("u", f"2007-03-01 {i // 60:02}:{i % 60:02}:00", *[None] * 4) for i in range(305)], schemas.PLAYS)
    hours = listeners.weekly_session_hours(plays)
    assert ", 31), REPARTITION_BY_NUM" in hours._jdf.queryExecution().executedPlan().toString()
    assert [r.hours for r in hours.collect()] == [304 / 60]
