"""Physical plan checks: what reaches the scan, where Python runs, what runs in one task."""

from __future__ import annotations

import re

import pytest
from listenlab.plans import approx, charts, ingest, listeners, quality, songs, trends
from listenlab.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, tables_dir):
    return tables.read_listens(spark, tables_dir), tables.read_profiles(spark, tables_dir)


def test_scan_reads_only_needed_columns_with_pushed_filter(logs):
    plan = _plan(charts.top_tracks(logs[0]))
    assert "ReadSchema: struct<track_id:string,track_name:string>" in plan
    assert "PushedFilters: [IsNotNull(track_id)]" in plan


def test_labels_use_hash_pre_aggregation(logs):
    plan = _plan(trends.weekly_top_tracks(logs[0]))
    assert "collect_list" not in plan
    # Names are picked after a hash aggregate on (track, names), never by sorting the scan.
    assert re.search(r"HashAggregate\(keys=\[track_id#\d+, track_name#\d+, artist_name#\d+\]", plan)


def test_top_n_per_group_is_cut_before_the_shuffle(logs):
    plan = _plan(listeners.user_top_tracks(logs[0]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_the_heavy_hitter_summary_runs_no_python(logs):
    assert not any(word in _plan(approx.approx_top_tracks(logs[0])) for word in ("Python", "Pandas", "Arrow"))


def test_time_parses_run_once_per_row(logs):
    # Three anchored patterns make one play-time parse; one pattern makes a day parse.
    assert _plan(ingest.load_listens(logs[0])).count("RLIKE") == 3
    assert _plan(trends.daily_listening_totals(logs[0])).count("RLIKE") == 1


def test_the_log_meets_a_drop_without_its_texts(spark, logs, tables_dir):
    drop = ingest.parse_listen_lines(tables.read_listen_lines(spark, tables_dir))
    joins = [line for line in _plan(ingest.new_rows_of_drop(drop, logs[0])).splitlines() if "LeftSemi" in line]
    assert joins and not any("track_name" in line for line in joins)


def test_pairs_of_artists_are_counted_by_number(logs):
    assert re.search(r"hashpartitioning\(artist#\d+L, other#\d+L", _plan(songs.similar_artists(logs[0])))


def test_plays_move_once_to_their_neighbours(logs):
    assert _plan(songs._follow_counts(logs[0], songs.FOLLOW_SECONDS)).count("Exchange hashpartitioning") == 2


def test_a_walk_over_tracks_moves_numbers(logs, monkeypatch):
    written = {}
    write = songs.sinks.write_and_reload
    monkeypatch.setattr(songs.sinks, "write_and_reload", lambda df, path: written.update({path.split("/")[-2]: dict(df.dtypes)}) or write(df, path))
    songs.central_tracks(logs[0].limit(200), error=0.1)
    assert written["track_visits"] == {"track": "bigint", "visits": "double"}


def _below_the_first_exchange(df) -> str:
    return _plan(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_distinct_rows_are_not_gathered_before_they_move(logs):
    assert "HashAggregate" not in _below_the_first_exchange(ingest.dedupe_listens(logs[0]))
    assert "HashAggregate" not in _below_the_first_exchange(ingest.duplicate_listens(logs[0]))


def test_play_times_are_not_gathered_before_they_move(logs):
    plan = _plan(quality.listens_quality_report(logs[0]))
    assert re.search(r"Exchange hashpartitioning\(value#\d+, \d+\), REPARTITION_BY_COL.*\n[^\n]*(Project|FileScan)", plan)


def test_a_listener_s_days_are_not_joined_into_large_parts(logs):
    assert "REPARTITION_BY_NUM" in _plan(songs._follow_counts(logs[0], songs.FOLLOW_SECONDS))
