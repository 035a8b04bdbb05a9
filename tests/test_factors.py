"""Tracks alike in the model, and listeners that it was not trained on."""

from __future__ import annotations

import numpy as np
import pytest

from listenlab.plans import factors


def exact_lists(vectors, size=10):
    ids = sorted(i for i, v in vectors.items() if np.any(v))
    units = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    values = units @ units.T
    np.fill_diagonal(values, -np.inf)
    return {(i, ids[j]): values[a, j] for a, i in enumerate(ids) for j in np.argsort(-values[a].round(12), kind="stable")[: min(size, len(ids) - 1)]}


def test_nearly_all_nearest_tracks_are_found(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(30, 10))
    vectors = {f"t{i:05d}": (centres[draw.integers(30)] + draw.normal(size=10) * draw.choice([0.1, 1])).astype(np.float32) for i in range(4000)}
    vectors["zero"] = np.zeros(10, np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "track_id string, features array<float>")
    rows = factors.nearest_tracks(table, cell_tracks=100).collect()
    exact = exact_lists({i: v.astype(float) for i, v in vectors.items()})
    found = {(r.track_id, r.similar_track_id): r.similarity for r in rows}
    assert len(found) == len(rows) and len(found.keys() & exact.keys()) >= 0.9 * len(exact)
    assert all(a != b and found.get((b, a), s) == s for (a, b), s in found.items())
    assert all(s == pytest.approx(exact[pair], abs=1e-9) for pair, s in found.items() if pair in exact)
    few = factors.nearest_tracks(table.limit(5)).collect()
    assert len(few) == 20 and factors.nearest_tracks(table.limit(0)).count() == 0


def test_only_the_best_values_are_sorted(monkeypatch):
    values = np.random.default_rng(2).integers(0, 40, size=(50, 300)).astype(float)
    values[3], values[4, :295] = 1, -np.inf
    whole, widths = np.argsort(-values, axis=1, kind="stable"), []
    sort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, **how: widths.append(a.shape[1]) or sort(a, **how))
    for size in (1, 10, 299, 300, 400):
        assert (factors._best(values, size) == whole[:, :size]).all()
    assert widths == [1, 10, 299, 300, 300]


def test_new_listeners_get_ten_tracks(spark, small_tables_dir, duck):
    rows = factors.new_listener_recommendations_job(spark, small_tables_dir).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.rank, r.rating))
    assert by_user and all([k for k, _ in sorted(v)] == list(range(1, 11)) and [x for _, x in sorted(v)] == sorted((x for _, x in v), reverse=True) for v in by_user.values())
