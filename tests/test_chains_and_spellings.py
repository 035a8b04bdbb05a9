"""Misspelt names and central tracks, against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlab import schemas
from listenlab.operators.spelling import looked_up_under, stored_under
from listenlab.plans import songs


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def misspelt(draw, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = draw.randint(0, len(letters))
        letters[at : at + draw.randint(0, 1)] = draw.choice(["", "é", "ж", "x", " "])
    return "".join(letters)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_texts_within_the_edits_meet(spark, edits):
    draw = random.Random(edits)
    words = ["".join(draw.choice("abcdeñ") for _ in range(n)) for n in range(1, 24)]
    texts = sorted({misspelt(draw, w, draw.randint(0, edits)) for w in words for _ in range(14)})
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", stored_under(F.col("t"), edits), looked_up_under(F.col("t"), edits), looked_up_under(F.col("t"), edits, False)).collect()
    for a, b in itertools.product(rows, rows):
        if distance(a[0], b[0]) <= min(edits, len(a[0]) // 5, len(b[0]) // 5):
            assert a[0] == b[0] and len(a[0]) < 5 or {*a[1]} & {*b[2]}, (a[0], b[0])
            assert len(a[0]) > len(b[0]) or len(a[0]) < 5 or {*a[1]} & {*b[3]}, (a[0], b[0])


def test_similar_titles_match_comparing_all_names(spark):
    draw = random.Random(3)
    artists = ["The Made Up Band", "Élan", "short", "Кино Театр", "a" * 12]
    titles = ["Some Long Track Name", "tune", "Песня о лете", "intro", "b" * 300, "0123456789"]
    rows = [(misspelt(draw, draw.choice(artists), draw.choice([0, 0, 1, 2])), misspelt(draw, draw.choice(titles), draw.choice([0, 0, 1, 2]))) for _ in range(600)]
    rows += [(" THE made up band ", "Some long track name"), (None, "tune"), ("short", " "), ("", "x")]
    plays = spark.createDataFrame([("u", "t", None, a, None, t) for a, t in rows], schemas.PLAYS)
    counts = Counter((a.strip().lower(), t.strip().lower()) for a, t in rows if a and a.strip() and t and t.strip())
    expected = set()
    for (one, n), (two, m) in itertools.combinations(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 2):
        edits = [distance(x, y) for x, y in zip(one, two)]
        if sum(edits) <= 2 and all(5 * e <= min(len(x), len(y)) for e, x, y in zip(edits, one, two)):
            expected.add((*one, n, *two, m, sum(edits)))
    found = [tuple(r) for r in songs.similar_titles(plays).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(found) > 500


def test_central_tracks_match_the_walk_s_equations(spark):
    draw = random.Random(4)
    rows = []
    for user in range(12):
        for i in range(60):
            track = draw.choice(["end"] if i % 20 == 19 else [None, *"aabbcdefgh"])
            rows.append((f"u{user}", f"2006-01-{i // 20 + 1:02d}T10:{i % 20:02d}:00Z", None, None, track and f"{track}{user % 3}", None))
    plays = spark.createDataFrame(rows, schemas.PLAYS)
    counts = Counter()
    for (u, t, *_, a, _), (v, s, *_, b, _) in zip(rows, rows[1:]):
        if u == v and t[:10] == s[:10] and a and b:
            counts[a, b] += 1
    names = sorted({x for pair in counts for x in pair})
    walk = np.zeros((len(names), len(names)))
    for (a, b), n in counts.items():
        walk[names.index(a), names.index(b)] = n
    total = walk.sum(axis=1, keepdims=True)
    walk = np.where(total > 0, 0.85 * walk / np.maximum(total, 1) + 0.15 / len(names), 1 / len(names))
    share = np.full(len(names), 1 / len(names))
    for _ in range(500):
        share = share @ walk
    found = {r.track_id: r.score for r in songs.central_tracks(plays).collect()}
    assert sorted(found) == names and [found[n] for n in names] == pytest.approx(share, abs=1e-8)
    assert songs.central_tracks(plays.limit(0)).count() == 0
