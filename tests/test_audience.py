"""Retention, rolling audience, dashboard totals, panels and popular periods."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from listenlab import schemas
from listenlab.plans import audience, bursts, countries
from tests.conftest import as_multiset


@pytest.mark.parametrize("job, sql", [(audience.listener_retention_report, audience.LISTENER_RETENTION_SQL), (audience.plays_cube_report, audience.PLAYS_CUBE_SQL)])
def test_reports_match_reference_sql(spark, tables_dir, duck, job, sql):
    assert as_multiset(job(spark, tables_dir).collect()) == as_multiset(duck.sql(sql).fetchall())


def test_empty_logs_give_no_rows(spark):
    plays, profiles = spark.createDataFrame([], schemas.PLAYS), spark.createDataFrame([], schemas.PROFILES)
    for report in (audience.listener_retention(plays), audience.rolling_active_listeners(plays), audience.plays_cube(plays, profiles), audience.weighted_listener_sample(plays), bursts.track_bursts(plays)):
        assert report.count() == 0


def test_country_totals_of_the_cube(spark, tables_dir, duck):
    cube = audience.plays_cube_report(spark, tables_dir).where("all_ages and all_months and not all_countries").select("country", "plays")
    assert as_multiset(cube.collect()) == as_multiset(duck.sql(countries.PLAYS_BY_COUNTRY_SQL).fetchall())


def test_rolling_listeners_stay_within_the_bound(spark, tables_dir, duck):
    heard = defaultdict(list)
    for user, day in duck.sql(f"SELECT user_id, day FROM (SELECT user_id, {audience.DAY_SQL} AS day FROM listens) WHERE day IS NOT NULL").fetchall():
        heard[day].append(user)
    expected, last = {}, max(heard)
    for day in {d + datetime.timedelta(i) for d in heard for i in range(28)}:
        users = [u for i in range(28) for u in heard.get(day - datetime.timedelta(i), ())] if day <= last else []
        if users:
            expected[day] = len({*users} - {None}), len(users)
    rows = audience.rolling_active_listeners_report(spark, tables_dir).collect()
    assert {r.day for r in rows} == set(expected) and len(rows) == len(expected)
    assert all(r.plays == expected[r.day][1] and abs(r.listeners_est - expected[r.day][0]) <= max(2, 0.1 * expected[r.day][0]) for r in rows)


def test_panels_follow_the_plays(spark):
    weights = {f"u{i}": n for i, n in enumerate((50, 30, 10, 5, 4, 1))}
    plays = spark.createDataFrame([(u, *[None] * 5) for u, n in weights.items() for _ in range(n)] + [(None,) * 6], schemas.PLAYS).repartition(3).cache()
    panel = audience.weighted_listener_sample(plays, 3, seed=5).collect()
    assert [r.draw for r in panel] == [1, 2, 3] and len({r.user_id for r in panel}) == 3 and all(r.plays == weights[r.user_id] for r in panel)
    assert panel == audience.weighted_listener_sample(plays.coalesce(1), 3, seed=5).collect()
    assert audience.weighted_listener_sample(plays).count() == 6
    first = Counter(audience.weighted_listener_sample(plays, 1, seed).first().user_id for seed in range(60))
    assert abs(first["u0"] - 30) <= 5 * math.sqrt(15) + 3


def every_labelling(weeks, plays, totals, share):
    """The best of all labellings of all weeks, by cost and then popular weeks."""
    heard, best = dict(zip(weeks, plays)), None
    for labels in itertools.product((0, 1), repeat=len(totals) - 1):
        cost = before = 0
        for week, label in enumerate(labels):
            n, k, p = totals[week + 1] - totals[week], heard.get(week, 0), share * (1 + label)
            cost -= math.log(math.comb(n, k)) + k * math.log(p) + (n - k) * math.log(1 - p)
            cost += math.log(len(labels)) if label > before else 0
            before = label
        if best is None or (round(cost, 9), sum(labels)) < best[0]:
            best = (round(cost, 9), sum(labels)), labels
    return best[1]


def test_popular_periods_are_the_best_of_all_labellings():
    draw = random.Random(7)
    found_any = 0
    for _ in range(120):
        n = draw.randint(1, 9)
        sizes = [draw.randint(1, 60) for _ in range(n)]
        heard = {w: k for w in range(n) if (k := draw.choice([0, 0, 1, 2, draw.randint(0, s // 2)]) if (s := sizes[w]) > 3 else 0)}
        totals = np.cumsum([0, *sizes])
        share = sum(heard.values()) / totals[-1]
        if not 0 < 2 * share < 1:
            continue
        found = sorted(bursts.popular_periods(np.array([*heard]), np.array([*heard.values()]), totals, share))
        labels = [0] * n
        for first, last, plays, strength in found:
            labels[first : last + 1] = [1] * (last - first + 1)
            gains = sum(heard.get(w, 0) * math.log(2) + (sizes[w] - heard.get(w, 0)) * math.log((1 - 2 * share) / (1 - share)) for w in range(first, last + 1))
            assert plays == sum(heard.get(w, 0) for w in range(first, last + 1)) and strength == pytest.approx(gains)
        assert tuple(labels) == every_labelling([*heard], [*heard.values()], totals.tolist(), share)
        found_any += bool(found)
    assert found_any > 20


def test_bursts_of_a_log(spark):
    # Made-up plays: "hot" is heard often in the fourth and fifth week only.
    start, rows = datetime.date(2006, 1, 5), []
    for week in range(12):
        rows += [("u", f"{start + datetime.timedelta(7 * week + i % 7)}T", None, None, "hot" if week in (3, 4) and i < 15 or i == 0 and week == 8 else f"t{i}", None) for i in range(40)]
    (found,) = [r for r in bursts.track_bursts(spark.createDataFrame(rows, schemas.PLAYS)).collect() if r.track_id == "hot"]
    assert (found.burst_start, found.burst_end, found.plays) == (start + datetime.timedelta(21), start + datetime.timedelta(35), 30) and found.strength > 0
