"""Visits cut from clicks."""

from __future__ import annotations

import random

import pytest

from eventide.plans import visits
from eventide.sources.tables import CLICKS


def test_clicks_at_one_time_stay_in_one_visit(spark):
    # Made-up clicks: two at once, a gap of exactly half an hour, two at once again, and one in the next hour.
    rows = [(1, item, 1, kind, at) for item, kind, at in
            [(1, "pv", 0), (2, "pv", 0), (1, "buy", 1800), (1, "pv", 1800), (3, "pv", 3599), (4, "PV", 3600)]]
    found = visits.user_sessions(spark.createDataFrame(rows, CLICKS)).orderBy("session_start").collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 2, 2, 0, 2), (1, 1800, 3600, 4, 2, 1, 3)]


def test_visits_look_back_one_row_only(spark):
    plan = visits.user_sessions(spark.createDataFrame([(1, 1, 1, "pv", 0)], CLICKS))._jdf.queryExecution().optimizedPlan().toString()
    assert "rangeframe, unboundedpreceding$(), -1" not in plan.lower()


def test_only_slices_of_time_are_put_in_order(spark):
    plan = visits.user_sessions(spark.createDataFrame([(1, 1, 1, "pv", 0)], CLICKS))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "windowspecdefinition" in line]
    assert windows and not any("timestamp" in line for line in windows)


@pytest.mark.parametrize("gap", [0, 1, 7, 60])
def test_visits_of_odd_clicks(spark, monkeypatch, gap):
    # Made-up clicks: unordered, repeated, before 1970, and some without a user, item, behavior or time, for small tasks.
    monkeypatch.setattr(visits, "CLICKS_A_TASK", 20)
    draw = random.Random(gap)
    rows = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([1, 2, 3, None]), 1, draw.choice(["pv", "buy", "PV", None]),
             draw.choice([None, *range(-300, 300)])) for _ in range(300)]
    rows += rows[:40]
    want = []
    for user in (1, 2, 3):
        visit = []
        for row in [*sorted((r for r in rows if r[0] == user and r[4] is not None), key=lambda r: r[4]), None]:
            if visit and (row is None or row[4] - visit[-1][4] >= max(gap, 1)):
                kinds = [r[3] for r in visit]
                want.append((user, visit[0][4], visit[-1][4], len(visit), kinds.count("pv"), kinds.count("buy"),
                             len({r[1] for r in visit} - {None})))
                visit = []
            visit.append(row)
    found = visits.user_sessions(spark.createDataFrame(rows, CLICKS), gap).collect()
    assert sorted(map(tuple, found)) == sorted(want)
