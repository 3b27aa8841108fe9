"""Window counts and rankings made from slice counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans import clicks
from eventide.sources.tables import CLICKS


def click_log(spark):
    # Item 1 is viewed every 5 minutes, item 2 twice with a gap of half an hour, the others once.
    rows = [(1, 1, 1, "pv", 300 * k) for k in range(40) for _ in range(3)]
    rows += [(1, 2, 1, "pv", 600), (1, 2, 1, "pv", 2400), *((k, k, 1, "pv", 3000) for k in range(10, 60))]
    return spark.createDataFrame(rows, CLICKS)


def test_only_possible_winners_are_ranked(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(clicks, "rank_items", lambda counts, *_: ranked.append(counts) or counts)
    clicks.hot_items(click_log(spark), n=1)
    assert {r.item_id for r in ranked[0].select("item_id").distinct().collect()} == {1}


def test_ranking_has_no_more_memory_than_slice_counts_need(spark):
    plan = clicks.hot_items(click_log(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [item_id" in plan  # slice counts
    assert not [line for line in plan.splitlines() if "Aggregate [item_id" in line and "window_end" in line]


def test_every_window_is_counted_once(spark):
    counts = clicks.item_window_counts(click_log(spark)).where("item_id = 2")
    want = [(end * 1000, 2 if 2700 <= end <= 4200 else 1) for end in range(900, 6001, 300)]
    assert [tuple(r) for r in counts.select("window_end", "view_count").orderBy("window_end").collect()] == want
    assert counts.where(F.col("view_count") == 2).count() == 6


def test_window_counts_need_no_grouping_of_windows(spark):
    plan = clicks.item_window_counts(click_log(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_summaries_hold_a_limited_number_of_counts():
    batches = [pd.DataFrame({"slice": 0, "item_id": [1, *range(100 * k, 100 * k + 50)]}) for k in range(1, 9)]
    parts = list(clicks._heavy_hitters(5, held=100)(iter(batches)))
    assert len(parts) > 1 and max(map(len, parts)) <= 5
    assert pd.concat(parts).groupby("item_id")["n"].sum()[1] == 8
