"""The ranking of items as a stream, with late views and a restart."""

from __future__ import annotations

from eventide.sources.tables import CLICKS
from eventide.streaming import simple


def test_late_views_count_in_open_windows_only(spark, tmp_path):
    # Made-up clicks: the purchase moves the watermark to 3600, then item 2 is viewed late, and the last click closes all.
    batches = [[(1, 1, 1, "pv", 0), (2, 1, 1, "pv", 100), (1, 9, 1, "buy", 14_400)],
               [(1, 2, 1, "pv", 200), (1, 2, 1, "pv", 400), (1, 9, 1, "buy", 14_000)],
               [(1, 9, 1, "buy", 100_000)]]
    watched, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(watched)
        query = simple.start_hot_items(spark.readStream.schema(CLICKS).parquet(watched), out, checkpoint)
        query.awaitTermination(180)
        assert query.exception() is None
    found = sorted(tuple(r) for r in simple.read_hot_items(spark, out)
                   .select("window_end", "rank", "item_id", "view_count").collect())
    assert found == [*((end * 1000, 1, 1, 2) for end in range(300, 3601, 300)), (3_900_000, 1, 2, 1)]
    # A view is carried once, not once for each of its twelve windows, and not when all of them are closed.
    assert [tuple(r) for r in spark.read.parquet(f"{out}/slices/batch_id=1").collect()] == [(2, 300, 1)]


def test_slices_of_open_windows_only_are_not_ranked(spark, tmp_path, monkeypatch):
    # Made-up clicks: the last one moves the watermark to 3600.
    given, rank = [], simple.rank_windows

    def noted(sliced, *args, **more):
        given.append(sorted(r.slice for r in sliced.collect()))
        return rank(sliced, *args, **more)
    monkeypatch.setattr(simple, "rank_windows", noted)
    watched, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    clicks = [(1, 1, 1, "pv", at) for at in (0, 3599, 3600, 14_400)]
    spark.createDataFrame(clicks, CLICKS).coalesce(1).write.parquet(watched)
    query = simple.start_hot_items(spark.readStream.schema(CLICKS).parquet(watched), out, checkpoint)
    query.awaitTermination(180)
    assert query.exception() is None
    assert given == [[0, 3300]]
