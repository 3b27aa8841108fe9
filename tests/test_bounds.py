"""Results that must not shrink: approximate ranks, null keys, stream state."""

from __future__ import annotations

import pytest

from eventide.plans import clicks
from eventide.streaming import runner

CLICKS = "user_id long, item_id long, category_id int, behavior string, timestamp long"


@pytest.mark.parametrize("skewed", [False, True])
def test_approximate_ranks_keep_every_window(spark, skewed):
    rows = [(1, item, 1, "pv", 1_732_500_000 + k % 60) for item in range(1000)
            for k in range(40 if skewed and item < 3 else 1)]
    log = spark.createDataFrame(rows, CLICKS).repartition(4)
    exact, approx = clicks.hot_items(log), clicks.hot_items_approx(log)
    assert approx.groupBy("window_end").count().exceptAll(exact.groupBy("window_end").count()).count() == 0
    assert approx.count() == exact.count() == 36
    if skewed:
        assert approx.select(exact.columns).exceptAll(exact).count() == 0


def test_damaged_or_missing_state_raises(spark, tmp_path):
    schema = spark.range(0).schema
    assert runner.read_state(spark, str(tmp_path), "clock", -1, schema).count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        runner.read_state(spark, str(tmp_path), "clock", 0, schema).count()
    runner.write_batch(spark.range(3), str(tmp_path), "clock", 1)
    assert runner.read_state(spark, str(tmp_path), "clock", 1, schema).count() == 3
    for part in tmp_path.glob("clock/*/part-*"):
        part.write_bytes(b"damaged for this test")
    for crc in tmp_path.glob("clock/*/.part-*.crc"):
        crc.unlink()
    with pytest.raises(Exception):
        runner.read_state(spark, str(tmp_path), "clock", 1, schema).count()
