"""Approximate top-N error bounds, and user-function jobs against their equivalents."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import clicks, custom, events, sales
from eventide.sources.tables import (category_sales, clicks as read_clicks, sensor_readings,
                                     table_path)


def test_hot_items_approx_within_bounds(spark, small):
    log = read_clicks(spark, small)
    exact = clicks.item_window_counts(log).persist()
    totals = {r.window_end: r.n for r in
              exact.groupBy("window_end").agg((F.sum("view_count") / 1).alias("n")).collect()}
    approx = clicks.hot_items_approx(log).collect()
    truth = clicks.hot_items(log).collect()
    exact_of = {(r.window_end, r.item_id): r.view_count for r in exact.collect()}
    true_rank = {(r.window_end, r.rank): r.view_count for r in truth}
    assert {(r.window_end, r.rank) for r in approx} == set(true_rank)
    by_window = {}
    for r in approx:
        n = totals[r.window_end]
        exact_count = exact_of[(r.window_end, r.item_id)]
        assert exact_count - n * 0.005 <= r.view_count <= exact_count
        assert exact_count >= true_rank[(r.window_end, r.rank)] - n * 0.01
        by_window.setdefault(r.window_end, []).append((r.rank, r.item_id, r.view_count))
    for rows in by_window.values():
        rows.sort()
        assert len({i for _, i, _ in rows}) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_scalar_udf_equals_columns(spark, tiny):
    r = sensor_readings(spark, tiny)
    got = custom.fahrenheit_readings(r)
    want = r.where("temperature IS NOT NULL").select(
        "seq", "id", "temperature", (F.col("temperature") * 9.0 / 5.0 + 32.0).alias("fahrenheit"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_flat_map_equals_json_parse(spark, odd):
    a = custom.udtf_flat_map_job(spark, odd)
    b = events.json_event_parse_job(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partition_function_covers_every_sale(spark, tiny):
    s = category_sales(spark, tiny).repartition(5)
    out = custom.partition_tagged_sales(s).persist()
    sales_rows = out.where("kind = 'sale'")
    counted = s.where("quantity IS NOT NULL")
    assert sales_rows.select("seq").exceptAll(counted.select("seq")).count() == 0
    assert sales_rows.count() == counted.count()
    summary = out.where("kind = 'summary'").agg(F.sum("quantity")).first()[0]
    assert summary == counted.agg(F.sum("quantity")).first()[0]


def test_mergeable_aggregate_equals_group_by(spark, odd):
    got = custom.udaf_mergeable_job(spark, odd)
    views = read_clicks(spark, odd).where("behavior = 'pv'")
    want = views.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.expr("sum(timestamp) div count(1)").alias("mean_timestamp"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ordered_fold_equals_pandas(spark, tiny):
    got = {r.id: (r.readings, r.smoothed) for r in custom.ordered_fold_job(spark, tiny).collect()}
    pdf = sensor_readings(spark, tiny).toPandas().sort_values("seq")
    for sid, g in pdf.groupby("id"):
        n, level = 0, None
        for t in g["temperature"].dropna():
            level = t if n == 0 else level + custom.SMOOTHING * (t - level)
            n += 1
        assert got[sid][0] == n
        assert abs(got[sid][1] - level) < 1e-9


def test_window_apply_describes_every_window(spark, tiny):
    got = custom.window_apply_job(spark, tiny)
    events_df, _ = events.json_event_parse(spark.read.parquet(table_path(tiny, "event_lines")))
    windows = events_df.groupBy("name", F.window("event_time", "5 seconds")).count()
    assert got.count() == windows.count()
    assert got.where(~F.col("summary").rlike(r"^.+: \d+ events over \d+ s$")).count() == 0


def test_named_source_reads_the_table(spark, small):
    got = custom.custom_source_job(spark, small)
    want = sensor_readings(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_json_lines_sink_round_trip(spark, tiny):
    got = custom.custom_sink_job(spark, tiny)
    want = sales.category_final_totals(category_sales(spark, tiny))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
