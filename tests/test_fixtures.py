"""Worked examples: lateness traces, sensor readings, click log, sliding trace, alarms."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import clicks, payments, sales, sensor_lateness, sensors
from eventide.sources.tables import CLICKS, SENSOR_READINGS
from tests import fixtures as fx


def readings(spark, rows, base, first_seq=1, clock_step_ms=None):
    data = []
    for i, (n, off, temp) in enumerate(rows):
        seq = first_seq + i
        ts = base + off
        received = (base * 1000 + seq * clock_step_ms) if clock_step_ms else ts * 1000
        data.append((seq, f"sensor_{n}", ts, temp, received))
    return spark.createDataFrame(data, SENSOR_READINGS)


def emissions_as_offsets(df, base):
    return list(
        (r.emit_seq, int(r.id.split("_")[1]), r.window_start - base, r.min_timestamp - base,
         round(r.min_temperature, 6), r.is_correction)
        for r in df.collect())


def _key(t):
    return tuple((x is None, x) for x in t)


def test_trace_a_emissions_and_late_rows(spark):
    r = readings(spark, fx.TRACE_A, fx.TRACE_A_BASE)
    main, late = sensor_lateness.late_job_outputs(r, min_buckets=3)
    got = emissions_as_offsets(main, fx.TRACE_A_BASE)
    assert sorted(got, key=_key) == sorted(fx.TRACE_A_EMISSIONS, key=_key)
    assert sorted(x.seq for x in late.collect()) == fx.TRACE_A_LATE


def test_trace_b_emissions_and_late_rows(spark):
    r = readings(spark, fx.TRACE_B, fx.TRACE_B_BASE, first_seq=fx.TRACE_B_FIRST_SEQ)
    main, late = sensor_lateness.late_job_outputs(r, min_buckets=4)
    got = emissions_as_offsets(main, fx.TRACE_B_BASE)
    assert sorted(got, key=_key) == sorted(fx.TRACE_B_EMISSIONS, key=_key)
    assert sorted(x.seq for x in late.collect()) == fx.TRACE_B_LATE


def test_trace_a_latest_equals_last_emission(spark):
    r = readings(spark, fx.TRACE_A, fx.TRACE_A_BASE)
    latest = {(x.id, x.window_start): x for x in sensor_lateness.sensor_window_latest(r).collect()}
    assert latest[("sensor_1", fx.TRACE_A_BASE + 210)].emissions == 4
    assert latest[("sensor_1", fx.TRACE_A_BASE + 210)].min_temperature == 19.5
    assert latest[("sensor_1", fx.TRACE_A_BASE + 195)].min_temperature == 3.0


def test_sensor_table_examples(spark):
    r = readings(spark, fx.SENSOR_TABLE, fx.TRACE_A_BASE)
    split = {x.seq: x.tag for x in sensors.temperature_split(r).collect()}
    assert sum(t == "high" for t in split.values()) == 6 and split[18] == "low"
    _, alarms_df = sensors.freezing_alarms(r)
    assert alarms_df.count() == 16 and 6 not in {x.seq for x in alarms_df.collect()}
    assert sensors.sensor_view_filter(r).count() == 17
    reduce = {x.seq: x for x in sensors.sensor_running_reduce(r, min_buckets=3).collect()}
    assert reduce[21].timestamp == fx.TRACE_A_BASE + 215 and reduce[21].temperature == 12.0
    assert reduce[4].timestamp == fx.TRACE_A_BASE + 203 and reduce[4].temperature == 16.7
    maxes = sensors.sensor_count_window_max(r, min_buckets=2).orderBy("group_index").collect()
    assert [(x.id, x.max_temperature) for x in maxes] == [
        ("sensor_1", 36.2), ("sensor_1", 32.3), ("sensor_1", 30.0)]
    jumps = sorted(x.seq for x in sensors.sensor_jump_alerts(r, min_buckets=3).collect())
    assert jumps == [4, 6, 7, 8, 10] + list(range(12, 22))
    seeded = sensors.sensor_jump_alerts(r, seed=0.0, min_buckets=3)
    assert seeded.count() == 19
    win = sorted((int(x.id.split("_")[1]), x.window_end.timestamp() - fx.TRACE_A_BASE,
                  x.row_count, round(x.avg_temperature, 4))
                 for x in sensors.sensor_table_windows(r).collect())
    assert win == [(1, 200, 1, 35.8), (1, 210, 3, 23.7333), (1, 220, 7, 26.1714),
                   (1, 230, 4, 20.825), (1, 290, 2, 29.0), (6, 210, 1, 15.4),
                   (7, 210, 2, 11.7), (10, 210, 1, 38.1)]


def test_sliding_trace(spark):
    rows = [(i + 1, f"sensor_{n}", fx.SLIDING_BASE + off, None, 0)
            for i, (n, off) in enumerate(fx.SLIDING)]
    r = spark.createDataFrame(rows, SENSOR_READINGS)
    got = {(int(x.id.split("_")[1]), x.window_end - fx.SLIDING_BASE):
           [t - fx.SLIDING_BASE for t in x.timestamps]
           for x in sensor_lateness.sensor_sliding_collect(r, min_buckets=3).collect()}
    assert got == fx.SLIDING_LISTS
    late = sorted(x.seq for x in sensor_lateness.sensor_sliding_late_rows(r).collect())
    assert late == fx.SLIDING_LATE


def test_click_log_sample(spark):
    rows = [(1, item, 1, "pv", fx.CLICK_TIME) for item in fx.CLICK_ITEMS]
    rows += [(2, 1715, 1, "PV", fx.CLICK_TIME), (3, 1715, 1, "pv ", fx.CLICK_TIME),
             (4, 1715, 1, None, fx.CLICK_TIME), (5, 99, None, "pv", fx.CLICK_TIME + 3600)]
    c = spark.createDataFrame(rows, CLICKS)
    counts = clicks.item_window_counts(c)
    assert counts.where(F.col("item_id") != 99).count() == 84
    top = clicks.hot_items(c).where(F.col("window_end") <= (fx.CLICK_TIME + 3600) * 1000)
    assert top.count() == 36
    for w in top.select("window_end").distinct().collect():
        ranked = top.where(F.col("window_end") == w.window_end).orderBy("rank").collect()
        assert [(x.item_id, x.view_count) for x in ranked] == [(1715, 4), (942195, 2), (176722, 1)]
    report = clicks.hot_items_report(c).orderBy("window_end").first().report
    assert report.split("\n")[0] == "time: 2017-11-26 01:05:00"
    assert report.split("\n")[1] == "No1: item_id=1715 views=4"


def test_report_round_trip(spark, tmp_path):
    rows = [(1, item, 1, "pv", fx.CLICK_TIME) for item in fx.CLICK_ITEMS]
    reports = clicks.hot_items_report(spark.createDataFrame(rows, CLICKS))
    path = str(tmp_path / "reports")
    clicks.write_reports(reports, path)
    back = clicks.read_reports(spark, path)
    assert back.exceptAll(reports).count() == 0 and reports.exceptAll(back).count() == 0


def test_inline_running_sum(spark):
    rows = [(i + 1, k, v) for i, (k, v) in enumerate(
        [("a", 5), ("a", 2), ("b", 4), ("c", 3), ("c", 4), ("e", 5)])]
    df = spark.createDataFrame(rows, "seq long, category string, quantity int")
    got = [(x.category, x.running_quantity)
           for x in sales.category_running_sum(df, min_buckets=4).orderBy("seq").collect()]
    assert got == [("a", 5), ("a", 7), ("b", 4), ("c", 3), ("c", 7), ("e", 5)]
    snap = [dict(x.totals) for x in
            sales.category_totals_snapshot(df, min_buckets=4).orderBy("seq").collect()]
    assert snap[0] == {"a": 5} and snap[-1] == {"a": 7, "b": 4, "c": 7, "e": 5}


def test_inline_integer_average(spark):
    rows = [(f"r{i}", f"p{i}", None, 1, k, 0, v, 1_000, 1_000, None, None)
            for i, (k, v) in enumerate([("a", 1), ("b", 1), ("c", 1), ("d", 1), ("b", 2),
                                        ("a", 5)])]
    from eventide.sources.tables import PAYMENTS
    p = spark.createDataFrame(rows, PAYMENTS)
    got = payments.payment_amount_sliding_avg(p).collect()
    assert len(got) == 4 * 6
    assert {x.pay_channel: x.avg_amount for x in got} == {"a": 3.0, "b": 1.0, "c": 1.0, "d": 1.0}


def test_snapshot_of_many_categories(spark):
    rows = [(3 * k, f"c{k % 5000}", k % 7) for k in range(5400)] + [(20_000, "c1", None)]
    table = spark.createDataFrame(rows, "seq long, category string, quantity int")
    found = sales.category_totals_snapshot(table, rows_per_bucket=500).where("seq % 1000 = 0 or seq > 16190").collect()
    assert len(found) == 9
    for row in found:
        want: dict[str, int] = {}
        for seq, category, quantity in rows[:row.seq // 3 + 1]:
            want[category] = want.get(category, 0) + quantity
        assert row.totals == want


def test_pruned_top_n_equals_full_ranking(spark, small):
    from eventide.sources.tables import clicks as read_clicks
    log = read_clicks(spark, small)
    full = clicks.hot_items(log)
    pruned = clicks.hot_items_pruned(log)
    assert pruned.exceptAll(full).count() == 0 and full.exceptAll(pruned).count() == 0


def test_inline_argmin_earliest_wins(spark):
    # Six rows at one arrival time: (key, value, tag); the lowest value per key, earliest first.
    rows = [("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, 4), ("b", 2, 5), ("a", 5, 6)]
    data = [(tag, key, 0, float(v), 1_000) for key, v, tag in rows]
    r = spark.createDataFrame(data, SENSOR_READINGS)
    got = sorted((x.id, x.temperature, x.seq) for x in sensors.arrival_tumbling_argmin(r).collect())
    assert got == [("a", 1.0, 1), ("b", 1.0, 2), ("c", 1.0, 3), ("d", 1.0, 4)]


def test_keyed_connect_swaps_fields(spark):
    from eventide.plans import marks
    from eventide.sources.tables import MARKS
    left = [("a", 1), ("b", 1), ("c", 1), ("d", 1), ("b", 2), ("a", 5)]
    right = [("d", 1), ("b", 1), ("c", 1), ("d", 1), ("b", 2), ("a", 5)]
    a = spark.createDataFrame([(2 * i, k, v) for i, (k, v) in enumerate(left)], MARKS)
    b = spark.createDataFrame([(2 * i + 1, k, v) for i, (k, v) in enumerate(right)], MARKS)
    got = sorted((x.timestamp, x.name) for x in marks.connect_swap(a, b).collect())
    assert got == sorted((v, k) for k, v in left + right)


def test_latest_value_enrich_follows_arrival(spark):
    from eventide.plans import marks
    from eventide.sources.tables import MARKS
    a = spark.createDataFrame([(1, "x", 10), (4, "y", 11), (5, "x", 12), (9, "z", 13)], MARKS)
    b = spark.createDataFrame([(2, "n", 100), (3, "n", 200), (7, "n", 300)], MARKS)
    got = [(x.seq, x.latest_b_timestamp)
           for x in marks.latest_enrich(a, b, min_buckets=3).orderBy("seq").collect()]
    assert got == [(1, 0), (4, 200), (5, 200), (9, 300)]


def test_partition_function_numbers_rows(spark):
    from eventide.operators.udf import PartitionFunction, map_partitions

    class Numbered(PartitionFunction):
        def open(self, partition_index):
            self.label, self.seen = f"part-{partition_index}", 0

        def process(self, pdf):
            first, self.seen = self.seen, self.seen + len(pdf)
            return pdf.assign(label=[f"{self.label}/{k}" for k in range(first, self.seen)])[["label", "x"]]

    df = spark.createDataFrame([(i,) for i in (7, 8, 9)], "x int").coalesce(1)
    got = [tuple(r) for r in map_partitions(df, Numbered, "label string, x int").collect()]
    assert got == [("part-0/0", 7), ("part-0/1", 8), ("part-0/2", 9)]


def test_pruned_top_n_on_odd_rows(spark, odd):
    from eventide.sources.tables import clicks as read_clicks
    log = read_clicks(spark, odd)
    full = clicks.hot_items(log)
    pruned = clicks.hot_items_pruned(log)
    assert pruned.exceptAll(full).count() == 0 and full.exceptAll(pruned).count() == 0
