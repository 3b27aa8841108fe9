"""Streaming jobs on small folders written by the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.plans import events, sales
from eventide.sources.tables import CATEGORY_SALES, SENSOR_READINGS, TEXT_LINES
from eventide.streaming import simple, stateful
from eventide.streaming.runner import read_outputs, write_batch


def _write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as consecutive files, one per part, oldest first."""
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_retried_batch_overwrites(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_batch(df, out, "rows", 3)
    write_batch(df, out, "rows", 3)
    write_batch(df.withColumn("k", F.lit(2)), out, "rows", 4)
    assert sorted(r.k for r in read_outputs(spark, out, "rows").collect()) == [1, 2]


def test_category_totals_stream_restarts(spark, tmp_path):
    rows = [(i, ["books", "toys", "pets"][i % 3], None if i % 7 == 0 else i % 10 + 1)
            for i in range(60)]
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _write_parts(spark, rows[:30], CATEGORY_SALES, watched, 2)
    stream = spark.readStream.schema(CATEGORY_SALES).option("maxFilesPerTrigger", 1)
    simple.start_category_totals(stream.parquet(watched), out, ckpt).awaitTermination(120)
    _write_parts(spark, rows[30:], CATEGORY_SALES, watched, 2)
    simple.start_category_totals(stream.parquet(watched), out, ckpt).awaitTermination(120)
    got = simple.read_category_totals(spark, out)
    want = (sales.category_final_totals(spark.createDataFrame(rows, CATEGORY_SALES))
            .select("category", "total_quantity"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    grand = simple.read_grand_totals(spark, out).orderBy(F.desc("batch_id")).first()
    assert grand.grand_total == sum(q for _, _, q in rows if q is not None)


def test_json_event_stream_equals_batch(spark, tmp_path):
    # Made-up event lines for the test: in-order events, a late one, junk and blanks.
    base = [("a", 0), ("b", 1), ("a", 3), ("a", 7), ("b", 12), ("a", 2), ("a", 16),
            ("b", 30), ("a", 9), ("a", 31), ("b", 44), ("a", 45)]
    rows = []
    for i, (name, sec) in enumerate(base):
        stamp = f"2024-11-25 08:00:{sec:02d}"
        rows.append((i * 10, f'{{"name": "{name}", "datetime": "{stamp}"}}'))
    rows += [(5, ""), (15, None), (25, "not json"), (35, '{"name": "a"}')]
    rows.sort(key=lambda r: r[0])
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _write_parts(spark, rows, TEXT_LINES, watched, 3)
    stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(watched)
    stateful.start_json_event_windows(stream, out, ckpt).awaitTermination(180)
    lines = spark.createDataFrame(rows, TEXT_LINES)
    evs, bad = events.json_event_parse(lines)
    latest = evs.agg(F.max("event_time")).first()[0]
    closed = events.json_event_windows(lines).where(
        F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
        <= F.lit(latest) - F.expr("INTERVAL 10 SECONDS"))
    got = read_outputs(spark, out, "windows_closed")
    assert got.count() > 0
    assert got.exceptAll(closed).count() == 0 and closed.exceptAll(got).count() == 0
    late = read_outputs(spark, out, "late")
    want_late = events.json_event_late_lines(lines)
    assert sorted(r.seq for r in late.collect()) == sorted(r.seq for r in want_late.collect())
    assert sorted(r.seq for r in read_outputs(spark, out, "quarantine").collect()) == \
        sorted(r.seq for r in bad.collect())
    assert os.path.isdir(ckpt)


def test_trace_a_as_a_stream(spark, tmp_path):
    from tests import fixtures as fx
    rows = [(i + 1, f"sensor_{n}", fx.TRACE_A_BASE + off, temp, (fx.TRACE_A_BASE + off) * 1000)
            for i, (n, off, temp) in enumerate(fx.TRACE_A)]
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _write_parts(spark, rows, SENSOR_READINGS, watched, 3)
    stream = (spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1)
              .parquet(watched))
    stateful.start_sensor_late(stream, out, ckpt).awaitTermination(180)
    got = sorted(((r.emit_seq, int(r.id.split("_")[1]), r.window_start - fx.TRACE_A_BASE,
                   r.min_timestamp - fx.TRACE_A_BASE, round(r.min_temperature, 6),
                   r.is_correction) for r in read_outputs(spark, out, "emissions").collect()))
    want = sorted(e for e in fx.TRACE_A_EMISSIONS if e[0] is not None)
    assert got == want
    assert sorted(r.seq for r in read_outputs(spark, out, "late").collect()) == fx.TRACE_A_LATE


def test_sensor_windows_read_each_batch_once(spark, tmp_path):
    # Made-up readings; one sensor has no id, and its fired window stays open for the next batch.
    rows = [(1, None, 0, 5.0, 0), (2, "a", 20, 1.0, 0), (3, "a", 4, None, 0), (4, "a", 5, 3.0, 0),
            (5, "a", 21, 2.0, 0), (6, "a", 1, 4.0, 0), (7, None, 2, 6.0, 0), (8, "a", 40, 1.0, 0)]
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _write_parts(spark, rows, SENSOR_READINGS, watched, 2)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(sensor):
        read.add(1)
        return sensor
    stream = (spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1)
              .parquet(watched).withColumn("id", counted("id")))
    query = stateful.start_sensor_late(stream, out, ckpt)
    query.awaitTermination(180)
    assert query.exception() is None
    found = read_outputs(spark, out, "emissions").select(
        "emit_seq", "id", "window_start", "min_timestamp", "min_temperature", "is_correction").collect()
    assert sorted(map(tuple, found), key=str) == [
        (2, None, 0, 0, 5.0, False), (4, "a", 0, 5, 3.0, True), (5, None, 0, 0, 5.0, False),
        (6, "a", 0, 1, 3.0, True), (7, None, 0, 2, 6.0, True), (8, "a", 15, 20, 1.0, False)]
    assert read.value == 7  # the readings with a temperature


def test_mark_join_stream_drops_late_marks(spark, tmp_path):
    from eventide.plans import marks
    from eventide.sources.tables import MARKS
    # Shared arrival order across the two sides; the mark at seq 9 arrives behind the
    # joint watermark of its window and must join nothing.
    a = [(1, "t0", 1_000), (3, "t1", 2_500), (5, "t0", 4_000), (7, "t0", 9_000), (9, "t0", 1_500)]
    b = [(2, "t0", 1_200), (4, "t1", 2_900), (6, "t0", 4_500), (8, "t0", 9_100), (10, "t0", 1_600)]
    wa, wb = str(tmp_path / "a"), str(tmp_path / "b")
    for side, rows, folder in (("a", a, wa), ("b", b, wb)):
        _write_parts(spark, rows, MARKS, folder, 2)
    sa = spark.readStream.schema(MARKS).option("maxFilesPerTrigger", 1).parquet(wa)
    sb = spark.readStream.schema(MARKS).option("maxFilesPerTrigger", 1).parquet(wb)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stateful.start_mark_join(stateful.mark_streams(sa, sb), out, ckpt).awaitTermination(180)
    got = read_outputs(spark, out, "pairs")
    want = marks.window_join_dropping_late(spark.createDataFrame(a, MARKS),
                                           spark.createDataFrame(b, MARKS))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pairs = {(r.a_seq, r.b_seq) for r in got.collect()}
    assert (1, 2) in pairs and (3, 4) in pairs and all(9 not in p and 10 not in p for p in pairs)


def test_state_retention_removes_only_own_old_state(spark, tmp_path):
    from eventide.streaming.runner import StateRetention, batch_path
    out = str(tmp_path / "out")
    df = spark.createDataFrame([(1,)], "x int")
    write_batch(df, out, "windows", 0)          # left by an earlier run
    keep = StateRetention(out, ["windows"])
    for b in (1, 2, 3, 4):
        write_batch(df, out, "windows", b)
        keep.wrote(b)
    left = sorted(p.name for p in (tmp_path / "out" / "windows").iterdir())
    assert left == ["batch_id=0", "batch_id=3", "batch_id=4"]
    assert os.path.isdir(batch_path(out, "windows", 4))
