"""Small building blocks: text inputs, delimited parsing, routing, windows, joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.keys import composite_key
from eventide.functions.parsing import parse_delimited
from eventide.operators import routing, windows
from eventide.operators.time import with_event_time
from eventide.sources.text import csv_scan, literal_table, text_scan


def test_text_and_csv_scan(spark, tmp_path):
    p = tmp_path / "clicks.csv"
    p.write_text("1,1715,10,pv,1511658000\n2,942195,11,buy,1511658001\n")
    assert [r.value for r in text_scan(spark, str(p)).collect()][0] == "1,1715,10,pv,1511658000"
    df = csv_scan(spark, str(p), "user_id long, item_id long, category_id int, behavior string, "
                                 "timestamp long")
    assert [(r.item_id, r.behavior) for r in df.collect()] == [(1715, "pv"), (942195, "buy")]


def test_parse_delimited_space_separated(spark):
    rows = literal_table(spark, [("sensor_1 1622450400",), ("sensor_2 x",), ("",), (None,),
                                 ("sensor_3 1622450402 extra",)], "line string")
    out = parse_delimited(rows, "line", [("id", "string"), ("timestamp", "long")], sep=" ",
                          keep=["seq"])
    got = {r.seq: (r.id, r.timestamp) for r in out.where("valid").collect()}
    assert got == {1: ("sensor_1", 1622450400), 5: ("sensor_3", 1622450402)}


def test_drop_empty_and_tokens(spark):
    df = literal_table(spark, [("Big data, Big",), ("",), (None,), ("  ",)], "value string")
    kept = routing.drop_empty_lines(df)
    assert sorted(r.seq for r in kept.collect()) == [1, 4]
    words = routing.explode_tokens(kept, "value", "[ ,]", lower=True)
    assert sorted(r.token for r in words.collect()) == ["big", "big", "data"]
    chars = routing.explode_tokens(df.where("seq = 1"), "value")
    assert chars.count() == len("Big data, Big")


def test_sliding_windows_not_multiple_of_slide(spark):
    df = spark.createDataFrame([(7,), (10,)], "t long")
    got = sorted((r.t, r.window_start) for r in windows.assign_sliding(df, "t", 5, 3).collect())
    assert got == [(7, 3), (7, 6), (10, 6), (10, 9)]


def test_composite_key_writes_null(spark):
    df = spark.createDataFrame([("CARD", None, 4)], "c string, n string, t int")
    r = df.select(composite_key("c", "t").alias("a"), composite_key("n", "t").alias("b")).first()
    assert (r.a, r.b) == ("CARD\u00014", "null\u00014")


def test_event_time_units(spark):
    df = spark.createDataFrame([(1622450400, 1622450400123)], "s long, ms long")
    r = with_event_time(with_event_time(df, "s"), "ms", "ms", "t2").first()
    assert r.event_time.year == 2021 and r.t2.microsecond == 123000


def test_line_stream_reads_arriving_files(spark, tmp_path):
    from eventide.sources.text import line_stream
    watched = tmp_path / "in"
    watched.mkdir()
    (watched / "a.txt").write_text("sensor_1,1,2.0\nsensor_2,2,3.5\n")
    (watched / "b.txt").write_text("sensor_1,3,1.0\n")
    out = str(tmp_path / "out")
    q = (line_stream(spark, str(watched), files_per_batch=1).writeStream
         .format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == [
        "sensor_1,1,2.0", "sensor_1,3,1.0", "sensor_2,2,3.5"]


def test_labelled_lines_written_as_text(spark, tmp_path, tiny):
    from eventide.plans import sensors
    from eventide.sources.tables import sensor_readings
    lines = sensors.sensor_labelled_lines(sensor_readings(spark, tiny))
    path = str(tmp_path / "lines")
    sensors.write_lines(lines, path)
    back = spark.read.text(path).withColumnRenamed("value", "line")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    assert back.where(~F.col("line").rlike(r"^result> \(.+,\d+,-?\d+\.\d+\)$")).count() == 0


def test_ingest_written_as_typed_tables(spark, tmp_path, tiny):
    from eventide.plans import sensors
    from eventide.sources.tables import sensor_lines
    lines = sensor_lines(spark, tiny)
    good_path, bad_path = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    sensors.write_ingest(lines, good_path, bad_path)
    good, bad = spark.read.parquet(good_path), spark.read.parquet(bad_path)
    assert dict(good.dtypes) == {"seq": "bigint", "id": "string", "timestamp": "bigint",
                                 "temperature": "double"}
    assert good.count() + bad.count() == lines.count()


def test_command_line_runner(spark, tmp_path, tiny):
    from eventide.__main__ import main
    from eventide.jobs import BATCH_JOBS
    assert "hot_items" in BATCH_JOBS and all(f.__doc__ for f in BATCH_JOBS.values())
    out = str(tmp_path / "hot")
    assert main(["run", "hot_items", "--tables", tiny, "--out", out]) == 0
    from eventide.plans import clicks
    got, want = spark.read.parquet(out), clicks.hot_items_job(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ordered_stream_closes_windows_at_once(spark, tmp_path):
    """With a watermark for ordered input, a window closes as soon as a later row has come."""
    from eventide.operators.time import ascending_watermark, with_arrival_time
    for k, stamps in enumerate(([1, 4, 9], [10, 12], [21])):
        spark.createDataFrame([(s,) for s in stamps], "s long").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("s long").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    timed = ascending_watermark(with_arrival_time(with_event_time(stream, "s")), "event_time")
    counts = timed.groupBy(F.window("event_time", "10 seconds").alias("w")).agg(
        F.count("arrival_ts").alias("n"), F.max("arrival_ts").alias("seen"))
    query = (counts.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination(120)
    got = spark.read.parquet(str(tmp_path / "out")).select(F.unix_seconds("w.start").alias("s"), "n", "seen").collect()
    assert sorted((r.s, r.n) for r in got) == [(0, 3), (10, 2)]
    assert all(r.seen.year >= 2024 for r in got)
