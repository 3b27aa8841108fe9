"""The table kept by key: merging, retries, snapshots and its log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.plans import sensor_lateness as late
from eventide.sources.live_table import LiveTable, rebuild
from eventide.sources.tables import KAFKA_RECORDS, SENSOR_READINGS
from eventide.streaming import simple, stateful
from tests import fixtures as fx
from tests.test_streaming import _write_parts


def prices(spark, root, **options):
    return LiveTable(spark, str(root), "shop string, price int, at int, seen long", ["shop"],
                     {"price": F.max_by("price", "at"), "at": F.max("at"), "seen": F.sum("seen")}, **options)


def put(spark, table, version, *rows):
    table.upsert(spark.createDataFrame([(*r, 1) for r in rows], "shop string, price int, at int, seen long"), version)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_merge_by_key(spark, tmp_path):
    table = prices(spark, tmp_path / "t", buckets=4, log=True)
    assert rows(table.read()) == [] and rows(table.read_log()) == []
    put(spark, table, 0, ("a", 5, 1), ("b", 7, 1), ("a", 6, 2), (None, 1, 1))
    put(spark, table, 3, ("a", 9, 1), ("c", 2, 5), (None, 4, 2))  # the older price of a changes nothing but the number
    want = [("a", 6, 2, 3), ("b", 7, 1, 1), ("c", 2, 5, 1), (None, 4, 2, 2)]
    assert rows(table.read()) == want
    put(spark, table, 4)
    assert rows(prices(spark, tmp_path / "t", buckets=4).read()) == want
    assert rows(rebuild(table.read_log())) == want
    assert ("a", 6, 2, 2, False, 3) in rows(table.read_log())


def test_retried_version_changes_nothing(spark, tmp_path):
    table = prices(spark, tmp_path / "t", buckets=2, log=True)
    put(spark, table, 0, ("a", 5, 1), ("b", 7, 1))
    put(spark, table, 1, ("a", 6, 2))
    before = rows(table.read())
    again = prices(spark, tmp_path / "t", buckets=2, log=True)  # after a restart
    put(spark, again, 1, ("a", 6, 2))
    assert rows(again.read()) == before == rows(rebuild(again.read_log()))


def test_unfinished_version_is_not_read(spark, tmp_path):
    table = prices(spark, tmp_path / "t", buckets=1)
    put(spark, table, 0, ("a", 5, 1))
    spark.createDataFrame([("a", 0, 9, 9)], "shop string, price int, at int, seen long").write.parquet(
        str(tmp_path / "t/rows/version=1/table_bucket=0"))
    assert rows(table.read()) == [("a", 5, 1, 1)]
    put(spark, table, 1, ("a", 6, 2))
    assert rows(table.read()) == [("a", 6, 2, 2)]


def test_old_versions_go_and_others_stay(spark, tmp_path):
    put(spark, prices(spark, tmp_path / "t", buckets=1), 0, ("a", 5, 1))  # an earlier run
    table = prices(spark, tmp_path / "t", buckets=1)
    for version in (1, 2, 3, 4):
        put(spark, table, version, ("a", version, version))
    left = sorted(p.parent.name for p in (tmp_path / "t/rows").glob("*/table_bucket=0"))
    assert left == ["version=0", "version=3", "version=4"]
    assert rows(table.read()) == [("a", 4, 4, 5)]
    with pytest.raises(ValueError):
        prices(spark, tmp_path / "t", buckets=2).read()


def test_recorded_trace_with_a_restart_halfway(spark, tmp_path):
    readings = [(i + 1, f"sensor_{n}", fx.TRACE_A_BASE + off, temp, (fx.TRACE_A_BASE + off) * 1000)
                for i, (n, off, temp) in enumerate(fx.TRACE_A)]
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    half = len(readings) // 2
    for part in (readings[:half], readings[half:]):
        _write_parts(spark, part, SENSOR_READINGS, watched, 2)
        stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(watched)
        table = late.latest_windows_table(spark, f"{out}/latest", log=True)
        stateful.start_sensor_late(stream, out, ckpt, latest=table).awaitTermination(180)
    want = {}
    for seq, sensor, start, stamp, temp, _ in sorted(e for e in fx.TRACE_A_EMISSIONS if e[0] is not None):
        want[sensor, start] = (stamp, temp, want.get((sensor, start), (0, 0, 0))[2] + 1)
    got = {(int(r.id.split("_")[1]), r.window_start - fx.TRACE_A_BASE):
           (r.min_timestamp - fx.TRACE_A_BASE, round(r.min_temperature, 6), r.emissions) for r in table.read().collect()}
    assert got == want
    assert rows(rebuild(table.read_log())) == rows(table.read())


def test_latest_windows_equal_their_direct_aggregate(spark, tiny):
    direct = late.sensor_window_latest(late.read_readings(spark, tiny))
    kept = late.sensor_window_latest_job(spark, tiny)
    assert kept.exceptAll(direct).count() == 0 and direct.exceptAll(kept).count() == 0


def test_people_by_record_time(spark, tmp_path):
    # Made-up messages for the test: late, repeated and undecodable ones.
    texts = [(5, '{"name": "Ann", "age": 40}'), (2, '{"name": "Ann", "age": 39}'), (9, '{"name": "Ann"}'),
             (3, '{"name": "", "age": "7"}'), (4, '{"age": 1}'), (6, "junk"), (5, '{"name": "Ann", "age": 40}'),
             (1, '{"name": "Bo", "age": null}')]
    stamp = "2024-11-25 08:00:{:02d}"
    records = [("people", 0, t, None, bytearray(text.encode()), None, 0) for t, text in texts]
    table = spark.createDataFrame(records, KAFKA_RECORDS).withColumn(
        "timestamp", F.to_timestamp(F.format_string("2024-11-25 08:00:%02d", "offset")))
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    _write_parts(spark, table.collect(), KAFKA_RECORDS, watched, 3)
    stream = spark.readStream.schema(KAFKA_RECORDS).option("maxFilesPerTrigger", 1).parquet(watched)
    simple.start_people_latest(stream, out, ckpt).awaitTermination(120)
    got = simple.read_people(spark, out).select("name", "age", F.col("age_time").cast("string"), F.col("last_seen").cast("string"))
    assert rows(got) == [("", 7, stamp.format(3), stamp.format(3)), ("Ann", 40, stamp.format(5), stamp.format(9)),
                         ("Bo", None, None, stamp.format(1))]
