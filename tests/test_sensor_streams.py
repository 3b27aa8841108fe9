"""Sensor streams over several batches and a restart give what the batch jobs give."""

from __future__ import annotations

import pytest

from eventide.plans import kafka
from eventide.plans import sensors as jobs
from eventide.sources.tables import SENSOR_READINGS
from eventide.streaming import sensors as streams
from eventide.streaming.runner import read_outputs

# Made-up readings for the test: a repeated row, null temperatures, ties and an arrival clock that
# falls between readings.
ROWS = [(i, f"s{i % 3 and 1}", 100 + i // 2, None if i % 11 == 4 else float(i * 7 % 13),
         1_000 * i - (9_000 if i % 10 == 9 else 0)) for i in range(48)]
ROWS[20] = (20, *ROWS[19][1:])


def replay(spark, tmp_path, start):
    """Run ``start`` over four files, two before and two after a restart."""
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    for leg in (ROWS[:13], ROWS[13:26]), (ROWS[26:31], ROWS[31:]):
        for rows in leg:
            spark.createDataFrame(rows, SENSOR_READINGS).coalesce(1).write.mode("append").parquet(watched)
        stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(watched)
        query = start(stream, out, ckpt)
        query.awaitTermination(180)
        assert query.exception() is None
    return out


def same(a, b):
    a, b = (sorted(map(str, x.select(sorted(x.columns)).collect())) for x in (a, b))
    assert a == b and a


def test_arrival_windows(spark, tmp_path):
    kept = streams.read_deciding(spark, replay(spark, tmp_path, streams.start_arrival_windows))
    readings = spark.createDataFrame(ROWS, SENSOR_READINGS)
    for job in jobs.arrival_tumbling_argmin, jobs.arrival_tumbling_min_last, jobs.arrival_sliding_min_last:
        same(job(kept), job(readings))


@pytest.mark.parametrize("start, output, job", [
    (streams.start_running_reduce, "records", jobs.sensor_running_reduce),
    (streams.start_count_windows, "groups", jobs.sensor_count_window_max)])
def test_numbered_readings(spark, tmp_path, start, output, job):
    out = replay(spark, tmp_path, start)
    same(read_outputs(spark, out, output), job(spark.createDataFrame(ROWS, SENSOR_READINGS)))


def test_temperature_messages(spark, tmp_path):
    out = replay(spark, tmp_path, streams.start_temperature_messages)
    same(streams.read_temperature_messages(spark, out),
         kafka.temperature_messages(spark.createDataFrame(ROWS, SENSOR_READINGS)))
    assert read_outputs(spark, out, "messages").where("key is not null").count() == 0
