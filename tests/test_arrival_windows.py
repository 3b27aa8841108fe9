"""What the stream of arrival windows keeps."""

from __future__ import annotations

from eventide.sources.tables import SENSOR_READINGS
from eventide.streaming import sensors


def test_a_reading_that_is_coldest_and_latest_is_kept_once(spark, tmp_path):
    rows = [(1, "a", 5, 20.0, 1000), (2, "a", 5, 30.0, 2000), (3, "b", 5, 20.0, 1000)]
    spark.createDataFrame(rows, SENSOR_READINGS).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(SENSOR_READINGS).parquet(str(tmp_path / "in"))
    sensors.start_arrival_windows(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination(100)
    assert sorted(r.seq for r in sensors.read_deciding(spark, str(tmp_path / "out")).collect()) == [1, 2, 3]
