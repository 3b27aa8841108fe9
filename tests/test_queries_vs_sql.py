"""Every job with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eventide.plans import (
                            sensors)


def test_sql_windows_equal_table_windows(spark, tiny):
    a = sensors.sensor_sql_windows_job(spark, tiny)
    b = sensors.sensor_table_windows_job(spark, tiny)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_view_filter_expression_equals_sql(spark, tiny):
    from eventide.sources.tables import sensor_readings
    r = sensor_readings(spark, tiny)
    a = sensors.sensor_view_filter(r, "sensor_3")
    b = sensors.sensor_view_filter_sql(r, "sensor_3")
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
