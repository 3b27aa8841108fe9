"""Walks split into segments give what one plain walk gives."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from eventide.operators.udf import ordered_fold
from eventide.plans import custom
from eventide.sources.tables import SENSOR_READINGS


def plain_alarms(rows, interval):
    """The rising alarm, reading by reading."""
    found, state = [], {}
    for seq, sensor, _, temp, clock in sorted(rows, key=lambda r: (r[4], r[0])):
        previous, due = state.get(sensor, (0.0, None))
        if due is not None and due <= clock:
            found.append((sensor, due - interval, due))
            due = None
        if temp > previous and due is None:
            due = clock + interval
        elif temp < previous:
            due = None
        state[sensor] = temp, due
    return sorted(found + [(s, due - interval, due) for s, (_, due) in state.items() if due is not None])


def readings(kind, n=1500):
    draw, rows = random.Random(kind), []
    for sensor in ("hot", "b", "c"):
        clock, temp = 1_000_000, 20.0
        for k in range(n if sensor == "hot" else n // 20):
            clock += draw.choice([0, 0, 300, 900, 2500]) if sensor == "hot" else draw.choice([4000, 10_000, 70_000])
            step = draw.choice([0, 0.1, 0.1, -0.1]) if kind == "mixed" else 0.1
            if kind == "rare falls" and draw.random() < 0.01:
                step = -5
            temp = round(temp + step, 1)
            rows.append((len(rows), sensor, 0, temp, clock))
    return rows


def summaries(spark, monkeypatch, kind, run):
    """How many segments of 30 equal sensors ``run`` summarises."""
    seen, own = spark.sparkContext.accumulator(0), kind.summarise

    def counted(self, rows):
        seen.add(1)
        return own(self, rows)

    monkeypatch.setattr(kind, "summarise", counted)
    run(spark.createDataFrame([(k, f"s{k % 30}", 0, 1.0, 100 * k) for k in range(1500)], SENSOR_READINGS))
    return seen.value


def test_smoothing_keeps_small_sensors_whole(spark, monkeypatch):
    assert summaries(spark, monkeypatch, custom.Smoothing, lambda table: custom.smoothed_temperatures(
        table, rows_per_segment=50, min_segments=1)) == 30


def test_smoothing_does_not_depend_on_segments(spark):
    table = spark.createDataFrame(readings("mixed"), SENSOR_READINGS)
    one, many = ({r.id: (r.readings, pytest.approx(r.smoothed)) for r in
                  custom.smoothed_temperatures(table, min_segments=n).collect()} for n in (1, 60))
    assert one == {k: (n, level.expected) for k, (n, level) in many.items()}
