"""Table windows, event-time order and anomalies as streams, against plain loops over the rows."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import mean, stdev

import pytest

from eventide.sources.live_table import rebuild
from eventide.sources.tables import SENSOR_READINGS
from eventide.streaming import stateful
from eventide.streaming.runner import read_outputs
from tests.test_streaming import _write_parts

BASE = 1_732_514_400


def readings(n=400):
    draw, rows = random.Random(7), []
    for k in range(n):
        lag = draw.choice([0, 0, 0, 1, 2, 4, 9])
        rows.append((10 * k, f"s{draw.randint(1, 3)}", BASE + k // 4 - lag,
                     draw.choice([None, 20.0, 21.5, 22.0, 19.0, 21.0, 20.5, 35.0]), (BASE + k // 4) * 1000 + k % 4))
    return rows


def replay(spark, tmp_path, start, rows):
    """Run ``start`` over the rows in five batches, with a stop after the third."""
    watched, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    cut = len(rows) * 3 // 5
    for part, files in ((rows[:cut], 3), (rows[cut:], 2)):
        _write_parts(spark, part, SENSOR_READINGS, watched, files)
        stream = spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(watched)
        start(stream, out, ckpt).awaitTermination(300)
    return out


def test_table_windows(spark, tmp_path):
    rows = readings()
    out = replay(spark, tmp_path, stateful.start_table_windows, rows)
    windows, latest = defaultdict(list), None
    for _, sensor, stamp, temp, _ in rows:
        end = (stamp // 10 + 1) * 10
        if latest is None or latest * 1000 - 1000 < end * 1000 - 1:
            windows[sensor, end].append(temp)
        latest = max(latest or 0, stamp)
    want = {}
    for (sensor, end), temps in windows.items():
        if end * 1000 - 1 <= latest * 1000 - 1000:
            known = [t for t in temps if t is not None]
            want[sensor, end] = (len(temps), pytest.approx(mean(known)) if known else None)
    table = read_outputs(spark, out, "windows")
    assert {(r.id, int(r.window_end.timestamp())): (r.row_count, r.avg_temperature) for r in table.collect()} == want
    assert table.count() == len(want) > 20
    changes = read_outputs(spark, out, "changes")
    assert changes.where("NOT is_add").count() == 0
    assert rebuild(changes).exceptAll(table).count() == 0 and table.exceptAll(rebuild(changes)).count() == 0


def test_event_time_order(spark, tmp_path):
    rows = readings()
    out = replay(spark, tmp_path, stateful.start_time_order, rows)
    held, want, late, placed, latest = [], [], [], defaultdict(int), None
    for seq, sensor, stamp, temp, _ in rows:
        if latest is not None and stamp <= latest - 3:
            late.append(seq)
        else:
            held.append((stamp, seq, sensor, temp))
        latest = max(latest or 0, stamp)
        for row in sorted(r for r in held if r[0] <= latest - 3):
            held.remove(row)
            placed[row[2]] += 1
            want.append((row[1], row[2], row[0], row[3], placed[row[2]], seq))
    assert sorted(map(tuple, read_outputs(spark, out, "ordered").collect())) == sorted(want)
    assert sorted(r.seq for r in read_outputs(spark, out, "late").collect()) == sorted(late) != []


def test_anomalies(spark, tmp_path):
    rows = readings()

    def start(stream, out, ckpt):
        return stateful.start_anomalies(stream, out, ckpt, period_ms=20_000, deviations=1.5)

    out = replay(spark, tmp_path, start, rows)
    periods = defaultdict(list)
    for _, sensor, _, temp, clock in rows:
        if temp is not None:
            periods[sensor, clock // 20_000].append(temp)
    want = {}
    for seq, sensor, _, temp, clock in rows:
        before = periods[sensor, clock // 20_000 - 1]
        if temp is not None and len(before) > 1:
            low, high = mean(before) - 1.5 * stdev(before), mean(before) + 1.5 * stdev(before)
            if not low <= temp <= high:
                want[seq] = (pytest.approx(low), pytest.approx(high))
    got = read_outputs(spark, out, "alerts").collect()
    assert {r.seq: (r.low, r.high) for r in got} == want and len(got) == len(want) > 5
