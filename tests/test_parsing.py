"""Strict parsers: sensor lines, JSON events and message values, on hand-made odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import events, kafka, sensors
from eventide.sources.tables import KAFKA_RECORDS, TEXT_LINES


def test_sensor_lines(spark):
    # Made-up lines for the test, covering each way a line can be malformed.
    lines = [
        (1, "sensor_1,1732514400,23.5"), (2, " sensor_3 , 1732518780 ,15.4  "),
        (3, "sensor_1,1732517052,24.0,3,ok"), (4, "sensor_4,1732517632,--"),
        (5, "sensor_3,2024-11-25 06:17:00,12.9"), (6, "sensor_1,1732519817"), (7, ""),
        (8, "   "), (9, None), (10, "sensor_2,1732522745,36.9   resent after reconnect"),
        (11, ",1732522745,36.9"), (12, "sensor_2,+17,-1e2"), (13, "sensor_2,17,NaN"),
        (14, "sensor_2,99999999999999999999,1.0"), (15, "\tsensor_9\t,\t5\t,\t7\t"),
        (16, "sensor_2,17,1.5d"),
    ]
    good, bad = sensors.sensor_ingest(spark.createDataFrame(lines, TEXT_LINES))
    got = {r.seq: (r.id, r.timestamp, r.temperature) for r in good.collect()}
    assert got == {1: ("sensor_1", 1732514400, 23.5), 2: ("sensor_3", 1732518780, 15.4),
                   3: ("sensor_1", 1732517052, 24.0), 12: ("sensor_2", 17, -100.0),
                   15: ("sensor_9", 5, 7.0)}
    assert sorted(r.seq for r in bad.collect()) == [4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 16]


def test_json_event_lines(spark):
    # Made-up event lines for the test.
    lines = [
        (1, '{"name":"checkout","datetime":"2024-11-25 08:16:09"}'),
        (2, '{"datetime": "2024-11-25 08:49:33", "name": "node-6", "level": "info"}'),
        (3, '{"name":"checkout","datetime":"2024-11-25 08:16:09"'), (4, ""), (5, None),
        (6, "  \t "), (7, '{"name":null,"datetime":"2024-11-25 08:22:05"}'),
        (8, '{"name":"x","datetime":"2024/11/25 09:10:11"}'), (9, '{"name":"node-3"}'),
        (10, '{"name":"x","datetime":"2024-11-31 09:10:11"}'),
        (11, '{"name":"x","datetime":"2024-11-25 24:00:01"}'),
        (12, '{"name":"x","datetime":"2024-11-25T09:10:11"}'),
        (13, 'name=node-0 datetime=2024-11-25 12:31:02'),
        (14, '{"name":"Zürich-gw ","datetime":"2024-11-25 13:20:43"}'),
        (15, '{"name":5,"datetime":"2024-11-25 13:20:43"}'), (16, '[1, 2]'),
        (17, '{"name":"a","datetime":"2024-11-25 13:20:43"} trailing'),
    ]
    good, bad = events.json_event_parse(spark.createDataFrame(lines, TEXT_LINES))
    assert sorted((r.seq, r.name) for r in good.collect()) == [
        (1, "checkout"), (2, "node-6"), (14, "Zürich-gw ")]
    assert sorted(r.seq for r in bad.collect()) == [3, 6, 7, 8, 9, 10, 11, 12, 13, 15, 16, 17]


def test_people_values(spark):
    # Made-up message values for the test.
    values = ['{"name":"Ann","age":39}', '{"name":"Bo","age":"41"}', '{"name":"","age":-1}',
              '{"name":" Cy","age":250}', '{"name":"Di","age":39.9}', '{"name":"Ed","age":3.9e1}',
              '{"name":"Fa"}', '{"name":null,"age":null}', '{"age":"x7"}', '{"name":"Gi","age":1e12}',
              '{"name":"Hu","age":-0.5}', '{"name":"Ió😀","age":"+12"}', '{"name":"Ji","age":true}',
              '{"name":"Ka","age":12', None, 'plain text', '{"name":"Li","age":2147483648}']
    rows = [("people", 0, i, None, None if v is None else v.encode("utf-8"), None, 0)
            for i, v in enumerate(values)]
    rows.append(("lines", 0, 0, None, b"Data data, DATA\tx", None, 0))
    decoded, quarantine = kafka.decode_people(spark.createDataFrame(rows, KAFKA_RECORDS))
    got = {r.offset: (r.name, r.age) for r in decoded.collect()}
    assert got == {0: ("Ann", 39), 1: ("Bo", 41), 2: ("", -1), 3: (" Cy", 250), 4: ("Di", 39),
                   5: ("Ed", 39), 6: ("Fa", None), 7: (None, None), 8: (None, None),
                   9: ("Gi", None), 10: ("Hu", 0), 11: ("Ió😀", 12), 12: ("Ji", None),
                   16: ("Li", None)}
    assert sorted(r.offset for r in quarantine.collect()) == [13, 14, 15]
    chars = {r.char: r.occurrences for r in kafka.char_count(decoded).collect()}
    assert chars["😀"] == 1 and chars[" "] == 1 and "" not in chars
    records = spark.createDataFrame(rows, KAFKA_RECORDS)
    words = {r.word: r.occurrences for r in kafka.word_count(records).collect()}
    assert words == {"data": 2, "data\tx": 1}


def test_a_line_holds_exactly_one_object(spark):
    # Made-up lines for the test.
    from eventide.functions.parsing import is_json_object, json_string, json_value
    from eventide.session import ensure_utc
    ensure_utc(spark)
    good = ['{"a":"1"}', ' {"a":"1"}\t', '{"a":"0","a":"1"}']
    bad = ['{"a":"1"} {"a":"2"}', '{"a":"1"}}', '{"a":"1"} junk}', '{"a":"1"},{"a":"2"}', '{"a":"1"}],[{"a":"2"}', "[1]",
           '{"a":"1"},"end of text"] junk']
    rows = (spark.createDataFrame([(t,) for t in good + bad], "t string").withColumn("v", json_value("t"))
            .select("t", is_json_object("t", F.col("v")).alias("ok"), json_string(F.col("v"), "a").alias("a")).collect())
    assert [r.ok for r in rows] == [True] * 3 + [False] * 7 and [r.a for r in rows[:3]] == ["1"] * 3


def test_numbers_are_finite_and_whole_texts(spark):
    from eventide.functions.parsing import strict_double, strict_long
    rows = spark.createDataFrame([("7",), ("7\n",), ("1e999",), ("-2.5e1",)], "t string").select(
        strict_long("t"), strict_double("t")).collect()
    assert [tuple(r) for r in rows] == [(7, 7.0), (None, None), (None, None), (None, -25.0)]
