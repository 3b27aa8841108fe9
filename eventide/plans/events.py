"""JSON event lines: parsing with quarantine, per-name event-time windows with a
shared watermark, the late-event side output and a watermark audit trail.

Lines look like ``{"name": ..., "datetime": "yyyy-MM-dd HH:mm:ss"}``; ``seq`` is
the arrival order.  The watermark before an event is the largest earlier event
time minus 10 seconds, shared by all names; an event whose 5-second window has
``window_end - 1 ms <= wm`` is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import (evaluate_once, is_json_object, json_string,
                                        json_value, strict_datetime)
from eventide.operators.lateness import with_watermark
from eventide.session import materialize
from eventide.sources.tables import event_lines as read_lines

DELAY = "INTERVAL 10 SECONDS"
WINDOW = "5 seconds"


def judge_event_lines(lines: DataFrame) -> DataFrame:
    """All non-empty lines with ``name``, ``event_time`` and a ``valid`` flag.

    Null and empty lines are dropped.  A line is valid when it is one JSON
    object whose ``name`` is a JSON string and whose ``datetime`` is a JSON
    string of the form yyyy-MM-dd HH:mm:ss naming a real UTC time.  Each line
    is parsed once; the fields are read from the parsed value.
    """
    kept = lines.where(F.col("line").isNotNull() & (F.col("line") != ""))
    parsed = kept.select("seq", "line", json_value("line").alias("__v"))
    v = F.col("__v")
    obj = is_json_object(F.col("line"), v)
    name = F.when(obj, json_string(v, "name"))
    when_ = strict_datetime(F.when(obj, json_string(v, "datetime")))
    judged = parsed.select("seq", "line", name.alias("name"), when_.alias("event_time"))
    valid = F.col("name").isNotNull() & F.col("event_time").isNotNull()
    return evaluate_once(judged.withColumn("valid", F.coalesce(valid, F.lit(False))))


def json_event_parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events ``(seq, name, event_time)`` and the quarantine ``(seq, line)``."""
    j = judge_event_lines(lines)
    return (j.where("valid").select("seq", "name", "event_time"),
            j.where(~F.col("valid")).select("seq", "line"))


def classified_events(events: DataFrame, delay: str = DELAY, window: str = WINDOW,
                      **scan) -> DataFrame:
    """Events with watermark, window bounds and an ``accepted`` flag."""
    e = with_watermark(events, "event_time", F.expr(delay), **scan)
    e = e.withColumn("w", F.window("event_time", window))
    last = F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")
    return e.withColumn("accepted", F.col("wm").isNull() | (F.col("wm") < last))


def event_windows(classified: DataFrame) -> DataFrame:
    """Per name and window: accepted count, first and last arrival's time, bounds."""
    acc = classified.where("accepted")
    return acc.groupBy("name", "w").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by("event_time", "seq").alias("first_time"),
        F.max_by("event_time", "seq").alias("last_time"),
    ).select("name", "row_count", "first_time", "last_time",
             F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def _typed_events(lines: DataFrame) -> DataFrame:
    """Valid events as a typed table, so that the passes of a scan share one parse."""
    return materialize(json_event_parse(lines)[0])


def json_event_windows(lines: DataFrame, **kw) -> DataFrame:
    return event_windows(classified_events(_typed_events(lines), **kw))


def json_event_late_lines(lines: DataFrame, **kw) -> DataFrame:
    """Events that arrive after their window has closed."""
    c = classified_events(_typed_events(lines), **kw)
    return c.where(~F.col("accepted")).select("seq", "name", "event_time")


def watermark_audit(lines: DataFrame, delay: str = DELAY, **scan) -> DataFrame:
    """Every valid event with the running maximum event time and the watermark."""
    e = with_watermark(_typed_events(lines), "event_time", F.expr(delay), name="__wm_before",
                       inclusive_max="max_event_time", **scan)
    return e.select("seq", "name", "event_time", "max_event_time",
                    (F.col("max_event_time") - F.expr(delay)).alias("watermark"))


def json_event_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid JSON events (seq, name, event_time); invalid lines go to quarantine."""
    return json_event_parse(read_lines(spark, folder))[0]


def json_event_windows_job(spark, folder):
    """Per-name 5-second windows of accepted events under a 10-second watermark."""
    return json_event_windows(read_lines(spark, folder))


def json_event_late_lines_job(spark, folder):
    """JSON events that arrive after their 5-second window has closed."""
    return json_event_late_lines(read_lines(spark, folder))


def watermark_audit_job(spark, folder):
    """Every valid event with the running maximum event time and the watermark."""
    return watermark_audit(read_lines(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named event_lines.
_EVENTS_SQL = """
ev AS (SELECT seq, line ->> '$.name' AS name,
              try_strptime(line ->> '$.datetime', '%Y-%m-%d %H:%M:%S') AS event_time
       FROM event_lines
       WHERE line IS NOT NULL AND line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
         AND json_type(line, '$.name') = 'VARCHAR' AND json_type(line, '$.datetime') = 'VARCHAR'
         AND regexp_full_match(line ->> '$.datetime', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
valid AS (SELECT * FROM ev WHERE event_time IS NOT NULL)
"""

JSON_EVENT_PARSE_SQL = f"WITH {_EVENTS_SQL} SELECT seq, name, event_time FROM valid"

_CLASSIFIED_EVENTS_SQL = _EVENTS_SQL + """,
c AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 10 SECOND AS wm,
             time_bucket(INTERVAL 5 SECOND, event_time) AS ws FROM valid),
k AS (SELECT *, (wm IS NULL OR wm < ws + INTERVAL 5 SECOND - INTERVAL 1 MILLISECOND) AS accepted FROM c)
"""

JSON_EVENT_WINDOWS_SQL = f"""
WITH {_CLASSIFIED_EVENTS_SQL}
SELECT name, count(*) AS row_count, arg_min(event_time, seq) AS first_time,
       arg_max(event_time, seq) AS last_time, ws AS window_start, ws + INTERVAL 5 SECOND AS window_end
FROM k WHERE accepted GROUP BY name, ws
"""

JSON_EVENT_LATE_LINES_SQL = f"""
WITH {_CLASSIFIED_EVENTS_SQL}
SELECT seq, name, event_time FROM k WHERE NOT accepted
"""

WATERMARK_AUDIT_SQL = f"""
WITH {_EVENTS_SQL}
SELECT seq, name, event_time, max(event_time) OVER (ORDER BY seq) AS max_event_time,
       max(event_time) OVER (ORDER BY seq) - INTERVAL 10 SECOND AS watermark
FROM valid
"""


def json_event_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty event lines that do not parse, with their seq and raw text."""
    return json_event_parse(read_lines(spark, folder))[1]


JSON_EVENT_QUARANTINE_SQL = f"""
WITH {_EVENTS_SQL}
SELECT seq, line FROM event_lines
WHERE line IS NOT NULL AND line <> '' AND seq NOT IN (SELECT seq FROM valid)
"""
