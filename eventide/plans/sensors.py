"""Sensor readings: parsing, routing, alerts, windowed aggregates and tables.

Readings are ``seq, id, timestamp (epoch s), temperature, received_ms``; ``seq``
is the arrival order.  Per-sensor sequential values (previous reading, n-th
reading) use the bucketed prefix scan, so one sensor holding a large share of
the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import (evaluate_once, field, strict_double, strict_long,
                                        strip_ws)
from eventide.functions.text import double_text, labelled_tuple
from eventide.operators.routing import select_tags, side_output, tag_rows
from eventide.operators.scan import Agg, prefix_scan
from eventide.operators.windows import assign_tumbling, slices_to_windows, window_start
from eventide.session import run_folder, written
from eventide.sources.tables import sensor_lines as read_lines
from eventide.sources.tables import sensor_readings as read_readings

JUMP_THRESHOLD = 1.7
HIGH_THRESHOLD = 30.0
FREEZING_THRESHOLD = 32.0
FREEZING_MESSAGE = "Freezing Alarm for "


def with_temperature(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


# --- parsing ---------------------------------------------------------------------

def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Judge every ``id,timestamp,temperature`` line; adds typed columns and ``valid``.

    Fields are split at commas and stripped of surrounding white space; fields
    after the third are ignored.  Null, empty and blank lines are invalid.
    """
    parts = F.split(F.col("line"), ",", -1)
    sid = strip_ws(field(parts, 1))
    ts = strict_long(strip_ws(field(parts, 2)))
    temp = strict_double(strip_ws(field(parts, 3)))
    out = lines.select("seq", "line", sid.alias("id"), ts.alias("timestamp"),
                       temp.alias("temperature"))
    valid = (F.col("line").isNotNull() & (F.size(parts) >= 3) & (F.length("id") > 0)
             & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    return evaluate_once(out.withColumn("valid", F.coalesce(valid, F.lit(False))))


def sensor_ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the quarantine of lines that do not parse (seq, line)."""
    judged = parse_sensor_lines(lines)
    good = judged.where("valid").select("seq", "id", "timestamp", "temperature")
    bad = judged.where(~F.col("valid")).select("seq", "line")
    return good, bad


def write_ingest(lines: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write valid readings as a typed Parquet table and the quarantine beside it."""
    good, bad = sensor_ingest(lines)
    good.write.parquet(readings_path)
    bad.write.parquet(quarantine_path)


# --- routing -----------------------------------------------------------------------

def temperature_split(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """Tag each reading ``high`` (temperature > threshold) or ``low``."""
    r = with_temperature(readings).select("seq", "id", "temperature")
    return tag_rows(r, "tag", [("high", F.col("temperature") > F.lit(threshold))], "low")


def sensor_warning_merge(readings: DataFrame, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    """High readings as warnings with their temperature, low ones as a bare status, in one pass."""
    high = F.col("tag") == "high"
    return temperature_split(readings, threshold).select(
        "seq", "id", F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, "warning").otherwise("low").alias("status"))


def freezing_alarms(readings: DataFrame, threshold: float = FREEZING_THRESHOLD,
                    message: str = FREEZING_MESSAGE) -> tuple[DataFrame, DataFrame]:
    """The readings unchanged (main output) and one alarm per reading below ``threshold``."""
    return side_output(
        readings, F.col("temperature") < F.lit(threshold),
        lambda df: df.select("seq", "id", F.concat(F.lit(message), F.col("id")).alias("message")))


# --- per-sensor sequences --------------------------------------------------------------

def sensor_jump_alerts(readings: DataFrame, threshold: float = JUMP_THRESHOLD,
                       seed: float | None = None, **scan) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous one by >= threshold.

    With ``seed`` the previous value of a sensor's first reading is ``seed``
    instead of absent, so a first reading can alert.
    """
    r = with_temperature(readings).select("seq", "id", "temperature")
    r = prefix_scan(r, "seq", [Agg("prev", "last", "temperature")], keys="id",
                    exclusive=True, **scan)
    prev = F.col("prev") if seed is None else F.coalesce("prev", F.lit(float(seed)))
    diff = F.abs(F.col("temperature") - prev)
    return (r.select("seq", "id", "temperature", diff.alias("difference"))
            .where(F.col("difference") >= F.lit(threshold)))


def sensor_running_reduce(readings: DataFrame, **scan) -> DataFrame:
    """n-th reading of a sensor as (first timestamp + n - 1, own temperature)."""
    r = readings.select("seq", "id", "timestamp", "temperature")
    r = prefix_scan(r, "seq", [Agg("n", "count", F.lit(1)),
                               Agg("first_ts", "first", "timestamp")], keys="id", **scan)
    return r.select("seq", "id", (F.col("first_ts") + F.col("n") - 1).alias("timestamp"),
                    "temperature")


def sensor_count_window_max(readings: DataFrame, size: int = 5, **scan) -> DataFrame:
    """Maximum temperature of each full group of ``size`` consecutive readings of a sensor."""
    r = with_temperature(readings).select("seq", "id", "temperature")
    r = prefix_scan(r, "seq", [Agg("n", "count", F.lit(1))], keys="id", **scan)
    groups = r.groupBy("id", F.expr(f"(n - 1) div {int(size)}").alias("group_index")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last_seq"),
        F.max("temperature").alias("max_temperature"))
    return groups.where(F.col("rows") == size).select(
        "id", F.col("group_index").cast("long"), "last_seq", "max_temperature")


# --- event-time windows ------------------------------------------------------------------

def sensor_window_min(readings: DataFrame, size_s: int = 15) -> DataFrame:
    """Independent minimums of timestamp and temperature per sensor and tumbling window."""
    r = assign_tumbling(with_temperature(readings), "timestamp", size_s)
    return r.groupBy("id", "window_start").agg(
        F.min("timestamp").alias("min_timestamp"), F.min("temperature").alias("min_temperature"))


def sensor_labelled_lines(readings: DataFrame, label: str = "result",
                          size_s: int = 15) -> DataFrame:
    """The window minimums rendered as ``label> (id,min_timestamp,min_temperature)``."""
    mins = sensor_window_min(readings, size_s)
    return mins.select(labelled_tuple(label, F.col("id"), F.col("min_timestamp").cast("string"),
                                      double_text("min_temperature")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` table as a text folder."""
    lines.select("line").write.text(path)


def as_event_table(readings: DataFrame, time_col: str = "timestamp",
                   name: str = "event_time") -> DataFrame:
    """Readings as a table with an event-time (timestamp) column from epoch seconds."""
    return readings.withColumn(name, F.timestamp_seconds(F.col(time_col)))


def sensor_table_windows(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Row count and mean temperature per sensor and tumbling event-time window."""
    t = as_event_table(readings)
    return (t.groupBy("id", F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.avg("temperature").alias("avg_temperature"))
            .select("id", F.col("w.end").alias("window_end"), "row_count", "avg_temperature"))


def retract_output(result: DataFrame) -> DataFrame:
    """A final result as a retract stream: every row is an addition."""
    return result.select(F.lit(True).alias("is_add"), *result.columns)


SENSOR_WINDOWS_SQL_TEXT = """
SELECT id, window(event_time, '{size}').end AS window_end,
       count(*) AS row_count, avg(temperature) AS avg_temperature
FROM {view}
GROUP BY id, window(event_time, '{size}')
"""


def sensor_sql_windows(readings: DataFrame, view: str = "sensor_events",
                       size: str = "10 seconds") -> DataFrame:
    """The windowed count and average as SQL text over a registered view."""
    as_event_table(readings).createOrReplaceTempView(view)
    return readings.sparkSession.sql(SENSOR_WINDOWS_SQL_TEXT.format(view=view, size=size))


def sensor_view_filter(readings: DataFrame, sensor_id: str = "sensor_1") -> DataFrame:
    """Readings of one sensor, selected with expression strings."""
    return (readings.selectExpr("seq", "id", "temperature")
            .where(F.col("id") == F.lit(sensor_id)))


def sensor_view_filter_sql(readings: DataFrame, sensor_id: str = "sensor_1",
                           view: str = "sensor_table") -> DataFrame:
    """The same selection as SQL over a registered view, with a bound parameter."""
    readings.createOrReplaceTempView(view)
    return readings.sparkSession.sql(
        f"SELECT seq, id, temperature FROM {view} WHERE id = :sid", args={"sid": sensor_id})


# --- arrival-time windows ---------------------------------------------------------------------

def _arrival_key():
    return F.struct("received_ms", "seq")


def arrival_tumbling_min_last(readings: DataFrame, size_ms: int = 15_000) -> DataFrame:
    """Per sensor and arrival window: minimum temperature, timestamp of the last arrival."""
    r = assign_tumbling(with_temperature(readings), "received_ms", size_ms)
    return r.groupBy("id", "window_end").agg(
        F.min("temperature").alias("min_temperature"),
        F.max_by("timestamp", _arrival_key()).alias("last_timestamp"))


def arrival_sliding_min_last(readings: DataFrame, size_ms: int = 15_000,
                             slide_ms: int = 5_000) -> DataFrame:
    """Sliding arrival windows; slices are reduced first, then fanned out."""
    r = with_temperature(readings)
    slices = r.groupBy("id", window_start("received_ms", slide_ms).alias("slice")).agg(
        F.min("temperature").alias("t"),
        F.max_by(F.struct(_arrival_key().alias("k"), F.col("timestamp").alias("ts")),
                 _arrival_key()).alias("last"))
    w = slices_to_windows(slices, "slice", size_ms, slide_ms)
    return w.groupBy("id", "window_end").agg(
        F.min("t").alias("min_temperature"),
        F.max_by("last.ts", "last.k").alias("last_timestamp"))


def arrival_tumbling_argmin(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Per sensor and arrival window: the whole reading with the lowest temperature.

    Ties go to the earliest arrival, the smallest (received_ms, seq).
    """
    r = assign_tumbling(with_temperature(readings), "received_ms", size_ms)
    best = F.min_by(F.struct("seq", "timestamp", "temperature"),
                    F.struct("temperature", "received_ms", "seq"))
    return (r.groupBy("id", "window_end").agg(best.alias("b"))
            .select("id", "window_end", "b.seq", "b.timestamp", "b.temperature"))


# --- jobs over a folder of tables ----------------------------------------------------------

def sensor_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the raw sensor lines, written as a table beside the quarantine."""
    path = run_folder(spark, "sensor-ingest")
    write_ingest(read_lines(spark, folder), f"{path}/readings", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/readings")


def temperature_split_job(spark, folder):
    """Readings tagged high (above 30) or low."""
    return temperature_split(read_readings(spark, folder))


def sensor_warning_merge_job(spark, folder):
    """High readings as warnings and low readings as a bare status, merged."""
    return sensor_warning_merge(read_readings(spark, folder))


def freezing_alarms_job(spark, folder):
    """The freezing-alarm side output: one message per reading below 32.0."""
    return freezing_alarms(read_readings(spark, folder))[1]


def sensor_jump_alerts_job(spark, folder):
    """Readings that differ from the sensor's previous reading by at least 1.7."""
    return sensor_jump_alerts(read_readings(spark, folder))


def sensor_jump_alerts_seeded_job(spark, folder):
    """Jump alerts with a previous value of 0 before each sensor's first reading."""
    return sensor_jump_alerts(read_readings(spark, folder), seed=0.0)


def sensor_running_reduce_job(spark, folder):
    """The n-th reading of each sensor as (first timestamp + n - 1, temperature)."""
    return sensor_running_reduce(read_readings(spark, folder))


def sensor_count_window_max_job(spark, folder):
    """Maximum temperature of each full group of 5 consecutive readings of a sensor."""
    return sensor_count_window_max(read_readings(spark, folder))


def sensor_window_min_job(spark, folder):
    """Minimum timestamp and temperature per sensor and 15-second window."""
    return sensor_window_min(read_readings(spark, folder))


def sensor_labelled_lines_job(spark, folder):
    """The window minimums as labelled text lines, written to a text folder."""
    path = run_folder(spark, "sensor-lines")
    write_lines(sensor_labelled_lines(read_readings(spark, folder)), path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def sensor_table_windows_job(spark, folder):
    """Row count and mean temperature per sensor and 10-second window, written as a table of results
    and as additions to it."""
    path = run_folder(spark, "sensor-windows")
    written_windows = written(sensor_table_windows(read_readings(spark, folder)), "sensor-windows")
    retract_output(written_windows).write.parquet(f"{path}/changes")
    return written_windows


def sensor_sql_windows_job(spark, folder):
    """The 10-second window count and mean written as SQL over a view."""
    return sensor_sql_windows(read_readings(spark, folder))


def sensor_view_filter_job(spark, folder):
    """The readings of sensor_1, selected with expression strings."""
    return sensor_view_filter(read_readings(spark, folder))


def arrival_tumbling_min_last_job(spark, folder):
    """Per sensor and 15-second arrival window: minimum temperature, last arrival's time."""
    return arrival_tumbling_min_last(read_readings(spark, folder))


def arrival_sliding_min_last_job(spark, folder):
    """The same over 15-second arrival windows sliding by 5 seconds."""
    return arrival_sliding_min_last(read_readings(spark, folder))


def arrival_tumbling_argmin_job(spark, folder):
    """Per sensor and 10-second arrival window: the reading with the lowest temperature."""
    return arrival_tumbling_argmin(read_readings(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over views named sensor_readings and sensor_lines.
SENSOR_INGEST_SQL = r"""
WITH p AS (SELECT seq, line, string_split(line, ',') AS parts FROM sensor_lines),
f AS (SELECT seq, line, len(parts) AS n,
        regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS f1,
        regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS f2,
        regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS f3 FROM p)
SELECT seq, f1 AS id, CAST(f2 AS BIGINT) AS "timestamp", CAST(f3 AS DOUBLE) AS temperature
FROM f
WHERE line IS NOT NULL AND n >= 3 AND length(f1) > 0
  AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

TEMPERATURE_SPLIT_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_WARNING_MERGE_SQL = """
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'low' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

FREEZING_ALARMS_SQL = """
SELECT seq, id, 'Freezing Alarm for ' || id AS message
FROM sensor_readings WHERE temperature < 32.0
"""

SENSOR_JUMP_ALERTS_SQL = """
SELECT seq, id, temperature, difference FROM (
  SELECT seq, id, temperature,
         abs(temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq)) AS difference
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE difference >= 1.7
"""

SENSOR_JUMP_ALERTS_SEEDED_SQL = """
SELECT seq, id, temperature, difference FROM (
  SELECT seq, id, temperature,
         abs(temperature - lag(temperature, 1, 0.0) OVER (PARTITION BY id ORDER BY seq)) AS difference
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE difference >= 1.7
"""

SENSOR_RUNNING_REDUCE_SQL = """
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq)
         + row_number() OVER (PARTITION BY id ORDER BY seq) - 1 AS "timestamp",
       temperature
FROM sensor_readings
"""

SENSOR_COUNT_WINDOW_MAX_SQL = """
WITH r AS (SELECT seq, id, temperature,
                  (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 5 AS g
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, CAST(g AS BIGINT) AS group_index, max(seq) AS last_seq, max(temperature) AS max_temperature
FROM r GROUP BY id, g HAVING count(*) = 5
"""

SENSOR_WINDOW_MIN_SQL = """
SELECT id, "timestamp" - "timestamp" % 15 AS window_start,
       min("timestamp") AS min_timestamp, min(temperature) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

SENSOR_TABLE_WINDOWS_SQL = """
SELECT id, make_timestamp(("timestamp" - "timestamp" % 10 + 10) * 1000000) AS window_end,
       count(*) AS row_count, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_VIEW_FILTER_SQL = """
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
"""

ARRIVAL_TUMBLING_MIN_LAST_SQL = """
WITH r AS (SELECT id, seq, "timestamp", temperature, received_ms,
                  received_ms - received_ms % 15000 + 15000 AS window_end
           FROM sensor_readings WHERE temperature IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id, window_end ORDER BY received_ms DESC, seq DESC) AS rn,
             min(temperature) OVER (PARTITION BY id, window_end) AS min_temperature FROM r)
SELECT id, window_end, min_temperature, "timestamp" AS last_timestamp FROM o WHERE rn = 1
"""

ARRIVAL_SLIDING_MIN_LAST_SQL = """
WITH r AS (SELECT id, seq, "timestamp", temperature, received_ms,
                  received_ms - received_ms % 5000 - k * 5000 + 15000 AS window_end
           FROM sensor_readings, range(0, 3) t(k) WHERE temperature IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id, window_end ORDER BY received_ms DESC, seq DESC) AS rn,
             min(temperature) OVER (PARTITION BY id, window_end) AS min_temperature FROM r)
SELECT id, window_end, min_temperature, "timestamp" AS last_timestamp FROM o WHERE rn = 1
"""

ARRIVAL_TUMBLING_ARGMIN_SQL = """
WITH r AS (SELECT id, seq, "timestamp", temperature, received_ms,
                  received_ms - received_ms % 10000 + 10000 AS window_end
           FROM sensor_readings WHERE temperature IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY id, window_end
                                   ORDER BY temperature, received_ms, seq) AS rn FROM r)
SELECT id, window_end, seq, "timestamp", temperature FROM o WHERE rn = 1
"""

SENSOR_LABELLED_LINES_SQL = f"""
SELECT 'result> (' || id || ',' || CAST(min_timestamp AS VARCHAR) || ','
       || CAST(min_temperature AS VARCHAR) || ')' AS line
FROM ({SENSOR_WINDOW_MIN_SQL})
"""


def sensor_ingest_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor lines that do not parse, with their seq and raw text."""
    return sensor_ingest(read_lines(spark, folder))[1]


SENSOR_INGEST_QUARANTINE_SQL = f"""
SELECT seq, line FROM sensor_lines WHERE seq NOT IN (SELECT seq FROM ({SENSOR_INGEST_SQL}))
"""
