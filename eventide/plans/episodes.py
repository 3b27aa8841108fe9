"""Episodes of a sensor's readings: runs of freezing readings, and silences; and an even series of them.

The first two look at neighbouring readings of one sensor through the bucketed prefix scan, so a sensor that
sends a third of all readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, prefix_scan
from eventide.operators.windows import window_start
from eventide.sources.tables import sensor_readings as read_readings


def freezing_episodes(readings: DataFrame, threshold: float = 32.0, **scan) -> DataFrame:
    """Successive readings of a sensor below ``threshold`` as one row each.

    All readings of an episode have the same number of warm readings before them.  The episode is
    over if the sensor has more warm readings than that.
    """
    warm = F.when(~(F.col("temperature") < threshold), 1)
    rows = readings.where("temperature is not null").select("id", "seq", "temperature")
    total = rows.groupBy(F.col("id").alias("sensor")).agg(F.count(warm).alias("all_warm"))
    found = (prefix_scan(rows, "seq", [Agg("warm", "count", warm)], keys="id", **scan)
             .where(F.col("temperature") < threshold).groupBy("id", "warm")
             .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("reading_count"),
                  F.min("temperature").alias("min_temperature")))
    return found.join(total, F.col("id").eqNullSafe(F.col("sensor"))).select(
        "id", "first_seq", "last_seq", "reading_count", "min_temperature", (F.col("warm") < F.col("all_warm")).alias("is_over"))


def sensor_silence_alarms(readings: DataFrame, timeout: int = 60_000, **scan) -> DataFrame:
    """An alarm for each reading that no other of its sensor follows within ``timeout`` ms."""
    clocks = readings.select("id", (-F.col("received_ms")).alias("back")).distinct()
    following = prefix_scan(clocks, "back", [Agg("next", "max", "back")], keys="id", exclusive=True, **scan)
    last = -F.col("back")
    return following.where(F.col("next").isNull() | (-F.col("next") >= last + timeout)).select(
        "id", last.alias("last_ms"), (last + timeout).alias("alarm_ms"))


def freezing_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of readings below 32.0, with their extent and lowest temperature."""
    return freezing_episodes(read_readings(spark, folder))


def sensor_silence_alarms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms of sensors that send nothing for 60 seconds."""
    return sensor_silence_alarms(read_readings(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named sensor_readings.
FREEZING_EPISODES_SQL = """
WITH r AS (SELECT id, seq, temperature, temperature < 32.0 AS cold,
                  row_number() OVER (PARTITION BY id ORDER BY seq)
                    - row_number() OVER (PARTITION BY id, temperature < 32.0 ORDER BY seq) AS run,
                  max(seq) OVER (PARTITION BY id) AS last_of_all
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS reading_count, min(temperature) AS min_temperature,
       max(seq) < any_value(last_of_all) AS is_over
FROM r WHERE cold GROUP BY id, run
"""

SENSOR_SILENCE_ALARMS_SQL = """
SELECT id, received_ms AS last_ms, received_ms + 60000 AS alarm_ms
FROM (SELECT id, received_ms, lead(received_ms) OVER (PARTITION BY id ORDER BY received_ms) AS following
      FROM (SELECT DISTINCT id, received_ms FROM sensor_readings))
WHERE following IS NULL OR following >= received_ms + 60000
"""


def sensor_regular_series(readings: DataFrame, step_s: int = 10, longest_gap: int = 60) -> DataFrame:
    """One temperature for each sensor and step of time; gaps of up to ``longest_gap`` seconds lie on a line.

    Steps are averaged before a sensor's neighbouring ones are compared, so a busy sensor has no more
    rows there than a quiet one.
    """
    steps = (readings.where("temperature is not null").groupBy("id", window_start("timestamp", step_s).alias("step"))
             .agg(F.avg("temperature").alias("mean"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("id").orderBy("step")
    steps = steps.select("*", F.lead("step").over(order).alias("next"), F.lead("mean").over(order).alias("next_mean"))
    gap, past = F.col("next") - F.col("step"), F.col("step_start") - F.col("step")
    last = F.when(gap <= longest_gap, F.col("next") - step_s).otherwise(F.col("step"))
    line = F.col("mean") + F.coalesce((F.col("next_mean") - F.col("mean")) * past / gap, F.lit(0.0))
    return steps.select("*", F.explode(F.sequence("step", last, F.lit(step_s).cast("long"))).alias("step_start")).select(
        "id", "step_start", F.round(line, 6).alias("temperature"), F.when(past == 0, F.col("n")).otherwise(0).alias("reading_count"))


def sensor_regular_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures every 10 seconds, short gaps filled."""
    return sensor_regular_series(read_readings(spark, folder))


SENSOR_REGULAR_SERIES_SQL = """
WITH s AS (SELECT id, "timestamp" - "timestamp" % 10 AS t, avg(temperature) AS m, count(*) AS n
           FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lead(t) OVER w AS t2, lead(m) OVER w AS m2 FROM s WINDOW w AS (PARTITION BY id ORDER BY t))
SELECT id, t AS step_start, round(m, 6) AS temperature, n AS reading_count FROM g
UNION ALL
SELECT id, t + 10 * k, round(m + (m2 - m) * 10 * k / (t2 - t), 6), 0 FROM g, range(1, 6) q(k)
WHERE t2 - t <= 60 AND t + 10 * k < t2
"""
