"""Windowed sensor minimums with a watermark, allowed lateness, corrections and
a late-row output, plus the sliding-window job that drops late rows.

Settings follow the classic late-data job: 15-second tumbling windows on event
time, a watermark 3 s behind the largest time seen, and 60 s of allowed
lateness.  Output is every emission: the firing of each window, one re-emission
per correction row, and a flush of windows still open at the end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.lateness import (CORRECTION, LATE, ON_TIME, classify,
                                         first_reaching, with_watermark)
from eventide.operators.scan import Agg, prefix_scan
from eventide.operators.windows import assign_sliding, window_start
from eventide.session import materialize, run_folder
from eventide.sources.live_table import LiveTable
from eventide.sources.tables import sensor_readings as read_readings

SIZE_S = 15
DELAY_MS = 3_000
LATENESS_MS = 60_000


def classified_readings(readings: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                        lateness_ms: int = LATENESS_MS, **scan) -> DataFrame:
    """Counted readings with watermark, window and lateness class."""
    r = (readings.where(F.col("temperature").isNotNull())
         .select("seq", "id", "timestamp", "temperature",
                 (F.col("timestamp") * 1000).alias("t_ms")))
    r = with_watermark(r, "t_ms", delay_ms, **scan)
    r = r.withColumn("window_start", window_start("timestamp", size_s))
    r = r.withColumn("last", (F.col("window_start") + size_s) * 1000 - 1)
    return r.withColumn("cls", classify(F.col("wm"), F.col("last"), lateness_ms))


def window_emissions(classified: DataFrame, delay_ms: int = DELAY_MS, **scan) -> DataFrame:
    """Every emission of the windowed minimum: firings, corrections and flushes.

    ``classified`` feeds three branches (on-time aggregates, firing search,
    corrections); callers pass a materialized table so it is computed once.
    """
    on_time = classified.where(F.col("cls") == ON_TIME)
    base = on_time.groupBy("id", "window_start", "last").agg(
        F.min("timestamp").alias("on_ts"), F.min("temperature").alias("on_temp"))
    thresholds = base.select((F.col("last") + delay_ms).alias("x")).distinct()
    fire = first_reaching(classified, "t_ms", thresholds, "x", **scan)
    fired = (base.withColumn("x", F.col("last") + delay_ms).join(fire, "x", "left")
             .select("id", "window_start", F.col("on_ts").alias("min_timestamp"),
                     F.col("on_temp").alias("min_temperature"),
                     F.col("fire_seq").alias("emit_seq"), F.lit(False).alias("is_correction")))
    corr = classified.where(F.col("cls") == CORRECTION).select(
        "seq", "id", "window_start", "timestamp", "temperature")
    corr = prefix_scan(corr, "seq", [Agg("run_ts", "min", "timestamp"),
                                     Agg("run_temp", "min", "temperature")],
                       keys=["id", "window_start"], **scan)
    corr = corr.join(base.select("id", "window_start", "on_ts", "on_temp"),
                     ["id", "window_start"], "left")
    corrections = corr.select(
        "id", "window_start",
        F.least("on_ts", "run_ts").alias("min_timestamp"),
        F.least("on_temp", "run_temp").alias("min_temperature"),
        F.col("seq").alias("emit_seq"), F.lit(True).alias("is_correction"))
    return fired.unionByName(corrections)


def sensor_window_emissions(readings: DataFrame, size_s: int = SIZE_S,
                            delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS,
                            **scan) -> DataFrame:
    """Every firing, correction and end-of-input flush of the windowed minimums."""
    classified = materialize(classified_readings(readings, size_s, delay_ms, lateness_ms, **scan))
    return window_emissions(classified, delay_ms, **scan)


def sensor_late_rows(readings: DataFrame, **kw) -> DataFrame:
    """Readings that arrive after their window's allowed lateness has expired."""
    c = classified_readings(readings, **kw)
    return c.where(F.col("cls") == LATE).select("seq", "id", "timestamp", "temperature")


def late_job_outputs(readings: DataFrame, size_s: int = SIZE_S, delay_ms: int = DELAY_MS,
                     lateness_ms: int = LATENESS_MS, **scan) -> tuple[DataFrame, DataFrame]:
    """Main (emissions) and late outputs from one classification of the readings."""
    c = materialize(classified_readings(readings, size_s, delay_ms, lateness_ms, **scan))
    late = c.where(F.col("cls") == LATE).select("seq", "id", "timestamp", "temperature")
    return window_emissions(c, delay_ms, **scan), late


def sensor_window_latest(readings: DataFrame, **kw) -> DataFrame:
    """The final result of every window after all corrections, with its emission count."""
    c = classified_readings(readings, **kw)
    acc = c.where(F.col("cls") != LATE)
    return acc.groupBy("id", "window_start").agg(
        F.min("timestamp").alias("min_timestamp"), F.min("temperature").alias("min_temperature"),
        (F.max(F.when(F.col("cls") == ON_TIME, 1).otherwise(0))
         + F.count(F.when(F.col("cls") == CORRECTION, 1))).cast("long").alias("emissions"))


def latest_windows_table(spark: SparkSession, root: str, log: bool = False) -> LiveTable:
    """A table of each window's last emission and their number, kept up to date by emissions."""
    return LiveTable(
        spark, root, "id string, window_start long, min_timestamp long, min_temperature double, emissions long, last_seq long",
        ["id", "window_start"],
        {"min_timestamp": F.max_by("min_timestamp", "last_seq"), "min_temperature": F.max_by("min_temperature", "last_seq"),
         "emissions": F.sum("emissions"), "last_seq": F.max("last_seq")}, log=log)


def as_window_changes(emissions: DataFrame) -> DataFrame:
    """Emissions in the columns of that table; a flush at the end of input comes last."""
    return emissions.select("id", "window_start", "min_timestamp", "min_temperature", F.lit(1).cast("long").alias("emissions"),
                            F.coalesce("emit_seq", F.lit((1 << 63) - 1)).alias("last_seq"))


# --- sliding windows with late drop --------------------------------------------------

def sliding_pairs(readings: DataFrame, size_s: int = 2, slide_s: int = 1,
                  delay_ms: int = 1_000, **scan) -> DataFrame:
    """Every (reading, window) pair with its acceptance under the shared watermark."""
    r = readings.select("seq", "id", "timestamp", (F.col("timestamp") * 1000).alias("t_ms"))
    r = with_watermark(r, "t_ms", delay_ms, **scan)
    pairs = assign_sliding(r, "timestamp", size_s, slide_s)
    last = F.col("window_end") * 1000 - 1
    return pairs.withColumn("accepted", F.col("wm").isNull() | (F.col("wm") < last))


def sensor_sliding_collect(readings: DataFrame, **kw) -> DataFrame:
    """Per sensor and sliding window: accepted timestamps in arrival order."""
    p = sliding_pairs(readings, **kw).where("accepted")
    g = p.groupBy("id", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("seq", "timestamp"))).alias("rows"))
    return g.select("id", "window_end",
                    F.transform("rows", lambda x: x["timestamp"]).alias("timestamps"))


def sensor_sliding_late_rows(readings: DataFrame, size_s: int = 2, slide_s: int = 1,
                             delay_ms: int = 1_000, **scan) -> DataFrame:
    """Readings rejected by every sliding window they belong to.

    The window that ends last is the hardest to reject, so a row is rejected by
    all its windows exactly when that one rejects it.
    """
    r = readings.select("seq", "id", "timestamp", (F.col("timestamp") * 1000).alias("t_ms"))
    r = with_watermark(r, "t_ms", delay_ms, **scan)
    last_end = window_start("timestamp", slide_s) + size_s
    return r.where(F.col("wm") >= last_end * 1000 - 1).select("seq", "id", "timestamp")


# --- jobs over a folder of tables -----------------------------------------------------------

def sensor_window_emissions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing, correction and flush of the 15-second windowed minimums."""
    return sensor_window_emissions(read_readings(spark, folder))


def sensor_late_rows_job(spark, folder):
    """Readings that arrive after their window's allowed lateness expired."""
    return sensor_late_rows(read_readings(spark, folder))


def sensor_window_latest_job(spark, folder):
    """Each window's final minimum after all corrections, as a table that its emissions update."""
    table = latest_windows_table(spark, run_folder(spark, "window-latest"))
    table.upsert(as_window_changes(sensor_window_emissions(read_readings(spark, folder))), 0)
    return table.read().drop("last_seq")


def sensor_sliding_collect_job(spark, folder):
    """Accepted timestamps per sensor and 2-second window sliding by 1 second."""
    return sensor_sliding_collect(read_readings(spark, folder))


def sensor_sliding_late_rows_job(spark, folder):
    """Readings rejected by every sliding window they belong to."""
    return sensor_sliding_late_rows(read_readings(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named sensor_readings.
_CLASSIFIED_SQL = """
r AS (SELECT seq, id, "timestamp" AS ts, temperature, "timestamp" * 1000 AS t,
             "timestamp" - "timestamp" % 15 AS ws
      FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm,
             (ws + 15) * 1000 - 1 AS last FROM r),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < last THEN 'on_time'
                     WHEN wm < last + 60000 THEN 'correction' ELSE 'late' END AS cls FROM w),
ontime AS (SELECT id, ws, any_value(last) AS last, min(ts) AS mts, min(temperature) AS mtemp
           FROM c WHERE cls = 'on_time' GROUP BY id, ws)
"""

SENSOR_WINDOW_EMISSIONS_SQL = f"""
WITH {_CLASSIFIED_SQL},
ends AS (SELECT DISTINCT last FROM ontime),
fire AS (SELECT e.last, (SELECT min(seq) FROM r WHERE r.t >= e.last + 3000) AS fire_seq FROM ends e),
fired AS (SELECT o.id, o.ws AS window_start, o.mts AS min_timestamp, o.mtemp AS min_temperature,
                 f.fire_seq AS emit_seq, false AS is_correction
          FROM ontime o JOIN fire f USING (last)),
x AS (SELECT *, min(ts) OVER (PARTITION BY id, ws ORDER BY seq) AS rts,
                min(temperature) OVER (PARTITION BY id, ws ORDER BY seq) AS rtemp
      FROM c WHERE cls = 'correction'),
corr AS (SELECT x.id, x.ws AS window_start,
                least(coalesce(o.mts, x.rts), x.rts) AS min_timestamp,
                least(coalesce(o.mtemp, x.rtemp), x.rtemp) AS min_temperature,
                x.seq AS emit_seq, true AS is_correction
         FROM x LEFT JOIN ontime o ON o.id = x.id AND o.ws = x.ws)
SELECT * FROM fired UNION ALL SELECT * FROM corr
"""

SENSOR_LATE_ROWS_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT seq, id, ts AS "timestamp", temperature FROM c WHERE cls = 'late'
"""

SENSOR_WINDOW_LATEST_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT id, ws AS window_start, min(ts) AS min_timestamp, min(temperature) AS min_temperature,
       CAST(max(CASE WHEN cls = 'on_time' THEN 1 ELSE 0 END)
            + count(*) FILTER (WHERE cls = 'correction') AS BIGINT) AS emissions
FROM c WHERE cls <> 'late' GROUP BY id, ws
"""

_SLIDING_SQL = """
r AS (SELECT seq, id, "timestamp" AS ts, "timestamp" * 1000 AS t,
             max("timestamp" * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
      FROM sensor_readings),
p AS (SELECT r.*, ts - k + 2 AS window_end FROM r, range(0, 2) q(k))
"""

SENSOR_SLIDING_COLLECT_SQL = f"""
WITH {_SLIDING_SQL}
SELECT id, window_end, list(ts ORDER BY seq) AS timestamps
FROM p WHERE wm IS NULL OR wm < window_end * 1000 - 1 GROUP BY id, window_end
"""

SENSOR_SLIDING_LATE_ROWS_SQL = f"""
WITH {_SLIDING_SQL}
SELECT seq, id, ts AS "timestamp" FROM r WHERE wm >= (ts + 2) * 1000 - 1
"""


def watermark_delay_costs(readings: DataFrame, longest: int = 60, size_s: int = SIZE_S, **scan) -> DataFrame:
    """Rows dropped and windows damaged or lost for every watermark delay from 0 to ``longest`` seconds.

    A row whose window ended x seconds before the newest earlier time is dropped by all delays up to
    x.  So one number for each row, and its extremes for each window, serve all delays at once.
    """
    rows = readings.where(F.col("temperature").isNotNull()).select("seq", "id", "timestamp")
    rows = with_watermark(rows, "timestamp", 0, **scan)
    end = window_start("timestamp", size_s) + size_s
    depth = F.greatest(F.lit(-1), F.least(F.coalesce(F.col("wm") - end, F.lit(-1)), F.lit(longest))).cast("int")
    each = (rows.select("id", end.alias("end"), depth.alias("depth")).groupBy("id", "end", "depth")
            .agg(F.count(F.lit(1)).alias("n")))
    windows = each.groupBy("id", "end").agg(
        F.collect_list(F.struct("depth", "n")).alias("rows"), F.max("depth").alias("most"), F.min("depth").alias("least"))
    none = F.lit(0).cast("long")
    found = windows.select(F.explode(F.concat(
        F.transform("rows", lambda r: F.struct(r["depth"].alias("depth"), r["n"].alias("rows"), none.alias("damaged"), none.alias("lost"))),
        F.array(F.struct(F.col("most").alias("depth"), none.alias("rows"), F.lit(1).cast("long").alias("damaged"), none.alias("lost")),
                F.struct(F.col("least").alias("depth"), none.alias("rows"), none.alias("damaged"), F.lit(1).cast("long").alias("lost")))
    )).alias("x")).select("x.*").groupBy("depth").agg(*[F.sum(c).alias(c) for c in ("rows", "damaged", "lost")])
    every = readings.sparkSession.range(-1, longest + 1).select(F.col("id").cast("int").alias("depth"), *[
        none.alias(c) for c in ("rows", "damaged", "lost")])
    # At most one row for each delay from here on; delay -1 drops everything and so counts it.
    costs = (found.unionByName(every).select(F.explode(F.sequence(F.lit(-1), "depth")).alias("delay_seconds"), "rows", "damaged", "lost")
             .groupBy("delay_seconds").agg(*[F.sum(c).alias(c) for c in ("rows", "damaged", "lost")])
             .withColumn("all", F.max("rows").over(Window.partitionBy(F.lit(0)))))
    return costs.where("delay_seconds >= 0").select(
        "delay_seconds", F.col("rows").alias("dropped_rows"), F.try_divide("rows", "all").alias("dropped_share"),
        F.col("damaged").alias("damaged_windows"), F.col("lost").alias("lost_windows"))


def watermark_delay_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each watermark delay up to a minute would cost the 15-second windows."""
    return watermark_delay_costs(read_readings(spark, folder))


WATERMARK_DELAY_COSTS_SQL = """
WITH r AS (SELECT id, "timestamp" - "timestamp" % 15 + 15 AS we,
                  max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM sensor_readings WHERE temperature IS NOT NULL),
w AS (SELECT d, id, we, count(*) AS n, count(*) FILTER (newest - d >= we) AS gone FROM r, range(0, 61) q(d) GROUP BY d, id, we)
SELECT CAST(d AS INTEGER) AS delay_seconds, CAST(sum(gone) AS BIGINT) AS dropped_rows, sum(gone) / sum(n) AS dropped_share,
       count(*) FILTER (gone > 0) AS damaged_windows, count(*) FILTER (gone = n) AS lost_windows
FROM w GROUP BY d
"""
