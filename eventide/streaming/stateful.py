"""Streaming jobs whose exact semantics need state that Spark does not keep.

The watermark here advances after *every* row (the largest earlier event time
minus a delay), and rows behind it are classified, routed to a late output or
re-emitted as corrections.  Spark's native watermark moves only between
micro-batches and has no late-row output, so these jobs apply the rule inside
``foreachBatch``: the batch's rows are classified with a prefix scan seeded by
the state the previous batch left, and the new state (largest time seen, open
windows, last values per key) is written under the batch id next to the
outputs.  A retried batch reads the same previous state and overwrites its own
files, so outputs are exactly-once.  Batches must arrive in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.lateness import CORRECTION, LATE, ON_TIME, classify, first_reaching
from eventide.operators.scan import Agg, order_bounds, prefix_scan
from eventide.operators.windows import window_start
from eventide.plans.events import judge_event_lines
from eventide.plans.sensor_lateness import as_window_changes
from eventide.plans.sensors import as_event_table, retract_output
from eventide.sources.live_table import LiveTable
from eventide.streaming.runner import StateRetention, batch_path, read_state, write_batch
from eventide.streaming.simple import AVAILABLE_NOW


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.outputMode("append").foreachBatch(fn)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
            .start())


def _scalar(df: DataFrame, col: str):
    row = df.select(col).first()
    return None if row is None else row[0]


# --- JSON event windows ---------------------------------------------------------------------

CLOCK = T.StructType([T.StructField("max_time", T.TimestampType())])
OPEN_WINDOWS = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("row_count", T.LongType()),
    T.StructField("first_seq", T.LongType()), T.StructField("first_time", T.TimestampType()),
    T.StructField("last_seq", T.LongType()), T.StructField("last_time", T.TimestampType())])


def start_json_event_windows(lines: DataFrame, out: str, checkpoint: str,
                             delay: str = "INTERVAL 10 SECONDS", size: str = "5 seconds",
                             trigger: dict | None = None) -> StreamingQuery:
    """Per-name event windows; closed windows, late events and quarantine per batch."""
    spark = lines.sparkSession
    d = F.expr(delay)
    retention = StateRetention(out, ["windows", "clock"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clock = _scalar(read_state(spark, out, "clock", batch_id - 1, CLOCK), "max_time")
        opened = read_state(spark, out, "windows", batch_id - 1, OPEN_WINDOWS)
        judged = judge_event_lines(batch).persist()
        write_batch(judged.where(~F.col("valid")).select("seq", "line"), out, "quarantine",
                    batch_id)
        events = judged.where("valid").select("seq", "name", "event_time")
        e = prefix_scan(events, "seq", [Agg("before", "max", "event_time")], exclusive=True)
        carried = F.lit(clock).cast("timestamp")
        e = e.withColumn("wm", F.greatest(carried, F.col("before")) - d)
        e = e.withColumn("w", F.window("event_time", size))
        last = F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")
        e = e.withColumn("accepted", F.col("wm").isNull() | (F.col("wm") < last)).persist()
        write_batch(e.where(~F.col("accepted")).select("seq", "name", "event_time"), out, "late",
                    batch_id)
        new = e.where("accepted").groupBy("name", "w").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("seq").alias("first_seq"), F.min_by("event_time", "seq").alias("first_time"),
            F.max("seq").alias("last_seq"), F.max_by("event_time", "seq").alias("last_time"),
        ).select("name", F.col("w.start").alias("window_start"),
                 F.col("w.end").alias("window_end"), "row_count", "first_seq", "first_time",
                 "last_seq", "last_time")
        merged = opened.unionByName(new).groupBy("name", "window_start", "window_end").agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seq").alias("first_seq"), F.min_by("first_time", "first_seq").alias("first_time"),
            F.max("last_seq").alias("last_seq"), F.max_by("last_time", "last_seq").alias("last_time"))
        batch_max = _scalar(events.agg(F.max("event_time").alias("m")), "m")
        new_clock = max([t for t in (clock, batch_max) if t is not None], default=None)
        if new_clock is None:
            closed_flag = F.lit(False)
        else:
            closed_flag = (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")
                           <= F.lit(new_clock).cast("timestamp") - d)
        merged = merged.withColumn("closed", closed_flag).persist()
        write_batch(merged.where("closed").select("name", "row_count", "first_time", "last_time",
                                                  "window_start", "window_end"),
                    out, "windows_closed", batch_id)
        write_batch(merged.where(~F.col("closed")).drop("closed"), out, "windows", batch_id)
        write_batch(spark.createDataFrame([(new_clock,)], CLOCK), out, "clock", batch_id)
        retention.wrote(batch_id)
        for df in (judged, e, merged):
            df.unpersist()

    return _start(lines, per_batch, checkpoint, trigger)


# --- sensor minimums with corrections -----------------------------------------------------------

CLOCK_MS = T.StructType([T.StructField("max_ms", T.LongType())])
SENSOR_WINDOWS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.LongType()),
    T.StructField("last", T.LongType()), T.StructField("on_ts", T.LongType()),
    T.StructField("on_temp", T.DoubleType()), T.StructField("acc_ts", T.LongType()),
    T.StructField("acc_temp", T.DoubleType()), T.StructField("fired", T.BooleanType())])


def start_sensor_late(readings: DataFrame, out: str, checkpoint: str, size_s: int = 15,
                      delay_ms: int = 3_000, lateness_ms: int = 60_000,
                      trigger: dict | None = None, latest: LiveTable | None = None) -> StreamingQuery:
    """Window minimums with firings, corrections and late rows, carried across batches.

    ``latest`` may give a table from ``latest_windows_table`` that every emission updates.
    """
    spark = readings.sparkSession
    retention = StateRetention(out, ["windows", "clock"])

    def least(column: str, cls: str):
        return F.min(F.when(F.col("cls") == cls, F.col(column)))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clock = _scalar(read_state(spark, out, "clock", batch_id - 1, CLOCK_MS), "max_ms")
        state = read_state(spark, out, "windows", batch_id - 1, SENSOR_WINDOWS)
        batch = batch.persist()
        bounds = order_bounds(batch, "seq")
        r = prefix_scan(batch, "seq", [Agg("before", "max", "t_ms")], exclusive=True, bounds=bounds)
        r = r.withColumn("wm", F.greatest(F.lit(clock).cast("long"), F.col("before")) - delay_ms)
        r = r.withColumn("window_start", window_start("timestamp", size_s))
        r = r.withColumn("last", (F.col("window_start") + size_s) * 1000 - 1)
        r = r.withColumn("cls", classify(F.col("wm"), F.col("last"), lateness_ms)).drop("before", "wm").persist()
        write_batch(r.where(F.col("cls") == LATE).select("seq", "id", "timestamp", "temperature"),
                    out, "late", batch_id)
        batch.unpersist()
        # accepted rows join the window's state; corrections stay apart until they are emitted
        new = r.where(F.col("cls") != LATE).groupBy("id", "window_start", "last").agg(
            least("timestamp", ON_TIME).alias("on_ts"), least("temperature", ON_TIME).alias("on_temp"),
            least("timestamp", CORRECTION).alias("c_ts"), least("temperature", CORRECTION).alias("c_temp"))
        merged = state.unionByName(new.withColumn("fired", F.lit(False)), allowMissingColumns=True)
        merged = merged.groupBy("id", "window_start", "last").agg(
            *[F.min(c).alias(c) for c in ("on_ts", "on_temp", "acc_ts", "acc_temp", "c_ts", "c_temp")],
            F.max("fired").alias("fired")).withColumn("x", F.col("last") + delay_ms).persist()
        # firings: unfired windows with on-time rows whose threshold a row of this batch reaches
        waiting = F.col("on_ts").isNotNull() & ~F.col("fired")
        times = r.groupBy("t_ms").agg(F.min("seq").alias("seq")).persist()
        fire = first_reaching(times, "t_ms", merged.where(waiting).select("x"), "x").persist()
        windows = merged.join(fire, "x", "left")
        fires = waiting & F.col("fire_seq").isNotNull()
        emissions = windows.where(fires).select(
            "id", "window_start", F.col("on_ts").alias("min_timestamp"), F.col("on_temp").alias("min_temperature"),
            F.col("fire_seq").alias("emit_seq"), F.lit(False).alias("is_correction"))
        # corrections: running minimum over everything the window accumulated so far
        corr = r.where(F.col("cls") == CORRECTION).select("seq", "id", "window_start",
                                                          "timestamp", "temperature")
        corr = prefix_scan(corr, "seq", [Agg("run_ts", "min", "timestamp"),
                                         Agg("run_temp", "min", "temperature")],
                           keys=["id", "window_start"], bounds=bounds)
        corr = corr.join(merged.select("id", "window_start", "on_ts", "on_temp", "acc_ts",
                                       "acc_temp"), ["id", "window_start"], "left")
        corrections = corr.select(
            "id", "window_start",
            F.least("on_ts", "acc_ts", "run_ts").alias("min_timestamp"),
            F.least("on_temp", "acc_temp", "run_temp").alias("min_temperature"),
            F.col("seq").alias("emit_seq"), F.lit(True).alias("is_correction"))
        write_batch(emissions.unionByName(corrections), out, "emissions", batch_id)
        if latest is not None:
            latest.upsert(as_window_changes(spark.read.parquet(batch_path(out, "emissions", batch_id))), batch_id)
        # new state: corrections folded in, fired flags set, expired windows dropped
        batch_max = _scalar(times.agg(F.max("t_ms").alias("m")), "m")
        new_clock = max([t for t in (clock, batch_max) if t is not None], default=None)
        nxt = windows.select(
            "id", "window_start", "last", "on_ts", "on_temp",
            F.least("acc_ts", "c_ts").alias("acc_ts"), F.least("acc_temp", "c_temp").alias("acc_temp"),
            # windows without a sensor id are never marked and fire again with every batch
            (F.col("fired") | (fires & F.col("id").isNotNull())).alias("fired"))
        if new_clock is not None:
            nxt = nxt.where(F.lit(new_clock - delay_ms) < F.col("last") + lateness_ms)
        write_batch(nxt, out, "windows", batch_id)
        write_batch(spark.createDataFrame([(new_clock,)], CLOCK_MS), out, "clock", batch_id)
        retention.wrote(batch_id)
        for df in (fire, times, merged, r):
            df.unpersist()

    counted = readings.where(F.col("temperature").isNotNull()).select(
        "seq", "id", "timestamp", "temperature", (F.col("timestamp") * 1000).alias("t_ms"))
    return _start(counted, per_batch, checkpoint, trigger)


# --- table windows ------------------------------------------------------------------------------

OPEN_COUNTS = "id string, window_end timestamp, row_count long, known long, total double"
TABLE_WINDOWS_SQL_TEXT = """
SELECT id, window(event_time, '{size} seconds').end AS window_end, count(*) AS row_count,
       count(temperature) AS known, sum(temperature) AS total
FROM {{readings}}
GROUP BY id, window(event_time, '{size} seconds')
"""


def start_table_windows(readings: DataFrame, out: str, checkpoint: str, size_s: int = 10, delay_ms: int = 1_000,
                        trigger: dict | None = None) -> StreamingQuery:
    """Row count and mean temperature of every sensor and window, written once the window closes.

    The stream is a table with an event time, and SQL text over its accepted rows counts them.
    Closed windows go to ``windows``, and to ``changes`` as additions to a table of results.
    """
    spark = readings.sparkSession
    retention = StateRetention(out, ["open", "clock"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clock = _scalar(read_state(spark, out, "clock", batch_id - 1, CLOCK_MS), "max_ms")
        r = batch.withColumn("t_ms", F.col("timestamp") * 1000)
        r = prefix_scan(r, "seq", [Agg("before", "max", "t_ms")], exclusive=True)
        wm = F.greatest(F.lit(clock).cast("long"), F.col("before")) - delay_ms
        last = (window_start("timestamp", size_s) + size_s) * 1000 - 1
        new = batch.sparkSession.sql(TABLE_WINDOWS_SQL_TEXT.format(size=size_s), readings=r.where(wm.isNull() | (wm < last)))
        opened = read_state(spark, out, "open", batch_id - 1, OPEN_COUNTS)
        new_clock = max([t for t in (clock, _scalar(r.agg(F.max("t_ms").alias("m")), "m")) if t is not None], default=None)
        closed = F.lit(False) if new_clock is None else F.unix_millis("window_end") - 1 <= new_clock - delay_ms
        merged = opened.unionByName(new).groupBy("id", "window_end").agg(
            F.sum("row_count").alias("row_count"), F.sum("known").alias("known"), F.sum("total").alias("total")
        ).withColumn("closed", closed).persist()
        results = merged.where("closed").select("id", "window_end", "row_count",
                                                (F.col("total") / F.nullif("known", F.lit(0))).alias("avg_temperature"))
        write_batch(results, out, "windows", batch_id)
        write_batch(retract_output(results), out, "changes", batch_id)
        write_batch(merged.where(~F.col("closed")).drop("closed"), out, "open", batch_id)
        write_batch(spark.createDataFrame([(new_clock,)], CLOCK_MS), out, "clock", batch_id)
        retention.wrote(batch_id)
        merged.unpersist()

    return _start(as_event_table(readings), per_batch, checkpoint, trigger)


# --- event-time order -----------------------------------------------------------------------------

CLOCK_S = "latest long"
HELD = "seq long, id string, timestamp long, temperature double"
RELEASED = "id string, released long"


def start_time_order(readings: DataFrame, out: str, checkpoint: str, delay_s: int = 3,
                     trigger: dict | None = None) -> StreamingQuery:
    """Readings in event-time order for each sensor; late ones go to an output of their own.

    A reading is held until the watermark, the largest time so far less the delay, reaches its time.
    From then on nothing earlier can follow that is not late.  Held readings and each sensor's number
    of released ones are carried from batch to batch.
    """
    spark = readings.sparkSession
    retention = StateRetention(out, ["held", "released", "latest"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clock = _scalar(read_state(spark, out, "latest", batch_id - 1, CLOCK_S), "latest")
        rows = prefix_scan(batch.select("seq", "id", "timestamp", "temperature"), "seq",
                           [Agg("before", "max", "timestamp")], exclusive=True)
        wm = F.greatest(F.lit(clock).cast("long"), F.col("before")) - delay_s
        rows = rows.withColumn("late", F.coalesce(F.col("timestamp") <= wm, F.lit(False))).persist()
        write_batch(rows.where("late").drop("late", "before"), out, "late", batch_id)
        newest = _scalar(rows.agg(F.max("timestamp").alias("m")), "m")
        now = max([t for t in (clock, newest) if t is not None], default=None)
        waiting = read_state(spark, out, "held", batch_id - 1, HELD).unionByName(
            rows.where(~F.col("late")).drop("late", "before")).withColumn("lift", F.col("timestamp") + delay_s)
        free = F.lit(False) if now is None else F.col("lift") <= now
        leaving = waiting.where(free)
        lifted = first_reaching(rows, "timestamp", leaving.select("lift"), "lift")
        leaving = leaving.join(lifted, "lift").select("seq", "id", "timestamp", "temperature",
                                                      F.col("fire_seq").alias("release_seq"))
        before = read_state(spark, out, "released", batch_id - 1, RELEASED)
        placed = prefix_scan(leaving, ["timestamp", "seq"], [Agg("n", "count", F.lit(1))], keys="id")
        placed = placed.join(before.withColumnRenamed("id", "sensor"), F.col("id").eqNullSafe(F.col("sensor")), "left")
        write_batch(placed.select("seq", "id", "timestamp", "temperature",
                                  (F.col("n") + F.coalesce("released", F.lit(0))).alias("position"), "release_seq"),
                    out, "ordered", batch_id)
        more = leaving.groupBy("id").agg(F.count(F.lit(1)).alias("released"))
        write_batch(before.unionByName(more).groupBy("id").agg(F.sum("released").alias("released")),
                    out, "released", batch_id)
        write_batch(waiting.where(~free).drop("lift"), out, "held", batch_id)
        write_batch(spark.createDataFrame([(now,)], CLOCK_S), out, "latest", batch_id)
        retention.wrote(batch_id)
        rows.unpersist()

    return _start(readings, per_batch, checkpoint, trigger)


# --- readings against a small table that changes while the stream runs -----------------------------

USUAL = "id string, period long, n long, mean double, squares double"


def start_anomalies(readings: DataFrame, out: str, checkpoint: str, period_ms: int = 600_000, deviations: float = 3.0,
                    trigger: dict | None = None) -> StreamingQuery:
    """Readings outside their sensor's usual range, learned from the period before.

    A small table holds the number, mean and sum of squared deviations of each sensor's temperatures
    in the running period and the one before.  Every batch reads the table anew, so a finished period
    takes effect at once.  Batches must arrive in order of ``received_ms``.
    """
    spark = readings.sparkSession
    retention = StateRetention(out, ["usual"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("temperature").isNotNull()).select(
            "seq", "id", "temperature", F.expr(f"received_ms div {int(period_ms)}").alias("period")).persist()
        old = read_state(spark, out, "usual", batch_id - 1, USUAL)
        new = rows.groupBy("id", "period").agg(F.count(F.lit(1)).alias("m"), F.avg("temperature").alias("new_mean"),
                                               (F.var_pop("temperature") * F.count(F.lit(1))).alias("new_squares"))
        n, m = F.coalesce("n", F.lit(0)), F.coalesce("m", F.lit(0))
        shift = F.coalesce(F.col("new_mean") - F.col("mean"), F.lit(0.0))
        usual = old.join(new, ["id", "period"], "full").select(
            "id", "period", (n + m).alias("n"),
            (F.coalesce("mean", "new_mean") + shift * m / (n + m)).alias("mean"),
            (F.coalesce("squares", F.lit(0.0)) + F.coalesce("new_squares", F.lit(0.0)) + shift * shift * n * m / (n + m))
            .alias("squares")).persist()
        spread = deviations * F.sqrt(F.col("squares") / (F.col("n") - 1))
        ranges = usual.where("n > 1").select("id", (F.col("period") + 1).alias("period"),
                                             (F.col("mean") - spread).alias("low"), (F.col("mean") + spread).alias("high"))
        alerts = rows.join(ranges, ["id", "period"]).where(
            (F.col("temperature") < F.col("low") - 1e-6) | (F.col("temperature") > F.col("high") + 1e-6))
        write_batch(alerts.select("seq", "id", "temperature", "low", "high"), out, "alerts", batch_id)
        latest = _scalar(usual.agg(F.max("period").alias("p")), "p")
        write_batch(usual.where(F.col("period") >= F.lit(latest) - 1), out, "usual", batch_id)
        retention.wrote(batch_id)
        rows.unpersist()
        usual.unpersist()

    return _start(readings, per_batch, checkpoint, trigger)


# --- window join of two mark streams -------------------------------------------------------------

SIDE_CLOCKS = T.StructType([T.StructField("max_a", T.LongType()),
                            T.StructField("max_b", T.LongType())])
OPEN_MARKS = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("timestamp", T.LongType()),
    T.StructField("window_end", T.LongType())])


def mark_streams(a: DataFrame, b: DataFrame, delay: str = "1 second") -> DataFrame:
    """Both mark streams with event time declared, merged with a side tag."""
    def prep(df, side):
        return (df.withColumn("event_time", F.timestamp_millis("timestamp"))
                .withWatermark("event_time", delay)
                .select("seq", "name", "timestamp", F.lit(side).alias("side")))
    return prep(a, "a").unionByName(prep(b, "b"))


def start_mark_join(marks: DataFrame, out: str, checkpoint: str, size_ms: int = 3_000,
                    delay_ms: int = 1_000, trigger: dict | None = None) -> StreamingQuery:
    """Name-keyed tumbling-window join; rows behind the joint watermark join nothing."""
    spark = marks.sparkSession
    retention = StateRetention(out, ["open", "clock"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clocks = read_state(spark, out, "clock", batch_id - 1, SIDE_CLOCKS).first()
        ca, cb = (clocks["max_a"], clocks["max_b"]) if clocks else (None, None)
        opened = read_state(spark, out, "open", batch_id - 1, OPEN_MARKS)
        m = batch.select("side", "seq", "name", "timestamp")
        m = prefix_scan(m, "seq", [
            Agg("ba", "max", F.when(F.col("side") == "a", F.col("timestamp"))),
            Agg("bb", "max", F.when(F.col("side") == "b", F.col("timestamp")))], exclusive=True)
        ma = F.greatest(F.lit(ca).cast("long"), F.col("ba"))
        mb = F.greatest(F.lit(cb).cast("long"), F.col("bb"))
        m = m.withColumn("wm", F.least(ma, mb) - delay_ms)
        m = m.withColumn("wm", F.when(ma.isNotNull() & mb.isNotNull(), F.col("wm")))
        m = m.withColumn("window_end", window_start("timestamp", size_ms) + size_ms)
        live = m.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end") - 1)).select(
            "side", "seq", "name", "timestamp", "window_end").persist()

        def side(df, s, tag):
            return df.where(F.col("side") == s).select(
                "window_end", "name", F.col("seq").alias(f"{tag}_seq"),
                F.col("timestamp").alias(f"{tag}_timestamp"))
        new_a, new_b = side(live, "a", "a"), side(live, "b", "b")
        old_a, old_b = side(opened, "a", "a"), side(opened, "b", "b")
        keys = ["window_end", "name"]
        pairs = (new_a.join(old_b.unionByName(new_b), keys)
                 .unionByName(old_a.join(new_b, keys)))
        write_batch(pairs.select("window_end", "name", "a_seq", "b_seq", "a_timestamp",
                                 "b_timestamp"), out, "pairs", batch_id)
        maxes = batch.groupBy().agg(
            F.max(F.when(F.col("side") == "a", F.col("timestamp"))).alias("a"),
            F.max(F.when(F.col("side") == "b", F.col("timestamp"))).alias("b")).first()
        na = max([t for t in (ca, maxes["a"]) if t is not None], default=None)
        nb = max([t for t in (cb, maxes["b"]) if t is not None], default=None)
        keep = opened.unionByName(live)
        if na is not None and nb is not None:
            keep = keep.where(F.lit(min(na, nb) - delay_ms) < F.col("window_end") - 1)
        write_batch(keep, out, "open", batch_id)
        write_batch(spark.createDataFrame([(na, nb)], SIDE_CLOCKS), out, "clock", batch_id)
        retention.wrote(batch_id)
        live.unpersist()

    return _start(marks, per_batch, checkpoint, trigger)
