"""Sensor streams: arrival-clock windows, count windows, the running reduce and text messages.

Arrival-clock windows never close for good, since the clock may fall between readings.  Their
stream therefore keeps no windows at all: each batch writes the few readings that can decide one,
and the window jobs run over those.  Count windows and the running reduce carry one row per
sensor from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.scan import Agg, prefix_scan
from eventide.operators.windows import window_start
from eventide.plans.kafka import as_kafka_messages, temperature_messages
from eventide.plans.sensors import with_temperature
from eventide.streaming.runner import StateRetention, read_outputs, read_state, write_batch
from eventide.streaming.simple import _sink

READING = ["seq", "id", "timestamp", "temperature", "received_ms"]
FIRSTS = "id string, n long, first_ts long"
GROUPS = "id string, group_index long, rows long, last_seq long, max_temperature double"


def start_arrival_windows(readings: DataFrame, out: str, checkpoint: str, slice_ms: int = 5_000,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep each batch's coldest and latest reading of every sensor and slice of arrival time.

    Minimums and last arrivals of windows made of whole slices depend on no other reading.
    """
    arrival = F.struct("received_ms", "seq")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        slices = with_temperature(batch).groupBy("id", window_start("received_ms", slice_ms)).agg(
            F.min_by(F.struct(*READING), F.struct("temperature", "received_ms", "seq")).alias("coldest"),
            F.max_by(F.struct(*READING), arrival).alias("latest"))
        # In slices of few readings both are often the same one.
        deciding = slices.select(F.explode(F.array_distinct(F.array("coldest", "latest"))).alias("r")).select("r.*")
        write_batch(deciding, out, "deciding", batch_id)

    return _sink(readings, per_batch, checkpoint, "append", trigger)


def read_deciding(spark: SparkSession, out: str) -> DataFrame:
    """The readings kept so far, as input of the arrival-window jobs."""
    return read_outputs(spark, out, "deciding")


def start_running_reduce(readings: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """One record for every reading: its sensor's first timestamp + n - 1, and its temperature."""
    spark = readings.sparkSession
    retention = StateRetention(out, ["firsts"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = read_state(spark, out, "firsts", batch_id - 1, FIRSTS).select(
            F.col("id").alias("sensor"), F.col("n").alias("n0"), F.col("first_ts").alias("ts0"))
        rows = prefix_scan(batch.select("seq", "id", "timestamp", "temperature"), "seq", [
            Agg("n", "count", F.lit(1)), Agg("first_ts", "first", "timestamp")], keys="id")
        rows = rows.join(before, F.col("id").eqNullSafe(F.col("sensor")), "left")
        place = F.coalesce("n0", F.lit(0)) + F.col("n") - 1
        write_batch(rows.select("seq", "id", (F.coalesce("ts0", "first_ts") + place).alias("timestamp"),
                                "temperature"), out, "records", batch_id)
        own = batch.groupBy(F.col("id").alias("own")).agg(
            F.count(F.lit(1)).alias("n"), F.min_by("timestamp", F.when(F.col("timestamp").isNotNull(), F.col("seq")))
            .alias("first_ts"))
        after = own.join(before, F.col("own").eqNullSafe(F.col("sensor")), "full").select(
            F.coalesce("own", "sensor").alias("id"),
            (F.coalesce("n", F.lit(0)) + F.coalesce("n0", F.lit(0))).alias("n"),
            F.coalesce("ts0", "first_ts").alias("first_ts"))
        write_batch(after, out, "firsts", batch_id)
        retention.wrote(batch_id)
        batch.unpersist()

    return _sink(readings, per_batch, checkpoint, "append", trigger)


def start_count_windows(readings: DataFrame, out: str, checkpoint: str, size: int = 5,
                        trigger: dict | None = None) -> StreamingQuery:
    """The maximum of each ``size`` successive readings of a sensor, written once the last arrives."""
    spark = readings.sparkSession
    retention = StateRetention(out, ["last_groups"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_state(spark, out, "last_groups", batch_id - 1, GROUPS)
        seen = before.select(F.col("id").alias("sensor"),
                             (F.col("group_index") * size + F.col("rows")).alias("n0"))
        rows = prefix_scan(with_temperature(batch).select("seq", "id", "temperature"), "seq",
                           [Agg("n", "count", F.lit(1))], keys="id")
        rows = rows.join(seen, F.col("id").eqNullSafe(F.col("sensor")), "left")
        number = F.coalesce("n0", F.lit(0)) + F.col("n") - 1
        new = rows.withColumn("number", number).groupBy("id", F.expr(f"number div {int(size)}").alias("group_index")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last_seq"),
            F.max("temperature").alias("max_temperature"))
        groups = (new.withColumn("grown", F.lit(True)).unionByName(before.withColumn("grown", F.lit(False)))
                  .groupBy("id", "group_index").agg(
                      F.sum("rows").alias("rows"), F.max("last_seq").alias("last_seq"),
                      F.max("max_temperature").alias("max_temperature"), F.max("grown").alias("grown"))).persist()
        write_batch(groups.where(F.col("grown") & (F.col("rows") == size))
                    .select("id", "group_index", "last_seq", "max_temperature"), out, "groups", batch_id)
        last = F.max_by(F.struct("group_index", "rows", "last_seq", "max_temperature"), "group_index")
        write_batch(groups.groupBy("id").agg(last.alias("g")).select("id", "g.*"), out, "last_groups", batch_id)
        retention.wrote(batch_id)
        groups.unpersist()

    return _sink(readings, per_batch, checkpoint, "append", trigger)


def start_temperature_messages(readings: DataFrame, out: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Each reading's temperature as a message without a key, in the columns of a message sink."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(as_kafka_messages(temperature_messages(batch)), out, "messages", batch_id)

    return _sink(readings, per_batch, checkpoint, "append", trigger)


def read_temperature_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages written so far as text, with the seq of their readings."""
    return read_outputs(spark, out, "messages").select("seq", F.decode("value", "UTF-8").alias("value"))
