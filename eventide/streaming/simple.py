"""Streaming jobs that need no order within a batch.

* category totals  -- complete-mode aggregate; each batch writes the totals,
  the map of totals and the grand total
* hot items        -- counts by item and slice of time, carried from batch to batch;
  each batch ranks the windows that closed in it
* character / word counts, latest people -- each batch is merged into a table by
  key, beside the quarantine of undecodable records
* sensor ingest and freezing alarms -- stateless; each batch is read once and
  written to both of its outputs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.clicks import WINDOW_S, rank_windows, slice_counts
from eventide.plans.kafka import char_count, decode_people, word_count
from eventide.plans.sensors import freezing_alarms, sensor_ingest
from eventide.sources.live_table import LiveTable
from eventide.streaming.runner import BATCH_COL, StateRetention, read_outputs, read_state, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _sink(df: DataFrame, fn, checkpoint: str, mode: str, trigger: dict | None,
          name: str | None = None) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if name:
        w = w.queryName(name)
    return w.start()


# --- category totals ------------------------------------------------------------------

def start_category_totals(sales: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    totals = sales.groupBy("category").agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long"))
        .alias("total_quantity"),
        F.count("quantity").alias("sale_count"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("sale_count") > 0).persist()
        write_batch(batch.select("category", "total_quantity"), out, "totals", batch_id)
        snap = batch.agg(
            F.map_from_entries(F.collect_list(F.struct("category", "total_quantity")))
            .alias("totals"),
            F.sum("total_quantity").alias("grand_total"))
        write_batch(snap, out, "snapshots", batch_id)
        batch.unpersist()

    return _sink(totals, per_batch, checkpoint, "complete", trigger)


def read_category_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals as the last batch left them."""
    df = read_outputs(spark, out, "totals", with_batch=True)
    last = df.agg(F.max(BATCH_COL)).first()[0]
    return df.where(F.col(BATCH_COL) == last).drop(BATCH_COL)


def read_grand_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_outputs(spark, out, "snapshots", with_batch=True)


# --- hot items ---------------------------------------------------------------------------

SLICES = "item_id long, slice long, n long"
WATERMARK = "seconds long"


def start_hot_items(clicks: DataFrame, out: str, checkpoint: str, delay: str = "3 hours",
                    n: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Rank the items of each sliding window once the watermark has passed its end.

    The watermark is the largest time of any click, views or not, up to the last batch, less
    ``delay``.  Views are carried as counts by item and slice, a twelfth of the windows they are in,
    and only as long as one of these windows is open.  A late view counts in the open ones.
    """
    spark = clicks.sparkSession
    retention = StateRetention(out, ["slices", "watermark"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("timestamp").isNotNull())
        latest = F.unix_seconds(F.timestamp_seconds(F.max("timestamp")) - F.expr(f"INTERVAL '{delay}'"))
        own = batch.agg(latest).first()[0]
        carried = read_state(spark, out, "watermark", batch_id - 1, WATERMARK).first()
        last = carried and carried[0]
        passed = max((mark for mark in (last, own) if mark is not None), default=None)
        sliced = (read_state(spark, out, "slices", batch_id - 1, SLICES).unionByName(slice_counts(batch))
                  .groupBy("item_id", "slice").agg(F.sum("n").alias("n")).repartition("item_id").persist())
        closed = F.col("window_end") <= F.lit(passed).cast("long") * 1000
        if last is not None:
            closed &= F.col("window_end") > last * 1000
        ended = sliced.where(F.col("slice") < F.lit(passed).cast("long"))  # later slices are in open windows only
        write_batch(rank_windows(ended, n, wanted=closed), out, "ranked", batch_id)
        still = F.lit(True) if passed is None else F.col("slice") + WINDOW_S > passed
        write_batch(sliced.where(still), out, "slices", batch_id)
        write_batch(spark.createDataFrame([(passed,)], WATERMARK), out, "watermark", batch_id)
        retention.wrote(batch_id)
        sliced.unpersist()

    return _sink(clicks, per_batch, checkpoint, "append", trigger)


def read_hot_items(spark: SparkSession, out: str) -> DataFrame:
    return read_outputs(spark, out, "ranked")


# --- tables kept up to date from messages ---------------------------------------------------

def counts_table(spark: SparkSession, out: str, key: str) -> LiveTable:
    """Occurrences by ``key``, which every batch adds to."""
    return LiveTable(spark, f"{out}/counts", f"{key} string, occurrences long", [key],
                     {"occurrences": F.sum("occurrences")})


def start_char_count(records: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running per-character counts of names, and the quarantine of undecodable records."""
    table = counts_table(records.sparkSession, out, "char")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded, quarantine = decode_people(batch)
        table.upsert(char_count(decoded), batch_id)
        write_batch(quarantine.select("topic", "partition", "offset"), out, "quarantine", batch_id)

    return _sink(records, per_batch, checkpoint, "append", trigger)


def start_word_count(records: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running word counts of the text-lines topic."""
    table = counts_table(records.sparkSession, out, "word")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(word_count(batch), batch_id)

    return _sink(records, per_batch, checkpoint, "append", trigger)


def read_counts(spark: SparkSession, out: str, key: str) -> DataFrame:
    return counts_table(spark, out, key).read()


def people_table(spark: SparkSession, out: str) -> LiveTable:
    """Each name with its latest known age and the time of its last record."""
    return LiveTable(
        spark, f"{out}/people", "name string, age int, age_at struct<timestamp: timestamp, partition: int, offset: bigint>, "
        "last_seen timestamp", ["name"],
        {"age": F.max_by("age", "age_at"), "age_at": F.max("age_at"), "last_seen": F.max("last_seen")})


def start_people_latest(records: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """A current table of people.  Records count by their own time, in whatever order they arrive."""
    table = people_table(records.sparkSession, out)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded, quarantine = decode_people(batch, keep=("timestamp",))
        at = F.when(F.col("age").isNotNull(), F.struct("timestamp", "partition", "offset"))
        table.upsert(decoded.where(F.col("name").isNotNull()).select(
            "name", "age", at.alias("age_at"), F.col("timestamp").alias("last_seen")), batch_id)
        write_batch(quarantine, out, "quarantine", batch_id)

    return _sink(records, per_batch, checkpoint, "append", trigger)


def read_people(spark: SparkSession, out: str) -> DataFrame:
    return people_table(spark, out).read().select("name", "age", F.col("age_at.timestamp").alias("age_time"), "last_seen")


# --- stateless sensor jobs -------------------------------------------------------------------

def start_sensor_ingest(lines: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = sensor_ingest(batch)
        write_batch(good, out, "readings", batch_id)
        write_batch(bad, out, "quarantine", batch_id)
        batch.unpersist()
    return _sink(lines, per_batch, checkpoint, "append", trigger)


def start_freezing_alarms(readings: DataFrame, out: str, checkpoint: str,
                          threshold: float = 32.0, trigger: dict | None = None) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        main, alarms = freezing_alarms(batch, threshold)
        write_batch(main, out, "readings", batch_id)
        write_batch(alarms, out, "alarms", batch_id)
        batch.unpersist()
    return _sink(readings, per_batch, checkpoint, "append", trigger)
