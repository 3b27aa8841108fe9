"""Jobs written with the user-function entry points.

Each job puts a user function at the heart of a whole-table computation, and
each has a built-in or brute-force equivalent it must agree with.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import udf
from eventide.plans.events import json_event_parse
from eventide.plans.sales import category_final_totals
from eventide.session import run_folder
from eventide.sources.tables import (SENSOR_READINGS, category_sales, clicks, event_lines,
                                     sensor_readings, table_path)

# --- scalar mapping and predicate ------------------------------------------------------


def _fahrenheit(c: pd.Series) -> pd.Series:
    return c * 9.0 / 5.0 + 32.0


def _has_temperature(c: pd.Series) -> pd.Series:
    return c.notna()


def fahrenheit_readings(readings: DataFrame) -> DataFrame:
    """Readings with a temperature, converted to Fahrenheit by a user function."""
    kept = udf.filter_rows(readings, _has_temperature, F.col("temperature"))
    return kept.select("seq", "id", "temperature",
                       udf.map_column(_fahrenheit, "double", F.col("temperature"))
                       .alias("fahrenheit"))


# --- flat map --------------------------------------------------------------------------------

_STAMP = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _events_of_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    """Zero or one event per JSON line, parsed with the standard library."""
    seqs, names, stamps = [], [], []
    for seq, line in zip(pdf["seq"].to_numpy(), pdf["line"]):
        if not line:
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        name, stamp = obj.get("name"), obj.get("datetime")
        if not isinstance(name, str) or not isinstance(stamp, str) or not _STAMP.match(stamp):
            continue
        seqs.append(int(seq))
        names.append(name)
        stamps.append(stamp)
    times = pd.to_datetime(pd.Series(stamps, dtype="object"), format="%Y-%m-%d %H:%M:%S",
                           errors="coerce")
    out = pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"), "name": names,
                        "event_time": times})
    return out[out["event_time"].notna()]


def flat_map_events(lines: DataFrame) -> DataFrame:
    return udf.flat_map(lines, _events_of_lines, "seq long, name string, event_time timestamp")


# --- partition function ----------------------------------------------------------------------


class TagWithPartition(udf.PartitionFunction):
    """Tags counted sales with their partition and emits a per-partition summary."""

    def open(self, partition_index):
        self.index, self.rows, self.total = partition_index, 0, 0

    def process(self, pdf):
        pdf = pdf[pdf["quantity"].notna()]
        self.rows += len(pdf)
        self.total += int(pdf["quantity"].sum())
        return pd.DataFrame({"partition_index": self.index, "kind": "sale", "seq": pdf["seq"],
                             "quantity": pdf["quantity"].astype("int64")})

    def close(self):
        return pd.DataFrame({"partition_index": [self.index], "kind": ["summary"],
                             "seq": [None], "quantity": [self.total]})


def partition_tagged_sales(sales: DataFrame) -> DataFrame:
    return udf.map_partitions(sales, TagWithPartition,
                              "partition_index int, kind string, seq long, quantity long")


# --- mergeable aggregate ---------------------------------------------------------------------


class ViewsAndMeanTime(udf.Accumulator):
    """Views of an item and the integer mean of their timestamps."""

    fields = ("views", "time_sum")
    field_type = T.LongType()
    result_schema = "views long, mean_timestamp long"

    def add(self, rows, keys):
        g = rows.groupby(keys, sort=False, dropna=False)["timestamp"]
        return g.agg(views="size", time_sum="sum").reset_index()

    def merge(self, accs, keys):
        return accs.groupby(keys, sort=False, dropna=False)[list(self.fields)].sum().reset_index()

    def finish(self, accs, keys):
        out = accs[keys].copy()
        out["views"] = accs["views"].astype("int64")
        out["mean_timestamp"] = (accs["time_sum"] // accs["views"]).astype("int64")
        return out


def item_view_stats(clicks_df: DataFrame) -> DataFrame:
    views = clicks_df.where(F.col("behavior") == "pv").select("item_id", "timestamp")
    return udf.mergeable_aggregate(views, "item_id", ViewsAndMeanTime())


# --- ordered fold ------------------------------------------------------------------------------

SMOOTHING = 0.25


class Smoothing(udf.Steps):
    """An exponentially smoothed level that starts at the first temperature.

    Further readings do the same to any level: multiply it by one number and add another.
    """

    state = "readings long, smoothed double"
    summary = "n long, first double, factor double, added double"

    def __init__(self, weight: float = SMOOTHING):
        self.weight = weight

    def start(self):
        return 0, None

    def summarise(self, rows):
        values = rows["temperature"].to_numpy(float)
        factors = (1 - self.weight) ** np.arange(len(values) - 1, -1, -1)
        return len(values), values[0], factors[0], float(self.weight * (values[1:] * factors[1:]).sum())

    def carry(self, state, summary):
        (readings, level), (n, first, factor, added) = state, summary
        level = first if readings == 0 else level + self.weight * (first - level)
        return readings + int(n), float(factor * level + added)


def smoothed_temperatures(readings: DataFrame, **segments) -> DataFrame:
    """Per sensor, in arrival order: readings folded into an exponentially smoothed level."""
    rows = readings.where(F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return udf.ordered_fold(rows, "id", ["seq"], Smoothing(), **segments)


# --- window function ---------------------------------------------------------------------------


def _describe_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    span = (pdf["last_time"] - pdf["first_time"]).dt.total_seconds().astype("int64")
    text = (pdf["name"].astype(str) + ": " + pdf["row_count"].astype(str)
            + " events over " + span.astype(str) + " s")
    return pd.DataFrame({"name": pdf["name"], "window_start": pdf["window_start"],
                         "window_end": pdf["window_end"], "summary": text})


def described_event_windows(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """A user function applied to every (name, window) with its pre-aggregate."""
    events, _ = json_event_parse(lines)
    pre = events.groupBy("name", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time")).select(
        "name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "row_count", "first_time", "last_time")
    return udf.window_apply(pre, _describe_windows,
                            "name string, window_start timestamp, window_end timestamp, "
                            "summary string")


# --- jobs over a folder of tables ----------------------------------------------------------------


def udf_scalar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings converted to Fahrenheit by a user function, filtered by a user predicate."""
    return fahrenheit_readings(sensor_readings(spark, folder))


def udtf_flat_map_job(spark, folder):
    """JSON event lines flat-mapped by a user function into zero or one event."""
    return flat_map_events(event_lines(spark, folder))


def partition_function_job(spark, folder):
    """Counted sales tagged by a per-partition function, with partition summaries."""
    return partition_tagged_sales(category_sales(spark, folder))


def udaf_mergeable_job(spark, folder):
    """Views and mean view time per item through a mergeable user accumulator."""
    return item_view_stats(clicks(spark, folder))


def ordered_fold_job(spark, folder):
    """Per sensor, readings folded in arrival order into a smoothed level."""
    return smoothed_temperatures(sensor_readings(spark, folder))


def window_apply_job(spark, folder):
    """A user function describing every (name, 5-second window) of JSON events."""
    return described_event_windows(event_lines(spark, folder))


def hand_over(rows: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Hand a finished result to user code that writes it with whatever sink it likes.

    The rows are computed once, also if the code reads them several times.
    """
    kept = rows.persist()
    try:
        write(kept)
    finally:
        kept.unpersist()


def custom_source_job(spark, folder):
    """Sensor readings through a reader that is named by its format, one task for each part of the source."""
    return spark.read.format("parquet").schema(SENSOR_READINGS).load(table_path(folder, "sensor_readings"))


def custom_sink_job(spark, folder):
    """Category totals handed to user code that writes them as JSON lines, read back from there."""
    out = run_folder(spark, "custom-sink")
    totals = category_final_totals(category_sales(spark, folder))
    hand_over(totals, lambda rows: rows.write.json(out))
    return spark.read.schema(totals.schema).json(out)


UDF_SCALAR_SQL = """
SELECT seq, id, temperature, temperature * 9.0 / 5.0 + 32.0 AS fahrenheit
FROM sensor_readings WHERE temperature IS NOT NULL
"""

UDAF_MERGEABLE_SQL = """
SELECT item_id, count(*) AS views, CAST(sum("timestamp") // count(*) AS BIGINT) AS mean_timestamp
FROM user_behavior WHERE behavior = 'pv' GROUP BY item_id
"""
