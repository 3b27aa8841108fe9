"""Assigning event time or processing time, and declaring watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, column: str, unit: str = "s",
                    name: str = "event_time") -> DataFrame:
    """A timestamp column from an epoch column in seconds (``s``) or milliseconds (``ms``)."""
    conv = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    return df.withColumn(name, conv(F.col(column)))


def with_arrival_time(df: DataFrame, name: str = "arrival_ts") -> DataFrame:
    """Stamp rows with the processing time at which the query reads them."""
    return df.withColumn(name, F.current_timestamp())


def ascending_watermark(df: DataFrame, column: str) -> DataFrame:
    """Watermark for input already in time order; rows tying the newest time still count."""
    return df.withWatermark(column, "1 millisecond")
