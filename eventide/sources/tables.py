"""Loaders for the event tables, each with its declared schema.

Every loader takes the folder that holds the tables and returns a DataFrame read
with an explicit schema, so that no job depends on inference and the Parquet
reader prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("received_ms", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

KAFKA_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

CATEGORY_SALES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

PAYMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("pay_id", T.StringType()),
    T.StructField("sub_pay_id", T.StringType()),
    T.StructField("pay_type", T.IntegerType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("update_time", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("bank_code", T.StringType()),
])

MARKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

SCHEMAS = {
    "user_behavior": CLICKS,
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": TEXT_LINES,
    "event_lines": TEXT_LINES,
    "kafka_records": KAFKA_RECORDS,
    "category_sales": CATEGORY_SALES,
    "payments": PAYMENTS,
    "marks_a": MARKS,
    "marks_b": MARKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema.

    All jobs compute and render times in UTC, so the session time zone is
    pinned to UTC here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def clicks(spark, folder):
    return read_table(spark, folder, "user_behavior")


def sensor_readings(spark, folder):
    return read_table(spark, folder, "sensor_readings")


def sensor_lines(spark, folder):
    return read_table(spark, folder, "sensor_lines")


def event_lines(spark, folder):
    return read_table(spark, folder, "event_lines")


def kafka_records(spark, folder):
    return read_table(spark, folder, "kafka_records")


def category_sales(spark, folder):
    return read_table(spark, folder, "category_sales")


def payments(spark, folder):
    return read_table(spark, folder, "payments")


def marks(spark, folder, side: str):
    return read_table(spark, folder, f"marks_{side}")
