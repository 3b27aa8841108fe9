"""Payment records: composite lookup keys and sliding-window average amounts.

A payment record delivered twice is an exact copy, so de-duplicating on ``id``
keeps one arbitrary copy without changing any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.keys import composite_key
from eventide.operators.windows import slices_to_windows, window_start
from eventide.sources.tables import payments as read_payments


def distinct_records(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates(["id"])


def payment_channel_keys(payments: DataFrame) -> DataFrame:
    """Channel, network and bank code, each joined to the pay type with U+0001."""
    p = distinct_records(payments.select("id", "pay_type", "pay_channel", "network", "bank_code"))
    return p.select(
        "id",
        composite_key("pay_channel", "pay_type").alias("channel_business"),
        composite_key("network", "pay_type").alias("network_pay_type"),
        composite_key("bank_code", "pay_type").alias("bank_code_pay_type"))


def payment_amount_sliding_avg(payments: DataFrame, size_ms: int = 3_600_000,
                               slide_ms: int = 600_000, status: int = 0) -> DataFrame:
    """Per channel and sliding window: sum of amounts integer-divided by the count.

    Sums and counts are taken per (channel, slide) first, so the window fan-out
    multiplies slices rather than records.
    """
    created = distinct_records(
        payments.where(F.col("status") == status).select("id", "pay_channel", "amount",
                                                          "create_time"))
    sliced = created.groupBy("pay_channel",
                             window_start("create_time", slide_ms).alias("slice")).agg(
        F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    windows = (slices_to_windows(sliced, "slice", size_ms, slide_ms)
               .groupBy("pay_channel", "window_end")
               .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    return windows.select("pay_channel", "window_end",
                          F.expr("s div n").cast("double").alias("avg_amount"))


def payment_channel_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The three composite lookup keys of every distinct payment record."""
    return payment_channel_keys(read_payments(spark, folder))


def payment_amount_sliding_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    """Integer-truncated average created amount per channel, 1 h windows sliding by 10 min."""
    return payment_amount_sliding_avg(read_payments(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named payments.
PAYMENT_CHANNEL_KEYS_SQL = """
SELECT DISTINCT id,
  coalesce(pay_channel, 'null') || chr(1) || CAST(pay_type AS VARCHAR) AS channel_business,
  coalesce(network, 'null') || chr(1) || CAST(pay_type AS VARCHAR) AS network_pay_type,
  coalesce(bank_code, 'null') || chr(1) || CAST(pay_type AS VARCHAR) AS bank_code_pay_type
FROM payments
"""

PAYMENT_AMOUNT_SLIDING_AVG_SQL = """
WITH p AS (SELECT DISTINCT id, pay_channel, amount, create_time FROM payments WHERE status = 0),
w AS (SELECT pay_channel, amount, (create_time - create_time % 600000) - k * 600000 AS ws
      FROM p, range(0, 6) r(k))
SELECT pay_channel, CAST(ws + 3600000 AS BIGINT) AS window_end,
       CAST(sum(amount) // count(*) AS DOUBLE) AS avg_amount
FROM w GROUP BY pay_channel, ws
"""


def payment_success_rates(payments: DataFrame) -> DataFrame:
    """Hourly success rate and succeeded amount under each of a payment's three composite keys.

    The last record of a payment gives its status, amount, time and keys.
    """
    last = payments.groupBy("pay_id").agg(F.max(F.struct(
        "update_time", "status", "id", "amount", "create_time", "pay_type", "pay_channel", "network", "bank_code"))
        .alias("last")).select("last.*")
    names = {"channel_business": "pay_channel", "network_pay_type": "network", "bank_code_pay_type": "bank_code"}
    keys = F.explode(F.array(*[F.struct(F.lit(name).alias("key_type"), composite_key(part, "pay_type").alias("key_value"))
                               for name, part in names.items()]))
    done, failed = F.col("status") == 2, F.col("status") == 3
    hours = last.select("status", "amount", (window_start("create_time", 3_600_000) + 3_600_000).alias("window_end"),
                        keys.alias("key")).groupBy("key.key_type", "key.key_value", "window_end").agg(
        F.count(F.lit(1)).alias("payment_count"), F.count_if(done).alias("succeeded"), F.count_if(failed).alias("failed"),
        F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0).cast("long")).alias("succeeded_amount"))
    return hours.select("key_type", "key_value", "window_end", "payment_count", "succeeded", "failed",
                        F.try_divide("succeeded", F.col("succeeded") + F.col("failed")).alias("success_rate"),
                        "succeeded_amount")


def payment_success_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly success rates of payments per channel, network and bank."""
    return payment_success_rates(read_payments(spark, folder))


PAYMENT_SUCCESS_RATES_SQL = """
WITH p AS (SELECT DISTINCT ON (pay_id) * FROM payments ORDER BY pay_id, update_time DESC, status DESC, id DESC),
k AS (SELECT *, 'channel_business' AS key_type, pay_channel AS part FROM p
      UNION ALL SELECT *, 'network_pay_type', network FROM p
      UNION ALL SELECT *, 'bank_code_pay_type', bank_code FROM p)
SELECT key_type, coalesce(part, 'null') || chr(1) || coalesce(CAST(pay_type AS VARCHAR), 'null') AS key_value,
       (create_time // 3600000 + 1) * 3600000 AS window_end, count(*) AS payment_count,
       count(*) FILTER (status = 2) AS succeeded, count(*) FILTER (status = 3) AS failed,
       count(*) FILTER (status = 2) / nullif(count(*) FILTER (status IN (2, 3)), 0) AS success_rate,
       CAST(coalesce(sum(amount) FILTER (status = 2), 0) AS BIGINT) AS succeeded_amount
FROM k GROUP BY ALL
"""


def payment_timeouts(payments: DataFrame, limit_ms: int = 900_000) -> DataFrame:
    """Payments neither completed nor refused within ``limit_ms`` of their creation, up to the newest record.

    Settling exactly at the deadline is too late.
    """
    now = payments.agg(F.max("update_time")).first()[0]
    last = F.max(F.struct("update_time", "status", "id", "pay_channel", "amount"))
    each = payments.groupBy("pay_id").agg(
        (F.min("create_time") + limit_ms).alias("deadline_ms"),
        F.min(F.when(F.col("status").isin(2, 3), F.col("update_time"))).alias("settled_ms"), last.alias("last"))
    late = F.col("settled_ms").isNull() | (F.col("settled_ms") >= F.col("deadline_ms"))
    return each.where(late & (F.col("deadline_ms") <= F.lit(now))).select(
        "pay_id", "deadline_ms", "settled_ms", F.col("last.status").alias("last_status"), "last.pay_channel", "last.amount")


def payment_timeouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that were open for more than 15 minutes."""
    return payment_timeouts(read_payments(spark, folder))


PAYMENT_TIMEOUTS_SQL = """
WITH p AS (SELECT pay_id, min(create_time) + 900000 AS deadline_ms,
                  min(update_time) FILTER (status IN (2, 3)) AS settled_ms FROM payments GROUP BY pay_id),
l AS (SELECT DISTINCT ON (pay_id) pay_id, status AS last_status, pay_channel, amount FROM payments
      ORDER BY pay_id, update_time DESC, status DESC, id DESC)
SELECT pay_id, deadline_ms, settled_ms, last_status, pay_channel, amount FROM p JOIN l USING (pay_id)
WHERE deadline_ms <= (SELECT max(update_time) FROM payments) AND (settled_ms IS NULL OR settled_ms >= deadline_ms)
"""
