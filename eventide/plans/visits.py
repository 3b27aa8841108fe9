"""Visitors of the click log: their sessions, hourly numbers, and what they do with an item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import parted
from eventide.operators.windows import window_start
from eventide.sources.tables import clicks as read_clicks

SESSION_GAP_S = 1800
#: Clicks that one task holds at a time.
CLICKS_A_TASK = 500_000


def user_sessions(clicks: DataFrame, gap: int = SESSION_GAP_S) -> DataFrame:
    """Visits of each user, cut where ``gap`` seconds or more pass without a click.

    Clicks in one slice of time as long as the gap are less than the gap apart, so they belong to one
    visit.  Only slices are put in order, with one row for each slice of a user, and no task needs all
    clicks of a user.
    """
    def dealt(df: DataFrame, *keys: str) -> DataFrame:
        return parted(df, list(keys), rows, CLICKS_A_TASK)

    rows = clicks.count()
    sliced = dealt(clicks.select("user_id", "item_id", "behavior", "timestamp",
                                 window_start("timestamp", max(gap, 1)).alias("slice")), "user_id", "slice")
    user = Window.partitionBy("user_id").orderBy("slice")
    begins = F.col("before").isNull() | (F.col("first") - F.col("before") >= gap)
    slices = sliced.groupBy("user_id", "slice").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    sessions = (dealt(slices, "user_id").withColumn("before", F.lag("last").over(user))
                .select("user_id", "slice", F.max(F.when(begins, F.col("first"))).over(user).alias("session_start")))
    items = sliced.join(sessions, ["user_id", "slice"]).groupBy("user_id", "slice", "session_start", "item_id").agg(
        F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    return dealt(items, "user_id", "session_start", "item_id").groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("event_count"), F.sum("views").alias("page_views"),
        F.sum("buys").alias("purchases"), F.countDistinct("item_id").alias("item_count"))


def item_conversion(clicks: DataFrame) -> DataFrame:
    """Viewers of each item, and how many of them put it in the cart or bought it afterwards.

    A later act exists if the last one is not before the first view, so one row for each user and
    item is enough.
    """
    def when(behavior):
        return F.when(F.col("behavior") == behavior, F.col("timestamp"))

    each = (clicks.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("item_id", "user_id")
            .agg(F.min(when("pv")).alias("view"), F.max(when("cart")).alias("cart"), F.max(when("buy")).alias("buy"))
            .where("view is not null"))
    return (each.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"),
                                        F.count_if(F.col("cart") >= F.col("view")).alias("cart_users"),
                                        F.count_if(F.col("buy") >= F.col("view")).alias("buyers"))
            .withColumn("conversion_rate", F.col("buyers") / F.col("viewers")))


def hourly_visitors(clicks: DataFrame) -> DataFrame:
    """Page views, distinct visitors and first-time visitors of every hour."""
    each = (clicks.where(F.col("behavior") == "pv")
            .groupBy("user_id", (window_start("timestamp", 3600) + 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    first = F.min("hour").over(Window.partitionBy("user_id"))
    return (each.withColumn("first", first).groupBy((F.col("hour") * 1000).alias("window_end"))
            .agg(F.sum("n").alias("page_views"), F.count(F.lit(1)).alias("visitors"),
                 F.count_if(F.col("hour") == F.col("first")).alias("new_visitors")))


def user_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits separated by 30 minutes without activity."""
    return user_sessions(read_clicks(spark, folder))


def item_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers of every item who went on to put it in the cart and to buy it."""
    return item_conversion(read_clicks(spark, folder))


def hourly_visitors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and visitors of every hour of the click log."""
    return hourly_visitors(read_clicks(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named user_behavior.
USER_SESSIONS_SQL = """
WITH a AS (SELECT *, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS before FROM user_behavior),
b AS (SELECT *, sum(CASE WHEN before IS NULL OR "timestamp" - before >= 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS n FROM a)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS item_count
FROM b GROUP BY user_id, n
"""

ITEM_CONVERSION_SQL = """
WITH v AS (SELECT item_id, user_id, min("timestamp") AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(*) FILTER (cart) AS cart_users, count(*) FILTER (buy) AS buyers,
       count(*) FILTER (buy) / count(*) AS conversion_rate
FROM (SELECT v.item_id, v.user_id, coalesce(bool_or(b.behavior = 'cart'), false) AS cart,
             coalesce(bool_or(b.behavior = 'buy'), false) AS buy
      FROM v JOIN user_behavior b ON b.item_id = v.item_id AND b.user_id = v.user_id AND b."timestamp" >= v.t
      GROUP BY ALL) GROUP BY item_id
"""

HOURLY_VISITORS_SQL = """
WITH p AS (SELECT user_id, ("timestamp" // 3600 + 1) * 3600000 AS window_end FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(window_end) AS first_end FROM p GROUP BY user_id)
SELECT window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (window_end = first_end) AS new_visitors
FROM p JOIN f USING (user_id) GROUP BY window_end
"""


def visitor_retention(clicks: DataFrame) -> DataFrame:
    """Of the visitors who first came on a day, how many came on each later day."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int"))
    active = clicks.select("user_id", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))  # at most one row for each day of a user
    days = active.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")) \
        .agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return days.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def visitor_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Returning visitors by first day and days since."""
    return visitor_retention(read_clicks(spark, folder))


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS d FROM user_behavior),
f AS (SELECT user_id, d, min(d) OVER (PARTITION BY user_id) AS first_day FROM a),
c AS (SELECT first_day, count(DISTINCT user_id) AS cohort_size FROM f GROUP BY first_day)
SELECT first_day, CAST(d - first_day AS INTEGER) AS days_later, count(*) AS visitors, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM f JOIN c USING (first_day) GROUP BY first_day, d
"""
