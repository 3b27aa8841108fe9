"""Two streams of join marks (``seq, name, timestamp`` in epoch ms) sharing one
arrival order: window join, union, keyed connect, latest-value enrichment and a
size-checked broadcast connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, prefix_scan
from eventide.operators.windows import window_start
from eventide.sources.tables import marks as read_marks

JOIN_WINDOW_MS = 3_000


def with_window_end(df: DataFrame, size_ms: int, time_col: str = "timestamp") -> DataFrame:
    return df.withColumn("window_end", window_start(time_col, size_ms) + size_ms)


def window_join(a: DataFrame, b: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Pairs of marks with equal name in the same tumbling window.

    The window is part of the join key, so a hot name is spread over all its
    windows instead of meeting in one task.
    """
    left = with_window_end(a, size_ms).select(
        "window_end", "name", F.col("seq").alias("a_seq"), F.col("timestamp").alias("a_timestamp"))
    right = with_window_end(b, size_ms).select(
        "window_end", "name", F.col("seq").alias("b_seq"), F.col("timestamp").alias("b_timestamp"))
    return left.join(right, ["window_end", "name"]).select(
        "window_end", "name", "a_seq", "b_seq", "a_timestamp", "b_timestamp")


def union_marks(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both streams merged, every row kept."""
    return a.select("seq", "name", "timestamp").unionByName(b.select("seq", "name", "timestamp"))


def connect_swap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each row of either stream mapped to ``(timestamp, name)``, one output per input.

    No rows are matched, so keying by name would only move data: the plan is a
    projection of the union.
    """
    return union_marks(a, b).select("seq", "timestamp", "name")


def latest_enrich(a: DataFrame, b: DataFrame, default: int = 0, **scan) -> DataFrame:
    """Each ``a`` row with the time of the latest ``b`` row to arrive before it.

    An unkeyed as-of lookup on arrival order: a running "last value" over the
    merged streams, computed with the bucketed prefix scan.
    """
    both = (a.select("seq", "name", "timestamp", F.lit(None).cast("long").alias("b_ts"),
                     F.lit(True).alias("is_a"))
            .unionByName(b.select("seq", "name", "timestamp",
                                  F.col("timestamp").alias("b_ts"), F.lit(False).alias("is_a"))))
    s = prefix_scan(both, "seq", [Agg("latest_b", "last", "b_ts")], exclusive=True, **scan)
    return s.where("is_a").select("seq", "name", "timestamp",
                                  F.coalesce("latest_b", F.lit(default)).alias("latest_b_timestamp"))


def broadcast_connect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Make a small per-name summary of ``b`` visible to every partition of ``a``.

    Adaptive execution broadcasts the summary (marks and latest time per name) when its measured
    size allows, and joins it with a shuffle otherwise.  Rows of ``a`` whose name never occurs in ``b`` keep null summaries.
    """
    summary = b.groupBy("name").agg(F.count(F.lit(1)).alias("b_marks"),
                                    F.max("timestamp").alias("b_latest_timestamp"))
    joined = a.select("seq", "name", "timestamp").join(summary, "name", "left")
    return joined.select("seq", "name", "timestamp", "b_marks", "b_latest_timestamp")


def marks_window_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of marks with equal name in the same 3-second window."""
    return window_join(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


def marks_union_job(spark, folder):
    """Both mark streams merged, repeats kept."""
    return union_marks(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


def marks_connect_swap_job(spark, folder):
    """Every mark of either stream as (seq, timestamp, name)."""
    return connect_swap(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


def marks_latest_enrich_job(spark, folder):
    """Each first-stream mark with the time of the latest earlier second-stream mark."""
    return latest_enrich(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


def broadcast_connect_job(spark, folder):
    """First-stream marks with a broadcast per-name summary of the second stream."""
    return broadcast_connect(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


# The same results as DuckDB SQL, an independent check used by the tests, over views named marks_a and marks_b.
MARKS_WINDOW_JOIN_SQL = """
SELECT a."timestamp" - a."timestamp" % 3000 + 3000 AS window_end, a.name,
       a.seq AS a_seq, b.seq AS b_seq, a."timestamp" AS a_timestamp, b."timestamp" AS b_timestamp
FROM marks_a a JOIN marks_b b
  ON a.name = b.name AND a."timestamp" // 3000 = b."timestamp" // 3000
"""

MARKS_UNION_SQL = """
SELECT seq, name, "timestamp" FROM marks_a UNION ALL SELECT seq, name, "timestamp" FROM marks_b
"""

MARKS_CONNECT_SWAP_SQL = """
SELECT seq, "timestamp", name FROM marks_a UNION ALL SELECT seq, "timestamp", name FROM marks_b
"""

MARKS_LATEST_ENRICH_SQL = """
SELECT a.seq, a.name, a."timestamp",
       coalesce((SELECT b."timestamp" FROM marks_b b WHERE b.seq < a.seq ORDER BY b.seq DESC LIMIT 1), 0)
         AS latest_b_timestamp
FROM marks_a a
"""

BROADCAST_CONNECT_SQL = """
SELECT a.seq, a.name, a."timestamp", s.b_marks, s.b_latest_timestamp
FROM marks_a a LEFT JOIN (SELECT name, count(*) AS b_marks, max("timestamp") AS b_latest_timestamp
                          FROM marks_b GROUP BY name) s ON a.name = s.name
"""


def window_join_dropping_late(a: DataFrame, b: DataFrame, size_ms: int = JOIN_WINDOW_MS,
                              delay_ms: int = 1_000, **scan) -> DataFrame:
    """The window join with rows behind the joint watermark left out.

    Before each row (in the shared ``seq`` order) each side's watermark is its
    largest earlier time minus ``delay_ms``; the joint watermark is the smaller
    of the two and exists once both sides have a row.  A row is late when the
    joint watermark reaches its window's last millisecond.  This is the batch
    form of the streaming join.
    """
    both = (a.select("seq", "name", "timestamp", F.lit("a").alias("side"))
            .unionByName(b.select("seq", "name", "timestamp", F.lit("b").alias("side"))))
    s = prefix_scan(both, "seq", [
        Agg("ba", "max", F.when(F.col("side") == "a", F.col("timestamp"))),
        Agg("bb", "max", F.when(F.col("side") == "b", F.col("timestamp")))], exclusive=True, **scan)
    wm = F.least("ba", "bb") - delay_ms
    end = window_start("timestamp", size_ms) + size_ms
    live = s.where(F.col("ba").isNull() | F.col("bb").isNull() | (wm < end - 1))
    return window_join(live.where(F.col("side") == "a").drop("side"),
                       live.where(F.col("side") == "b").drop("side"), size_ms)


def marks_window_join_on_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The window join without marks that arrive behind the joint 1-second watermark."""
    return window_join_dropping_late(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


MARKS_WINDOW_JOIN_ON_TIME_SQL = """
WITH u AS (SELECT seq, name, "timestamp", 'a' AS side FROM marks_a
           UNION ALL SELECT seq, name, "timestamp", 'b' FROM marks_b),
w AS (SELECT *,
        max(CASE WHEN side = 'a' THEN "timestamp" END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ma,
        max(CASE WHEN side = 'b' THEN "timestamp" END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
        "timestamp" - "timestamp" % 3000 + 3000 AS window_end FROM u),
live AS (SELECT * FROM w WHERE ma IS NULL OR mb IS NULL OR least(ma, mb) - 1000 < window_end - 1)
SELECT a.window_end, a.name, a.seq AS a_seq, b.seq AS b_seq, a."timestamp" AS a_timestamp,
       b."timestamp" AS b_timestamp
FROM live a JOIN live b ON a.side = 'a' AND b.side = 'b' AND a.name = b.name
                       AND a.window_end = b.window_end
"""


def window_pair_counts(a: DataFrame, b: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Marks on each side of every window, and how many pairs a join of whole windows would form."""
    both = a.select("timestamp", F.lit(1).alias("a")).unionByName(b.select("timestamp", F.lit(0).alias("a")))
    counts = with_window_end(both, size_ms).groupBy("window_end").agg(
        F.sum("a").alias("a_count"), F.sum(1 - F.col("a")).alias("b_count"))
    return counts.withColumn("pair_count", F.col("a_count") * F.col("b_count"))


def marks_window_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Marks and possible pairs of every 3-second window."""
    return window_pair_counts(read_marks(spark, folder, "a"), read_marks(spark, folder, "b"))


MARKS_WINDOW_PAIR_COUNTS_SQL = """
WITH a AS (SELECT ("timestamp" // 3000 + 1) * 3000 AS window_end, count(*) AS n FROM marks_a GROUP BY 1),
b AS (SELECT ("timestamp" // 3000 + 1) * 3000 AS window_end, count(*) AS n FROM marks_b GROUP BY 1)
SELECT window_end, coalesce(a.n, 0) AS a_count, coalesce(b.n, 0) AS b_count,
       coalesce(a.n, 0) * coalesce(b.n, 0) AS pair_count
FROM a FULL JOIN b USING (window_end)
"""
