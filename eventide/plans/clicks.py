"""Hot items: view counts per item in sliding windows over a click log, and the
top N items of every window.

The click log (``user_id, item_id, category_id, behavior, timestamp``) can be
very large and very skewed (one item may hold a large share of all views).
The plan is

    scan (2 columns, behavior filter pushed to Parquet)
    -> partial count per (item, 5-minute slice)       map-side combine, shuffle
    -> cluster slice counts by item                    at most one row per slice
    -> sums over the last slices, one per window       no shuffle: clustered by item
    -> drop counts that N others surely exceed         a bound per window from slice counts
    -> row_number per window, rank <= N                partial WindowGroupLimit

A hot item only ever contributes one partial count per map task and slice, so
skew never reaches a single reducer.  For large logs :func:`hot_items_pruned`
first drops the slice counts of items that cannot reach any covering window's
top N, so the fan-out touches only the contenders.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import evaluate_once, strict_long
from eventide.operators.ranking import top_n
from eventide.operators.scan import parted
from eventide.operators.windows import slices_to_windows, window_start
from eventide.session import run_folder, written
from eventide.sources.tables import clicks as read_clicks
from eventide.sources.text import numbered_lines

WINDOW_S = 3600
SLIDE_S = 300
TOP_N = 3


def views(clicks: DataFrame, behavior: str = "pv", key: str = "item_id") -> DataFrame:
    """Rows whose behavior is exactly ``behavior`` (no trimming or case folding)."""
    return clicks.where(F.col("behavior") == F.lit(behavior)).select(key, "timestamp")


def parse_click_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed clicks from ``(seq, line)`` text of five fields, and the lines that do not parse.

    All fields but the behavior are whole numbers without spaces; further fields are ignored.
    """
    parts = F.split("line", ",", -1)
    numbers = {"user_id": (1, "long"), "item_id": (2, "long"), "category_id": (3, "int"), "timestamp": (5, "long")}
    typed = evaluate_once(lines.select(
        F.col("seq").alias("line_number"), "line", F.try_element_at(parts, F.lit(4)).alias("behavior"),
        *[strict_long(F.try_element_at(parts, F.lit(k))).try_cast(kind).alias(c) for c, (k, kind) in numbers.items()]))
    valid = F.lit(True)
    for c in numbers:
        valid &= F.col(c).isNotNull()
    return (typed.where(valid).select("line_number", "user_id", "item_id", "category_id", "behavior", "timestamp"),
            typed.where(~valid).select("line_number", "line"))


def load_click_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of click-log text files into a typed table, beside a quarantine of other lines."""
    path = run_folder(spark, "click-log")
    clicks, quarantine = parse_click_lines(numbered_lines(spark, folder))
    clicks.write.parquet(f"{path}/clicks")
    quarantine.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/clicks")


def slice_counts(clicks: DataFrame, slide_s: int = SLIDE_S, behavior: str = "pv", key: str = "item_id") -> DataFrame:
    """Views of every item in every slice of time, of which windows are made: (item_id, slice, n)."""
    return (views(clicks, behavior, key)
            .groupBy(key, window_start("timestamp", slide_s).alias("slice"))
            .agg(F.count(F.lit(1)).alias("n")))


def _slice_counts(clicks: DataFrame, slide_s: int, behavior: str, key: str = "item_id") -> DataFrame:
    # At most one row per slice and item, so clustering by item is free of skew.
    return parted(slice_counts(clicks, slide_s, behavior, key), [key], clicks.count())


def _window_counts(sliced: DataFrame, size_s: int, slide_s: int, key: str) -> DataFrame:
    """Counts of all windows from slice counts, without grouping the windows.

    A slice gives the windows in which it is the last one with views of its item.  So every window
    comes from one row, and a task only sorts its slice counts.
    """
    if size_s % slide_s:
        raise ValueError("slice counts need size to be a multiple of slide")
    own = Window.partitionBy(key).orderBy("slice")
    sums = [F.sum("n").over(own.rangeBetween(k - size_s, 0)) for k in range(slide_s, size_s + 1, slide_s)]
    last = sliced.select(key, "slice", F.lead("slice").over(own).alias("next"), F.array(*sums).alias("sums"))
    end = F.col("slice") + (F.col("k") + 1) * F.lit(slide_s).cast("long")
    return (last.select(key, "slice", "next", F.posexplode("sums").alias("k", "view_count"))
            .where(F.col("next").isNull() | (end <= F.col("next")))
            .select(key, (end * 1000).alias("window_end"), "view_count"))


def item_window_counts(clicks: DataFrame, size_s: int = WINDOW_S, slide_s: int = SLIDE_S,
                       behavior: str = "pv", key: str = "item_id") -> DataFrame:
    """View count of every item (or other ``key``) in every sliding window (window_end in ms)."""
    return _window_counts(_slice_counts(clicks, slide_s, behavior, key), size_s, slide_s, key)


def _least_counts(sliced: DataFrame, n: int, size_s: int, slide_s: int, key: str) -> DataFrame:
    """A count that ``n`` items reach in each window: (window_end, least).

    The items are dealt into groups.  The ``n``-th largest of the groups' best counts in a slice is
    reached by ``n`` items there, and so in every window that covers the slice.
    """
    best = (sliced.groupBy("slice", F.pmod(F.xxhash64(key), F.lit(8 * n)).alias("dealt")).agg(F.max("n").alias("best"))
            .groupBy("slice").agg(F.try_element_at(F.sort_array(F.collect_list("best"), False), F.lit(n)).alias("least")))
    return (slices_to_windows(best.where(F.col("least").isNotNull()), "slice", size_s, slide_s)
            .groupBy((F.col("window_end") * 1000).alias("window_end")).agg(F.max("least").alias("least")))


def rank_items(counts: DataFrame, n: int = TOP_N, key: str = "item_id") -> DataFrame:
    """Top ``n`` keys per window by count, ties broken by the ascending key."""
    ranked = top_n(counts, "window_end", [F.desc("view_count"), F.asc(key)], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"),
                         key, "view_count")


def hot_categories(clicks: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S,
                   slide_s: int = SLIDE_S, behavior: str = "pv") -> DataFrame:
    """Top ``n`` categories by views in every sliding window (views without a category
    are left out)."""
    known = clicks.where(F.col("category_id").isNotNull())
    return hot_items(known, n, size_s, slide_s, behavior, "category_id")


def _window_sums(sliced: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    return (slices_to_windows(sliced, "slice", size_s, slide_s)
            .groupBy("item_id", "window_end").agg(F.sum("n").alias("view_count")))


def hot_items(clicks: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S,
              slide_s: int = SLIDE_S, behavior: str = "pv", key: str = "item_id") -> DataFrame:
    """Top ``n`` most viewed items (or other ``key``) in every sliding window."""
    return rank_windows(_slice_counts(clicks, slide_s, behavior, key), n, size_s, slide_s, key)


def rank_windows(sliced: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S, slide_s: int = SLIDE_S,
                 key: str = "item_id", wanted: Column | None = None) -> DataFrame:
    """Top ``n`` keys of every window, or of those ``wanted`` by their ``window_end``, from slice counts.

    Ranking sorts, so window counts that ``n`` others surely exceed are left out of it.
    """
    least = F.broadcast(_least_counts(sliced, n, size_s, slide_s, key))  # one row a window
    counts = _window_counts(sliced, size_s, slide_s, key)
    if wanted is not None:
        counts = counts.where(wanted)
    counts = counts.join(least, "window_end", "left")
    high = counts.where(F.col("least").isNull() | (F.col("view_count") >= F.col("least")))
    return rank_items(high.select(key, "window_end", "view_count"), n, key)


def hot_items_pruned(clicks: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S,
                     slide_s: int = SLIDE_S, behavior: str = "pv") -> DataFrame:
    """Top ``n`` most viewed items in every sliding window, with exact pruning.

    Most items can never reach a window's top ``n``.  A lower bound ``L(w)`` on
    every window's n-th count comes from the exact window counts of a few
    candidates (the top ``n`` items of each slice).  An (item, slice) count is
    kept only if the item's views within one window length of the slice reach
    the smallest bound among the windows covering that slice.  Any item that truly ranks in a window keeps
    all its slices in that window, so its count there is exact, and items
    with pruned slices are undercounted below the window's n-th count: the
    ranking of what remains equals the ranking of all counts.  The candidate
    and bound tables hold a few rows per slice (bounded by the time span);
    adaptive execution broadcasts them once their measured size is small.
    """
    sliced = _slice_counts(clicks, slide_s, behavior)
    # Views of the item within one window length either side of the slice:
    # at least its count in any window that covers the slice.
    reach = (Window.partitionBy("item_id").orderBy("slice")
             .rangeBetween(-(size_s - slide_s), size_s - slide_s))
    totals = sliced.withColumn("total", F.sum("n").over(reach))
    # candidates: the top n items of every slice, counted exactly per window
    per_slice = top_n(sliced, "slice", [F.desc("n"), F.asc("item_id")], n)
    candidates = per_slice.select("item_id").distinct()
    cand_slices = sliced.join(candidates, "item_id", "left_semi")
    cand_counts = _window_sums(cand_slices, size_s, slide_s)
    nth = (top_n(cand_counts, "window_end", [F.desc("view_count"), F.asc("item_id")], n)
           .groupBy("window_end").agg(F.count(F.lit(1)).alias("k"),
                                      F.min("view_count").alias("nth")))
    bound = nth.select("window_end",
                       F.when(F.col("k") >= n, F.col("nth")).otherwise(F.lit(0)).alias("lb"))
    # the smallest bound among the windows covering each slice
    covering = slices_to_windows(bound.select(
        (F.col("window_end") - size_s).alias("slice0"), "lb"), "slice0", size_s, slide_s)
    slice_bound = covering.select(
        (F.col("window_end") - slide_s).alias("slice"), "lb").groupBy("slice").agg(
        F.min("lb").alias("need"))
    kept = (totals.join(slice_bound, "slice", "left")
            .where(F.col("need").isNull() | (F.col("total") >= F.col("need")))
            .select("item_id", "slice", "n"))
    counts = _window_sums(kept, size_s, slide_s).select(
        "item_id", (F.col("window_end") * 1000).alias("window_end"), "view_count")
    return rank_items(counts, n)


def leaderboard_report(ranked: DataFrame, time_label: str = "time: ",
                       line_format: str = "No%d: item_id=%d views=%d") -> DataFrame:
    """One text block per window: its end time, then one line per rank.

    ``ranked`` holds at most N rows per window, so gathering them per window is
    bounded by N.
    """
    line = F.format_string(line_format, F.col("rank"), F.col("item_id"), F.col("view_count"))
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", line.alias("line")))).alias("lines"))
    header = F.concat(F.lit(time_label),
                      F.date_format(F.timestamp_millis("window_end"), "yyyy-MM-dd HH:mm:ss"))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    return per_window.select("window_end", F.concat_ws("\n", header, body).alias("report"))


def hot_items_report(clicks: DataFrame, n: int = TOP_N, **kw) -> DataFrame:
    return leaderboard_report(hot_items(clicks, n))


REPORT_SEPARATOR = "\n\n"


def write_reports(reports: DataFrame, path: str) -> None:
    """Write one text block per window to a text folder, blocks separated by a blank line."""
    reports.select("report").write.option("lineSep", REPORT_SEPARATOR).text(path)


def read_reports(spark: SparkSession, path: str, time_label: str = "time: ") -> DataFrame:
    """Read report blocks back, recovering each block's window end from its first line."""
    blocks = spark.read.option("lineSep", REPORT_SEPARATOR).text(path)
    blocks = blocks.where(F.length("value") > 0)
    first = F.substring_index("value", "\n", 1)
    stamp = F.substring(first, len(time_label) + 1, 19)
    end = F.unix_millis(F.to_timestamp(stamp, "yyyy-MM-dd HH:mm:ss"))
    return blocks.select(end.alias("window_end"), F.col("value").alias("report"))


# --- approximate top-N --------------------------------------------------------

#: Counts that a task holds before it sums them up and starts anew.
HELD_COUNTS = 2_000_000


def _heavy_hitters(counters: int, held: int = HELD_COUNTS):
    """The most viewed items of each slice in one partition, with their counts there.

    A partition with more than ``held`` different counts is summarised in several parts, so memory
    does not grow with it.  An item that a part leaves out has at most ``rows_in_slice / (counters + 1)`` views in
    it, since ``counters`` others have as many; summed over parts and slices, a count is
    low by less than ``N / (counters + 1)`` for a window of N views, and no window loses all items.
    """
    def top(counts):
        df = counts.rename("n").reset_index()
        df = df.sort_values(["slice", "n", "item_id"], ascending=[True, False, True],
                            kind="mergesort")
        df["pos"] = df.groupby("slice", sort=False).cumcount()
        return df.loc[df["pos"] < counters, ["slice", "item_id", "n"]].astype({"n": "int64"})

    def merged(parts):
        return pd.concat(parts).groupby(level=[0, 1], sort=False).sum()

    def summarize(batches):
        parts, size = [], 0
        for pdf in batches:
            if len(pdf):
                parts.append(pdf.groupby(["slice", "item_id"], sort=False).size())
                size += len(parts[-1])
            if size > held:
                parts = [merged(parts)]
                size = len(parts[0])
                if size > held // 2:
                    yield top(parts[0])
                    parts, size = [], 0
        if parts:
            yield top(merged(parts))
    return summarize


def hot_items_approx(clicks: DataFrame, n: int = TOP_N, size_s: int = WINDOW_S,
                     slide_s: int = SLIDE_S, behavior: str = "pv",
                     max_error: float = 0.0025, counters: int | None = None) -> DataFrame:
    """Approximate top ``n`` per window; counts are low by less than ``max_error * N``.

    ``N`` is a window's number of views.  Each map task keeps only
    ``counters = ceil(1 / max_error)`` items per slice (or the given number),
    so the shuffle carries at most that many rows per (task, slice) however
    many distinct items the log holds; the error is below ``N / (counters + 1)``.
    Reported counts never exceed the exact counts.
    """
    if counters is None:
        counters = int(math.ceil(1.0 / max_error))
    schema = T.StructType([T.StructField("slice", T.LongType()),
                           T.StructField("item_id", T.LongType()),
                           T.StructField("n", T.LongType())])
    pre = views(clicks, behavior).select(
        "item_id", window_start("timestamp", slide_s).alias("slice"))
    summaries = pre.mapInPandas(_heavy_hitters(counters), schema)
    merged = (summaries.groupBy("slice", "item_id").agg(F.sum("n").alias("n"))
              .repartition("item_id"))
    counts = (slices_to_windows(merged, "slice", size_s, slide_s)
              .groupBy("item_id", "window_end").agg(F.sum("n").alias("view_count"))
              .select("item_id", (F.col("window_end") * 1000).alias("window_end"),
                      "view_count"))
    return rank_items(counts, n)


# --- jobs over a folder of tables ------------------------------------------------

def item_window_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """View count of every item in every 60-minute window sliding by 5 minutes."""
    return item_window_counts(read_clicks(spark, folder))


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed items in every 60-minute window sliding by 5 minutes, written as a table."""
    return written(hot_items(read_clicks(spark, folder)), "hot-items")


def hot_items_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One text report per sliding window listing its top 3 items, written to a text folder."""
    path = run_folder(spark, "hot-items-report")
    write_reports(hot_items_report(read_clicks(spark, folder)), path)
    return read_reports(spark, path)


def hot_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 categories by views in every 60-minute window sliding by 5 minutes."""
    return hot_categories(read_clicks(spark, folder))


def hot_items_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top 3 items per sliding window from mergeable heavy-hitter summaries."""
    return hot_items_approx(read_clicks(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named user_behavior.
ITEM_WINDOW_COUNTS_SQL = """
WITH v AS (SELECT item_id, "timestamp" AS t FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (t - (t % 300)) - k * 300 AS ws FROM v, range(0, 12) r(k))
SELECT item_id, CAST((ws + 3600) * 1000 AS BIGINT) AS window_end, count(*) AS view_count
FROM w GROUP BY item_id, ws
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_WINDOW_COUNTS_SQL})
SELECT window_end, CAST(rk AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rk
  FROM c) WHERE rk <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'time: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': item_id=' || item_id || ' views=' || view_count, chr(10)
                  ORDER BY rank) AS report
FROM r GROUP BY window_end
"""

HOT_CATEGORIES_SQL = """
WITH v AS (SELECT category_id, "timestamp" AS t FROM user_behavior
           WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (t - (t % 300)) - k * 300 AS ws FROM v, range(0, 12) r(k)),
c AS (SELECT category_id, CAST((ws + 3600) * 1000 AS BIGINT) AS window_end, count(*) AS view_count
      FROM w GROUP BY category_id, ws)
SELECT window_end, CAST(rk AS INTEGER) AS rank, category_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, category_id) AS rk
  FROM c) WHERE rk <= 3
"""
