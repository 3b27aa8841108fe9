"""Category sales totals: running per category, running grand total, the map of
all running totals after every sale, and final totals.

Arrival order is the ``seq`` column.  Running values use the bucketed prefix
scan, so a category holding a third of all sales is still split across tasks.
Rows with a null quantity neither produce output nor add to any total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, order_bounds, prefix_scan
from eventide.sources.tables import category_sales as read_sales

#: Map entries that a task gathers before it hands them on.
MAP_ENTRIES = 1_000_000


def counted(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("quantity").isNotNull())
            .select("seq", "category", F.col("quantity").cast("long").alias("quantity")))


def category_running_sum(sales: DataFrame, **scan) -> DataFrame:
    """Cumulative quantity of the row's category after every counted sale."""
    out = prefix_scan(counted(sales), "seq", [Agg("running_quantity", "sum", "quantity")],
                      keys="category", **scan)
    return out.select("seq", "category", "running_quantity")


def category_running_grand_total(sales: DataFrame, **scan) -> DataFrame:
    """Total quantity over all categories after every counted sale."""
    out = prefix_scan(counted(sales), "seq", [Agg("grand_total", "sum", "quantity")], **scan)
    return out.select("seq", "grand_total")


def category_final_totals(sales: DataFrame) -> DataFrame:
    """Final total quantity and number of counted sales per category."""
    return sales.groupBy("category").agg(
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long"))
        .alias("total_quantity"),
        F.count("quantity").alias("sale_count"))


def _snapshots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit the map of totals after each sale of rows (bucket, seq, category, total).

    A bucket begins with rows without ``seq``, the totals that earlier buckets leave.
    """
    current, totals = None, {}
    seqs, ends, keys, values = [], [0], [], []

    def batch() -> pa.RecordBatch:
        maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), maps], ["seq", "totals"])

    for part in batches:
        for bucket, seq, category, total in zip(*(column.to_pylist() for column in part.columns)):
            if bucket != current:
                current, totals = bucket, {}
            totals[category] = total
            if seq is not None:
                seqs.append(seq)
                keys.extend(totals)
                values.extend(totals.values())
                ends.append(len(keys))
                if len(keys) > MAP_ENTRIES:
                    yield batch()
                    seqs, ends, keys, values = [], [0], [], []
    yield batch()


def category_totals_snapshot(sales: DataFrame, rows_per_bucket: int = 100_000, **scan) -> DataFrame:
    """After every counted sale, the map of every category's running total so far.

    The output holds one map entry per category seen so far on every row, so its size is rows x
    categories.  Running totals come from a prefix scan; sales are then cut into buckets by arrival,
    and each bucket starts from the totals that the earlier ones leave.
    """
    lo, hi, n = order_bounds(sales, "seq")
    count = max(1, -(-n // rows_per_bucket))
    width = ((hi or 0) - (lo or 0)) // count + 1
    rows = category_running_sum(sales, **scan).select(
        F.expr(f"(seq - {lo or 0}L) div {width}L").alias("bucket"), "seq", "category", F.col("running_quantity").alias("total"))
    # A category's total at the end of a bucket holds up to its next bucket with a sale.
    following = F.lead("bucket", 1, count - 1).over(Window.partitionBy("category").orderBy("bucket"))
    left = (rows.groupBy("category", "bucket").agg(F.max_by("total", "seq").alias("total")).withColumn("upto", following)
            .where("bucket < upto").select(F.explode(F.sequence(F.col("bucket") + 1, F.col("upto"))).alias("bucket"),
                                           F.lit(None).cast("long").alias("seq"), "category", "total"))
    return (left.unionByName(rows).repartition("bucket").sortWithinPartitions("bucket", F.asc_nulls_first("seq"))
            .mapInArrow(_snapshots, "seq long, totals map<string, long>"))


def category_running_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative quantity of each category after every counted sale."""
    return category_running_sum(read_sales(spark, folder))


def category_running_grand_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity over all categories after every counted sale."""
    return category_running_grand_total(read_sales(spark, folder))


def category_final_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final total quantity and number of counted sales per category."""
    return category_final_totals(read_sales(spark, folder))


def category_totals_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """After every counted sale, the map of all categories' running totals."""
    return category_totals_snapshot(read_sales(spark, folder))


# The same results as DuckDB SQL, an independent check used by the tests, over a view named category_sales.
CATEGORY_RUNNING_SUM_SQL = """
SELECT seq, category,
       CAST(sum(quantity) OVER (PARTITION BY category ORDER BY seq) AS BIGINT) AS running_quantity
FROM category_sales WHERE quantity IS NOT NULL
"""

CATEGORY_RUNNING_GRAND_TOTAL_SQL = """
SELECT seq, CAST(sum(quantity) OVER (ORDER BY seq) AS BIGINT) AS grand_total
FROM category_sales WHERE quantity IS NOT NULL
"""

CATEGORY_FINAL_TOTALS_SQL = """
SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(quantity) AS sale_count
FROM category_sales GROUP BY category
"""

CATEGORY_TOTALS_SNAPSHOT_SQL = """
WITH c AS (SELECT seq, category, quantity FROM category_sales WHERE quantity IS NOT NULL),
r AS (SELECT seq, category,
             CAST(sum(quantity) OVER (PARTITION BY category ORDER BY seq) AS BIGINT) AS rs FROM c),
k AS (SELECT DISTINCT category FROM c),
g AS (SELECT c.seq, k.category FROM c CROSS JOIN k),
a AS (SELECT g.seq, g.category, r.rs FROM g ASOF JOIN r
      ON g.category = r.category AND g.seq >= r.seq)
SELECT seq, map_from_entries(list({'key': category, 'value': rs} ORDER BY category)) AS totals
FROM a GROUP BY seq
"""
