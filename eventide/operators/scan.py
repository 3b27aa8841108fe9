"""Distributed running aggregates ("prefix scans") in arrival order.

A running value per row -- a cumulative sum, the largest time seen so far, the
previous reading of a key -- is naturally a window ``rowsBetween(unbounded,
current)``.  Over a whole table, or over one key that holds a large share of the
rows, such a window puts every row of the partition on one task.  This module
splits the order into ranges ("buckets") instead:

1. each row gets a bucket that is monotone in the order: equal-width ranges
   of the first order column, or ranges cut at its approximate quantiles when
   its values are unevenly spread (``balance="quantile"``);
2. each (key, bucket) segment is aggregated with an ordinary, partially
   aggregated ``groupBy`` (one row per segment);
3. the carry-in of every segment -- the aggregate of all earlier buckets of its
   key -- is a window over the small segment table;
4. a window over each segment gives the running value inside it (the one
   shuffle of the full table), and the carry is joined on the same keys.

Only associative aggregates qualify: sum, count, max, min and "last/first
non-null value in order".  A segment holds one bucket's rows of one key, so a
hot key is spread over as many tasks as there are buckets.  When a key can have
more than ``level`` segments, the segment table is itself scanned this way, so
no task ever sees more segments than that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import materialize

KINDS = ("sum", "count", "max", "min", "last", "first")


@dataclass(frozen=True)
class Agg:
    """One running aggregate: ``name = kind(column)`` over the rows so far."""

    name: str
    kind: str
    column: Column | str

    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def bucket_count(n_rows: int, rows_per_bucket: int, min_buckets: int) -> int:
    return int(max(1, math.ceil(n_rows / max(rows_per_bucket, 1)), min_buckets))


def default_parallelism(df: DataFrame) -> int:
    try:
        return int(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return 8


def parted(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = 2_000_000) -> DataFrame:
    """``df`` shuffled by ``keys``, into more partitions than the session's usual number if ``rows`` are many.

    A task that sorts or groups its partition then needs no more memory for a larger table.
    """
    parts = math.ceil(rows / rows_per_task)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)  # adaptive execution may merge these
    return df.repartition(parts, *keys)


def order_bounds(df: DataFrame, column: str) -> tuple:
    """``(min, max, rows)`` of an order column: one small aggregate over one column."""
    stats = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    return stats["lo"], stats["hi"], stats["n"]


def _quantile_buckets(df: DataFrame, column: str, buckets: int, out: str) -> DataFrame:
    """Add bucket index ``out`` from cut points at approximate quantiles of ``column``.

    The cut points (at most ``buckets - 1`` numbers) come from one distributed
    sketch pass; a JVM-side binary search (``Bucketizer``) places each row.
    The index is monotone in the value, as the scan requires.
    """
    from pyspark.ml.feature import Bucketizer
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(column, probs, 1.0 / (4 * buckets))))
    splits = [float("-inf"), *cuts, float("inf")]
    tmp = f"{out}_value"
    placed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{out}_d").transform(
        df.withColumn(tmp, F.col(column).cast("double")))
    return placed.withColumn(out, F.col(f"{out}_d").cast("long")).drop(tmp, f"{out}_d")


def prefix_scan(df: DataFrame, order: list[str] | str, aggs: list[Agg],
                keys: list[str] | str | None = None, exclusive: bool = False,
                rows_per_bucket: int = 2_000_000, min_buckets: int | None = None,
                level: int = 50_000, bounds: tuple | None = None,
                balance: str = "width") -> DataFrame:
    """Add one running-aggregate column per ``Agg`` to every row of ``df``.

    ``order`` lists the columns that order rows within a key; the first must be
    an integral column (it defines the buckets) and together they must be
    unique within a key.  ``exclusive`` aggregates strictly earlier rows only
    (the value "before" the row), otherwise the row itself is included.
    A running ``sum``/``max``/``min``/``last``/``first`` is null while no
    non-null value has been seen; ``count`` starts at 0.

    ``bounds`` may give ``(lo, hi, rows)`` of the first order column, taken
    for instance from the raw table before an expensive parse or filter; any
    range covering the rows is correct, it only shapes the buckets.  With
    ``balance="quantile"`` the buckets are cut at approximate quantiles of the
    first order column instead, so each holds about the same number of rows
    however the values are spread.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = [keys] if isinstance(keys, str) else list(keys or [])
    for a in aggs:
        if a.kind not in KINDS:
            raise ValueError(f"unsupported running aggregate {a.kind!r}")
    o0 = order[0]
    if min_buckets is None:
        min_buckets = default_parallelism(df)

    if bounds is None:
        bounds = order_bounds(df, o0)
    lo, hi, n = bounds
    if n == 0 or lo is None:
        lo, hi = 0, 0
    buckets = bucket_count(n, rows_per_bucket, min_buckets)
    width = max(1, math.ceil((int(hi) - int(lo) + 1) / buckets))

    bkt = "__bucket"
    val = {a.name: f"__v_{a.name}" for a in aggs}
    carry = {a.name: f"__c_{a.name}" for a in aggs}
    ord_struct = F.struct(*[F.col(c) for c in order])

    # Segment keys: each key as a non-null value plus a null flag, so that null
    # keys form their own group and the window and the carry join can use the
    # same plain equality keys (and so the same partitioning).
    seg_cols, seg_exprs_keys = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        filler = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0)
        seg_exprs_keys += [F.coalesce(F.col(k), filler.cast(dtype)).alias(f"__kf{i}"),
                           F.col(k).isNull().alias(f"__kn{i}")]
        seg_cols += [f"__kf{i}", f"__kn{i}"]

    if balance == "quantile" and buckets > 1:
        placed = _quantile_buckets(df, o0, buckets, bkt)
    else:
        placed = df.withColumn(bkt, F.expr(f"({o0} - {int(lo)}L) div {int(width)}L"))
    base = placed.select(*[F.col(c) for c in df.columns], *seg_exprs_keys, F.col(bkt),
                         *[a.col().alias(val[a.name]) for a in aggs])

    # 2. one row per (key, bucket) segment
    seg_exprs = []
    for a in aggs:
        v = F.col(val[a.name])
        if a.kind == "sum":
            e = F.sum(v)
        elif a.kind == "count":
            e = F.count(v)
        elif a.kind == "max":
            e = F.max(v)
        elif a.kind == "min":
            e = F.min(v)
        elif a.kind == "last":
            e = F.max_by(v, F.when(v.isNotNull(), ord_struct))
        else:
            e = F.min_by(v, F.when(v.isNotNull(), ord_struct))
        seg_exprs.append(e.alias(val[a.name]))
    seg = base.groupBy(*seg_cols, bkt).agg(*seg_exprs)

    # 3. carry-in: aggregate of all earlier buckets of the same key
    wseg = Window.partitionBy(*seg_cols).orderBy(bkt).rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = []
    for a in aggs:
        v = F.col(val[a.name])
        if a.kind in ("sum", "count"):
            e = F.sum(v).over(wseg)
        elif a.kind == "max":
            e = F.max(v).over(wseg)
        elif a.kind == "min":
            e = F.min(v).over(wseg)
        elif a.kind == "last":
            e = F.last(v, ignorenulls=True).over(wseg)
        else:
            e = F.first(v, ignorenulls=True).over(wseg)
        carry_exprs.append(e.alias(carry[a.name]))
    if buckets <= level:
        carry_df = seg.select(*seg_cols, bkt, *carry_exprs)
    else:
        plain = [f"key{i}" for i in range(len(seg_cols))]
        upper = materialize(seg.toDF(*plain, "bucket", *val.values()))
        parts = [Agg(carry[a.name], "sum" if a.kind == "count" else a.kind, val[a.name]) for a in aggs]
        carry_df = (prefix_scan(upper, "bucket", parts, keys=plain, exclusive=True, rows_per_bucket=level,
                                min_buckets=1, level=level, bounds=(0, buckets - 1, buckets))
                    .select(*plain, "bucket", *carry.values()).toDF(*seg_cols, bkt, *carry.values()))

    # 4. running value inside each segment: the only shuffle of the full table
    end = -1 if exclusive else 0
    wrow = (Window.partitionBy(*seg_cols, bkt).orderBy(*[F.col(c) for c in order])
            .rowsBetween(Window.unboundedPreceding, end))
    inner = {}
    for a in aggs:
        v = F.col(val[a.name])
        if a.kind == "sum":
            e = F.sum(v).over(wrow)
        elif a.kind == "count":
            e = F.count(v).over(wrow)
        elif a.kind == "max":
            e = F.max(v).over(wrow)
        elif a.kind == "min":
            e = F.min(v).over(wrow)
        elif a.kind == "last":
            e = F.last(v, ignorenulls=True).over(wrow)
        else:
            e = F.first(v, ignorenulls=True).over(wrow)
        inner[a.name] = f"__i_{a.name}"
        base = base.withColumn(inner[a.name], e)

    # 5. join the carry on the segment keys; rows are already clustered by them
    joined = base.join(carry_df, on=[*seg_cols, bkt], how="left")

    outs = []
    for a in aggs:
        i, c = F.col(inner[a.name]), F.col(carry[a.name])
        if a.kind == "sum":
            e = F.when(c.isNull() & i.isNull(), F.lit(None)).otherwise(
                F.coalesce(c, F.lit(0)) + F.coalesce(i, F.lit(0)))
        elif a.kind == "count":
            e = F.coalesce(c, F.lit(0)) + i
        elif a.kind == "max":
            e = F.greatest(c, i)
        elif a.kind == "min":
            e = F.least(c, i)
        elif a.kind == "last":
            e = F.coalesce(i, c)
        else:
            e = F.coalesce(c, i)
        outs.append(e.alias(a.name))
    return joined.select(*[F.col(c) for c in df.columns], *outs)
