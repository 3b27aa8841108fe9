"""Watermarks and lateness for ordered event tables.

The watermark before a row is the largest event time among *earlier* rows (in
arrival order, shared by all keys) minus a delay; the first row has none.  For
a row's window ``[start, end)`` let ``last = end - 1 unit`` and ``L`` the allowed
lateness.  The row is

* ``on_time``     when there is no watermark or ``wm < last``  -- accumulated;
* ``correction``  when ``last <= wm < last + L``               -- accumulated and re-emitted;
* ``late``        when ``wm >= last + L``                      -- not accumulated.

The running maximum is a bucketed prefix scan over the whole table, so no
single task sees every row.  A window fires at the first row after which the
watermark reaches ``last``; because the running maximum only grows, that row is
the smallest ``seq`` among rows with ``time >= last + delay``, which
:func:`first_reaching` finds with a second scan over the distinct times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, prefix_scan

ON_TIME, CORRECTION, LATE = "on_time", "correction", "late"


def with_watermark(df: DataFrame, time_col: str, delay, order: str = "seq",
                   name: str = "wm", inclusive_max: str | None = None, **scan) -> DataFrame:
    """Add ``name`` = (max ``time_col`` of earlier rows) - ``delay``.

    ``delay`` is a number for integral times or a Column/interval for
    timestamps.  With ``inclusive_max`` the running maximum including the row
    itself is added under that name as well.
    """
    aggs = [Agg("__max_before", "max", F.col(time_col))]
    out = prefix_scan(df, order, aggs, exclusive=True, **scan)
    d = delay if isinstance(delay, Column) else F.lit(delay)
    out = out.withColumn(name, F.col("__max_before") - d)
    if inclusive_max:
        out = out.withColumn(inclusive_max, F.greatest(F.col("__max_before"), F.col(time_col)))
    return out.drop("__max_before")


def classify(wm: Column, last: Column, lateness=0) -> Column:
    """The lateness class of a row-window pair."""
    lat = lateness if isinstance(lateness, Column) else F.lit(lateness)
    return (F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
            .when(wm < last + lat, F.lit(CORRECTION))
            .otherwise(F.lit(LATE)))


def first_reaching(rows: DataFrame, time_col: str, thresholds: DataFrame,
                   threshold_col: str, order: str = "seq", **scan) -> DataFrame:
    """For every distinct threshold x: the smallest ``order`` among rows with time >= x.

    Returns ``(threshold_col, fire_seq)``; ``fire_seq`` is null when no row
    reaches the threshold.  Works on one row per distinct time plus one per
    threshold, scanned in descending time order.  Buckets are cut at quantiles,
    so a single far-off time does not crowd all others into one of them.
    """
    per_time = rows.groupBy(F.col(time_col).alias("__t")).agg(F.min(order).alias("__s"))
    queries = thresholds.select(F.col(threshold_col).alias("__t")).distinct()
    both = (per_time.select("__t", "__s", F.lit(0).alias("__kind"))
            .unionByName(queries.select("__t", F.lit(None).cast("long").alias("__s"),
                                        F.lit(1).alias("__kind")))
            .withColumn("__neg", -F.col("__t")))
    scanned = prefix_scan(both, ["__neg", "__kind"], [Agg("fire_seq", "min", "__s")],
                          **{"balance": "quantile", **scan})
    return scanned.where(F.col("__kind") == 1).select(
        F.col("__t").alias(threshold_col), "fire_seq")
