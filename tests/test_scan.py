"""The bucketed prefix scan agrees with a one-task brute force, whatever the bucketing."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators import scan
from eventide.operators.scan import Agg, prefix_scan

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=40)


def brute(rows, exclusive):
    out = {}
    state = {}
    for seq, (k, v) in enumerate(rows):
        s = state.setdefault(k, {"sum": None, "count": 0, "max": None, "last": None, "first": None})
        before = dict(s)
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["count"] += 1
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["last"] = v
            s["first"] = v if s["first"] is None else s["first"]
        out[seq * 7 + 3] = before if exclusive else dict(s)
    return out


@settings(max_examples=6, deadline=None)
@given(rows=ROWS, exclusive=st.booleans(), buckets=st.integers(1, 9),
       balance=st.sampled_from(["width", "quantile"]), level=st.sampled_from([3, 50_000]))
def test_keyed_scan_matches_brute_force(spark, rows, exclusive, buckets, balance, level):
    data = [(seq * 7 + 3, k, v) for seq, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(pd.DataFrame(data, columns=["seq", "k", "v"]).astype({"v": "Int64"}),
                               "seq long, k string, v long")
    aggs = [Agg(n, n, F.col("v")) for n in ("sum", "count", "max", "last", "first")]
    got = {r.seq: r for r in prefix_scan(df, "seq", aggs, keys="k", exclusive=exclusive,
                                         min_buckets=buckets, rows_per_bucket=3,
                                         balance=balance, level=level).collect()}
    want = brute(rows, exclusive)
    for seq, w in want.items():
        g = got[seq]
        assert (g["sum"], g["count"], g["max"], g["last"], g["first"]) == (
            w["sum"], w["count"], w["max"], w["last"], w["first"])


def test_unkeyed_scan_survives_repartitioning(spark, small):
    from eventide.plans.sales import category_running_grand_total
    from eventide.sources.tables import category_sales
    sales = category_sales(spark, small)
    a = category_running_grand_total(sales, min_buckets=1)
    b = category_running_grand_total(sales.repartition(13), min_buckets=37, rows_per_bucket=100)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_segments_are_scanned_in_levels(spark):
    """With two segments to a task, 40 buckets take several levels and give the same sums."""
    df = spark.range(400).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"))
    aggs = [Agg("s", "sum", "v"), Agg("n", "count", "v")]
    got = prefix_scan(df, "seq", aggs, min_buckets=40, level=2).orderBy("seq").collect()
    total = 0
    for row in got:
        total += row.v
        assert (row.s, row.n) == (total, row.seq + 1)
    assert len(got) == 400


def test_only_segments_share_one_task(spark):
    """Rows are dealt by bucket; the only single partition is that of the segment totals."""
    df = spark.range(400).select(F.col("id").alias("seq"), (F.col("id") % 7).alias("v"))
    plan = prefix_scan(df, "seq", [Agg("s", "sum", "v")], min_buckets=40)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("SinglePartition") == 1
    single = plan[plan.index("SinglePartition"):].splitlines()[1]
    assert "HashAggregate" in single and "hashpartitioning(__bucket" in plan


def test_quantile_buckets_on_clustered_order(spark):
    """Order values bunched at one end still give equal results with both bucketings."""
    rows = [(i if i < 995 else 10**12 + i, "k" if i % 3 else "h", i % 11) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    aggs = [Agg("s", "sum", F.col("v")), Agg("m", "max", F.col("v"))]
    a = prefix_scan(df, "seq", aggs, keys="k", min_buckets=10, balance="width")
    b = prefix_scan(df, "seq", aggs, keys="k", min_buckets=10, balance="quantile")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_large_tables_are_dealt_into_more_partitions(spark):
    rows = spark.range(400)
    assert scan.parted(rows, ["id"], 400, rows_per_task=20).rdd.getNumPartitions() == 20
    plan = scan.parted(rows, ["id"], 400)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [id" in plan
