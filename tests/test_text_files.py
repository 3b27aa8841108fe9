"""Numbered lines of text folders, and the click log loaded from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans import clicks
from eventide.sources.text import line_stream, numbered_lines, split_numbers


def test_numbers_follow_files_and_blocks(spark, tmp_path):
    want, rows = [], [f"line {k} " + "x" * (k % 37) for k in range(5000)]
    rows[7] = rows[4999] = ""
    for name, part in (("b", rows[3000:4000]), ("a", rows[:3000]), ("c", []), ("d", rows[4000:])):
        (tmp_path / f"{name}.txt").write_text("".join(x + "\n" for x in part))
        want = rows
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # many blocks a file
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        lines = numbered_lines(spark, str(tmp_path))
        got = lines.orderBy("seq").collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert [r.seq for r in got] == list(range(1, 5001))
    assert [r.line for r in got] == want


def test_click_log(spark, tmp_path):
    # Made-up lines for the test, most of them damaged.
    lines = ["1,2,3,pv,4", "1,2,3,,4", "1,2,,pv,4", "+1,-2,3, PV ,4,more,", "1, 2,3,pv,4", "1,2,3,pv", "",
             "1,2,3000000000,pv,4", "1,2.0,3,pv,4", "99999999999999999999,2,3,pv,4", "1,2,3,pv,4"]
    (tmp_path / "1.csv").write_text("\n".join(lines[:4]) + "\n")
    (tmp_path / "2.csv").write_text("\n".join(lines[4:]))
    good, bad = clicks.parse_click_lines(numbered_lines(spark, str(tmp_path)))
    assert sorted(map(tuple, good.collect())) == [
        (1, 1, 2, 3, "pv", 4), (2, 1, 2, 3, "", 4), (4, 1, -2, 3, " PV ", 4), (11, 1, 2, 3, "pv", 4)]
    assert sorted(map(tuple, bad.collect())) == [(k, lines[k - 1]) for k in (3, 5, 6, 7, 8, 9, 10)]
    assert clicks.load_click_log(spark, str(tmp_path)).count() == 4


def test_arriving_lines_keep_their_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.txt").write_text("5\ta\tb\n7\n9\t\n")
    stream = split_numbers(line_stream(spark, str(tmp_path / "in")))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination(60)
    got = spark.read.parquet(str(tmp_path / "out")).orderBy(F.col("seq"))
    assert [tuple(r) for r in got.collect()] == [(5, "a\tb"), (7, None), (9, "")]


def test_numbering_moves_no_lines(spark, tmp_path):
    (tmp_path / "1.txt").write_text("a\nb\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = numbered_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
