"""Mix sources to target weights by budgets that flow down a tree of domains, languages and sources.

A node splits its token budget over its children by weight.  A child whose documents cannot use
up its share passes the rest to its siblings; only what a whole subtree cannot use goes further
up.  This comes from one rule applied from the root down: fill the children in proportion to
their weights until each has reached its own capacity or the budget is spent.

A leaf's budget may exceed its tokens: documents are then repeated in whole epochs, and the last
epoch ends after a prefix of the leaf's documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import materialize

LEVELS = ("domain", "lang", "source")
BUCKET_BITS = 10


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    own = {p: float(w) for p, w in weights.items() if len(p) == len(path)}
    out = F.lit(1.0)
    for values, weight in own.items():
        same = F.lit(True)
        for name, value in zip(path, values):
            same = same & (F.col(name) == value)
        out = F.when(same, weight).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[tuple[str, ...], float],
                 levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Add ``budget``, a share of the root's budget, to ``leaves(*levels, capacity)``."""
    nodes = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        up = path[:-1]
        fill = F.col("capacity") / F.col("weight")
        order = Window.partitionBy(*up).orderBy(fill, path[-1])
        before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = (F.col("budget") - F.coalesce(before, F.lit(0.0))) / after
        own = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn(
            "weight", _weight(path, weights)).where("weight > 0")
        own = own.join(nodes, up) if up else own.withColumn("budget", F.lit(float(budget)))
        nodes = (own.withColumn("level", F.when(fill > level, level))
                 .withColumn("level", F.first("level", ignorenulls=True).over(
                     order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
                 .select(*path, F.coalesce(F.least("capacity", F.col("weight") * F.col("level")), "capacity")
                         .alias("budget")))
    return leaves.join(nodes, list(levels))


def mix(docs: DataFrame, weights: dict[tuple[str, ...], float] | None = None, share: float = 1.0,
        max_epochs: int = 4, seed: int = 0, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Choose ``docs(doc_id, tokens, *levels)`` so that the tree's leaves get their budgets.

    ``weights`` maps a path in the tree, such as ``("web",)`` or ``("web", "en")``, to its weight
    among its siblings; others have weight 1, and 0 leaves a subtree out.  The whole budget is
    ``share`` of all tokens.  No document is used more than ``max_epochs`` times.

    Returns the rows of ``docs`` with ``epoch`` (from 1), once for each use.  A leaf never exceeds
    its budget.  Null levels form the branch "unknown"; null or negative token counts are 0, and
    documents without tokens come along with those round them.
    """
    named = {name: F.coalesce(F.col(name).cast("string"), F.lit("unknown")) for name in levels}
    hashed = F.xxhash64(F.col("doc_id"), F.lit(seed))
    bucket = F.shiftrightunsigned(hashed, 64 - BUCKET_BITS)
    size = F.greatest(F.coalesce(F.col("tokens").cast("long"), F.lit(0)), F.lit(0))
    rows = docs.select(*[c.alias(name) for name, c in named.items()], F.coalesce("doc_id", F.lit(0)).alias("id"),
                       bucket.alias("bucket"), hashed.alias("hash"), size.alias("tokens"))
    rows = materialize(rows)
    parts = materialize(rows.groupBy(*levels, "bucket").agg(F.sum("tokens").alias("part")))
    leaves = parts.groupBy(*levels).agg(F.sum("part").alias("tokens")).withColumn(
        "capacity", F.col("tokens") * max_epochs)
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, total * share, weights or {}, levels).select(
        *levels, F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
        .otherwise(0).cast("int").alias("whole"), "budget", F.col("tokens").alias("all"))
    budgets = budgets.withColumn("rest", F.col("budget") - F.col("whole") * F.col("all"))
    # The prefix ends in the first bucket that does not fit; only its rows are put in order.
    upto = Window.partitionBy(*levels).orderBy("bucket")
    ends = (parts.withColumn("upto", F.sum("part").over(upto)).join(budgets, list(levels))
            .groupBy(*levels, "whole", "rest").agg(
                F.min(F.when(F.col("upto") > F.col("rest"), F.struct("bucket", (F.col("upto") - F.col("part"))
                                                                     .alias("before")))).alias("end")))
    ends = materialize(ends)
    inside = Window.partitionBy(*levels).orderBy("hash", "id").rangeBetween(Window.unboundedPreceding, 0)
    last = (rows.join(ends.select(*levels, "rest", "end.*"), [*levels, "bucket"])
            .withColumn("upto", F.col("before") + F.sum("tokens").over(inside)).where("upto <= rest")
            .groupBy(*levels).agg(F.max(F.struct("hash", "id")).alias("last")))
    cuts = ends.join(last, list(levels), "left").select(
        *[F.col(name).alias(f"_{name}") for name in levels], F.col("whole").alias("_whole"),
        F.col("end.bucket").alias("_end"), F.col("last").alias("_last"))
    same = [named[name] == F.col(f"_{name}") for name in levels]
    own = F.struct(hashed.alias("hash"), F.coalesce("doc_id", F.lit(0)).alias("id"))
    taken = F.col("_end").isNotNull() & ((bucket < F.col("_end")) | (bucket == F.col("_end"))
                                         & F.coalesce(own <= F.col("_last"), F.lit(False)))
    uses = F.least(F.col("_whole") + taken.cast("int"), F.lit(max_epochs))
    return (docs.join(cuts, same).withColumn("_uses", uses).where("_uses > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_uses"))).alias("epoch")))


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with their number of words as ``tokens`` and their length class as ``domain``."""
    return docs.withColumn("tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))).withColumn(
        "domain", F.when(F.col("tokens") < 200, "short").otherwise("long"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that short and long texts weigh 1 to 3, and languages and sources equally."""
    docs = with_domain(spark.read.parquet(f"{folder}/documents.parquet")).drop("text", "n_chars")
    return mix(docs, {("short",): 1, ("long",): 3})
