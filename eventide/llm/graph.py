"""Connected components of a link table, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

#: Elements are counted in 2 to the power of this many slots, a table that every task can hold.
SLOT_BITS = 18


def _stamp(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Distributed union-find: the component of every id in ``links(a, b)``.

    Returns one row (id, component) for each linked id; ``component`` is the smallest id it can
    reach.  Links are undirected; repeats, self links and nulls change nothing.  Each round hangs
    an id's larger neighbours, then its smaller ones, under the smallest id around it, so the
    number of rounds grows with the logarithm of a component's size.  Rounds are written to the
    session's checkpoint folder.
    """
    edges = materialize(links.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = _stamp(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                              F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = materialize(small.where("a <> b").distinct())
        now = _stamp(edges)
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets(bucket, id, ...)`` that hold more than one id, with the smallest as ``pivot``."""
    own = Window.partitionBy("bucket")
    return materialize(buckets.select("*", F.min("id").over(own).alias("pivot"), F.max("id").over(own).alias("last"))
                       .where("pivot < last").drop("last"))


def similar_components(shared: DataFrame, verify, need) -> DataFrame:
    """Components of the ids that ``verify`` links, from buckets that hold candidates together.

    ``shared``, from ``shared_buckets``, has one row (bucket, id, size, pivot) for each bucket of an
    id.  ``need(size, low, high)`` is the number of buckets that an id of this size must share with
    one of a size between ``low`` and ``high`` if they are linked, or null if no such id can be.
    ``verify`` takes pairs (a, b) and returns those that are linked.

    A bucket of near copies holds far too many pairs, so links are found in two steps.  First
    every id is compared with the smallest id of its buckets, which joins ids into groups.  Then
    the buckets are turned into a table of groups, in which a group has each bucket of any member
    once; the buckets an id shares with a whole group bound what it shares with a member, and only
    groups that reach the number needed are opened and compared member by member.  Pairs inside a
    group need no comparison: they are connected already.

    Returns (id, component) for every id with a link.
    """
    both = Window.partitionBy("bucket")
    size = F.col("size")
    near = materialize(shared.where("id <> pivot").groupBy("id", "size", "pivot").count()
                       .where(F.col("count") >= need(size, size, size))
                       .select(F.col("pivot").alias("a"), F.col("id").alias("b")))
    links = materialize(verify(near))
    groups = components(links)
    grouped = materialize(shared.drop("pivot").join(groups, "id", "left").select(
        "bucket", "id", "size", F.coalesce("component", "id").alias("group")))
    member = grouped.select(F.col("group").alias("other"), F.col("id").alias("b"), F.col("size").alias("b_size")).distinct()
    sizes = member.groupBy("other").agg(F.min("b_size").alias("low"), F.max("b_size").alias("high"))
    matrix = (grouped.select("bucket", "group").distinct()
              .select("*", F.min("group").over(both).alias("least"), F.max("group").over(both).alias("most"))
              .where("least < most").select("bucket", F.col("group").alias("other")))
    opened = (grouped.join(matrix, "bucket").where("group > other").groupBy("id", "size", "other").count()
              .join(sizes, "other").where(F.col("count") >= need(size, F.col("low"), F.col("high"))))
    pairs = (opened.join(member, "other")
             .where(F.col("count") >= need(size, F.col("b_size"), F.col("b_size")))
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    pairs = materialize(pairs.join(near, ["a", "b"], "left_anti"))
    if pairs.isEmpty():
        return groups
    return components(links.union(materialize(verify(pairs))))


def needed(percent: int, matches: int):
    """How many listed elements linked sets share at least, by their sizes.

    A set of n lists its first n - ceil(t n) + ``matches`` elements in an order common to all sets.
    Sets of n and m with a Jaccard similarity of t share t / (1 + t) (n + m) elements or more.
    Those that are not in both lists lie behind the list of one of them, where ceil(t n) -
    ``matches`` elements remain.  Over a range of sizes the bound is lowest at one of the ends, or
    by rounding one less between them.
    """
    t = percent / 100

    def need(size: Column, low: Column, high: Column) -> Column:
        def bound(other: Column) -> Column:
            rest = F.greatest(F.ceil(size * t), F.ceil(other * t)) - matches
            return F.ceil((size + other) * (t / (1 + t)) - 1e-6) - F.greatest(rest, F.lit(0))
        low, high = F.greatest(low, F.ceil(size * t - 1e-6)), F.least(high, F.floor(size / t + 1e-6))
        least = F.least(bound(low), bound(high)) - F.when(low < high, 1).otherwise(0)
        return F.when(low <= high, F.greatest(least, F.lit(1)))

    return need


def bucket_components(buckets: DataFrame, values, pieces, percent: int, matches: int = 3) -> DataFrame:
    """Components of the ids that share a bucket of ``buckets(bucket, id)`` and have similar sets.

    ``values`` takes a table of ids and returns (id, value); ``pieces`` turns a value into its set,
    an array of distinct elements.  Values are stored and moved, as they are smaller than their
    sets.  Ids are linked at a Jaccard similarity of ``percent`` / 100.

    First every id is compared with the smallest one of its buckets.  A bucket that then still
    holds several groups, such as lines of one template, is split by rare elements: every id lists
    those of its elements that the fewest others in such buckets have, counted by slots of a hash, and
    linked ids have some of them in common (see ``needed``).  So no link is lost, and groups that only share what
    the whole bucket shares are not compared.

    Returns (id, component) for every id with a link.
    """
    shared = shared_buckets(buckets)
    held_values = materialize(values(shared.select("id").distinct()))

    def similar(both: Column) -> Column:
        same = F.size(F.array_intersect(both["x"], both["y"]))
        return 100 * same >= percent * (F.size(both["x"]) + F.size(both["y"]) - same)

    def verify(pairs: DataFrame) -> DataFrame:
        left = held_values.select(F.col("id").alias("a"), F.col("value").alias("x"))
        right = held_values.select(F.col("id").alias("b"), F.col("value").alias("y"))
        both = F.struct(pieces(F.col("x")).alias("x"), pieces(F.col("y")).alias("y"))
        # Inside the array, each set is made once.
        return pairs.join(right, "b").join(left, "a").where(F.exists(F.array(both), similar)).select("a", "b")

    links = materialize(verify(shared.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"))
                               .distinct()))
    groups = components(links)
    # Ids that share a bucket share its smallest id, and near copies share many buckets with one smallest id.
    shared = materialize(shared.select(F.col("pivot").alias("bucket"), "id").distinct())
    mixed = (shared.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("n > 2 and low < high").select("bucket"))
    held = materialize(shared.select("bucket", "id").join(mixed, "bucket"))
    if held.isEmpty():
        return groups
    # From here on everything about an id stays in its partition; only counts and lists are moved.
    cells = (held_values.join(held.select("id").distinct(), "id").repartition("id")
             .select("id", F.explode(pieces(F.col("value"))).alias("piece")).select("id", F.xxhash64("piece").alias("piece"))
             .withColumn("slot", F.shiftrightunsigned("piece", 64 - SLOT_BITS)))
    rare = cells.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("all").alias("size")
    length = (F.col("size") - F.ceil(F.col("size") * percent / 100 - 1e-6) + matches).cast("int")
    listed = (cells.join(F.broadcast(rare), "slot").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("all"))
              .select("id", size, "all").select("id", "size", F.slice("all", F.lit(1), length).alias("listed")))
    parts = held.join(listed, "id").select("bucket", "id", "size", F.explode("listed.piece").alias("piece"))
    found = similar_components(shared_buckets(parts.select(F.xxhash64("bucket", "piece").alias("bucket"), "id", "size")),
                               verify, needed(percent, matches))
    return components(links.union(found.select(F.col("component").alias("a"), F.col("id").alias("b"))))
