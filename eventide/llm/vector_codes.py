"""Compress vectors to short codes: each part of a vector becomes the number of its nearest entry.

Vectors are turned into integers and cut into equal parts.  Every part position has a codebook,
which starts as the parts of the first vectors and is moved to the means of the parts assigned to
its entries for some rounds.  Everything is exact integer arithmetic, so the codes do not depend on
how the rows are spread over tasks.

The nearest entry is found in a GNAT (geometric near-neighbour access tree) over the codebook.  A
node holds split entries; every other entry belongs to the nearest of them.  For each split entry
and each group the node knows the smallest and largest distance, so by the triangle inequality one
distance can rule out whole groups.  Distances are rounded so that only groups that are certainly
farther than the best entry so far go; an equally near entry with a lower number is always seen.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.trees import tree_sum
from eventide.session import materialize

SCALE = 1024
#: Relative slack of rounded distances, far above the error of the operations on them.
SLACK = 1e-12


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of integer points and entries, exact, as float64 or int64.

    Sums below 2**53 are exact as floats, whose matrix products are faster.
    """
    largest = max(int(np.abs(x).max(initial=0)) for x in (points, entries))
    bound = 4 * largest ** 2 * points.shape[1]
    if bound >= 2 ** 63:
        raise ValueError(f"components up to {largest} / {SCALE} are too large for exact distances")
    kind = np.float64 if bound < 2 ** 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)


class EntryTree:
    """A GNAT over the rows of ``entries``; numbers in ``own`` are those that a node is built from."""

    def __init__(self, entries: np.ndarray, own: np.ndarray | None = None, splits: int = 8, leaf: int = 64):
        own = np.arange(len(entries)) if own is None else own
        self.entries, self.groups = entries, []
        if len(own) <= leaf:
            self.split = own
            return
        # Split entries far from one another: each is the farthest from those chosen before it.
        chosen, nearest = [0], squared(entries[own], entries[own[:1]])[:, 0]
        while len(chosen) < splits and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared(entries[own], entries[own[chosen[-1:]]])[:, 0])
        self.split = own[chosen]
        if len(chosen) == 1:  # all entries are equal
            self.split = own
            return
        others = np.delete(own, chosen)
        distance = squared(entries[others], entries[self.split])
        group = distance.argmin(1)
        for k in range(len(chosen)):
            if (group == k).any():
                root = np.sqrt(distance[group == k].astype(float))
                self.groups.append((k, root.min(0) * (1 - SLACK), root.max(0) * (1 + SLACK),
                                    EntryTree(entries, others[group == k], splits, leaf)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest entry, the lowest of equally near ones, and its squared distance."""
        number = np.full(len(points), len(self.entries))
        distance = np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), number, distance)
        return number, distance

    def _search(self, points, rows, number, distance) -> None:
        found = squared(points[rows], self.entries[self.split])
        best = found.min(1)
        first = np.where(found == best[:, None], self.split, len(self.entries)).min(1)
        better = (best < distance[rows]) | ((best == distance[rows]) & (first < number[rows]))
        number[rows[better]], distance[rows[better]] = first[better], best[better].astype(np.int64)
        if not self.groups:
            return
        root, closest = np.sqrt(found.astype(float)), found.argmin(1)
        low, high = root * (1 - SLACK), root * (1 + SLACK)
        for home in (True, False):  # the group of the closest split entry first: it leaves less to search
            for k, smallest, largest, tree in self.groups:
                some = np.flatnonzero((closest == k) == home)
                reach = np.sqrt(distance[rows[some]].astype(float))[:, None] * (1 + SLACK)
                out = ((low[some] - reach > largest) | (high[some] + reach < smallest)).any(1)
                if not out.all():
                    tree._search(points, rows[some[~out]], number, distance)


def _integers(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """``vectors`` that take part, as (vec_id, label, v array<long>), and their length."""
    value = F.col("vector")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                           value.cast("array<double>").alias("vector"))
            .where(value.isNotNull() & whole)
            .select("vec_id", "label", F.transform("vector", lambda x: F.floor(x * SCALE)).alias("v")))
    first = kept.agg(F.min_by(F.size("v"), F.struct("vec_id", "v")).alias("n")).first()["n"]
    if first is not None and (first == 0 or first % parts):
        raise ValueError(f"vectors of {first} components cannot be cut into {parts} equal parts")
    return kept.where(F.size("v") == F.lit(first or 0)), first or 0


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """An Arrow list column as an array (part, row, component)."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def encode(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Codes of ``vectors(vec_id, vector, label)``.

    Returns (vec_id, code, error, label_error, codebooks_sha256): two hex digits for each part, the
    squared distance to the coded vector in units of 1/1024, the sum of errors over equal labels
    (nulls together) and a digest of all codebooks.

    Vectors that are null or hold null, NaN or infinite components take no part, nor do those of
    another length than the vector of the smallest vec_id.  Rows with a repeated or null vec_id are
    coded one by one; where they decide which vectors start the codebooks, nulls come first and
    repeated ids go by their components.  An empty table gives an empty result.
    """
    kept, length = _integers(vectors, parts)
    start = kept.orderBy("vec_id", "v").limit(entries).select("v").collect()
    books = np.array([r.v for r in start], np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)

    def assigned(batches):
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                points = _points(batch.column("v"), parts)
                yield batch, points, [tree.nearest(p) for tree, p in zip(trees, points)]

    def sums(batches):
        total = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for _, points, found in assigned(batches):
            for k, (number, _) in enumerate(found):
                order = np.argsort(number, kind="stable")
                firsts = np.flatnonzero(np.diff(number[order], prepend=-1))
                used = number[order[firsts]]
                total[k, used, :-1] += np.add.reduceat(points[k][order], firsts)
                total[k, used, -1] += np.diff(firsts, append=len(order))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])

    for _ in range(rounds if start else 0):
        total = tree_sum(kept.select("v").mapInArrow(sums, "values binary"),
                         np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64))
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)

    def codes(batches):
        for batch, _, found in assigned(batches):
            digits = np.stack([number for number, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in digits]),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    kind = kept.schema["label"].dataType.simpleString()
    coded = materialize(kept.mapInArrow(codes, f"vec_id long, label {kind}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return encode(table.select("vec_id", F.col("embedding").alias("vector"), "label"))
