"""Find approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised on their own, and a pair of centroids, one for each half,
is a cell.  A query ranks cells by the sum of its inner products with the two centroids: both
halves are sorted, and a heap walks the grid of pairs from the best one on, until the cells it
has passed hold enough entries.  Their entries are then ranked by the original vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import mix
from eventide.session import materialize

#: Vectors that the centroids are fitted on, and the fewest and most centroids for a half.  A query
#: walks a fixed share of all cells, so more of them would cost more than they save.
SAMPLE, CENTROIDS = 20_000, (16, 64)
#: Entries of a block, or queries for it, that one task compares at a time.
BLOCK = 8_192
#: Queries whose scores are held in memory together.
STEP = 128


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Cluster centres by Lloyd's method from distinct starting vectors."""
    start = np.unique(vectors, axis=0)
    centres = start[np.random.default_rng(0).permutation(len(start))[:count]].copy()
    for _ in range(rounds):
        near = nearest(vectors, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.stack([np.bincount(near, column, len(centres)) for column in vectors.T], 1)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * vectors @ centres.T, axis=1)


def best_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of ``left[i] + right[j]``, largest first, until they hold ``wanted`` entries."""
    rows, columns = np.argsort(-left), np.argsort(-right)
    heap, seen, held, out = [(-left[rows[0]] - right[columns[0]], 0, 0)], {(0, 0)}, 0, []
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(right) + columns[j])
        if sizes[cell]:
            out.append(cell)
            held += sizes[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-left[rows[a]] - right[columns[b]], a, b))
    return out


def top_pairs(score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest finite scores of each row; ties go to the first columns."""
    held = score > -np.inf
    if score.shape[1] > count:
        held &= score >= np.partition(score, -count, axis=1)[:, -count, None]
    row, column = np.nonzero(held)
    order = np.lexsort((column, -score[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    keep = np.arange(len(row)) - first < count
    return row[keep], column[keep]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _clean(vectors: DataFrame) -> DataFrame:
    """Vectors without null, infinite or undefined components and of the usual length, not all zero."""
    value = F.col("vector")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where("id is not null").where(sound & F.exists(value, lambda x: x != 0))
    usual = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("vector") == (usual["n"] if usual else 0))


def _counts(rows: DataFrame, column: str, length: int) -> np.ndarray:
    found = rows.groupBy(column).count().toArrow()
    out = np.zeros(length, np.int64)
    out[found[column].to_numpy()] = found["count"].to_numpy()
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, probe: float = 0.7) -> DataFrame:
    """The ``k`` nearest of ``vectors(id, vector)`` for each of ``queries(id, vector)``.

    Returns (query_id, rank, vec_id, score): ``score`` is the inner product of the original
    vectors, ranks start at 1, and ties go to the smaller id.  A row is no neighbour of the query
    with its own id.  Vectors that are null, all zero, of another length than most, or that hold a
    null or non-finite component take no part.  A query looks at cells that hold a share ``probe`` of
    all entries.  The default finds nine in ten neighbours even among vectors spread evenly over a
    sphere, where no index can leave out much; vectors in clusters need far less.  Equal vectors are
    searched once and share their result, so any number of copies costs no more than one vector.
    Rows that repeat an id and its vector count once; different vectors with one id each count.
    """
    vectors = _clean(vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>")))
    queries = _clean(queries.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>"))).distinct()
    # A query never needs more copies of a vector than k, and one for itself.
    same = Window.partitionBy("vector")
    entries = materialize(vectors.withColumn("n", F.dense_rank().over(same.orderBy("id"))).where(f"n <= {k + 1}")
                          .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                          .withColumn("entry", F.col("ids")[0]))
    sample = entries.orderBy(F.xxhash64("entry")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.limit(0).select(F.col("id").alias("query_id"), F.lit(0).alias("rank"),
                                       F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    sample, total = _matrix(sample), entries.count()
    half = sample.shape[1] // 2
    count = int(np.clip(np.sqrt(total / 50), *CENTROIDS))
    left, right = fit_centroids(sample[:, :half], count), fit_centroids(sample[:, half:], count)
    cells = len(left) * len(right)

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            cell = nearest(x[:, :half], left) * len(right) + nearest(x[:, half:], right)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *batch.columns],
                                             ["cell", "entry", "vector"])

    placed = materialize(entries.select("entry", "vector").mapInArrow(
        place, "cell int, entry long, vector array<float>"))
    sizes = _counts(placed, "cell", cells)
    block_of = (np.cumsum(sizes) - sizes) // BLOCK
    stored = np.bincount(block_of, sizes).astype(np.int64)

    def route(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            near, far = x[:, :half] @ left.T, x[:, half:] @ right.T
            blocks, least = [], []
            for a, b in zip(near, far):
                found = best_cells(a, b, sizes, probe * total)
                blocks.append(np.unique(block_of[found]))
                # Sums may be rounded differently where they are compared.
                least.append(a[found[-1] // len(right)] + b[found[-1] % len(right)]
                             - 1e-9 * (np.abs(a).max() + np.abs(b).max()))
            at = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(blocks).astype(np.int32)), batch.column(0).take(pa.array(at)),
                 pa.array(np.array(least)[at]), batch.column(1).take(pa.array(at))],
                ["block", "query", "least", "vector"])

    asked = materialize(queries.groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector")
                        .mapInArrow(route, "block int, query long, least double, vector array<float>"))
    asks = _counts(asked, "block", len(stored))

    # Blocks with a large cell or many queries are cut; every part of the one meets every part of the other.
    def parts(counts: np.ndarray) -> np.ndarray:
        return np.maximum(1, -(-counts // BLOCK))

    def spread_entries(batches):
        for batch in batches:
            cell, entry = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            block = block_of[cell]
            times = parts(asks)[block]
            at = np.repeat(np.arange(len(cell)), times)
            other = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            own = mix(entry.view(np.uint64)) % parts(stored)[block].astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (block[at], own[at], other)]
                + [c.take(pa.array(at)) for c in batch.columns], ["block", "a", "b", "cell", "entry", "vector"])

    def spread_queries(batches):
        for batch in batches:
            block, query = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            times = parts(stored)[block]
            at = np.repeat(np.arange(len(block)), times)
            other = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            own = mix(query.view(np.uint64)) % parts(asks)[block].astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int32)) for x in (block[at], other, own[at])]
                + [c.take(pa.array(at)) for c in batch.columns[1:]], ["block", "a", "b", "query", "least", "vector"])

    def compare(entry: pa.Table, query: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(entry) and len(query):
            entry = entry.sort_by("entry")
            ids, x = entry["entry"].to_numpy(), _matrix(entry["vector"].combine_chunks())
            cell, at = np.unique(entry["cell"].to_numpy(), return_inverse=True)
            near, far = left[cell // len(right)].T, right[cell % len(right)].T
            asking, least = query["query"].to_numpy(), query["least"].to_numpy()
            q = _matrix(query["vector"].combine_chunks())
            for row in range(0, len(q), STEP):
                part = q[row:row + STEP]
                score = part @ x.T
                reached = part[:, :half] @ near + part[:, half:] @ far >= least[row:row + STEP, None]
                score[~reached[:, at]] = -np.inf
                found, column = top_pairs(score, k + 1)
                out[0].append(asking[row + found])
                out[1].append(ids[column])
                out[2].append(score[found, column])
        kinds = np.int64, np.int64, np.float64
        return pa.table([np.concatenate(x) if x else np.empty(0, t) for x, t in zip(out, kinds)],
                        ["query", "entry", "score"])

    place_of = "block int, a int, b int"
    stores = placed.mapInArrow(spread_entries, f"{place_of}, cell int, entry long, vector array<float>")
    searches = asked.mapInArrow(spread_queries, f"{place_of}, query long, least double, vector array<float>")
    found = stores.groupBy("block", "a", "b").cogroup(searches.groupBy("block", "a", "b")).applyInArrow(
        compare, "query long, entry long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    found = found.withColumn("n", F.row_number().over(best)).where(f"n <= {k + 1}").drop("n")
    lists = found.join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("id"))
    lists = lists.groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "id"))).alias("near"))
    firsts = queries.groupBy("vector").agg(F.min("id").alias("query"))
    others = F.filter("near", lambda x: x["id"] != F.col("id"))
    return (queries.join(firsts, "vector").join(lists, "query")
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("vec_id"),
                    (-F.col("col.far")).alias("score")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors, vectors.where("id % 20 = 0"))
