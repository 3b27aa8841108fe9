"""Join texts whose sets of word n-grams are nearly equal.

The join is exact.  Every text lists its rarest n-grams: for a Jaccard similarity of at least t,
two sets share at least ``MATCHES`` of their first n - ceil(t n) + ``MATCHES`` ones, n being the
size of either, in any common order.  Texts are joined into groups, the listed n-grams of a whole group form
one row set of a token-group matrix, and only groups with enough n-grams in common with a text
are opened (see ``graph.similar_components``).  Opened pairs are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.filters import bitmap, passes, slot
from eventide.llm.graph import needed, shared_buckets, similar_components
from eventide.llm.words import Words, chunks, mix, runs, words
from eventide.session import materialize

MATCHES = 6
#: One document in so many is read to find n-grams that are frequent.  They only change the order
#: in which n-grams are listed, never the result.
SAMPLE = 16
FREQUENT = 200_000


def ngram_sets(found: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct ``size``-grams of each text, in this order.

    A text with fewer words has its whole word sequence as its only one.
    """
    hashes, first = runs(found, size)
    parts = [(found.text[first], hashes)]
    length = np.bincount(found.text, minlength=texts)
    for k in range(1, size):
        own = length[found.text] == k
        if own.any():
            short = Words(*(x[own] for x in found))
            hashes, first = runs(short, k)
            parts.append((short.text[first], hashes))
    text, hashes = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _sets(batches: Iterator[pa.RecordBatch], size: int):
    """Ids, number of n-grams and n-grams of successive texts."""
    for batch in batches:
        for first, data, offsets in chunks(batch.column(1)):
            count = len(offsets) - 1
            text, hashes = ngram_sets(words(data, offsets, lower=True), count, size)
            yield batch.column(0).slice(first, count), np.bincount(text, minlength=count), text, hashes


def _listed(size: int, percent: int, frequent: np.ndarray):
    def run(batches):
        for ids, n, text, hashes in _sets(batches, size):
            start = np.cumsum(n) - n
            sums = []
            for seed in (1, 2):  # equal sets have equal sums
                total = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(seed)), dtype=np.uint64)))
                sums.append((total[start + n] - total[start]).view(np.int64))
            common = np.zeros(len(hashes), bool)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                common = frequent[at] == hashes
            order = np.lexsort((hashes, common, text))
            listed = np.minimum(n, n - (percent * n + 99) // 100 + MATCHES)
            keep = np.arange(len(text)) - np.repeat(start, n) < np.repeat(listed, n)
            ends = np.concatenate(([0], np.cumsum(listed))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order][keep].view(np.int64)))],
                ["id", "n", "sum1", "sum2", "listed"])
    return run


def _frequent(texts: DataFrame, size: int) -> np.ndarray:
    def count(batches):
        for _, _, _, hashes in _sets(batches, size):
            value, times = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(times)], ["gram", "n"])

    top = (texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).mapInArrow(count, "gram long, n long")
           .groupBy("gram").agg(F.sum("n").alias("n")).where("n >= 8").orderBy(F.desc("n"), "gram")
           .limit(FREQUENT).select("gram").toArrow()["gram"])
    return np.sort(top.to_numpy().view(np.uint64))


def _verifier(texts: DataFrame, size: int, percent: int):
    """Compare pairs on the full n-gram sets of their texts."""
    def verify(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
        wanted = bitmap(ids, "id")

        def pack(batches):
            batches = (b.filter(pa.array(passes(wanted, b.column(2).to_numpy()))) for b in batches)
            for own, n, _, hashes in _sets(batches, size):
                ends = np.concatenate(([0], np.cumsum(n) * 8)).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(
                    pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([own, packed], ["id", "grams"])

        sets = materialize(texts.select("id", "text", slot("id")).mapInArrow(pack, "id long, grams binary"))
        left = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))
        return (pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")
                .mapInArrow(compare, "a long, b long"))

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def ngram_join(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Link ``docs(doc_id, text)`` whose ``size``-gram sets have a Jaccard similarity of
    ``percent`` / 100 or more, and give each its component.

    Returns (doc_id, n_shingles, component_id): the size of the document's set, and the smallest
    doc_id that links reach from it, itself included.  A-Z count as a-z.  A text with fewer words
    has its whole sequence as one n-gram; a null or blank text has none and no links.  Equal sets
    are joined first and take part once.  Rows without a doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    frequent = _frequent(texts, size)
    sets = materialize(texts.mapInArrow(
        _listed(size, percent, frequent), "id long, n long, sum1 long, sum2 long, listed array<long>"))
    equal = sets.where("n > 0").groupBy("n", "sum1", "sum2").agg(F.min("id").alias("first"))
    buckets = (sets.join(equal.select(F.col("first").alias("id")), "id", "left_semi")
               .select(F.explode("listed").alias("bucket"), "id", F.col("n").alias("size")))
    shared = shared_buckets(buckets)
    found = similar_components(shared, _verifier(texts, size, percent), needed(percent, MATCHES))
    return (sets.join(equal, ["n", "sum1", "sum2"], "left")
            .join(found.select(F.col("id").alias("first"), "component"), "first", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))


def document_ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 90 % of their word 3-grams, as components."""
    return ngram_join(spark.read.parquet(f"{folder}/documents.parquet"))
