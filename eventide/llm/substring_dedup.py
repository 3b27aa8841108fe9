"""Remove long word runs that occurred earlier in the corpus, found through anchors.

Hashing every window of a corpus means one row per word.  Instead, short word runs are hashed
only at positions whose remainder by ``PERIOD`` lies in ``COVER``.  ``COVER`` is a difference
cover: for any two positions there is a shift below ``PERIOD`` that moves both onto cover
positions.  So wherever two windows of ``window`` words are equal, they share an anchor of
``window - PERIOD + 1`` words at the same place inside them.  Only windows round an anchor that
occurs twice are hashed in full and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import Words, chunks, runs, words

PERIOD, COVER = 13, (0, 1, 3, 9)


def _places(found: Words, first: np.ndarray, texts: int) -> np.ndarray:
    """Word indexes in a chunk as word positions in their texts."""
    count = np.bincount(found.text, minlength=texts)
    return first - (np.cumsum(count) - count)[found.text[first]]


def _anchors(window: int):
    """Anchors of each text: 48 bits of their hash, then the last 16 of their place.

    A place beyond 65,536 stands for all that end alike, which only adds windows to compare.
    """
    def run(batches):
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                found, texts = words(data, offsets), len(offsets) - 1
                long = np.bincount(found.text, minlength=texts) >= window
                hashes, first = runs(found, window - PERIOD + 1)
                place = _places(found, first, texts)
                keep = np.isin(place % PERIOD, COVER) & long[found.text[first]]
                ids = batch.column(0).slice(row, texts).take(pa.array(found.text[first][keep]))
                anchor = hashes[keep] & ~np.uint64(0xFFFF) | place[keep].astype(np.uint64) & np.uint64(0xFFFF)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), ids], ["anchor", "id"])
    return run


def _windows(window: int):
    """Hash the windows of each text that hold one of its repeated anchors.

    A window has 96 bits of hash; the last 32 bits of ``rest`` are its place.
    """
    def run(batches):
        for batch in batches:
            anchors = batch.column(2)
            for row, data, offsets in chunks(batch.column(1)):
                found, texts = words(data, offsets), len(offsets) - 1
                one, first = runs(found, window)
                two, _ = runs(found, window, seed=1)
                own = anchors.slice(row, texts)
                count = np.bincount(found.text, minlength=texts)
                begin = np.cumsum(count) - count
                of = np.repeat(np.arange(texts), own.value_lengths().to_numpy())
                at, held = own.flatten().to_numpy(), np.zeros(len(found.text) + PERIOD, bool)
                while len(of):
                    held[begin[of] + at] = True
                    more = at + 65_536 < count[of]
                    of, at = of[more], at[more] + 65_536
                held = np.concatenate(([0], np.cumsum(held)))
                keep = held[first + PERIOD] > held[first]
                first = first[keep]
                rest = two[keep] & ~np.uint64(0xFFFFFFFF) | _places(found, first, texts).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[keep].view(np.int64)), pa.array(rest.view(np.int64)),
                     batch.column(0).slice(row, texts).take(pa.array(found.text[first]))], ["one", "rest", "id"])
    return run


def remove_words(text: str | None, starts: list[int] | None, window: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and those that no window beginning at ``starts`` covers."""
    own = (text or "").encode().split()  # splits at the six ASCII space characters
    if not starts:
        return len(own), own
    edge = np.zeros(len(own) + 1, np.int64)
    starts = np.asarray(starts)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return len(own), [own[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]


def repeated_windows(texts: DataFrame, window: int = 20) -> DataFrame:
    """(id, starts) for each of ``texts(id, text)`` that repeats an earlier window of words.

    ``starts`` lists the word positions at which those windows begin.  Earlier means a smaller id,
    or an earlier start in the same text.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    anchors = texts.mapInArrow(_anchors(window), "anchor long, id long").repartition(F.shiftright("anchor", 16))
    again = (anchors.withColumn("key", F.shiftright("anchor", 16))
             .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
             .groupBy("id").agg(F.collect_list(F.expr("cast(anchor & 65535 as int)")).alias("places")))
    windows = (texts.join(again, "id").select("id", "text", "places")
               .mapInArrow(_windows(window), "one long, rest long, id long").repartition("one")
               .select("one", F.shiftright("rest", 32).alias("two"), "id",
                       F.expr("cast(rest & 4294967295 as int)").alias("place")))
    place = F.struct("id", "place")
    return (windows.withColumn("first", F.min(place).over(Window.partitionBy("one", "two")))
            .where(place > F.col("first")).groupBy("id").agg(F.collect_list("place").alias("starts")))


def substring_dedup(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` each word of a ``window``-word run that starts earlier.

    Returns (doc_id, text, n_words, n_removed): the kept words joined by one space, the words
    before, and those removed.  All windows are judged on the texts as given.  A null text counts
    as empty; a text of fewer than ``window`` words loses nothing.  Rows without a doc_id are left
    out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")

    def cut(batches):
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                done = [remove_words(t, s, window) for t, s in
                        zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([b" ".join(kept).decode() for _, kept in done], pa.string()),
                     pa.array([n for n, _ in done], pa.int64()),
                     pa.array([n - len(kept) for n, kept in done], pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"])

    return (texts.join(repeated_windows(texts, window), "id", "left").select("id", "text", "starts")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))


def document_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 20-word runs that earlier documents hold, as counts and a digest."""
    kept = substring_dedup(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
