"""Find training documents that hold benchmark items, whole or edited.

Every benchmark item is cut into passages.  The word n-grams of a passage are seeds: a document
that shares one, however common, is a candidate, and the Smith-Waterman alignment of the words round the seed with
the passage tells a copy, edited or not, from a chance match.  Documents are read once and never
shuffled; only the blocks of words that hold a possible seed leave the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import chunks, runs, words
from eventide.session import materialize

SEED = 4
PASSAGE = 100
#: Bits of the filter that the scan applies, 4 MB at any size of the benchmark.  An n-gram that
#: passes it by chance goes no further than the join that follows.
FILTER_BITS = 25


def _passages(batches: Iterator[pa.RecordBatch]):
    """Cut items into passages of about equal length: their word hashes and n-grams."""
    for batch in batches:
        for row, data, offsets in chunks(batch.column(1)):
            found = words(data, offsets, letters=True)
            begin = np.searchsorted(found.text, np.arange(len(offsets)))
            out = []
            for k in range(len(offsets) - 1):
                own = found.hash[begin[k]:begin[k + 1]]
                parts = np.array_split(own, max(1, -(-len(own) // PASSAGE)))
                for part in {part.tobytes(): part for part in parts}.values():
                    if len(part) >= SEED:
                        one = found._replace(text=np.zeros(len(part), int), hash=part)
                        out.append((batch.column(0)[row + k].as_py(), part.tobytes(),
                                    np.unique(runs(one, SEED)[0].view(np.int64))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary()),
                 pa.array([x[2] for x in out], pa.list_(pa.int64()))], ["item_id", "passage", "grams"])


def _blocks(marked: np.ndarray):
    """Emit the blocks of each text that hold n-grams passing the filter, with those n-grams.

    Blocks overlap by half, so one of them holds the whole of any copy of a passage.
    """
    def run(batches):
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                found = words(data, offsets, letters=True)
                length = np.bincount(found.text, minlength=len(offsets) - 1)
                begin = np.cumsum(length) - length
                grams, first = runs(found, SEED)
                slot = grams >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                grams, first = grams[hit], first[hit]
                text = found.text[first]
                block = (first - begin[text]) // (2 * PASSAGE)
                text, grams = np.tile(text, 2), np.tile(grams, 2)
                block = np.concatenate((block, block - 1))
                order = np.lexsort((grams, block, text))
                order = order[block[order] >= 0]
                text, block, grams = text[order], block[order], grams[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (block[1:] != block[:-1])
                start = np.flatnonzero(new)
                at = begin[text[start]] + 2 * PASSAGE * block[start]
                stop = np.minimum(at + 4 * PASSAGE, (begin + length)[text[start]])
                blocks = [found.hash[a:b].tobytes() for a, b in zip(at, stop)]
                once = {key: k for k, key in enumerate(zip(text[start], blocks))}  # a text may repeat itself
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(length)).take(pa.array(text[start])), pa.array(blocks, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(start, len(text)).astype(np.int32)),
                                              pa.array(grams.view(np.int64)))], ["id", "block", "grams"]
                ).take(pa.array(list(once.values()), pa.int64()))
    return run


def align(blocks: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, as a share of the passage's length.

    A matching word counts 1, a replaced one -0.5, an added or missing one -0.5.
    """
    def table(rows: list[np.ndarray], fill: int) -> np.ndarray:
        out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
        for k, row in enumerate(rows):
            out[k, :len(row)] = row
        return out

    text, item = table(blocks, 0), table(passages, 1)
    slope = 0.5 * np.arange(item.shape[1], dtype=np.float32)
    before = np.zeros((len(blocks), item.shape[1] + 1), np.float32)
    best = np.zeros(len(blocks), np.float32)
    for k in range(text.shape[1]):
        now = before[:, :-1] + np.where(item == text[:, k:k + 1], np.float32(1), np.float32(-0.5))
        np.maximum(now, before[:, 1:] - np.float32(0.5), out=now)
        np.maximum(now, 0, out=now)
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        np.maximum(best, now.max(1), out=best)
        before[:, 1:] = now
    return best / np.array([len(p) for p in passages])


def _aligned(threshold: float):
    """Align pairs whose score can reach ``threshold``: it is at most the share of the passage's words in the block."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                block, passage = ([np.frombuffer(x.as_buffer(), np.uint64) for x in part.column(k)] for k in (2, 3))
                able = [k for k, (b, p) in enumerate(zip(block, passage)) if np.isin(p, b).mean() >= threshold]
                if able:
                    score = align([block[k] for k in able], [passage[k] for k in able]).astype(float)
                    ids = part.select([0, 1]).take(pa.array(able))
                    yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(score)], ["doc_id", "item_id", "score"])
    return run


def decontaminate(docs: DataFrame, items: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and benchmark ``items(item_id, text)`` that overlap.

    Returns (doc_id, item_id, score), one row for each pair whose score is ``threshold`` or more:
    the best alignment of a passage of the item in the document, 1 for a whole copy.  Letter case
    and punctuation are ignored.  An item of more than 100 words is matched by passages of it.  An
    item of fewer than four words cannot be told from ordinary language and matches nothing, as do
    null and empty texts.  Rows without an id are left out.
    """
    def ided(rows, name):
        return rows.select(F.col(name).cast("long").alias(name), F.lower("text").alias("text")).where(F.col(name).isNotNull())

    passages = materialize(ided(items, "item_id").mapInArrow(
        _passages, "item_id long, passage binary, grams array<long>"))
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    bits = passages.select(F.explode("grams").alias("gram")).select(slot.alias("slot")).distinct().toArrow()["slot"]
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[bits.to_numpy()] = True
    blocks = materialize(ided(docs, "doc_id").mapInArrow(
        _blocks(np.packbits(marked, bitorder="little")), "id long, block binary, grams array<long>"))
    seeds = passages.select("item_id", "passage", F.explode("grams").alias("gram"))
    # Candidates are found by hashes; words follow once for each pair that is left.
    own, other = F.xxhash64("block").alias("words"), F.xxhash64("passage").alias("part")
    pairs = (blocks.select("id", own, F.explode("grams").alias("gram"))
             .join(seeds.select("gram", "item_id", other), "gram").select("id", "words", "item_id", "part").distinct())
    pairs = (pairs.join(blocks.select("id", own, "block"), ["id", "words"])
             .join(passages.select("item_id", other, "passage"), ["item_id", "part"])
             .select("id", "item_id", "block", "passage"))
    return (pairs.mapInArrow(_aligned(threshold), "doc_id long, item_id long, score double")
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).where(F.col("score") >= threshold))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the alignment score."""
    return decontaminate(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/benchmark.parquet"))
