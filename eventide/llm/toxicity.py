"""Tag toxic spans with a linear-chain conditional random field and score whole texts.

Labels exist for documents only, so tokens are labelled first: features that occur in a good
share of toxic documents and in hardly any clean one mark the tokens of toxic documents that
carry them.  The field learns from these tokens and their surroundings.  A token's features are
its word and its first bytes, which also catch word families that no list holds in full.

Tokens without a learnt feature all look alike to the field, so a run of them is one power of a
2 x 2 matrix.  Forward-backward therefore visits only tokens that carry a feature, and still
gives the exact marginals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import beginnings, chunks, words
from eventide.session import materialize

BEGINNINGS = (4, 6, 8)
#: Labelled documents of each class that the model is fitted on, and features it may keep.
SAMPLE, FEATURES = 3_000, 20_000
#: Chance at which a feature without meaning may occur in as many documents that are all toxic.
CHANCE = 1e-5
#: Tokens in a training sequence, and sequences taken from one document.
SEQUENCE, SEQUENCES = 16, 4


class Field(NamedTuple):
    """A fitted field with two states, clean and toxic."""

    features: np.ndarray  # sorted hashes
    weights: np.ndarray   # of each feature for the toxic state
    bias: float           # of every token for the toxic state
    steps: np.ndarray     # 2 x 2 scores of successive states
    scale: np.ndarray     # of a document: constant, highest marginal, log of 1 + their sum


def token_features(data: np.ndarray, offsets: np.ndarray):
    found = words(data, offsets, lower=True, letters=True)
    return found, [found.hash, *beginnings(data, found, BEGINNINGS, lower=True)]


def _at(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` in the sorted ``features``; -1 for others."""
    out = np.full(len(hashes), -1)
    if len(features):
        seen = np.zeros(1 << 16, bool)
        seen[features & np.uint64(0xFFFF)] = True
        near = np.flatnonzero(seen[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(features, hashes[near]), len(features) - 1)
        out[near] = np.where(features[at] == hashes[near], at, -1)
    return out


def _power(matrix: np.ndarray, times: np.ndarray) -> np.ndarray:
    """``matrix`` to each of the powers ``times``, up to a factor."""
    values, vectors = np.linalg.eig(matrix)
    order = np.argsort(-values)
    values, vectors = values[order], vectors[:, order]
    inverse = np.linalg.inv(vectors)
    ratio = (values[1] / values[0]) ** times
    return (np.outer(vectors[:, 0], inverse[0])
            + ratio[:, None, None] * np.outer(vectors[:, 1], inverse[1]))


def marginals(field: Field, text: np.ndarray, place: np.ndarray, emission: np.ndarray,
              length: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for tokens that carry a feature.

    ``text`` (ascending), ``place`` and ``emission`` describe those tokens; ``length`` is the
    number of tokens of each text.
    """
    if not len(text):
        return np.empty(0)
    first = np.ones(len(text), bool)
    first[1:] = text[1:] != text[:-1]
    begin = np.flatnonzero(first)
    own = np.cumsum(first) - 1
    rank = np.arange(len(text)) - begin[own]
    gap = np.where(first, place, place - np.roll(place, 1) - 1)
    step = np.exp(field.steps)
    blank = step * np.array([1.0, np.exp(field.bias)])
    state = np.stack((np.ones(len(text)), np.exp(np.clip(field.bias + emission, -50, 50))), 1)
    jump = np.einsum("nij,jk->nik", _power(blank, gap), step)
    rows = np.split(np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1])
    ahead, behind = np.empty((len(text), 2)), np.empty((len(text), 2))
    for k, at in enumerate(rows):
        before = ahead[at - 1] if k else np.broadcast_to([1.0, 0.0], (len(at), 2))
        now = np.einsum("ni,nij->nj", before, jump[at]) * state[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    last = np.append(begin[1:], len(text)) - 1
    tail = _power(blank, length[text[last]] - place[last] - 1).sum(2)
    behind[last] = tail / tail.sum(1, keepdims=True)
    for at in reversed(rows[1:]):
        now = np.einsum("nij,nj->ni", jump[at], state[at] * behind[at])
        behind[at - 1] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(1)


def fit_field(active: np.ndarray, labels: np.ndarray, features: np.ndarray, rounds: int = 150) -> Field:
    """Maximum likelihood for sequences of equal length.

    ``active`` (sequence, token, slot) has positions in ``features``, or -1; ``labels`` (sequence,
    token) has the states.
    """
    count, size = labels.shape
    theta = np.zeros(len(features) + 5)
    theta[len(features)] = -2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    slots = np.where(active < 0, len(features) + 5, active)
    before = np.concatenate((np.zeros((count, 1), int), labels[:, :-1]), 1)
    truth = np.bincount(slots[labels == 1].ravel(), minlength=len(theta) + 1)[:-1].astype(float)
    truth[len(features)] = labels.sum()
    truth[-4:] = np.bincount((2 * before + labels).ravel(), minlength=4)
    for k in range(rounds):
        step = np.exp(theta[-4:]).reshape(2, 2)
        score = np.append(theta, 0.0)[slots].sum(2) + theta[len(features)]
        state = np.stack((np.ones_like(score), np.exp(np.clip(score, -50, 50))), 2)
        ahead, behind = np.empty_like(state), np.ones_like(state)
        now = np.broadcast_to([1.0, 0.0], (count, 2))
        for t in range(size):
            now = (now @ step) * state[:, t]
            now = ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(size - 2, -1, -1):
            now = (state[:, t + 1] * behind[:, t + 1]) @ step.T
            behind[:, t] = now / now.sum(1, keepdims=True)
        toxic = ahead * behind
        toxic = toxic[..., 1] / toxic.sum(2)
        start = np.concatenate((np.broadcast_to([1.0, 0.0], (count, 1, 2)), ahead[:, :-1]), 1)
        pair = start[..., :, None] * step * (state * behind)[..., None, :]
        pair /= pair.sum((2, 3), keepdims=True)
        guess = np.bincount(slots.ravel(), np.repeat(toxic.ravel(), slots.shape[2]), len(theta) + 1)[:-1]
        guess[len(features)] = toxic.sum()
        guess[-4:] = pair.sum((0, 1)).ravel()
        slope = (truth - guess) / count - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.2 * (mean / (1 - 0.9 ** (k + 1))) / (np.sqrt(square / (1 - 0.99 ** (k + 1))) + 1e-8)
    n = len(features)
    return Field(features, theta[:n], float(theta[n]), theta[-4:].reshape(2, 2), np.zeros(3))


def fit_scale(highest: np.ndarray, total: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression from a document's marginals to its label, by Newton steps."""
    x = np.stack((np.ones(len(highest)), highest, np.log1p(total)), 1)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return w


def _tagged(field: Field, data: np.ndarray, offsets: np.ndarray):
    """Tokens of a chunk that carry a feature, with their marginals."""
    found, hashes = token_features(data, offsets)
    emission, held = np.zeros(len(found.hash)), np.zeros(len(found.hash), bool)
    for own in hashes:
        at = _at(field.features, own)
        hit = at >= 0
        emission[hit] += field.weights[at[hit]]
        held |= hit
    length = np.bincount(found.text, minlength=len(offsets) - 1)
    at = np.flatnonzero(held)
    text = found.text[at]
    place = at - (np.cumsum(length) - length)[text]
    return text, found.start[at], found.stop[at], marginals(field, text, place, emission[at], length)


def _labelled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """A bounded sample of labelled texts: (toxic, text)."""
    pick = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
              .where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
              .withColumn("k", F.row_number().over(pick)).where(F.col("k") <= sample).drop("k"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen), "doc_id").select("toxic", "text")


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit the field and the document score on ``labels(doc_id, toxic)`` of ``docs``.

    At most ``sample`` documents of each class are read.  Without both classes every text gets the
    share of toxic labels as its score.
    """
    texts = materialize(_labelled(docs, labels, sample))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = {r["toxic"]: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    none = np.empty(0, np.uint64)
    if len(sizes) < 2:
        constant = 30.0 if sizes.get(1) else -30.0
        return Field(none, np.empty(0), -5.0, np.zeros((2, 2)), np.array([constant, 0.0, 0.0]))

    def count(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for row, data, offsets in chunks(batch.column(1)):
                found, hashes = token_features(data, offsets)
                text, hashes = np.tile(found.text, len(hashes)), np.concatenate(hashes)
                order = np.lexsort((text, hashes))
                text, hashes = text[order], hashes[order]
                new = hashes != 0
                new[1:] &= (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                value, at = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(at, toxic[row + text[new]], len(value)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(bad),
                     pa.array(np.bincount(at, minlength=len(value)) - bad)], ["feature", "bad", "good"])

    known = (texts.mapInArrow(count, "feature long, bad long, good long").groupBy("feature")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= np.log(CHANCE) / np.log(sizes[1] / sum(sizes.values())))
             .where(F.col("bad") / sizes[1] > 20 * (F.col("good") + 0.5) / sizes[0])
             .orderBy(F.desc("bad"), "feature").limit(FEATURES).select("feature").toArrow()["feature"])
    features = np.sort(known.to_numpy().view(np.uint64))

    def sequences(batches):
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for row, data, offsets in chunks(batch.column(1)):
                found, hashes = token_features(data, offsets)
                active = np.stack([_at(features, own) for own in hashes], 1)
                marked = (active >= 0).any(1)
                length = np.bincount(found.text, minlength=len(offsets) - 1)
                begin = np.cumsum(length) - length
                out = []
                for k in np.flatnonzero(length >= SEQUENCE):
                    own = np.flatnonzero(marked[begin[k]:begin[k] + length[k]])
                    own = own[::max(1, len(own) // SEQUENCES)][:SEQUENCES] - SEQUENCE // 2
                    for at in {*own.clip(0, length[k] - SEQUENCE), (length[k] - SEQUENCE) // 2}:
                        at = slice(begin[k] + at, begin[k] + at + SEQUENCE)
                        out.append((active[at].astype(np.int32).tobytes(),
                                    (marked[at] & (toxic[row + k] == 1)).astype(np.int8).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.binary()) for i in (0, 1)],
                                                 ["active", "labels"])

    rows = texts.mapInArrow(sequences, "active binary, labels binary").toArrow()
    if not len(rows):
        return Field(none, np.empty(0), -5.0, np.zeros((2, 2)),
                     np.array([np.log((share[1] + 0.5) / (share[0] + 0.5)), 0.0, 0.0]))
    active = np.frombuffer(b"".join(rows["active"].to_pylist()), np.int32).reshape(len(rows), SEQUENCE, -1)
    states = np.frombuffer(b"".join(rows["labels"].to_pylist()), np.int8).reshape(len(rows), SEQUENCE).astype(int)
    field = fit_field(active, states, features)

    def weigh(batches):
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                highest, total = _summary(len(offsets) - 1, *_tagged(field, data, offsets)[::3])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(highest)), pa.array(highest), pa.array(total)],
                    ["toxic", "highest", "total"])

    done = texts.mapInArrow(weigh, "toxic int, highest double, total double").toArrow().to_pydict()
    toxic = np.array(done["toxic"])
    weight = np.where(toxic == 1, share[1] / sizes[1], share[0] / sizes[0])
    scale = fit_scale(np.array(done["highest"]), np.array(done["total"]), toxic, weight / weight.mean())
    return field._replace(scale=scale)


def _summary(texts: int, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    highest = np.zeros(texts)
    np.maximum.at(highest, text, toxic)
    return highest, np.bincount(text, toxic, texts).astype(float)


def score(docs: DataFrame, field: Field, threshold: float = 0.5) -> DataFrame:
    """Score ``docs(doc_id, text)``: (doc_id, score, spans).

    ``score`` is between 0 and 1.  ``spans`` lists the character offsets (start, stop) of tokens
    that are toxic with a probability of ``threshold`` or more.  A null or empty text has no
    spans and the lowest score.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                count = len(offsets) - 1
                text, start, stop, toxic = _tagged(field, data, offsets)
                highest, total = _summary(count, text, toxic)
                value = np.stack((np.ones(count), highest, np.log1p(total)), 1) @ field.scale
                bad = toxic >= threshold
                text, start, stop = text[bad], start[bad], stop[bad]
                if len(text):
                    seen = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    base = seen[offsets[text]]
                    start, stop = seen[start] - base, seen[stop] - base
                spans = pa.StructArray.from_arrays(
                    [pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["start", "stop"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=count)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, count), pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30)))),
                     pa.ListArray.from_arrays(pa.array(ends), spans)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, spans array<struct<start int, stop int>>")


def drop_toxic(docs: DataFrame, field: Field, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, which has a column ``text``, that score below ``threshold``."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for row, data, offsets in chunks(batch.column(at)):
                highest, total = _summary(len(offsets) - 1, *_tagged(field, data, offsets)[::3])
                value = np.stack((np.ones(len(highest)), highest, np.log1p(total)), 1) @ field.scale
                yield batch.slice(row, len(highest)).filter(pa.array(value < np.log(threshold / (1 - threshold))))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
