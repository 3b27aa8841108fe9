"""Score texts with a log-bilinear language model that is trained on the same table.

The model predicts a token from the three before it.  Its symbols are the end of a text, the most
frequent words, and for all other words one symbol for each kind of ending.  A symbol's score is the
product of its vector with a sum of the context's vectors, plus a bias.  A rare word takes its share
of its ending's probability by its corpus-wide count, with half a count for unknown words, so the
probabilities of all words and one unknown word for each ending sum to 1.

Training uses noise-contrastive estimation: the model learns to tell real tokens from tokens drawn
by frequency, which needs no sum over all symbols.  Every training text is used once.  Tasks train
copies of the model on their own texts, the copies are averaged by their numbers of tokens, and the
average starts the next round.  Word counts cover all training texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.trees import tree_sum
from eventide.llm.words import chunks, mix, words
from eventide.session import materialize, written

CONTEXT, SIZE = 3, 16
#: Frequent words with a symbol of their own, and kinds of endings.
FREQUENT, ENDINGS = 191, 192
SYMBOLS = 1 + FREQUENT + ENDINGS
#: Tasks hold the counts of at most so many words; the counts of rarer ones are joined.
HELD_WORDS = 1 << 18
ROUNDS, NOISE, BATCH, RATE = 3, 48, 2048, 0.1
BLOCK = 256


class Tokens(NamedTuple):
    """The words of consecutive texts, each text followed by its end (word 0)."""

    word: np.ndarray     # hash as int64
    ending: np.ndarray
    first: np.ndarray    # index of each text's first token
    place: np.ndarray    # place in the text, from 0


def tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    found, texts = words(data, offsets, lower=True), len(offsets) - 1
    place = np.arange(len(found.hash)) + found.text
    word = np.zeros(len(place) + texts, np.int64)
    word[place] = found.hash.view(np.int64)
    low = np.arange(256, dtype=np.uint64)
    low[65:91] += 32
    ending = np.zeros(len(word), np.int64)
    if len(place):
        before = np.where(found.stop - found.start > 1, low[data[found.stop - 2]], 0)
        ending[place] = mix(before * np.uint64(256) + low[data[found.stop - 1]]) % np.uint64(ENDINGS)
    length = np.bincount(found.text, minlength=texts) + 1
    first = np.cumsum(length) - length
    return Tokens(word, ending, first, np.arange(len(word)) - np.repeat(first, length))


class Counts(NamedTuple):
    """Corpus-wide numbers: all tokens and distinct ones, the held words, and the rest of each ending."""

    total: int
    distinct: int
    word: np.ndarray      # sorted
    count: np.ndarray
    symbol: np.ndarray    # of each held word, 0 if it shares that of its ending
    weight: np.ndarray    # tokens of each symbol
    rest: np.ndarray      # log10 of what the counts of each ending's words are divided by

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The symbol and count of every token; -1 as the count of words that are not held."""
        at = np.minimum(np.searchsorted(self.word, found.word), max(len(self.word) - 1, 0))
        held = self.word[at] == found.word if len(self.word) else np.zeros(len(found.word), bool)
        symbol = np.where(held, self.symbol[at], 0) if len(self.word) else np.zeros(len(found.word), np.int64)
        symbol = np.where((symbol == 0) & (found.word != 0), 1 + FREQUENT + found.ending, symbol)
        return symbol, np.where(held, self.count[at], -1) if len(self.word) else np.full(len(found.word), -1)


class Model:
    """Parameters in one vector: symbols as context, places of the context, symbols as targets, biases."""

    SHAPES = ((SYMBOLS, SIZE), (CONTEXT, SIZE), (SYMBOLS, SIZE), (SYMBOLS,))

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float32)
        stops = np.cumsum([int(np.prod(s)) for s in self.SHAPES])
        self.parts = [v.reshape(s) for v, s in zip(np.split(self.values, stops[:-1]), self.SHAPES)]

    @classmethod
    def first(cls, weight: np.ndarray) -> Model:
        """A model that predicts by frequency alone, with small random vectors."""
        draw = np.random.default_rng(1)
        context, target = (draw.normal(0, 0.1, SYMBOLS * SIZE) for _ in range(2))
        return cls(np.concatenate([context, np.ones(CONTEXT * SIZE), target, np.log(noise(weight))]))

    def predict(self, context: np.ndarray) -> np.ndarray:
        vectors, places, _, _ = self.parts
        return np.einsum("ncs,cs->ns", vectors.take(context, 0), places)

    def log10(self, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """log10 of the probability of each symbol after its context, normalised over all symbols."""
        _, _, targets, bias = self.parts
        weight, out = np.exp(bias), np.empty(len(symbol))
        for k in range(0, len(symbol), BLOCK):
            fit, own = self.predict(context[k:k + BLOCK]) @ targets.T, symbol[k:k + BLOCK]
            top = fit[np.arange(len(fit)), own] + bias[own]
            with np.errstate(over="ignore"):
                total = np.log(np.exp(fit) @ weight)
            if not np.isfinite(total).all():  # beyond the range of short floats
                total = np.logaddexp.reduce(fit.astype(float) + bias, 1)
            out[k:k + BLOCK] = top - total
        return out / np.log(10)

    def train(self, context: np.ndarray, symbol: np.ndarray, chance: np.ndarray, draw, squares: np.ndarray) -> None:
        """One noise-contrastive pass over the tokens in random order; all of a batch share their noise."""
        vectors, places, targets, bias = self.parts
        expected = np.log(NOISE * chance).astype(np.float32)
        order, steps = draw.permutation(len(symbol)), np.cumsum(chance)
        cells = np.arange(SYMBOLS * SIZE).reshape(SYMBOLS, SIZE)
        for k in range(0, len(order), BATCH):
            real, before = symbol[order[k:k + BATCH]], context[order[k:k + BATCH]]
            false = np.minimum(np.searchsorted(steps, draw.random(NOISE)), SYMBOLS - 1)
            inputs = vectors.take(before, 0)
            guess, wanted = np.einsum("ncs,cs->ns", inputs, places), targets.take(real, 0)
            up = 1 / (1 + np.exp(np.einsum("ns,ns->n", guess, wanted) + bias[real] - expected[real]))
            down = 1 / (1 + np.exp(expected[false] - bias[false] - guess @ targets[false].T))
            pull = up[:, None] * wanted - down @ targets[false]
            rows = np.concatenate([real, false])
            moves = np.concatenate([up[:, None] * guess, -(down.T @ guess)])
            spread = np.tile(pull, CONTEXT) * places.ravel()
            step = np.concatenate([
                np.bincount(cells.take(before, 0).ravel(), spread.ravel(), SYMBOLS * SIZE),
                np.einsum("ns,ncs->cs", pull, inputs).ravel(),
                np.bincount(cells.take(rows, 0).ravel(), moves.ravel(), SYMBOLS * SIZE),
                np.bincount(rows, np.concatenate([up, -down.sum(0)]), SYMBOLS)]) / len(real)
            squares += step * step
            self.values += RATE * step / np.sqrt(squares + 1e-8)


def noise(weight: np.ndarray) -> np.ndarray:
    """The chance of each symbol as noise: its frequency, with half a token more."""
    return (weight + 0.5) / (weight + 0.5).sum()


def contexts(symbol: np.ndarray, found: Tokens) -> np.ndarray:
    """The symbols before each token, nearest first; before a text there are ends."""
    out = np.zeros((len(symbol), CONTEXT), np.int64)
    for k in range(1, CONTEXT + 1):
        out[k:, k - 1] = np.where(found.place[k:] >= k, symbol[:-k], 0)
    return out


def count_words(texts: DataFrame) -> tuple[DataFrame, Counts]:
    """A table (word, ending, n) of all tokens in ``texts(text)``, and its ``Counts``."""
    def run(batches):
        for batch in batches:
            for _, data, offsets in chunks(batch.column("text")):
                found = tokens(data, offsets)
                word, at, n = np.unique(found.word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(found.ending[at]), pa.array(n)],
                                                 ["word", "ending", "n"])

    table = written(texts.select("text").mapInArrow(run, "word long, ending long, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    power = F.floor(F.log2("n"))
    sizes = sorted(map(tuple, table.groupBy(power.alias("p")).agg(F.count("*"), F.sum("n")).collect()), reverse=True)
    held, least = 0, 64
    for p, n, _ in sizes:
        held += n
        if held > HELD_WORDS:
            break
        least = p
    own = table.where((power >= least) | (F.col("word") == 0)).toArrow().sort_by("word")
    word, ending, n = (own.column(c).to_numpy() for c in ("word", "ending", "n"))
    top = np.lexsort((word, -n))
    top = top[word[top] != 0][:FREQUENT]
    symbol = np.zeros(len(word), np.int64)
    symbol[top] = np.arange(1, len(top) + 1)
    tokens_left, words_left = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for e, count, total in table.where("word <> 0").groupBy("ending").agg(F.count("*"), F.sum("n")).collect():
        tokens_left[e], words_left[e] = total, count
    tokens_left -= np.bincount(ending[top], n[top], ENDINGS)
    words_left -= np.bincount(ending[top], minlength=ENDINGS)
    weight = np.concatenate([[n[word == 0].sum()], n[top], np.zeros(FREQUENT - len(top)), tokens_left])
    return table, Counts(sum(x[2] for x in sizes), sum(x[1] for x in sizes), word, n, symbol, weight,
                         np.log10(tokens_left + 0.5 * (words_left + 1)))


def train(texts: DataFrame, counts: Counts, part) -> Model:
    """A model from ``texts(text)``; the column ``part`` (0 to ROUNDS - 1) says in which round each is used."""
    model = Model.first(counts.weight)
    chance = noise(counts.weight)
    for k in range(ROUNDS):
        start = model.values

        def run(batches):
            own, draw, squares, seen = Model(start.copy()), np.random.default_rng(k), np.zeros(len(start)), 0
            for batch in batches:
                for _, data, offsets in chunks(batch.column("text")):
                    found = tokens(data, offsets)
                    symbol, _ = counts.look_up(found)
                    own.train(contexts(symbol, found), symbol, chance, draw, squares)
                    seen += len(symbol)
            total = np.append(own.values.astype(float), 1) * seen
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["values"])

        total = tree_sum(texts.where(part == k).select("text").mapInArrow(run, "values binary"), np.zeros(len(start) + 1))
        if total[-1]:
            model = Model(total[:-1] / total[-1])
    return model


def score(docs: DataFrame, held_out) -> DataFrame:
    """Score every whole text of ``docs(doc_id, text)``, learning from rows where ``held_out`` is false.

    Tokens are words between white space, A-Z in lower case, and one end for each text.  Returns
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): tokens, those that occur
    in the training texts, all training tokens, and log10 of the text's probability by frequency
    alone (half a count more for every word and one unknown one) and by the model.

    A null text counts as empty: one end.  Rows with a null or repeated doc_id are scored one by one.
    Without training texts all tokens are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    learned = docs.where(~F.col("held_out"))
    table, counts = count_words(learned)
    model = train(learned, counts, F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)))
    base = np.log10(counts.total + 0.5 * (counts.distinct + 1))

    def run(batches):
        for batch in batches:
            for first, data, offsets in chunks(batch.column("text")):
                found = tokens(data, offsets)
                symbol, count = counts.look_up(found)
                value = model.log10(contexts(symbol, found), symbol)
                own = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
                shared = symbol > FREQUENT
                value[shared] += own[shared] - counts.rest[found.ending[shared]]
                texts = len(found.first)
                text = np.repeat(np.arange(texts), np.diff(found.first, append=len(symbol)))
                rare, place = np.unique(found.word[count < 0], return_inverse=True)
                pair, times = np.unique(text[count < 0] * len(rare) + place, return_counts=True)
                text_of, word_of = np.divmod(pair, max(len(rare), 1))
                stops = pa.array(np.searchsorted(text_of, np.arange(texts + 1)), pa.int32())
                rows = batch.slice(first, texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("held_out"),
                     *(pa.array(np.add.reduceat(v, found.first)) for v in (
                         np.ones(len(symbol), np.int64), (count >= 0).astype(np.int64), own - base, value)),
                     *(pa.ListArray.from_arrays(stops, pa.array(v)) for v in (rare[word_of], times))], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word", "times"]
    scored = materialize(docs.mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
             "word array<long>, times array<long>").withColumn("row", F.monotonically_increasing_id()))
    # What the tasks could not add for lack of a count is the same in both scores.
    rare = scored.select("row", F.explode(F.arrays_zip("word", "times")).alias("r")).select("row", "r.word", "r.times")
    n = F.coalesce("n", F.lit(0))
    added = (rare.join(table.select("word", "n"), "word", "left").groupBy("row")
             .agg(F.sum(F.col("times") * F.log10(n + 0.5)).alias("more"),
                  F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of all documents, by a model of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)))
