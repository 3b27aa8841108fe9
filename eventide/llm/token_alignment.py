"""Align the tokens of two tokenizers, and count in how many documents each pair of them meets.

Both tokenizers cut a text into pieces of its bytes.  Two tokens are linked where their bytes
overlap, and places where both end cut the text into groups.  How often a pair of token ids is
linked corpus-wide tells which links are the usual ones.

1. Every task aligns its documents and writes which pairs they hold, with their numbers of documents.
2. The distinct pairs get positions by a minimal perfect hash; every task adds its numbers to a dense
   vector, and the vectors are added in a tree.
3. The documents are aligned again, and each link's count is looked up.

Neither tokenizer merges across a single space between two words, so a word is aligned once for
each run of texts, not at every occurrence.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from itertools import chain, count as counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.perfect_hash import PerfectHash
from eventide.llm.token_counts import SETTLED, SPLIT, byte_characters
from eventide.llm.trees import tree_sum
from eventide.session import materialize, written

#: Characters of text that are aligned at once.
CHUNK = 12_000_000
#: Pairs in one table.  With more, further tables follow, each in a pass of its own.
TABLE_PAIRS = 8_000_000


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists end to end, and their lengths."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(lengths.sum())), lengths


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of successive runs of ``values``, which may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(counts)], prepend=0)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, each value once."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that start at ``first`` and have ``length`` members, end to end."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(int(length.sum()))


class Alignment(NamedTuple):
    """Aligned pieces of text; a piece that either tokenizer does not give back exactly is not ``good``."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    first: np.ndarray    # links of each piece: a range of ``pairs``
    n_links: np.ndarray
    pairs: np.ndarray    # id by A * size of B's vocabulary + id by B


class TokenizerPair:
    """Tokenizer A (JSON text of a byte-level BPE tokenizer) beside B (a sentencepiece model).

    A text is encoded with a space before it, which B adds by itself.
    """

    def __init__(self, a: str, b: bytes):
        import regex
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        unmapped = {c: x for x, c in byte_characters().items()}
        self.bytes_a = [b""] * self.a.get_vocab_size(with_added_tokens=True)
        for token, k in self.a.get_vocab(with_added_tokens=True).items():
            self.bytes_a[k] = bytes(unmapped[c] for c in token) if all(c in unmapped for c in token) else token.encode()
        self.sizes_a = np.fromiter(map(len, self.bytes_a), np.int64)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
                        for k, name in enumerate(names)]
        self.settled, self.ranked = regex.compile(SETTLED), self._ranked(json.loads(a))
        kind = json.loads(a)["pre_tokenizer"] or {}
        apart = (kind.get("type") == "ByteLevel" and kind.get("use_regex", True)
                 and not any(re.search("[^▁]▁", name) for name in names))
        self.cut = re.compile(r"(?<=\S) (?=\S)" if apart else r"(?!)")

    def _ranked(self, tokenizer: dict):
        """A faster encoder with the same merges, if ids follow their order; else None."""
        import tiktoken

        model = tokenizer["model"]
        merged = [model["vocab"].get("".join(m) if isinstance(m, list) else m.replace(" ", "", 1)) for m in model["merges"]]
        if None in merged or merged != sorted(merged) or len(merged) + 256 != len(model["vocab"]):
            return None
        return tiktoken.Encoding("ranked", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={self.bytes_a[k]: k for k in model["vocab"].values()})

    def encode_a(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of each piece after a space, end to end, and their numbers.

        Pieces that neither begin nor end with white space are encoded as one text, since no token
        crosses the spaces between them.  Characters whose class may be disputed are left to A itself.
        """
        fast = np.fromiter((p.strip() == p != "" and self.settled.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        fast &= self.ranked is not None
        joined = [" " + p for p, f in zip(pieces, fast) if f]
        ids = np.array(self.ranked.encode_ordinary("".join(joined)) if joined else [], np.int64)
        stops = np.cumsum(np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined)))
        counts = np.diff(np.searchsorted(np.cumsum(self.sizes_a[ids]), stops, "right"), prepend=0)
        rest = self.a.encode_batch_fast([" " + p for p, f in zip(pieces, fast) if not f], add_special_tokens=False)
        others, more = flat([x.ids for x in rest])
        number = np.empty(len(pieces), np.int64)
        number[fast], number[~fast] = counts, more
        first = np.empty(len(pieces), np.int64)
        first[fast], first[~fast] = np.cumsum(counts) - counts, len(ids) + np.cumsum(more) - more
        return np.concatenate([ids, others])[ranges(first, number)], number

    def align(self, pieces: list[str], with_groups: bool = True) -> Alignment:
        """Align each of ``pieces`` for itself; the groups are written out only on demand."""
        a, n_a = self.encode_a(pieces)
        b = self.b.encode(pieces, num_threads=1)
        text = np.frombuffer("".join([" " + p for p in pieces]).encode(), np.uint8)
        length = np.fromiter((len(p.encode()) + 1 for p in pieces), np.int64, len(pieces))
        b, n_b = flat(b)
        good = self._exact(a, n_a, self.bytes_a, text, length) & self._exact(b, n_b, self.bytes_b, text, length)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        # Good pieces have equally many bytes on both sides, so one row of byte offsets serves them all.
        end_a = np.cumsum(np.fromiter(map(len, self.bytes_a), np.int64)[a])
        end_b = np.cumsum(np.fromiter(map(len, self.bytes_b), np.int64)[b])
        stop = np.concatenate([[0], end_a])[np.cumsum(n_a)]
        cuts, both = np.union1d(end_a, end_b), np.intersect1d(end_a, end_b, assume_unique=True)
        pairs = a[np.searchsorted(end_a, cuts)] * len(self.bytes_b) + b[np.searchsorted(end_b, cuts)]
        last_link, last_group = np.searchsorted(cuts, stop, "right"), np.searchsorted(both, stop, "right")
        n_links, n_groups = np.diff(last_link, prepend=0), np.diff(last_group, prepend=0)
        groups = self._written(a, b, end_a, end_b, both, n_a, n_b, good) if with_groups else []
        return Alignment(good, n_a, n_b, n_groups, groups, last_link - n_links, n_links, pairs)

    @staticmethod
    def _exact(ids, counts, table, text, length) -> np.ndarray:
        """Which pieces of ``text``, with ``length`` bytes each, their tokens give back exactly."""
        good = sums(np.fromiter(map(len, table), np.int64)[ids], counts) == length
        joined = np.frombuffer(b"".join(map(table.__getitem__, ids[np.repeat(good, counts)].tolist())), np.uint8)
        wrong = np.flatnonzero(joined != text[np.repeat(good, length)])
        good[np.flatnonzero(good)[np.searchsorted(np.cumsum(length[good]), wrong, "right")]] = False
        return good

    @staticmethod
    def _written(a, b, end_a, end_b, both, n_a, n_b, good) -> list[str]:
        """The groups of each piece as text: A's ids, then B's."""
        side = np.concatenate([2 * np.searchsorted(both, end_a), 2 * np.searchsorted(both, end_b) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        mark = np.where(np.diff(side, append=-1) == 0, 0, 1 + side % 2)
        last = np.cumsum(n_a + n_b)
        mark[last[good] - 1] = 3
        ids = np.concatenate([a, b])[order]
        text = np.array([f"{k}{m}" for m in (",", "|", ";", "") for k in range(int(ids.max(initial=0)) + 1)], object)
        words = text[mark * (len(text) // 4) + ids].tolist()
        return ["".join(words[x:y]) for x, y in zip((last - n_a - n_b).tolist(), last.tolist())]

    def align_texts(self, texts: list[str | None], with_groups: bool = True) -> tuple[Alignment, np.ndarray, np.ndarray]:
        """Align whole texts.

        Returns the aligned distinct pieces, then for the pieces of all texts in order their
        numbers, and how many each text has (0 if it is empty, null or not given back exactly).
        """
        number: dict[str, int] = defaultdict(counter().__next__)  # in order of first occurrence
        held = [list(map(number.__getitem__, self.cut.split(t))) if t else [] for t in texts]
        found = self.align(list(number), with_groups)
        piece, count = flat(held)
        whole = sums(~found.good[piece], count) == 0
        return found, piece[np.repeat(whole, count)], count * whole


def text_chunks(batch: pa.RecordBatch, size: int = CHUNK):
    """Runs of rows with about ``size`` characters of text, as (rows, texts)."""
    first, held, texts = 0, 0, []
    for k, text in enumerate(batch.column("text")):
        texts.append(text.as_py())
        held += len(texts[-1] or "")
        if held >= size:
            yield batch.slice(first, k + 1 - first), texts
            first, held, texts = k + 1, 0, []
    if texts:
        yield batch.slice(first), texts


def document_pairs(found: Alignment, piece: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of some texts, and how many of the texts hold each."""
    text = np.repeat(np.arange(len(count)), count)
    text, piece = np.divmod(distinct(text * len(found.good) + piece), max(len(found.good), 1))
    known, local = np.unique(found.pairs, return_inverse=True)
    places = local[ranges(found.first[piece], found.n_links[piece])]
    held = distinct(np.repeat(text, found.n_links[piece]) * len(known) + places)
    number = np.bincount(held % max(len(known), 1), minlength=len(known))
    return known[number > 0], number[number > 0]


def align_tokens(docs: DataFrame, a_path: str, b_path: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align the tokens of each of ``docs(doc_id, text)`` by the tokenizers in two files.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens of both
    kinds, groups and links; links whose pair is in as many documents as any pair of its A id; the
    sum of those numbers over all links; a digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or not given back exactly by one tokenizer have no tokens: zeros and
    an empty digest.  Every row counts as a document, also where doc_id is null or repeated.
    """
    with open(a_path, encoding="utf-8") as file:
        a = file.read()
    with open(b_path, "rb") as file:
        b = file.read()

    def tokenizers() -> TokenizerPair:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        return TokenizerPair(a, b)

    def pairs(batches):
        both = tokenizers()
        for batch in batches:
            for _, texts in text_chunks(batch):
                pair, number = document_pairs(*both.align_texts(texts, with_groups=False))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.list_(pa.int64())) for x in (pair, number)], ["pair", "documents"])

    counts = written(docs.select("text").mapInArrow(pairs, "pair array<long>, documents array<long>"), "token-pairs")
    distinct = written(counts.select(F.explode("pair").alias("pair")).distinct(), "distinct-pairs")
    tables = max(1, -(-distinct.count() // table_pairs))
    size_b = len(TokenizerPair(a, b).bytes_b)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    for k in range(tables):
        # All pairs of an A id are in one table, so its highest count is known there.
        own = distinct.where(F.expr(f"pair div {size_b} % {tables} = {k}")).toArrow().column("pair")
        table = PerfectHash(own.to_numpy())
        table_sent = docs.sparkSession.sparkContext.broadcast(table)

        def dense(batches):
            table, total = table_sent.value, np.zeros(len(table_sent.value.keys), np.int64)
            for batch in batches:
                place = table.find(batch.column("pair").flatten().to_numpy())
                np.add.at(total, place[place >= 0], batch.column("documents").flatten().to_numpy()[place >= 0])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.large_binary()).cast(pa.binary())], ["values"])

        total = tree_sum(counts.mapInArrow(dense, "values binary"), np.zeros(len(table.keys), np.int64))
        highest = np.zeros(len(TokenizerPair(a, b).bytes_a), np.int64)
        np.maximum.at(highest, table.keys // size_b, total)
        total_sent = docs.sparkSession.sparkContext.broadcast((total, total == highest[table.keys // size_b]))
        last = k == tables - 1

        def look_up(batches):
            both, table, (total, best) = tokenizers(), table_sent.value, total_sent.value
            for batch in batches:
                for rows, texts in text_chunks(batch):
                    found, piece, count = both.align_texts(texts)
                    place = table.find(found.pairs)
                    values = [np.where(place >= 0, v[place], 0) if len(v) else np.zeros(len(place), np.int64)
                              for v in (best.astype(np.int64), total)]
                    links = [np.diff(np.concatenate([[0], np.cumsum(v)])[np.append(found.first, len(v))]) for v in values]
                    stop = np.cumsum(count)

                    def summed(of_piece):
                        return np.diff(np.concatenate([[0], np.cumsum(of_piece[piece])])[stop], prepend=0)

                    text = [";".join(map(found.groups.__getitem__, piece[x:y].tolist())) for x, y in zip(stop - count, stop)]
                    yield pa.RecordBatch.from_arrays([
                        rows.column("doc_id"), pa.nulls(len(texts), pa.string()) if last else rows.column("text"),
                        *(pa.array(summed(v)) for v in (found.n_a, found.n_b, found.n_groups, found.n_links)),
                        *(pa.array(summed(v) + rows.column(c).to_numpy()) for v, c in zip(links, ("n_best", "count_sum"))),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in text])], names)

        names = ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        rows = rows.select("doc_id", "text", "n_best", "count_sum").mapInArrow(
            look_up, "doc_id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                     "count_sum long, groups_sha256 string")
        if not last:
            rows = materialize(rows)
    return rows.drop("text")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all documents by a byte-level and a piece tokenizer."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
