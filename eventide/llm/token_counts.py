"""Count the tokens of whole texts without tokenizing each occurrence of a word.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges inside each of
them, so equal pre-tokens always give equally many pieces.  Each task keeps a table of the
pre-tokens it has seen with their number of pieces, fills it once for each distinct pre-token,
and joins it to the pre-token frequencies of every document.  No token ids are kept.  The table
stays in the task: shuffling a row for each document and pre-token would move more than the
texts themselves.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level tokenizers that use the common expression.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters long in Unicode, whose classes all versions agree on.  Texts with others are split by
#: the tokenizer itself.
SETTLED = r"[\x00-ͷЀ-ҁ‐-‧€ぁ-ゖァ-ヺ一-龥가-힣]*+"
TABLE_SIZE = 1_000_000
SLICE = 1_000_000


def slices(text: str, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Cut a long text at spaces between two words, where pre-tokens never join."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut >= 0 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace() or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield start, cut
        start = cut
    yield start, len(text)


def token_counter(tokenizer: str):
    """A function from text to number of tokens, for the JSON text of a byte-level BPE tokenizer."""
    import regex
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    split, settled = regex.compile(SPLIT), regex.compile(SETTLED)
    special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    unmapped = {c: b for b, c in byte_characters().items()}
    pieces: dict[str, int] = {}

    def pretokens(text: str) -> Counter:
        if settled.fullmatch(text):
            found = Counter()
            for a, b in slices(text):
                found.update(split.findall(text, a, b))
            return found
        return Counter(bytes(unmapped[c] for c in token).decode()
                       for token, _ in library.pre_tokenizer.pre_tokenize_str(text))

    def count(text: str | None) -> int:
        if not text:
            return 0
        total, begin = 0, 0
        for found in [*cut.finditer(text), None]:
            part = pretokens(text[begin:found.start() if found else None])
            new = [token for token in part if token not in pieces]
            if new:
                if len(pieces) > TABLE_SIZE:
                    pieces.clear()
                    new = list(part)
                pieces.update(zip(new, (len(x) for x in library.encode_batch_fast(new, add_special_tokens=False))))
            total += sum(n * pieces[token] for token, n in part.items())
            if found:
                total, begin = total + 1, found.end()
        return total

    return count


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level tokenizers write each byte.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Tokens of each of ``docs(doc_id, text)`` by the byte-level BPE tokenizer in a JSON file.

    Returns (doc_id, n_bytes, n_tokens, over_limit): UTF-8 bytes, tokens without added begin or
    end marks, and whether there are more than ``limit``.  A special token's string inside a text
    is one token, as in the tokenizer's own default.  A null text counts as empty.  Rows keep
    their doc_id, null or repeated ones too.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = json.loads(tokenizer)
    if (kind["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kind["pre_tokenizer"]["add_prefix_space"] \
            or not kind["pre_tokenizer"].get("use_regex", True) or kind["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space can be counted")

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        count = token_counter(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([count(t.as_py()) for t in batch.column(2)], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they fit a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
