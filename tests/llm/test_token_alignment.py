"""Token alignment against a plain loop over all token pairs of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from eventide.llm.perfect_hash import PerfectHash
from eventide.llm.token_alignment import align_tokens
from eventide.llm.token_counts import byte_characters

TEXTS = ["Hello world, it's a test.", " two  spaces\nand\tlines ", "naïve 中文字 😀 text", None, "", "a▁b and more",
         "x" * 3000, "the the the", "Hello world, it's a test.", "<s> and <|endoftext|>", "\x00 \x1c odd\r\n", "   "]


def plain(texts, folder):
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: x for x, c in byte_characters().items()}

    def ends(pieces):
        place, out = 0, []
        for k, piece in pieces:
            out.append((k, place, place + len(piece)))
            place += len(piece)
        return out

    aligned = []
    for text in texts:
        x = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        y = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
             for k in b.encode(text or "")]
        if not text or not b"".join(p for _, p in x) == b"".join(p for _, p in y) == (" " + text).encode():
            aligned.append(None)
            continue
        x, y = ends(x), ends(y)
        links = [(i, j) for i, s, t in x for j, u, v in y if s < v and u < t]
        cuts = sorted({t for *_, t in x} & {v for *_, v in y})
        groups = [(",".join(str(i) for i, s, t in x if c < t <= d), ",".join(str(j) for j, u, v in y if c < v <= d))
                  for c, d in zip([0, *cuts], cuts)]
        aligned.append((len(x), len(y), groups, links))
    count = Counter(pair for one in aligned if one for pair in set(one[3]))
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if one is None else
            (one[0], one[1], len(one[2]), len(one[3]), sum(count[p] == highest[p[0]] for p in one[3]),
             sum(count[p] for p in one[3]), hashlib.sha256(";".join("|".join(g) for g in one[2]).encode()).hexdigest())
            for one in aligned]


def check(spark, texts, **options):
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame([(k, t, 7, "p") for k, t in enumerate(texts)],
                                  "doc_id long, text string, n_best int, pair string").repartition(3)
    got = align_tokens(table, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), **options)
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain(texts, folder)


def test_alignment_equals_plain_loop(spark):
    check(spark, TEXTS)


def test_pairs_over_several_tables(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeéfg'. \n1", k=draw.randint(1, 9))) for _ in range(200)]
    check(spark, [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(60)], table_pairs=300)


def test_empty_table(spark):
    check(spark, [])
    check(spark, [None, ""])


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 2 ** 62, 100_000)
    table = PerfectHash(keys)
    assert sorted(table.find(np.unique(keys))) == list(range(len(np.unique(keys))))
    assert (table.find(np.arange(-50, 0)) == -1).all()
    assert len(PerfectHash(np.empty(0, np.int64)).find(keys[:3])) == 3
