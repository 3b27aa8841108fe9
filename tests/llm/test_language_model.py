"""The language model: counts and base scores against a plain loop, normalised and better than chance."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import language_model as lm

SCHEMA = "doc_id long, text string, word int, n string, row int"


def table(spark, rows):
    return spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], SCHEMA).repartition(4)


def words_of(text):
    lower = {c: c + 32 for c in range(65, 91)}
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)), None]


def texts(n):
    """Texts in two made-up languages whose words never mix."""
    draw = random.Random(3)
    stock = [[a + b for a in first for b in second] for first, second in (
        (["ba", "do", "KI", "lu"], ["", "ra", "to", "mi."]), (["ÿst", "grö", "Wen"], ["", "der", "ten", "ig", "x"]))]
    return [" ".join(draw.choices(stock[k % 2], k=draw.randint(0, 60))) for k in range(n)]


@pytest.mark.parametrize("held", [1 << 18, 8])
def test_counts_and_base_score(spark, monkeypatch, held):
    monkeypatch.setattr(lm, "HELD_WORDS", held)  # with 8, most counts are joined
    rows = [*enumerate(texts(120)), (200, None), (201, ""), (202, "new words only"), (203, "new words only"), (203, "x"),
            (203, "x"), (None, "ba \n\t ba\x0b中文 A")]
    held_out = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))
    got = lm.score(table(spark, rows), held_out).collect()
    known = Counter(w for k, t in rows if k is None or k % 4 != 2 for w in words_of(t))
    total = sum(known.values())
    want = []
    for k, t in rows:
        found = words_of(t)
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in found)
        want.append((str(k), k is not None and k % 4 == 2, len(found), sum(known[w] > 0 for w in found), total,
                     pytest.approx(base)))
    got_rows = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert got_rows == sorted(want, key=lambda x: (x[:5], x[5].expected))
    same = [r.score for r in got if r.doc_id == 203]
    assert len(same) == 3 and len({round(s, 4) for s in same}) == 2


def test_model_beats_frequency_on_held_out_texts(spark):
    rows = lm.score(table(spark, enumerate(texts(3000))), F.col("doc_id") % 5 == 1).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.1  # knowing the language halves the number of likely words: log10(2) = 0.3


def test_probabilities_sum_to_one(spark):
    _, counts = lm.count_words(table(spark, enumerate(texts(50))))
    draw = np.random.default_rng(1)
    for size in (1, 12):  # the second exceeds the range of short floats
        model = lm.Model(draw.normal(0, size, sum(int(np.prod(s)) for s in lm.Model.SHAPES)) / 2)
        context = np.repeat(draw.integers(0, lm.SYMBOLS, (1, lm.CONTEXT)), lm.SYMBOLS, 0)
        assert (10 ** model.log10(context, np.arange(lm.SYMBOLS))).sum() == pytest.approx(1, abs=1e-3)
    # Words that share the symbol of an ending, and one unknown word, have all of its probability.
    rest = counts.symbol == 0
    rest &= counts.word != 0
    assert rest.sum() + (counts.symbol > 0).sum() + 1 == counts.distinct
    assert (10 ** counts.rest).sum() == pytest.approx((counts.count[rest] + 0.5).sum() + lm.ENDINGS / 2)


def test_without_texts(spark):
    assert lm.score(table(spark, []), F.lit(False)).collect() == []
    alone = lm.score(table(spark, [(1, "a b"), (2, None)]), F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in alone] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
