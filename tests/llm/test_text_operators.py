"""Each text operator against a plain version, an exact round trip or known content."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (ann, decontamination, graph, html_extraction, licenses, mixing, ngram_join,
                          substring_dedup, token_counts, toxicity)
from tests.llm.brute import ngram_components, without_repeats

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, odd and very long rows."""
    pick = random.Random(5)
    words = [a + b for a in "ka lo mi ne ru ta vi zo".split() for b in "bar den fil gos hum jar kel".split()]
    rows: list[str | None] = [None, "", " \t\n", "one", "One two", "one two", "ONE two é"]
    shared = pick.choices(words, k=60)
    for _ in range(12):
        base = pick.choices(words, k=120)
        rows.append(" ".join(base))
        for edits in (0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(120)] = pick.choice(words)
            rows.append("  ".join(copy))
        rows.append(" ".join(pick.choices(words, k=30) + shared + pick.choices(words, k=30)))
    rows.append("x" * 200_000)
    rows.append(" ".join(pick.choices(words, k=70_000)) + " " + " ".join(shared))
    return dict(enumerate(rows))


def test_ngram_join_equals_brute_force(spark, texts):
    short = {k: t for k, t in texts.items() if len(t or "") < 100_000}
    for size, percent in ((3, 90), (5, 80), (3, 60)):
        found = ngram_join.ngram_join(spark.createDataFrame(list(short.items()), SCHEMA), size, percent).collect()
        assert {r[0]: (r[1], r[2]) for r in found} == ngram_components(short, size, percent)


def test_substring_dedup_equals_brute_force(spark, texts):
    found = substring_dedup.substring_dedup(spark.createDataFrame(list(texts.items()), SCHEMA)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == without_repeats(texts, 20)


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(2)
    parts = ["a", "'s", "'", "12", "  ", "\n", " ", "!", "é", "՘", "<|endoftext|>", "\x1c", "\x85", "中",
             "\U0001f600", "　", "don't", "́", " ", "THE "]
    rows = list(texts.values()) + ["".join(pick.choices(parts, k=pick.randrange(15))) for _ in range(3000)]
    found = token_counts.token_counts(spark.createDataFrame(list(enumerate(rows)), SCHEMA), path, limit=100).collect()
    for row in found:
        text = rows[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text[:80]
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 100)


def test_long_texts_are_cut_between_words():
    text = "a b  c\n d" * 50
    cuts = list(token_counts.slices(text, 20))
    assert "".join(text[a:b] for a, b in cuts) == text and len(cuts) > 5
    assert all(text[b] == " " and not text[b - 1].isspace() and not text[b + 1].isspace() for _, b in cuts[:-1])


def test_decontamination_finds_edited_copies_only(spark):
    pick = random.Random(3)
    words = [f"{a}{b}" for a in "abcdefghij" for b in range(300)]
    items = [pick.choices(words, k=pick.randrange(15, 260)) for _ in range(60)]
    docs = []
    for k, item in enumerate(items):
        copy = [pick.choice(words) if pick.random() < 0.1 * (k % 2) else w for w in item]
        docs.append((k, " ".join(pick.choices(words, k=300) + copy + pick.choices(words, k=300)).upper()))
    docs += [(1000 + k, " ".join(pick.choices(words, k=500))) for k in range(40)] + [(2000, None), (2001, "")]
    found = decontamination.decontaminate(
        spark.createDataFrame(docs, SCHEMA),
        spark.createDataFrame([(k, ", ".join(i)) for k, i in enumerate(items)] + [(99, None), (98, "too short")],
                              "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(60)}
    assert all(r.score == 1 for r in found if r.doc_id % 2 == 0)


def test_alignment_score():
    a = np.arange(10, 30, dtype=np.uint64)
    gap = np.concatenate((a[:10], a[11:]))
    scores = decontamination.align([a, gap, a[:10], a + np.uint64(100)], [a] * 4)
    assert np.allclose(scores, [1, (19 - 0.5) / 20, 0.5, 0])


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults, invented for this test.
    pick = random.Random(4)
    words = [a + b for a in "ka lo mi ne ru ta vi zo".split() for b in "bar den fil gos hum jar kel".split()]
    bad = ["gruntling", "snorfbag", "wobblehead"]
    docs, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0
        text = pick.choices(words, k=60)
        for _ in range(3 * toxic):
            text.insert(pick.randrange(60), pick.choice(bad))
        docs.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(docs + [(900, None), (901, "")], SCHEMA)
    field = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in toxicity.score(docs, field).collect()}
    assert all((found[k].score >= 0.5) == (k % 4 == 0) for k in range(600))
    assert found[900].score < 0.5 and found[901].spans == []
    text = docs.where("doc_id = 0").first().text
    assert {text[s.start:s.stop] for s in found[0].spans} <= set(bad) and found[0].spans
    assert {r.doc_id for r in toxicity.drop_toxic(docs, field).collect()} == {k for k, r in found.items() if r.score < 0.5}


def test_marginals_equal_enumeration():
    field = toxicity.Field(np.empty(0, np.uint64), np.empty(0), -1.0, np.array([[0.5, -0.7], [0.2, 0.9]]), np.zeros(3))
    emission = {1: 2.0, 4: -0.5}
    total, toxic = 0.0, dict.fromkeys(emission, 0.0)
    for states in np.ndindex(*[2] * 6):
        score = sum(field.steps[a, b] for a, b in zip((0, *states), states))
        score += sum(field.bias + emission.get(k, 0.0) for k, s in enumerate(states) if s)
        total += np.exp(score)
        for k in toxic:
            toxic[k] += np.exp(score) * states[k]
    found = toxicity.marginals(field, np.array([0, 0]), np.array([1, 4]), np.array([2.0, -0.5]), np.array([6]))
    assert np.allclose(found, [toxic[1] / total, toxic[4] / total])


def test_neighbours_reach_the_promised_recall(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[1000:1400] = vectors[5]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found: dict[int, list] = {}
    for r in ann.search(table, table.where("id % 20 = 0 or id = 5"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    x, hits = vectors.astype(float), 0
    for query, near in found.items():
        score = x @ x[query]
        order = [k for k in np.lexsort((np.arange(3000), -score.round(9))) if k != query][:10]
        hits += len({k for k, _ in near} & set(order))
        assert len(near) == 10 and np.allclose([s for _, s in near], score[[k for k, _ in near]])
    assert len(found) == 151 and hits >= 0.9 * 1510
    assert [k for k, _ in found[5]] == list(range(1000, 1010))


def test_mixing_fills_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 100), ("a", "x", "2", 1000), ("a", "y", "3", 50), ("b", "x", "4", 5000)],
        "domain string, lang string, source string, capacity long")
    found = {r.source: r.budget for r in mixing.leaf_budgets(leaves, 1800, {("b",): 2}).collect()}
    assert found == {"1": 100, "2": 450, "3": 50, "4": 1200}


def test_mixing_meets_budgets(spark):
    rows = [(k, "ab"[k % 10 == 0], "en", "s", 10) for k in range(2000)] + [(5000, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, tokens int")
    chosen = mixing.mix(docs, max_epochs=3)
    used = {r.domain: (r.t, r.e) for r in chosen.groupBy("domain").agg(
        F.sum("tokens").alias("t"), F.max("epoch").alias("e")).collect()}
    assert used["b"] == (6000, 3) and 13_900 <= used["a"][0] <= 14_000
    assert chosen.exceptAll(mixing.mix(docs, max_epochs=3)).count() == 0


def test_licences(spark):
    mit = ('# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software, to deal'
           ' in it.\n# The above copyright notice and this permission notice shall be included in all\n# copies.\n'
           '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY')
    gpl = ("It is under the terms of the GNU General Public License as published by\nthe Free Software Foundation; "
           "either version 2 of the License, or later. Docs are licensed under CC BY-SA 4.0.")
    rows = [(1, mit), (2, gpl), (3, None), (4, ""), (5, "A notice without licence."), (6, "Released under the MIT License.")]
    found = {r.doc_id: r.licences for r in licenses.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["MIT"], 2: ["GPL-2.0-or-later", "CC-BY-SA-4.0"], 3: [], 4: [], 5: [], 6: ["MIT"]}


def test_every_known_sentence_passes_the_hint():
    import re
    assert all(re.search(licenses.HINT, s) for s in licenses.SENTENCES.values())
    assert {n for _, names in licenses.RULES for n in names} <= set(licenses.SENTENCES)


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We "
            "use cookies</div><div id=main><h1>Title &amp; more</h1><p>First <b>bold</b>\n text<p>Second&nbsp;one{}"
            "</div><div class='comments'><p>Nice!</div><footer>&copy; me</footer><script>'<p>no</p>'</script>")
    rows = [(k, "https://a.example/x", page.format(" more words" * k)) for k in range(1, 5)]
    rows += [(8, None, None), (9, "https://b.example", "plain <i>text"), (10, "https://c.example", "")]
    found = {r.page_id: r.text for r in html_extraction.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title & more First bold text Second one more words more words"
    assert (found[8], found[9], found[10]) == ("", "plain text", "")


def test_wrapper_generalises():
    one, two = (html_extraction.shape(x) for x in ("<ul><li>a<li>b</ul><hr><p>c", "<ul><li>a</ul><p>d"))
    wrapper, _ = html_extraction.merge([one, two])
    assert html_extraction.expression(wrapper) == "<ul> ( <li> #text </li> )+ </ul> [ <hr> ]? <p> #text </p>"


def test_every_similar_pair_of_a_crowded_bucket_is_found(spark):
    pick = random.Random(12)
    sets = {}
    for k in range(250):  # 60 elements that all share, and 40 of which each pair of sets shares 35 at most
        own = [1000 * k + j for j in range(40)]
        edits = pick.randrange(15)
        sets[pick.randrange(10**9)] = [*range(-60, 0), *own]
        sets[pick.randrange(10**9)] = [*range(-60, 0), *own[edits:], *range(-1000 * (k + 1), edits - 1000 * (k + 1))]
    table = spark.createDataFrame(list(sets.items()), "id long, value array<long>")
    found = {r.id: r.component for r in graph.bucket_components(
        table.select(F.lit(7).alias("bucket"), "id"), lambda ids: table.join(ids, "id", "left_semi"),
        lambda value: value, 80).collect()}
    whole = {k: set(v) for k, v in sets.items()}
    pairs = {(a, b) for a in whole for b in whole
             if a < b and 100 * len(whole[a] & whole[b]) >= 80 * len(whole[a] | whole[b])}
    assert len(pairs) > 150 and {(c, k) for k, c in found.items() if c != k} == pairs


def test_every_licence_is_found_in_its_official_words(spark):
    gnu = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{}"
    later = "; either version {} of the License, or\n * (at your option) any later version."
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
             "documentation files, to deal in the Software.\n\nThe above copyright notice and this permission notice shall "
             "be included in all\ncopies or substantial portions of the Software.\n\n")
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is granted.\n\n"
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:\n\n"
           "1. Redistributions of source code must retain the above copyright notice.\n\n"
           "2. Redistributions in binary form must reproduce the above copyright\nnotice.\n\n")
    cases = [
        ("MIT", grant + as_is), ("MIT", grant), ("MIT", "Released under the MIT License."),
        ("ISC", isc + as_is), ("ISC", isc), ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", bsd + "3. Neither the name of the copyright holder nor the names of its contributors\nmay be used "
                               "to endorse or promote products derived from\nthis software without permission."),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file'),
        ("GPL-2.0-or-later", gnu.format("", later.format(2))), ("GPL-3.0-or-later", gnu.format("", later.format(3))),
        ("LGPL-2.0-or-later", gnu.format("Lesser ", later.format(2))),
        ("LGPL-3.0-or-later", gnu.format("Lesser ", later.format(3))),
        ("AGPL-3.0-or-later", gnu.format("Affero ", later.format(3))),
        ("GPL", gnu.format("", ".")), ("LGPL", gnu.format("Lesser ", ".")), ("AGPL", gnu.format("Affero ", ".")),
        ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
        ("MPL-2.0", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of "
                    "the MPL was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/."),
        *((f"CC-{x}-4.0", f"This work is licensed under CC {x} 4.0.") for x in ("BY", "BY-SA", "BY-NC", "BY-NC-SA")),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    found = {r.doc_id: r for r in licenses.scan_licences(
        spark.createDataFrame([(k, text) for k, (_, text) in enumerate(cases)], SCHEMA)).collect()}
    assert [(found[k].licences, text) for k, (_, text) in enumerate(cases)] == [([name], text) for name, text in cases]
    assert {x for r in found.values() for x in r.sentences} == set(licenses.SENTENCES)
    assert {name for name, _ in cases} == {name for name, _ in licenses.RULES}


def test_edited_copies_are_found_however_many_there_are(spark):
    item = [f"word{k}" for k in range(60)]
    edited = " ".join("other" if k % 6 == 5 else w for k, w in enumerate(item))
    docs = [(0, " ".join(item)), *((k, edited) for k in range(1, 101))]
    found = decontamination.decontaminate(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(101))


def test_bound_for_a_group_holds_for_each_of_its_sizes(spark):
    need = graph.needed(80, 6)
    rows = spark.createDataFrame([(13, 13, 15)], "size long, low long, high long")
    group, *single = rows.select(need(F.col("size"), F.col("low"), F.col("high")),
                                 *[need(F.col("size"), F.lit(n), F.lit(n)) for n in (13, 14, 15)]).first()
    assert group <= min(single)
