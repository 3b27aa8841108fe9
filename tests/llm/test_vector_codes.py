"""Vector codes against a plain loop over all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from eventide.llm.vector_codes import EntryTree, encode

SCHEMA = "vec_id long, vector array<double>, label string, code string, v int, error int, same int"


def plain(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[k * size:(k + 1) * size] for k in range(parts)] for _, v, _ in kept]
    books = [[c[k] for c in cut[:entries]] for k in range(parts)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(books[k]))

    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for c in cut:
            for k, part in enumerate(c):
                groups[k][nearest(k, part)[1]].append(part)
        books = [[[sum(x) // len(g) for x in zip(*g)] if g else e for g, e in zip(group, book)]
                 for group, book in zip(groups, books)]
    out, labels = [], {}
    for (i, _, label), c in zip(kept, cut):
        found = [nearest(k, part) for k, part in enumerate(c)]
        error = sum(d for d, _ in found)
        labels[label] = labels.get(label, 0) + error
        out.append((i, label, "".join(f"{n:02x}" for _, n in found), error))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, code, error, labels[label], digest) for i, label, code, error in out)


def test_codes_equal_plain_loop(spark):
    draw = random.Random(5)
    rows = [(i, [round(draw.gauss(0, 1), 1) for _ in range(8)], draw.choice(["a", "b", None])) for i in range(300)]
    rows += [(300 + i, rows[i][1], "a") for i in range(40)]  # repeated vectors: ties between entries
    rows += [(400, None, "a"), (401, [1.0, None] * 4, "a"), (402, [float("nan")] * 8, "a"),
             (403, [float("inf")] * 8, None)]
    table = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA).repartition(5)
    got = encode(table, parts=4, entries=50, rounds=3)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 4, 50, 3)


def test_few_and_repeated_rows(spark):
    def codes(rows):
        return sorted(map(tuple, encode(spark.createDataFrame([(*r, "", 0, 0, 0) for r in rows], SCHEMA)).collect()))
    assert codes([]) == []
    assert codes([(1, None, "a")]) == []
    same = codes([(1, [0.5] * 4, "a"), (1, [0.5] * 4, "a"), (2, [0.25] * 4, None), (3, [1.0] * 8, "a")])
    assert [r[:4] for r in same] == [(1, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02020202", 0, 0)]
    with pytest.raises(ValueError):
        codes([(1, [1.0, 2.0, 3.0], "a")])


@pytest.mark.parametrize("spread", [1, 3, 1000, 2 ** 25])
def test_tree_finds_the_lowest_nearest_entry(spread):
    draw = np.random.default_rng(spread)
    entries = draw.integers(-spread, spread + 1, (400, 3))
    points = np.concatenate([entries[:50], draw.integers(-spread, spread + 1, (500, 3))])
    number, distance = EntryTree(entries).nearest(points)
    every = ((points[:, None] - entries) ** 2).sum(2)
    assert (distance == every.min(1)).all()
    assert (number == every.argmin(1)).all()
