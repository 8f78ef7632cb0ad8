"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from normflat.llm import negatives


def plain_negatives(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> list[tuple]:
    out = []
    for a in anchors:
        label, v = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, (m, w) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(k, (centres[k % 5] + rng.normal(size=6) * spread).astype("f4").tolist(), k * k % 7) for k in range(900)]
    rows += [(k, rows[5][1], k % 3) for k in range(900, 1000)]  # one vector many times, so scores tie
    rows += [(1000, [1.0, 2.0], 1), (1001, [0.0] * 6, 1), (1050, [-3.0] * 6, 99)]  # the last one is alone with its label
    good = {i: (m, [math.floor(256 * x) for x in v]) for i, v, m in rows}
    rows += [(1100, None, 1), (1150, [math.nan] * 6, 1), (1200, [None] * 6, 1), (1250, [math.inf] * 6, 1), (1300, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += [rows[50], rows[51], rows[100]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string").repartition(3)
    vectors = negatives.labelled_vectors(table)
    got = sorted(tuple(r) for r in negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0")).collect())
    assert got == plain_negatives(good, [i for i in good if i % 50 == 0]) and len(got) > 100


def test_negatives_of_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, 1, [2, 0]), (1, 1, [100, 0]), (2, 2, [60, 5]), (3, 2, [-9, 0])], "vec_id long, label long, v array<long>")
    assert [tuple(r) for r in negatives.hard_negatives(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 200, 120)]
    assert negatives.hard_negatives(table.where("vec_id > 5"), table.where("vec_id > 5")).count() == 0
    assert negatives.hard_negatives(table, table.where("vec_id > 5")).count() == 0


def test_reading_stops_at_the_threshold():
    rng = np.random.default_rng(1)
    v = rng.integers(-5, 5, (4000, 3))
    v[17] = [900, -900, 900]
    lists = np.argsort(v, axis=0, kind="stable").T.astype("<u2")
    block = negatives.Block(np.arange(4000), np.zeros(4000, int), v, lists)
    asked, scores = [], block.scores
    block.scores = lambda a, rows=slice(None): (asked.append(rows), scores(a, rows))[1]
    window = np.array([[0]]), np.array([[10**9]])
    hits = list(negatives.search(block, np.array([-1]), np.array([0]), np.array([[3, -3, 3]]), *window, 1, True))
    assert [h[2].tolist() for h in hits] == [[17]] and sum(map(len, asked)) < 100


def test_an_anchor_keeps_few_partners_of_many_blocks():
    rng = np.random.default_rng(2)
    v = rng.integers(-9, 10, (3000, 4))
    v[500:2500] = v[7]  # many equal scores
    labels = np.arange(3000) % 3
    ids, low, high = np.arange(5), np.full((5, 2), 0), np.array([[60, 20]] * 5)
    best = negatives._Best(ids, labels[:5], v[:5], low, high, 3, False)
    for at in range(0, 3000, 500):
        part = v[at:at + 500]
        best.add(negatives.Block(np.arange(at, at + 500), labels[at:at + 500], part, np.argsort(part, axis=0, kind="stable").T.astype("<u2")))
    expected = []
    for a in range(5):
        scored = sorted((-int(v[a] @ v[i]), i) for i in range(3000) if labels[i] != labels[a])
        expected += [(a, w, i, -s) for w, top in enumerate((60, 20)) for s, i in [x for x in scored if 0 <= -x[0] <= top][:3]]
    assert sorted(zip(*best.hits().to_pydict().values())) == sorted(expected)
