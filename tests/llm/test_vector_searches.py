"""Hard negatives and whitening against plain versions on vectors made up here."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rdfsplit.llm import hard_negatives, vector_index, whitening

RNG = np.random.default_rng(4)
INF, NAN = float("inf"), float("nan")
ROWS = "vec_id long, embedding array<float>, label int, asked string, vector int, id string"


def frame(spark, rows):
    # Further columns carry names that the operators use inside.
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], ROWS)


def plain_negatives(rows, anchor):
    good = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), y) for i, v, y in rows
            if None not in (i, v, y) and len(v) and None not in v and np.isfinite(np.array(v, float)).all()]
    out = []
    for i, v, y in good:
        if not anchor(i):
            continue
        scored = sorted((-int(v @ w), j, z) for j, w, z in good if len(w) == len(v) and j != i)
        for p, j, _ in [s for s in scored if s[2] == y][:5]:
            fits = [(s, n) for s, n, z in scored if z != y and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(i, j, rank, n, -p, -s) for rank, (s, n) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("n,length", [(700, 9), (3000, 16), (40, 1)])
def test_hard_negatives_equal_all_pairs(spark, n, length):
    centres = RNG.normal(size=(6, length))
    rows = [(i, (centres[i % 6] + RNG.normal(size=length)).tolist(), int(RNG.integers(0, 4))) for i in range(n)]
    # A third of all rows hold one vector, some under the anchor's label.
    rows = [(i, rows[0][1] if i % 3 == 0 else v, y) for i, v, y in rows]
    got = hard_negatives.hard_negatives(spark, frame(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 50 == 0)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(i, [1.0, i / 40, 0.5], i % 2) for i in range(40)] + [(None, [1.0] * 3, 0), (50, None, 0), (100, [1.0] * 3, None), (150, [NAN, 1.0, 1.0], 0)]
    rows += [(200, [None, 1.0, 1.0], 1), (250, [], 1), (300, [0.0] * 3, 0), (350, [1e30] * 3, 0), (400, [1.0, 2.0], 0), (401, [1.0, 2.0], 0), (402, [0.7, 1.0], 1), (450, [9.0], 0)]
    got = hard_negatives.hard_negatives(spark, frame(spark, rows), F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == plain_negatives([r for r in rows if r[0] != 350], lambda i: i % 50 == 0)
    # A zero vector scores 0 with everything, which is within any share of 0.
    assert {r["anchor_id"] for r in got} == {300, 400}
    assert hard_negatives.hard_negatives(spark, frame(spark, rows[:0]), F.col("vec_id") % 50 == 0).count() == 0


def test_cells_come_in_falling_order():
    a, b = RNG.normal(size=5), RNG.normal(size=7)
    walked = list(hard_negatives.cells_by_bound(a, b))
    assert [w[0] for w in walked] == pytest.approx(sorted((a[:, None] + b).ravel(), reverse=True))
    assert len({w[1:] for w in walked}) == 35


def test_whitened_vectors_equal_a_dense_solution(spark):
    x = RNG.normal(size=(500, 8)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.3, 0.2, 0.1]) + 5
    rows = [(i, x[i % 400].tolist(), 0) for i in range(600)]
    got = whitening.whiten(spark, frame(spark, rows)).collect()
    whole = {i: tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).tolist()) for i, v, _ in rows}
    fit = np.array(sorted(set(whole.values())))
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert Counter(r["vec_id"] for r in got) == Counter({i: 4 for i in range(600)})
    signs = defaultdict(set)
    for r in got:
        v = np.array(whole[r["vec_id"]])
        expected = (v - sums / n) @ vectors[:, -r["component"]] / values[-r["component"]] ** 0.5
        assert abs(r["whitened"]) == pytest.approx(abs(expected), rel=1e-9, abs=1e-9)
        signs[r["component"]].add(expected * r["whitened"] > 0)
        assert (r["n"], r["deviation"]) == (n, int(((n * v - sums) ** 2).sum()))
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [0.0, -0.0], 0), (None, [0.0, 2.0], 0), (3, None, 0), (4, [NAN, 1.0], 0), (5, [None, 1.0], 0), (6, [INF, 1.0], 0)]
    rows += [(7, [], 0), (8, [1.0, 2.0, 3.0], 0), (9, [1.0], 0), (10, [3.0], 0)]
    got = whitening.whiten(spark, frame(spark, rows)).collect()
    # A single vector of its length has no variance and gives no rows.
    assert Counter((r["vec_id"], r["n"]) for r in got) == {(1, 3): 4, (2, 3): 2, (None, 3): 2, (9, 2): 1, (10, 2): 1}
    assert whitening.whiten(spark, frame(spark, rows[:0])).count() == 0


@pytest.mark.parametrize("matrix", [np.eye(6), np.diag([3.0, 3, 3, 1, 0]), np.ones((5, 5)), np.zeros((3, 3)), np.array([[2.0]]), np.kron(np.eye(3), [[2, 1], [1, 2]])])
def test_components_of_repeated_eigenvalues(matrix):
    k = min(4, len(matrix))
    values, vectors = whitening.principal_components(matrix, k)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:k], abs=1e-12)
    assert vectors.T @ vectors == pytest.approx(np.eye(k), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=1e-12)


def test_near_vectors_with_few_probes_and_hot_lists(spark):
    # A large group of near copies under one label, cut into several parts, and pairs spread over all lists.
    base = RNG.normal(size=(900, 24))
    hot = base[0] + RNG.normal(size=(2300, 24)) * 0.02
    x = np.concatenate([hot, base, base + RNG.normal(size=base.shape) * 0.08]).astype(np.float32)
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())]
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (u @ u.T >= 0.93) & ~np.eye(len(u), dtype=bool)
    for probes in (2, None):
        got = vector_index.near_vectors(spark, frame(spark, rows), probes=probes).toPandas().set_index("vec_id").loc[range(len(x))]
        found = got["n_links"].to_numpy()
        assert (found <= linked.sum(1)).all() and found.sum() % 2 == 0
        assert found.sum() >= (0.99 if probes else 1) * linked.sum()
    assert got["component_id"].nunique() == 900
    assert vector_index.near_vectors(spark, frame(spark, rows[:0])).count() == 0
