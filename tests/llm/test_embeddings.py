"""Whitening and near-equal vectors against plain matrix arithmetic on small made-up vectors."""

import numpy as np
import pytest

from tesoro.llm.embedlinks import near_equal_vectors
from tesoro.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, component string, node string"
ODD = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] + [1.0] * 23), (9005, [float("inf")] * 24),
       (9006, [None] + [1.0] * 23), (9007, [1.0, 2.0])]


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v] if isinstance(v, np.ndarray) else v, "x", None) for i, v in rows], VECTORS)


def groups_of_vectors(seed=3):
    """Random directions, groups of near copies in which not all are linked with each other, exact copies and multiples."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((400, 24))
    rows = [*base]
    for k, copies in enumerate((1, 1, 1, 2, 5, 40, 700)):
        rows += [v for v in base[k] + 0.17 * rng.standard_normal((copies, 24))]
    rows += [base[50]] * 30 + [base[51] * 4, base[52] * 1e-30]
    rows = np.array(rows, dtype=np.float32)
    return list(zip(rng.permutation(len(rows)).tolist(), rows))


def plain_links(rows, similar=0.95):
    ids, v = np.array([i for i, _ in rows]), np.array([x for _, x in rows], dtype=np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= similar
    group = ids.copy()
    while True:
        lower = np.where(linked, group, ids.max()).min(axis=1)
        if (lower == group).all():
            break
        group = np.minimum(group, lower)
    np.fill_diagonal(linked, False)
    return {int(i): (int(n), int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}


def test_links_and_groups_equal_exact_comparison(spark):
    rows = groups_of_vectors()
    got = near_equal_vectors(frame(spark, rows + ODD + [(None, rows[0][1])])).collect()
    want = plain_links(rows) | {i: (0, i, True) for i, _ in ODD}
    assert {r[0]: tuple(r)[1:] for r in got if r[0] is not None} == want
    assert len(got) == len(want) + 1


def test_no_vectors(spark):
    assert near_equal_vectors(frame(spark, [])).collect() == []
    assert whiten(frame(spark, [])).collect() == []
    assert whiten(frame(spark, ODD[:2])).collect() == []


@pytest.mark.parametrize("scale", [1.0, 1000.0])
def test_whitened_values_equal_plain_arithmetic(spark, scale):
    rng = np.random.default_rng(8)
    values = (rng.standard_normal((300, 24)) * np.linspace(0.2, 3, 24) * scale).astype(np.float32)
    rows = [*enumerate(values), (None, values[0]), (5, values[5])]
    dropped = [row for row in ODD if row[0] != 9003]
    got = whiten(frame(spark, rows + dropped)).collect()
    x = np.floor(1024 * np.array([v for _, v in rows], dtype=np.float64)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ axes / np.sqrt(variance))[:, ::-1][:, :8]
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-9
    found = {(r["vec_id"], r["component"]): r for r in got}
    for c in range(8):
        mine = np.array([found[i, c + 1]["whitened"] for i, _ in rows])
        assert min(np.abs(mine - white[:, c]).max(), np.abs(mine + white[:, c]).max()) < 1e-6
        assert found[0, c + 1]["explained"] == pytest.approx(variance[::-1][c] / variance.sum())
    for k, (i, _) in enumerate(rows):
        exact = sum(int(d) ** 2 for d in n * x[k] - total)
        assert found[i, 1]["exact_deviation"] == exact
        assert found[i, 1]["deviation"] == (exact if exact < 1 << 63 else None)


def test_equal_vectors_have_no_component_to_whiten(spark):
    got = whiten(frame(spark, [(1, np.ones(3)), (2, np.ones(3))]))
    assert sorted(tuple(r)[:6] for r in got.collect()) == [(i, c, 2, 0, None, 0.0) for i in (1, 2) for c in (1, 2, 3)]
