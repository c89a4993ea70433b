import math

import numpy as np
import pytest

from wayfare.llm.whitening import eigenvectors, whitened, whitened_embeddings


@pytest.mark.parametrize("values", [
    np.arange(1, 41) / 7, [5, 5 - 1e-9, 5 - 2e-9, 2, 1, 1, 1, 1e-3], [3, 3, 3], [7], [1, 0, 0], [0, 0], 10.0 ** -np.arange(12),
])
def test_eigenvectors_are_right_to_double_precision(values):
    values = np.sort(np.asarray(values, np.longdouble))[::-1]
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(len(values)) - turn.T @ turn / 2)
    matrix = ((turn * values) @ turn.T).astype(float)
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    size = float(max(values[0], 1e-300))
    assert np.abs(found - values).max() < 1e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 2e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 2e-15 * size


def expected(rows):
    """Exact counts and sums, and components by numpy, up to their sign."""
    kept = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in kept})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = np.array([[n * c - s for c, s in zip(x, sums)] for x in fit]) / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    out = {}
    for i, x in kept:
        difference = [n * c - s for c, s in zip(x, sums)]
        white = np.array(difference) / n @ vectors[:, ::-1] / np.sqrt(np.maximum(variances[::-1], 1e-30))
        out[i] = (n, sum(d * d for d in difference), np.abs(white))
    return out, variances[::-1] / variances.sum()


def test_whole_table(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
        known, explained = expected([(r.vec_id, r.embedding) for r in rows])
        found = whitened_embeddings(spark, folder).collect()
        assert {r.vec_id for r in found} == known.keys() and {r.component for r in found} == set(range(1, 17))
        assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-10
        for r in found:
            n, deviation, white = known[r.vec_id]
            assert (r.n, r.deviation) == (n, deviation)
            assert abs(abs(r.whitened) - white[r.component - 1]) < 1e-8
            assert abs(r.explained - explained[r.component - 1]) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0]), (2, None), (3, []), (4, [1.0, None]), (5, [nan, 0.0]), (6, [inf, 0.0]), (7, [1.0]), (8, [1e30, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, n string")
    found, model = whitened(table)
    assert model.n == 2 and model.explained.tolist() == [1.0]
    assert sorted((r.vec_id or 0, r.deviation, *np.abs(r.whitened)) for r in found.collect()) == [(0, 128**2, 1.0), (1, 128**2, 1.0), (1, 128**2, 1.0)]
    for rest in (table.filter("vec_id = 1"), table.filter("vec_id = 2"), table.limit(0)):
        assert whitened(rest)[0].collect() == []


def test_deviations_beyond_64_bits(spark):
    table = spark.createDataFrame([(1, [3e10]), (2, [0.0]), (3, [1.0])], "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r.deviation for r in whitened(table)[0].collect()}
    assert found[1] is None and found[2] is None
