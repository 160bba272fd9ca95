import math
from fractions import Fraction

import numpy as np

from starmart.llm.whitening import whitened_vectors


def _check(spark, vectors, components=8):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(3)
    found = {}
    for r in whitened_vectors(table, components).collect():
        found.setdefault(r.vec_id, []).append(r)
    whole = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    n, sums = len(vectors), [sum(x) for x in zip(*whole, strict=True)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums, strict=True)] for v in whole])
    spread = centred.T @ centred / n
    values, directions = np.linalg.eigh(spread)
    size = min(components, len(sums))
    assert set(found) == set(range(n)) and all(len(rows) == size for rows in found.values())
    for i, rows in found.items():
        rows.sort(key=lambda r: r.component)
        assert {r.n for r in rows} == {n}
        assert {int(r.deviation) for r in rows} == {sum((n * x - s) ** 2 for x, s in zip(whole[i], sums, strict=True))}
    for c in range(size):
        got = np.array([found[i][c].whitened for i in range(n)])
        want = centred @ directions[:, -1 - c] / math.sqrt(values[-1 - c])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
        assert math.isclose(found[0][c].explained, values[-1 - c] / np.trace(spread), rel_tol=1e-9)
        assert found[0][c].identity_error < 1e-6


def test_components_equal_a_direct_covariance(spark):
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) + 3
    _check(spark, mixed.tolist())
    _check(spark, mixed[:, :3].tolist())


def test_entries_beyond_64_bit_squares_stay_exact(spark):
    rng = np.random.default_rng(4)
    _check(spark, (rng.standard_normal((40, 4)) * [1e7, 1e8, 1e6, 1e7]).tolist())


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (None, [0.25, 0.5]), (4, None), (5, []), (6, [None, 1.0])]
    rows += [(7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [0.5])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, component string")
    found = whitened_vectors(table).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "2", "2", "2", "2", "None", "None"]
    assert {r.n for r in found} == {4}


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    found = whitened_vectors(table).collect()
    assert {(r.whitened, r.explained, int(r.deviation)) for r in found} == {(None, 0.0, 0)}
    assert whitened_vectors(table.where("false")).collect() == []
