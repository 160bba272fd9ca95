import math
import random

import numpy as np
import pytest

from starmart.llm import vector_duplicates
from starmart.llm.vector_duplicates import _codes, bands_for, rotation


def _expected(rows, min_cosine):
    """Links by comparing all pairs, and groups by following them."""

    def usable(vector, label):
        return label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector)

    def near(a, b):
        if a[2] != b[2] or len(a[1]) != len(b[1]):
            return False
        u, v = (np.array(x[1]) / max(map(abs, x[1])) for x in (a, b))
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= min_cosine

    links = {i: [] for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if usable(*a[1:]) and usable(*b[1:]) and near(a, b):
                links[i].append(j)
                links[j].append(i)
    found = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        first = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found.append((vec_id, len(links[i]), first, vec_id == first))
    return sorted(found, key=str)


@pytest.mark.parametrize("tile", [1024, 7])
def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    rng = np.random.default_rng(5)
    rows = []
    for centre in range(12):
        middle = rng.standard_normal(32)
        for _ in range(1 + 3 * centre):
            rows.append((len(rows), (middle + rng.standard_normal(32) * 0.11).tolist(), centre % 3))
    rows += [(100 + i, rows[40][1], rows[40][2]) for i in range(300, 320)]
    rows += [(500, rows[40][1], 7), (501, rows[40][1], None), (None, rows[40][1], rows[40][2]), (502, None, 1), (503, [], 1)]
    rows += [(504, [0.0] * 32, 1), (505, [0.0] * 32, 1), (506, [math.nan] * 32, 1), (507, [math.inf] * 32, 1)]
    rows += [(508, [None, *rows[40][1][1:]], 1), (509, [1.0, 2.0], 1), (510, [2.0, 4.0], 1), (511, [1e300, 2e300], 1), (9, *rows[9][1:])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = vector_duplicates.vector_duplicates(table).collect()
    assert sorted(map(tuple, found), key=str) == _expected(rows, 0.98)


def test_an_empty_table_gives_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, node string")
    assert vector_duplicates.vector_duplicates(table).collect() == []


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(2)
    units = rng.standard_normal((400, 48))
    units[1::2] = units[::2] + 0.5 * units[1::2]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    codes, factors = _codes(units, 16, 20)
    signs = vector_duplicates._bits_of(codes, 16) / math.sqrt(320)
    estimates = units @ rotation(48, 320) @ signs.T / factors
    off = (estimates - units @ units.T)[~np.eye(400, dtype=bool)]
    error = np.sqrt((1 - factors**2) / factors**2 / 319)
    assert abs(off.mean()) < 0.002
    assert np.abs(off).max() < vector_duplicates.DEVIATIONS * error.max()


def test_pairs_at_the_threshold_meet_in_some_band():
    bits, bands = bands_for(100_000, 0.98)
    angle, rng = math.acos(0.98), np.random.default_rng(random.Random(1).randrange(1000))
    missed = 0
    for _ in range(2000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        codes, _ = _codes(np.array([a, math.cos(angle) * a + math.sin(angle) * b]), bits, bands)
        missed += not (codes[0] == codes[1]).any()
    assert missed <= 3
