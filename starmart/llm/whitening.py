"""Whitened vectors: projected on the main directions of their spread, each scaled to unit variance.

The covariance comes from variances alone: the variance of a sum of two
dimensions is the sum of both variances plus twice their covariance. Tasks add
up the exact squares of every dimension and of every sum of two, centred on
the nearest whole number to the mean; exact integer arithmetic then moves the
centre to the mean itself. What comes back to be solved for directions grows
with the square of the dimensions, not with the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
"""An entry c becomes the whole number floor(SCALE * c) + SHIFT."""

_LARGEST = 2.0**45
_CHUNK = 2000


@dataclass
class Whitening:
    vectors: int
    """How many vectors it was fitted on."""
    sums: list[int]
    """Exact sum of each dimension."""
    directions: np.ndarray
    """A unit vector per component (column), from the largest variance on."""
    variances: np.ndarray
    explained: np.ndarray
    """Each component's share in the variance of all dimensions."""


def usable(vector: Column | str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _whole(vectors: pa.ListArray) -> np.ndarray:
    """Entries of equally long vectors as whole numbers; beyond 2**45 they stay at that bound."""
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * entries), -_LARGEST, _LARGEST).astype(np.int64) + SHIFT


def _added(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of the cells that ``add`` gives for some of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                cells = add(_whole(batch.column(0).slice(start, _CHUNK))).astype(object)
                total = cells if total is None else total + cells
        if total is not None:
            values = pa.array([Decimal(int(v)) for v in total], type=pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "value": values})

    cells = vectors.mapInArrow(count, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    return [int(row["value"]) for row in cells.orderBy("cell").collect()]


def _exact(values: np.ndarray, rows: int) -> np.ndarray:
    """``values`` in 64 bits if sums of ``rows`` squares of twice their size fit there, else as Python numbers."""
    largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
    return values if 4 * largest**2 * rows < 2**63 else values.astype(object)


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each centred dimension, then of each sum of two."""

    def add(whole: np.ndarray) -> np.ndarray:
        centred = _exact(whole - centre, len(whole))
        pairs = [((centred[:, [i]] + centred[:, i + 1 :]) ** 2).sum(axis=0) for i in range(len(centre) - 1)]
        return np.concatenate([(centred**2).sum(axis=0), *pairs])

    return add


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance (divisor ``n``) of the whole-number entries of equally long vectors."""
    centre = [round(Fraction(s, n)) for s in sums]
    left = [s - n * c for s, c in zip(sums, centre, strict=True)]
    squares, size = _added(vectors, _squares(np.array(centre, dtype=np.int64))), len(sums)

    def variance(total: int, off: int) -> Fraction:
        return Fraction(n * total - off * off, n * n)

    alone = [variance(squares[i], left[i]) for i in range(size)]
    found = np.diag([float(v) for v in alone])
    for i, j, total in zip(*np.triu_indices(size, 1), squares[size:], strict=True):
        found[i, j] = found[j, i] = float((variance(total, left[i] + left[j]) - alone[i] - alone[j]) / 2)
    return found


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors``, one column of equally long and usable vectors; None if there are none."""
    n = vectors.count()
    if not n:
        return None
    sums = _added(vectors, lambda whole: _exact(whole, len(whole)).sum(axis=0))
    spread = covariance(vectors, n, sums)
    variances, directions = np.linalg.eigh(spread)
    order = np.argsort(-variances)[:components]
    # Where vectors don't spread at all, rounding leaves a tiny variance.
    found = np.where(variances[order] > 1e-12 * max(variances.max(), 1e-12), variances[order], 0.0)
    total = np.trace(spread)
    return Whitening(n, sums, directions[:, order], found, found / total if total else found)


def _whitened(whole: np.ndarray, model: Whitening) -> np.ndarray:
    """A row per vector, a column per component; NaN where the component has no variance."""
    centre = [round(Fraction(s, model.vectors)) for s in model.sums]
    left = np.array([float(Fraction(s, model.vectors) - c) for s, c in zip(model.sums, centre, strict=True)])
    centred = (whole - np.array(centre, dtype=np.int64)).astype(np.float64) - left
    scale = np.where(model.variances > 0, np.sqrt(model.variances), np.nan)
    return centred @ model.directions / scale


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, over components that vary."""
    size = len(model.variances)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + size * size)
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                found = np.nan_to_num(_whitened(_whole(batch.column(0).slice(start, _CHUNK)), model))
                total += np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total), dtype=np.int32), "value": total})

    cells = vectors.mapInArrow(count, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([row["value"] for row in cells.orderBy("cell").collect()]) / model.vectors
    mean, squares = values[:size], values[size:].reshape(size, size)
    return float(np.abs(squares - np.outer(mean, mean) - np.diag((model.variances > 0).astype(float))).max())


def _deviations(whole: np.ndarray, model: Whitening) -> list[Decimal | None]:
    """Squared distance of ``vectors`` times each vector from the sum of all, exactly; None from 10**38 on."""
    n = model.vectors
    centre = [round(Fraction(s, n)) for s in model.sums]
    left = np.array([s - n * c for s, c in zip(model.sums, centre, strict=True)], dtype=object)
    centred = _exact(whole - np.array(centre, dtype=np.int64), whole.shape[1])
    products = _exact(np.array([int(abs(v)) for v in left]), 1).max(initial=0) * int(np.abs(centred).max(initial=0)) * len(left)
    moved = centred @ left.astype(np.int64) if products < 2**63 and centred.dtype != object else centred.astype(object) @ left
    own, squares = int((left**2).sum()), (centred**2).sum(axis=1)
    found = [n * n * int(q) - 2 * n * int(m) + own for q, m in zip(squares, moved, strict=True)]
    return [Decimal(v) if v < 10**38 else None for v in found]


def whitened_vectors(
    vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Fit on all usable vectors and whiten each of them.

    Vectors that are NULL or empty, or hold a NULL or non-finite entry, are
    left out, as are those shorter than the longest. Returns one row per other row and component:
    vec_id, component (from 1, by falling variance), n (vectors fitted on),
    deviation (decimal: over all dimensions, the sum of squares of n times the
    whole-number entry minus the dimension's sum, exact; NULL from 10**38 on), whitened, explained
    and identity_error (how far the covariance of all whitened vectors is from
    the identity). A component without any variance, as with a single vector
    or equal ones, has NULL in whitened. Vectors are read five times, so pass a stored table.
    """
    spark, vector = vectors.sparkSession, F.col(vector_column)
    kept = vectors.where(usable(vector)).select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    kept = kept.where(F.size("vector") == F.lit(longest))
    returns = (
        "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    ).format(kept.schema["vec_id"].dataType.simpleString())
    model = fit_whitening(kept.select("vector"), components)
    if model is None:
        return spark.createDataFrame([], returns)
    error, size = identity_error(kept.select("vector"), model), len(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.slice(start, _CHUNK)
                whole, each = _whole(part.column(1)), np.repeat(np.arange(len(part)), size)
                deviation = pa.array(_deviations(whole, model), type=pa.decimal128(38, 0))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": pc.take(part.column(0), pa.array(each)),
                        "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(part)),
                        "n": np.full(len(each), model.vectors),
                        "deviation": pc.take(deviation, pa.array(each)),
                        "whitened": pa.array(_whitened(whole, model).ravel(), from_pandas=True),
                        "explained": np.tile(model.explained, len(part)),
                        "identity_error": np.full(len(each), error),
                    }
                )

    return kept.mapInArrow(whiten, returns)
