"""Whiten vectors with their leading principal components.

Tasks add up sums and centred products of the distinct vectors; only these
totals, whose size depends on the length of a vector alone, reach the driver.
There the covariance is brought to tridiagonal form by Householder
reflections, its largest eigenvalues are cut in by bisection on Sturm counts,
and inverse iteration finds their directions. Tasks then project all rows.

Vectors are scaled to whole numbers first and centred at the whole number next
to their mean, so all totals are exact and do not depend on how rows are dealt
to tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm.vectors import matrices, whole_vectors
from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead there."""
    a, mirrors = a.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k:, k:]
        rest[1:] -= 2 * np.outer(v, v @ rest[1:])
        rest[:, 1:] -= 2 * np.outer(rest[:, 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def smaller_eigenvalues(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each x: the negative terms of its Sturm sequence."""
    least = np.finfo(float).tiny * max(1.0, float((off * off).max(initial=0)))
    q = diagonal[0] - x
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = np.where(np.abs(q) < least, -least, q)
        q = d - x - e * e / q
        count += q < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling, by bisection down to neighbouring doubles."""
    around = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    high = high + 1e-12 * np.abs(high) + np.finfo(float).tiny
    below = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return low
        up = smaller_eigenvalues(diagonal, off, middle) <= below
        low, high = np.where(up, middle, low), np.where(up, high, middle)


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues and their unit vectors, as columns."""
    diagonal, off, mirrors = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, k)
    size = float(np.abs(values).max(initial=0)) or 1.0
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.random.default_rng(1).normal(size=(len(diagonal), k))
    for c, value in enumerate(values):
        near = vectors[:, :c][:, values[:c] - value <= CLUSTER * size]
        # Just beside the eigenvalue, so that the equations can be solved.
        shifted = matrix - (value + (2 + c) * np.finfo(float).eps * size) * np.eye(len(diagonal))
        v = vectors[:, c]
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v = v - near @ (near.T @ v)
        vectors[:, c] = v / np.linalg.norm(v)
    for at, v in reversed(list(enumerate(mirrors))):
        vectors[at + 1 :] -= 2 * np.outer(v, v @ vectors[at + 1 :])
    return values, vectors


@dataclass
class Whitener:
    """What one length of vectors is projected with."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    error: float = 0.0

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors less their mean, times n (exact), and their whitened components."""
        apart = self.n * x.astype(np.int64) - self.sums
        return apart, (apart / self.n) @ self.vectors / np.sqrt(self.values)


def _totals(fit: DataFrame, rows_of) -> dict[int, np.ndarray]:
    """Add up one array per length of vectors; ``rows_of`` maps a matrix of vectors to its array."""

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in matrices(batch.column(0)):
                part = rows_of(x)
                totals[x.shape[1]] = totals[x.shape[1]] + part if x.shape[1] in totals else part
        for length, total in totals.items():
            columns = [np.full(len(total), length, np.int32), np.arange(len(total), dtype=np.int32), total]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["length", "place", "total"])

    kind = "bigint" if rows_of is _sums else "double"
    added = fit.mapInArrow(run, f"length int, place int, total {kind}").groupBy("length", "place").agg(F.sum("total").alias("total"))
    table = added.orderBy("length", "place").toArrow()
    lengths, totals = table.column("length").to_numpy(), table.column("total").to_numpy()
    return {int(length): totals[lengths == length] for length in np.unique(lengths)}


def _sums(x: np.ndarray) -> np.ndarray:
    return np.append(x.sum(0, dtype=np.int64), len(x))


def _products(centres: dict[int, np.ndarray]):
    def run(x: np.ndarray) -> np.ndarray:
        # Whole numbers: exact in any order while totals stay below 2^53.
        d = (x - centres[x.shape[1]]).astype(np.float64)
        return (d.T @ d)[np.triu_indices(x.shape[1])]

    return run


def _spread(models: dict[int, Whitener]):
    def run(x: np.ndarray) -> np.ndarray:
        _, w = models[x.shape[1]].project(x)
        return (w.T @ w)[np.triu_indices(w.shape[1])]

    return run


def _square(upper: np.ndarray, d: int) -> np.ndarray:
    out = np.zeros((d, d))
    out[np.triu_indices(d)] = upper
    return out + np.triu(out, 1).T


def fit_whiteners(fit: DataFrame, components: int) -> dict[int, Whitener]:
    """Fit one whitener per length of the packed vectors in the column of ``fit``.

    Components whose variance is nothing but rounding are left out.
    """
    sums = _totals(fit, _sums)
    centres = {d: np.rint(s[:-1] / s[-1]).astype(np.int64) for d, s in sums.items()}
    models = {}
    for d, upper in _totals(fit, _products(centres)).items():
        total, n = sums[d][:-1], int(sums[d][-1])
        left = (total - n * centres[d]) / n
        covariance = _square(upper, d) / n - np.outer(left, left)
        values, vectors = principal_components(covariance, min(components, d))
        good = values > 1e-12 * max(np.trace(covariance), 1e-300)
        models[d] = Whitener(n, total, values[good], vectors[:, good], values[good] / max(np.trace(covariance), 1e-300))
    for d, upper in _totals(fit, _spread(models)).items():
        k = len(models[d].values)
        models[d].error = float(np.abs(_square(upper, k) / models[d].n - np.eye(k)).max(initial=0))
    return models


def _whiten(models: dict[int, Whitener], scale: int):
    def run(batches):
        for batch in batches:
            for rows, x in matrices(whole_vectors(batch.column(1), scale)):
                model = models[x.shape[1]]
                k = len(model.values)
                apart, whitened = model.project(x)
                # The sum wraps only where it does not fit 64 bits.
                squared = np.where((apart.astype(np.float64) ** 2).sum(1) < 2.0**63 - 2.0**40, (apart * apart).sum(1), -1)
                deviation = pa.array(np.repeat(squared, k), mask=np.repeat(squared < 0, k))
                columns = [
                    batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(k * len(rows), model.n)), deviation, pa.array(whitened.ravel()),
                    pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(k * len(rows), model.error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the leading principal components, scaled to unit variance.

    Components of a vector are multiplied by ``scale`` and rounded down. Mean
    and covariance are those of the distinct vectors, each taken once.

    Returns one row per vector and component (from 1, falling variance): the
    id, ``component``, ``n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared; null where 64 bits don't hold
    it), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest difference between the covariance of all
    whitened vectors and the identity).

    Vectors that are null, or hold a null, non-finite or huge component, give
    no rows. Each length of vectors is fitted on its own. Directions without
    variance are no components, so empty and all-equal vectors give no rows
    either. Repeated rows are returned as often as they come, null ids
    included; other columns are ignored.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([whole_vectors(batch.column(0), scale)], names=["vector"])

    packed = given.select("vector").mapInArrow(pack, "vector binary").where("length(vector) > 0")
    fit = Scratch(spark, "whitening").materialize(packed.distinct(), "distinct")
    # Goes to the tasks inside the function: a few numbers per component and length.
    models = fit_whiteners(fit, components)
    kind = vectors.schema[id_column].dataType.simpleString()
    columns = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return given.mapInArrow(_whiten(models, scale), f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of all stored embeddings."""
    return whiten(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
