"""Shared helpers for columns of vectors: whole-number vectors, grouping by length, k-means centres."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Scaled components of this magnitude or more are treated like non-finite ones.
LARGEST = 1 << 31


def _pack(column: pa.Array, numbers: np.ndarray, bad: np.ndarray, some: np.ndarray | None = None) -> pa.Array:
    """The flattened ``numbers`` of a list column as one binary value per vector.

    Null for a null vector, for one with a ``bad`` component and, if ``some``
    is given, for one in which it never holds.
    """
    bounds = np.append(0, np.cumsum(pc.list_value_length(column).fill_null(0).to_numpy()))
    good = np.diff(np.append(0, np.cumsum(bad))[bounds]) == 0
    if some is not None:
        good &= np.diff(np.append(0, np.cumsum(some))[bounds]) > 0
    offsets = (numbers.itemsize * bounds).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])
    return pc.if_else(pc.and_(column.is_valid(), pa.array(good)), packed, pa.scalar(None, pa.binary()))


def whole_vectors(column: pa.Array, scale: int) -> pa.Array:
    """Each vector as packed 32-bit numbers, floor(scale * component) in double precision.

    A vector that is null, or holds a null, non-finite or huge component
    (``LARGEST`` once scaled), becomes null.
    """
    parts = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(scale * parts)
        bad = ~(np.abs(scaled) < LARGEST)
    scaled[bad] = 0
    return _pack(column, scaled.astype(np.int32), bad)


def float_vectors(column: pa.Array) -> pa.Array:
    """Each vector as packed 32-bit floats; null if it is null, empty, zero, or holds a null or non-finite component."""
    parts = column.flatten().cast(pa.float32()).to_numpy(zero_copy_only=False).astype(np.float32) + np.float32(0)
    return _pack(column, parts, ~np.isfinite(parts), parts != 0)


def matrices(column: pa.Array, kind: type = np.int32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows, their vectors as a matrix) for every length among packed vectors; null and empty ones are left out."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() // 4
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        taken = column.take(pa.array(rows))
        at = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset]
        yield rows, np.frombuffer(taken.buffers()[2], kind, len(rows) * length, at).reshape(-1, length)


def squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all centres."""
    return np.maximum(0, (x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T)


def fit_centres(x: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of the rows of ``x``."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = squares(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(centres))
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres
