"""Vectors in Arrow lists as matrices of whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Whole components stay below this, so that sums of 64 products are exact in a 64-bit float.
LARGEST = 1 << 23
#: Rows worked on at once.
ROWS = 8192


def whole_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of complete vectors, and their components x as floor(scale * x).

    A null vector and one with null or non-finite components are left out. A
    shorter vector is filled with zeros. Components that are too large to be
    compared exactly raise ``ValueError``.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), lengths)
    good = column.is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    matrix = np.zeros((len(column), int(lengths.max(initial=0))))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    places = np.flatnonzero(good)
    matrix = np.floor(matrix[places] * scale)
    if (np.abs(matrix) >= LARGEST).any():
        raise ValueError(f"a vector has a component of {LARGEST / scale:g} or more")
    return places, matrix


def complete(column: str) -> Column:
    """Whether a vector is neither null nor holds null or non-finite components."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
