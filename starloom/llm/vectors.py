"""Vectors as whole numbers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers up to here are exact in floating point.
EXACT = 2.0 ** 53


def usable(vector_col: str) -> Column:
    """Whether a vector is there and wholly finite."""
    return F.col(vector_col).isNotNull() & F.forall(
        F.transform(vector_col, lambda x: x.cast("double")),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def whole(vector_col: str, scale: int) -> Column:
    """The components times ``scale``, rounded down; larger numbers have no fraction left to cut."""
    return F.transform(F.transform(vector_col, lambda x: x.cast("double") * scale),
                       lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors as a table; shorter ones are filled up with zeros, longer ones cut."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(column), width)
    table = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table[row[place < width], place[place < width]] = values[place < width]
    return table


def products(table: np.ndarray, vector: np.ndarray, small: bool | None = None) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits count as the largest or smallest such number.

    ``small`` says whether all sums stay below EXACT, where the caller knows it.
    """
    if small is None:
        small = np.abs(table).max(initial=0) * np.abs(vector).sum() < EXACT
    if small:
        return (table @ vector).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, vector, strict=True)) for row in table]
    return np.array([min(max(x, -2 ** 63), 2 ** 63 - 1) for x in exact], np.int64)
