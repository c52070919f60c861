"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so the codebooks do not depend on how Spark divides the
table.  To find the nearest entry, each part falls into a coarse cell of a grid.  For
a cell met for the first time, the distances from its box to all entries are bounded:
an entry whose least distance is above another one's greatest can be nearest to no
point in the box.  The remaining entries are remembered under the cell's hash, and
only they are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .batches import free_name, map_batches
from .vectors import matrix, usable, whole

SIDE = 16  # of a cell
# Cells remembered for one part position by one task, and how many boxes are bounded at once.
CELLS, BOXES = 50_000, 512
# Components are cut to this, so that sums of squares stay exact.
LARGEST = 2 ** 24


def _hashed(cells: np.ndarray) -> np.ndarray:
    found = np.zeros(len(cells), np.uint64)
    for column in cells.T:
        found = (found ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


class Grid:
    """The nearest of a codebook's ``entries``, with the entries worth measuring remembered by cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.cells, self.listed = np.zeros((0, self.entries.shape[1]), np.int64), np.zeros(0, np.int64)

    def worth_measuring(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in it."""
        low = cells[:, None, :] * SIDE
        below, above = low - self.entries, self.entries - (low + SIDE - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= greatest.min(1, keepdims=True)

    def _remember(self, keys: np.ndarray, cells: np.ndarray) -> None:
        for at in range(0, len(keys), BOXES):
            row, entry = np.nonzero(self.worth_measuring(cells[at:at + BOXES]))
            count = np.bincount(row, minlength=len(keys[at:at + BOXES]))
            self.first = np.r_[self.first, len(self.listed) + np.cumsum(count) - count]
            self.count, self.listed = np.r_[self.count, count], np.r_[self.listed, entry]
        keys = np.r_[self.keys, keys]
        order = np.argsort(keys)
        self.keys, self.cells = keys[order], np.r_[self.cells, cells][order]
        self.first, self.count = self.first[order], self.count[order]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and its squared distance."""
        cells = points // SIDE
        keys = _hashed(cells)
        met, example = np.unique(keys, return_index=True)
        new = ~np.isin(met, self.keys)
        if len(self.keys) and len(self.keys) + new.sum() > CELLS:
            self._forget()
            new[:] = True
        if new.any():
            self._remember(met[new], cells[example[new]])
        slot = np.searchsorted(self.keys, keys)
        count, first = self.count[slot], self.first[slot]
        listed = np.r_[self.listed, np.arange(len(self.entries))]
        # Another cell may have the same hash; its points are measured against all entries.
        other = (self.cells[slot] != cells).any(1)
        count, first = np.where(other, len(self.entries), count), np.where(other, len(self.listed), first)
        begin = np.cumsum(count) - count
        entry = listed[np.repeat(first - begin, count) + np.arange(count.sum())]
        point = np.repeat(np.arange(len(points)), count)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(distance, begin)
        ties = np.where(distance == least[point], entry, len(self.entries))
        return np.minimum.reduceat(ties, begin), least


def _assign(table: np.ndarray, grids: list[Grid]) -> tuple[np.ndarray, np.ndarray]:
    """The code of every vector and its distance from it."""
    parts = table.reshape(len(table), len(grids), table.shape[1] // len(grids))
    found = [grid.nearest(parts[:, p]) for p, grid in enumerate(grids)]
    return np.stack([f[0] for f in found], 1), np.sum([f[1] for f in found], axis=0)


def _whole(column: pa.Array, width: int) -> np.ndarray:
    return np.clip(matrix(column, width), -LARGEST, LARGEST).astype(np.int64)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
    parts, entries, size = books.shape
    fields = T.StructType.fromDDL("part int, entry int, used long, sums array<long>")
    schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        sums, used = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                table = _whole(batch.column("vector"), parts * size)
                place = (_assign(table, grids)[0] + np.arange(parts) * entries).ravel()
                np.add.at(sums, place, table.reshape(-1, size))
                used += np.bincount(place, minlength=len(used))
        at = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(
            (at // entries, at % entries, used[at], list(sums[at])), schema, strict=True)], schema=schema)

    total = (rows.select("vector").mapInArrow(run, fields).groupBy("part", "entry")
             .agg(F.sum("used").alias("used"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")))
    refined = books.copy()
    for row in total.collect():  # one row per entry at most
        refined[row.part, row.entry] = np.array(row.sums) // row.used
    return refined


def _prepared(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    return vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), whole(vector_col, scale).alias("vector"))


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
        id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, component), begun with the vectors of the smallest ids and refined over all.

    Vectors shorter than the longest one are filled up with zeros, as are all where the
    length is no multiple of ``parts``.  With fewer vectors than ``entries``, the
    codebooks are as much smaller.  A repeated row counts as often as it occurs.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 1 to 256 entries")
    rows = _prepared(vectors, scale, id_col, vector_col)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    table = _whole(first.column("vector").combine_chunks(), width)
    books = table.reshape(len(table), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if len(table) else 0):
        books = _refined(rows, books)
    return books


def checksum(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The columns of ``vectors`` but for the vector, with ``code`` (a byte for each part) and its squared ``error``.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    Components beyond 2^24 after scaling count as that, and those beyond the codebooks'
    width are not coded.  A repeated row is coded as often
    as it occurs, an empty table gives an empty result, and a column that is itself named
    ``code`` or ``error`` stays, while the new one gets an underscore.
    """
    parts, _, size = books.shape
    others = vectors.drop(vector_col)
    kept = others.columns
    code, error, held = (free_name(others, n) for n in ("code", "error", "vector"))
    fields = T.StructType([*others.schema.fields, T.StructField(code, T.BinaryType()), T.StructField(error, T.LongType())])

    grids: list[Grid] = []  # one set for each task, which keeps it from batch to batch

    def run(batch: pa.RecordBatch) -> dict:
        columns = {n: batch.column(n) for n in kept}
        if not batch.num_rows:
            return columns | {code: [], error: []}
        if not grids:
            grids.extend(Grid(book) for book in books)
        found, distance = _assign(_whole(batch.column(held), parts * size), grids)
        return columns | {code: [row.tobytes() for row in found.astype(np.uint8)], error: distance}

    return map_batches(vectors.where(usable(vector_col)).select(*kept, whole(vector_col, scale).alias(held)),
                       fields, run)
