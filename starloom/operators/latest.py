"""The last row of each key, found without sorting whole rows.

Spark's own ``max_by`` over texts sorts every row of a task by its key before
anything is dropped, and writes to disk what does not fit in memory.  Here each task
first drops the rows that a later row of the same key replaces, holding a bounded
number of bytes.  Only what is left moves, and is aggregated where it arrives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that a task holds at once, and how much of that may be left for it to go on holding them.
HELD_BYTES = 64 * 1024 * 1024
LEFT_SHARE = 0.75


def _last_rows(rows: pa.Table, key: str, order: str) -> pa.Table:
    """The row with the largest ``order`` of each ``key``."""
    keys = rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
    rising = np.argsort(rows[order].to_numpy(), kind="stable")
    last = np.empty(len(keys.dictionary), dtype=np.int64)
    last[keys.indices.to_numpy()[rising]] = rising  # later rows overwrite earlier ones
    return rows.take(pa.array(np.sort(last)))


def last_by_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order``, a whole number that is never NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_BYTES:
                left = _last_rows(pa.Table.from_batches(held), key, order)
                held, size = left.to_batches(), left.nbytes
                if size > HELD_BYTES * LEFT_SHARE:
                    yield from held
                    held, size = [], 0
        if held:
            yield from _last_rows(pa.Table.from_batches(held), key, order).to_batches()

    # Dealt out by key first, so that no task sorts the rows it read.
    left = rows.mapInArrow(run, rows.schema).repartition(key)
    others = [c for c in rows.columns if c != key]
    return left.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_last")).select(key, "_last.*").select(*rows.columns)
