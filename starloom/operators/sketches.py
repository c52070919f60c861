"""Bounded-memory frequency summaries.

Misra-Gries keeps at most ``k`` counters.  When a key arrives and all ``k``
counters are taken, every counter is decremented; a key of true count ``c``
over ``N`` items then holds an estimate in ``[c - N/(k+1), c]``.  Summaries are
*mergeable*: adding two summaries counter by counter and then subtracting the
(k+1)-th largest counter from all keeps the same bound, because each
subtraction removes at least ``k + 1`` times its size from the total counter
mass, which never exceeds ``N``.  Each task summarises its own partition,
batch by batch (exact counts of an Arrow batch merged into the running
summary), so no task holds more than ``k`` counters plus one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize

# Ship this module's functions to Python workers by value, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, rows = pd.Series(dtype="int64"), 0
        for pdf in batches:
            rows += len(pdf)
            batch = pdf["k"].value_counts(dropna=False)
            summary = _prune(summary.add(batch, fill_value=0).astype("int64"), k)
        # The task's row count has a row of its own, since a task of rare keys ends without counters.
        yield pd.DataFrame({"k": [*summary.index, None], "c": [*summary.to_numpy(), 0], "rows": [0] * len(summary) + [rows]})
    return run


def misra_gries_top(df: DataFrame, key_col: str, capacity: int, min_share: float) -> DataFrame:
    """Keys whose Misra-Gries estimate is at least ``min_share`` of all rows.

    Returns ``k`` (the key) and ``est`` (the estimate, never above the true
    count and at most N/(capacity+1) below it).
    """
    keys = df.select(F.col(key_col).alias("k"))
    partial = materialize(keys.mapInPandas(_summarise(capacity), "k string, c long, rows long"), "counters")
    merged = partial.where("rows = 0 and c > 0").groupBy("k").agg(F.sum("c").alias("c"))
    top = merged.orderBy(F.col("c").desc()).limit(capacity + 1).collect()
    cut = top[capacity]["c"] if len(top) > capacity else 0
    total = partial.agg(F.sum("rows")).first()[0] or 0
    return (merged.select("k", (F.col("c") - F.lit(cut)).alias("est"))
            .where(F.col("est") >= F.lit(min_share * total)))
