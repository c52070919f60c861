"""Per-key sequential operators (previous row, running maximum) without hot groups.

A window partitioned by key puts every row of a key into one task; with a key
holding a third of all rows that task holds a third of the data.  Here rows
are first ranked over (key, order) by :func:`global_rank`, which numbers each
key's rows consecutively:

* the previous row of rank ``r`` is rank ``r - 1`` when it has the same key,
  found with an equi-join on (key, rank), which hash-partitions a hot key's
  rows by rank and so spreads them evenly;
* a running maximum is computed inside buckets of ``width`` consecutive ranks
  (a window over at most ``width`` rows), plus the maximum of the key's
  earlier buckets, taken from a table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import global_rank


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the key's previous row (by ``order``).

    ``_has_prev`` tells whether a previous row exists.
    """
    ranked = global_rank(df, [key] + order, "_seq_r")
    prev = ranked.select(F.col(key).alias("_p_key"), (F.col("_seq_r") + 1).alias("_p_r"),
                         *[F.col(v).alias(prefix + v) for v in values],
                         F.lit(True).alias("_has_prev"))
    joined = ranked.join(prev, (ranked[key].eqNullSafe(prev["_p_key"]))
                         & (ranked["_seq_r"] == prev["_p_r"]), "left")
    return (joined.drop("_p_key", "_p_r", "_seq_r")
            .withColumn("_has_prev", F.coalesce("_has_prev", F.lit(False))))


def with_prior_max(df: DataFrame, key: str, order: list[str], value: str, out: str,
                   width: int = 100_000) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's earlier rows (NULL for the first)."""
    ranked = global_rank(df, [key] + order, "_pm_r").withColumn(
        "_pm_b", F.floor((F.col("_pm_r") - 1) / F.lit(width)))
    inside = Window.partitionBy(key, "_pm_b").orderBy("_pm_r").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranked.withColumn("_pm_local", F.max(value).over(inside))
    buckets = ranked.groupBy(key, "_pm_b").agg(F.max(value).alias("_pm_bmax"))
    earlier = Window.partitionBy(key).orderBy("_pm_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(key, "_pm_b", F.max("_pm_bmax").over(earlier).alias("_pm_carry"))
    joined = local.join(carry, [key, "_pm_b"], "left")
    best = F.greatest("_pm_local", "_pm_carry")
    return joined.withColumn(out, best).drop("_pm_r", "_pm_b", "_pm_local", "_pm_carry")


def as_of(events: DataFrame, versions: DataFrame, key: str, order: list[str], version: str) -> DataFrame:
    """Add ``version`` to ``events``: the number of the key's last version that began before or with the event.

    Both tables have ``key`` and the columns of ``order``.  Version numbers rise with
    the order, so the version in force is the largest one before the event, once both
    are brought into one order.  NULL where no version began, or the key is NULL.
    """
    begins = versions.select(key, *order, F.lit(0).alias("_is_event"), F.col(version).alias("_begun"))
    placed = with_prior_max(
        begins.unionByName(events.where(F.col(key).isNotNull()).withColumn("_is_event", F.lit(1)), allowMissingColumns=True),
        key, [*order, "_is_event"], "_begun", version).where(F.col("_is_event") == 1)
    return placed.select(*events.columns, version).unionByName(
        events.where(F.col(key).isNull()), allowMissingColumns=True)
