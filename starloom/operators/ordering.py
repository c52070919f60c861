"""Dense 1-based ranks over a total order, computed without a single-task sort.

A ``Window.orderBy`` with no partitioning moves every row to one task.  Here
the rows are range-partitioned on the order columns instead (Spark samples the
keys, so a hot value is spread over several partitions), sorted within each
partition and numbered there.  The numbered rows are written to the shared
folder, so that counting and ranking see the same numbers even if an executor
is lost.  Each row then adds the rows of the partitions before its own: a table
with one row per partition and group, bounded by a setting and not by the data,
which is what makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order_cols: list[str], out_col: str,
                group_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row by ``order_cols``.

    The order columns must identify a row uniquely (ties would be ranked in an
    arbitrary, though repeatable, order).  With ``group_col`` (a string column
    with a handful of values, such as a dimension name) the rank restarts at 1
    within each group.
    """
    keys = ([group_col] if group_col else []) + list(order_cols)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    place = F.monotonically_increasing_id()
    numbered = materialize(
        ranged.sortWithinPartitions(*keys).withColumn("_place", place)
        .withColumn("_part", F.shiftright("_place", _LOCAL_BITS))
        .withColumn("_local", F.col("_place").bitwiseAND((1 << _LOCAL_BITS) - 1)).drop("_place"), "ranked")
    group = F.col(group_col) if group_col else F.lit("")
    counts = (numbered.groupBy("_part", group.alias("_group"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("_local").alias("first")))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_group", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_offset"))
    return (numbered.withColumn("_group", group).join(F.broadcast(offsets), ["_part", "_group"])
            .withColumn(out_col, (F.col("_local") + F.col("_offset") + 1).cast("long"))
            .select(*df.columns, out_col))
