"""Parquet tables: plain writes and upsert tables maintained batch by batch.

An *upsert table* keeps one row per key, the last arrival winning, without
rewriting the table on every batch.  Each batch writes its rows, already
reduced to one per key, into its own folder ``load=<L>/batch=<B>``; a retried
batch overwrites its own folder, so a batch is safe to repeat.  Readers see
the table as the latest row per key over all folders, with ``created_at`` the
earliest stamp ever written for the key, so updates and replays leave it
alone. 
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class UpsertTable:
    """A key-value table kept as per-batch folders and read as latest-per-key.

    ``order`` names the columns that order arrivals (compared as a struct);
    ``stamp`` the first-insert column kept at its minimum.
    """

    def __init__(self, path: str, key: str, columns: list[str], order: list[str],
                 stamp: str | None = "created_at"):
        self.path = path.rstrip("/")
        self.key = key
        self.columns = columns
        self.order = order
        self.stamp = stamp

    def write_batch(self, rows: DataFrame, load_id: str, batch_id: int) -> None:
        """Write one batch's rows; they must carry key, columns, order and stamp."""
        wanted = [self.key] + self.columns + self.order + ([self.stamp] if self.stamp else [])
        reduced = self.reduce(rows.select(*wanted))
        reduced.write.mode("overwrite").parquet(
            f"{self.path}/load={load_id}/batch={batch_id:012d}")

    def reduce(self, rows: DataFrame) -> DataFrame:
        """Latest row per key by ``order``; earliest stamp per key."""
        packed = F.struct(*[F.col(c) for c in self.columns + self.order])
        order = F.struct(*[F.col(c) for c in self.order])
        aggs = [F.max_by(packed, order).alias("_last")]
        if self.stamp:
            aggs.append(F.min(self.stamp).alias(self.stamp))
        out = rows.groupBy(self.key).agg(*aggs)
        cols = [F.col(f"_last.{c}").alias(c) for c in self.columns + self.order]
        return out.select(self.key, *cols, *([self.stamp] if self.stamp else []))

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read_history(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", self.path).parquet(self.path).drop("load", "batch")

    def read(self, spark: SparkSession, with_order: bool = False) -> DataFrame:
        """The current table: one row per key."""
        current = self.reduce(self.read_history(spark))
        if with_order:
            return current
        return current.drop(*self.order)
