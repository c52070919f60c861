"""Hourly message counts on an endless topic, with state that does not grow.

Spark's own watermark is one for the whole stream, so a partition that runs ahead
would make another one's records late.  Here every partition has its own: a custom
stateful processor keeps the newest time of the partition and, for each hour that is
still open there, the hashes of the message keys seen.  An hour closes for a partition
once a record ``delay`` after its end has come, and its state is dropped.

The processor emits what each micro-batch adds to an hour, so the counts are sums over
everything emitted and nothing already written is changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.messages import message_validity
from ..sources.topic import TopicSource, folder_source, topic_stream
from ..workspace import new_folder

HOUR = 3_600_000_000  # microseconds
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ADDED = "hour long, records long, valid long, late long, new_keys array<long>"


class OpenHours(StatefulProcessor):
    """The state of one topic partition: its newest record time and the keys of its open hours."""

    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "time long")
        self.keys = handle.getMapState("keys", "hour long", "hashes binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values("offset", kind="stable")
        times = batch["time"].to_numpy()
        before = self.newest.get()[0] if self.newest.exists() else np.iinfo(np.int64).min + self.delay
        newest = np.maximum.accumulate(np.r_[before, times])
        batch["hour"] = times // HOUR * HOUR
        batch["late"] = batch["hour"] + HOUR <= newest[:-1] - self.delay
        self.newest.update((int(newest[-1]),))
        added = []
        for hour, part in batch.groupby("hour"):
            timely = part[~part["late"]]
            found = np.unique(timely.loc[timely["has_key"], "key_hash"].to_numpy())
            place = (int(hour),)
            known = np.frombuffer(self.keys.getValue(place)[0], np.int64) if self.keys.containsKey(place) else found[:0]
            fresh = np.setdiff1d(found, known)
            if fresh.size:
                self.keys.updateValue(place, (np.r_[known, fresh].tobytes(),))
            added.append((int(hour), len(timely), int(timely["valid"].sum()), len(part) - len(timely), fresh.tolist()))
        for (hour,) in list(self.keys.keys()):
            if hour + HOUR <= newest[-1] - self.delay:
                self.keys.removeKey((hour,))
        yield pd.DataFrame(added, columns=["hour", "records", "valid", "late", "new_keys"])

    def close(self) -> None:
        pass


def count_hours(spark: SparkSession, source: TopicSource, target: str, delay_hours: int = 12) -> None:
    """Count everything available on the topic into ``target``; a later run goes on where this one stopped."""
    valid, _ = message_validity(F.col("value"))
    records = topic_stream(spark, source).select(
        "partition", "offset", F.unix_micros("timestamp").alias("time"), valid.alias("valid"),
        F.col("key").isNotNull().alias("has_key"), F.xxhash64("key").alias("key_hash"))
    added = records.groupBy("partition").transformWithStateInPandas(
        OpenHours(delay_hours * HOUR), outputStructType=ADDED, outputMode="Append", timeMode="None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/added/batch={batch_id:012d}")

    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store with several values for each key
    try:
        query = (added.writeStream.foreachBatch(write).outputMode("append")
                 .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, store)


def hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    """One row per hour with a record; hours still open count as they stand."""
    added = spark.read.schema(ADDED).option("recursiveFileLookup", "true").parquet(f"{target}/added")
    # The figures stand with the first of an entry's keys only, or with none.
    keys = added.select("hour", "records", "valid", "late", F.posexplode_outer("new_keys").alias("place", "key"))
    once = F.coalesce("place", F.lit(0)) == 0
    counts = [F.sum(F.when(once, F.col(c)).otherwise(0)).alias(c) for c in ("records", "valid", "late")]
    return keys.groupBy("hour").agg(*counts, F.count_distinct("key").alias("distinct_keys")).select(
        F.timestamp_micros("hour").alias("window_start"), "records", "valid",
        (F.col("records") - F.col("valid")).alias("invalid"), "distinct_keys", "late")


def stream_hourly_message_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of message time: timely records, valid and malformed ones, distinct keys, and late records."""
    target = new_folder(spark, "hours")
    count_hours(spark, folder_source(spark, folder), target)
    return hourly_counts(spark, target)
