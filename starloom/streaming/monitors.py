"""Streaming views of the topic: deduplication, windowed counts, skew and lateness.

Every job reads the topic as a stream and keeps its state in Structured
Streaming's checkpointed state store, so results survive restarts and do not
depend on micro-batch boundaries.  Aggregates that must count late records,
however late, run without a watermark in update mode; each micro-batch's
updated rows are upserted into a table (:class:`starloom.sinks.tables.UpsertTable`,
keyed by the group, latest batch winning), which is the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import cast_iso_date_or_fail, is_valid_iso_date
from ..functions.messages import decode_messages, message_validity
from ..functions.numbers import to_decimal
from ..model import CUSTOMER
from ..operators.sequence import as_of, with_previous, with_prior_max
from ..plans.topic import ARRIVAL, customer_versions, dimension_rows, load_messages, record_where
from ..sinks.tables import UpsertTable, path_exists
from ..sources.topic import folder_source, topic_stream
from ..workspace import materialize, new_folder


def _run_update_aggregate(spark: SparkSession, aggregated: DataFrame, key_cols: list[str],
                          value_cols: list[str], name: str) -> DataFrame:
    """Run a streaming aggregate in update mode and return its final rows."""
    target = new_folder(spark, name)
    table = UpsertTable(f"{target}/result", "_group", value_cols, ["_batch"], stamp=None)

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(F.struct(*key_cols).alias("_group"), *value_cols,
                         F.lit(batch_id).alias("_batch"))
        table.write_batch(rows, "run", batch_id)

    q = (aggregated.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if not table.exists(spark):
        return spark.createDataFrame([], aggregated.schema)
    current = table.read(spark)
    return current.select(*[F.col(f"_group.{k}").alias(k) for k in key_cols], *value_cols)



def first_copies(records: DataFrame) -> DataFrame:
    """Streaming state: the smallest offset of each (partition, key, value) copy group.

    Groups are keyed by the key bytes and a SHA-256 digest of the value bytes,
    which stands for byte equality of values while keeping state small.  A
    record with a NULL value forms its own group.
    """
    digest = F.when(F.col("value").isNotNull(), F.sha2(F.col("value"), 256))
    lone = F.when(F.col("value").isNull(), F.col("offset"))
    return records.groupBy(
        "partition", F.col("key").alias("_k"), digest.alias("_v"), lone.alias("_lone")
    ).agg(F.min("offset").alias("offset"))


def stream_dedup_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not later copies: the first offset of each identical key and value."""
    stream = topic_stream(spark, folder_source(spark, folder))
    out = _run_update_aggregate(spark, first_copies(stream), ["partition", "_k", "_v", "_lone"],
                                ["offset"], "dedup")
    return out.select("partition", "offset")


def stream_hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of message time: records, valid and malformed messages, distinct keys."""
    stream = topic_stream(spark, folder_source(spark, folder))
    valid, _ = message_validity(F.col("value"))
    per_key = stream.groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("key")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(valid.cast("long")).alias("valid"))
    out = _run_update_aggregate(spark, per_key, ["w", "key"], ["records", "valid"], "hourly")
    return out.groupBy(F.col("w.start").alias("window_start")).agg(
        F.sum("records").cast("long").alias("records"), F.sum("valid").cast("long").alias("valid"),
        (F.sum("records") - F.sum("valid")).cast("long").alias("invalid"),
        F.count("key").alias("distinct_keys"))


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: records, offset range, newest time and share of all records."""
    stream = topic_stream(spark, folder_source(spark, folder))
    agg = stream.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.max("timestamp").alias("max_timestamp"))
    out = _run_update_aggregate(spark, agg, ["partition"],
                                ["records", "min_offset", "max_offset", "max_timestamp"], "progress")
    total = out.agg(F.sum("records")).first()[0] or 0
    share = (F.col("records") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return out.withColumn("share", share.cast("double"))


def stream_hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: the key with the most records, its count and the window total."""
    stream = topic_stream(spark, folder_source(spark, folder))
    per_key = stream.groupBy(F.window("timestamp", "1 hour").alias("w"),
                             F.col("key").alias("k"), F.col("key").isNull().alias("_null")).agg(
        F.count(F.lit(1)).alias("n"))
    out = _run_update_aggregate(spark, per_key, ["w", "k", "_null"], ["n"], "hotkey")
    # Most records first; ties by smallest bytes (Spark compares binary unsigned),
    # the NULL key after every byte string.
    order = F.struct(F.negative("n"), F.col("_null"), F.col("k"))
    return out.groupBy(F.col("w.start").alias("window_start")).agg(
        F.min_by(F.struct("k", "n"), order).alias("_top"),
        F.sum("n").cast("long").alias("records")).select(
        "window_start", F.col("_top.k").alias("top_key"),
        F.col("_top.n").cast("long").alias("top_records"), "records")


def _dedup_append(spark: SparkSession, folder: str, name: str, emit) -> str:
    """Append ``emit(first copies of the batch)`` exactly once per record.

    Each micro-batch keeps the smallest offset of each copy group within the
    batch, drops groups already seen in earlier batches (a table of group
    digests written per batch), and appends the emitted rows under its own
    batch folder.  Offsets of a partition arrive in order, so the first copy
    to arrive is the one with the smallest offset.  A retried batch reads only
    earlier batches' digests and overwrites its own folders, so it gives the
    same rows again.  Returns the output folder.
    """
    target = new_folder(spark, name)

    def write(df: DataFrame, batch_id: int) -> None:
        g = df.withColumn("_g", copy_group())
        firsts = g.groupBy("_g").agg(F.min("offset").alias("_first"))
        fresh = g.join(firsts, "_g").where(F.col("offset") == F.col("_first")).drop("_first")
        seen_root = f"{target}/seen"
        if path_exists(spark, seen_root):
            seen = (spark.read.parquet(seen_root).where(F.col("batch") < batch_id).select("_g"))
            fresh = fresh.join(seen, "_g", "left_anti")
        fresh = fresh.persist()
        fresh.select("_g").write.mode("overwrite").parquet(f"{seen_root}/batch={batch_id}")
        emit(fresh.drop("_g")).write.mode("overwrite").parquet(f"{target}/out/batch={batch_id}")
        fresh.unpersist()

    stream = topic_stream(spark, folder_source(spark, folder))
    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{target}/out"


def copy_group() -> F.Column:
    """What a record shares with its redelivered copies; a record without a value has none."""
    return F.struct("partition", F.col("key").alias("k"),
                    F.when(F.col("value").isNotNull(), F.sha2(F.col("value"), 256)).alias("v"),
                    F.when(F.col("value").isNull(), F.col("offset")).alias("lone"))


def fact_rows(decoded: DataFrame, *others: str) -> DataFrame:
    """One sales fact per decoded message, with any ``others`` of its columns."""
    return decoded.select(
        "partition", "offset", *others,
        cast_iso_date_or_fail("sale_date_sql", record_where()).alias("sale_date"),
        "customer_id", "seller_id", "product_id", "store_id", "supplier_id",
        F.col("sale_quantity").alias("quantity"),
        to_decimal("sale_total_price", 12, 2).alias("total_price"))


def stream_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming sales fact: one appended row per deduplicated valid message."""
    out = _dedup_append(spark, folder, "facts", lambda records: fact_rows(decode_messages(records)))
    return spark.read.parquet(out).drop("batch")


def sales_as_of_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its customer's country and pet type as they were when it arrived, and as they are now."""
    out = _dedup_append(spark, folder, "facts", lambda records: fact_rows(decode_messages(records), "timestamp"))
    facts = spark.read.parquet(out).select(*ARRIVAL, "customer_id", "total_price")
    versions = materialize(customer_versions(load_messages(spark, folder)), "versions")
    then = versions.select("customer_id", "version", "country", "pet_type")
    now = versions.where(F.col("valid_to").isNull()).select(
        "customer_id", F.col("country").alias("current_country"), F.col("pet_type").alias("current_pet_type"))
    return (as_of(facts, versions, "customer_id", ARRIVAL, "version")
            .join(then, ["customer_id", "version"], "left").join(now, "customer_id", "left")
            .select("partition", "offset", "customer_id", "version", "country", "pet_type", "current_country",
                    "current_pet_type", "total_price"))


def _day_sums(records: DataFrame) -> DataFrame:
    m = decode_messages(records).where(is_valid_iso_date("sale_date_sql"))
    return m.groupBy(F.to_date("sale_date_sql").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce("sale_quantity", F.lit(0))).cast("long").alias("quantity"),
        F.sum("sale_total_price").cast("double").alias("revenue"))


def stream_sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per sale date, summed over per-batch partial aggregates."""
    out = _dedup_append(spark, folder, "sales_by_day", _day_sums)
    parts = spark.read.parquet(out)
    return parts.groupBy("sale_date").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("revenue").cast("double").alias("revenue"))



def _run_batches(spark: SparkSession, folder: str, name: str, handle) -> str:
    """Run ``handle(batch, batch_id, target)`` for every micro-batch of the topic stream."""
    target = new_folder(spark, name)
    stream = topic_stream(spark, folder_source(spark, folder))
    q = (stream.writeStream.foreachBatch(lambda df, bid: handle(df, bid, target))
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return target


def _earlier_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, root):
        return None
    return spark.read.parquet(root).where(F.col("batch") < batch_id).drop("batch")


def _late_batch(df: DataFrame, batch_id: int, target: str) -> None:
    spark = df.sparkSession
    rows = df.select("partition", "offset", "timestamp")
    within = with_prior_max(rows, "partition", ["offset"], "timestamp", "_within")
    state = _earlier_state(spark, f"{target}/state", batch_id)
    if state is not None:
        carried = state.groupBy("partition").agg(F.max("max_ts").alias("_carried"))
        within = within.join(F.broadcast(carried), "partition", "left")
    else:
        within = within.withColumn("_carried", F.lit(None).cast("timestamp"))
    prior = F.greatest("_within", "_carried")
    late = within.where(F.col("timestamp") < prior).select(
        "partition", "offset",
        (F.unix_micros(prior) - F.unix_micros("timestamp")).alias("lateness_us"))
    late.write.mode("overwrite").parquet(f"{target}/out/batch={batch_id}")
    rows.groupBy("partition").agg(F.max("timestamp").alias("max_ts")).write.mode(
        "overwrite").parquet(f"{target}/state/batch={batch_id}")


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than a record seen earlier in the same partition, with their lateness.

    Within a micro-batch the running maximum per partition is computed by
    :func:`starloom.operators.sequence.with_prior_max`; earlier batches
    contribute their per-partition maximum, kept as a small state table.
    """
    target = _run_batches(spark, folder, "late", _late_batch)
    if not path_exists(spark, f"{target}/out"):
        return spark.createDataFrame([], "partition int, offset long, lateness_us long")
    return spark.read.parquet(f"{target}/out").drop("batch")


CUSTOMER_ATTRS = [a for a, _ in CUSTOMER.attributes]


def _customer_batch(df: DataFrame, batch_id: int, target: str) -> None:
    rows = dimension_rows(decode_messages(df), CUSTOMER).drop("created_at", "position")
    rows.write.mode("overwrite").parquet(f"{target}/out/batch={batch_id}")


def stream_customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """For each applied customer message: insert, update or unchanged.

    Each micro-batch stores the attributes its messages carry.  The kinds follow when
    the feed is read, since a message loaded later can have been sent earlier: every
    message is then compared with the previous one of its id in arrival order.
    """
    target = _run_batches(spark, folder, "changes", _customer_batch)
    if not path_exists(spark, f"{target}/out"):
        return spark.createDataFrame(
            [], "partition int, offset long, customer_id long, change_kind string")
    rows = with_previous(spark.read.parquet(f"{target}/out").drop("batch"), "customer_id", ARRIVAL, CUSTOMER_ATTRS)
    same = F.lit(True)
    for a in CUSTOMER_ATTRS:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    kind = F.when(~F.col("_has_prev"), "insert").when(same, "unchanged").otherwise("update")
    return rows.select("partition", "offset", "customer_id", kind.alias("change_kind"))
