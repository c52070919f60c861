"""The whole star from the message topic, while messages arrive.

Each micro-batch first loads the five entity dimensions, then adds its sale
dates and its facts, so a fact never refers to a row that is not there yet.  A
date's id is its yyyymmdd number, which no batch can assign differently.
Redelivered messages are recognised when the facts are read: of each group of
copies, the one with the smallest offset counts.  Batches therefore keep no
memory of earlier ones, and a repeated batch replaces its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_text, yyyymmdd
from ..functions.messages import decode_messages
from ..model import DIMENSIONS
from ..plans.star import date_dimension
from ..sources.topic import TopicSource, folder_source, topic_stream
from ..workspace import new_folder
from .load import LoadSettings, apply_batch, load_id_of, read_dimensions
from .monitors import copy_group, fact_rows

FACT_COLUMNS = ["date_id", "customer_id", "seller_id", "product_id", "store_id", "supplier_id", "quantity", "total_price"]


def load_star_batch(batch: DataFrame, batch_id: int, target: str, load_id: str, settings: LoadSettings) -> None:
    """Load one micro-batch of records into all seven tables."""
    batch = batch.persist()
    try:
        decoded = decode_messages(batch.withColumn("copies", copy_group()), ["partition", "offset", "timestamp", "copies"])
        facts = fact_rows(decoded, "copies").withColumn("date_id", yyyymmdd(F.col("sale_date")).cast("long"))
        part = f"load={load_id}/batch={batch_id:012d}"
        facts.select("sale_date").where(F.col("sale_date").isNotNull()).distinct().write.mode("overwrite").parquet(
            f"{target}/sale_dates/{part}")
        apply_batch(batch, batch_id, target, load_id, settings)
        facts.groupBy("copies").agg(F.min("offset").alias("offset"),
                                    F.min_by(F.struct(*FACT_COLUMNS), "offset").alias("fact")).write.mode(
            "overwrite").parquet(f"{target}/sales/{part}")
    finally:
        batch.unpersist()


def run_star_load(spark: SparkSession, source: TopicSource, target: str, checkpoint: str,
                  settings: LoadSettings | None = None) -> None:
    """Consume everything available on the topic into the star, then stop."""
    load_id, settings = load_id_of(checkpoint), settings or LoadSettings()
    query = (topic_stream(spark, source).writeStream
             .foreachBatch(lambda df, bid: load_star_batch(df, bid, target, load_id, settings))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_star(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The seven tables as loaded so far."""
    tables = read_dimensions(spark, target)
    days = spark.read.parquet(f"{target}/sale_dates").select("sale_date").distinct()
    tables["dim_date"] = date_dimension(days.select(iso_text(F.col("sale_date")).alias("natural_key"),
                                                    yyyymmdd(F.col("sale_date")).cast("long").alias("id")))
    sales = spark.read.parquet(f"{target}/sales").groupBy("copies").agg(F.min_by("fact", "offset").alias("fact"))
    tables["fact_sales"] = sales.select("fact.*")
    return tables


def stream_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the star and report each table's size and the fact's totals."""
    target = new_folder(spark, "star_stream")
    run_star_load(spark, folder_source(spark, folder), target, f"{target}/_checkpoint")
    tables = read_star(spark, target)
    none = [F.lit(None).cast("long"), F.lit(None).cast("decimal(22,2)")]
    out = None
    for name in [d.table for d in DIMENSIONS] + ["dim_date", "fact_sales"]:
        sums = [F.sum("quantity").cast("long"), F.sum("total_price").cast("decimal(22,2)")] if name == "fact_sales" else none
        row = tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                               sums[0].alias("sum_quantity"), sums[1].alias("sum_total_price"))
        out = row if out is None else out.unionByName(row)
    return out
