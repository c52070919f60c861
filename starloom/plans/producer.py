"""Producer-side jobs over the sales line table of a folder.

Each public function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_text, parse_us_date, yyyymmdd
from ..functions.numbers import (coerce_double, coerce_int, is_bad_double, is_bad_int)
from ..functions.text import composite_key, norm
from ..model import DOUBLE_FIELDS, INT_FIELDS
from ..operators.ordering import global_rank
from ..sources.lines import is_matching_file, matching_lines, read_table
from ..sinks.kafka import publish_files, publish_kafka
from ..workspace import materialize, new_folder
from .ingest import (ENTITY_ID_COLUMNS, assign_line_keys, enriched_messages, line_facts, line_facts_columns,
                     line_keys, load_lines, ordered_lines, published_records, with_line_status)

EMAIL_COLUMNS = ["customer_email", "seller_email", "supplier_email"]
log = logging.getLogger(__name__)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of matching files, every field as text, missing fields as ''."""
    return matching_lines(load_lines(spark, folder))


def ingest_order(spark: SparkSession, folder: str) -> DataFrame:
    """Global 1-based ingest position of every matching line."""
    return ordered_lines(load_lines(spark, folder)).select("src_file", "row_no", "seq")


def file_error_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every matching line: kept, bad (the file's first bad number) or skipped."""
    status = with_line_status(line_facts(matching_lines(load_lines(spark, folder)), []))
    return status.select("src_file", "row_no", "status", "bad_field")


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw e-mail spellings per source column with their normalised key."""
    raw = load_lines(spark, folder).where(is_matching_file("src_file"))
    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw_value"))
        for c in EMAIL_COLUMNS])))
    return (long.distinct()
            .withColumn("norm_value", norm("raw_value")))


def composite_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product and store natural keys of every matching line."""
    lines = matching_lines(load_lines(spark, folder))
    return lines.select(
        "src_file", "row_no",
        composite_key("product_name", "product_brand", "product_category").alias("product_key"),
        composite_key("store_name", "store_city").alias("store_key"))


def parse_us_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """ISO text of the sale, release and expiry dates of every matching line."""
    lines = matching_lines(load_lines(spark, folder))
    return lines.select(
        "src_file", "row_no",
        iso_text(parse_us_date("sale_date")).alias("sale_date_sql"),
        iso_text(parse_us_date("product_release_date")).alias("product_release_date_sql"),
        iso_text(parse_us_date("product_expiry_date")).alias("product_expiry_date_sql"))


def date_yyyymmdd(spark: SparkSession, folder: str) -> DataFrame:
    """The three dates of every matching line as yyyymmdd integers."""
    lines = matching_lines(load_lines(spark, folder))
    return lines.select(
        "src_file", "row_no",
        yyyymmdd(parse_us_date("sale_date")).alias("sale_date_int"),
        yyyymmdd(parse_us_date("product_release_date")).alias("release_date_int"),
        yyyymmdd(parse_us_date("product_expiry_date")).alias("expiry_date_int"))


def coerce_double_job(spark: SparkSession, folder: str) -> DataFrame:
    """Double fields converted, with a flag for malformed text."""
    lines = matching_lines(load_lines(spark, folder))
    bad = F.lit(False)
    for c in DOUBLE_FIELDS:
        bad = bad | is_bad_double(c)
    return lines.select("src_file", "row_no", *[coerce_double(c).alias(c) for c in DOUBLE_FIELDS],
                        bad.alias("bad"))


def coerce_int_job(spark: SparkSession, folder: str) -> DataFrame:
    """Integer fields converted, with a flag for malformed text."""
    lines = matching_lines(load_lines(spark, folder))
    bad = F.lit(False)
    for c in INT_FIELDS:
        bad = bad | is_bad_int(c)
    return lines.select("src_file", "row_no", *[coerce_int(c).alias(c) for c in INT_FIELDS],
                        bad.alias("bad"))


def _entity_keys(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    col = ENTITY_ID_COLUMNS[dimension]
    lines = line_keys(load_lines(spark, folder), dimensions=[dimension]).lines
    return lines.where(F.col("status") != "skipped").select("src_file", "row_no", col)


def customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen customer id of every line up to each file's bad line."""
    return _entity_keys(spark, folder, "customer")


def seller_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen seller id of every line up to each file's bad line."""
    return _entity_keys(spark, folder, "seller")


def supplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen supplier id of every line up to each file's bad line."""
    return _entity_keys(spark, folder, "supplier")


def product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense first-seen product id of every line up to each file's bad line."""
    return _entity_keys(spark, folder, "product")


def store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense first-seen store id of every line up to each file's bad line."""
    return _entity_keys(spark, folder, "store")


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense first-seen id of the valid sale date of every kept line."""
    lines = line_keys(load_lines(spark, folder), dimensions=["date"]).lines
    return lines.where(F.col("status") == "kept").select("src_file", "row_no", "date_id")


def per_file_counts(status: DataFrame) -> DataFrame:
    """Per file: its rank by name, kept lines, and whether it was read to its end."""
    per_file = status.groupBy("src_file").agg(
        F.sum(F.when(F.col("status") == "kept", 1).otherwise(0)).cast("long").alias("lines_emitted"),
        F.max(F.when(F.col("status") == "bad", 1).otherwise(0)).alias("_cut"))
    ranked = global_rank(per_file, ["src_file"], "file_rank")
    return ranked.select(
        "src_file", F.col("file_rank").cast("int"), "lines_emitted",
        (F.col("_cut") == 0).alias("completed"),
        F.when(F.col("_cut") == 0, F.col("lines_emitted")).alias("lines_logged"))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per matching file: rank, kept lines, and whether it was read to its end."""
    return per_file_counts(with_line_status(line_facts(matching_lines(load_lines(spark, folder)), [])))


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """For each customer id, the kept line that last wrote its row."""
    lines = line_keys(load_lines(spark, folder), dimensions=["customer"]).lines.where(F.col("status") == "kept")
    last = lines.groupBy("customer_id").agg(
        F.max_by(F.struct("src_file", "row_no"), F.col("seq")).alias("w"))
    return last.select("customer_id", "w.src_file", "w.row_no")


@dataclass
class Published:
    """What one producer run sent, and what it held back."""

    messages: DataFrame
    rejects: DataFrame
    counts: DataFrame


def publish_lines(spark: SparkSession, lines: DataFrame, topic_dir: str | None = None,
                  kafka_servers: str | None = None) -> Published:
    """Run the producer over a line table and publish one message per kept line.

    Messages go to Kafka when ``kafka_servers`` is given (every replica
    acknowledges, three retries, one request in flight), else to Kafka-layout
    Parquet files in ``topic_dir``.  Rejected and skipped lines are returned
    separately; the files found, lines per completed file and messages sent
    are logged and returned as ``counts``.
    """
    status = with_line_status(ordered_lines(lines))
    keyed = materialize(matching_lines(lines).join(
        assign_line_keys(status).lines.drop(*line_facts_columns()), ["src_file", "row_no"]),
        "keyed_lines")
    records = published_records(keyed)
    if kafka_servers:
        publish_kafka(records, kafka_servers)
    else:
        publish_files(records, topic_dir or new_folder(spark, "topic"))
    counts = per_file_counts(keyed)
    totals = counts.agg(F.count(F.lit(1)).alias("files"),
                        F.sum("lines_emitted").alias("messages")).first()
    log.info("found %s CSV files; sent %s messages", totals["files"], totals["messages"] or 0)
    messages = enriched_messages(keyed).select(*PUBLISHED_COLUMNS)
    rejects = keyed.where(F.col("status") != "kept").select(
        "src_file", "row_no", "seq", "status", "bad_field")
    return Published(messages=messages, rejects=rejects, counts=counts)


PUBLISHED_COLUMNS = [
    "src_file", "row_no", "seq", "msg_key", *ENTITY_ID_COLUMNS.values(),
    "sale_date_sql", "product_release_date_sql", "product_expiry_date_sql",
    "product_price", "product_quantity", "product_weight", "product_rating",
    "product_reviews", "sale_quantity", "sale_total_price"]


def csv_ingest_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The producer run: publish the kept lines and return them as sent."""
    return publish_lines(spark, load_lines(spark, folder)).messages


def incremental_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids continuing an earlier run: stored keys keep their id, new ones count on."""
    registry = read_table(spark, folder, "key_registry")
    counters = read_table(spark, folder, "key_counters")
    result = line_keys(load_lines(spark, folder), registry, counters)
    return (result.lines.where(F.col("status") != "skipped")
            .select("src_file", "row_no", *ENTITY_ID_COLUMNS.values()))


@dataclass
class KeyState:
    """The keys numbered so far (dimension, natural_key, id, is_new) and each dimension's last number."""

    registry: DataFrame
    counters: DataFrame


def save_numbered_keys(spark: SparkSession, lines: DataFrame, state: KeyState, target: str) -> KeyState:
    """Number the keys of one run's ``lines`` after ``state`` and save what the next run starts from.

    ``target`` is the run's own folder.  A run that failed is repeated with the
    same state and folder: it gives the same numbers and replaces what it left.
    """
    result = line_keys(lines, state.registry, state.counters, list(ENTITY_ID_COLUMNS))
    new = result.new_keys.withColumn("is_new", F.lit(True))
    state.registry.unionByName(new).write.mode("overwrite").parquet(f"{target}/registry")
    result.counters.write.mode("overwrite").parquet(f"{target}/counters")
    return KeyState(spark.read.parquet(f"{target}/registry"), spark.read.parquet(f"{target}/counters"))


def stored_keys(spark: SparkSession, folder: str) -> KeyState:
    """The key registry and counters that an earlier run left in ``folder``."""
    registry = read_table(spark, folder, "key_registry").select(
        "dimension", "natural_key", F.col("id").cast("long"), F.lit(False).alias("is_new"))
    return KeyState(registry, read_table(spark, folder, "key_counters"))


def resumable_key_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry as saved after this run: earlier keys unchanged, new ones numbered above them."""
    saved = save_numbered_keys(spark, load_lines(spark, folder), stored_keys(spark, folder),
                               new_folder(spark, "registry"))
    return saved.registry.join(saved.counters, "dimension", "left").select(
        "dimension", "natural_key", "id", "is_new", F.col("counter").cast("long"))


def line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the producer does not publish: each file's bad line and the lines after it."""
    status = with_line_status(ordered_lines(load_lines(spark, folder), []))
    return status.where(F.col("status") != "kept").select(
        "src_file", "row_no", "seq", "status", "bad_field")
