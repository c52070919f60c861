"""The message topic as a batch table or an unbounded stream.

With Kafka the stream subscribes to the topic from the earliest offset.  The
same records can also be kept as Parquet files in the Kafka source layout
(key, value, topic, partition, offset, timestamp, timestampType); a file
stream over that folder behaves like the topic for offline loads and replays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import DEFAULT_TOPIC, HEADERS, POSITION_HEADER, TOPIC_RECORD_SCHEMA
from .files import is_folder
from .lines import read_table, table_path


# Session setting bounding the files each micro-batch takes from a file-backed topic.
FILES_PER_TRIGGER = "starloom.stream.maxFilesPerTrigger"


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``kafka_servers`` set: a Kafka subscription.  Otherwise ``path`` is a
    folder of Kafka-layout Parquet files, optionally narrowed by
    ``file_glob``; ``files_per_trigger`` bounds the files per micro-batch, or
    where it is not set ``bytes_per_trigger`` their size.
    ``line_order`` adds the column ``position`` from the records' headers.
    """

    topic: str = DEFAULT_TOPIC
    path: str | None = None
    file_glob: str | None = None
    kafka_servers: str | None = None
    files_per_trigger: int | None = None
    bytes_per_trigger: int | None = None
    kafka_options: dict = field(default_factory=dict)
    line_order: bool = False


def read_topic_table(spark: SparkSession, folder: str, name: str = "topic_records",
                     topic: str = DEFAULT_TOPIC) -> DataFrame:
    """All records of ``topic`` stored as the Parquet table ``name`` of ``folder``."""
    return read_table(spark, folder, name).where(F.col("topic") == topic)


def folder_source(spark: SparkSession, folder: str, name: str = "topic_records", topic: str = DEFAULT_TOPIC,
                  files_per_trigger: int | None = None) -> TopicSource:
    """The topic stored as ``<folder>/<name>.parquet``: one file, or a folder of files."""
    table = table_path(folder, name)
    if is_folder(spark, table):
        return TopicSource(topic=topic, path=table, files_per_trigger=files_per_trigger)
    return TopicSource(topic=topic, path=folder, file_glob=f"{name}.parquet",
                       files_per_trigger=files_per_trigger)


def _with_position(records: DataFrame) -> DataFrame:
    """The headers replaced by the position they carry; NULL without one."""
    header = F.get(F.filter("headers", lambda h: h["key"] == POSITION_HEADER), F.lit(0))["value"]
    return records.withColumn("position", header.cast("string").try_cast("long")).drop("headers")


def topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as an unbounded table, read from the earliest offset."""
    records = _record_stream(spark, source)
    return _with_position(records) if source.line_order else records


def _record_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    if source.kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.kafka_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true")
                  .option("includeHeaders", str(source.line_order).lower()))
        for k, v in source.kafka_options.items():
            reader = reader.option(k, v)
        return reader.load()
    fields = [*TOPIC_RECORD_SCHEMA.fields, HEADERS] if source.line_order else TOPIC_RECORD_SCHEMA.fields
    reader = spark.readStream.schema(T.StructType(fields))
    if source.file_glob:
        reader = reader.option("pathGlobFilter", source.file_glob)
    per_trigger = source.files_per_trigger or spark.conf.get(FILES_PER_TRIGGER, None)
    if per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(per_trigger))
    elif source.bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", source.bytes_per_trigger)
    return reader.parquet(source.path).where(F.col("topic") == source.topic)
