"""Streaming load of the five dimension tables from the message topic.

One read of the stream feeds all five tables: each micro-batch is parsed
once, cached, counted, checked against the star's column limits, and written to the
five tables in one job (:class:`DimensionStore`) before being released.  A batch
writes into its own ``load=<L>/batch=<B>`` folders, so a batch retried after a failure overwrites exactly what it wrote before; with
the checkpointed offsets this makes a restart resume without loss or double
effect.  ``L`` is derived from the checkpoint location: a fresh checkpoint
replays the topic from the earliest offset into new folders, and the
last-write-wins read converges to the same rows, with ``created_at`` kept at
the first insert.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import decode_flagged, with_validity
from ..model import DIMENSIONS, Dimension
from ..plans.topic import WRITE_ORDER, dimension_rows, violating_writes
from ..sinks.tables import path_exists
from ..sources.files import matching_paths
from ..sources.topic import TopicSource, folder_source, read_topic_table, topic_stream
from ..workspace import new_folder


# Size of the topic files that one micro-batch takes where the source sets no other bound.
BATCH_BYTES = 256 * 1024 * 1024


class ConstraintViolation(RuntimeError):
    """A batch holds values that the target's column types would reject."""


class StopAfterBatches(RuntimeError):
    """Raised on purpose to stop a load part-way, as a crash would."""



class DimensionStore:
    """The five dimension tables kept as one upsert dataset, partitioned by table.

    A micro-batch aligns the rows of all five tables to one wide schema (the
    union of their columns, which never disagree in type), reduces them to the
    latest row per (table, id) in one aggregation and writes them in one job
    under ``load=<L>/batch=<B>/table=<name>``.  Reading a table prunes to its
    partition and keeps, per id, the latest row and the earliest ``created_at``.

    :meth:`compact` folds the batches into a snapshot, so that a read costs the
    snapshot and the batches since, not the whole history.  Rows keep their
    arrival order there, so a message loaded later but sent earlier still loses.
    """

    def __init__(self, target: str):
        self.root = f"{target.rstrip('/')}/dimensions"
        self.snapshots = f"{target.rstrip('/')}/snapshots"

    @staticmethod
    def _latest(rows: DataFrame) -> DataFrame:
        """The latest row of every (table, key), with its earliest stamp."""
        values = [c for c in rows.columns if c not in ("table", "key", "created_at")]
        last = rows.groupBy("table", "key").agg(
            F.max_by(F.struct(*values), F.struct(*WRITE_ORDER)).alias("_last"),
            F.min("created_at").alias("created_at"))
        return last.select("table", "key", "_last.*", "created_at")

    def _stored(self, spark: SparkSession) -> tuple[int, DataFrame | None, list[str]]:
        """The last snapshot's version (0: none) and rows, and the finished batches it does not hold."""
        finished = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{self.root}/load=*/batch=*/_SUCCESS")]
        versions = matching_paths(spark, f"{self.snapshots}/version=*/rows/_SUCCESS")
        if not versions:
            return 0, None, finished
        latest = versions[-1].removesuffix("/rows/_SUCCESS")
        held = {r["load_id"]: r["last_batch"] for r in spark.read.parquet(f"{latest}/held").collect()}
        since = [p for p in finished if _batch_of(p) > held.get(_load_of(p), -1)]
        return int(latest.rsplit("=", 1)[1]), spark.read.parquet(f"{latest}/rows"), since

    def history(self, spark: SparkSession) -> DataFrame | None:
        """The snapshot's rows and those of later batches; None before the first batch."""
        _, rows, since = self._stored(spark)
        if since:
            batches = spark.read.option("basePath", self.root).parquet(*since).drop("load", "batch")
            rows = batches if rows is None else rows.unionByName(batches)
        return rows

    def compact(self, spark: SparkSession) -> None:
        """Fold everything loaded so far into a new snapshot; no row of any table changes.

        A snapshot counts from the moment its rows are complete, so a fold that
        fails leaves the one before in use.  Older files stay for running readers.
        """
        version, _, since = self._stored(spark)
        if not since:
            return
        held: dict[str, int] = {}
        for path in matching_paths(spark, f"{self.root}/load=*/batch=*/_SUCCESS"):
            batch = path.removesuffix("/_SUCCESS")
            held[_load_of(batch)] = max(_batch_of(batch), held.get(_load_of(batch), -1))
        folder = f"{self.snapshots}/version={version + 1:012d}"
        spark.createDataFrame(list(held.items()), "load_id string, last_batch long").write.mode(
            "overwrite").parquet(f"{folder}/held")
        self._latest(self.history(spark)).write.mode("overwrite").partitionBy("table").parquet(f"{folder}/rows")

    @staticmethod
    def _wide(decoded: DataFrame, stamp: F.Column | None) -> DataFrame:
        parts = [dimension_rows(decoded, d, stamp).withColumnRenamed(d.id_column, "key")
                 .withColumn("table", F.lit(d.table)) for d in DIMENSIONS]
        types: dict[str, object] = {}
        for part in parts:
            for f in part.schema.fields:
                types.setdefault(f.name, f.dataType)
        names = list(types)
        aligned = [p.select(*[F.col(n) if n in p.columns else F.lit(None).cast(types[n]).alias(n)
                              for n in names]) for p in parts]
        out = aligned[0]
        for a in aligned[1:]:
            out = out.unionByName(a)
        return out

    def write_batch(self, decoded: DataFrame, stamp: F.Column | None, load_id: str,
                    batch_id: int) -> None:
        self._latest(self._wide(decoded, stamp)).write.mode("overwrite").partitionBy("table").parquet(
            f"{self.root}/load={load_id}/batch={batch_id:012d}")

    def read(self, spark: SparkSession, dim: Dimension) -> DataFrame:
        cols = [a for a, _ in dim.attributes]
        history = self.history(spark)
        if history is None:
            return spark.createDataFrame([], f"{dim.id_column} long, " + ", ".join(
                f"{c} string" for c in cols) + ", created_at timestamp")
        last = history.where(F.col("table") == dim.table).groupBy("key").agg(
            F.max_by(F.struct(*cols), F.struct(*WRITE_ORDER)).alias("_last"),
            F.min("created_at").alias("created_at"))
        return last.select(F.col("key").alias(dim.id_column),
                           *[F.col(f"_last.{c}").alias(c) for c in cols], "created_at")


def _load_of(batch_path: str) -> str:
    return batch_path.rsplit("load=", 1)[1].split("/")[0]


def _batch_of(batch_path: str) -> int:
    return int(batch_path.rsplit("batch=", 1)[1])


def load_id_of(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


@dataclass
class LoadSettings:
    """How the load stamps, checks and triggers.

    ``clock``: 'record' stamps ``created_at`` with each record's timestamp,
    'processing' with the batch's processing time.  ``on_violation``:
    'record' writes violations to the ``constraint_violations`` table and
    loads the rows; 'fail' stops the batch before any write, naming table,
    column and id, as a database with those column types would.
    ``compact_every``: fold the stored history after every so many batches.
    """

    clock: str = "record"
    on_violation: str = "record"
    stop_after_batches: int | None = None
    compact_every: int | None = None


def apply_batch(batch: DataFrame, batch_id: int, target: str, load_id: str,
                settings: LoadSettings) -> None:
    """Decode one micro-batch and upsert it into the five dimension tables."""
    # The parsed fields are kept, not the message text as well.
    records = with_validity(batch).drop("key", "value").persist(StorageLevel.MEMORY_AND_DISK)
    decoded = decode_flagged(records, [c for c in WRITE_ORDER if c in records.columns])
    try:
        counts = records.groupBy("partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"), F.count_if(~F.col("_valid")).alias("skipped"))
        counts.write.mode("overwrite").parquet(f"{target}/progress/load={load_id}/batch={batch_id:012d}")
        violations = violating_writes(decoded)
        if settings.on_violation == "fail":
            first = violations.limit(1).collect()
            if first:
                v = first[0]
                raise ConstraintViolation(
                    f"{v['table_name']}.{v['column_name']} rejects id {v['id']} ({v['problem']})")
        violations.write.mode("overwrite").parquet(
            f"{target}/constraint_violations/load={load_id}/batch={batch_id:012d}")
        stamp = None if settings.clock == "record" else F.current_timestamp()
        store = DimensionStore(target)
        store.write_batch(decoded, stamp, load_id, batch_id)
        if settings.compact_every and (batch_id + 1) % settings.compact_every == 0:
            store.compact(batch.sparkSession)
    finally:
        records.unpersist()
    if settings.stop_after_batches is not None and batch_id + 1 >= settings.stop_after_batches:
        raise StopAfterBatches(f"stopped after batch {batch_id}")


def run_load(spark: SparkSession, source: TopicSource, target: str, checkpoint: str,
             settings: LoadSettings | None = None) -> None:
    """Consume everything available on the topic into the dimension tables, then stop.

    Micro-batches are bounded, so that the memory they take does not grow with the topic.
    """
    settings = settings or LoadSettings()
    source = replace(source, bytes_per_trigger=source.bytes_per_trigger or BATCH_BYTES)
    load_id = load_id_of(checkpoint)
    stream = topic_stream(spark, source)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: apply_batch(df, bid, target, load_id, settings))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_dimensions(spark: SparkSession, target: str, with_stamp: bool = False) -> dict[str, DataFrame]:
    store = DimensionStore(target)
    out = {}
    for dim in DIMENSIONS:
        t = store.read(spark, dim)
        out[dim.table] = t if with_stamp else t.drop("created_at")
    return out


def loaded_dimensions(spark: SparkSession, folder: str, with_stamp: bool = False) -> dict[str, DataFrame]:
    """Run the streaming load over the folder's topic table and return the five tables."""
    target = new_folder(spark, "dims")
    run_load(spark, folder_source(spark, folder), target, f"{target}/_checkpoint")
    return read_dimensions(spark, target, with_stamp)


def _dimension_query(table: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return loaded_dimensions(spark, folder)[table]
    run.__name__ = table
    run.__doc__ = f"The {table} table as the streaming load leaves it after the whole topic."
    return run


dim_customer = _dimension_query("dim_customer")
dim_product = _dimension_query("dim_product")
dim_seller = _dimension_query("dim_seller")
dim_store = _dimension_query("dim_store")
dim_supplier = _dimension_query("dim_supplier")


def _table_summary(tables: dict[str, DataFrame], count_name: str, with_max: bool) -> DataFrame:
    parts = []
    for dim in DIMENSIONS:
        aggs = [F.lit(dim.table).alias("t"), F.count(F.lit(1)).alias(count_name)]
        if with_max:
            aggs.append(F.max(dim.id_column).cast("long").alias("max_id"))
        parts.append(tables[dim.table].agg(*aggs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_load_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming load; report each table's row count and largest id."""
    return _table_summary(loaded_dimensions(spark, folder), "rows", True)


def dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit query: row count of each loaded dimension, labelled by table name."""
    return _table_summary(loaded_dimensions(spark, folder), "count", False)


def created_at_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """First-insert time of every row of the five loaded dimensions."""
    tables = loaded_dimensions(spark, folder, with_stamp=True)
    parts = [tables[d.table].select(F.lit(d.table).alias("table_name"),
                                    F.col(d.id_column).alias("id"), "created_at")
             for d in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_summary_from_source(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Load a topic into fresh dimension tables and return the audit counts."""
    target = new_folder(spark, "dims")
    run_load(spark, source, target, f"{target}/_checkpoint")
    return _table_summary(read_dimensions(spark, target), "count", False)


def stream_restart_resume(spark: SparkSession, folder: str, stops: int = 2) -> DataFrame:
    """Load with interruptions: crash after a batch, restart from the checkpoint, repeat.

    The topic's files are dealt over a few micro-batches, two more than there are
    stops, however many files there are.  Each run but the last gets one micro-batch
    further than the run before and is stopped by an error raised after that batch's
    writes and before its offsets are committed, so the restarted run repeats it.
    """
    target = new_folder(spark, "dims")
    checkpoint = f"{target}/_checkpoint"
    files = len(read_topic_table(spark, folder).inputFiles())
    source = folder_source(spark, folder, files_per_trigger=max(1, math.ceil(files / (stops + 2))))
    for done in range(stops):
        try:
            run_load(spark, source, target, checkpoint, LoadSettings(stop_after_batches=done + 1))
        except Exception as err:
            if "StopAfterBatches" not in str(err) and not isinstance(err, StopAfterBatches):
                raise
    run_load(spark, source, target, checkpoint)
    return read_dimensions(spark, target)["dim_customer"]


def stream_replay_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic twice into the same tables, the second time with a fresh checkpoint."""
    target = new_folder(spark, "dims")
    source = folder_source(spark, folder)
    run_load(spark, source, target, f"{target}/_checkpoint_first")
    run_load(spark, source, target, f"{target}/_checkpoint_replay")
    return read_dimensions(spark, target, with_stamp=True)["dim_customer"]


def kafka_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record read as a stream from the earliest offset, unchanged."""
    target = new_folder(spark, "scan")
    stream = topic_stream(spark, folder_source(spark, folder))
    query = (stream.writeStream.format("parquet")
             .option("path", f"{target}/records")
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{target}/records")


def topic_in_files(spark: SparkSession, folder: str, files: int) -> TopicSource:
    """The folder's topic laid out anew as ``files`` files by offset, each one micro-batch of a stream."""
    path = new_folder(spark, "topic")
    read_topic_table(spark, folder).repartitionByRange(files, "offset").write.parquet(path)
    return TopicSource(path=path, files_per_trigger=1)


def dimension_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier dimension after a load whose history was folded on the way and at its end."""
    target = new_folder(spark, "dims")
    run_load(spark, topic_in_files(spark, folder, 3), target, f"{target}/_checkpoint", LoadSettings(compact_every=2))
    DimensionStore(target).compact(spark)
    return read_dimensions(spark, target, with_stamp=True)["dim_supplier"]


def load_progress(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """What each micro-batch of a load read from each partition, and how much of it was no valid message."""
    fields = "partition int, first_offset long, last_offset long, records long, skipped long, batch long"
    root = f"{target}/progress/load={load_id_of(checkpoint)}"
    found = spark.read.schema(fields).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], fields)
    return found.select(F.col("batch").alias("batch_id"), "partition", "first_offset", "last_offset", "records", "skipped")


def stream_load_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The micro-batches of a load of the folder's topic."""
    target = new_folder(spark, "dims")
    run_load(spark, folder_source(spark, folder), target, f"{target}/_checkpoint")
    return load_progress(spark, target, f"{target}/_checkpoint")


def load_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each write that breaks a column limit, as recorded by the micro-batch that loaded it."""
    target = new_folder(spark, "dims")
    checkpoint = f"{target}/_checkpoint"
    run_load(spark, folder_source(spark, folder), target, checkpoint)
    recorded = f"{target}/constraint_violations/load={load_id_of(checkpoint)}"
    if not path_exists(spark, recorded):
        return spark.createDataFrame([], "partition int, offset long, table_name string, column_name string, "
                                         "id long, problem string, batch_id long")
    return spark.read.parquet(recorded).select("partition", "offset", "table_name", "column_name", "id", "problem",
                                               F.col("batch").cast("long").alias("batch_id"))
