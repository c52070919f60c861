"""Streams over a topic split into several files, one file per micro-batch."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from starloom.sources.lines import matching_lines
from starloom.sources.topic import FILES_PER_TRIGGER, folder_source
from starloom.streaming import load, monitors

from test_topic_load import _as_int, _strict


@pytest.fixture(scope="module")
def split_topic():
    """sf0.01's topic as three files holding consecutive offset ranges of every partition."""
    src = data_root() / "sf0.01"
    table = pq.read_table(src / "topic_records.parquet")
    pdf = table.to_pandas()
    pdf["_part"] = pdf.groupby("partition")["offset"].rank(method="first", pct=True).mul(3).sub(1e-9).astype(int)
    folder = Path(tempfile.mkdtemp(prefix="topic-"))
    target = folder / "topic_records.parquet"
    target.mkdir()
    for i in range(3):
        chunk = pdf[pdf["_part"] == i].drop(columns="_part")
        path = target / f"part-{i}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(src), str(folder)


@pytest.fixture
def batched(spark):
    spark.conf.set(FILES_PER_TRIGGER, "1")
    yield
    spark.conf.unset(FILES_PER_TRIGGER)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dimensions_do_not_depend_on_batches(spark, split_topic, batched):
    whole, split = split_topic
    for table in ("dim_customer", "dim_product", "dim_store"):
        assert _same(load.loaded_dimensions(spark, split)[table],
                     load.loaded_dimensions(spark, whole)[table]), table


def test_restart_after_each_batch(spark, split_topic, batched):
    whole, split = split_topic
    assert _same(load.stream_restart_resume(spark, split, stops=2), load.dim_customer(spark, whole))


@pytest.mark.parametrize("job", ["stream_dedup_redelivery", "stream_late_records",
                                 "stream_fact_append", "stream_sales_by_day",
                                 "stream_hourly_message_counts", "topic_partition_progress",
                                 "stream_customer_change_feed"])
def test_monitors_do_not_depend_on_batches(spark, split_topic, batched, job):
    whole, split = split_topic
    fn = getattr(monitors, job)
    got = fn(spark, split)
    spark.conf.unset(FILES_PER_TRIGGER)
    want = fn(spark, whole)
    if job == "stream_sales_by_day":
        got = got.withColumn("revenue", F.round("revenue", 6))
        want = want.withColumn("revenue", F.round("revenue", 6))
    assert _same(got, want)


def test_change_feed_matches_python(spark):
    folder = str(data_root() / "sf0.01")
    pdf = pd.read_parquet(f"{folder}/topic_records.parquet").sort_values(
        ["timestamp", "partition", "offset"])
    fields = ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
              "customer_country", "customer_postal_code", "customer_pet_type",
              "customer_pet_name", "customer_pet_breed"]
    last, expected = {}, {}
    for rec in pdf.itertuples():
        msg = _strict(rec.value)
        if msg is None:
            continue
        cid = _as_int(msg.get("customer_id"), 64)
        if cid is None:
            continue
        row = tuple(_as_int(msg.get(f), 32) if f == "customer_age" else msg.get(f) for f in fields)
        kind = "insert" if cid not in last else ("update" if last[cid] != row else "unchanged")
        last[cid] = row
        expected[(rec.partition, rec.offset)] = kind
    got = {(r.partition, r.offset): r.change_kind
           for r in monitors.stream_customer_change_feed(spark, folder).collect()}
    assert got == expected


def test_progress_covers_every_record_once(spark, split_topic, batched):
    whole, split = split_topic
    pdf = pd.read_parquet(f"{whole}/topic_records.parquet")
    pdf["bad"] = [_strict(v) is None for v in pdf["value"]]
    rows = load.stream_load_progress(spark, split).orderBy("batch_id", "partition").collect()
    assert {r.batch_id for r in rows} == {0, 1, 2}
    ends = {}
    for r in rows:
        assert r.first_offset > ends.get(r.partition, -1)
        ends[r.partition] = r.last_offset
        part = pdf[(pdf["partition"] == r.partition) & pdf["offset"].between(r.first_offset, r.last_offset)]
        assert (r.records, r.skipped) == (len(part), part["bad"].sum())
    assert sum(r.records for r in rows) == len(pdf)


def test_a_large_topic_is_loaded_in_bounded_batches(spark, split_topic, monkeypatch, tmp_path):
    source = folder_source(spark, split_topic[1])
    load.run_load(spark, source, f"{tmp_path}/one", f"{tmp_path}/one/_checkpoint")
    monkeypatch.setattr(load, "BATCH_BYTES", 1)  # less than a file, so that each batch takes one
    load.run_load(spark, source, f"{tmp_path}/many", f"{tmp_path}/many/_checkpoint")
    batches = load.load_progress(spark, f"{tmp_path}/many", f"{tmp_path}/many/_checkpoint").select("batch_id").distinct()
    assert batches.count() == 3
    one, many = (load.read_dimensions(spark, f"{tmp_path}/{n}", with_stamp=True) for n in ("one", "many"))
    assert all(_same(one[t], many[t]) for t in one)
