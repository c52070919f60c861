"""The topic load against a plain-Python decoding of the same records."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from starloom.model import CUSTOMER, DIMENSIONS
from starloom.plans import topic
from starloom.streaming import load

INT_TEXT = re.compile(r"[+-]?[0-9]+")


def _reject(_):
    raise ValueError("non-finite number")


def _strict(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"), parse_constant=_reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _as_int(v, bits):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_TEXT.fullmatch(v.strip(" \t\n\r\x0b\x0c")):
        n = int(v.strip(" \t\n\r\x0b\x0c"))
    else:
        return None
    return n if -2 ** (bits - 1) <= n < 2 ** (bits - 1) else None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return None if isinstance(v, (dict, list)) else json.dumps(v)


def python_dimension(folder, dim):
    pdf = pd.read_parquet(f"{folder}/topic_records.parquet")
    pdf = pdf[pdf.topic == "mock_data"]
    rows = {}
    for rec in pdf.sort_values(["timestamp", "partition", "offset"]).itertuples():
        msg = _strict(rec.value)
        if msg is None:
            continue
        key = _as_int(msg.get(dim.id_column), 64)
        if key is None:
            continue
        attrs = {}
        for stored, field in dim.attributes:
            v = msg.get(field)
            attrs[stored] = _as_int(v, 32) if stored == "age" else _as_text(v)
        rows[key] = attrs
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


def test_dim_customer_matches_python(spark, folder):
    expected = python_dimension(folder, CUSTOMER)
    got = {r.customer_id: {a: r[a] for a, _ in CUSTOMER.attributes}
           for r in load.dim_customer(spark, folder).collect()}
    assert set(got) == set(expected)
    diff = [k for k in expected if expected[k] != got[k]]
    assert not diff, [(k, expected[k], got[k]) for k in diff[:3]]


def test_audit_counts_match_python(spark, folder):
    got = {r.t: r["count"] for r in load.dimension_audit(spark, folder).collect()}
    for dim in DIMENSIONS:
        assert got[dim.table] == len(python_dimension(folder, dim)), dim.table


def test_restart_and_replay_equal_one_run(spark, folder):
    once = load.dim_customer(spark, folder)
    resumed = load.stream_restart_resume(spark, folder)
    replayed = load.stream_replay_earliest(spark, folder)
    assert once.exceptAll(resumed).count() == 0 and resumed.exceptAll(once).count() == 0
    assert replayed.drop("created_at").exceptAll(once).count() == 0
    stamps = load.created_at_stamp(spark, folder).where(F.col("table_name") == "dim_customer")
    joined = replayed.join(stamps.withColumnRenamed("id", "customer_id"), "customer_id")
    assert joined.where(replayed["created_at"] != stamps["created_at"]).count() == 0


def test_key_not_null_counts(spark, folder):
    decoded = topic.load_messages(spark, folder)
    n = decoded.count()
    rows = {r.table_name: r for r in topic.key_not_null(spark, folder).collect()}
    for dim in DIMENSIONS:
        assert rows[dim.table].messages_in == n
        assert rows[dim.table].messages_passed == decoded.where(F.col(dim.id_column).isNotNull()).count()


def test_jdbc_upsert_keeps_stored_stamps(spark, folder):
    from starloom.sources.lines import read_table
    prior = read_table(spark, folder, "customer_dim_prior")
    merged = topic.jdbc_upsert(spark, folder)
    assert merged.groupBy("customer_id").count().where("count > 1").count() == 0
    both = merged.join(prior.select("customer_id", F.col("created_at").alias("old")), "customer_id")
    assert both.where(F.col("created_at") != F.col("old")).count() == 0
    again = topic.jdbc_upsert(spark, folder)
    assert merged.exceptAll(again).count() == 0


def test_many_files_make_few_micro_batches_between_stops(spark, small, tmp_path, monkeypatch):
    load.read_topic_table(spark, small).repartition(12).write.parquet(f"{tmp_path}/topic_records.parquet")
    stops = []

    def run_load(spark, source, target, checkpoint, settings=None):
        stops.append(settings and settings.stop_after_batches)
        first_run(spark, source, target, checkpoint, settings)

    first_run = load.run_load
    monkeypatch.setattr(load, "run_load", run_load)
    monkeypatch.setattr(load, "new_folder", lambda *_: f"{tmp_path}/dims")
    resumed = load.stream_restart_resume(spark, str(tmp_path), stops=2)
    assert stops == [1, 2, None]
    assert len(list(tmp_path.glob("dims/progress/load=*/batch=*"))) == 4
    assert resumed.count() == load.read_topic_table(spark, small).transform(load.with_validity).transform(
        load.decode_flagged).where("customer_id IS NOT NULL").select("customer_id").distinct().count()
