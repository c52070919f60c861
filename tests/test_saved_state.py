"""State that outlives a run: the key registry, compacted dimensions, the streamed star."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from starloom.functions.text import norm
from starloom.plans import producer, reports, star, topic
from starloom.sources.lines import matching_lines, read_line_table
from starloom.streaming import load, monitors, star_stream
from starloom.workspace import new_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return str(data_root() / request.param)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_registry_does_not_depend_on_runs(spark, folder):
    once = producer.resumable_key_registry(spark, folder)
    lines = matching_lines(read_line_table(spark, folder))
    names = sorted(r.src_file for r in lines.select("src_file").distinct().collect())
    middle = names[len(names) // 2]
    state = producer.stored_keys(spark, folder)
    for part in (lines.where(F.col("src_file") < middle), lines.where(F.col("src_file") >= middle)):
        target = new_folder(spark, "run")
        producer.save_numbered_keys(spark, part, state, target)
        state = producer.save_numbered_keys(spark, part, state, target)  # a repeated run changes nothing
    split = state.registry.join(state.counters, "dimension").select(once.columns)
    assert same(once, split)
    assert once.where("is_new").count() > 0


def test_new_ids_are_those_the_lines_get(spark, folder):
    registry = producer.resumable_key_registry(spark, folder).where("dimension = 'customer'")
    ids = producer.incremental_keys(spark, folder).where("customer_id <> 0")
    lines = read_line_table(spark, folder).select("src_file", "row_no", norm("customer_email").alias("natural_key"))
    used = ids.join(lines, ["src_file", "row_no"]).select("natural_key", F.col("customer_id").alias("id")).distinct()
    assert used.exceptAll(registry.select("natural_key", "id")).count() == 0


def test_recovered_registry_matches_a_plain_loop(spark, folder):
    rows = topic.load_messages(spark, folder).select(
        "timestamp", "partition", "offset", "seller_id", "seller_email").toPandas()
    last, ids, keys = {}, {}, {}
    for r in rows.sort_values(["timestamp", "partition", "offset"]).itertuples():
        key = (r.seller_email or "").strip().lower() if isinstance(r.seller_email, str) else ""
        if pd.isna(r.seller_id) or not key:
            continue
        last[key] = int(r.seller_id)
        ids.setdefault(key, set()).add(int(r.seller_id))
        keys.setdefault(int(r.seller_id), set()).add(key)
    got = {r.natural_key: (r.id, r.ids_seen, r.keys_on_id)
           for r in topic.key_registry_recovery(spark, folder).where("dimension = 'seller'").collect()}
    assert got == {k: (i, len(ids[k]), len(keys[i])) for k, i in last.items()}


def test_folding_the_history_changes_no_row(spark, folder):
    plain = load.loaded_dimensions(spark, folder, with_stamp=True)
    assert same(load.dimension_history_compaction(spark, folder), plain["dim_supplier"])
    target = new_folder(spark, "dims")
    load.run_load(spark, load.topic_in_files(spark, folder, 2), target, f"{target}/_checkpoint",
                  load.LoadSettings(compact_every=1))
    load.DimensionStore(target).compact(spark)
    folded = load.read_dimensions(spark, target, with_stamp=True)
    for table, rows in plain.items():
        assert same(folded[table], rows), table


def test_violations_are_recorded_once_per_write(spark, folder):
    report = load.load_violation_report(spark, folder)
    key = ["partition", "offset", "table_name", "column_name"]
    assert report.groupBy(*key).count().where("count > 1").count() == 0
    distinct = report.select("table_name", "column_name", "id", "problem").distinct()
    assert same(distinct, topic.column_constraints(spark, folder))


def test_streamed_star_does_not_depend_on_batches(spark, folder):
    want = {r.table_name: r for r in star_stream.stream_star_build(spark, folder).collect()}
    target = new_folder(spark, "star_stream")
    star_stream.run_star_load(spark, load.topic_in_files(spark, folder, 3), target, f"{target}/_checkpoint")
    tables = star_stream.read_star(spark, target)
    for name, table in tables.items():
        assert table.count() == want[name].row_count, name
    appended = monitors.stream_fact_append(spark, folder)
    assert want["fact_sales"].row_count == appended.count()
    assert want["fact_sales"].sum_total_price == appended.agg(F.sum("total_price")).first()[0]
    assert want["dim_date"].row_count == appended.select("sale_date").where("sale_date is not null").distinct().count()
    assert tables["fact_sales"].join(tables["dim_date"], "date_id", "left_anti").where("date_id is not null").count() == 0


def test_second_report_builds_no_star(spark, folder, monkeypatch):
    reports.revenue_by_month(spark, folder)
    monkeypatch.setattr(star, "build_star", lambda *a: pytest.fail("the star was built again"))
    assert reports.day_of_week_sales(spark, folder).count() > 0
