"""The batch build of the star."""

from __future__ import annotations

from pathlib import Path

from starloom.model import BUSINESS_FIELDS, DIMENSIONS
from starloom.operators import latest
from starloom.plans import quality
from starloom.plans.ingest import keyed_lines
from starloom.plans.star import build_star, dimension_from_lines, read_entity_dimension
from starloom.workspace import shared_root


def test_only_narrow_rows_are_stored_while_the_star_is_built(spark, small):
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    build_star(spark, small)
    stored = [spark.read.parquet(str(p)).columns for p in set(root.iterdir()) - before if not p.name.startswith("star-")]
    assert stored
    assert all(len(set(columns) & set(BUSINESS_FIELDS)) < 5 for columns in stored)


def test_dimensions_hold_the_last_kept_line_of_each_id(spark, odd):
    star = build_star(spark, odd)
    kept = keyed_lines(spark, odd).where("status = 'kept'")
    for dim in DIMENSIONS:
        found = read_entity_dimension(spark, f"{star.location}/entity", dim)
        wanted = dimension_from_lines(kept, dim).select(found.columns)
        assert found.count() == wanted.count()
        assert found.exceptAll(wanted).isEmpty(), dim.table


def test_duplicates_are_found_without_exchanging_whole_lines(spark, small):
    plan = quality.duplicate_lines(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "digest" in plan and "customer_email" not in plan


def test_customers_are_grouped_from_one_narrow_table(spark, small):
    plan = quality.customer_identity_resolution(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "_key" not in plan and "customer_email" not in plan


def test_the_last_row_of_a_key_is_found_without_sorting_what_a_task_read(spark, monkeypatch):
    monkeypatch.setattr(latest, "HELD_BYTES", 2000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = spark.range(3000).selectExpr("concat('k', id % 70) as key", "(id * 7919) % 3000 as place",
                                            "if(id % 3 = 0, null, concat('text ', id)) as text")
        found = latest.last_by_key(rows, "key", "place")
        wanted = {}
        for r in sorted(rows.collect(), key=lambda r: r.place):
            wanted[r.key] = tuple(r)
        assert sorted(tuple(r) for r in found.collect()) == sorted(wanted.values())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "max_by" in plan and "max_by" not in plan[plan.index("MapInArrow"):]
    assert plan.rindex("max_by") < plan.index("REPARTITION_BY_COL")


def test_rejected_lines_have_their_positions(spark, odd):
    wanted = keyed_lines(spark, odd).where("status != 'kept'").select("src_file", "row_no", "seq", "status", "bad_field")
    found = build_star(spark, odd).rejects
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).isEmpty()
