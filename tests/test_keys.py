"""Ids, ingest order and file isolation against a sequential restatement of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import sequential
from conftest import data_root
from starloom.plans import producer
from starloom.plans.ingest import keyed_lines


def _raw_rows(folder):
    import pandas as pd
    pdf = pd.read_parquet(f"{folder}/sale_csv_rows.parquet")
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return pdf.to_dict("records")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = str(data_root() / request.param)
    expected = {(r["src_file"], r["row_no"]): r for r in sequential.run(_raw_rows(folder))}
    got = {(r["src_file"], r["row_no"]): r.asDict()
           for r in keyed_lines(spark, folder).select(
               "src_file", "row_no", "seq", "status", "bad_field", "customer_id", "seller_id",
               "supplier_id", "product_id", "store_id", "date_id").collect()}
    return expected, got


def test_same_lines(case):
    expected, got = case
    assert set(expected) == set(got)


@pytest.mark.parametrize("column", ["seq", "status", "bad_field"])
def test_order_and_status(case, column):
    expected, got = case
    diff = [k for k in expected if expected[k].get(column) != got[k][column]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("column", ["customer_id", "seller_id", "supplier_id", "product_id",
                                    "store_id", "date_id"])
def test_ids(case, column):
    expected, got = case
    considered = [k for k in expected if expected[k]["status"] != "skipped"]
    if column == "date_id":
        considered = [k for k in expected if expected[k]["status"] == "kept"]
    diff = [(k, expected[k].get(column), got[k][column]) for k in considered
            if expected[k].get(column) != got[k][column]]
    assert not diff, diff[:5]


def test_blank_email_example(spark):
    # Made-up e-mails for the test: blank keys get 0 and still use up a number.
    from starloom.operators.keys import KeySpec, assign_keys
    from starloom.functions.text import norm
    rows = [(1, "A@x"), (2, ""), (3, " a@X\t"), (4, "b@x"), (5, "  "), (6, "c@x"), (7, None)]
    df = spark.createDataFrame(rows, "seq long, email string")
    out = assign_keys(df, "seq", [KeySpec("customer", norm("email"), True, "cid")])
    got = [r.cid for r in out.lines.orderBy("seq").collect()]
    assert got == [1, 0, 1, 3, 0, 5, 0]


def test_composite_keys_collide(spark):
    # Made-up products: pipes inside parts make composite keys collide on purpose.
    from starloom.operators.keys import KeySpec, assign_keys
    from starloom.functions.text import composite_key
    rows = [(1, "Toy", "Acme", "Cat"), (2, " toy ", "ACME", "cat"), (3, "", "", ""),
            (4, "a|b", "c", "d"), (5, "a", "b|c", "d"), (6, "a", "", "c"), (7, "a", "c", "")]
    df = spark.createDataFrame(rows, "seq long, n string, b string, c string")
    out = assign_keys(df, "seq", [KeySpec("product", composite_key("n", "b", "c"), False, "pid")])
    assert [r.pid for r in out.lines.orderBy("seq").collect()] == [1, 1, 2, 3, 3, 4, 5]


def test_ranks_do_not_depend_on_partitioning(spark):
    from starloom.operators.ordering import global_rank
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for n in (1, 3, 17):
        ranked = global_rank(df, ["k"], "r", partitions=n)
        assert ranked.where(F.col("r") != F.col("k") + 1).count() == 0


def test_incremental_keys_continue_counters(spark):
    # Made-up run state: 'a' registered as 7, counter 9; new keys count on from 10.
    from starloom.operators.keys import KeySpec, assign_keys
    from starloom.functions.text import norm
    df = spark.createDataFrame([(1, "b"), (2, ""), (3, "A"), (4, "c"), (5, "b")],
                               "seq long, email string")
    registry = spark.createDataFrame([("customer", "a", 7)], "dimension string, natural_key string, id long")
    counters = spark.createDataFrame([("customer", 9)], "dimension string, counter long")
    out = assign_keys(df, "seq", [KeySpec("customer", norm("email"), True, "cid")],
                      registry=registry, counters=counters)
    assert [r.cid for r in out.lines.orderBy("seq").collect()] == [10, 0, 7, 12, 10]
    assert out.counters.collect()[0].counter == 12


def test_lines_move_once_to_get_the_ids_of_all_dimensions(spark):
    from starloom.operators.keys import KeySpec, assign_keys
    df = spark.createDataFrame([(1, "a", "x", "p"), (2, "b", "x", ""), (3, None, "y", "p")], "seq long, a string, b string, c string")
    out = assign_keys(df, "seq", [KeySpec(c, F.col(c), c == "c", f"{c}_id") for c in "abc"]).lines
    assert [tuple(r)[4:] for r in out.orderBy("seq").collect()] == [(1, 1, 1), (2, 1, 0), (None, 2, 1)]
    plan = out.select("seq", "a_id", "b_id", "c_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1


def test_ingest_counts_match_status(spark):
    folder = str(data_root() / "odd")
    counts = producer.ingest_counts(spark, folder).collect()
    status = producer.file_error_isolation(spark, folder)
    kept = {r.src_file: r["count"] for r in status.where("status = 'kept'").groupBy("src_file").count().collect()}
    for r in counts:
        assert r.lines_emitted == kept.get(r.src_file, 0)
        assert (r.lines_logged is None) == (not r.completed)
    ranks = sorted(r.file_rank for r in counts)
    assert ranks == list(range(1, len(counts) + 1))


def test_ids_do_not_depend_on_join_or_partitioning(spark, odd):
    """Shuffle joins and another number of partitions give the same ids."""
    cols = ["src_file", "row_no", "seq", "status", "customer_id", "seller_id", "supplier_id",
            "product_id", "store_id", "date_id"]
    expected = sorted(map(repr, keyed_lines(spark, odd).select(*cols).collect()))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "3"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        assert sorted(map(repr, keyed_lines(spark, odd).select(*cols).collect())) == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_star_views_answer_the_audit_query(spark, small):
    from starloom.plans.star import audit_views, build_star, register_views
    built = build_star(spark, small)
    register_views(built, prefix="t_")
    counts = {r.t: r["count"] for r in audit_views(spark, prefix="t_").collect()}
    assert counts["dim_customer"] == built.tables["dim_customer"].count()
    assert set(counts) == {"dim_customer", "dim_product", "dim_seller", "dim_store", "dim_supplier"}
