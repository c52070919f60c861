"""Approximate and iterative jobs against exact brute-force answers."""

from __future__ import annotations

import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

import sequential
from conftest import data_root
from starloom.operators.sketches import misra_gries_top
from starloom.plans import models, quality, topic
from starloom.plans.ingest import keyed_lines
from test_keys import _raw_rows


@pytest.fixture(scope="module")
def folder():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="module")
def kept(spark, folder):
    rows = {(r["src_file"], r["row_no"]): r for r in _raw_rows(folder)}
    out = []
    for rec in sequential.run(list(rows.values())):
        if rec["status"] == "kept":
            out.append({**rows[(rec["src_file"], rec["row_no"])], **rec})
    return out


def test_distinct_customers_within_five_percent(spark, folder, kept):
    exact = collections.defaultdict(set)
    for r in kept:
        d = sequential.parse_date(r.get("sale_date"))
        k = sequential.norm(r.get("customer_email"))
        if d is not None:
            exact[(d.year, d.month)]
            if k:
                exact[(d.year, d.month)].add(k)
    got = {(r.year, r.month): r.customers_est
           for r in quality.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, keys in exact.items():
        assert abs(got[key] - len(keys)) <= 0.05 * len(keys) + 1e-9, key


def test_quantiles_within_rank_error(spark, folder, kept):
    values = collections.defaultdict(list)
    for r in kept:
        v = sequential.to_double(r.get("sale_total_price"))
        if sequential.finite(v):
            values[sequential.norm(r.get("product_category"))].append(v)
    got = {r.category: r for r in quality.approx_revenue_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cat].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (cat, col)


def test_heavy_hitters_bounds(spark, folder):
    pdf = pd.read_parquet(f"{folder}/topic_records.parquet")
    keys = [sequential.norm(k.decode("utf-8", errors="replace") if k is not None else None)
            for k in pdf[pdf.topic == "mock_data"]["key"]]
    n = len(keys)
    counts = collections.Counter(keys)
    got = {r.supplier_key: r.est_count for r in topic.heavy_hitter_suppliers(spark, folder).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n + 1e-9


def test_tasks_of_rare_keys_still_count(spark):
    """Nine of ten tasks see each key once; a key on 0.3 % of all rows is no heavy hitter."""
    rare = spark.range(45_000, numPartitions=9).select(F.concat(F.lit("rare-"), "id").alias("k"))
    rest = spark.range(5_000, numPartitions=1).select(
        F.when(F.col("id") < 157, "seldom").when(F.col("id") < 1500, "often").otherwise(F.concat(F.lit("r"), "id")).alias("k"))
    found = misra_gries_top(rare.unionAll(rest), "k", capacity=1000, min_share=0.0075).collect()
    assert [r.k for r in found] == ["often"]


def test_identity_clusters_match_union_find(spark, folder, kept):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_triple = {}
    for r in kept:
        cid = r["customer_id"]
        if cid == 0:
            continue
        find(cid)
        t = tuple(sequential.norm(r.get(c)) for c in
                  ("customer_first_name", "customer_last_name", "customer_postal_code"))
        if all(t):
            if t in by_triple:
                a, b = find(by_triple[t]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_triple[t] = cid
    members = collections.defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    expected = {cid: (min(ms), len(ms)) for ms in members.values() for cid in ms}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in quality.customer_identity_resolution(spark, folder).collect()}
    assert got == expected


def test_connected_components_chain(spark):
    # A made-up chain 1-2-3-4 through shared values, and a lone node 9.
    from starloom.operators.components import connected_components
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9)], "n long")
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c")],
                                  "n long, v string")
    got = {r.n: r.cluster_id for r in connected_components(nodes, edges, "n", "v").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}


def test_predictive_jobs_are_well_formed(spark, folder):
    churn = models.customer_churn_risk(spark, folder)
    assert churn.where((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0
    assert churn.where(F.col("customer_id") == 0).count() == 0
    forecast = models.daily_revenue_forecast(spark, folder)
    per_cat = forecast.groupBy("category").count().collect()
    assert per_cat and all(r["count"] == 30 for r in per_cat)
    assert forecast.where(F.col("low") > F.col("revenue")).count() == 0
    scores = models.price_anomaly_scores(spark, folder)
    assert scores.count() == keyed_lines(spark, folder).where("status = 'kept'").count()
    flagged = scores.where("is_anomaly").count()
    assert 0 < flagged < scores.count()


def test_prior_max_and_previous_match_python(spark):
    from starloom.operators.sequence import with_previous, with_prior_max
    # Made-up series: one hot key with many rows and a small key.
    rows = [("h", i, (i * 37) % 101) for i in range(500)] + [("s", i, 10 - i) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    pm = {(r.k, r.o): r.pm for r in with_prior_max(df, "k", ["o"], "v", "pm", width=7).collect()}
    prev = {(r.k, r.o): (r.prev_v if r._has_prev else None)
            for r in with_previous(df, "k", ["o"], ["v"]).collect()}
    for k in ("h", "s"):
        series = [(o, v) for kk, o, v in rows if kk == k]
        best = None
        for idx, (o, v) in enumerate(series):
            assert pm[(k, o)] == best
            assert prev[(k, o)] == (series[idx - 1][1] if idx else None)
            best = v if best is None else max(best, v)
