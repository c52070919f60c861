"""Products bought by the same customers, against a count of every pair."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from starloom.plans import reports


@pytest.mark.parametrize("apart", [1, 3, 10])
def test_best_pairs_are_those_of_a_full_count(spark, monkeypatch, apart):
    monkeypatch.setattr(reports, "LISTED_APART", apart)
    draw = random.Random(apart)
    bought = {c: draw.sample(range(1, 61), 45 if c <= 4 else draw.randint(1, 4)) for c in range(1, 41)}
    full = Counter(pair for products in bought.values() for pair in permutations(products, 2))
    found = {}
    rows = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps], "customer_id long, product_id long")
    for r in reports.shared_customers(rows).collect():
        assert r.product_id < r.other_product_id and (r.product_id, r.other_product_id) not in found
        found[r.product_id, r.other_product_id] = found[r.other_product_id, r.product_id] = r.customers
    assert all(full[pair] == n for pair, n in found.items())

    def best(pairs, p):
        return sorted((-n, b) for (a, b), n in pairs.items() if a == p)[:reports.TOGETHER]

    assert all(best(found, p) == best(full, p) for p in range(1, 61))


def test_a_customer_with_many_products_makes_no_pair_of_each_two(spark):
    rows = spark.range(1, 2001).selectExpr("1L as customer_id", "id as product_id")
    assert reports.shared_customers(rows).count() < 2000 * (reports.TOGETHER + 1)
