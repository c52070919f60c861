"""Figures as of a time, and over ranges of days, against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from conftest import data_root
from starloom.functions.dates import parse_us_date
from starloom.functions.text import norm
from starloom.model import CUSTOMER
from starloom.plans import buyers, star, topic
from starloom.plans.ingest import keyed_lines, load_lines
from starloom.streaming import monitors


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_carry_the_customer_of_their_own_message(spark, folder):
    folder = str(data_root() / folder)
    attributes = [a for a, _ in CUSTOMER.attributes]
    messages = {(r.partition, r.offset): r for r in topic.load_messages(spark, folder).collect()}
    last, version, expected = {}, defaultdict(int), {}
    for place, m in sorted(messages.items(), key=lambda x: (x[1].timestamp, x[0])):
        row = tuple(m[field] for _, field in CUSTOMER.attributes)
        if m.customer_id is not None and last.get(m.customer_id) != row:
            version[m.customer_id] += 1
            last[m.customer_id] = row
        expected[place] = (m.customer_id, version.get(m.customer_id), m.customer_country, m.customer_pet_type)
    facts = {(r.partition, r.offset) for r in monitors.stream_fact_append(spark, folder).collect()}
    rows = monitors.sales_as_of_customer(spark, folder).collect()
    assert len(rows) == len(facts)
    country, pet = attributes.index("country"), attributes.index("pet_type")
    for r in rows:
        customer, number, *then = expected[r.partition, r.offset]
        now = [last[customer][country], last[customer][pet]] if customer is not None else [None, None]
        if customer is None:
            number, then = None, [None, None]
        assert (r.partition, r.offset) in facts
        assert [r.customer_id, r.version, r.country, r.pet_type, r.current_country, r.current_pet_type] == [
            customer, number, *then, *now]


def test_buyers_of_any_days_from_stored_summaries(spark, tmp_path):
    folder = str(data_root() / "sf0.01")
    sales = keyed_lines(spark, folder).where("status = 'kept'").select(
        parse_us_date("sale_date").alias("day"), norm("customer_email").alias("email")).where("day is not null").collect()
    found = {(r.sale_date, r.days): r.customers_est for r in buyers.active_customers_rolling(spark, folder).collect()}
    assert found.keys() == {(r.day, n) for r in sales for n in (7, 30, 365)}

    def exact(first: dt.date, last: dt.date) -> int:
        return len({r.email for r in sales if first <= r.day <= last and r.email})

    for day, days in sorted(found)[::97]:
        assert found[day, days] == pytest.approx(exact(day - dt.timedelta(days - 1), day), rel=0.05)
    summaries = buyers.store_summaries(load_lines(spark, folder), str(tmp_path / "summaries"))
    ranges = [(dt.date(2019, 1, 1), dt.date(2024, 12, 31)), (dt.date(2020, 2, 29), dt.date(2020, 2, 29)),
              (dt.date(2021, 3, 5), dt.date(2023, 11, 17)), (dt.date(1969, 12, 1), dt.date(1970, 2, 1))]
    table = spark.createDataFrame(ranges, "first date, last date")
    for r in buyers.buyers_between(summaries, table, "first", "last").collect():
        assert r.customers_est == pytest.approx(exact(r.first, r.last), rel=0.05)


def test_storing_the_star_again_keeps_when_rows_came(spark, small):
    stored = star.current_star(spark, small)
    star.store_by_name(spark, stored, "kept_star")
    before = spark.table("kept_star.dim_customer").select("customer_id", "created_at").collect()
    star.store_by_name(spark, stored, "kept_star")
    assert sorted(before) == sorted(spark.table("kept_star.dim_customer").select("customer_id", "created_at").collect())
