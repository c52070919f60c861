"""Column functions: normalisation, dates, numbers, decimals and message decoding."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import cast_iso_date_or_fail, iso_text, parse_us_date, yyyymmdd
from starloom.functions.messages import decode_messages, with_validity
from starloom.functions.numbers import (coerce_double, coerce_int, first_bad_field,
                                        is_bad_double, is_bad_int, to_decimal)
from starloom.functions.text import composite_key, norm


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_norm_matches_python(spark):
    values = ["  A@X\t", " b@y　", " c ", "İSTANBUL", "ΟΔΟΣ", "Straße ",
              "\x1c\x1dz\x1e\x1f", None, "", "a b"]
    got = _one(spark, values, norm)
    assert got == [(v or "").strip().lower() for v in values]


def test_norm_is_idempotent(spark):
    values = [" İ ", "ΣΑΣ\t", " x "]
    once = _one(spark, values, norm)
    twice = _one(spark, once, norm)
    assert once == twice


def test_composite_key_keeps_blank_parts(spark):
    df = spark.createDataFrame([("", None, " "), ("a|b", "c", "d")], "a string, b string, c string")
    assert [r[0] for r in df.select(composite_key("a", "b", "c")).collect()] == ["||", "a|b|c|d"]


def test_us_dates(spark):
    values = ["1/2/2021", " 01/02/2021 ", "2/30/2021", "13/1/2021", "1/2/21", "2021-01-02",
              "001/2/2021", "1/2/0000", "", None, "2/29/2023", "2/29/2024", "12/31/9999"]
    got = _one(spark, values, lambda c: iso_text(parse_us_date(c)))
    assert got == ["2021-01-02", "2021-01-02", None, None, None, None, None, None, None, None,
                   None, "2024-02-29", "9999-12-31"]
    ints = _one(spark, ["1/2/2021", "x"], lambda c: yyyymmdd(parse_us_date(c)))
    assert ints == [20210102, None]


def test_numbers(spark):
    ints = ["", " 5 ", "1_000", "5.0", " ", "1e3", "abc", "+7", "-0", "2147483648", "1__0", None]
    assert _one(spark, ints, coerce_int) == [0, 5, 1000, None, None, None, None, 7, 0, None, None, 0]
    assert _one(spark, ints, is_bad_int) == [False, False, False, True, True, True, True, False,
                                             False, False, True, False]
    dbl = ["", "1e3", "1d", "0x1p3", " 2.5 ", ".5", "5.", "1_0.2_5", "NaN", "-inf", "Infinity", "N/A"]
    got = _one(spark, dbl, coerce_double)
    assert got[:2] == [0.0, 1000.0] and got[2] is None and got[3] is None
    assert got[4:8] == [2.5, 0.5, 5.0, 10.25]
    assert got[8] != got[8] and got[9] == float("-inf") and got[10] == float("inf")
    assert got[11] is None
    assert _one(spark, dbl, is_bad_double) == [False, False, True, True, False, False, False,
                                               False, False, False, False, True]


def test_first_bad_field_order(spark):
    df = spark.createDataFrame([("abc", "5.0"), ("1", "2")], "product_price string, product_quantity string")
    fields = [("product_price", "double"), ("product_quantity", "int")]
    assert [r[0] for r in df.select(first_bad_field(fields)).collect()] == ["product_price", None]


def test_decimal_rounding(spark):
    values = [1.005, 4.25, 4.35, 99.95, 1e8, float("nan"), None]
    got2 = _one(spark, values, lambda c: to_decimal(c, 10, 2), "double")
    got1 = _one(spark, values, lambda c: to_decimal(c, 3, 1), "double")
    assert [str(v) if v is not None else None for v in got2] == [
        "1.01", "4.25", "4.35", "99.95", None, None, None]
    assert [str(v) if v is not None else None for v in got1] == [
        "1.0", "4.3", "4.4", None, None, None, None]


def test_iso_cast_fails_on_invalid(spark):
    df = spark.createDataFrame([(0, 5, "2021-02-30")], "partition int, offset long, d string")
    where = F.concat(F.lit("partition "), F.col("partition").cast("string"), F.lit(" offset "),
                     F.col("offset").cast("string"))
    with pytest.raises(Exception, match="partition 0 offset 5"):
        df.select(cast_iso_date_or_fail("d", where)).collect()
    ok = spark.createDataFrame([(0, 1, "2021-01-02"), (0, 2, None)], "partition int, offset long, d string")
    assert [r[0] for r in ok.select(cast_iso_date_or_fail("d", where)).collect()] == [
        dt.date(2021, 1, 2), None]


def _records(spark, values):
    rows = [(None, v.encode("utf-8") if v is not None else None, "mock_data", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")


def test_lenient_decode(spark):
    # Made-up messages: quoted numbers convert, bad fields become NULL, malformed ones are skipped.
    values = ['{"customer_id":1,"customer_age":"42"}', '{"customer_id":2,"customer_age":""}',
              '{"seller_id":3,"x":1}', '{bad', '{"customer_id":4} trailing', '{"a":NaN}',
              "{'customer_id':5}", None, '[{"customer_id":6}]', '{"customer_id":"7","id":"x"}',
              '{"customer_id":99999999999999999999}', '{"Customer_ID":8}']
    flagged = with_validity(_records(spark, values)).select("offset", "_valid").collect()
    assert [r._valid for r in sorted(flagged, key=lambda r: r.offset)] == [
        True, True, True, False, False, False, False, False, False, True, True, True]
    rows = {r.offset: r for r in decode_messages(_records(spark, values)).collect()}
    assert rows[0].customer_age == 42 and rows[1].customer_age is None
    assert rows[2].seller_id == 3 and rows[2].customer_id is None
    assert rows[9].customer_id == 7 and rows[9].id is None
    assert rows[10].customer_id is None and rows[11].customer_id is None


def test_encode_then_decode_keeps_fields(spark):
    from starloom.functions.messages import encode_message
    df = spark.createDataFrame([(1, "7", "xé\"q", 2.5, None)],
                               "customer_id long, customer_age string, customer_email string, "
                               "product_price double, product_name string")
    enc = df.select(F.lit(None).cast("binary").alias("key"),
                    encode_message(df.columns).alias("value"), F.lit("mock_data").alias("topic"),
                    F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                    F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    text = json.loads(enc.first().value.decode("utf-8"))
    assert text["product_name"] is None and "product_name" in text
    back = decode_messages(enc).first()
    assert back.customer_id == 1 and back.customer_age == 7
    assert back.customer_email == "xé\"q" and back.product_price == 2.5


def test_merge_statements():
    from starloom.sinks.jdbc import merge_statement
    pg = merge_statement("star.dim_customer", "stage", "customer_id", ["first_name", "age"])
    assert pg == ("INSERT INTO star.dim_customer (customer_id, first_name, age) "
                  "SELECT customer_id, first_name, age FROM stage ON CONFLICT (customer_id) "
                  "DO UPDATE SET first_name = EXCLUDED.first_name, age = EXCLUDED.age")
    ansi = merge_statement("dim", "stage", "id", ["a"], dialect="ansi")
    assert "WHEN MATCHED THEN UPDATE SET a = s.a" in ansi
    assert "created_at" not in pg and "created_at" not in ansi


def test_merge_into_keeps_stamps_and_replaces_nulls(spark):
    import datetime as _dt
    from starloom.sinks.merge import merge_into
    t0, t1 = _dt.datetime(2024, 1, 1), _dt.datetime(2024, 6, 1)
    stored = spark.createDataFrame([(1, "FR", t0), (2, "DE", t0)], "id long, country string, created_at timestamp")
    staged = spark.createDataFrame([(1, None, t1), (3, "IT", t1)], "id long, country string, created_at timestamp")
    out = {r.id: (r.country, r.created_at) for r in merge_into(stored, staged, "id", ["country"]).collect()}
    assert out == {1: (None, t0), 2: ("DE", t0), 3: ("IT", t1)}
