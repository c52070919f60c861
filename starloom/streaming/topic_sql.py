"""Reference SQL (DuckDB) for the topic-side queries.

``VALID_MESSAGES`` restates lenient decoding: a record is a valid message
when its value is one JSON object with no bare NaN or Infinity token (DuckDB's
parser accepts those, so they are excluded by pattern); fields are read as
text and converted only when they have the shape of their type.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ..model import CUSTOMER, DIMENSIONS, MESSAGE_FIELDS, SELLER, STORE, SUPPLIER

_ID = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {t}) END"


def _field(name: str, kind: str) -> str:
    x = f"json_extract_string(txt, '$.{name}')"
    if kind in ("BIGINT", "INTEGER"):
        return _ID.format(x=x, t=kind)
    return x


VALID_MESSAGES = """
r AS (SELECT *, decode(value) AS txt FROM topic_records WHERE topic = 'mock_data' AND value IS NOT NULL),
v AS (
  SELECT * FROM r
  WHERE CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END
    AND NOT regexp_matches(txt, '[:\\[,]\\s*[-+]?(NaN|Infinity)')
)
"""


def _dimension_sql(dim) -> str:
    attrs = ", ".join(
        f"{_field(field, 'INTEGER' if stored == 'age' else 'TEXT')} AS {stored}"
        for stored, field in dim.attributes)
    names = [stored for stored, _ in dim.attributes]
    packed = ", ".join(f"{n} := {n}" for n in names)
    return f"""
WITH {VALID_MESSAGES.strip()},
rows AS (
  SELECT {_field(dim.id_column, 'BIGINT')} AS id, {attrs}, "timestamp", "partition", "offset" FROM v
)
SELECT id AS {dim.id_column}, {", ".join(f"last.{n} AS {n}" for n in names)}
FROM (
  SELECT id, arg_max(struct_pack({packed}), ("timestamp", "partition", "offset")) AS last
  FROM rows WHERE id IS NOT NULL GROUP BY id
)
"""


DIM_CUSTOMER_SQL = _dimension_sql(CUSTOMER)
DIM_SELLER_SQL = _dimension_sql(SELLER)
DIM_STORE_SQL = _dimension_sql(STORE)
DIM_SUPPLIER_SQL = _dimension_sql(SUPPLIER)

_COUNTS = " UNION ALL ".join(
    f"SELECT '{d.table}' AS t, count(DISTINCT {_field(d.id_column, 'BIGINT')}) AS n, "
    f"max({_field(d.id_column, 'BIGINT')}) AS max_id FROM v" for d in DIMENSIONS)

DIMENSION_AUDIT_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT t, n AS "count" FROM ({_COUNTS})
"""

STREAM_LOAD_DIMENSIONS_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT t, n AS "rows", max_id FROM ({_COUNTS})
"""

CREATED_AT_STAMP_SQL = f"""
WITH {VALID_MESSAGES.strip()}
""" + " UNION ALL ".join(
    f"SELECT '{d.table}' AS table_name, {_field(d.id_column, 'BIGINT')} AS id, "
    f"min(\"timestamp\") AS created_at FROM v WHERE {_field(d.id_column, 'BIGINT')} IS NOT NULL "
    f"GROUP BY 2" for d in DIMENSIONS)

KEY_NOT_NULL_SQL = f"""
WITH {VALID_MESSAGES.strip()}
""" + " UNION ALL ".join(
    f"SELECT '{d.table}' AS table_name, count(*) AS messages_in, "
    f"count({_field(d.id_column, 'BIGINT')}) AS messages_passed FROM v" for d in DIMENSIONS)

STREAM_HOURLY_MESSAGE_COUNTS_SQL = f"""
WITH {VALID_MESSAGES.strip()},
a AS (SELECT * FROM topic_records WHERE topic = 'mock_data')
SELECT date_trunc('hour', a."timestamp") AS window_start, count(*) AS records,
       count(v."offset") AS valid, count(*) - count(v."offset") AS invalid,
       count(DISTINCT a.key) AS distinct_keys
FROM a LEFT JOIN v ON a."partition" = v."partition" AND a."offset" = v."offset"
GROUP BY 1
"""

STREAM_HOT_KEY_SHARE_SQL = """
WITH a AS (SELECT * FROM topic_records WHERE topic = 'mock_data'),
k AS (SELECT date_trunc('hour', "timestamp") AS w, key, key IS NULL AS is_null, count(*) AS n
      FROM a GROUP BY 1, 2, 3)
SELECT w AS window_start, arg_min(key, (-n, is_null, key)) AS top_key,
       max(n) AS top_records, sum(n)::BIGINT AS records
FROM k GROUP BY w
"""

TOPIC_PARTITION_PROGRESS_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("timestamp") AS max_timestamp,
       count(*) / (SELECT count(*) FROM topic_records WHERE topic = 'mock_data')::DOUBLE AS share
FROM topic_records WHERE topic = 'mock_data' GROUP BY "partition"
"""

STREAM_DEDUP_REDELIVERY_SQL = """
SELECT "partition", min("offset") AS "offset" FROM topic_records
WHERE topic = 'mock_data' AND value IS NOT NULL GROUP BY "partition", key, value
UNION ALL
SELECT "partition", "offset" FROM topic_records WHERE topic = 'mock_data' AND value IS NULL
"""

STREAM_LATE_RECORDS_SQL = """
WITH p AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM topic_records WHERE topic = 'mock_data'
)
SELECT "partition", "offset", CAST(epoch_us(prior_max) - epoch_us("timestamp") AS BIGINT) AS lateness_us
FROM p WHERE "timestamp" < prior_max
"""

def _typed(name: str, dtype) -> str:
    if isinstance(dtype, T.LongType):
        return _field(name, "BIGINT")
    if isinstance(dtype, T.IntegerType):
        return _field(name, "INTEGER")
    if isinstance(dtype, T.DoubleType):
        return f"TRY_CAST(trim(json_extract_string(txt, '$.{name}')) AS DOUBLE)"
    return _field(name, "TEXT")


def _decimal(name: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({_typed(name, T.DoubleType())} AS VARCHAR) AS DECIMAL({p},{s}))"


JSON_DECODE_LENIENT_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT "partition", "offset", {", ".join(f"{_typed(n, t)} AS {n}" for n, t in MESSAGE_FIELDS)}
FROM v
"""

CAST_DECIMAL_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT "partition", "offset", {_decimal('product_price', 10, 2)} AS price,
       {_decimal('product_weight', 10, 2)} AS weight, {_decimal('product_rating', 3, 1)} AS rating
FROM v WHERE {_field('product_id', 'BIGINT')} IS NOT NULL
"""

CAST_DATE_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT "partition", "offset",
       CAST(json_extract_string(txt, '$.product_release_date_sql') AS DATE) AS release_date,
       CAST(json_extract_string(txt, '$.product_expiry_date_sql') AS DATE) AS expiry_date,
       CAST(json_extract_string(txt, '$.sale_date_sql') AS DATE) AS sale_date
FROM v
"""

TOPIC_MESSAGE_COUNTS_SQL = f"""
WITH {VALID_MESSAGES.strip()}
SELECT (SELECT count(*) FROM topic_records WHERE topic = 'mock_data') AS records,
       (SELECT count(*) FROM v) AS valid,
       (SELECT count(*) FROM topic_records WHERE topic = 'mock_data') - (SELECT count(*) FROM v) AS skipped
"""

_ATTRIBUTES = [stored for stored, _ in CUSTOMER.attributes]
CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH {VALID_MESSAGES.strip()},
rows AS (
  SELECT {_field('customer_id', 'BIGINT')} AS customer_id, "timestamp" AS t, "partition" AS p, "offset" AS o,
         struct_pack({", ".join(f"{s} := {_field(f, 'INTEGER' if s == 'age' else 'TEXT')}" for s, f in CUSTOMER.attributes)}) AS a
  FROM v
),
w AS (SELECT *, lag(a) OVER c AS before, row_number() OVER c AS n FROM rows WHERE customer_id IS NOT NULL
      WINDOW c AS (PARTITION BY customer_id ORDER BY t, p, o)),
s AS (SELECT * FROM w WHERE n = 1 OR a IS DISTINCT FROM before)
SELECT customer_id, row_number() OVER c AS version, {", ".join(f"a.{s}" for s in _ATTRIBUTES)}, t AS valid_from,
       lead(t) OVER c AS valid_to, lead(t) OVER c IS NULL AS is_current
FROM s WINDOW c AS (PARTITION BY customer_id ORDER BY t, p, o)
"""

SQL_BY_QUERY = {
    "customer_dimension_history": CUSTOMER_DIMENSION_HISTORY_SQL,
    "topic_message_counts": TOPIC_MESSAGE_COUNTS_SQL,
    "json_decode_lenient": JSON_DECODE_LENIENT_SQL,
    "cast_decimal": CAST_DECIMAL_SQL,
    "cast_date": CAST_DATE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dimension_audit": DIMENSION_AUDIT_SQL,
    "stream_load_dimensions": STREAM_LOAD_DIMENSIONS_SQL,
    "created_at_stamp": CREATED_AT_STAMP_SQL,
    "key_not_null": KEY_NOT_NULL_SQL,
    "stream_hourly_message_counts": STREAM_HOURLY_MESSAGE_COUNTS_SQL,
    "stream_hot_key_share": STREAM_HOT_KEY_SHARE_SQL,
    "topic_partition_progress": TOPIC_PARTITION_PROGRESS_SQL,
    "stream_dedup_redelivery": STREAM_DEDUP_REDELIVERY_SQL,
    "stream_late_records": STREAM_LATE_RECORDS_SQL,
}
