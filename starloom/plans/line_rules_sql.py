"""Reference SQL (DuckDB) for the producer-side and star-side queries.

Each constant states, in plain SQL over the raw tables, what the query of
the same name returns; tests compare the Spark jobs with them.  Shared CTEs
(matching lines, line order, file isolation, key events) are spelled out once
here and prefixed to every statement.
"""

from __future__ import annotations

from ..functions.text import WHITESPACE
from ..model import BUSINESS_FIELDS

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_D = "[0-9](_?[0-9])*"
_INT = f"[+-]?{_D}"
_DBL = rf"[+-]?({_D}(\.({_D})?)?|\.{_D})([eE][+-]?{_D})?"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _norm(x: str) -> str:
    # DuckDB's lower maps a word-final capital sigma to σ; the Unicode rule (and
    # Spark) gives ς, so that case is rewritten first.
    stripped = _strip(f"coalesce({x}, '')")
    return f"lower(regexp_replace({stripped}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"


def _bad_int(x: str) -> str:
    return f"({x} <> '' AND NOT regexp_full_match({_strip(x)}, '{_INT}'))"


def _bad_double(x: str) -> str:
    return (f"({x} <> '' AND NOT regexp_full_match({_strip(x)}, '{_DBL}') AND NOT "
            f"regexp_full_match(lower({_strip(x)}), '[+-]?(inf|infinity|nan)'))")


def _int(x: str) -> str:
    return (f"(CASE WHEN {x} = '' THEN 0 WHEN regexp_full_match({_strip(x)}, '{_INT}') "
            f"THEN TRY_CAST(replace({_strip(x)}, '_', '') AS INTEGER) END)")


def _double(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN {x} = '' THEN 0.0::DOUBLE "
            f"WHEN regexp_full_match({s}, '{_DBL}') THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '[+]?(inf|infinity)') THEN 'inf'::DOUBLE "
            f"WHEN regexp_full_match(lower({s}), '-(inf|infinity)') THEN '-inf'::DOUBLE "
            f"WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN 'nan'::DOUBLE END)")


def _date(x: str) -> str:
    s = _strip(x)
    pat = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    return (f"(CASE WHEN regexp_full_match({s}, '{pat}') AND regexp_extract({s}, '{pat}', 3) <> '0000' "
            f"THEN TRY_CAST(regexp_extract({s}, '{pat}', 3) || '-' || "
            f"lpad(regexp_extract({s}, '{pat}', 1), 2, '0') || '-' || "
            f"lpad(regexp_extract({s}, '{pat}', 2), 2, '0') AS DATE) END)")


def _dec(x: str, p: int, s: int) -> str:
    return f"TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({p},{s}))"


_FIELDS = ", ".join(f"coalesce({c}, '') AS {c}" for c in BUSINESS_FIELDS)
_NUMS = [("product_price", "d"), ("product_quantity", "i"), ("product_weight", "d"),
         ("product_rating", "d"), ("product_reviews", "i"), ("sale_quantity", "i"),
         ("sale_total_price", "d")]
_BAD = "CASE " + " ".join(
    f"WHEN {_bad_double(c) if t == 'd' else _bad_int(c)} THEN '{c}'" for c, t in _NUMS) + " END"

# Matching lines in line order, each file cut at its first bad number, and
# key events for every dimension.
LINES_PRELUDE = f"""
m AS (
  SELECT src_file, row_no, file_mtime, {_FIELDS}
  FROM sale_csv_rows
  WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
),
o AS (
  SELECT *, row_number() OVER (ORDER BY src_file, row_no) AS seq, {_BAD} AS line_bad FROM m
),
fb AS (SELECT src_file, min(seq) AS bad_seq FROM o WHERE line_bad IS NOT NULL GROUP BY src_file),
st AS (
  SELECT o.*, CASE WHEN fb.bad_seq IS NULL OR o.seq < fb.bad_seq THEN 'kept'
                   WHEN o.seq = fb.bad_seq THEN 'bad' ELSE 'skipped' END AS status,
         CASE WHEN o.seq = fb.bad_seq THEN o.line_bad END AS bad_field
  FROM o LEFT JOIN fb USING (src_file)
),
nk AS (
  SELECT src_file, row_no, seq, status,
         {_norm('customer_email')} AS k_customer,
         {_norm('seller_email')} AS k_seller,
         {_norm('supplier_email')} AS k_supplier,
         {_norm('product_name')} || '|' || {_norm('product_brand')} || '|' || {_norm('product_category')} AS k_product,
         {_norm('store_name')} || '|' || {_norm('store_city')} AS k_store,
         CASE WHEN status = 'kept' THEN {_date('sale_date')} END AS k_date
  FROM st WHERE status <> 'skipped'
),
ev AS (
  SELECT 'customer' AS d, k_customer AS k, min(seq) AS s FROM nk WHERE k_customer <> '' GROUP BY 2
  UNION ALL SELECT 'customer', NULL, seq FROM nk WHERE k_customer = ''
  UNION ALL SELECT 'seller', k_seller, min(seq) FROM nk WHERE k_seller <> '' GROUP BY 2
  UNION ALL SELECT 'seller', NULL, seq FROM nk WHERE k_seller = ''
  UNION ALL SELECT 'supplier', k_supplier, min(seq) FROM nk WHERE k_supplier <> '' GROUP BY 2
  UNION ALL SELECT 'supplier', NULL, seq FROM nk WHERE k_supplier = ''
  UNION ALL SELECT 'product', k_product, min(seq) FROM nk GROUP BY 2
  UNION ALL SELECT 'store', k_store, min(seq) FROM nk GROUP BY 2
  UNION ALL SELECT 'date', CAST(k_date AS VARCHAR), min(seq) FROM nk WHERE k_date IS NOT NULL GROUP BY 2
),
num AS (SELECT d, k, s, row_number() OVER (PARTITION BY d ORDER BY s) AS n FROM ev),
ids AS (
  SELECT nk.src_file, nk.row_no, nk.seq, nk.status,
    CASE WHEN nk.k_customer = '' THEN 0 ELSE (SELECT n FROM num WHERE d = 'customer' AND k = nk.k_customer) END AS customer_id,
    CASE WHEN nk.k_seller = '' THEN 0 ELSE (SELECT n FROM num WHERE d = 'seller' AND k = nk.k_seller) END AS seller_id,
    CASE WHEN nk.k_supplier = '' THEN 0 ELSE (SELECT n FROM num WHERE d = 'supplier' AND k = nk.k_supplier) END AS supplier_id,
    (SELECT n FROM num WHERE d = 'product' AND k = nk.k_product) AS product_id,
    (SELECT n FROM num WHERE d = 'store' AND k = nk.k_store) AS store_id,
    (SELECT n FROM num WHERE d = 'date' AND k = CAST(nk.k_date AS VARCHAR)) AS date_id
  FROM nk
),
kept AS (
  SELECT st.*, ids.customer_id, ids.seller_id, ids.supplier_id, ids.product_id, ids.store_id,
         ids.date_id
  FROM st JOIN ids USING (src_file, row_no) WHERE st.status = 'kept'
),
fact AS (
  SELECT row_number() OVER (ORDER BY seq) AS sale_id, date_id, customer_id, seller_id, product_id,
         store_id, supplier_id, {_int('sale_quantity')} AS quantity,
         {_dec(_double('sale_total_price'), 12, 2)} AS total_price
  FROM kept
),
dim_date AS (
  SELECT n AS date_id, CAST(k AS DATE) AS sale_date, year(CAST(k AS DATE)) AS year,
         month(CAST(k AS DATE)) AS month, day(CAST(k AS DATE)) AS day,
         quarter(CAST(k AS DATE)) AS quarter, dayname(CAST(k AS DATE)) AS day_of_week
  FROM num WHERE d = 'date'
)
"""


def _with(body: str) -> str:
    return "WITH " + LINES_PRELUDE.strip() + "\n" + body.strip() + "\n"


CSV_SCAN_SQL = f"""
SELECT src_file, row_no, {_FIELDS}
FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
"""

INGEST_ORDER_SQL = _with("SELECT src_file, row_no, seq FROM o")

FILE_ERROR_ISOLATION_SQL = _with("SELECT src_file, row_no, status, bad_field FROM st")

COMPOSITE_KEY_SQL = _with("""
SELECT src_file, row_no,
  {p} AS product_key, {s} AS store_key FROM m
""".format(
    p=f"{_norm('product_name')} || '|' || {_norm('product_brand')} || '|' || {_norm('product_category')}",
    s=f"{_norm('store_name')} || '|' || {_norm('store_city')}"))

PARSE_US_DATE_SQL = f"""
SELECT src_file, row_no,
  strftime({_date('sale_date')}, '%Y-%m-%d') AS sale_date_sql,
  strftime({_date('product_release_date')}, '%Y-%m-%d') AS product_release_date_sql,
  strftime({_date('product_expiry_date')}, '%Y-%m-%d') AS product_expiry_date_sql
FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
"""

DATE_YYYYMMDD_SQL = f"""
SELECT src_file, row_no,
  CAST(strftime({_date('sale_date')}, '%Y%m%d') AS INTEGER) AS sale_date_int,
  CAST(strftime({_date('product_release_date')}, '%Y%m%d') AS INTEGER) AS release_date_int,
  CAST(strftime({_date('product_expiry_date')}, '%Y%m%d') AS INTEGER) AS expiry_date_int
FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
"""

COERCE_INT_SQL = _with(f"""
SELECT src_file, row_no, {_int('product_quantity')} AS product_quantity,
  {_int('product_reviews')} AS product_reviews, {_int('sale_quantity')} AS sale_quantity,
  ({_bad_int('product_quantity')} OR {_bad_int('product_reviews')} OR {_bad_int('sale_quantity')}) AS bad
FROM m
""")

COERCE_DOUBLE_SQL = _with(f"""
SELECT src_file, row_no, {_double('product_price')} AS product_price,
  {_double('product_weight')} AS product_weight, {_double('product_rating')} AS product_rating,
  {_double('sale_total_price')} AS sale_total_price,
  ({_bad_double('product_price')} OR {_bad_double('product_weight')} OR
   {_bad_double('product_rating')} OR {_bad_double('sale_total_price')}) AS bad
FROM m
""")


def _keys_sql(column: str) -> str:
    return _with(f"SELECT src_file, row_no, {column} FROM ids")


CUSTOMER_KEYS_SQL = _keys_sql("customer_id")
SELLER_KEYS_SQL = _keys_sql("seller_id")
SUPPLIER_KEYS_SQL = _keys_sql("supplier_id")
PRODUCT_KEYS_SQL = _keys_sql("product_id")
STORE_KEYS_SQL = _keys_sql("store_id")
DATE_KEYS_SQL = _with("SELECT src_file, row_no, date_id FROM ids WHERE status = 'kept'")

INGEST_COUNTS_SQL = _with("""
SELECT src_file, CAST(row_number() OVER (ORDER BY src_file) AS INTEGER) AS file_rank,
  CAST(sum(CASE WHEN status = 'kept' THEN 1 ELSE 0 END) AS BIGINT) AS lines_emitted,
  bool_and(status <> 'bad') AS completed,
  CASE WHEN bool_and(status <> 'bad') THEN CAST(sum(CASE WHEN status = 'kept' THEN 1 ELSE 0 END) AS BIGINT) END AS lines_logged
FROM st GROUP BY src_file
""")

LATEST_BY_KEY_SQL = _with("""
SELECT customer_id, arg_max(src_file, seq) AS src_file, arg_max(row_no, seq) AS row_no
FROM kept GROUP BY customer_id
""")

DIM_DATE_SQL = _with("SELECT * FROM dim_date")

FACT_SALES_SQL = _with("SELECT * FROM fact")

DQ_INVALID_DATES_BY_FILE_SQL = "SELECT src_file, count(*) AS lines, " + ", ".join(
    f"CAST(sum(CASE WHEN {_strip(f'coalesce({c}, {chr(39)}{chr(39)})')} = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank_{n}, "
    f"CAST(sum(CASE WHEN {_strip(f'coalesce({c}, {chr(39)}{chr(39)})')} <> '' AND {_date(c)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS invalid_{n}"
    for c, n in [("sale_date", "sale"), ("product_release_date", "release"),
                 ("product_expiry_date", "expiry")]) + """
FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
GROUP BY src_file
"""

DQ_BLANK_KEYS_BY_FILE_SQL = "SELECT src_file, count(*) AS lines, " + ", ".join(
    f"CAST(sum(CASE WHEN {_norm(c + '_email')} = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank_{c}"
    for c in ("customer", "seller", "supplier")) + """
FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
GROUP BY src_file
"""

DUPLICATE_LINES_SQL = _with("""
, raw AS (
  SELECT r.*, o.seq FROM sale_csv_rows r JOIN o USING (src_file, row_no)
)
SELECT arg_min(src_file, seq) AS first_src_file, arg_min(row_no, seq) AS first_row_no,
       count(*) AS copies
FROM raw GROUP BY ALL_FIELDS HAVING count(*) >= 2
""".replace("GROUP BY ALL_FIELDS", "GROUP BY " + ", ".join(BUSINESS_FIELDS)))

KEY_SPELLING_VARIANTS_SQL = f"""
WITH m AS (
  SELECT * FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
), l AS (
  SELECT 'customer_email' AS source_column, coalesce(customer_email, '') AS raw FROM m
  UNION ALL SELECT 'seller_email', coalesce(seller_email, '') FROM m
  UNION ALL SELECT 'supplier_email', coalesce(supplier_email, '') FROM m
)
SELECT source_column, {_norm('raw')} AS norm_value, count(DISTINCT raw) AS variants, count(*) AS lines
FROM l GROUP BY 1, 2 HAVING {_norm('raw')} <> '' AND count(DISTINCT raw) >= 2
"""

BATCH_STAR_DIMENSION_COUNTS = """
, dims AS (
  SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count, max(customer_id) AS max_id FROM kept
  UNION ALL SELECT 'dim_seller', count(DISTINCT seller_id), max(seller_id) FROM kept
  UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_id), max(supplier_id) FROM kept
  UNION ALL SELECT 'dim_product', count(DISTINCT product_id), max(product_id) FROM kept
  UNION ALL SELECT 'dim_store', count(DISTINCT store_id), max(store_id) FROM kept
  UNION ALL SELECT 'dim_date', count(*), max(date_id) FROM dim_date
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, CAST(max_id AS BIGINT) AS max_id,
       CAST(NULL AS BIGINT) AS sum_quantity, CAST(NULL AS DECIMAL(22,2)) AS sum_total_price FROM dims
UNION ALL
SELECT 'fact_sales', count(*), max(sale_id), CAST(sum(quantity) AS BIGINT),
       CAST(sum(total_price) AS DECIMAL(22,2)) FROM fact
"""
BATCH_STAR_BUILD_SQL = _with(BATCH_STAR_DIMENSION_COUNTS)

REVENUE_BY_MONTH_SQL = _with("""
SELECT d.year, d.month, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM fact f LEFT JOIN dim_date d USING (date_id) GROUP BY d.year, d.month
""")

DAY_OF_WEEK_SALES_SQL = _with("""
SELECT d.day_of_week, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dim_date d USING (date_id) GROUP BY d.day_of_week
""")

SUPPLIER_REVENUE_SHARE_SQL = _with("""
SELECT supplier_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(total_price) AS DOUBLE) / (SELECT CAST(sum(total_price) AS DOUBLE) FROM fact) AS share
FROM fact GROUP BY supplier_id
""")

CUSTOMER_LIFETIME_VALUE_SQL = _with("""
SELECT f.customer_id, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue,
       min(d.sale_date) AS first_sale_date, max(d.sale_date) AS last_sale_date
FROM fact f LEFT JOIN dim_date d USING (date_id) WHERE f.customer_id <> 0 GROUP BY f.customer_id
""")

MONTHLY_COHORT_RETENTION_SQL = _with("""
, cf AS (
  SELECT f.customer_id, d.sale_date, d.year, d.month FROM fact f JOIN dim_date d USING (date_id)
  WHERE f.customer_id <> 0
), first AS (
  SELECT customer_id, year(min(sale_date)) AS cy, month(min(sale_date)) AS cm FROM cf GROUP BY 1
), sizes AS (SELECT cy, cm, count(*) AS cohort_size FROM first GROUP BY 1, 2)
SELECT CAST(first.cy AS INTEGER) AS cohort_year, CAST(first.cm AS INTEGER) AS cohort_month,
       CAST(12 * (cf.year - first.cy) + cf.month - first.cm AS INTEGER) AS months_since,
       count(DISTINCT cf.customer_id) AS active_customers, any_value(sizes.cohort_size) AS cohort_size
FROM cf JOIN first USING (customer_id) JOIN sizes ON sizes.cy = first.cy AND sizes.cm = first.cm
GROUP BY 1, 2, 3
""")

REVENUE_BY_QUARTER_CATEGORY_SQL = _with(f"""
, dp AS (SELECT product_id, {_norm('arg_max(product_category, seq)')} AS category FROM kept GROUP BY product_id)
SELECT d.year, d.quarter, dp.category, count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dim_date d USING (date_id) JOIN dp USING (product_id)
GROUP BY d.year, d.quarter, dp.category
""")

PET_TYPE_SALES_MIX_SQL = _with(f"""
, dc AS (SELECT customer_id, {_norm('arg_max(customer_pet_type, seq)')} AS pet_type FROM kept GROUP BY customer_id)
SELECT dc.pet_type, count(DISTINCT f.customer_id) AS customers, count(*) AS sales,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN dc USING (customer_id) GROUP BY dc.pet_type
""")

STORE_REVENUE_BY_COUNTRY_SQL = _with("""
, ds AS (SELECT store_id, arg_max(store_country, seq) AS country FROM kept GROUP BY store_id)
SELECT ds.country, count(DISTINCT f.store_id) AS stores, count(*) AS sales,
       CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM fact f JOIN ds USING (store_id) GROUP BY ds.country
""")

SELLER_LEADERBOARD_SQL = _with("""
, dsl AS (SELECT seller_id, arg_max(seller_country, seq) AS country FROM kept GROUP BY seller_id),
per AS (SELECT seller_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue FROM fact
        WHERE seller_id <> 0 GROUP BY seller_id),
r AS (SELECT dsl.country, per.seller_id, per.revenue,
             row_number() OVER (PARTITION BY dsl.country ORDER BY per.revenue DESC NULLS LAST, per.seller_id) AS rank
      FROM per JOIN dsl USING (seller_id))
SELECT country, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM r WHERE rank <= 3
""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with("""
, dp AS (SELECT product_id, arg_max(product_name, seq) AS name FROM kept GROUP BY product_id),
per AS (SELECT product_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue FROM fact GROUP BY product_id),
r AS (SELECT per.*, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, r.product_id, dp.name, r.revenue
FROM r JOIN dp USING (product_id) WHERE rank <= 10
""")

RFM_SEGMENTS_SQL = _with("""
, cf AS (SELECT f.customer_id, f.total_price, d.sale_date FROM fact f JOIN dim_date d USING (date_id)
         WHERE f.customer_id <> 0),
per AS (
  SELECT customer_id,
         CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM cf)) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(total_price) AS DECIMAL(22,2)) AS monetary
  FROM cf GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM per
""")

PRODUCT_PRICE_CHANGES_SQL = _with(f"""
, pr AS (SELECT product_id, seq, {_double('product_price')} AS price FROM kept)
SELECT product_id, count(*) AS lines,
       count(DISTINCT price) FILTER (WHERE NOT isnan(price)) AS distinct_prices,
       min(price) FILTER (WHERE NOT isnan(price)) AS min_price,
       max(price) FILTER (WHERE NOT isnan(price)) AS max_price,
       arg_max(price, seq) AS last_price
FROM pr GROUP BY product_id
""")

SALES_CUBE_SQL = _with(f"""
, dp AS (SELECT product_id, {_norm('arg_max(product_category, seq)')} AS category FROM kept GROUP BY product_id),
ds AS (SELECT store_id, arg_max(store_country, seq) AS country FROM kept GROUP BY store_id)
SELECT grouping(d.year) = 0 AS by_year, grouping(dp.category) = 0 AS by_category, grouping(ds.country) = 0 AS by_country,
       d.year, dp.category, ds.country, count(*) AS sales, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.total_price), 0) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT f.customer_id) FILTER (WHERE f.customer_id <> 0) AS customers
FROM fact f LEFT JOIN dim_date d USING (date_id) JOIN dp USING (product_id) JOIN ds USING (store_id)
GROUP BY CUBE (d.year, dp.category, ds.country)
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with("""
, dp AS (SELECT product_id, arg_max(product_name, seq) AS name FROM kept GROUP BY product_id),
b AS (SELECT DISTINCT customer_id, product_id FROM fact WHERE customer_id <> 0),
c AS (SELECT x.product_id, y.product_id AS other, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other) AS rank FROM c)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other AS other_product_id, dp.name AS other_name, customers
FROM r JOIN dp ON dp.product_id = r.other WHERE rank <= 5
""")

STAR_TABLES_SQL = _with("""
, dc AS (SELECT customer_id, arg_max(struct_pack(a := customer_email, b := customer_country), seq) AS v FROM kept GROUP BY 1),
dl AS (SELECT seller_id, arg_max(seller_email, seq) AS v FROM kept GROUP BY 1),
dp AS (SELECT product_id, arg_max(struct_pack(a := product_name, b := product_category), seq) AS v FROM kept GROUP BY 1),
ds AS (SELECT store_id, arg_max(struct_pack(a := store_name, b := store_city), seq) AS v FROM kept GROUP BY 1),
du AS (SELECT supplier_id, arg_max(supplier_name, seq) AS v FROM kept GROUP BY 1)
SELECT f.sale_id, d.sale_date, dc.v.a, dc.v.b, dl.v, dp.v.a, dp.v.b, ds.v.a, ds.v.b, du.v, f.quantity, f.total_price
FROM fact f LEFT JOIN dim_date d USING (date_id) JOIN dc USING (customer_id) JOIN dl USING (seller_id)
JOIN dp USING (product_id) JOIN ds USING (store_id) JOIN du USING (supplier_id)
""")

STAR_INTEGRITY_SQL = _with("""
, dims AS (
  SELECT 'dim_customer' AS t, 'customer_id' AS c, customer_id AS v FROM kept GROUP BY customer_id
  UNION ALL SELECT 'dim_seller', 'seller_id', seller_id FROM kept GROUP BY seller_id
  UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id FROM kept GROUP BY supplier_id
  UNION ALL SELECT 'dim_product', 'product_id', product_id FROM kept GROUP BY product_id
  UNION ALL SELECT 'dim_store', 'store_id', store_id FROM kept GROUP BY store_id
  UNION ALL SELECT 'dim_date', 'date_id', date_id FROM dim_date
),
fk AS (
  SELECT 'customer_id' AS c, 'dim_customer' AS t, customer_id AS v FROM fact
  UNION ALL SELECT 'seller_id', 'dim_seller', seller_id FROM fact
  UNION ALL SELECT 'supplier_id', 'dim_supplier', supplier_id FROM fact
  UNION ALL SELECT 'product_id', 'dim_product', product_id FROM fact
  UNION ALL SELECT 'store_id', 'dim_store', store_id FROM fact
  UNION ALL SELECT 'date_id', 'dim_date', date_id FROM fact
)
SELECT t AS table_name, c AS column_name, CAST(v AS VARCHAR) AS value, 'duplicate_key' AS problem
FROM dims GROUP BY t, c, v HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'sale_date', CAST(sale_date AS VARCHAR), 'duplicate_key' FROM dim_date
GROUP BY sale_date HAVING count(*) > 1
UNION ALL
SELECT 'fact_sales', 'sale_id', CAST(sale_id AS VARCHAR), 'duplicate_key' FROM fact
GROUP BY sale_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'fact_sales', fk.c, CAST(fk.v AS VARCHAR), 'orphan' FROM fk
WHERE fk.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dims WHERE dims.t = fk.t AND dims.v = fk.v)
""")

CSV_TO_STAR_END_TO_END_SQL = _with("""
SELECT 'dim_customer' AS t, count(DISTINCT customer_id) AS "count" FROM kept
UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM kept
UNION ALL SELECT 'dim_seller', count(DISTINCT seller_id) FROM kept
UNION ALL SELECT 'dim_store', count(DISTINCT store_id) FROM kept
UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_id) FROM kept
""")

# Files in arrival order (file time, then name) instead of name order.
CSV_STREAM_INGEST_SQL = _with("""
SELECT src_file, row_no, seq, customer_id, seller_id, product_id, store_id, supplier_id
FROM kept
""").replace("row_number() OVER (ORDER BY src_file, row_no)",
             "row_number() OVER (ORDER BY file_mtime, src_file, row_no)")

def _resumed(d: str, k: str, blank_zero: bool) -> str:
    registered = f"(SELECT id FROM reg WHERE d = '{d}' AND k = nk.{k})"
    fresh = f"(SELECT n FROM num2 WHERE d = '{d}' AND k = nk.{k})"
    value = f"coalesce({registered}, {fresh})"
    return f"CASE WHEN nk.{k} = '' THEN 0 ELSE {value} END" if blank_zero else value


def _events(d: str, k: str, blank_zero: bool) -> str:
    keyed = (f"SELECT '{d}' AS d, {k} AS k, min(seq) AS s FROM nk WHERE "
             + (f"{k} <> '' AND " if blank_zero else "")
             + f"NOT EXISTS (SELECT 1 FROM reg WHERE reg.d = '{d}' AND reg.k = nk.{k}) GROUP BY 2")
    if blank_zero:
        keyed += f" UNION ALL SELECT '{d}', NULL, seq FROM nk WHERE {k} = ''"
    return keyed


_DIMS = [("customer", "k_customer", True), ("seller", "k_seller", True),
         ("product", "k_product", False), ("store", "k_store", False),
         ("supplier", "k_supplier", True)]

INCREMENTAL_KEYS_SQL = _with(f"""
, reg AS (SELECT dimension AS d, natural_key AS k, id FROM key_registry),
cnt AS (SELECT dimension AS d, counter FROM key_counters),
ev2 AS ({" UNION ALL ".join(_events(*x) for x in _DIMS)}),
num2 AS (
  SELECT d, k, row_number() OVER (PARTITION BY d ORDER BY s)
         + coalesce((SELECT counter FROM cnt WHERE cnt.d = ev2.d), 0) AS n
  FROM ev2
)
SELECT nk.src_file, nk.row_no, {", ".join(f"{_resumed(*x)} AS {x[0]}_id" for x in _DIMS)}
FROM nk
""")

NORMALIZE_KEY_SQL = f"""
WITH m AS (
  SELECT * FROM sale_csv_rows WHERE starts_with(src_file, 'MOCK_DATA') AND ends_with(src_file, '.csv')
), l AS (
  SELECT 'customer_email' AS source_column, customer_email AS raw_value FROM m
  UNION SELECT 'seller_email', seller_email FROM m
  UNION SELECT 'supplier_email', supplier_email FROM m
)
SELECT source_column, raw_value, {_norm('raw_value')} AS norm_value FROM l
"""

LINE_REJECTS_SQL = _with("SELECT src_file, row_no, seq, status, bad_field FROM st WHERE status <> 'kept'")

SQL_BY_QUERY = {
    "line_rejects": LINE_REJECTS_SQL,
    "normalize_key": NORMALIZE_KEY_SQL,
    "incremental_keys": INCREMENTAL_KEYS_SQL,
    "revenue_by_quarter_category": REVENUE_BY_QUARTER_CATEGORY_SQL,
    "pet_type_sales_mix": PET_TYPE_SALES_MIX_SQL,
    "store_revenue_by_country": STORE_REVENUE_BY_COUNTRY_SQL,
    "seller_leaderboard": SELLER_LEADERBOARD_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "star_integrity": STAR_INTEGRITY_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "star_tables": STAR_TABLES_SQL,
    "csv_scan": CSV_SCAN_SQL,
    "ingest_order": INGEST_ORDER_SQL,
    "file_error_isolation": FILE_ERROR_ISOLATION_SQL,
    "composite_key": COMPOSITE_KEY_SQL,
    "parse_us_date": PARSE_US_DATE_SQL,
    "date_yyyymmdd": DATE_YYYYMMDD_SQL,
    "coerce_int": COERCE_INT_SQL,
    "coerce_double": COERCE_DOUBLE_SQL,
    "customer_keys": CUSTOMER_KEYS_SQL,
    "seller_keys": SELLER_KEYS_SQL,
    "supplier_keys": SUPPLIER_KEYS_SQL,
    "product_keys": PRODUCT_KEYS_SQL,
    "store_keys": STORE_KEYS_SQL,
    "date_keys": DATE_KEYS_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
    "latest_by_key": LATEST_BY_KEY_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "batch_star_build": BATCH_STAR_BUILD_SQL,
    "dq_invalid_dates_by_file": DQ_INVALID_DATES_BY_FILE_SQL,
    "dq_blank_keys_by_file": DQ_BLANK_KEYS_BY_FILE_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "key_spelling_variants": KEY_SPELLING_VARIANTS_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "day_of_week_sales": DAY_OF_WEEK_SALES_SQL,
    "supplier_revenue_share": SUPPLIER_REVENUE_SHARE_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
}
