"""Batch build of the whole star schema from the sales line table.

Dimensions are last-write-wins: one row per id with the attributes of the last
kept line holding it.  Each task drops the lines that a later one replaces before
any move (:mod:`starloom.operators.latest`), so a hot id is not one huge group.
Whole lines are never sorted, moved or stored in between.  The date
dimension and the fact table complete the star the DDL declares.  Tables are
written dimensions first, then the fact, so that a reader never sees facts
without their dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_us_date, weekday_name
from ..functions.numbers import coerce_double, coerce_int, to_decimal
from ..model import DIMENSIONS, Dimension
from ..operators.latest import last_by_key
from ..operators.ordering import global_rank
from ..sinks.tables import write_table
from ..sources.files import matching_paths, stored_version
from ..sources.lines import matching_lines, table_path
from ..workspace import materialize, new_folder
from .ingest import (assign_line_keys, line_facts, load_lines, natural_keys, numbered_files, ordered_lines,
                     placed_lines, with_line_status)

STAR_TABLES = ["dim_customer", "dim_seller", "dim_supplier", "dim_product", "dim_store",
               "dim_date", "fact_sales"]


def _attribute(dim: Dimension, stored: str, field: str) -> F.Column:
    """A stored dimension column computed from the raw line field."""
    if dim.name == "customer" and stored == "age":
        return coerce_int(field)
    if dim.name == "product":
        if stored in ("price", "weight"):
            return to_decimal(coerce_double(field), 10, 2)
        if stored == "rating":
            return to_decimal(coerce_double(field), 3, 1)
        if stored == "reviews":
            return coerce_int(field)
        if stored in ("release_date", "expiry_date"):
            raw = "product_release_date" if stored == "release_date" else "product_expiry_date"
            return parse_us_date(raw)
    return F.col(field)


def latest_rows(rows: DataFrame, key: str, order: F.Column | str,
                values: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per ``key`` with ``values`` taken from the row with the largest ``order``.

    Every value comes from that single row, NULLs included.
    """
    packed = F.struct(*[c.alias(n) for n, c in values])
    order = F.col(order) if isinstance(order, str) else order
    last = rows.groupBy(key).agg(F.max_by(packed, order).alias("_last"))
    return last.select(key, *[F.col(f"_last.{n}").alias(n) for n, _ in values])


def dimension_from_lines(kept: DataFrame, dim: Dimension) -> DataFrame:
    values = [(stored, _attribute(dim, stored, field)) for stored, field in dim.attributes]
    return latest_rows(kept.where(F.col(dim.id_column).isNotNull()), dim.id_column, "seq", values)


def latest_entities(kept: DataFrame) -> DataFrame:
    """The rows of the five entity dimensions as (table, key, last), one for each table and id.

    ``last`` holds the attributes of the last kept line with the id, aligned to one
    wide schema: the union of the five tables' columns, which agree in type.
    """
    parts = []
    for dim in DIMENSIONS:
        values = [_attribute(dim, stored, field).alias(stored) for stored, field in dim.attributes]
        parts.append(kept.where(F.col(dim.id_column).isNotNull()).select(
            F.lit(dim.table).alias("table"), F.col(dim.id_column).alias("key"), "seq", *values))
    types: dict[str, object] = {}
    for part in parts:
        for f in part.schema.fields:
            types.setdefault(f.name, f.dataType)
    names = list(types)
    wide = None
    for part in parts:
        aligned = part.select(*[F.col(n) if n in part.columns else F.lit(None).cast(types[n]).alias(n)
                                for n in names])
        wide = aligned if wide is None else wide.unionByName(aligned)
    values = [n for n in names if n not in ("table", "key", "seq")]
    return wide.groupBy("table", "key").agg(F.max_by(F.struct(*values), "seq").alias("last"))


def write_entity_dimensions(kept: DataFrame, keys: DataFrame, path: str) -> None:
    """Write the five entity dimensions in one job, each under ``table=<name>``.

    ``kept`` needs no ids but ``place``: the last line of each natural key is found where
    the lines are read, and only these rows move and meet their id in ``keys``.
    """
    tables = None
    for dim in DIMENSIONS:
        values = [_attribute(dim, stored, field).alias(stored) for stored, field in dim.attributes]
        last = last_by_key(kept.select(natural_keys()[dim.name].alias("natural_key"), "place", *values), "natural_key", "place")
        ids = keys.where(F.col("dimension") == dim.name).select("natural_key", "id")
        # Blank e-mails are no keys and have id 0.
        rows = last.join(ids, "natural_key", "left").select(
            F.lit(dim.table).alias("table"), F.coalesce("id", F.lit(0)).alias("key"), *[stored for stored, _ in dim.attributes])
        tables = rows if tables is None else tables.unionByName(rows, allowMissingColumns=True)
    tables.write.mode("errorifexists").partitionBy("table").parquet(path)


def read_entity_dimension(spark: SparkSession, path: str, dim: Dimension) -> DataFrame:
    """One entity dimension, as stored by :func:`write_entity_dimensions`."""
    rows = spark.read.option("basePath", path).parquet(path).where(F.col("table") == dim.table)
    return rows.select(F.col("key").alias(dim.id_column), *[a for a, _ in dim.attributes])


def date_dimension(date_keys: DataFrame) -> DataFrame:
    """dim_date from the (natural_key = ISO date, id) pairs of the date key map."""
    d = F.to_date("natural_key")
    return date_keys.select(
        F.col("id").alias("date_id"), d.alias("sale_date"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"), weekday_name(d).alias("day_of_week"))


def sale_measures() -> tuple[F.Column, ...]:
    """Quantity and total price of a line, as the fact stores them."""
    return (coerce_int("sale_quantity").alias("quantity"),
            to_decimal(coerce_double("sale_total_price"), 12, 2).alias("total_price"))


def fact_table(kept: DataFrame, *others: F.Column | str, order: str = "seq") -> DataFrame:
    """One row for each kept line, numbered in line order; ``others`` are the columns to carry besides the ids."""
    ranked = global_rank(kept.select(
        order, "date_id", "customer_id", "seller_id", "product_id", "store_id", "supplier_id", *others),
        [order], "sale_id")
    return ranked.select("sale_id", *[c for c in ranked.columns if c not in ("sale_id", order)])


@dataclass
class Star:
    """Written star tables, read back, and the line table they were built from."""

    tables: dict[str, DataFrame]
    lines: DataFrame
    location: str

    @cached_property
    def rejects(self) -> DataFrame:
        """The lines the build rejected, with their positions, which are only found when asked for."""
        return with_line_status(ordered_lines(self.lines, [])).where(F.col("status") != "kept").select(
            "src_file", "row_no", "seq", "status", "bad_field")


def build_star(spark: SparkSession, folder: str, target: str | None = None) -> Star:
    """Build and write the seven star tables from the folder's line table.

    ``target`` (default: a new folder under the shared root) must not hold the
    tables yet; existing tables are never overwritten.
    """
    target = target or new_folder(spark, "star")
    raw = load_lines(spark, folder)
    files = numbered_files(raw)
    # Stored once, so that every later reading sees the same line numbers.
    lines = materialize(placed_lines(line_facts(matching_lines(raw), others=sale_measures()), files).drop(
        "src_file", "row_no", "bad_field").withColumn("line", F.monotonically_increasing_id()), "placed")
    keys = assign_line_keys(lines, order="place", line="line")

    kept = placed_lines(matching_lines(raw).withColumn("line_bad_field", F.lit(None)), files).where(F.col("status") == "kept")
    write_entity_dimensions(kept, keys.new_keys, f"{target}/entity")
    write_table(date_dimension(keys.new_keys.where(F.col("dimension") == "date")),
                f"{target}/dim_date", mode="errorifexists")
    write_table(fact_table(keys.lines.where(F.col("status") == "kept"), "quantity", "total_price", order="place"),
                f"{target}/fact_sales", mode="errorifexists")
    tables = {t: spark.read.parquet(f"{target}/{t}") for t in ("dim_date", "fact_sales")}
    for dim in DIMENSIONS:
        tables[dim.table] = read_entity_dimension(spark, f"{target}/entity", dim)
    return Star(tables=tables, lines=raw, location=target)


# Stars built by this process, by application and version of the line table.
_built: dict[tuple[str, str], Star] = {}


def current_star(spark: SparkSession, folder: str) -> Star:
    """The star of the folder's line table: built once, then read until the lines change."""
    version = (spark.sparkContext.applicationId, stored_version(spark, table_path(folder, "sale_csv_rows")))
    if version not in _built:
        _built[version] = build_star(spark, folder)
    return _built[version]


def batch_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and report each table's size, largest key and fact totals."""
    star = build_star(spark, folder)
    key_of = {d.table: d.id_column for d in DIMENSIONS}
    key_of.update({"dim_date": "date_id", "fact_sales": "sale_id"})
    parts = []
    for name in STAR_TABLES:
        t = star.tables[name]
        is_fact = name == "fact_sales"
        parts.append(t.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.max(key_of[name]).cast("long").alias("max_id"),
            (F.sum("quantity").cast("long") if is_fact else F.lit(None).cast("long"))
            .alias("sum_quantity"),
            (F.sum("total_price").cast("decimal(22,2)") if is_fact
             else F.lit(None).cast("decimal(22,2)")).alias("sum_total_price")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the kept lines' valid sale dates."""
    return current_star(spark, folder).tables["dim_date"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: one row per kept line with its six keys, quantity and total."""
    return current_star(spark, folder).tables["fact_sales"]


def star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate primary keys or sale dates, and fact keys missing from their dimension."""
    t = current_star(spark, folder).tables
    keys = {d.table: d.id_column for d in DIMENSIONS}
    keys.update({"dim_date": "date_id", "fact_sales": "sale_id"})
    checks = []
    for table, col in list(keys.items()) + [("dim_date", "sale_date")]:
        dup = (t[table].groupBy(col).count().where(F.col("count") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                       F.col(col).cast("string").alias("value"),
                       F.lit("duplicate_key").alias("problem")))
        checks.append(dup)
    fact = t["fact_sales"]
    refs = [("date_id", "dim_date", "date_id")] + [(d.id_column, d.table, d.id_column)
                                                  for d in DIMENSIONS]
    for fk, table, pk in refs:
        used = fact.where(F.col(fk).isNotNull()).select(F.col(fk).alias("v")).distinct()
        missing = used.join(t[table].select(F.col(pk).alias("v")), "v", "left_anti")
        checks.append(missing.select(F.lit("fact_sales").alias("table_name"),
                                     F.lit(fk).alias("column_name"),
                                     F.col("v").cast("string").alias("value"),
                                     F.lit("orphan").alias("problem")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def register_views(star: Star, prefix: str = "") -> list[str]:
    """Make the star's tables queryable by name in Spark SQL (session views)."""
    names = []
    for name, table in star.tables.items():
        table.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# The audit query over registered star views: row count of each entity dimension.
DIMENSION_AUDIT_SQL = """
SELECT 'dim_customer' AS t, COUNT(*) AS count FROM {p}dim_customer
UNION ALL SELECT 'dim_product', COUNT(*) FROM {p}dim_product
UNION ALL SELECT 'dim_seller', COUNT(*) FROM {p}dim_seller
UNION ALL SELECT 'dim_store', COUNT(*) FROM {p}dim_store
UNION ALL SELECT 'dim_supplier', COUNT(*) FROM {p}dim_supplier
"""


def audit_views(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Run the audit query in Spark SQL over views made by :func:`register_views`."""
    return spark.sql(DIMENSION_AUDIT_SQL.format(p=prefix))


STAR_SCHEMA = "star"


def store_by_name(spark: SparkSession, star: Star, schema: str = STAR_SCHEMA) -> None:
    """Store the star's tables in ``schema``, which is created with them where absent.

    Each table has its files in the schema's own folder, so a later session
    finds the rows again even if its catalog does not outlive it.  Loading again
    replaces the rows.  The five entity dimensions and the fact carry the time at
    which a row's key was first stored.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    described = spark.sql(f"DESCRIBE SCHEMA {schema}").where(F.col("info_name") == "Location").first()
    for name in STAR_TABLES:
        rows = star.tables[name]
        if name != "dim_date":
            rows = _stamped(spark, rows, f"{described['info_value']}/{name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet "
                  f"LOCATION '{described['info_value']}/{name}'")
        rows.write.insertInto(f"{schema}.{name}", overwrite=True)


def _stamped(spark: SparkSession, rows: DataFrame, stored: str) -> DataFrame:
    """Add ``created_at``: that of the stored row with the same key (the first column), or now."""
    now = F.current_timestamp()
    if not matching_paths(spark, f"{stored}/*.parquet"):
        return rows.withColumn("created_at", now)
    key = rows.columns[0]
    # Written apart, since the table is about to be replaced.
    known = materialize(spark.read.parquet(stored).select(key, F.col("created_at").alias("_known")), "stamps")
    return rows.join(known, key, "left").withColumn("created_at", F.coalesce("_known", now)).select(*rows.columns, "created_at")


# Every sale with the attributes its dimensions hold, undated sales included.
SALES_DETAIL_SQL = """
SELECT f.sale_id, d.sale_date, c.email AS customer_email, c.country AS customer_country,
       s.email AS seller_email, p.name AS product_name, p.category AS product_category,
       st.name AS store_name, st.city AS store_city, su.name AS supplier_name, f.quantity, f.total_price
FROM {schema}.fact_sales f
LEFT JOIN {schema}.dim_date d ON f.date_id = d.date_id
LEFT JOIN {schema}.dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN {schema}.dim_seller s ON f.seller_id = s.seller_id
LEFT JOIN {schema}.dim_product p ON f.product_id = p.product_id
LEFT JOIN {schema}.dim_store st ON f.store_id = st.store_id
LEFT JOIN {schema}.dim_supplier su ON f.supplier_id = su.supplier_id
"""


def star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star under its schema's name and read every sale back in full."""
    store_by_name(spark, current_star(spark, folder))
    # The stored tables may be replaced before the result is read.
    return materialize(spark.sql(SALES_DETAIL_SQL.format(schema=STAR_SCHEMA)), "sales-detail")
