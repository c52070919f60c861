"""Data-quality reports and approximate statistics over the sales line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_us_date
from ..functions.numbers import coerce_double
from ..functions.text import norm, strip_ws
from ..model import BUSINESS_FIELDS
from ..sources.lines import is_matching_file, matching_lines
from ..operators.components import connected_components
from ..operators.ordering import global_rank
from ..workspace import materialize
from .ingest import kept_lines, keyed_lines, line_keys, load_lines

EMAIL_COLUMNS = ["customer_email", "seller_email", "supplier_email"]


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def dq_invalid_dates_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per matching file: blank and invalid sale, release and expiry dates."""
    lines = matching_lines(load_lines(spark, folder))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for field, name in [("sale_date", "sale"), ("product_release_date", "release"),
                        ("product_expiry_date", "expiry")]:
        blank = F.coalesce(strip_ws(field), F.lit("")) == ""
        aggs.append(_count_if(blank).alias(f"blank_{name}"))
        aggs.append(_count_if(~blank & parse_us_date(field).isNull()).alias(f"invalid_{name}"))
    return lines.groupBy("src_file").agg(*aggs)


def dq_blank_keys_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per matching file: lines whose customer, seller or supplier e-mail is blank."""
    lines = matching_lines(load_lines(spark, folder))
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[_count_if(norm(c) == "").alias(f"blank_{c.split('_')[0]}") for c in EMAIL_COLUMNS])


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of lines with identical business fields, by their earliest line.

    Lines are compared by the SHA-256 of their fields, each written with its length, so
    that whole lines are not exchanged.
    """
    # NULL equals NULL and differs from '': the raw fields are compared, not the blank-filled ones.
    raw = load_lines(spark, folder).where(is_matching_file("src_file"))
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in BUSINESS_FIELDS]
    digest = F.unhex(F.sha2(F.concat(*fields).cast("binary"), 256))
    ordered = global_rank(raw.select("src_file", "row_no", digest.alias("digest")), ["src_file", "row_no"], "seq")
    groups = ordered.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("seq")).where(
        F.col("copies") >= 2)
    return ordered.select("src_file", "row_no", "seq").join(groups, "seq").select(
        F.col("src_file").alias("first_src_file"), F.col("row_no").alias("first_row_no"), "copies")


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised e-mail key: distinct raw spellings and lines carrying it."""
    lines = matching_lines(load_lines(spark, folder))
    long = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw")) for c in EMAIL_COLUMNS])))
    per_spelling = (long.groupBy("source_column", "raw").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("norm_value", norm("raw")))
    per_key = per_spelling.groupBy("source_column", "norm_value").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("lines"))
    return per_key.where((F.col("norm_value") != "") & (F.col("variants") >= 2))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per product id: kept lines, distinct and extreme prices, and the last price."""
    kept = keyed_lines(spark, folder).where(F.col("status") == "kept")
    price = coerce_double("product_price")
    rows = kept.select("product_id", "seq", price.alias("price"))
    finite = F.when(~F.isnan("price"), F.col("price"))
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(finite).alias("distinct_prices"),
        F.min(finite).alias("min_price"), F.max(finite).alias("max_price"),
        F.max_by("price", "seq").alias("last_price"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customer e-mails per sale month (HyperLogLog++, 1% error)."""
    kept = kept_lines(load_lines(spark, folder))
    d = parse_us_date("sale_date")
    rows = kept.select(d.alias("d"), norm("customer_email").alias("k")).where(F.col("d").isNotNull())
    return rows.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.approx_count_distinct(F.when(F.col("k") != "", F.col("k")), 0.01)
        .cast("double").alias("customers_est"))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of finite sale totals per normalised category."""
    kept = kept_lines(load_lines(spark, folder))
    v = coerce_double("sale_total_price")
    rows = kept.select(norm("product_category").alias("category"), v.alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))))
    # accuracy 1000 gives a rank error of at most n / 1000.
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], 1000)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of customer ids linked transitively by equal normalised name and postal code."""
    names = {"first": "customer_first_name", "last": "customer_last_name", "postal": "customer_postal_code"}
    lines = line_keys(load_lines(spark, folder), dimensions=["customer"],
                      others=tuple(norm(field).alias(name) for name, field in names.items())).lines
    people = materialize(lines.where((F.col("status") == "kept") & (F.col("customer_id") != 0))
                         .select("customer_id", *names).distinct(), "people")
    edges = people.where(" and ".join(f"{name} != ''" for name in names)).select("customer_id", F.struct(*names).alias("t"))
    ids = people.select("customer_id").distinct()
    labels = connected_components(ids, edges, "customer_id", "t")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")

