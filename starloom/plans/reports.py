"""Reports over the batch-built star: the questions the star schema exists to answer.

Each report reads the star of the folder's line table, which the first of them
builds (see :func:`starloom.plans.star.current_star`).
Joins go from the fact to a dimension on its key; dimensions are far smaller
than the fact, and adaptive execution broadcasts them when their measured size
allows, else it shuffles both sides with skew splitting for hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import norm
from ..operators.topk import strictly_below_counts, top_k_per_group
from ..workspace import materialize
from .star import current_star

REVENUE = "decimal(22,2)"


def _revenue(col: str = "total_price") -> F.Column:
    """Sum of totals, NULLs ignored, 0.00 when none is present."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE)


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return current_star(spark, folder).tables


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per (year, month); undated facts form one NULL row."""
    t = _star(spark, folder)
    f = t["fact_sales"].join(t["dim_date"].select("date_id", "year", "month"), "date_id", "left")
    return f.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
        _revenue().alias("revenue"))


def revenue_by_quarter_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar quarter and normalised product category."""
    t = _star(spark, folder)
    f = (t["fact_sales"].join(t["dim_date"].select("date_id", "year", "quarter"), "date_id")
         .join(t["dim_product"].select("product_id", norm("category").alias("category")),
               "product_id"))
    return f.groupBy("year", "quarter", "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
        _revenue().alias("revenue"))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue, ties by smaller id, with stored names."""
    t = _star(spark, folder)
    per = t["fact_sales"].groupBy("product_id").agg(F.sum("total_price").cast(REVENUE).alias("revenue"))
    top = per.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id"))).cast("int"))
    return ranked.join(t["dim_product"].select("product_id", "name"), "product_id", "left") \
        .select("rank", "product_id", "name", "revenue")


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer: purchases, units, revenue, first and last purchase dates."""
    t = _star(spark, folder)
    f = (t["fact_sales"].where(F.col("customer_id") != 0)
         .join(t["dim_date"].select("date_id", "sale_date"), "date_id", "left"))
    return f.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
        _revenue().alias("revenue"), F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"))


def seller_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top three sellers by revenue within each seller country."""
    t = _star(spark, folder)
    per = (t["fact_sales"].where(F.col("seller_id") != 0).groupBy("seller_id")
           .agg(F.sum("total_price").cast(REVENUE).alias("revenue")))
    per = per.join(t["dim_seller"].select("seller_id", "country"), "seller_id", "left")
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id")]
    top = top_k_per_group(per, ["country"], order, 3, salt_col="seller_id")
    return top.select("country", "rank", "seller_id", "revenue")


def store_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with sales and their revenue per store country."""
    t = _star(spark, folder)
    per_store = t["fact_sales"].groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("revenue"))
    f = per_store.join(t["dim_store"].select("store_id", "country"), "store_id")
    return f.groupBy("country").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("sales").cast("long").alias("sales"),
        F.sum("quantity").cast("long").alias("quantity"), _revenue("revenue").alias("revenue"))


def supplier_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's revenue and its share of the total."""
    t = _star(spark, folder)
    per = t["fact_sales"].groupBy("supplier_id").agg(
        F.sum("total_price").cast(REVENUE).alias("revenue"))
    total = t["fact_sales"].agg(F.sum("total_price")).first()[0]
    if total is None or total == 0:
        return per.select("supplier_id", "revenue", F.lit(None).cast("double").alias("share"))
    return per.select("supplier_id", "revenue",
                      (F.col("revenue").cast("double") / F.lit(float(total))).alias("share"))


def pet_type_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sales and revenue per normalised pet type."""
    t = _star(spark, folder)
    per_customer = t["fact_sales"].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_price").alias("revenue"))
    f = per_customer.join(t["dim_customer"].select("customer_id", norm("pet_type").alias("pet_type")),
                          "customer_id")
    return f.groupBy("pet_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("long").alias("sales"),
        _revenue("revenue").alias("revenue"))


def day_of_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per weekday."""
    t = _star(spark, folder)
    f = t["fact_sales"].join(t["dim_date"].select("date_id", "day_of_week"), "date_id")
    return f.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("quantity"),
        _revenue().alias("revenue"))


def _dated_customer_facts(t: dict[str, DataFrame]) -> DataFrame:
    return (t["fact_sales"].where((F.col("customer_id") != 0) & F.col("date_id").isNotNull())
            .join(t["dim_date"].select("date_id", "sale_date", "year", "month"), "date_id"))


def _scores(per: DataFrame, specs: list[tuple[str, str, bool]]) -> DataFrame:
    """score = 1 + floor(5 L / n), L = customers strictly below (or above) on a measure."""
    n = per.count()
    for measure, name, descending in specs:
        per = strictly_below_counts(per, measure, "customer_id", f"_L_{name}", descending)
        per = per.withColumn(name, (F.floor(F.lit(5) * F.col(f"_L_{name}") / F.lit(n)) + 1)
                             .cast("int")).drop(f"_L_{name}")
    return per


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per known customer."""
    t = _star(spark, folder)
    f = _dated_customer_facts(t)
    latest = f.agg(F.max("sale_date")).first()[0]
    per = f.groupBy("customer_id").agg(
        F.datediff(F.lit(latest), F.max("sale_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total_price"), F.lit(0)).cast(REVENUE).alias("monetary"))
    scored = _scores(per, [("recency_days", "r_score", True), ("frequency", "f_score", False),
                           ("monetary", "m_score", False)])
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers of each first-purchase-month cohort in each later month."""
    t = _star(spark, folder)
    f = _dated_customer_facts(t)
    active = f.select("customer_id", "year", "month").distinct()
    first = f.groupBy("customer_id").agg(F.min("sale_date").alias("_first")).select(
        "customer_id", F.year("_first").alias("cohort_year"), F.month("_first").alias("cohort_month"))
    sizes = first.groupBy("cohort_year", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(first, "customer_id").withColumn(
        "months_since", (F.lit(12) * (F.col("year") - F.col("cohort_year"))
                         + F.col("month") - F.col("cohort_month")).cast("int"))
    per = j.groupBy("cohort_year", "cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return per.join(sizes, ["cohort_year", "cohort_month"]).select(
        F.col("cohort_year").cast("int"), F.col("cohort_month").cast("int"), "months_since",
        "active_customers", "cohort_size")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, revenue and buyers by year, category and store country, with every subtotal.

    Facts are first summed per customer and finest group, so that only those
    sums are repeated for the eight groupings, not the facts.
    """
    t = _star(spark, folder)
    groups = ["year", "category", "country"]
    facts = (t["fact_sales"].join(t["dim_date"].select("date_id", "year"), "date_id", "left")
             .join(t["dim_product"].select("product_id", norm("category").alias("category")), "product_id", "left")
             .join(t["dim_store"].select("store_id", "country"), "store_id", "left"))
    per_customer = facts.groupBy(*groups, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum("total_price").alias("total"))
    cube = per_customer.cube(*groups).agg(
        *[(F.grouping(g) == 0).alias(f"by_{g}") for g in groups],
        F.sum("n").cast("long").alias("sales"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("quantity"),
        _revenue("total").alias("revenue"),
        F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("customers"))
    return cube.select(*[f"by_{g}" for g in groups], *groups, "sales", "quantity", "revenue", "customers")


# Other products listed for each product.
TOGETHER = 5
# Customers with the most products, whose pairs of products are never listed.
LISTED_APART = 10


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others that most of its customers also bought.

    Each pair of products is counted once, from the smaller id, and then read in
    both directions.
    """
    t = _star(spark, folder)
    bought = materialize(t["fact_sales"].where(F.col("customer_id") != 0).select("customer_id", "product_id").distinct(),
                         "bought")
    both = shared_customers(bought).select("customers", F.inline(F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))))
    top = top_k_per_group(both, ["product_id"], [F.col("customers").desc(), F.col("other_product_id")], TOGETHER,
                          salt_col="other_product_id")
    names = t["dim_product"].select(F.col("product_id").alias("other_product_id"), F.col("name").alias("other_name"))
    return top.join(names, "other_product_id", "left").select(
        "product_id", "rank", "other_product_id", "other_name", "customers")


def shared_customers(bought: DataFrame) -> DataFrame:
    """Pairs of products with their number of shared customers, each product's TOGETHER best pairs among them.

    ``bought`` has distinct (customer_id, product_id).  The pairs within one customer's
    products grow with the square of their number, so the LISTED_APART customers with
    the most products make none: each is a bit of a product's mask, and two masks tell
    how many of them two products share.  Products that share no other customer can only
    be among a product's best if they are so by masks alone, ties going to the smaller
    id; those are found by comparing the few different masks, not the products.
    """
    most = [r["customer_id"] for r in bought.groupBy("customer_id").count().orderBy(
        F.col("count").desc(), "customer_id").limit(LISTED_APART).collect()]
    apart = F.col("customer_id").isin(most)
    bit = F.coalesce(*[F.when(F.col("customer_id") == c, F.lit(1 << i)) for i, c in enumerate(most)], F.lit(0))
    masks = materialize(bought.where(apart).groupBy("product_id").agg(F.bit_or(bit).alias("mask")), "masks")

    # One more than wanted, since a product is found among its own best.
    first = top_k_per_group(masks, ["mask"], [F.col("product_id")], TOGETHER + 1, salt_col="product_id").select(
        F.col("product_id").alias("other_product_id"), F.col("mask").alias("other_mask"))
    common = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    near = top_k_per_group(
        masks.select("mask").distinct().crossJoin(first).withColumn("common", common).where(F.col("common") > 0),
        ["mask"], [F.col("common").desc(), F.col("other_product_id")], TOGETHER + 1, salt_col="other_product_id")
    by_mask = masks.join(near.select("mask", "other_product_id", "other_mask"), "mask").where(
        F.col("product_id") != F.col("other_product_id"))
    swapped = F.col("product_id") > F.col("other_product_id")
    by_mask = by_mask.select(
        F.least("product_id", "other_product_id").alias("product_id"),
        F.greatest("product_id", "other_product_id").alias("other_product_id"),
        F.when(swapped, F.col("other_mask")).otherwise(F.col("mask")).alias("mask"),
        F.when(swapped, F.col("mask")).otherwise(F.col("other_mask")).alias("other_mask"), F.lit(0).alias("n"))

    rest = bought.where(~apart).join(masks, "product_id", "left").select(
        "customer_id", "product_id", F.coalesce("mask", F.lit(0)).alias("mask"))
    other = rest.select("customer_id", F.col("product_id").alias("other_product_id"), F.col("mask").alias("other_mask"))
    pairs = rest.join(other, "customer_id").where(F.col("product_id") < F.col("other_product_id")).select(
        *by_mask.columns[:-1], F.lit(1).alias("n"))
    return pairs.unionByName(by_mask).groupBy("product_id", "other_product_id", "mask", "other_mask").agg(
        F.sum("n").alias("n")).select("product_id", "other_product_id", (F.col("n") + common).alias("customers"))
