"""Predictive and screening jobs over the star and the sales lines.

These jobs have no single correct output; each states its method here.  All
of them are plain aggregations and joins, so they scale with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import coerce_double, coerce_int
from ..functions.text import norm
from .ingest import keyed_lines
from .star import current_star

HORIZON_DAYS = 30
# A day so many days ago counts half as much as the last one.
HALF_LIFE_DAYS = 56


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast per product category for the 30 days after the last sale date.

    Method: seasonal weekday mean.  Each category's daily revenue (days without
    sales count as 0) over its whole history is averaged per weekday, recent
    days weighing more; a future day's forecast is its weekday's mean, and
    ``low``/``high`` are that mean minus/plus one standard deviation (floored
    at 0).  ``history_days`` is the number of days the mean is built on.
    """
    t = current_star(spark, folder).tables
    facts = (t["fact_sales"].join(t["dim_date"].select("date_id", "sale_date"), "date_id")
             .join(t["dim_product"].select("product_id", norm("category").alias("category")),
                   "product_id"))
    last = facts.agg(F.max("sale_date")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], "category string, forecast_date date, revenue double, low double, high double, "
                "history_days long")
    start = F.lit(facts.agg(F.min("sale_date")).first()[0])
    daily = (facts.groupBy("category", "sale_date").agg(F.sum("total_price").cast("double").alias("rev")))
    categories = facts.select("category").distinct()
    days = categories.select("category", F.explode(F.sequence(start, F.lit(last))).alias("sale_date"))
    filled = days.join(daily, ["category", "sale_date"], "left").fillna(0.0, ["rev"])
    weighted = filled.withColumn("w", F.pow(F.lit(0.5), F.datediff(F.lit(last), "sale_date") / HALF_LIFE_DAYS))
    mean = F.sum(F.col("w") * F.col("rev")) / F.sum("w")
    square = F.sum(F.col("w") * F.col("rev") * F.col("rev")) / F.sum("w")
    by_weekday = weighted.groupBy("category", F.dayofweek("sale_date").alias("dow")).agg(
        mean.alias("mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("sd"),
        F.count(F.lit(1)).alias("history_days"))
    future = categories.select("category", F.explode(F.sequence(
        F.date_add(F.lit(last), 1), F.date_add(F.lit(last), HORIZON_DAYS))).alias("forecast_date"))
    out = future.join(by_weekday, (future["category"] == by_weekday["category"])
                      & (F.dayofweek("forecast_date") == by_weekday["dow"]))
    return out.select(future["category"], "forecast_date", F.col("mean").alias("revenue"),
                      F.greatest(F.col("mean") - F.col("sd"), F.lit(0.0)).alias("low"),
                      (F.col("mean") + F.col("sd")).alias("high"), "history_days")


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that a known customer does not buy again, from purchase history in the star.

    Method: exponential inter-purchase model.  A customer's expected gap between
    purchases is the mean gap of its own dated purchases when it has at least
    two, else the median gap over all such customers.  The risk is
    1 - exp(-recency / expected_gap), where recency is the number of days
    from its last purchase to the last sale date of the star.
    """
    t = current_star(spark, folder).tables
    f = (t["fact_sales"].where((F.col("customer_id") != 0) & F.col("date_id").isNotNull())
         .join(t["dim_date"].select("date_id", "sale_date"), "date_id"))
    last = f.agg(F.max("sale_date")).first()[0]
    per = f.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"))
    per = per.withColumn("mean_gap_days", F.when(
        F.col("purchases") > 1,
        F.datediff("last_sale_date", "first_sale_date") / (F.col("purchases") - 1)))
    median_gap = per.agg(F.percentile_approx("mean_gap_days", 0.5)).first()[0] or 30.0
    expected = F.greatest(F.coalesce("mean_gap_days", F.lit(float(median_gap))), F.lit(1.0))
    recency = F.datediff(F.lit(last), "last_sale_date")
    return per.select(
        "customer_id", "purchases", "last_sale_date", recency.cast("int").alias("recency_days"),
        F.col("mean_gap_days").cast("double"),
        (F.lit(1.0) - F.exp(-recency / expected)).alias("churn_risk"))


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each kept line's price and total against its product's normal range.

    Method: robust z-scores.  Per product id, the median and the median
    absolute deviation (MAD) of the finite prices come from approximate
    percentiles (a bounded summary per product, so a hot product is cheap).
    ``price_z`` = |price - median| / (1.4826 MAD), 0 when price equals the
    median and MAD is 0.  ``total_ratio`` compares the sale total with price
    times quantity.  A line is flagged when price_z > 3.5, or the ratio is off
    by more than 1%, or a number is not finite.
    """
    kept = keyed_lines(spark, folder).where(F.col("status") == "kept")
    rows = kept.select("src_file", "row_no", "product_id",
                       coerce_double("product_price").alias("price"),
                       coerce_int("sale_quantity").alias("quantity"),
                       coerce_double("sale_total_price").alias("total"))
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))
    med = rows.where(finite).groupBy("product_id").agg(
        F.percentile_approx("price", 0.5, 1000).alias("median_price"))
    dev = (rows.where(finite).join(med, "product_id")
           .groupBy("product_id").agg(F.percentile_approx(
               F.abs(F.col("price") - F.col("median_price")), 0.5, 1000).alias("mad")))
    stats = med.join(dev, "product_id")
    j = rows.join(stats, "product_id", "left")
    spread = F.lit(1.4826) * F.col("mad")
    z = F.when(spread > 0, F.abs(F.col("price") - F.col("median_price")) / spread).when(
        F.col("price") == F.col("median_price"), F.lit(0.0))
    expected_total = F.col("price") * F.col("quantity")
    ratio = F.when(expected_total != 0, F.col("total") / expected_total)
    scored = j.select("src_file", "row_no", "product_id", "price", "quantity", "total",
                      "median_price", z.alias("price_z"), ratio.alias("total_ratio"))
    flagged = (F.coalesce(F.col("price_z") > 3.5, F.lit(True))
               | F.coalesce(F.abs(F.col("total_ratio") - 1) > 0.01, F.lit(False)))
    return scored.withColumn("is_anomaly", flagged)



