"""Distinct buyers over any range of days, from stored summaries instead of all sales.

A summary is a HyperLogLog sketch of the buyers of one day.  Sketches can be united, so
those of 2, 4, 8, ... days that start at a multiple of their length are stored too.  Any
range of days then consists of a few stored blocks: a year takes at most 16, not 365.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_us_date
from ..functions.text import norm
from ..workspace import new_folder
from .ingest import kept_lines, load_lines

# Blocks of up to 2^9 days; 2^14 registers keep the standard error below 1 %.
LEVELS, REGISTERS = 10, 14


def store_summaries(lines: DataFrame, target: str) -> DataFrame:
    """Write (level, block, buyers) for the lines' valid sale dates; ``block`` counts from 1970 in spans of 2^level days."""
    day = F.unix_date(parse_us_date("sale_date"))
    email = norm("customer_email")
    bought = kept_lines(lines).select(day.alias("block"), email.alias("email")).where("block is not null and email != ''")
    daily = bought.groupBy("block").agg(F.hll_sketch_agg("email", F.lit(REGISTERS)).alias("buyers"))
    daily.write.parquet(f"{target}/level=0")
    for level in range(1, LEVELS):
        finer = lines.sparkSession.read.parquet(f"{target}/level={level - 1}")
        (finer.groupBy(F.shiftright("block", 1).alias("block")).agg(F.hll_union_agg("buyers").alias("buyers"))
         .write.parquet(f"{target}/level={level}"))
    return lines.sparkSession.read.parquet(target)


def buyers_between(summaries: DataFrame, ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Add ``customers_est`` to ``ranges``: the distinct buyers from the date ``first`` to ``last``, both included.

    ``ranges`` holds each range once.  One without buyers gives 0.
    """
    begin, end = F.unix_date(first), F.unix_date(last) + 1
    blocks = []
    for level in range(LEVELS):
        size = 1 << level
        low, high = F.ceil(begin / size).cast("int"), F.floor(end / size).cast("int")
        # The largest blocks are taken in a row; of smaller ones, those that no larger one covers.
        if level == LEVELS - 1:
            blocks.append(F.when(low < high, F.transform(F.sequence(low, high - 1), lambda b: F.struct(
                F.lit(LEVELS - 1).alias("level"), b.alias("block")))))
            continue
        for block, odd in ((low, low), (high - 1, high)):
            blocks.append(F.when((low < high) & (F.pmod(odd, F.lit(2)) == 1), F.array(F.struct(
                F.lit(level).alias("level"), block.alias("block")))))
    needed = ranges.select(first, last, F.inline(F.flatten(F.array_compact(F.array(*blocks)))))
    found = needed.join(summaries, ["level", "block"]).groupBy(first, last).agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("customers_est"))
    return ranges.join(found, [first, last], "left").fillna(0.0, "customers_est")


def active_customers_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of the last 7, 30 and 365 days as of every sale date."""
    lines = load_lines(spark, folder)
    summaries = store_summaries(lines, new_folder(spark, "buyers"))
    dates = kept_lines(lines).select(parse_us_date("sale_date").alias("sale_date")).where("sale_date is not null").distinct()
    ranges = dates.select("sale_date", F.explode(F.array(*map(F.lit, (7, 30, 365)))).alias("days")).withColumn(
        "since", F.date_sub("sale_date", F.col("days") - 1))
    return buyers_between(summaries, ranges, "since", "sale_date").select("sale_date", "days", "customers_est")
