"""Load-side transformations: decoded messages to dimension rows, checks and counts.

The functions that map decoded messages to dimension rows are shared by the
batch jobs here and by the streaming load in :mod:`starloom.streaming.load`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import cast_iso_date_or_fail
from ..functions.messages import decode_messages, with_validity
from ..functions.numbers import decimal_violates, to_decimal
from ..functions.text import composite_key, norm
from ..model import (CUSTOMER, DEFAULT_TEXT_LIMIT, DIMENSIONS, MAX_SERIAL_KEY,
                     MESSAGE_FIELD_NAMES, PRODUCT_DECIMALS, Dimension)
from ..operators.ordering import global_rank
from ..operators.sequence import with_previous
from ..operators.sketches import misra_gries_top
from ..sinks.merge import merge_into
from ..workspace import materialize
from ..sources.lines import read_table
from ..sources.topic import read_topic_table

# Arrival order of messages.
ARRIVAL = ["timestamp", "partition", "offset"]
# What decides which message wins: the line's position where messages carry one, else arrival.
WRITE_ORDER = ["position", *ARRIVAL]


def record_where() -> F.Column:
    return F.concat(F.lit("partition "), F.col("partition").cast("string"),
                    F.lit(" offset "), F.col("offset").cast("string"))


def message_attribute(dim: Dimension, stored: str, field: str) -> F.Column:
    """A stored dimension column computed from the decoded message field."""
    if dim.name == "product":
        if stored in ("price", "weight"):
            return to_decimal(field, 10, 2)
        if stored == "rating":
            return to_decimal(field, 3, 1)
        if stored in ("release_date", "expiry_date"):
            return cast_iso_date_or_fail(field, record_where())
    return F.col(field)


def dimension_rows(decoded: DataFrame, dim: Dimension, stamp: F.Column | None = None) -> DataFrame:
    """Rows a batch of decoded messages writes to ``dim``: id not NULL, mapped columns.

    Each row carries the columns of WRITE_ORDER and ``created_at`` (``stamp``,
    by default the record's own timestamp).
    """
    stamp = stamp if stamp is not None else F.col("timestamp")
    position = F.col("position") if "position" in decoded.columns else F.lit(None).cast("long")
    return decoded.where(F.col(dim.id_column).isNotNull()).select(
        dim.id_column,
        *[message_attribute(dim, stored, field).alias(stored) for stored, field in dim.attributes],
        position.alias("position"), *ARRIVAL, stamp.alias("created_at"))



def violating_writes(decoded: DataFrame) -> DataFrame:
    """Each value written to the five dimensions that the star's column types reject.

    One row per message (partition, offset) and column.  All checks of all five
    tables are evaluated in one pass over the messages.
    """
    checks = []
    for dim in DIMENSIONS:
        written = F.col(dim.id_column).isNotNull()

        def found(column: str, problem: str, bad: F.Column, dim=dim, written=written) -> F.Column:
            return F.when(written & bad, F.struct(
                F.lit(dim.table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(dim.id_column).alias("id"), F.lit(problem).alias("problem")))

        for stored, field in dim.attributes:
            if dim.name == "product" and stored in PRODUCT_DECIMALS:
                p, sc = PRODUCT_DECIMALS[stored]
                checks.append(found(stored, "decimal", decimal_violates(field, p, sc)))
            elif dict(_text_columns(dim)).get(stored):
                limit = dim.text_limits.get(stored, DEFAULT_TEXT_LIMIT)
                checks.append(found(stored, "length", F.char_length(field) > limit))
        checks.append(found(dim.id_column, "key_range", F.col(dim.id_column) > MAX_SERIAL_KEY))
    hits = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return decoded.select("partition", "offset", F.inline(hits))


def constraint_violations(decoded: DataFrame) -> DataFrame:
    """The distinct (table_name, column_name, id, problem) of :func:`violating_writes`."""
    return violating_writes(decoded).drop("partition", "offset").distinct()


def _text_columns(dim: Dimension) -> list[tuple[str, bool]]:
    non_text = {"age", "price", "weight", "rating", "reviews", "release_date", "expiry_date"}
    return [(stored, stored not in non_text) for stored, _ in dim.attributes]


def load_messages(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(read_topic_table(spark, folder))


def json_decode_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages of the topic decoded into the 50 declared typed fields."""
    return load_messages(spark, folder).select("partition", "offset", *MESSAGE_FIELD_NAMES)


def message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, valid messages and skipped (malformed) messages of the topic."""
    flagged = with_validity(read_topic_table(spark, folder))
    return flagged.agg(F.count(F.lit(1)).alias("records"),
                       F.sum(F.col("_valid").cast("long")).alias("valid"),
                       F.sum((~F.col("_valid")).cast("long")).alias("skipped"))


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Message price and weight as DECIMAL(10,2), rating as DECIMAL(3,1)."""
    m = load_messages(spark, folder).where(F.col("product_id").isNotNull())
    return m.select("partition", "offset",
                    to_decimal("product_price", 10, 2).alias("price"),
                    to_decimal("product_weight", 10, 2).alias("weight"),
                    to_decimal("product_rating", 3, 1).alias("rating"))


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    """Message ISO dates as DATE; invalid text fails the job naming the record."""
    m = load_messages(spark, folder)
    where = record_where()
    return m.select("partition", "offset",
                    cast_iso_date_or_fail("product_release_date_sql", where).alias("release_date"),
                    cast_iso_date_or_fail("product_expiry_date_sql", where).alias("expiry_date"),
                    cast_iso_date_or_fail("sale_date_sql", where).alias("sale_date"))


def key_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension: valid messages in, and those with a non-NULL id passed on."""
    m = load_messages(spark, folder)
    aggs = [F.count(F.lit(1)).alias("messages_in")]
    aggs += [F.count(d.id_column).alias(d.table) for d in DIMENSIONS]
    totals = m.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(d.table).alias("table_name"), F.col("messages_in"),
                 F.col(d.table).alias("messages_passed")) for d in DIMENSIONS])))


def column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every (table, column, id) whose written value the star's column types reject."""
    return constraint_violations(load_messages(spark, folder))


def jdbc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer dimension after upserting the latest customers from the topic.

    The incoming rows are staged (written once to the shared folder), then
    merged into the stored rows in one set-based statement
    (:func:`starloom.sinks.merge.merge_into`); against a database the same
    staging and merge run through :func:`starloom.sinks.jdbc.upsert_jdbc`.
    """
    prior = read_table(spark, folder, "customer_dim_prior")
    incoming = latest_dimension_with_first_seen(load_messages(spark, folder), CUSTOMER)
    staged = materialize(incoming, "staging")
    return merge_into(prior, staged, CUSTOMER.id_column, [a for a, _ in CUSTOMER.attributes])


def latest_dimension_with_first_seen(decoded: DataFrame, dim: Dimension) -> DataFrame:
    """Last-write-wins rows of ``dim`` plus ``created_at``, the first message time per id."""
    rows = dimension_rows(decoded, dim)
    cols = [a for a, _ in dim.attributes]
    last = rows.groupBy(dim.id_column).agg(
        F.max_by(F.struct(*cols), F.struct(*ARRIVAL)).alias("_last"),
        F.min("created_at").alias("created_at"))
    return last.select(dim.id_column, *[F.col(f"_last.{c}").alias(c) for c in cols], "created_at")


def heavy_hitter_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier keys on at least 1% of all records, with counts, in one bounded pass.

    Each task keeps a Misra-Gries summary of at most ``k`` counters over its
    records; the summaries are merged pairwise, which keeps the error bound,
    and a key of true count c is reported with an estimate in [c - N/k, c].
    With k = 1000 the error is at most 0.001 N, and every key at or above
    0.01 N survives with an estimate above 0.009 N.  Keys whose estimate is
    below 0.0075 N are dropped, so no key below 0.005 N is reported.
    """
    records = read_topic_table(spark, folder)
    keys = records.select(norm(F.col("key").cast("string")).alias("k"))
    return misra_gries_top(keys, "k", capacity=1000, min_share=0.0075).select(
        F.col("k").alias("supplier_key"), F.col("est").alias("est_count"))


def key_registry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """A lost key registry rebuilt from the ids that messages carry, with its contradictions.

    ``ids_seen`` above 1 means that one key had several ids, ``keys_on_id``
    above 1 that several keys had the returned id.  Messages are first reduced to
    the distinct (key, id) pairs, so a frequent key costs no more than a rare one.
    """
    pairs = [F.struct(F.lit(d.name).alias("dimension"),
                      (norm(d.natural_key[0]) if d.blank_is_zero else composite_key(*d.natural_key))
                      .alias("natural_key"),
                      F.col(d.id_column).alias("id"), F.lit(d.blank_is_zero).alias("by_email"))
             for d in DIMENSIONS]
    seen = (load_messages(spark, folder).select(*ARRIVAL, F.inline(F.array(*pairs)))
            .where(F.col("id").isNotNull() & ~(F.col("by_email") & (F.col("natural_key") == ""))))
    distinct = materialize(seen.groupBy("dimension", "natural_key", "id").agg(
        F.max(F.struct(*ARRIVAL)).alias("last")), "key_pairs")
    per_key = distinct.groupBy("dimension", "natural_key").agg(
        F.max_by("id", "last").alias("id"), F.count(F.lit(1)).alias("ids_seen"))
    per_id = distinct.groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("keys_on_id"))
    return per_key.join(per_id, ["dimension", "id"]).select(
        "dimension", "natural_key", "id", "ids_seen", "keys_on_id")


def customer_versions(messages: DataFrame) -> DataFrame:
    """Every version of each customer, with its number and the arrival (ARRIVAL) of its first message.

    A message starts a version when an attribute differs from the customer's
    previous message.  Versions are numbered by their rank over all customers,
    so a customer with very many messages is not one task's work.
    """
    attributes = [a for a, _ in CUSTOMER.attributes]
    rows = dimension_rows(messages, CUSTOMER).drop("created_at", "position")
    differs = ~F.col("_has_prev")
    for a in attributes:
        differs = differs | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = with_previous(rows, "customer_id", ARRIVAL, attributes).where(differs)
    ranked = global_rank(starts.select("customer_id", *attributes, *ARRIVAL), ["customer_id", *ARRIVAL], "place")
    first = ranked.groupBy("customer_id").agg(F.min("place").alias("first"))
    following = ranked.select("customer_id", (F.col("place") - 1).alias("place"),
                              F.col("timestamp").alias("valid_to"))
    return (ranked.join(first, "customer_id").join(following, ["customer_id", "place"], "left")
            .select("customer_id", (F.col("place") - F.col("first") + 1).alias("version"), *attributes, *ARRIVAL, "valid_to"))


def customer_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer with the time it was valid."""
    attributes = [a for a, _ in CUSTOMER.attributes]
    return customer_versions(load_messages(spark, folder)).select(
        "customer_id", "version", *attributes, F.col("timestamp").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))
