"""The producer's work as Spark jobs: order lines, isolate bad files, assign keys, cleanse.

Flow over the line table:

1. keep lines of matching files (``MOCK_DATA*.csv``) and give each its global
   ingest position ``seq`` (file names in code-point order, then ``row_no``);
2. find each file's first line with an unparsable number: earlier lines are
   *kept*, that line is *bad*, later ones are *skipped* (the bad line still
   takes ids, because keys are assigned before numbers are converted);
3. assign the five entity ids over kept and bad lines, and date ids over kept
   lines, all in one key-assignment pass;
4. convert dates and numbers and shape the outgoing message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_text, parse_us_date
from ..functions.messages import encode_message
from ..functions.numbers import coerce_double, coerce_int, first_bad_field
from ..functions.text import composite_key, norm
from ..model import (BUSINESS_FIELDS, DATE_FIELDS, DOUBLE_FIELDS, INT_FIELDS, NUMBER_FIELDS)
from ..operators.keys import KeyAssignment, KeySpec, assign_keys
from ..operators.ordering import global_rank
from ..sources.lines import matching_lines, read_line_table
from ..workspace import materialize

ENTITY_ID_COLUMNS = {
    "customer": "customer_id",
    "seller": "seller_id",
    "product": "product_id",
    "store": "store_id",
    "supplier": "supplier_id",
}


def natural_keys() -> dict[str, F.Column]:
    """Normalised natural key of each entity dimension, as line expressions."""
    return {
        "customer": norm("customer_email"),
        "seller": norm("seller_email"),
        "product": composite_key("product_name", "product_brand", "product_category"),
        "store": composite_key("store_name", "store_city"),
        "supplier": norm("supplier_email"),
    }


def entity_key_specs() -> list[KeySpec]:
    return [KeySpec(d, F.col(f"nk_{d}"), d in ("customer", "seller", "supplier"), c)
            for d, c in ENTITY_ID_COLUMNS.items()]


def line_facts(matching: DataFrame, dimensions: list[str] | None = None, others: tuple[F.Column, ...] = ()) -> DataFrame:
    """The narrow per-line inputs of the producer's decisions.

    Only these columns are ordered, grouped and joined; the 45 wide text fields
    are joined back once at the end, if at all.  ``dimensions`` names the keys that are
    needed, by default all; ``others`` are further columns to carry.
    """
    return matching.select(
        "src_file", "row_no",
        first_bad_field(NUMBER_FIELDS).alias("line_bad_field"),
        *[k.alias(f"nk_{d}") for d, k in natural_keys().items()
          if dimensions is None or d in dimensions],
        iso_text(parse_us_date("sale_date")).alias("nk_date"), *others)


def ordered_lines(lines: DataFrame, dimensions: list[str] | None = None, others: tuple[F.Column, ...] = ()) -> DataFrame:
    """Matching lines' narrow facts with ``seq``, the 1-based global ingest position."""
    return global_rank(line_facts(matching_lines(lines), dimensions, others), ["src_file", "row_no"], "seq")


def with_line_status(ordered: DataFrame, known_bad: DataFrame | None = None) -> DataFrame:
    """Add ``status`` and ``bad_field`` from each line's first bad number field.

    A file's first line with a bad field is 'bad', earlier lines 'kept', later
    lines 'skipped'.  The per-file minimum is one row per file and is combined
    on the map side, so one huge file does not make one huge task; no global
    order of the lines is needed.  It is stored first: its size is then known when the
    join is planned, and the lines need not be moved to meet a short list of files.
    ``known_bad`` holds (src_file, row_no) of bad lines met before, where a file comes
    in several parts.
    """
    bad = ordered.where(F.col("line_bad_field").isNotNull()).select("src_file", "row_no")
    if known_bad is not None:
        bad = bad.unionByName(known_bad)
    first_bad = materialize(bad.groupBy("src_file").agg(F.min("row_no").alias("_bad_row")), "bad-lines")
    return _with_status(ordered.join(first_bad, "src_file", "left"))


def _with_status(joined: DataFrame) -> DataFrame:
    """``status`` and ``bad_field`` of lines that carry the number of their file's first bad line."""
    status = (F.when(F.col("_bad_row").isNull() | (F.col("row_no") < F.col("_bad_row")), "kept")
              .when(F.col("row_no") == F.col("_bad_row"), "bad")
              .otherwise("skipped"))
    return (joined.withColumn("status", status)
            .withColumn("bad_field", F.when(F.col("status") == "bad", F.col("line_bad_field")))
            .drop("line_bad_field", "_bad_row"))


# Room for the line numbers of one file in a line's place.
_ROW_BITS = 40


def numbered_files(lines: DataFrame) -> DataFrame:
    """The matching files in name order: ``src_file``, ``file_no`` and ``_bad_row``, the number of the first bad line."""
    bad_row = F.when(first_bad_field(NUMBER_FIELDS).isNotNull(), F.col("row_no"))
    files = matching_lines(lines).groupBy("src_file").agg(F.min(bad_row).alias("_bad_row"))
    # Stored, so that its size is known when lines are joined to it.
    return materialize(global_rank(files, ["src_file"], "file_no"), "files")


def placed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` with ``place``, ``status`` and ``bad_field``, found where they are read.

    ``place`` rises with the line order, as ``seq`` does, but has gaps: it is made of the
    file's number and the line's, so that no line has to move for it.  ``lines`` must
    have ``line_bad_field``; ``files`` comes from :func:`numbered_files`.
    """
    place = F.shiftleft(F.col("file_no").cast("long"), _ROW_BITS) + F.coalesce("row_no", F.lit(0))
    return _with_status(lines.join(files, "src_file").withColumn("place", place)).drop("file_no")


def kept_lines(lines: DataFrame) -> DataFrame:
    """The lines that are loaded, without positions and ids, which many reports do not need."""
    return with_line_status(matching_lines(lines).withColumn("line_bad_field", first_bad_field(NUMBER_FIELDS))).where(
        F.col("status") == "kept")


def assign_line_keys(status_lines: DataFrame, registry: DataFrame | None = None,
                     counters: DataFrame | None = None,
                     dimensions: list[str] | None = None, order: str = "seq",
                     line: str | None = None) -> KeyAssignment:
    """Entity ids over kept and bad lines and date ids over kept lines, in one pass.

    The result's ``lines`` are all matching lines with the five entity ids
    (NULL on skipped lines) and ``date_id`` (kept lines with a valid sale date),
    or only those of ``dimensions``.  ``order`` names the column that rises with the
    line order, and ``line`` the one that tells lines apart where ``order`` does not.
    """
    kept_date = F.when(F.col("status") == "kept", F.col("nk_date"))
    specs = entity_key_specs() + [KeySpec("date", kept_date, False, "date_id", few=True)]
    specs = [s for s in specs if dimensions is None or s.dimension in dimensions]
    return assign_keys(status_lines, order, specs, registry, counters,
                       eligible=F.col("status") != "skipped", line_col=line)


def line_keys(lines: DataFrame, registry: DataFrame | None = None,
              counters: DataFrame | None = None, dimensions: list[str] | None = None,
              others: tuple[F.Column, ...] = ()) -> KeyAssignment:
    """Order, isolate and key the raw line table; narrow result."""
    return assign_line_keys(with_line_status(ordered_lines(lines, dimensions, others)), registry, counters, dimensions)


def cleansed_columns() -> list[F.Column]:
    """Date and number conversions of the producer, as output columns."""
    cols = [iso_text(parse_us_date(src)).alias(dst) for src, dst in DATE_FIELDS]
    cols += [coerce_double(c).alias(c) for c in DOUBLE_FIELDS]
    cols += [coerce_int(c).alias(c) for c in INT_FIELDS]
    return cols


def enriched_messages(keyed_lines: DataFrame) -> DataFrame:
    """Kept lines as the producer publishes them.

    Every source field is unchanged except the seven numbers; the five ids and
    three ISO dates are added.  ``msg_key`` is the raw supplier e-mail bytes.
    """
    numeric = set(DOUBLE_FIELDS + INT_FIELDS)
    kept = keyed_lines.where(F.col("status") == "kept")
    text = [F.col(c) for c in BUSINESS_FIELDS if c not in numeric]
    return kept.select(
        "src_file", "row_no", "seq",
        F.encode(F.col("supplier_email"), "UTF-8").alias("msg_key"),
        *[F.col(c) for c in ENTITY_ID_COLUMNS.values()],
        *text, *cleansed_columns())


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder)


def keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching line, wide, with seq, status, bad_field, the five ids and date_id."""
    raw = load_lines(spark, folder)
    facts = line_keys(raw).lines.drop(*[c for c in line_facts_columns() if c.startswith("nk_")])
    return matching_lines(raw).join(facts, ["src_file", "row_no"])


def line_facts_columns() -> list[str]:
    return [f"nk_{d}" for d in natural_keys()] + ["nk_date"]


def published_records(keyed: DataFrame) -> DataFrame:
    """(key, value, seq) records of the kept lines, the message value as UTF-8 JSON."""
    numeric = set(DOUBLE_FIELDS + INT_FIELDS)
    text = [c for c in BUSINESS_FIELDS if c not in numeric]
    kept = keyed.where(F.col("status") == "kept")
    body = kept.select("seq", "supplier_email", *text, *ENTITY_ID_COLUMNS.values(),
                       *cleansed_columns())
    fields = text + list(ENTITY_ID_COLUMNS.values()) + [
        "sale_date_sql", "product_release_date_sql", "product_expiry_date_sql"] + \
        DOUBLE_FIELDS + INT_FIELDS
    return body.select(F.encode(F.coalesce("supplier_email", F.lit("")), "UTF-8").alias("key"),
                       encode_message(fields).alias("value"), "seq")
