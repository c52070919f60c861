"""Quality rules: per-document word rules and cross-document line frequency.

Lines are normalised and hashed, and for every host (the documents' source) the
different documents that hold a line are counted.  Lines in more than a share of
the host's documents are boilerplate: menus, notices, licences, passages pasted
everywhere.  A document that keeps too little text once they are gone is depleted
and rejected.  Copies of one text count as one document, and so do near copies, so
a text is not taken for boilerplate because it was stored many times.

Near copies are told from pages around one menu by their words.  Of all short
passages of a document the smallest and the largest hash are kept; an edit rarely
changes both, while pages with text of their own mostly differ in both.  Pages with
next to no text of their own are told apart by the shared lines: they hold them all.

Everything is DataFrame functions.  A document's lines are shuffled as 64-bit
hashes, never as text, and are counted before the shuffle where a line is common.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize
from .batches import free_name

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules."""

    least_words: int = 20
    window_words: int = 8
    repeated_percent: int = 30
    # Different documents of one host that may hold the same line: this many, or this share if that is more.
    line_documents: int = 20
    line_share: float = 0.02
    # A document with at least this share of its characters in lines that few others hold is no near copy.
    own_share: float = 2 / 3
    # Share of a document's own distinct lines, by characters, that must remain.
    remaining_share: float = 0.3


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, SPACE_RUN, " ")))


def _line_hash(line: Column, host: Column) -> Column:
    return F.xxhash64(host, _normalised(line))


def _chars(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])


def measure(documents: DataFrame, rules: Rules, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document: the word rules' figures and its distinct lines as (hash, characters)."""
    text, host = F.coalesce(F.col(text_col), F.lit("")), F.col(host_col)
    span = rules.window_words
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, host_col, text_col).alias("row_key"),
        F.xxhash64(text).alias("text_key"), F.xxhash64(host).alias("host_key"), host.alias("host"), text.alias("text"),
        F.array_remove(F.split(text, SPACE_RUN), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    rows = rows.select(
        "id", "row_key", "text_key", "host_key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), "host", F.transform("words", lambda w: F.xxhash64(w)).alias("windows"))
    # Hashes of two neighbours give those of two words, then four, then eight; the last but one are the passages.
    rows = rows.withColumn("passages", F.col("windows"))
    width = 1
    while width < span:
        step = min(width, span - width)
        rows = rows.withColumn("passages", F.col("windows")).withColumn("windows", F.transform(
            "windows", lambda h, i: F.xxhash64(h, F.get("windows", i + step))))
        width += step
    rows = rows.withColumn("windows", F.slice("windows", F.lit(1), F.greatest(F.size("windows") - span + 1, F.lit(0))))
    # Only documents that repeat a window sort theirs to find where.
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    repeated = F.filter("sorted", lambda x, i: F.coalesce(x["h"] == F.get("sorted", i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get("sorted", i + 1)["h"], F.lit(False)))
    rows = rows.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # A repeated window adds the words up to the next one's start, at most its own length.
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(span), F.coalesce(F.get("starts", i + 1) - s, F.lit(span)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.select(
        "id", "row_key", "text_key", "host_key", F.array_min("passages").alias("low"), F.array_max("passages").alias("high"),
        "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.array_distinct(F.transform("lines", lambda line: F.struct(
            _line_hash(line, F.col("host")).alias("line"), F.length(_normalised(line)).alias("chars")))).alias("lines"))


def _copies(similar: DataFrame) -> DataFrame:
    """(high, copied, around_menu): the groups of documents with little text of their own.

    ``around_menu`` tells pages around one menu from edited copies of one text: a page
    holds every line that most of its group share, while an edit takes one of them away.
    """
    sizes = similar.groupBy("high").agg(F.min("low").alias("copied"), F.countDistinct("text_key").alias("texts"))
    lines = (similar.select("high", "text_key", F.explode("shared.line").alias("line")).groupBy("high", "line")
             .agg(F.countDistinct("text_key").alias("holders")).join(sizes, "high")
             .where(2 * F.col("holders") > F.col("texts")).groupBy("high").agg(F.collect_set("line").alias("menu")))
    # A group has no more such lines than twice what one of its documents holds.
    complete = similar.join(lines, "high").where(F.size(F.array_except("menu", "shared.line")) == 0)
    whole = complete.groupBy("high").agg(F.countDistinct("text_key").alias("whole"))
    return sizes.join(whole, "high", "left").select(
        "high", "copied", F.coalesce(2 * F.col("whole") > F.col("texts"), F.lit(False)).alias("around_menu"))


def _common_lines(measured: DataFrame, rules: Rules) -> DataFrame:
    """(row_key, lost): the boilerplate lines of every document that has any."""
    hosts = measured.groupBy("host_key").agg(F.countDistinct("text_key").alias("texts"))
    lines = measured.select("row_key", "text_key", "host_key", F.explode("lines").alias("l")).select(
        "row_key", "text_key", "host_key", "l.line", "l.chars")
    # Lines that may be common: near copies still count one by one here.
    frequent = (lines.groupBy("line").agg(F.countDistinct("text_key").alias("documents"), F.min("host_key").alias("host_key"))
                .where(F.col("documents") > rules.line_documents).join(hosts, "host_key")
                .withColumn("limit", F.greatest(F.lit(float(rules.line_documents)), rules.line_share * F.col("texts")))
                .where(F.col("documents") > F.col("limit")).select("line", "limit"))
    shared = (lines.select("row_key", "line", "chars").join(frequent, "line").groupBy("row_key")
              .agg(F.collect_set(F.struct("line", "chars", "limit")).alias("shared")))
    held = materialize(shared.join(measured.select(
        "row_key", "text_key", "low", "high", _chars("lines").alias("chars")), "row_key"), "shared-lines")
    own = F.col("chars") - _chars("shared") >= rules.own_share * F.col("chars")
    groups = _copies(held.where(~own))
    counted = held.join(groups, "high", "left").select(
        F.when(own | F.col("around_menu"), F.col("text_key")).otherwise(F.col("copied")).alias("text"),
        F.explode("shared").alias("l"))
    common = (counted.groupBy("l.line").agg(F.countDistinct("text").alias("documents"), F.min("l.limit").alias("limit"))
              .where(F.col("documents") > F.col("limit")).select("line"))
    return (held.select("row_key", F.explode("shared").alias("l")).select("row_key", "l.line", "l.chars").join(common, "line")
            .groupBy("row_key").agg(F.collect_set(F.struct("line", "chars")).alias("lost")))


def judge(documents: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """One row per document: id, row_key, the rules' figures, base_failed, common_lines and kept.

    ``common_lines`` holds the hashes of the document's lines above the limit.
    A NULL or empty text has no words and fails; a NULL host is a host of its
    own; repeated rows get equal verdicts.
    """
    measured = materialize(measure(documents, rules, id_col, text_col, host_col), "line-counts")
    lost = _common_lines(measured, rules)
    failed = (F.col("n_words") < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.repeated_percent * F.col("n_words"))
    none = F.array().cast("array<struct<line:bigint,chars:int>>")
    left = measured.join(lost, "row_key", "left").withColumn("lost", F.coalesce("lost", none))
    depleted = _chars("lines") - _chars("lost") < rules.remaining_share * _chars("lines")
    return left.select("id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), F.col("lost.line").alias("common_lines"),
                       (~failed & ~depleted).alias("kept"))


def apply_rules(documents: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source") -> DataFrame:
    """The kept documents with their common lines removed; other columns stay as they are."""
    key, gone = free_name(documents, "row_key"), free_name(documents, "common_lines")
    verdicts = (judge(documents, rules, id_col, text_col, host_col).where("kept")
                .select(F.col("row_key").alias(key), F.col("common_lines").alias(gone)).dropDuplicates([key]))
    text = F.when(F.size(gone) == 0, F.col(text_col)).otherwise(F.array_join(F.filter(
        F.split(text_col, "\n"),
        lambda line: ~F.array_contains(gone, _line_hash(line, F.col(host_col)))), "\n"))
    return (documents.withColumn(key, F.xxhash64(id_col, host_col, text_col)).join(verdicts, key)
            .withColumn(text_col, text).select(documents.columns))
