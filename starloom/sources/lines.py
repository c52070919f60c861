"""Sales CSV lines as a DataFrame: one row per data line of a file.

The line table has ``src_file``, ``row_no`` (1-based position of the line in its
file) and the 45 business fields as text.  It comes either from Parquet files
holding already-split lines (:func:`read_line_table`) or from a folder of CSV
files (:mod:`starloom.sources.csv_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import BUSINESS_FIELDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_line_table(spark: SparkSession, folder: str, name: str = "sale_csv_rows") -> DataFrame:
    return read_table(spark, folder, name)


def is_matching_file(name_col) -> F.Column:
    """Case-sensitive glob MOCK_DATA*.csv on the bare file name."""
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    return c.startswith("MOCK_DATA") & c.endswith(".csv")


def matching_lines(lines: DataFrame, *others: str) -> DataFrame:
    """Lines of matching files with every business field as text, NULL read as '', and the columns ``others``.

    Repeated lines are kept.  A table without matching files gives no rows.
    """
    return (lines.where(is_matching_file("src_file"))
            .select("src_file", "row_no", *others,
                    *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in BUSINESS_FIELDS]))
