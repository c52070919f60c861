"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows are handed on in slices of about this many characters of text, so that
# a batch of very long documents does not fill a worker's memory.
SLICE_CHARS = 8_000_000
SLICE_BYTES = 4_000_000


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def keyed_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the id and the text (NULL read as empty), under the names ``id`` and ``text``."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(df: DataFrame, schema: T.StructType | str,
                function: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Run ``function`` on runs of rows; it returns the columns of ``schema`` by name.

    A run holds about SLICE_BYTES, so that a task's memory does not depend on
    how long the texts are.
    """
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
            for at in range(0, batch.num_rows, step):
                columns = function(batch.slice(at, step))
                yield pa.RecordBatch.from_arrays(
                    [_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def map_rows(df: DataFrame, schema: T.StructType | str, function: Callable[[dict], dict[str, object]]) -> DataFrame:
    """Run ``function`` on one row after the other, for rows so large that a task should hold one at a time."""
    fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = function(batch.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([_array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def _array(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, type=kind)


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in runs of about ``chars`` characters; no text is cut."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
