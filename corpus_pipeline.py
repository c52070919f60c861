"""From raw documents to packed training sequences.

The stages reject poor and toxic documents, keep one document of every group of
near-duplicates, remove secrets and pack what is left.  Each stage reads what the
one before kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_quality, packing, secret_scan, simhash, toxicity
from starloom.llm.batches import read_documents
from starloom.llm.queries import training_labels, vocabulary_path
from starloom.workspace import discard, write_table


def _recounted(documents: DataFrame) -> DataFrame:
    """``n_chars`` follows the text where a stage has changed it."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _recounted(line_quality.apply_rules(docs))


def keep_civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labels finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_sample(docs, training_labels(spark, sf_dir))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    copies = (simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
              .where(F.col("id") != F.col("component_id")).select(F.col("id").alias("doc_id")))
    return docs.join(copies, "doc_id", "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _recounted(secret_scan.redact(docs, secret_scan.fit(secret_scan.findings_for(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return packing.pack(docs, vocabulary_path(), with_ids=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", keep_civil_documents),
    ("near-duplicates", keep_one_of_each),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs, before = read_documents(spark, sf_dir), None
    for name, stage in STAGES:
        path = write_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
