"""The text operators applied to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, hard_negatives, line_quality, ngram_model, packing, page_text, passages, secret_scan, sharding, simhash,
               toxicity, vector_codes, vector_search)
from ..workspace import materialize
from .batches import read_documents

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    path = vocabulary_path()
    rows = bpe.decode(bpe.encode(read_documents(spark, folder), path), path)
    return rows.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return packing.pack(read_documents(spark, folder), vocabulary_path()).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group at two bits or fewer."""
    found = simhash.near_duplicates(read_documents(spark, folder), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's figures under the quality rules and whether it is kept."""
    return (line_quality.judge(read_documents(spark, folder)).withColumnRenamed("id", "doc_id")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.size("common_lines").alias("n_common_lines")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in the documents, with the forest's verdict."""
    documents = read_documents(spark, folder)
    forest = secret_scan.fit(secret_scan.findings_for(documents))
    return secret_scan.scan(documents, forest).withColumnRenamed("id", "doc_id")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scored = ngram_model.score(read_documents(spark, folder), ~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels of two thirds of the documents."""
    return read_documents(spark, folder, "labels").where(_fold(3) != 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; those of the held-out third were not learned from."""
    documents = read_documents(spark, folder)
    classifier = toxicity.fit(toxicity.labelled_sample(documents, training_labels(spark, folder)))
    scored = toxicity.score(documents, classifier)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 32 MB of text each."""
    found = sharding.assign_shards(read_documents(spark, folder), max_bytes=32 * 1024 * 1024)
    return found.select(F.col("id").alias("doc_id"), "shard", F.col("bytes").alias("n_bytes"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return vector_search.top_products(read_documents(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_documents(spark, folder, "pages")
    found = page_text.extract(pages, page_text.fit(pages))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    found = passages.remove_repeats(read_documents(spark, folder), length=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-byte code of every vector, its error, and the error of all vectors with the same label."""
    vectors = read_documents(spark, folder, "embeddings")
    books = vector_codes.fit(vectors, parts=16, entries=64, rounds=2)
    coded = materialize(vector_codes.encode(vectors, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.checksum(books)).alias("codebooks_sha256"))


def negatives_for_training(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh label is moved on, as if it were mistaken."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_documents(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
