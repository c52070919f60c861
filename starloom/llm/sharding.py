"""Deal documents into shards of limited size by extendible hashing.

Each document has a 64-bit hash, and a shard holds the hashes that begin with
its bits.  The directory starts at the depth where an even spread would half
fill the shards.  Shards that are too large, and only those, are split on one
more bit until every shard fits.

Rows that are equal in id and text have equal hashes and no bit divides them.
Such a shard is divided by the rows' rank instead.  A single document above the
limit gets a shard of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_rank
from ..workspace import materialize
from .batches import free_name

SHARD_BYTES = 256 * 1024 * 1024
HASH_BITS = 64


def _bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a hash as text of zeros and ones."""
    return F.left(F.lpad(F.conv(F.hex(key), 16, 2), HASH_BITS, "0"), F.lit(depth))


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, key, bytes, shard) for every row; a shard is named by its bits, and a divided one also by a part.

    ``bytes`` is the text's size in UTF-8; NULL and empty texts have none.  An
    empty table gives no rows.
    """
    rows = materialize(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")), "sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, 2 * total / max_bytes))))
    done, pending = [], rows
    while True:
        named = pending.withColumn("shard", _bits(F.col("key"), depth))
        sums = named.groupBy("shard").agg(F.sum("bytes").alias("held"), F.min("key").alias("low"), F.max("key").alias("high"))
        settled = (F.col("held") <= max_bytes) | (F.col("low") == F.col("high"))
        state = materialize(named.join(sums, "shard").withColumn("settled", settled), "shards")
        done.append(state.where("settled"))
        pending = state.where("not settled").select("id", "key", "bytes")
        if pending.isEmpty():
            break
        depth += 1
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    crowded = (F.col("held") > max_bytes) & (F.col("held") > F.col("bytes"))
    whole = placed.where(~crowded).select("id", "key", "bytes", "shard")
    equal = placed.where(crowded).select("id", "key", "bytes", "shard")
    if equal.isEmpty():
        return whole
    ranked = global_rank(equal, ["shard", "id"], "place")
    first = ranked.groupBy("shard").agg(F.min("place").alias("first"))
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("bytes")))
    part = F.floor((F.col("place") - F.col("first")) / per_shard)
    return whole.unionByName(ranked.join(first, "shard").select(
        "id", "key", "bytes", F.concat_ws("-", "shard", part.cast("string")).alias("shard")))


def write_shards(documents: DataFrame, folder: str, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the documents as one Parquet folder per shard, named ``shard=<bits>``.

    Rows that are equal in id and text go to the first part of their shard's
    name together with as many copies as were stored.
    """
    key = free_name(documents, "shard_key")
    shards = assign_shards(documents, max_bytes, id_col, text_col)
    copies = shards.groupBy(F.col("key").alias(key)).agg(F.min("shard").alias("shard"))
    (documents.drop("shard").withColumn(key, F.xxhash64(id_col, text_col)).join(copies, key).drop(key)
     .repartition("shard").write.partitionBy("shard").parquet(folder))
