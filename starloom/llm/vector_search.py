"""Exact search for the largest inner products, with vectors in buckets by length.

Components are scaled to integers, so scores are exact.  Vectors are sorted by
length into buckets.  The bucket of the longest ones gives every query a first
threshold: the score of its k-th best so far.  A bucket whose longest vector
cannot reach the threshold is skipped.  In any other, threshold / (query length *
bucket length) is the cosine that a vector needs there.  Where it is low, only the
vectors' lengths are compared; where it is high, also the query's largest
coordinates, since a vector at a small angle has nearly the same ones.  What is
left is verified by its product.

Queries and buckets meet in blocks, so a task holds one of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize
from .batches import map_batches, map_rows
from .vectors import EXACT, products, usable, whole

BUCKET_VECTORS, BLOCK_QUERIES = 4096, 256
# From this cosine on, coordinates prune more than they cost; so many are compared.
COORDINATE_COSINE, COORDINATES = 0.5, 3
GROUP_FIELDS = "ids array<long>, width long, longest double, rows binary"


def scaled(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, asks, vector, length): components as whole numbers, without vectors that are not wholly finite."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where(usable(vector_col))
            .select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                    whole(vector_col, scale).alias("vector"))
            .where("id is not null").withColumn("length", length))


def grouped(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors of each partition in order, ``size`` in a row; shorter ones are filled up with zeros."""
    def run(batch: pa.RecordBatch) -> dict:
        out = {"ids": [], "width": [], "longest": [], "rows": []}
        ids, rows, lengths = (batch.column(n).to_pylist() for n in ("id", "vector", "length"))
        for at in range(0, len(ids), size):
            part = rows[at:at + size]
            table = np.zeros((len(part), max(1, *map(len, part))))
            for i, row in enumerate(part):
                table[i, :len(row)] = row
            for name, value in (("ids", ids[at:at + size]), ("width", table.shape[1]),
                                ("longest", max(lengths[at:at + size])), ("rows", table.tobytes())):
                out[name].append(value)
        return out

    return map_batches(vectors.select("id", "vector", "length"), GROUP_FIELDS, run)


def _named(groups: DataFrame, side: str) -> DataFrame:
    return groups.select(*[F.col(c).alias(f"{side}_{c}") for c in groups.columns])


def _table(row: dict, side: str, width: int) -> np.ndarray:
    own = np.frombuffer(row[f"{side}_rows"]).reshape(-1, row[f"{side}_width"])
    return np.pad(own, ((0, 0), (0, width - own.shape[1])))


def _best(row: dict, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score): the k best of one bucket for each query of one block."""
    width = max(row["q_width"], row["v_width"])
    queries, table = _table(row, "q", width), _table(row, "v", width)
    ids, lengths = np.array(row["v_ids"]), np.linalg.norm(table, axis=1)
    units = table / np.maximum(lengths, 1e-300)[:, None]
    found = []
    for query_id, query, least in zip(row["q_ids"], queries, row["thresholds"], strict=True):
        size = np.linalg.norm(query)
        kept = ids != query_id
        if least is not None and least > 0:
            need = least * (1 - 1e-9)
            kept &= lengths * size >= need
            if not kept.any():
                continue
            cosine = need / (size * lengths.max())
            if COORDINATE_COSINE <= cosine < 1:
                unit = query / size
                for c in np.argsort(-np.abs(unit))[:COORDINATES]:
                    reach = np.sqrt((1 - cosine ** 2) * (1 - min(1.0, unit[c] ** 2))) + 1e-9
                    # A vector at exactly the needed angle deviates most; a closer one less.
                    low, high = unit[c] * cosine - reach, unit[c] * cosine + reach
                    if unit[c] >= cosine:
                        high = 1 + 1e-9
                    if -unit[c] >= cosine:
                        low = -1 - 1e-9
                    kept &= (units[:, c] >= low) & (units[:, c] <= high)
        at = np.flatnonzero(kept)
        scores = products(table[at], query, size * lengths.max() < EXACT)
        if least is not None:
            at, scores = at[scores >= least], scores[scores >= least]
        order = np.lexsort((ids[at], -scores))[:k]
        found += zip([query_id] * len(order), ids[at][order].tolist(), scores[order].tolist(), strict=True)
    return found


def _search(pairs: DataFrame, k: int) -> DataFrame:
    def run(pair: dict) -> dict:
        found = _best(pair, k)
        return {n: [hit[i] for hit in found] for i, n in enumerate(("query_id", "vec_id", "score"))}

    return map_rows(pairs, "query_id long, vec_id long, score long", run)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest integer products of each query, ties to the smaller id.

    Candidates are all vectors whose id is not the query's own.  Vectors that are
    NULL or hold a NULL or non-finite component take no part, and missing
    components of shorter vectors count as zero.  A repeated row is a candidate as often
    as it occurs, while an id asks once, with its smallest vector.  An empty table gives
    an empty result, and columns other than the two named are ignored.
    """
    rows = materialize(scaled(vectors, is_query, scale, id_col, vector_col), "vectors")
    size = rows.count()
    parts = max(1, -(-size // BUCKET_VECTORS))
    buckets = materialize(_named(grouped(rows.repartitionByRange(parts, F.desc("length"), "id")
                                        .sortWithinPartitions(F.desc("length"), "id"), BUCKET_VECTORS), "v"), "buckets")
    queries = (rows.where("asks").groupBy("id").agg(F.min(F.struct("vector", "length")).alias("row"))
               .select("id", "row.vector", "row.length"))
    asked = materialize(_named(grouped(queries, BLOCK_QUERIES), "q"), "queries")
    longest = buckets.orderBy(F.desc("v_longest")).limit(1)
    nothing = F.transform("q_ids", lambda _: F.lit(None).cast("long"))
    first = _search(asked.crossJoin(longest).withColumn("thresholds", nothing), k)
    least = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("least"))
    # One entry per query of a block, so the map is as bounded as the block.
    known = (asked.select("q_ids", F.explode("q_ids").alias("query_id")).join(least, "query_id", "left")
             .groupBy("q_ids").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "least"))).alias("known")))
    ready = materialize(asked.join(known, "q_ids").withColumn(
        "thresholds", F.transform("q_ids", lambda q: F.element_at("known", q))).drop("known"), "thresholds")
    reachable = F.coalesce(F.array_min("thresholds") <= F.col("q_longest") * F.col("v_longest") * (1 + 1e-9), F.lit(True))
    pairs = ready.crossJoin(buckets).where(reachable | F.exists("thresholds", lambda t: t.isNull()))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_search(pairs, k).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
