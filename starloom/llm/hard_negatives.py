"""Hard negatives for contrastive training, found with the threshold algorithm.

For an anchor and one of its nearest vectors of the same label (a positive), the hard
negatives are the nearest vectors of other labels whose score lies in a window below
the positive's.  Scores are inner products of whole numbers.

Candidates lie in blocks, each with one sorted list of its vectors for every
dimension.  An anchor reads all lists at once, from the top where its own component is
positive and from the bottom where it is negative, and scores every vector that it
meets.  No other vector can score more than the last components read would together.
Once that threshold is below the k-th best score of each window, or below the window,
the rest of the block is left unread.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize
from .batches import map_batches, map_rows
from .vectors import matrix, products, usable, whole

BLOCK_VECTORS, BLOCK_ANCHORS = 4096, 128
# List entries read before the threshold is first compared; doubled each time.
FIRST_READ = 32
BLOCK = "ids array<long>, labels array<string>, first string, last string, width int, rows binary, lists binary"
HITS = "anchor_id long, place int, positive_id long, positive_score long, vec_id long, score long"


class Lists:
    """The vectors of one block, and for every dimension their order by that component."""

    def __init__(self, table: np.ndarray, lists: np.ndarray | None = None):
        self.table = table
        self.lists = np.argsort(table, axis=0, kind="stable").astype(np.uint16) if lists is None else lists

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[np.ndarray]:
        """For each window (lowest, highest score), its allowed vectors down to the k-th best, with all their scores.

        Returns positions and leaves the scores in ``self.scores``; vectors that were not
        reached are in no window's first k.
        """
        count, dimensions = self.table.shape
        met, self.scores = np.zeros(count, bool), np.zeros(count, np.int64)
        read, step, columns, rising = 0, FIRST_READ, np.arange(dimensions), anchor > 0
        while read < count:
            end = min(read + step, count)
            near = np.where(rising, self.lists[count - end:count - read][::-1], self.lists[read:end])
            fresh = np.zeros(count, bool)
            fresh[near] = True
            fresh &= ~met
            self.scores[fresh] = products(self.table[fresh], anchor)
            met |= fresh
            reach = anchor * self.table[near[-1], columns]
            # Sums of very large numbers are rounded, so the threshold is taken a little higher.
            threshold = reach.sum() + np.abs(reach).sum() * 1e-12
            found = met & allowed
            above = self.scores[found & (self.scores > threshold)]
            if all(threshold < low or np.count_nonzero((above >= low) & (above <= high)) >= k for low, high in windows):
                break
            read, step = end, step * 2
        found = met & allowed
        return [np.flatnonzero(found & (self.scores >= low) & (self.scores <= high)) for low, high in windows]


def _blocks(rows: DataFrame, size: int, spread: int, others: str = "") -> DataFrame:
    """(id, label, vector) rows in order of their labels, ``size`` in a row, with lists of the columns ``others``."""
    held = [name.split()[0] for name in others.split(", ") if name]

    def run(batch: pa.RecordBatch) -> dict:
        out = {n: [] for n in ("ids", "labels", "first", "last", "width", "rows", "lists", *held)}
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            vectors, labels = part.column("vector"), part.column("label").to_pylist()
            table = matrix(vectors, max(1, *vectors.value_lengths().to_pylist()))
            for name, value in {"ids": part.column("id").to_pylist(), "labels": labels, "first": labels[0], "last": labels[-1],
                                "width": table.shape[1], "rows": table.tobytes(), "lists": Lists(table).lists.tobytes(),
                                **{n: part.column(n).to_pylist() for n in held}}.items():
                out[name].append(value)
        return out

    ordered = rows.repartitionByRange(spread, "label", "id").sortWithinPartitions("label", "id")
    return materialize(map_batches(ordered, BLOCK + (", " + others if others else ""), run), "blocks")


def _pairs(anchors: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """Blocks of anchors with those of candidates, where labels can be equal or, otherwise, can differ."""
    a = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "lists"])
    meet = (F.col("a_first") <= F.col("last")) & (F.col("first") <= F.col("a_last"))
    one = (F.col("a_first") == F.col("a_last")) & (F.col("first") == F.col("last")) & (F.col("first") == F.col("a_first"))
    return a.join(blocks, meet if same_label else ~one)


def _search(pairs: DataFrame, k: int, same_label: bool, windows: Callable[[dict, int], list[tuple]]) -> DataFrame:
    """The first k rows of each window; ``windows`` gives an anchor's (place, id, score, lowest, highest)."""
    def run(pair: dict) -> dict:
        width = max(pair["width"], pair["a_width"])
        table, anchors = (np.pad(own, ((0, 0), (0, width - own.shape[1]))) for own in (
            np.frombuffer(pair[f"{side}rows"]).reshape(len(pair[f"{side}ids"]), pair[f"{side}width"]) for side in ("", "a_")))
        ids, labels = np.array(pair["ids"]), np.array(pair["labels"])
        lists = np.frombuffer(pair["lists"], np.uint16).reshape(len(ids), pair["width"])
        # Where all candidates are zero, any order is sorted.
        block = Lists(table, np.pad(lists, ((0, 0), (0, width - lists.shape[1])), "edge"))
        found = {n.split()[0]: [] for n in HITS.split(", ")}
        for i, (anchor_id, anchor) in enumerate(zip(pair["a_ids"], anchors, strict=True)):
            asked = windows(pair, i)
            allowed = ((labels == pair["a_labels"][i]) == same_label) & (ids != anchor_id)
            if not asked or not allowed.any():
                continue
            for (place, positive, score, _, _), at in zip(
                    asked, block.best(anchor, allowed, [w[3:] for w in asked], k), strict=True):
                at = at[np.lexsort((ids[at], ~block.scores[at]))][:k]  # ~x falls as x rises
                for name, values in (("anchor_id", [anchor_id] * len(at)), ("place", [place] * len(at)),
                                     ("positive_id", [positive] * len(at)), ("positive_score", [score] * len(at)),
                                     ("vec_id", ids[at].tolist()), ("score", block.scores[at].tolist())):
                    found[name] += values
        return found

    place = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return map_rows(pairs, HITS, run).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
         high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A negative scores between ``low_percent`` and ``high_percent`` of the positive; the
    first ``negatives`` of them are returned, equal scores by id.  Rows with a NULL id,
    label or vector, or with a NULL or non-finite component, take no part, and missing
    components of shorter vectors count as zero.  A repeated row is a candidate as often
    as it occurs; as an anchor, an id asks once, with its smallest label and vector.
    Scores beyond 64 bits count as the largest or smallest such number.
    """
    rows = materialize(
        vectors.where(usable(vector_col) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                whole(vector_col, scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")), "vectors")
    anchors = (rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", "row.vector"))
    size, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    spread = max(1, -(-asking // BLOCK_ANCHORS))
    blocks = _blocks(rows.drop("asks"), BLOCK_VECTORS, max(1, -(-size // BLOCK_VECTORS)))
    everything = -2 ** 63, 2 ** 63 - 1
    nearest = _search(_pairs(_blocks(anchors, BLOCK_ANCHORS, spread), blocks, True), positives, True,
                      lambda pair, i: [(0, None, None, *everything)])
    known = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("known"))
    asked = anchors.join(known, anchors["id"] == known["anchor_id"]).select(
        "id", "label", "vector", F.col("known.vec_id").alias("positive_ids"), F.col("known.score").alias("positive_scores"))

    def below(pair: dict, i: int) -> list[tuple]:
        windows = [(place, found, score, -(-low_percent * score // 100), high_percent * score // 100) for place, (found, score)
                   in enumerate(zip(pair["a_positive_ids"][i], pair["a_positive_scores"][i], strict=True), 1)]
        return [w for w in windows if w[3] <= w[4]]

    asked = _blocks(asked, BLOCK_ANCHORS, spread, "positive_ids array<array<long>>, positive_scores array<array<long>>")
    return _search(_pairs(asked, blocks, False), negatives, False, below).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
