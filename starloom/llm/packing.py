"""Pack documents into training sequences of a fixed length with little padding.

Every document's ids are cut at multiples of the sequence length.  Whole pieces
fill a sequence each; the remainders are packed first-fit decreasing: longest
first, each into the earliest sequence with room.  A tournament tree over the
room left in the sequences finds that one in logarithmic time.  Remainders are
dealt at random into groups of bounded size that are packed independently, so
no task ever holds more than its groups, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import keyed_text, map_batches, slices
from .bpe import encoder_for

# Documents dealt to one group on average; a group leaves at most a few
# sequences partly filled, so larger groups waste less.
DOCUMENTS_PER_GROUP = 2048
# Sequences of one group are numbered below this.
GROUP_SPAN = 1 << 32


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each size, none of which exceeds ``capacity``."""
    order = np.argsort(-sizes, kind="stable")
    width = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * width)  # leaf = room in a bin, inner node = most room below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        node = 1
        while node < width:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - width, capacity - room[node]
        room[node] -= size
        while node > 1:
            node >>= 1
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def cut_pieces(documents: DataFrame, vocabulary: str, end_id: int, capacity: int,
               id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens and, if asked for, the ids themselves."""
    sent = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())
    end = np.array([end_id], "<u4").tobytes()

    def run(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(sent.value)
        docs, starts, lengths, sums, totals, pieces = [], [], [], [], [], []
        row = 0
        for part in slices(batch.column("text").to_pylist()):
            for ids in encoder.encode(part):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    docs.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(total)
                    if with_ids:
                        pieces.append(piece)
                row += 1
        found = {"id": batch.column("id").take(pa.array(docs, pa.int64())), "start": starts,
                 "length": lengths, "ids_crc32": sums, "doc_tokens": totals}
        return found | ({"ids": pieces} if with_ids else {})

    rows = keyed_text(documents, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
                       + (", ids binary" if with_ids else ""), run)


def pack(documents: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
         documents_per_group: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each one goes.

    Each document's ids, followed by ``end_id``, lie in exactly one piece each;
    the pieces of a sequence leave no gap from offset 0.  An empty or NULL text
    gives a piece with the end id alone.  Repeated rows are packed each.  An
    empty table gives no rows.
    """
    pieces = cut_pieces(documents, vocabulary, end_id, capacity, id_col, text_col, with_ids)
    groups = max(1, math.ceil(documents.count() / documents_per_group))
    # The deal depends on the piece alone, so a task that runs again deals alike.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "ids_crc32", "length"), F.lit(groups)))
    schema = T.StructType([*dealt.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["group"] * GROUP_SPAN + bins, offset=offsets)

    return dealt.groupBy("group").applyInPandas(fill, schema).drop("group")
