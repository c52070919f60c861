"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits: bit b is set if it is set in over half the hashes of
the document's word shingles.  Documents whose fingerprints differ in few bits
are linked, and linked documents form groups.

Candidates meet at anchors, the codewords of a covering code: the bits are split
into blocks of 23, and in each block every value lies within 3 bits of exactly
one word of the perfect Golay code.  Two fingerprints at distance d have a
midpoint within ceil(d/2) of both, so each fingerprint goes to the anchors that
cover its neighbourhood of that radius: all lie within covering radius plus
threshold, and every linked pair meets at one of them.  There are 2^36 anchors,
so unrelated fingerprints hardly ever meet.

Only distinct fingerprints are compared, so copies cost nothing.  Within an
anchor only as many links are kept as connect its fingerprints, never all pairs;
an anchor with very many fingerprints is split by midpoint instead.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components_of_edges
from ..workspace import materialize
from .batches import keyed_text, map_batches

BLOCK_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11+x^10+x^6+x^5+x^4+x^2+1 divides x^23-1
HASH_SEED = 42
# Fingerprints of one anchor that a task compares at once.
ANCHOR_LIMIT = 512
# Bits are counted over so many shingles at a time.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text: ASCII lower case, words between ASCII white space, repeats counted."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        words = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        words = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w, HASH_SEED) for w in words], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint): the 64 bits as a signed long; texts without a word have 0."""
    def run(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
        return {"id": batch.column("id"), "fingerprint": pa.array(np.array(found, "<u8").view("<i8"))}

    rows = keyed_text(documents, id_col, text_col)
    return map_batches(rows, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long", run)


def nearest_codewords() -> np.ndarray:
    """For each remainder of a 23-bit value, the at most 3 bits that lead to its codeword."""
    table = np.zeros(1 << CHECK_BITS, np.uint64)
    for size in range(4):
        for bits in combinations(range(BLOCK_BITS), size):
            error = sum(1 << b for b in bits)
            table[int(remainder(np.array([error], np.uint64))[0])] = error
    return table


def remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials after division by the generator."""
    values = values.copy()
    for bit in range(BLOCK_BITS - 1, CHECK_BITS - 1, -1):
        values ^= ((values >> np.uint64(bit)) & np.uint64(1)) * np.uint64(GENERATOR << (bit - CHECK_BITS))
    return values


def flips(radius: int) -> np.ndarray:
    """All 64-bit patterns with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for size in range(radius + 1)
                     for bits in combinations(range(64), size)], np.uint64)


def anchors(prints: np.ndarray, radius: int, errors: np.ndarray) -> np.ndarray:
    """Row by row, the anchors of every value within ``radius`` of a fingerprint (repeated ones too)."""
    near = prints[:, None] ^ flips(radius)[None, :]
    found = np.zeros_like(near)
    for shift in (0, BLOCK_BITS, 2 * BLOCK_BITS):
        block = (near >> np.uint64(shift)) & np.uint64((1 << BLOCK_BITS) - 1)
        word = block ^ errors[remainder(block)]
        found = (found << np.uint64(BLOCK_BITS - CHECK_BITS)) | (word >> np.uint64(CHECK_BITS))
    return found


def _spread(prints: DataFrame, key: str, make) -> DataFrame:
    """(key, fingerprint) for each distinct key that ``make`` gives a fingerprint."""
    def run(batch: pa.RecordBatch) -> dict:
        values = np.asarray(batch.column("fingerprint")).view("<u8")
        keys = np.sort(make(values), axis=1)
        new = np.ones(keys.shape, bool)
        new[:, 1:] = keys[:, 1:] != keys[:, :-1]
        rows = np.nonzero(new)[0]
        return {key: pa.array(keys[new].view("<i8")), "fingerprint": pa.array(values[rows].view("<i8"))}

    return map_batches(prints.select("fingerprint"), f"{key} long, fingerprint long", run)


def _connect(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of one anchor, the smallest that it reaches within the anchor."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    label = np.arange(len(values))
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def links(prints: DataFrame, max_bits: int, anchor_limit: int = ANCHOR_LIMIT) -> DataFrame:
    """(left, right): enough links between distinct fingerprints to connect every group."""
    radius = (max_bits + 1) // 2
    errors = nearest_codewords()
    met = _spread(prints, "anchor", lambda v: anchors(v, radius, errors))
    crowd = met.groupBy("anchor").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    crowd = materialize(met.join(crowd, "anchor"), "anchors")

    def compare(batch: pa.RecordBatch) -> dict:
        left, right = [], []
        for group in batch.column("group").to_pylist():
            values = np.sort(np.array(group, "<i8")).view("<u8")
            label = _connect(values, max_bits)
            moved = np.flatnonzero(label != np.arange(len(values)))
            left += values[moved].view("<i8").tolist()
            right += values[label[moved]].view("<i8").tolist()
        return {"left": left, "right": right}

    def compared(members: DataFrame, key: str) -> DataFrame:
        groups = members.groupBy(key).agg(F.collect_list("fingerprint").alias("group")).where(F.size("group") > 1)
        return map_batches(groups.select("group"), "left long, right long", compare)

    # Around a crowded anchor the values between two fingerprints serve as anchors
    # themselves; at most 65 fingerprints lie within one bit of a value.
    large = crowd.where(F.col("members") > anchor_limit).select("fingerprint").distinct()
    between = _spread(large, "middle", lambda v: v[:, None] ^ flips(radius)[None, :])
    return compared(crowd.where(F.col("members") <= anchor_limit), "anchor").unionByName(
        compared(between, "middle"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): component_id is the smallest id that links reach.

    Fingerprints at most ``max_bits`` apart are linked.  A NULL or empty text
    has fingerprint zero and is linked like any other.  Repeated rows stay.
    """
    found = materialize(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    groups = components_of_edges(links(found.select("fingerprint").distinct(), max_bits), "left", "right")
    rooted = (found.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    least = rooted.groupBy("component").agg(F.min("id").alias("component_id"))
    return rooted.join(least, "component").select("id", "fingerprint", "component_id")
