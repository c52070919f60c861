"""Score texts with a bigram language model kept as a trie in Elias-Fano form.

Counts cover all training documents and grow with them, so no task and no
broadcast ever holds the whole model.  Documents are turned into blocks: a block
has a sorted table of its distinct words and its texts as numbers into it.  The
model is cut into shards by hash, and each block asks every shard once for what
its own words and word pairs need:

1. counts: a shard adds up the blocks' counts of its words and answers with the
   totals;
2. pairs: a shard adds up the pairs' counts and builds its part of the trie,
   whose levels are the contexts and, below each context, its successors with
   quantised probabilities.  It answers with one byte for each pair.

A frequent context's successors are dealt over several shards.  Both levels are
monotone number sequences in Elias-Fano form (low bits plain, high bits unary) in
a memory-mapped file, and a pair is found by successor search within its context.

The probability of a word after a context is
``(c(context, word) + m * P(word)) / (c(context) + m)``, where P(word) is the
smoothed share of the word and m grows with the context's count.  Unseen words share the mass
that words seen once had in training.
"""

from __future__ import annotations

import math
import mmap
import tempfile
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..workspace import discard, write_table
from .batches import map_rows

# Tokens of a block, and distinct words or pairs that a shard gets on average.
BLOCK_TOKENS, SHARD_ENTRIES = 1_000_000, 1_500_000
# A context seen n times has about n ** GROWTH different successors, and so many
# counts, times MASS, go to the words' own shares.
MASS, GROWTH = 2.0, 0.85
# Successors of one context go to at most so many shards.
CONTEXT_PARTS = 16
# A pair's probability is stored as one byte: steps of this size in log10 up from
# that of a pair seen once; 255 means "not seen".
STEP, UNSEEN = 0.05, 255
END = 0  # hash of the end token; also the context of the first word

BLOCK_FIELDS = "block long, ids array<long>, sizes binary, training binary, words binary, counts binary, n_tokens long, tokens binary"


class EliasFano:
    """A non-decreasing sequence of integers in compact form, laid out in one buffer."""

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, int(math.log2(max(top / max(n, 1), 1))))
        low = values & np.uint64((1 << low_bits) - 1)
        width = (low_bits + 7) // 8
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        head = np.array([n, low_bits, len(high)], "<u8").tobytes()
        low_bytes = low.astype("<u8").view(np.uint8).reshape(n, 8)[:, :width].tobytes()
        return head + low_bytes + np.packbits(high).tobytes()

    @staticmethod
    def unpack(buffer) -> tuple[np.ndarray, int]:
        """The sequence and the number of bytes it took."""
        n, low_bits, bits = np.frombuffer(buffer, "<u8", 3).astype(int)
        width = (low_bits + 7) // 8
        low = np.zeros((n, 8), np.uint8)
        low[:, :width] = np.frombuffer(buffer, np.uint8, n * width, 24).reshape(n, width)
        packed = np.frombuffer(buffer, np.uint8, (bits + 7) // 8, 24 + n * width)
        ones = np.flatnonzero(np.unpackbits(packed, count=bits))
        values = ((ones - np.arange(n)).astype(np.uint64) << np.uint64(low_bits)) | low.view("<u8").ravel()
        return values, 24 + n * width + len(packed)


class Trie:
    """Contexts, the place where each one's successors start, and successors with probabilities."""

    def __init__(self, contexts: np.ndarray, starts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        # Successors are stored on top of their context's rank, which makes the level monotone.
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(starts).astype(np.int64))
        self.file = tempfile.TemporaryFile()
        for level in (contexts, starts.astype(np.uint64), rank << np.uint64(32) | successors):
            self.file.write(EliasFano.pack(level))
        self.file.write(codes.tobytes())
        self.file.flush()
        self.map = mmap.mmap(self.file.fileno(), 0, access=mmap.ACCESS_READ)
        view, at, levels = memoryview(self.map), 0, []
        for _ in range(3):
            values, used = EliasFano.unpack(view[at:])
            levels.append(values)
            at += used
        self.contexts, self.starts, self.successors = levels
        self.codes = np.frombuffer(view, np.uint8, len(self.successors), at)

    def find(self, contexts: np.ndarray, degrees: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The code of each pair; ``degrees`` says how many successors belong to each context."""
        rank = np.searchsorted(self.contexts, contexts).astype(np.uint64)
        wanted = np.repeat(rank, degrees) << np.uint64(32) | successors
        return self.codes[np.searchsorted(self.successors, wanted)]

    def close(self) -> None:
        self.codes = None
        self.file.close()


def own_mass(totals: np.ndarray) -> np.ndarray:
    """Counts that smoothing adds to contexts seen ``totals`` times."""
    return MASS * (totals + 1.0) ** GROWTH


def _block(number: int, ids: list, texts: list[list[bytes]], training: list[bool]) -> dict:
    place = defaultdict(count().__next__)
    tokens = [np.fromiter(map(place.__getitem__, words), np.int64, len(words)) for words in texts]
    # Token 0 ends a text; hash 0 belongs to it alone.
    keys = np.array([0] + [max(1, xxhash.xxh64_intdigest(w)) for w in place], np.uint64)
    keys, new = np.unique(keys, return_inverse=True)
    flat = np.concatenate([np.append(new[1:][t] if len(t) else t, 0) for t in tokens]).astype("<u4")
    sizes = np.array([len(t) + 1 for t in tokens], "<u4")
    counted = np.repeat(np.array(training, bool), sizes)
    counts = np.bincount(flat[counted], minlength=len(keys)).astype("<u4")
    return {"block": number, "ids": ids, "sizes": sizes.tobytes(),
            "training": np.array(training, np.uint8).tobytes(), "words": keys.astype("<u8").tobytes(),
            "counts": counts.tobytes(), "n_tokens": len(flat),
            "tokens": pa.compress(flat.tobytes(), codec="zstd", asbytes=True)}


def _tokens(row: dict) -> np.ndarray:
    raw = pa.decompress(row["tokens"], 4 * row["n_tokens"], codec="zstd")
    return np.frombuffer(raw, "<u4").astype(np.int64)


def blocks(documents: DataFrame, id_col: str, text_col: str, training: Column) -> DataFrame:
    """The documents as blocks; a block's number names its partition and place."""
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                            F.coalesce(training, F.lit(False)).alias("training"))
    schema = to_arrow_schema(T.StructType.fromDDL(BLOCK_FIELDS))

    def run(batches):
        part, made = TaskContext.get().partitionId() << 32, 0
        ids, texts, train, size = [], [], [], 0

        def finish():
            nonlocal ids, texts, train, size, made
            row = _block(part + made, ids, texts, train)
            ids, texts, train, size, made = [], [], [], 0, made + 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for i, text, known in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("training").to_pylist(), strict=True):
                words = text.as_py().encode().lower().split()
                ids.append(i)
                texts.append(words)
                train.append(known)
                size += len(words) + 1
                if size >= BLOCK_TOKENS:
                    yield finish()
        if ids:
            yield finish()

    return rows.mapInArrow(run, BLOCK_FIELDS)


def _ranges(keys: np.ndarray, shards: int) -> list[int]:
    """Where each shard's range starts and ends in sorted 64-bit keys."""
    edges = [(s << 64) // shards for s in range(1, shards)]
    return [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]


def _word_requests(stored: DataFrame, shards: int) -> DataFrame:
    def run(row: dict) -> dict:
        keys, counts = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["counts"], "<u4")
        cut = _ranges(keys, shards)
        own = [(s, slice(cut[s], cut[s + 1])) for s in range(shards) if cut[s] < cut[s + 1]]
        return {"shard": [s for s, _ in own], "block": [row["block"]] * len(own),
                "words": [keys[at].tobytes() for _, at in own], "counts": [counts[at].tobytes() for _, at in own]}

    return map_rows(stored.select("block", "words", "counts"), "shard int, block long, words binary, counts binary", run)


def _count_words(group: pd.DataFrame) -> pd.DataFrame:
    """Total count of every word that the blocks ask for, and the shard's own figures."""
    keys = [np.frombuffer(k, "<u8") for k in group["words"]]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in group["counts"]]).astype(np.int64)
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(where, counts, len(distinct)).astype("<i8")
    answers = np.split(totals[where], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(group)) == 0
    return pd.DataFrame({"block": group["block"], "shard": group["shard"], "answer": [a.tobytes() for a in answers],
                         "tokens": totals.sum() * first, "known": (totals > 0).sum() * first, "once": (totals == 1).sum() * first})


def _answers(replies: DataFrame, name: str) -> DataFrame:
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "answer"))).alias(name))


def _joined(answers: list[dict], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(a["answer"] for a in answers), kind)


def _pairs(row: dict, shards: int) -> tuple[np.ndarray, ...]:
    """A block's distinct pairs in shard order: shard, context hash, successor code, training count.

    The last two items are each token's context and the place of its pair.
    """
    tokens, keys = _tokens(row), np.frombuffer(row["words"], "<u8")
    context = np.append(0, tokens[:-1])  # the end of the text before is the context of a first word
    pairs, where = np.unique(context * len(keys) + tokens, return_inverse=True)
    known = np.repeat(np.frombuffer(row["training"], np.uint8).astype(bool), np.frombuffer(row["sizes"], "<u4"))
    counts = np.bincount(where[known], minlength=len(pairs))
    left, right = np.divmod(pairs, len(keys))
    code = keys[right] >> np.uint64(32)
    shard = (((keys[left] >> np.uint64(8)) + (code % np.uint64(CONTEXT_PARTS))) % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((code, keys[left], shard))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return shard[order], keys[left[order]], code[order], counts[order], context, place[where]


def _pair_requests(stored: DataFrame, shards: int) -> DataFrame:
    def run(row: dict) -> dict:
        out = {n: [] for n in ("shard", "block", "contexts", "degrees", "successors", "counts")}
        shard, context, code, counts, *_ = _pairs(row, shards)
        cut = np.searchsorted(shard, np.arange(shards + 1)).tolist()
        for s in range(shards):
            at = slice(cut[s], cut[s + 1])
            if cut[s] < cut[s + 1]:
                own, degrees = np.unique(context[at], return_counts=True)
                for name, value in (("shard", s), ("block", row["block"]), ("contexts", own.tobytes()),
                                    ("degrees", degrees.astype("<u4").tobytes()),
                                    ("successors", code[at].astype("<u4").tobytes()),
                                    ("counts", counts[at].astype("<u4").tobytes())):
                    out[name].append(value)
        return out

    return map_rows(stored, "shard int, block long, contexts binary, degrees binary, successors binary, counts binary", run)


def _score_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Build the shard's part of the trie from all blocks' counts and look up every block's pairs."""
    read = {n: [np.frombuffer(b, kind) for b in group[n]] for n, kind in
            (("contexts", "<u8"), ("degrees", "<u4"), ("successors", "<u4"), ("counts", "<u4"))}
    contexts, where = np.unique(np.concatenate(read["contexts"]), return_inverse=True)
    rank = np.repeat(where, np.concatenate(read["degrees"])).astype(np.uint64)
    pairs, place = np.unique(rank << np.uint64(32) | np.concatenate(read["successors"]), return_inverse=True)
    counts = np.bincount(place, np.concatenate(read["counts"]), len(pairs))
    steps = np.minimum(np.floor(np.log10(np.maximum(counts, 1)) / STEP + 1e-9), UNSEEN - 1)
    codes = np.where(counts > 0, steps, UNSEEN).astype(np.uint8)
    starts = np.searchsorted((pairs >> np.uint64(32)).astype(np.int64), np.arange(len(contexts) + 1))
    trie = Trie(contexts, starts, pairs & np.uint64(0xFFFFFFFF), codes)
    found = [trie.find(c, d, s).tobytes() for c, d, s in zip(read["contexts"], read["degrees"], read["successors"], strict=True)]
    trie.close()
    return pd.DataFrame({"block": group["block"], "shard": group["shard"], "answer": found})


def score(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``training`` is true.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (words alone, one added to each count) and score.  A text is its
    words in ASCII lower case and an end token, so an empty or NULL text has one
    token.  Without any training text every word is equally unknown.
    """
    spark = documents.sparkSession
    made = [write_table(blocks(documents, id_col, text_col, training), "blocks")]
    stored = spark.read.parquet(made[0])
    size = stored.agg(F.sum(F.octet_length("words") / 8), F.sum("n_tokens")).first()
    word_shards, pair_shards = (max(1, math.ceil((s or 0) / SHARD_ENTRIES)) for s in size)
    made.append(write_table(_word_requests(stored, word_shards).groupBy("shard").applyInPandas(
        _count_words, "block long, shard int, answer binary, tokens long, known long, once long"), "word-counts"))
    made.append(write_table(_pair_requests(stored, pair_shards).groupBy("shard").applyInPandas(
        _score_pairs, "block long, shard int, answer binary"), "pair-scores"))
    counted = spark.read.parquet(made[1])
    total, known, once = (int(x or 0) for x in counted.agg(F.sum("tokens"), F.sum("known"), F.sum("once")).first())
    answered = (stored.join(_answers(counted, "totals"), "block")
                .join(_answers(spark.read.parquet(made[2]), "codes"), "block"))
    unknown = max(once, 1) / (total + 1)  # share of new words to expect
    smallest = total + known + 1

    def run(row: dict) -> dict:
        totals = _joined(row["totals"], "<i8")
        *_, context, place = _pairs(row, pair_shards)
        sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        counts, seen = totals[_tokens(row)], totals[context]
        alone = np.where(counts > 0, counts * (1 - unknown) / max(total, 1), unknown)
        code = _joined(row["codes"], np.uint8)[place]
        together = np.where(code == UNSEEN, 0.0, 10.0 ** (STEP * code))
        mass = own_mass(seen)
        starts = np.cumsum(sizes) - sizes
        return {"id": row["ids"], "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(sizes), total),
                "base_score": np.add.reduceat(np.log10((counts + 1) / smallest), starts),
                "score": np.add.reduceat(np.log10((together + mass * alone) / (seen + mass)), starts)}

    scored = write_table(map_rows(
        answered, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double", run), "scores")
    for path in made:
        discard(spark, path)
    return spark.read.parquet(scored)
