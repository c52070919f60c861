"""Byte-level BPE: encode whole texts to token ids and decode them again.

A text is split into words by the vocabulary's split pattern, and each word is
merged on its own.  A segment tree over the word's adjacent pairs holds their
merge ranks: its root names the leftmost pair of lowest rank, and a merge
changes three leaves, so a word of n bytes takes O(n log n) steps however long
it is.  Short words are merged many at a time, and ids of words already seen
are kept in a bounded table per worker.

The vocabulary is a file in the JSON format of the ``tokenizers`` library. Its
bytes are sent to the executors as one broadcast; a vocabulary does not grow
with the data.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .batches import keyed_text, map_batches, slices

# The split pattern of byte-level vocabularies: contractions, then runs of
# letters, digits or other signs with one leading space, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = 1 << 62
# The same in the forest, whose keys have 32 bits: a rank times the width of a word, and a place in it.
NO_KEY = 2 ** 31 - 1
# A worker remembers the ids of about twice so many words.
REMEMBERED_WORDS = 250_000
# Longer words, such as passages of scripts without spaces, are merged anew each time.
REMEMBERED_LENGTH = 64
# Words up to the largest width, in bytes, are merged together, so many at a time.
FOREST_WIDTHS, FOREST_WORDS = (2, 4, 8, 16, 32, 64), 16_384


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others, in order, are the
    letters from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _split(part: str) -> list[str] | None:
    """The words of a part of a text, or None where its white space could belong to a longer run."""
    if part[:1] == " ":
        return WORDS.findall(part[1:])
    return WORDS.findall(" " + part) if part and not part[0].isspace() else None


class PairTree:
    """Minimum tree over the merge ranks of a word's adjacent pairs."""

    def __init__(self, keys: list[int]):
        self.width = width = 1 << max(len(keys) - 1, 0).bit_length()
        self.nodes = [NO_PAIR] * width + keys + [NO_PAIR] * (width - len(keys))
        for i in range(width - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    def put(self, leaf: int, key: int) -> None:
        nodes, i = self.nodes, leaf + self.width
        nodes[i] = key
        while i > 1:
            low = min(nodes[i], nodes[i ^ 1])
            i >>= 1
            if nodes[i] == low:
                return
            nodes[i] = low


class PairForest:
    """The same trees for many short words at once, one row per word.

    Every round takes each word's root, merges that pair and updates the three
    leaves it touches, for all words together.
    """

    def __init__(self, rank: dict[tuple[int, int], int], merged: list[int], byte_ids: list[int]):
        self.span = max(merged, default=0) + max(byte_ids) + 2
        codes = np.array([(a + 1) * self.span + b + 1 for a, b in rank], np.int64)
        order = np.argsort(codes)
        self.codes = np.append(codes[order], np.int64(NO_PAIR))
        self.ranks = np.append(np.array(list(rank.values()), np.int64)[order], 0)
        self.merged, self.byte_ids = np.array(merged + [0], np.int32), np.array(byte_ids, np.int32)
        # Ranks of all pairs of bytes, which every word starts with.
        left, right = np.divmod(np.arange(1 << 16), 256)
        self.first = self.keys(self.byte_ids[left], self.byte_ids[right], 0, 1)

    def keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        code = (left.astype(np.int64) + 1) * self.span + right + 1
        at = np.searchsorted(self.codes, code)
        return np.where(self.codes[at] == code, self.ranks[at] * width + place, NO_KEY).astype(np.int32)

    def merge(self, words: list[bytes], sizes: np.ndarray, width: int) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit; no word is longer than ``width``, a power of two."""
        m = len(words)
        raw = np.array(words, f"S{width}").view(np.uint8).reshape(m, width)
        places = np.arange(width)
        ids = np.full((m, width + 1), -1, np.int32)  # the last column stands for "no neighbour"
        ids[:, :width] = np.where(places < sizes[:, None], self.byte_ids[raw], -1)
        tree = np.full((m, 2 * width), NO_KEY, np.int32)
        rank = self.first[raw[:, :-1].astype(np.int32) * 256 + raw[:, 1:]]
        paired = (places[1:] < sizes[:, None]) & (rank != NO_KEY)
        tree[:, width:-1] = np.where(paired, rank * width + places[:-1], NO_KEY)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        after = np.tile(np.append(places + 1, width), (m, 1))
        before = np.tile(np.append(places - 1, width), (m, 1))
        after[np.arange(m), sizes - 1] = before[:, 0] = width
        ids_, tree_, after_, before_ = ids.ravel(), tree.ravel(), after.ravel(), before.ravel()
        live = np.flatnonzero(tree[:, 1] != NO_KEY)
        while len(live):
            row, top = live * (width + 1), live * 2 * width
            which, i = np.divmod(tree_[top + 1], width)
            j = after_[row + i]
            k = after_[row + j]
            new = self.merged[which]
            ids_[row + i], ids_[row + j] = new, -1
            after_[row + i], before_[row + k] = k, i
            h = before_[row + i]
            tree_[top + width + j] = NO_KEY
            tree_[top + width + i] = self.keys(new, ids_[row + k], i, width)
            first = h == width
            h = np.where(first, i, h)
            tree_[top + width + h] = np.where(
                first, tree_[top + width + i], self.keys(ids_[row + h], new, h, width))
            changed = [width + h, width + i, width + j]
            for _ in range(width.bit_length() - 1):
                changed = [c >> 1 for c in changed]
                for c in changed:
                    tree_[top + c] = np.minimum(tree_[top + 2 * c], tree_[top + 2 * c + 1])
            live = live[tree_[top + 1] != NO_KEY]
        kept = ids[:, :width] >= 0
        flat = ids[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [flat[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Encoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, file: bytes):
        stored = json.loads(file)
        letters = byte_letters()
        vocabulary = stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()
                         if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for pair in stored["model"]["merges"]:
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocabulary[left], vocabulary[right]] = len(self.merged)
            self.merged.append(vocabulary[left + right])
        self.forest = PairForest(self.rank, self.merged, self.byte_ids)
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
                              if self.special else None)
        # Two generations: words still in use move from the older to the newer.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word of any length."""
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        if n < 2:
            return ids
        rank = self.rank

        def key(i: int, j: int) -> int:
            found = rank.get((ids[i], ids[j]))
            return NO_PAIR if found is None else found * n + i

        tree = PairTree([key(i, i + 1) for i in range(n - 1)])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (best := tree.nodes[1]) != NO_PAIR:
            which, i = divmod(best, n)
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j] = self.merged[which], -1
            if j < n - 1:
                tree.put(j, NO_PAIR)
            if k < n:
                before[k] = i
                tree.put(i, key(i, k))
            else:
                tree.put(i, NO_PAIR)
            if before[i] >= 0:
                tree.put(before[i], key(before[i], i))
        return [i for i in ids if i >= 0]

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of distinct words, merged together by length."""
        names = list(words)
        raw = [w.encode() for w in names]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        found, shortest = {}, 0
        for width in FOREST_WIDTHS:
            group = np.flatnonzero((sizes > shortest) & (sizes <= width))
            shortest = width
            for at in range(0, len(group), FOREST_WORDS):
                part = group[at:at + FOREST_WORDS].tolist()
                found.update(zip([names[i] for i in part],
                                 self.forest.merge([raw[i] for i in part], sizes[part], width), strict=True))
        for i in np.flatnonzero(sizes > shortest).tolist():
            found[names[i]] = np.array(self.merge(raw[i]), "<u4").tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers.

        Texts are cut before every space, and Arrow finds the distinct parts, so Python
        looks at each part once however often it occurs.  The first part of a text has no
        space before it, which it shows by starting with one.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        first = split.offsets.to_numpy()[:-1]
        found = split.flatten().dictionary_encode()
        parts, at = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy().astype(np.int64)
        at[first], parts = len(parts) + np.arange(len(texts)), parts + [" " + parts[i] for i in at[first].tolist()]
        ids = self._ids(parts)
        unclear = np.fromiter((i is None for i in ids), bool, len(ids))
        sizes = np.fromiter((len(i or b"") // 4 for i in ids), np.int64, len(ids))
        flat = np.frombuffer(b"".join(filter(None, ids)), "<u4")
        count = sizes[at]
        place = np.repeat((np.cumsum(sizes) - sizes)[at] - np.cumsum(count) + count, count)
        data = flat[place + np.arange(len(place))].tobytes()
        ends = (np.add.reduceat(count, first).cumsum() * 4).tolist() if texts else []
        encoded = [data[s:e] for s, e in zip([0, *ends], ends, strict=False)]
        again = np.logical_or.reduceat(unclear[at], first) if texts else []
        for i, text in enumerate(texts):
            if self.split_special and any(s in text for s in self.special):
                pieces = self.split_special.split(text)
                encoded[i] = b"".join(self._whole(p) if p not in self.special else
                                      np.array([self.special[p]], "<u4").tobytes() for p in pieces)
            elif again[i]:
                encoded[i] = self._whole(text)
        return encoded

    def _whole(self, text: str) -> bytes:
        """Ids of a text whose parts depend on their neighbours, split as a whole."""
        words = WORDS.findall(text)
        names = list(set(words))
        ids = dict(zip(names, self._word_ids(names), strict=True))
        return b"".join([ids[w] for w in words])

    def _ids(self, parts: list[str]) -> list[bytes | None]:
        """Each part's ids; None where white space could belong to a longer run."""
        # A part of letters is one word; most are.
        words = [" " + p if p.isalpha() else _split(p) for p in parts]
        names = list(set(chain.from_iterable((w,) if type(w) is str else w or () for w in words)))
        ids = dict(zip(names, self._word_ids(names), strict=True))
        return [ids[w] if type(w) is str else None if w is None else b"".join([ids[x] for x in w]) for w in words]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of the split pattern, those met before from memory."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        missing = list(filterfalse(known.__contains__, words))
        again = {w: older[w] for w in missing if w in older}
        known.update(again)
        new = self.learn({w for w in missing if w not in again})
        found = [known[w] if w in known else new[w] for w in words]
        known.update((w, i) for w, i in new.items() if len(w) <= REMEMBERED_LENGTH)
        return found

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(
            "utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_for(file: bytes) -> Encoder:
    """The worker's encoder, built once for each vocabulary file."""
    return Encoder(file)


def encode(documents: DataFrame, vocabulary: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(id, ids): every document's token ids, little-endian unsigned 32-bit.

    A NULL text counts as empty and gives no ids.  Repeated rows are encoded
    each; other columns are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def run(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(sent.value)
        texts = batch.column("text").to_pylist()
        return {"id": batch.column("id"), "ids": [i for part in slices(texts) for i in encoder.encode(part)]}

    rows = keyed_text(documents, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, ids binary", run)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(id, ids, text): the text that each row's ``ids`` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def run(batch: pa.RecordBatch) -> dict:
        encoder = encoder_for(sent.value)
        return {"id": batch.column("id"), "ids": batch.column("ids"),
                "text": [None if i is None else encoder.decode(i) for i in batch.column("ids").to_pylist()]}

    kind = encoded.schema["id"].dataType.simpleString()
    return map_batches(encoded.select("id", "ids"), f"id {kind}, ids binary, text string", run)
