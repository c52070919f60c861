"""Removing passages that an earlier document also holds, byte by byte.

A byte goes if a string of ``length`` bytes covers it that also stands in a document
with a smaller id.  Every such string (a window) is known by its anchor, the 16-byte
string in it with the smallest hash.  Windows next to each other mostly share their
anchor, so a text falls into fragments of about 17 windows, and equal windows always
lie in fragments with the same anchor.

1. Fragments meet by anchor, as hashes.  A fragment that an earlier document holds as
   a whole is settled; one whose anchor occurs nowhere else is too.
2. The others, at the ends of shared passages, send their bytes.  A suffix sort puts
   equal windows side by side (see ``suffixes``).  Where thousands of fragments share
   an anchor, each window goes to a task of its own hash instead.
3. The findings return to their documents, which are cut.

Before either exchange, every run of rows keeps only the earliest holder of each
fragment, so a passage that a third of all documents share fills no task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..workspace import materialize
from .batches import map_batches
from .suffixes import held_earlier

ANCHOR, PIECE = 16, 32
# Text for each task that compares fragments; above so many fragments an anchor is split up.
BUCKET_BYTES, CROWD = 16 * 1024 * 1024, 2048
# A mark is a position and, in its last bits, how many windows from there are held earlier, or one of these.
STATE_BITS = 16
WHOLE, COMPARE, COMPARE_ALONE = 0, 2 ** STATE_BITS - 2, 2 ** STATE_BITS - 1
PRINTS = ("bucket int, settled boolean, ids array<long>, checks array<int>, places array<int>, "
          "anchors array<int>, prints array<long>")
PIECES = ("bucket int, settled boolean, ids array<long>, checks array<int>, places array<int>, windows array<int>, "
          "bytes binary")
MARKS = "id long, check int, mark long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins and the last ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return held, ends - ends[0]


class Fragments:
    """The runs of windows with one anchor: their text, place in it, first byte and number of windows."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.length, reach = length, length - ANCHOR + 1
        count = max(len(data) - length + 1, 0)
        hashes, size = _mix(data.astype(np.uint64) + np.uint64(1)), 1
        grams = hashes
        while size < PIECE and len(hashes) > size:
            hashes = _mix(hashes[:-size] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[size:])
            size *= 2
            grams = hashes if size == ANCHOR else grams
        least, width = grams, 1
        while width * 2 <= reach and count:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        least = np.minimum(least[:count], least[reach - width:][:count])
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:count]
        at = np.flatnonzero(np.arange(count) + length <= ends[text + 1])
        least, text = least[at], text[at]
        new = np.ones(len(at), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        # Within an endless repetition the anchor stays the same; every ``reach`` windows a fragment ends anyway.
        begin = np.flatnonzero(new)
        new |= (np.arange(len(at)) - np.repeat(begin, np.diff(np.r_[begin, len(at)]))) % reach == 0
        first = np.flatnonzero(new)
        self.windows = np.diff(np.r_[first, len(at)])
        self.start, self.text, self.anchor = at[first], text[first], _mix(least[first])
        self.earliest = np.searchsorted(self.text, np.arange(len(ends)))  # of each text
        self.place = np.arange(len(first)) - self.earliest[self.text]
        self.pieces = hashes

    def prints(self, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """A hash of all bytes of each fragment."""
        size = windows + self.length - 1
        found = size.astype(np.uint64)
        for k in range(0, 2 * self.length - ANCHOR, PIECE):
            found = _mix(found * np.uint64(0xD6E8FEB86659FD93) + self.pieces[start + np.minimum(k, size - PIECE)])
        return found


def _earliest(*keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each row's id is the smallest among rows with equal keys."""
    order = np.lexsort((ids, *keys))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    least = ids[order][new][np.cumsum(new) - 1]
    found = np.empty(len(order), bool)
    found[order] = ids[order] == least
    return found


def _by_group(groups: list[np.ndarray], columns: dict[str, np.ndarray], fields: pa.Schema) -> dict[str, pa.Array]:
    """One row per distinct combination of ``groups`` (the schema's first columns), with lists of the rest."""
    order = np.lexsort(groups[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    first = np.flatnonzero(new)
    offsets = pa.array(np.r_[first, len(order)].astype(np.int32))
    out = {f.name: pa.array(g[order][first]).cast(f.type) for f, g in zip(fields, groups, strict=False)}
    for name, values in columns.items():
        kind = fields.field(name).type
        held = values[order].astype(kind.value_type.to_pandas_dtype(), copy=False)
        out[name] = pa.ListArray.from_arrays(offsets, pa.array(held), type=kind)
    return out


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def _signed(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(f"u{bits // 8}").view(f"i{bits // 8}")


def _send_prints(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    fields = to_arrow_schema(T.StructType.fromDDL(PRINTS))

    def run(batch: pa.RecordBatch) -> dict:
        found = Fragments(*_texts(batch.column("text")), length)
        ids, checks = (batch.column(n).to_numpy()[found.text] for n in ("id", "check"))
        anchors, prints = _signed(found.anchor, 32), found.prints(found.start, found.windows).view(np.int64)
        bucket = (found.anchor & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets
        settled = ~_earliest(prints, anchors, bucket, ids=ids)
        # What is settled here needs no comparison, so any task can pass it on.
        bucket[settled] = int(found.anchor[0] % np.uint64(buckets)) if len(bucket) else 0
        return _by_group([bucket, settled], {"ids": ids, "checks": checks, "places": found.place, "anchors": anchors,
                                             "prints": prints}, fields)

    return map_batches(documents.where("id is not null"), PRINTS, run)


def _marks(ids: np.ndarray, checks: np.ndarray, marks: np.ndarray) -> pa.Table:
    order = np.lexsort((marks, checks, ids))  # stored in this order, they take little room
    return pa.table({"id": ids[order], "check": checks[order], "mark": marks[order]})


def _compare_prints(sent: DataFrame, crowd: int) -> DataFrame:
    """Marks for fragments that an earlier document holds whole, and for those whose bytes must be compared."""
    def run(table: pa.Table) -> pa.Table:
        settled = np.repeat(table.column("settled").to_numpy(), table.column("ids").combine_chunks().value_lengths())
        ids, checks, places, anchors, prints = (_flat(table, n) for n in ("ids", "checks", "places", "anchors", "prints"))
        marks = np.full(len(ids), -1)
        marks[settled] = WHOLE
        open_ = np.flatnonzero(~settled)
        first = _earliest(prints[open_], anchors[open_], ids=ids[open_])
        marks[open_[~first]] = WHOLE
        open_ = open_[first]
        open_ = open_[np.lexsort((prints[open_], anchors[open_]))]
        anchor, own, owner = anchors[open_], prints[open_], ids[open_]
        begin = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]][:len(open_)])
        if begin.size:
            size = np.diff(np.r_[begin, len(open_)])
            several = np.minimum.reduceat(owner, begin) < np.maximum.reduceat(owner, begin)
            distinct = np.add.reduceat(np.r_[True, own[1:] != own[:-1]].astype(int), begin)
            state = np.where(distinct > crowd, COMPARE_ALONE, COMPARE)
            marks[open_] = np.repeat(np.where(several, state, -1), size)
        kept = marks >= 0
        return _marks(ids[kept], checks[kept], places[kept].astype(np.int64) << STATE_BITS | marks[kept])

    return sent.groupBy("bucket").applyInArrow(run, MARKS)


def _marked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each mark's text, position and state."""
    column = batch.column("marks")
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marks = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(column)), sizes), marks >> STATE_BITS, marks & COMPARE_ALONE


def _steps(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for sizes[0] numbers, then the same from first[1]."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _send_bytes(asked: DataFrame, length: int, buckets: int) -> DataFrame:
    fields = to_arrow_schema(T.StructType.fromDDL(PIECES))

    def run(batch: pa.RecordBatch) -> dict:
        batch = batch.filter(batch.column("marks").is_valid())
        data, ends = _texts(batch.column("text"))
        found = Fragments(data, ends, length)
        text, place, state = _marked(batch)
        chosen = found.earliest[text] + place
        together, alone = chosen[state == COMPARE], chosen[state == COMPARE_ALONE]
        single = _steps(found.start[alone], found.windows[alone])
        start = np.r_[found.start[together], single]
        windows = np.r_[found.windows[together], np.ones(len(single), np.int64)]
        text = np.r_[found.text[together], np.repeat(found.text[alone], found.windows[alone])]
        prints = found.prints(start, windows)
        key = np.r_[found.anchor[together], prints[len(together):]]
        ids, checks = (batch.column(n).to_numpy()[text] for n in ("id", "check"))
        settled = ~_earliest(prints, ids=ids) & (windows == 1)
        bucket = (key & np.uint64(0xFFFFFFFF)).astype(np.int64) % buckets
        bucket[settled] = int(key[0] % np.uint64(buckets)) if len(key) else 0
        order = np.lexsort((settled, bucket))
        out = _by_group([bucket[order], settled[order]], {
            "ids": ids[order], "checks": checks[order], "places": (start - ends[text])[order],
            "windows": windows[order]}, fields)
        sizes = np.where(settled, 0, windows + length - 1)[order]
        held = data[_steps(start[order], sizes)]
        rows = np.asarray(out["ids"].offsets)
        total = np.r_[0, np.cumsum(sizes)][rows].astype(np.int32)
        out["bytes"] = pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(total), pa.py_buffer(held)])
        return out

    return map_batches(asked, PIECES, run)


def _compare_bytes(sent: DataFrame, length: int) -> DataFrame:
    """Marks for the windows that an earlier document holds, among fragments that are not equal as a whole."""
    def run(table: pa.Table) -> pa.Table:
        settled = np.repeat(table.column("settled").to_numpy(), table.column("ids").combine_chunks().value_lengths())
        ids, checks, places, windows = (_flat(table, n) for n in ("ids", "checks", "places", "windows"))
        data, _ = _texts(table.column("bytes").combine_chunks())
        sizes = np.where(settled, 0, windows + length - 1)
        compared = np.where(settled, 0, windows)
        held = held_earlier(data, _steps(np.cumsum(sizes) - sizes, compared), np.repeat(ids, compared), length)
        owner = np.repeat(np.arange(len(ids)), compared)[held]
        at = _steps(places, compared)[held]
        owner, at = np.r_[np.flatnonzero(settled), owner], np.r_[places[settled], at]
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)][:len(owner)])
        count = np.diff(np.r_[first, len(owner)])
        owner = owner[first]
        return _marks(ids[owner], checks[owner], at[first].astype(np.int64) << STATE_BITS | count)

    return sent.groupBy("bucket").applyInArrow(run, MARKS)


def _per_text(marks: DataFrame) -> DataFrame:
    return marks.groupBy("id", "check").agg(F.collect_list("mark").alias("marks"))


def _cut(documents: DataFrame, length: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        data, ends = _texts(batch.column("text"))
        text, place, state = _marked(batch)
        found = Fragments(data, ends, length)
        whole = found.earliest[text[state == WHOLE]] + place[state == WHOLE]
        start = np.r_[found.start[whole], (ends[text] + place)[state != WHOLE]]
        stop = start + np.r_[found.windows[whole], state[state != WHOLE]] + length - 1
        change = np.bincount(start, minlength=len(data) + 1) - np.bincount(stop, minlength=len(data) + 1)
        removed = np.cumsum(change)[:len(data)] > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        own = ends[:-1][np.diff(ends) > 0]
        begins[own] = removed[own]
        gone, spans = (np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (removed, begins))
        size = np.diff(ends)
        kept = pa.py_buffer(np.ascontiguousarray(data[~removed]))
        offsets = pa.py_buffer(np.r_[0, np.cumsum(size - gone)].astype(np.int32))
        return {"id": batch.column("id"), "n_bytes": size, "n_removed": gone, "n_spans": spans,
                "kept": pa.Array.from_buffers(pa.binary(), len(size), [None, offsets, kept])}

    return map_batches(documents, "id long, n_bytes long, n_removed long, n_spans long, kept binary", run)


def remove_repeats(documents: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every text without the bytes that an earlier one repeats.

    ``kept`` is binary, since a cut can fall inside a character.  A NULL text counts as
    empty.  Rows with equal ids never count as earlier than one another, so a repeated
    row returns as often as it came, each time with the same result.  A row with a NULL
    id is returned whole and makes no other row lose text.  An empty table gives an
    empty result; other columns are ignored, whatever their names.  Ids must be whole
    numbers, and ``length`` at least 32.  Above ``crowd`` fragments with one anchor, their
    windows are compared one by one; this changes no result.
    """
    if not isinstance(documents.schema[id_col].dataType, T.IntegralType):
        raise ValueError(f"{id_col} must hold whole numbers, whose order says which document is earlier")
    if length < PIECE:
        raise ValueError(f"length must be at least {PIECE}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The check tells texts apart that share an id.
    texts = documents.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                             F.hash(text).alias("check"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    marks = materialize(_compare_prints(_send_prints(texts, length, buckets), crowd), "passage-marks")
    asks = F.col("mark").bitwiseAND(COMPARE_ALONE) >= COMPARE
    # Both joins keep every text, so that they can read one exchange of the texts instead of making two.
    asked = texts.join(_per_text(marks.where(asks)), ["id", "check"], "left")
    windows = _compare_bytes(_send_bytes(asked, length, buckets), length)
    settled = marks.where(~asks)
    return _cut(texts.join(_per_text(settled.unionByName(windows)), ["id", "check"], "left"), length)
