"""Removal of repeated passages against plain string sets.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from starloom.llm import passages
from starloom.llm.suffixes import Suffixes, held_earlier

WORDS = "the of tree river über naïve stone 12 light; green a house, wind 中文 very long evening".split()


def text_of(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(words))


def expected(rows: list[tuple], length: int) -> dict:
    """id -> (bytes, removed, spans, kept), with every string of every earlier document in a set."""
    held, found = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            window = data[at:at + length]
            held[window] = min(held.get(window, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - length + 1):
            if held[data[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        found[i, text] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, edited copies, a passage in many surroundings, endless repetition, and odd rows."""
    rng = random.Random(5)
    shared, article = text_of(rng, 30), text_of(rng, 200)
    texts = [None, "", "short", "a" * 3000, "ab" * 700, "a" * 49, "a" * 50, article, article,
             article.replace("tree", "bush"), article[700:], shared]
    texts += [text_of(rng, 6) + shared[rng.randrange(20):] + text_of(rng, rng.randrange(8)) for _ in range(60)]
    texts += [text_of(rng, 4000) + article[:333]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("crowd", [passages.CROWD, 3])
def test_repeats_are_removed_as_by_string_sets(spark, rows, monkeypatch, crowd):
    monkeypatch.setattr(passages, "BUCKET_BYTES", 20_000)
    given = [(i, t, 0, "x") for i, t in rows] + [(*rows[7], 1, "y")]  # a repeated row
    frame = spark.createDataFrame(given, "doc_id long, text string, id int, marks string").repartition(5)
    found = passages.remove_repeats(frame, crowd=crowd).collect()
    assert len(found) == len(given)
    truth = {i: row for (i, _), row in expected(rows, 50).items()}
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == truth[r.id]


def test_texts_that_share_an_id_and_rows_without_one(spark, rows):
    article = rows[7][1]
    given = [(5, article), (5, "x" + article), (None, article), (9, article)]
    found = passages.remove_repeats(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_removed) for r in found) == [(0, 0), (5, 0), (5, 0), (9, len(article.encode()))]


def test_an_empty_table_and_ids_without_order(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []
    with pytest.raises(ValueError, match="whole numbers"):
        passages.remove_repeats(spark.createDataFrame([("a", "b")], "doc_id string, text string"))


def test_texts_are_exchanged_once(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = passages.remove_repeats(frame)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in plan


def test_suffixes_sort_as_their_bytes_do():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1400] = data[200:600]
    at = rng.permutation(2900)
    order = Suffixes(data, 50).sort(at, np.repeat([0, 1], [1000, 1900]))
    for part in (slice(0, 1000), slice(1000, 2900)):
        strings = [data[i:i + 50].tobytes() for i in at[order[part]]]
        assert strings == sorted(strings)
        assert set(order[part]) == set(range(part.start, part.stop))


def test_a_hash_collision_is_noticed(monkeypatch):
    data = np.frombuffer(b"begin---" + b"a" * 60 + b"begin---" + b"b" * 60 + b"begin---" + b"a" * 60, np.uint8)
    at, owners = np.array([0, 68, 136]), np.array([1, 2, 3])
    monkeypatch.setattr(Suffixes, "_hash", lambda self, at, length: np.zeros(len(at), np.uint64))
    assert held_earlier(data, at, owners, 50).tolist() == [False, False, True]
