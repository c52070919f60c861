"""Hourly counts with a watermark for each partition against a plain loop over the topic."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from starloom.sources.topic import TopicSource
from starloom.streaming.hourly_windows import count_hours, hourly_counts
from test_topic_load import _strict

HOUR, DELAY = dt.timedelta(hours=1), dt.timedelta(hours=12)


@pytest.fixture(scope="module")
def topic() -> pa.Table:
    """The smallest topic, with one partition running a week ahead of the others for a while."""
    table = pq.read_table(data_root() / "sf0.001" / "topic_records.parquet").to_pandas()
    ahead = (table["partition"] == 2) & (table["offset"] % 7 == 0)
    table.loc[ahead, "timestamp"] += pd.Timedelta(days=8)
    return table.sort_values(["partition", "offset"], ignore_index=True)


def by_loop(table: pd.DataFrame) -> tuple[dict, dict]:
    newest, counts, keys = {}, defaultdict(lambda: [0, 0, 0, 0]), defaultdict(set)
    for r in table.itertuples():
        hour = r.timestamp.floor("h")
        row = counts[hour]
        if r.partition in newest and hour + HOUR <= newest[r.partition] - DELAY:
            row[3] += 1
        else:
            row[0] += 1
            row[1 if _strict(r.value) is not None else 2] += 1
            if r.key is not None:
                keys[hour].add(r.key)
        newest[r.partition] = max(r.timestamp, newest.get(r.partition, r.timestamp))
    return {h: (n, valid, bad, len(keys[h]), late) for h, (n, valid, bad, late) in counts.items()}, newest


def land(table: pd.DataFrame, folder, batches: int, schema: pa.Schema, only: range) -> None:
    """Write the given ones of ``batches`` equal runs of every partition's offsets, oldest first."""
    run = table.groupby("partition")["offset"].rank(method="first", pct=True).mul(batches).sub(1e-9).astype(int)
    for i in only:
        path = folder / f"part-{i:02d}.parquet"
        pq.write_table(pa.Table.from_pandas(table[run == i], schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def found(spark, target: str) -> dict:
    rows = hourly_counts(spark, target).withColumn("at", F.unix_seconds("window_start")).collect()
    return {pd.Timestamp(r.at, unit="s"): (r.records, r.valid, r.invalid, r.distinct_keys, r.late) for r in rows}


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_counts_equal_a_loop_also_after_a_restart(spark, topic, tmp_path, batches):
    schema = pq.read_schema(data_root() / "sf0.001" / "topic_records.parquet")
    table = topic.assign(timestamp=topic["timestamp"].dt.tz_localize(None))
    expected, newest = by_loop(table)
    assert sum(r[4] for r in expected.values()) > 10
    source, target = TopicSource(path=str(tmp_path / "topic"), files_per_trigger=1), str(tmp_path / "out")
    (tmp_path / "topic").mkdir()
    land(table, tmp_path / "topic", batches, schema, range(1))
    count_hours(spark, source, target)
    land(table, tmp_path / "topic", batches, schema, range(1, batches))
    count_hours(spark, source, target)
    assert found(spark, target) == expected
    kept = (spark.read.format("statestore").option("stateVarName", "keys").load(f"{target}/_checkpoint")
            .select("key.partition", "user_map_key.hour").distinct().collect())
    assert kept
    for r in kept:
        assert pd.Timestamp(r.hour, unit="us") + HOUR > newest[r.partition] - DELAY
