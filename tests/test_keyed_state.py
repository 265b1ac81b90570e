"""Folds that split hot keys, and totals of keys that can be removed and come back."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.plans.streams import keyed_word_total_job
from clickflow.schemas import CELL_PUTS, WORD_MESSAGES
from clickflow.sources.streams import stream_landed
from clickflow.streaming import folds
from clickflow.streaming import keyed_words as kw
from clickflow.streaming.activity import ACTIVITY, longest_streak, merged, with_events
from clickflow.streaming.folds import COUNT_ROWS, Fold, folded_states, start_fold_by_key
from clickflow.streaming.runner import run_until_drained
from landing import land
from tables_root import data_root

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def puts(*rows):
    """Made-up cell puts: (row key, value)."""
    keys = [r[0] for r in rows]
    return pa.table({"row_key": keys, "family": ["f"] * len(rows), "qualifier": ["q"] * len(rows),
                     "value": [str(r[1]) for r in rows], "version": [i * 40_000_000 for i in range(len(rows))]})


# The sum of a key's values; a key whose values cancel out is removed.
BALANCE = Fold("balance long", (0,), lambda state, rows: (state[0] + int(rows["value"].astype(int).sum()),),
               lambda one, other: (one[0] + other[0],), lambda state: state[0] == 0)


def test_removed_keys_leave_the_state_and_can_come_back(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    seen = []
    for step, rows in enumerate(([("a", 2), ("b", 1)], [("a", -2)], [("c", 4)], [("a", 7), ("a", 1)])):
        land(landing, f"{step}.parquet", puts(*rows), 400 - 100 * step)
        # Each round is a restart from the checkpoint.
        stream = stream_landed(spark, landing, CELL_PUTS).select("row_key", "value")
        run_until_drained(start_fold_by_key(stream, ["row_key"], BALANCE, out, checkpoint))
        seen.append({r.row_key: r.balance for r in folded_states(spark, out, "row_key string", BALANCE).collect()})
        if step == 2:
            assert folds.compact_states(spark, out, "row_key string", BALANCE) == 2
            snapshot = spark.read.parquet(f"{out}/_snapshots/upto=2")
            assert {r.row_key for r in snapshot.collect()} == {"b", "c"}
    assert seen == [{"a": 2, "b": 1}, {"b": 1}, {"b": 1, "c": 4}, {"a": 8, "b": 1, "c": 4}]


def test_a_hot_key_reaches_its_last_step_as_few_states(spark):
    chunks = [pd.DataFrame({"row_key": ["hot"] * 900 + ["cold"] + [None]}) for _ in range(50)]
    (states,) = folds.partial_states(COUNT_ROWS, ["row_key"], ["puts"], iter(chunks))
    assert states.astype(object).where(states.notna(), None).values.tolist() == [["hot", 45_000], ["cold", 50], [None, 50]]


def test_partial_states_are_passed_on_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(folds, "KEYS_AT_ONCE", 10)
    chunks = [pd.DataFrame({"row_key": [f"u{i % 7 + j}" for i in range(20)]}) for j in range(30)]
    frames = list(folds.partial_states(COUNT_ROWS, ["row_key"], ["puts"], iter(chunks)))
    assert len(frames) > 3 and max(map(len, frames)) < 17
    assert pd.concat(frames)["puts"].sum() == 600


def test_profiles_do_not_depend_on_how_events_are_split(spark):
    rng = random.Random(1)
    for _ in range(50):
        versions = [rng.randrange(-3, 12) * 86_400_000 + rng.randrange(86_400_000) for _ in range(rng.randrange(1, 15))]
        cut = rng.randrange(len(versions) + 1)
        parts = [pd.DataFrame({"version": part}) for part in (versions[:cut], versions[cut:]) if part]
        whole = with_events(ACTIVITY.start, pd.DataFrame({"version": versions}))
        one, other = (with_events(ACTIVITY.start, part) for part in (parts * 2)[:2])
        assert merged(one, ACTIVITY.start) == one
        if len(parts) == 2:
            assert merged(one, other) == merged(other, one) == whole
    days = spark.createDataFrame([([1, 2, 3, 7, 8],), ([5],), ([-1, 0, 1, 3],), ([],)], "days array<long>")
    assert [r[0] for r in days.select(longest_streak("days")).collect()] == [3, 1, 3, 0]


def tokens(text: str) -> list[str]:
    return [""] if text == "" else text.rstrip(" ").split(" ") if text.strip(" ") else []


def totals_by_definition(messages) -> dict:
    """messages: {(topic, partition, offset): (key, value, arrival)}; the counts after each key's last removal."""
    found: dict = {}
    for (topic, _, _), (key, value, _) in sorted(messages.items(), key=lambda m: (m[1][2], m[0][1], m[0][2])):
        if key is not None:
            if value is None:
                found.pop((topic, key), None)
            else:
                found.setdefault((topic, key), Counter()).update(tokens(value.decode("utf-8", "replace")))
    return {(*key, word): n for key, words in found.items() for word, n in words.items()}


def collected(df) -> dict:
    return {(r.topic, bytes(r.msg_key), r.word): r.total for r in df.collect()}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_keyed_totals_of_the_tables(spark, tables):
    folder = os.path.join(data_root(), tables)
    rows = spark.read.parquet(f"{folder}/word_messages.parquet").collect()
    messages = {(r.topic, r.kafka_partition, r.msg_offset):
                (None if r.msg_key is None else bytes(r.msg_key), None if r.value is None else bytes(r.value), r.arrival_ts)
                for r in rows}
    assert collected(keyed_word_total_job(spark, folder)) == totals_by_definition(messages)


def test_keyed_totals_with_late_removals_restarts_and_compaction(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    rng = random.Random(2)
    messages = {}
    for offset in range(60):
        # Made-up messages of two keys; a third removes its key.
        value = None if rng.random() < 0.3 else rng.choice([b"x y", b"x", b"", b"z z"])
        messages["t", 0, offset] = (rng.choice([b"", b"k", None]), value, T0 + dt.timedelta(minutes=rng.randrange(60)))
    # The first half hour arrives in the first two files, in any order.
    order = sorted(messages.items(), key=lambda m: (m[1][2] >= T0 + dt.timedelta(minutes=30), rng.random()))
    early = sum(m[2] < T0 + dt.timedelta(minutes=30) for m in messages.values())
    for step, part in enumerate((order[:early // 2], order[early // 2:early], order[early:early + 10], order[early + 5:])):
        rows = [(offset, topic, partition, key, value, at) for (topic, partition, offset), (key, value, at) in part]
        columns = list(zip(*rows))
        types = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.timestamp("us", tz="UTC")]
        land(landing, f"{step}.parquet", pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=WORD_MESSAGES.names),
             400 - 100 * step)
        run_until_drained(kw.start_keyed_word_totals(stream_landed(spark, landing, WORD_MESSAGES), out, checkpoint))
        if step == 1:
            kw.compact_keyed_words(spark, out, T0.replace(tzinfo=None) + dt.timedelta(minutes=30))
            snapshot = spark.read.parquet(f"{out}/_snapshots/upto=1")
            assert snapshot.where("word IS NULL").isEmpty()
            assert snapshot.count() == snapshot.select("msg_key", "word").distinct().count()
    assert collected(kw.keyed_word_totals(spark, out)) == totals_by_definition(messages)
    assert spark.read.parquet(out).where(F.col("msg_key").isNull()).isEmpty()
