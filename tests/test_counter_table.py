"""Counters merged in any order, and offsets remembered as bitmaps."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickflow.streaming import copies
from clickflow.streaming.counter_table import START, CounterTable, batch_counts, counter_history, counters, merge_counts
from clickflow.streaming.sinks import read_batches

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]


@pytest.fixture
def table(tmp_path):
    return CounterTable(str(tmp_path / "counters"), "course_id int")


def clicks(spark, *rows):
    """Made-up clicks: (day number, course, batch, count)."""
    return spark.createDataFrame([(DAYS[d], c, b, n) for d, c, b, n in rows],
                                 "day date, course_id int, batch long, click_count long")


def totals(spark, table):
    return {(DAYS.index(r.day), r.course_id): r.click_count for r in counters(spark, table).collect()}


def test_batches_come_in_any_order_and_count_once(spark, table):
    merge_counts(table, clicks(spark, (0, 7, START, 10), (2, 1, START, 4)))
    for _ in range(2):
        for batch in (5, 3):
            merge_counts(table, clicks(spark, (0, 7, batch, 1)))
            merge_counts(table, clicks(spark, (0, 7, START, 10)))
    assert totals(spark, table) == {(0, 7): 12, (2, 1): 4}
    history = {r.batch: r.click_count for r in counter_history(spark, table).collect()}
    assert history == {3: 11, 5: 12}


def test_days_without_new_clicks_keep_their_files(spark, table):
    merge_counts(table, clicks(spark, (0, 7, 1, 1), (1, 7, 1, 1), (2, 7, 1, 1)))
    before = set(batch_counts(spark, table).inputFiles())
    merge_counts(table, clicks(spark, (1, 8, 2, 5)))
    after = set(batch_counts(spark, table).inputFiles())
    assert len(before - after) == 1 and "/day=2026-03-02/" in (before - after).pop()
    assert totals(spark, table) == {(0, 7): 1, (1, 7): 1, (1, 8): 5, (2, 7): 1}


def test_a_growing_batch_replaces_what_it_added(spark, table):
    merge_counts(table, clicks(spark, (0, 7, START, 10), (0, 7, 1, 1), (1, 7, 1, 1)))
    merge_counts(table, clicks(spark, (0, 7, START, 99), (0, 7, 1, 3), (0, 8, 1, 2)), replace=True)
    assert totals(spark, table) == {(0, 7): 13, (0, 8): 2, (1, 7): 1}


def test_a_merge_without_its_log_changes_nothing(spark, table, monkeypatch):
    merge_counts(table, clicks(spark, (0, 7, 1, 1)))
    # Rows written by a merge that stopped before its log.
    clicks(spark, (0, 7, 2, 50)).write.partitionBy("day").parquet(f"{table.root}/data/merge=stopped")
    assert totals(spark, table) == {(0, 7): 1}
    merge_counts(table, clicks(spark, (0, 7, 2, 2)))
    assert totals(spark, table) == {(0, 7): 3}


def test_offsets_are_delivered_once_by_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copies, "COMPACT_EVERY", 3)
    seen = str(tmp_path / "seen")
    rng = random.Random(1)
    delivered: set[tuple] = set()
    for batch_id in range(7):
        # Made-up messages around the borders of blocks, some of them repeated.
        ids = [(rng.choice("ab"), rng.randrange(2), rng.choice([0, 1, 32767, 32768, 32769, 10**10]) + rng.randrange(3))
               for _ in range(25)]
        batch = spark.createDataFrame([(*i, "text") for i in ids],
                                      "topic string, kafka_partition int, msg_offset long, value string")
        for _ in range(2):
            # A batch that runs again after a failure delivers the same messages.
            got = [tuple(r)[:3] for r in copies.first_deliveries(batch, batch_id, seen).collect()]
            assert sorted(got) == sorted(set(ids) - delivered)
        delivered |= set(ids)
    blocks = read_batches(spark, seen, copies.DELIVERED).groupBy("batch_id").agg(F.count("*").alias("n"))
    assert all(r.n <= 12 for r in blocks.collect())


def test_copies_are_looked_for_only_where_offsets_overlap(spark, tmp_path):
    seen = str(tmp_path / "seen")
    made = lambda first, n: spark.range(first, first + n).selectExpr("'t' AS topic", "0 AS kafka_partition", "id AS msg_offset")
    copies.new_messages(made(0, 100), 0, seen)
    later = made(100, 100)
    rows, repeated = copies.new_messages(later, 1, seen)
    assert rows is later and not repeated
    rows, repeated = copies.new_messages(made(150, 100), 2, seen)
    assert sorted(r.msg_offset for r in rows.collect()) == list(range(200, 250)) and not repeated
