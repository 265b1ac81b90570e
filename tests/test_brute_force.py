"""Jobs with no exact SQL statement, checked against plain Python over the same rows.

Decoding with replacement characters and the HyperLogLog estimates cannot be
written in DuckDB SQL; these tests recompute them row by row in Python.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from clickflow.plans import clicks, streams
from compare import assert_same_rows, duckdb_over, rows_of_spark
from tables_root import data_root

CONTROL = "".join(chr(i) for i in range(33))


def _tokens(text: str, sep: str = " ") -> list[str]:
    if text == "":
        return [""]
    stripped = text.rstrip(sep)
    return [] if stripped == "" else stripped.split(sep)


def _interval(ts) -> dt.datetime:
    micros = int(ts.value // 1000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=(micros // 5_000_000) * 5_000_000)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_decode_event_bodies(spark, tables):
    events = pq.read_table(f"{tables}/agent_events.parquet").to_pandas()
    expected = [(int(r.event_seq), bytes(r.body).decode("utf-8", "replace").strip(CONTROL))
                for r in events.itertuples()]
    assert_same_rows(rows_of_spark(streams.decode_event_bodies_job(spark, tables)), expected)


def test_agent_word_count(spark, tables):
    events = pq.read_table(f"{tables}/agent_events.parquet").to_pandas()
    counts = collections.Counter()
    for r in events.itertuples():
        for word in _tokens(bytes(r.body).decode("utf-8", "replace").strip(CONTROL)):
            counts[(_interval(r.landed_ts), word)] += 1
    expected = [(k[0], k[1], v) for k, v in counts.items()]
    assert_same_rows(rows_of_spark(streams.agent_word_count_job(spark, tables)), expected)


def _distinct_word_messages(tables):
    messages = pq.read_table(f"{tables}/word_messages.parquet").to_pandas()
    return messages.drop_duplicates(["topic", "kafka_partition", "msg_offset"])


def test_message_values(spark, tables):
    expected = [(r.topic, int(r.kafka_partition), int(r.msg_offset),
                 None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
                for r in _distinct_word_messages(tables).itertuples()]
    assert_same_rows(rows_of_spark(streams.message_values_job(spark, tables)), expected)


def test_kafka_word_count(spark, tables):
    counts = collections.Counter()
    messages = _distinct_word_messages(tables)
    for r in messages[messages.topic.isin(["words", "words-b"])].itertuples():
        if r.value is None:
            continue
        for word in _tokens(bytes(r.value).decode("utf-8", "replace")):
            counts[(_interval(r.arrival_ts), word)] += 1
    expected = [(k[0], k[1], v) for k, v in counts.items()]
    assert_same_rows(rows_of_spark(streams.kafka_word_count_job(spark, tables)), expected)


def test_approx_daily_unique_visitors_within_five_percent(spark, tables):
    con = duckdb_over(tables)
    exact = dict(((r[0], r[1]), (r[2], r[3])) for r in con.sql(
        clicks.PARSED_LOG_SQL + " SELECT day, course_id, count(*), count(DISTINCT ip) FROM clicks GROUP BY 1, 2"
    ).fetchall())
    got = clicks.approx_daily_unique_visitors_job(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        n, ips = exact[(r.day, r.course_id)]
        assert r.click_count == n
        assert r.approx_ips >= 1
        assert abs(r.approx_ips - ips) <= max(0.05 * ips, 0.5)
