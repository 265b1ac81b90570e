"""Laws that tie the jobs to each other, checked on the dirty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans import clicks, parsing, pipeline
from tables_root import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "odd")


def _as_dict(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_referer_counts_summed_over_hosts_equal_course_counts(spark, tables):
    by_host = clicks.daily_referer_clicks_job(spark, tables).groupBy("day", "course_id") \
        .agg(F.sum("click_count").alias("n"))
    assert _as_dict(by_host, ["day", "course_id"], "n") == \
        _as_dict(clicks.daily_course_clicks_job(spark, tables), ["day", "course_id"], "click_count")


def test_every_message_is_a_click_another_page_or_a_reject(spark, tables):
    rows = parsing.click_line_accounting_job(spark, tables).collect()
    reasons = ["too_few_fields", "bad_request", "bad_course_id", "bad_time", "bad_status"]
    for r in rows:
        assert r.lines == r.course_clicks + r.other_lines + r.rejected
        assert r.rejected == sum(r[k] for k in reasons)
    distinct = parsing.parse_clicks_job(spark, tables).count()
    assert sum(r.lines for r in rows) == distinct


def test_stream_deltas_sum_to_the_batch_counts(spark, tables):
    deltas = pipeline.click_deltas_per_batch_job(spark, tables).groupBy("day", "course_id") \
        .agg(F.sum("click_count").alias("n"))
    assert _as_dict(deltas, ["day", "course_id"], "n") == \
        _as_dict(clicks.daily_course_clicks_job(spark, tables), ["day", "course_id"], "click_count")
