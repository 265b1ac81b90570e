"""Parsing rules for access lines, checked on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.clicks import (
    course_id_of_path,
    referer_host_segment,
    referer_host_url,
)
from clickflow.functions.times import compact_log_time, strict_log_time
from clickflow.operators.parse import parse_clicks

# Made-up access lines covering each outcome: ip, time, request, status, referer.
EDGE_LINES = [
    ("10.0.0.1", "2017-10-22 14:46:01", '"GET /class/130.html HTTP/1.1"', "200",
     "https://www.alpha.example/web?query=Spark SQL"),
    ("10.0.0.2", "2017-10-22 23:59:59", '"GET /class/130.html HTTP/1.1"', "404", "-"),
    ("10.0.0.3", "2017-10-23 00:00:00", '"GET /class/130.html HTTP/1.1"', "500", "https://gamma.example/"),
    ("10.0.0.4", "2017-10-22 10:00:00", '"POST /classic/007.html HTTP/1.1"', "200",
     "http://beta.example:8080/s"),
    ("10.0.0.5", "2017-10-22 10:00:00", '"GET /learn/821 HTTP/1.1"', "200", "-"),
    ("10.0.0.6", "2017-10-22 10:00:00", '"GET /class/0.html HTTP/1.1"', "200", "-"),
    ("10.0.0.7", "2017-10-22 10:00:00", '"GET /class/130.html HTTP/1.1"', "200", ""),
    ("10.0.0.8", "2017-10-22 10:00:00", "-", "200", "-"),
    ("10.0.0.9", "2017-10-22 10:00:00", '"GET /class/abc.html HTTP/1.1"', "200", "-"),
    ("10.0.0.10", "junk", '"GET /class/130.html HTTP/1.1"', "200", "-"),
    ("10.0.0.11", "2017-10-22 10:00:00", '"GET /learn/821 HTTP/1.1"', "OK", "-"),
]
EXPECTED_ERRORS = [None] * 6 + ["too_few_fields", "bad_request", "bad_course_id", "bad_time", "bad_status"]


@pytest.fixture(scope="module")
def edge_log(spark):
    rows = [(i, "\t".join(fields)) for i, fields in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id long, value string")


def test_each_line_gets_its_first_reason(edge_log):
    parsed = parse_clicks(edge_log, keep=["line_id"]).orderBy("line_id").collect()
    assert [r.error for r in parsed] == EXPECTED_ERRORS
    first = parsed[0]
    assert first.ip == "10.0.0.1" and first.course_id == 130 and first.status_code == 200
    assert first.event_time == dt.datetime(2017, 10, 22, 14, 46, 1)
    assert all(r.ip is None and r.course_id is None for r in parsed if r.error)


def test_on_error_fail_raises(spark, edge_log):
    with pytest.raises(Exception):
        parse_clicks(edge_log, on_error="fail").collect()


@pytest.mark.parametrize("path, course", [
    ("/class/130.html", 130), ("/classic/7.html", 7), ("/class/007.html", 7), ("/class/-3.html", -3),
    ("/class/5.html?x=1", 5), ("/class/0.html", 0), ("/learn/821", 0),
    ("/class", None), ("/class/130", None), ("/class/abc.html", None), ("/class/1.2.html", None),
    ("/class/5.html?v=1.2", None), ("/class/99999999999.html", None), ("/class/ 5.html", None),
    (None, None),
])
def test_course_id_of_path(spark, path, course):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(course_id_of_path("p").alias("c")).first().c == course


@pytest.mark.parametrize("referer, segment, url", [
    ("https://a.example/web?query=Spark SQL", "a.example", "a.example"),
    ("-", "", ""),
    ("https://a.example", "", "a.example"),
    ("https://a.example/", "", "a.example"),
    ("https://a.example?q=1", "", "a.example"),
    ("http://a.example:8080/x", "a.example:8080", "a.example"),
    ("http://u@A.example/x", "u@A.example", "a.example"),
    ("a.example/x/y", "x", ""),
    ("http://u@A.example:8080/x\r", "u@A.example:8080", "a.example"),
])
def test_referer_hosts(spark, referer, segment, url):
    df = spark.createDataFrame([(referer,)], "r string")
    row = df.select(referer_host_segment("r").alias("s"), referer_host_url("r").alias("u")).first()
    assert (row.s, row.u) == (segment, url)


@pytest.mark.parametrize("text, compact, millis", [
    ("2017-10-22 14:46:01", "20171022144601", 1508683561000),
    ("2017-02-30 00:00:00", None, None),
    ("2017-1-2 3:04:05", None, None),
    ("2017-10-22 14:46:01 x", None, None),
    (" 2017-10-22 14:46:01", None, None),
    ("2017-10-22 24:00:00", None, None),
    ("junk", None, None),
])
def test_strict_times(spark, text, compact, millis):
    df = spark.createDataFrame([(text,)], "t string").select("t", strict_log_time("t").alias("ts"))
    row = df.select(compact_log_time("t", "ts").alias("c"), F.unix_millis("ts").alias("ms")).first()
    assert (row.c, row.ms) == (compact, millis)


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2017-10-22 14:46:01",)], "t string")
        assert df.select(F.unix_millis(strict_log_time("t")).alias("ms")).first().ms == 1508683561000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_table_level_field_helpers(spark):
    from clickflow.operators.fields import (
        with_compact_time, with_course_id, with_day, with_epoch_millis, with_referer_host,
        with_request_path, with_row_key)
    line = "\t".join(EDGE_LINES[3])
    df = spark.createDataFrame([(line, "2017-10-22 10:00:00")], "value string, time string")
    df = with_request_path(df)
    df = with_course_id(df)
    df = with_epoch_millis(with_compact_time(with_day(df)))
    df = with_referer_host(df.withColumn("referer", F.lit("http://u@A.example:8080/x")), mode="url")
    df = with_row_key(with_row_key(df, out="course_key"), host="host", out="search_key")
    row = df.first()
    assert (row.path, row.course_id, row.compact_time, row.day) == (
        "/classic/007.html", 7, "20171022100000", dt.date(2017, 10, 22))
    assert row.epoch_ms == 1508666400000 and row.host == "a.example"
    assert (row.course_key, row.search_key) == ("20171022_7", "20171022_a.example_7")
