"""Report fixtures and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import functions as F
from clickflow.operators.counters import upsert_cells
from clickflow.operators.join import exclude_blacklisted, label_courses, lookup_counters
from clickflow.operators.words import key_by_field, word_count
from clickflow.plans import clicks, counters
from tables_root import data_root


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_labels_keep_unknown_courses_and_shared_names(spark):
    counts = spark.createDataFrame([(1, 5), (2, 6), (10, 7)], "course_id int, click_count long")
    # Made-up catalog: two ids share a name, one has no name, 10 is missing.
    catalog = spark.createDataFrame([(1, "Spark"), (2, "Spark"), (3, None)], "course_id int, name string")
    got = {r.course_id: r.name for r in label_courses(counts, catalog).collect()}
    assert got == {1: "Spark", 2: "Spark", 10: None}


def test_lookup_reads_zero_for_absent_keys(spark):
    # Made-up stored counter and wanted keys.
    stored = spark.createDataFrame([(dt.date(2017, 11, 11), 8, 8)], "day date, course_id int, click_count long")
    wanted = spark.createDataFrame([(dt.date(2017, 11, 11), 8), (dt.date(2017, 11, 11), 99)], "day date, course_id int")
    got = {r.course_id: r.click_count for r in lookup_counters(stored, wanted, ["day", "course_id"]).collect()}
    assert got == {8: 8, 99: 0}


def test_blacklist_is_exact_and_keeps_repeats(spark):
    # Made-up user lines and blacklist entries.
    lines = spark.createDataFrame([("10,kim",), ("11,ole",), ("12,pia",), ("12,pia",), ("13,KIM",), ("14",), ("15,kim ",)],
                                  "value string")
    blocked = spark.createDataFrame([("kim",), ("ole",), ("kim",)], "name string")
    kept = exclude_blacklisted(key_by_field(lines), blocked).select("value").collect()
    assert sorted(r.value for r in kept) == ["12,pia", "12,pia", "13,KIM", "14", "15,kim "]


def test_word_count_keeps_case_signs_and_inner_blanks(spark):
    # Made-up lines: case and a full stop make other words, three blanks leave two empty words.
    lines = ["Rain rain", "rain. wind", "wind   wind ", ""]
    got = {r.word: r.total for r in word_count(spark.createDataFrame([(t,) for t in lines], "value string")).collect()}
    assert got == {"Rain": 1, "rain": 1, "rain.": 1, "wind": 3, "": 3}


def test_cell_upsert_last_write_wins_and_is_idempotent(spark):
    # Made-up cell puts, two sharing a version.
    puts = spark.createDataFrame(
        [("u1", "last", "click", "a", 5), ("u1", "last", "click", "b", 5), ("u1", "last", "click", "z", 4),
         ("u2", "info", "view", "", 1), ("u2", "info", "view", "", 1)],
        "row_key string, family string, qualifier string, value string, version long")
    once = upsert_cells(None, puts)
    twice = upsert_cells(once, puts)
    expected = {("u1", "last", "click"): ("b", 5), ("u2", "info", "view"): ("", 1)}
    for table in (once, twice):
        assert {(r.row_key, r.family, r.qualifier): (r.value, r.version) for r in table.collect()} == expected


def test_click_reports_stay_in_the_jvm_and_prune_columns(spark):
    tables = os.path.join(data_root(), "sf0.001")
    plan = _plan(clicks.daily_course_clicks_job(spark, tables))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_count" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "arrival_ts" not in read_schema and "msg_key" not in read_schema


def test_labels_broadcast_the_small_catalog(spark):
    tables = os.path.join(data_root(), "sf0.001")
    assert "BroadcastHashJoin" in _plan(clicks.label_courses_job(spark, tables))


def test_prefix_scan_pushes_the_prefix_into_parquet(spark):
    tables = os.path.join(data_root(), "sf0.001")
    plan = _plan(counters.scan_counters_job(spark, tables))
    assert "StringStartsWith(row_key,202602)" in plan


def test_report_json_payload(spark):
    from clickflow.operators.reports import report_json
    day = dt.date(2026, 3, 2)
    # Made-up labelled counters: a NULL name, a quote and a non-ASCII name.
    report = spark.createDataFrame([(day, 2, 'say "hi"', 5), (day, 1, None, 7), (day, 3, "Café", 1)],
                                   "day date, course_id int, name string, value long")
    got = report_json(report).first().payload
    assert got == '[{"name":null,"value":7},{"name":"say \\"hi\\"","value":5},{"name":"Café","value":1}]'


def test_bus_options_carry_group_offsets_and_topics():
    from clickflow.sources.streams import kafka_options
    opts = kafka_options("b1:9092,b2:9092", "access-log, access-log-m", group="clicks",
                         starting_offsets="earliest", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "access-log,access-log-m"
    assert opts["groupIdPrefix"] == "clicks" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092" and opts["maxOffsetsPerTrigger"] == "1000"


def test_preview_orders_then_limits(spark):
    from clickflow.operators.reports import preview
    # Made-up word totals.
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9)], "word string, total long")
    got = preview(df, 2, [F.col("total").desc(), F.col("word")]).collect()
    assert [(r.word, r.total) for r in got] == [("c", 9), ("a", 2)]


def test_two_stage_top_k_matches_a_plain_sort(spark):
    from clickflow.operators.window import top_k_per_group
    # Made-up counts: one group far larger than the rest, with ties on the count.
    rows = [("big", f"k{i:03d}", i % 7) for i in range(300)] + [("small", "a", 1), ("small", "b", 1)]
    df = spark.createDataFrame(rows, "g string, key string, n long")
    order = [F.col("n").desc(), F.col("key").asc()]
    for buckets in (1, 3, 16):
        got = top_k_per_group(df, ["g"], 4, order, spread_by=["key"], buckets=buckets).collect()
        got = sorted((r.g, r.rank, r.key, r.n) for r in got)
        expected = []
        for g in ("big", "small"):
            members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
            expected += [(g, i + 1, r[1], r[2]) for i, r in enumerate(members)]
        assert got == sorted(expected)


def test_salted_blacklist_matches_broadcast_one(spark):
    # Made-up user lines: one very frequent blocked name, repeats and a NULL key.
    lines = spark.createDataFrame(
        [(i, f"{i},{'hot' if i % 3 else 'ok' + str(i % 5)}") for i in range(200)] + [(999, "999")],
        "line_id long, value string")
    blocked = spark.createDataFrame([("hot",), ("ok1",), ("hot",)], "name string")
    keyed = key_by_field(lines)
    broadcast = exclude_blacklisted(keyed, blocked).select("line_id", "value")
    salted = exclude_blacklisted(keyed, blocked, max_rows=1, salt_buckets=4).select("line_id", "value")
    assert "BroadcastHashJoin" not in _plan(salted)
    assert sorted(salted.collect()) == sorted(broadcast.collect())
    assert {r.value for r in salted.collect()} >= {"999", "0,ok0"}


def test_cell_table_is_unchanged_when_the_same_puts_are_applied_again(spark):
    tables = os.path.join(data_root(), "sf0.001")
    first = counters.cell_put_job(spark, tables)
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    again = counters.cell_put_job(spark, tables, store_path=path)
    assert sorted(first.collect()) == sorted(again.collect())


def test_command_line_runner_writes_a_job_result(spark, tmp_path):
    from clickflow.__main__ import resolve
    job = resolve("plans.clicks.daily_course_clicks_job")
    assert job is clicks.daily_course_clicks_job
    tables = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "out")
    job(spark, tables).write.mode("overwrite").parquet(out)
    assert spark.read.parquet(out).count() == job(spark, tables).count()
