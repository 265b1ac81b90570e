"""Archived text files, counters in row-key order, and the options of sources and sinks that need a live peer."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.counters import cells_of_keys, scan_counters, write_by_row_key
from clickflow.plans import apps
from clickflow.sources.streams import stream_socket
from clickflow.streaming import kafka
from clickflow.streaming.file_archive import file_manifest, start_file_archive, stored_lines
from clickflow.streaming.runner import run_until_drained


def test_files_are_archived_and_no_line_is_lost_or_repeated(spark, tmp_path):
    landing, archive, out, checkpoint = (str(tmp_path / name) for name in ("landing", "archive", "lines", "checkpoint"))
    os.makedirs(f"{landing}/sub")
    # Made-up files with carriage returns, blanks, a NUL and equal content; the last ones land after restarts.
    contents = {"a.log": "x\r\n\n  y \n", "b.log": "x\r\n\n  y \n", "sub/c.log": "ß\0漢\n" * 5000, "d.log": "late\n",
                "e.log": "last\n"}

    def put(name):
        with open(f"{landing}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(contents[name])

    for name in list(contents)[:3]:
        put(name)
    for step in range(3):
        if step:
            put(list(contents)[2 + step])
        run_until_drained(start_file_archive(spark, landing, archive, out, checkpoint, max_files=2))
    got = {r.file.split("/landing/")[1]: r[1:] for r in file_manifest(stored_lines(spark, out)).collect()}
    assert got == {name: (text.count("\n"), len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
                   for name, text in contents.items()}
    left = [name for _, _, names in os.walk(landing) for name in names if not name.startswith(".")]
    archived = [name for _, _, names in os.walk(archive) for name in names if not name.startswith(".")]
    # Files of the last batch wait for the next one.
    assert left == ["e.log"] and sorted(archived) == ["a.log", "b.log", "c.log", "d.log"]


def test_many_small_files_are_listed_in_few_tasks(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(300):
        (landing / f"{i}.log").write_text("made-up line\n")
    out = str(tmp_path / "lines")
    query = start_file_archive(spark, str(landing), str(tmp_path / "archive"), out, str(tmp_path / "checkpoint"))
    run_until_drained(query)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert stored_lines(spark, out).count() == 300


def rows_scanned(df: DataFrame) -> int:
    """Rows that the file scan of a query without shuffles handed on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_prefix_scans_and_lookups_skip_what_they_do_not_need(spark, tmp_path):
    path = str(tmp_path / "cells")
    cells = spark.range(200_000).selectExpr(
        "concat(date_format(date_add(DATE'2026-01-01', CAST(id % 100 AS INT)), 'yyyyMMdd'), '_', id * 2) AS row_key",
        "'course_clickcount' AS counter_table", "id AS click_count")
    spark.conf.set("parquet.block.size", 64 * 1024)
    try:
        write_by_row_key(cells, path)
    finally:
        spark.conf.unset("parquet.block.size")
    month = scan_counters(spark, path, prefix="202603")
    assert month.count() == 31 * 2000 and rows_scanned(month) < 100_000
    one = cells_of_keys(spark, path, ["20260102_2"])
    assert [r.click_count for r in one.collect()] == [1] and rows_scanned(one) < 40_000
    # A key between others that is not there: only the Bloom filters can tell.
    assert rows_scanned(cells_of_keys(spark, path, ["20260102_3"])) == 0


class Recorder:
    """Stands in for a session or writer and remembers the options it is given."""

    def __init__(self):
        self.given = {}

    def option(self, name, value):
        self.given[name] = value
        return self

    def format(self, name):
        self.given["format"] = name
        return self

    def load(self):
        return self.given

    def save(self):
        self.given["saved"] = True

    def start(self):
        return self.given

    @property
    def readStream(self):
        return self


def test_socket_options():
    assert stream_socket(Recorder(), "log.example", 9999) == {"format": "socket", "host": "log.example", "port": 9999}


def test_kafka_sink_options(spark, monkeypatch):
    batch, stream = Recorder(), Recorder()
    rows = spark.range(1).select(F.lit("é").alias("value"))
    monkeypatch.setattr(type(rows), "write", property(lambda self: batch))
    monkeypatch.setattr(type(rows), "writeStream", property(lambda self: stream))
    assert [tuple(r) for r in kafka.to_messages(rows).collect()] == [(None, "é".encode())]
    kafka.publish_kafka(rows, "a:1,b:2", "lines", **{"kafka.linger.ms": "5"})
    common = {"format": "kafka", "kafka.bootstrap.servers": "a:1,b:2", "topic": "lines", "kafka.acks": "1"}
    assert batch.given == common | {"kafka.linger.ms": "5", "saved": True}
    assert kafka.start_publish_kafka(rows, "a:1,b:2", "lines", "/ckpt") == common | {"checkpointLocation": "/ckpt"}


@pytest.mark.parametrize("as_table", [True, False])
def test_blacklist_app_takes_names_or_a_table(spark, tmp_path, monkeypatch, as_table):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Made-up users.
    spark.createDataFrame([("1,ann",), ("2,bob",), ("3",)], "value string").write.text(folder)
    monkeypatch.setattr(apps, "stream_socket", lambda spark, host, port: spark.readStream.text(folder))
    names = spark.createDataFrame([("bob",)], "name string") if as_table else ["bob"]
    query = apps.blacklist_filter_app(spark, "", 0, names, out, str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["1,ann", "3"]
