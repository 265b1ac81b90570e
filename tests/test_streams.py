"""Stream jobs survive replays, restarts, copies and late lines."""

from __future__ import annotations

import datetime as dt
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.counters import course_row_key
from clickflow.schemas import ACCESS_LOG, CELL_PUTS, COURSE_DELTAS, TEXT_LINES
from clickflow.sources.streams import stream_landed
from clickflow.streaming import click_pipeline as cp
from clickflow.streaming import words as sw
from clickflow.streaming.counter_table import counters
from clickflow.streaming.folds import COUNT_ROWS, start_fold_by_key
from clickflow.streaming.runner import run_until_drained
from clickflow.streaming.sinks import compact_batches, latest_per_key, read_batches, sum_batches, write_batch
from landing import land

UTC = dt.timezone.utc


def _line(ip, when, course, referer="-"):
    return "\t".join([ip, when, f'"GET /class/{course}.html HTTP/1.1"', "200", referer])


def _envelopes(rows):
    """Made-up bus messages: (partition, offset, line, arrival)."""
    return pa.table({
        "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
        "topic": pa.array(["access-log"] * len(rows)),
        "kafka_partition": pa.array([r[0] for r in rows], pa.int32()),
        "msg_key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([r[2] for r in rows]),
        "arrival_ts": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
    })


T0 = dt.datetime(2017, 10, 22, 10, 0, 0, tzinfo=UTC)
FILE_1 = [(0, 0, _line("10.0.0.1", "2017-10-22 09:59:00", 130), T0),
          (0, 1, _line("10.0.0.2", "2017-10-22 09:59:30", 130, "https://a.example/x"), T0)]
# A redelivered copy of offset 1 and a new click on course 7.
FILE_2 = [(0, 1, _line("10.0.0.2", "2017-10-22 09:59:30", 130, "https://a.example/x"), T0),
          (0, 2, _line("10.0.0.3", "2017-10-22 10:00:10", 7), T0 + dt.timedelta(seconds=20))]
# A line logged two days earlier that arrives now, and an unreadable line.
FILE_3 = [(1, 0, _line("10.0.0.4", "2017-10-20 23:00:00", 130), T0 + dt.timedelta(seconds=90)),
          (1, 1, "garbage", T0 + dt.timedelta(seconds=95))]

EXPECTED_COURSES = {"20171022_130": 2, "20171022_7": 1, "20171020_130": 1}


def _course_keys(spark, store):
    counters = cp.course_counters(spark, store, spark.createDataFrame([], "day date, course_id int, click_count long"))
    rows = counters.select(course_row_key("day", "course_id").alias("k"), "click_count").collect()
    return {r.k: r.click_count for r in rows}


def test_pipeline_counts_each_message_once_across_batches_and_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    store = cp.CounterStore(f"{root}/store")
    land(landing, "f1.parquet", _envelopes(FILE_1), 300)
    land(landing, "f2.parquet", _envelopes(FILE_2), 200)
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG, max_files=1), store, f"{root}/ckpt")
    assert _course_keys(spark, store) == {"20171022_130": 2, "20171022_7": 1}
    # The job stops; a late file lands; the restarted job resumes from its checkpoint.
    land(landing, "f3.parquet", _envelopes(FILE_3), 100)
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG, max_files=1), store, f"{root}/ckpt")
    assert _course_keys(spark, store) == EXPECTED_COURSES
    rejects = cp.rejected_lines(spark, store).collect()
    assert [(r.value, r.error) for r in rejects] == [("garbage", "too_few_fields")]
    deltas = cp.course_deltas(spark, store).collect()
    late = [r for r in deltas if r.day == dt.date(2017, 10, 20)]
    assert len(late) == 1 and late[0].batch_start == dt.datetime(2017, 10, 22, 10, 1, 0)


def test_pipeline_totals_do_not_depend_on_batch_cuts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, "all.parquet", _envelopes(FILE_1 + FILE_2 + FILE_3), 100)
    store = cp.CounterStore(f"{root}/store")
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG), store, f"{root}/ckpt")
    assert _course_keys(spark, store) == EXPECTED_COURSES
    by_host = cp.referer_counters(spark, store, spark.createDataFrame(
        [], "day date, host string, course_id int, click_count long"))
    assert by_host.groupBy().sum("click_count").first()[0] == sum(EXPECTED_COURSES.values())


def test_replayed_batch_replaces_its_deltas(spark, tmp_path):
    store = cp.CounterStore(str(tmp_path / "store"))
    batch = spark.createDataFrame(
        [(r[2], "access-log", r[0], r[1], r[3]) for r in FILE_1],
        "value string, topic string, kafka_partition int, msg_offset long, arrival_ts timestamp")
    cp.process_click_batch(batch, 0, store)
    cp.process_click_batch(batch, 0, store)
    assert _course_keys(spark, store) == {"20171022_130": 2}
    cp.process_click_batch(batch, 1, store)
    assert _course_keys(spark, store) == {"20171022_130": 4}


def test_counter_store_round_trip(spark, tmp_path):
    """One save reads back as given; the same batch id changes nothing; a new one adds."""
    root = str(tmp_path / "deltas")
    day = dt.date(2026, 3, 9)
    start = dt.datetime(2026, 3, 9, 7, 30)
    # Made-up deltas, one course with a single click.
    saved = spark.createDataFrame([(start, day, 500, 1), (start, day, 501, 20), (start, day, 502, 300)],
                                  COURSE_DELTAS)
    keys = ["day", "course_id"]
    assert sum_batches(spark, root, COURSE_DELTAS, keys, "click_count").count() == 0
    write_batch(saved, root, 0)
    read = {r.course_id: r.click_count for r in sum_batches(spark, root, COURSE_DELTAS, keys, "click_count").collect()}
    assert read == {500: 1, 501: 20, 502: 300}
    write_batch(saved, root, 0)
    assert sum_batches(spark, root, COURSE_DELTAS, keys, "click_count").groupBy().sum("click_count").first()[0] == 321
    write_batch(saved, root, 1)
    assert sum_batches(spark, root, COURSE_DELTAS, keys, "click_count").groupBy().sum("click_count").first()[0] == 642
    assert read_batches(spark, root, COURSE_DELTAS).select("batch_id").distinct().count() == 2


def _text_file(lines, mtime):
    """Made-up text lines of one file."""
    return pa.table({
        "line_id": pa.array(range(len(lines)), pa.int64()),
        "file_name": pa.array(["f"] * len(lines)),
        "file_mtime": pa.array([mtime] * len(lines), pa.timestamp("us", tz="UTC")),
        "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
        "value": pa.array(lines),
    })


def test_running_word_counts_resume_from_checkpoint(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(landing, "a.parquet", _text_file(["a b", "b  c"], T0), 300)
    run_until_drained(sw.start_running_word_counts(
        stream_landed(spark, landing, TEXT_LINES, 1), out, ckpt))
    land(landing, "b.parquet", _text_file(["c", "", " "], T0), 100)
    run_until_drained(sw.start_running_word_counts(
        stream_landed(spark, landing, TEXT_LINES, 1), out, ckpt))
    final = {r.word: r.total for r in sw.running_word_totals(spark, out).collect()}
    assert final == {"a": 1, "b": 2, "": 2, "c": 2}
    batches = read_batches(spark, out, sw.WORD_TOTALS)
    last = batches.agg(F.max("batch_id")).first()[0]
    assert batches.where(F.col("batch_id") == last).count() == len(final)


def test_interval_counts_sum_to_whole_count(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(landing, "a.parquet", _text_file(["x y", "y"], T0), 300)
    land(landing, "b.parquet", _text_file(["y", "x\tz"], T0 + dt.timedelta(seconds=7)), 100)
    lines = stream_landed(spark, landing, TEXT_LINES, 1).withColumnRenamed("file_mtime", "arrival_ts")
    run_until_drained(sw.start_interval_word_counts(lines, out, ckpt, trigger=None))
    got = {(r.interval_start, r.word): r.total for r in sw.interval_word_totals(spark, out).collect()}
    first, second = dt.datetime(2017, 10, 22, 10, 0, 0), dt.datetime(2017, 10, 22, 10, 0, 5)
    assert got == {(first, "x"): 1, (first, "y"): 2, (second, "y"): 1, (second, "x\tz"): 1}


def _puts(keys):
    """Made-up cell puts for the given row keys."""
    return pa.table({"row_key": keys, "family": ["f"] * len(keys), "qualifier": ["q"] * len(keys),
                     "value": [""] * len(keys), "version": list(range(len(keys)))})


def test_fold_by_key_counts_every_put(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    land(landing, "a.parquet", _puts(["u1", "u1", "u2"]), 300)
    land(landing, "b.parquet", _puts(["u1", "u3"]), 100)
    run_until_drained(start_fold_by_key(stream_landed(spark, landing, CELL_PUTS, 1).select("row_key"),
                                           ["row_key"], COUNT_ROWS, out, ckpt))
    schema = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("puts", T.LongType())])
    got = latest_per_key(spark, out, schema, ["row_key"]).collect()
    assert {r.row_key: r.puts for r in got} == {"u1": 3, "u2": 1, "u3": 1}


def test_compaction_keeps_totals_and_ignores_compacted_replays(spark, tmp_path):
    root = str(tmp_path / "deltas")
    start, day = dt.datetime(2017, 11, 11), dt.date(2017, 11, 11)
    keys = ["day", "course_id"]

    def batch(n):
        return spark.createDataFrame([(start, day, 8, n)], COURSE_DELTAS)

    def total():
        return sum_batches(spark, root, COURSE_DELTAS, keys, "click_count").first().click_count

    write_batch(batch(1), root, 0)
    write_batch(batch(2), root, 1)
    assert compact_batches(spark, root, COURSE_DELTAS, keys, "click_count") == 1
    assert total() == 3
    write_batch(batch(4), root, 2)
    assert total() == 7
    write_batch(batch(2), root, 1)
    assert total() == 7
    assert compact_batches(spark, root, COURSE_DELTAS, keys, "click_count") == 2
    write_batch(batch(8), root, 3)
    assert total() == 15
    assert sum_batches(spark, root, COURSE_DELTAS, keys, "click_count", upto=2).first().click_count == 7


def test_text_folder_stream_backfills_files_one_per_trigger(spark, tmp_path):
    import os
    import time as _time
    from clickflow.sources.streams import stream_text_dir
    folder, out, ckpt = (str(tmp_path / n) for n in ("texts", "out", "ckpt"))
    os.makedirs(folder)
    base = int(_time.time()) // 5 * 5 - 600
    # Made-up text files, already present when the stream starts.
    for i, content in enumerate(["a b\nb\n", "c  a\n\n", "a\n"]):
        path = os.path.join(folder, f"part-{i}.txt")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(content)
        os.utime(path, (base + 10 * i, base + 10 * i))
    query = sw.start_interval_word_counts(stream_text_dir(spark, folder, max_files=1), out, ckpt, trigger=None)
    run_until_drained(query)
    got = {(r.interval_start, r.word): r.total for r in sw.interval_word_totals(spark, out).collect()}
    start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=base)
    step = dt.timedelta(seconds=10)
    assert got == {(start, "a"): 1, (start, "b"): 2, (start + step, "c"): 1, (start + step, ""): 2,
                   (start + step, "a"): 1, (start + 2 * step, "a"): 1}
    assert read_batches(spark, out, sw.INTERVAL_WORDS).select("batch_id").distinct().count() == 3


def test_in_batch_copy_mode_counts_copies_inside_a_batch_once(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, "all.parquet", _envelopes(FILE_1 + FILE_2 + FILE_3), 100)
    store = cp.CounterStore(f"{root}/store")
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG), store, f"{root}/ckpt", copies="batch")
    assert _course_keys(spark, store) == EXPECTED_COURSES


def test_stream_table_reads_a_table_written_as_a_folder(spark, tmp_path):
    from clickflow.sources.streams import stream_table
    tables = str(tmp_path / "tables")
    rows = [(1, "f", dt.datetime(2026, 3, 1), 1, "a b"), (2, "f", dt.datetime(2026, 3, 1), 2, "")]
    spark.createDataFrame(rows, TEXT_LINES).repartition(2).write.parquet(f"{tables}/text_lines.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    query = (stream_table(spark, tables, "text_lines").writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    run_until_drained(query)
    assert sorted(r.line_id for r in spark.read.schema(TEXT_LINES).parquet(out).collect()) == [1, 2]


def test_pipeline_totals_survive_compaction_between_runs(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    store = cp.CounterStore(f"{root}/store")
    land(landing, "f1.parquet", _envelopes(FILE_1), 300)
    land(landing, "f2.parquet", _envelopes(FILE_2), 200)
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG, max_files=1), store, f"{root}/ckpt")
    assert compact_batches(spark, store.course_deltas, COURSE_DELTAS,
                           ["batch_start", "day", "course_id"], "click_count") is not None
    land(landing, "f3.parquet", _envelopes(FILE_3), 100)
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG, max_files=1), store, f"{root}/ckpt")
    assert _course_keys(spark, store) == EXPECTED_COURSES


def test_published_counters_are_read_by_day(spark, tmp_path):
    from clickflow.streaming.counter_table import batch_counts
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    land(landing, "all.parquet", _envelopes(FILE_1 + FILE_2 + FILE_3), 100)
    store = cp.CounterStore(f"{root}/store")
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG), store, f"{root}/ckpt")
    day = dt.date(2017, 10, 22)
    stored_course = spark.createDataFrame([(day, 130, 10)], "day date, course_id int, click_count long")
    stored_referer = spark.createDataFrame([], "day date, host string, course_id int, click_count long")
    course, _ = cp.publish_counter_tables(spark, store, stored_course, stored_referer, f"{root}/tables")
    one_day = counters(spark, course, first_day=day, last_day=day)
    assert {(r.course_id, r.click_count) for r in one_day.collect()} == {(130, 12), (7, 1)}
    files = batch_counts(spark, course, day, day).inputFiles()
    assert files and all("/day=2017-10-22/" in name for name in files)
    assert len(batch_counts(spark, course).inputFiles()) > len(files)


def test_batch_reports_and_observed_totals_add_up(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    for name, rows, age in (("a", FILE_1, 300), ("b", FILE_2, 200), ("c", FILE_3 + FILE_3, 100)):
        land(landing, f"{name}.parquet", _envelopes(rows), age)
    store = cp.CounterStore(f"{root}/store")
    cp.run_click_pipeline(stream_landed(spark, landing, ACCESS_LOG, max_files=1), store, f"{root}/ckpt")
    report = {r.batch_start: r[1:] for r in cp.batch_report(spark, store).collect()}
    first = dt.datetime(2017, 10, 22, 10, 0)
    # messages, rejected, course_clicks, other_lines, counters
    assert report == {first: (3, 0, 3, 0, 2), first + dt.timedelta(minutes=1): (2, 1, 1, 0, 1)}
    totals = sorted(r[0:5] for r in cp.batch_totals(spark, store).select(
        "batch_id", "deliveries", "messages", "rejected", "course_clicks").collect())
    # The copy in the second file is gone before the batch is read, those in the third are dropped in it.
    assert totals == [(0, 2, 2, 0, 2), (1, 1, 1, 0, 1), (2, 4, 2, 1, 1)]


def test_fold_by_key_resumes_from_checkpoint(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    schema = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("puts", T.LongType())])
    land(landing, "a.parquet", _puts(["u1", "u1", "u2"]), 300)
    run_until_drained(start_fold_by_key(stream_landed(spark, landing, CELL_PUTS, 1).select("row_key"),
                                           ["row_key"], COUNT_ROWS, out, ckpt))
    land(landing, "b.parquet", _puts(["u1", "u3"]), 100)
    run_until_drained(start_fold_by_key(stream_landed(spark, landing, CELL_PUTS, 1).select("row_key"),
                                           ["row_key"], COUNT_ROWS, out, ckpt))
    got = latest_per_key(spark, out, schema, ["row_key"]).collect()
    assert {r.row_key: r.puts for r in got} == {"u1": 3, "u2": 1, "u3": 1}


def test_live_folder_app_counts_words_with_its_processing_time_trigger(spark, tmp_path):
    import os
    import time as _time
    from clickflow.plans.apps import dir_word_count_app
    folder, out, ckpt = (str(tmp_path / n) for n in ("texts", "out", "ckpt"))
    os.makedirs(folder)
    # Made-up text file already in the folder when the app starts.
    path = os.path.join(folder, "a.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("x y\ny\n")
    stamp = (int(_time.time()) // 5) * 5 - 100
    os.utime(path, (stamp, stamp))
    query = dir_word_count_app(spark, folder, out, ckpt, show=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r.word, r.total) for r in sw.interval_word_totals(spark, out).collect()}
    assert got == {("x", 1), ("y", 2)}


def test_stream_preview_prints_each_batch_in_order(spark, tmp_path, capsys):
    from clickflow.streaming.runner import start_preview
    landing = str(tmp_path / "landing")
    land(landing, "a.parquet", _text_file(["b", "a"], T0), 100)
    lines = stream_landed(spark, landing, TEXT_LINES).select("value")
    run_until_drained(start_preview(lines, str(tmp_path / "ckpt"), n=5, trigger=None))
    printed = capsys.readouterr().out
    assert "batch 0" in printed and printed.index("|a    |") < printed.index("|b    |")


def test_latest_per_key_compaction(spark, tmp_path):
    from clickflow.streaming.sinks import compact_latest
    root = str(tmp_path / "latest")
    schema = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("puts", T.LongType())])

    def emit(rows, batch_id):
        write_batch(spark.createDataFrame(rows, schema), root, batch_id)

    def latest():
        return {r.row_key: r.puts for r in latest_per_key(spark, root, schema, ["row_key"]).collect()}

    emit([("u1", 2), ("u2", 1)], 0)
    emit([("u1", 3)], 1)
    assert compact_latest(spark, root, schema, ["row_key"]) == 1
    assert latest() == {"u1": 3, "u2": 1}
    emit([("u2", 5), ("u3", 1)], 2)
    assert latest() == {"u1": 3, "u2": 5, "u3": 1}
    emit([("u1", 3)], 1)
    assert latest() == {"u1": 3, "u2": 5, "u3": 1}


def test_late_messages_count_however_the_input_is_cut(spark, tmp_path):
    """Three clicks in three files, the last three hours old, and a copy of the first in a fourth."""
    # Made-up access lines.
    line = "1.2.3.4\t2026-03-02 10:00:00\t\"GET /class/7.html HTTP/1.1\"\t200\t-"
    arrivals = [dt.datetime(2026, 3, 2, 12), dt.datetime(2026, 3, 2, 13), dt.datetime(2026, 3, 2, 9)]
    rows = [(i, "access-log", 0, None, line, at) for i, at in enumerate(arrivals)]
    landing = str(tmp_path / "landing")
    for max_files in (1, None):
        root = str(tmp_path / f"run-{max_files}")
        store = cp.CounterStore(f"{root}/store")
        for step, row in enumerate([*rows, rows[0]]):
            if max_files is None and step:
                break
            if max_files:
                spark.createDataFrame([row], ACCESS_LOG_ROW).coalesce(1).write.mode("append").parquet(landing)
            stream = spark.readStream.schema(spark.read.parquet(landing).schema)
            stream = stream.option("maxFilesPerTrigger", max_files) if max_files else stream
            # Each call continues from the checkpoint, like a restarted job.
            cp.run_click_pipeline(stream.parquet(landing), store, f"{root}/checkpoint")
        assert cp.course_deltas(spark, store).groupBy().sum("click_count").first()[0] == 3

    stored = spark.createDataFrame([(dt.date(2026, 3, 2), "-", 7, 10)],
                                   "day date, host string, course_id int, click_count long")
    for _ in range(2):
        course, _ = cp.publish_counter_tables(spark, store, stored, stored, str(tmp_path / "published"))
        assert counters(spark, course).groupBy().sum("click_count").first()[0] == 13


ACCESS_LOG_ROW = ("msg_offset long, topic string, kafka_partition int, msg_key binary, value string, "
                  "arrival_ts timestamp")
