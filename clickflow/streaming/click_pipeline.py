"""The click counter pipeline: access-log stream to daily click counters.

One micro-batch (60 seconds on a live bus):

1. drop redelivered copies of a message, also of one from an earlier batch;
2. parse every line once and persist the parsed batch;
3. write unreadable lines aside with their reason;
4. count course clicks per (arrival minute, day, course) and per
   (arrival minute, day, host, course) and write both as this batch's deltas;
5. report how many messages each arrival minute brought and what became of them.

Each output is written under ``batch_id=N`` with overwrite, so a batch that
Spark replays after a failure replaces its deltas instead of adding them
twice. ``publish_counter_tables`` merges the deltas into the counter tables.
Late lines simply add to the day they carry; nothing is dropped for being
late, so the totals do not depend on how the input is cut into batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.clicks import referer_host_segment
from clickflow.functions.times import floor_to_seconds, utc_date
from clickflow.operators.parse import parse_clicks
from clickflow.schemas import BATCH_REPORTS, BATCH_TOTALS, COURSE_DELTAS, REFERER_DELTAS, REJECTS
from clickflow.sources.tables import MESSAGE_ID
from clickflow.streaming.copies import new_messages
from clickflow.streaming.counter_table import START, CounterTable, merge_counts
from clickflow.streaming.runner import run_until_drained, start_foreach_batch
from clickflow.streaming.sinks import read_batches, stored_rows, sum_batches, write_batch

# Length of one counting batch on a live bus, in seconds.
BATCH_SECONDS = 60


@dataclass(frozen=True)
class CounterStore:
    """Folders of one pipeline's outputs: click deltas, rejects, reports and delivered offsets."""

    root: str

    @property
    def course_deltas(self) -> str:
        return f"{self.root}/course_deltas"

    @property
    def referer_deltas(self) -> str:
        return f"{self.root}/referer_deltas"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen_messages"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def reports(self) -> str:
        return f"{self.root}/batch_reports"

    @property
    def totals(self) -> str:
        return f"{self.root}/batch_totals"


def process_click_batch(batch: DataFrame, batch_id: int, store: CounterStore,
                        dedup_in_batch: bool = False) -> None:
    """Parse one batch once and write its rejects, both sets of click deltas and its report.

    What is cached between the writes is narrow: the raw line is kept only for
    rejected rows, and all others are counted per (arrival minute, day, host,
    course). With ``dedup_in_batch`` copies are dropped here, after the
    narrowing, with a plain batch aggregate.

    The batch's totals are observed while the report is written, so they need
    no pass of their own.
    """
    parsed = parse_clicks(batch.select(*MESSAGE_ID, "value", "arrival_ts"),
                          keep=MESSAGE_ID + ["value", "arrival_ts"])
    is_click = F.col("error").isNull() & (F.col("course_id") != 0)
    narrow = parsed.select(
        *MESSAGE_ID, "error", is_click.alias("click"),
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        floor_to_seconds("arrival_ts", BATCH_SECONDS).alias("batch_start"),
        F.when(is_click, utc_date("event_time")).alias("day"),
        F.when(is_click, referer_host_segment("referer")).alias("host"),
        F.when(is_click, F.col("course_id")).alias("course_id"))
    narrow = (narrow.groupBy(*narrow.columns).agg(F.count("*").alias("deliveries")) if dedup_in_batch
              else narrow.withColumn("deliveries", F.lit(1))).persist()
    counts = narrow.groupBy("batch_start", "day", "host", "course_id").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("messages"), F.count("error").alias("rejected"),
        F.count_if("click").alias("click_count")).persist()
    totals = Observation()
    try:
        report = counts.withColumnRenamed("click_count", "course_clicks").groupBy("batch_start").agg(
            *(F.sum(name).alias(name) for name in BATCH_TOTALS.names))
        report = report.observe(totals, *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in BATCH_TOTALS.names))
        write_batch(report.select(*BATCH_REPORTS.names), store.reports, batch_id)
        write_batch(narrow.where("error IS NOT NULL").select(*MESSAGE_ID, "value", "error"), store.rejects, batch_id)
        by_host = counts.where("click_count > 0").select("batch_start", "day", "host", "course_id", "click_count")
        write_batch(by_host, store.referer_deltas, batch_id)
        write_batch(by_host.groupBy("batch_start", "day", "course_id").agg(F.sum("click_count").alias("click_count")),
                    store.course_deltas, batch_id)
        write_batch(batch.sparkSession.createDataFrame([totals.get], BATCH_TOTALS), store.totals, batch_id)
    finally:
        counts.unpersist()
        narrow.unpersist()


def start_click_pipeline(envelopes: DataFrame, store: CounterStore, checkpoint: str,
                         trigger: str | None = f"{BATCH_SECONDS} seconds", copies: str = "stored"):
    """Start the pipeline on a stream of envelopes; returns the running query.

    ``copies`` says where redelivered copies can be:

    * ``"stored"`` (landed files, where a message can land twice in different
      files): copies are dropped across batches with the offsets stored beside
      the counters;
    * ``"batch"`` (a bus read with checkpointed offsets, where an offset is
      read once per query and a replayed batch overwrites its own output):
      copies are dropped within each batch only, with no state per message.
    """
    envelopes = envelopes.select(*MESSAGE_ID, "value", "arrival_ts")
    if copies not in ("stored", "batch"):
        raise ValueError("copies must be 'stored' or 'batch'")

    def handle(batch: DataFrame, batch_id: int) -> None:
        repeated = True
        if copies == "stored":
            batch, repeated = new_messages(batch, batch_id, store.seen)
        process_click_batch(batch, batch_id, store, repeated)

    return start_foreach_batch(envelopes, handle, checkpoint, trigger)


def run_click_pipeline(envelopes: DataFrame, store: CounterStore, checkpoint: str,
                       copies: str = "stored") -> None:
    """Drain everything available through the pipeline (backfill or catch-up run)."""
    run_until_drained(start_click_pipeline(envelopes, store, checkpoint, None, copies))


def course_deltas(spark: SparkSession, store: CounterStore) -> DataFrame:
    """Click deltas per (arrival minute, day, course), summed over micro-batches."""
    return sum_batches(spark, store.course_deltas, COURSE_DELTAS,
                       ["batch_start", "day", "course_id"], "click_count")


def referer_deltas(spark: SparkSession, store: CounterStore) -> DataFrame:
    return sum_batches(spark, store.referer_deltas, REFERER_DELTAS,
                       ["batch_start", "day", "host", "course_id"], "click_count")


def rejected_lines(spark: SparkSession, store: CounterStore) -> DataFrame:
    return read_batches(spark, store.rejects, REJECTS).drop("batch_id")


def course_counters(spark: SparkSession, store: CounterStore, stored: DataFrame) -> DataFrame:
    """Stored (day, course_id, click_count) counters plus all deltas, without publishing them."""
    deltas = course_deltas(spark, store).select("day", "course_id", "click_count")
    both = stored.select("day", "course_id", "click_count").unionByName(deltas)
    return both.groupBy("day", "course_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def referer_counters(spark: SparkSession, store: CounterStore, stored: DataFrame) -> DataFrame:
    """Stored (day, host, course_id, click_count) counters plus all deltas, without publishing them."""
    deltas = referer_deltas(spark, store).select("day", "host", "course_id", "click_count")
    both = stored.select("day", "host", "course_id", "click_count").unionByName(deltas)
    return both.groupBy("day", "host", "course_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count"))


def batch_report(spark: SparkSession, store: CounterStore) -> DataFrame:
    """What became of the messages of each arrival minute.

    messages = rejected + course_clicks + other_lines; ``counters`` says how
    many (day, course) counters the minute's clicks changed.
    """
    keys = F.struct("day", "course_id")
    changed = course_deltas(spark, store).groupBy("batch_start").agg(F.count(keys).alias("counters"))
    names = ["messages", "rejected", "course_clicks"]
    report = stored_rows(spark, store.reports, BATCH_REPORTS).groupBy("batch_start").agg(
        *(F.sum(name).alias(name) for name in names))
    return report.join(changed, "batch_start", "left").select(
        "batch_start", *names, (F.col("messages") - F.col("rejected") - F.col("course_clicks")).alias("other_lines"),
        F.coalesce("counters", F.lit(0)).alias("counters"))


def batch_totals(spark: SparkSession, store: CounterStore) -> DataFrame:
    """Per micro-batch: rows delivered, messages counted once, and how many were rejected or clicks."""
    return read_batches(spark, store.totals, BATCH_TOTALS)


def publish_counter_tables(spark: SparkSession, store: CounterStore, stored_course: DataFrame,
                           stored_referer: DataFrame, out_root: str,
                           since: dt.date | None = None) -> tuple[CounterTable, CounterTable]:
    """Merge the pipeline's deltas into the course and referer counter tables under ``out_root``.

    Both tables begin with the stored counters. Deltas are merged per arrival
    date and replace what the same date added before, so publishing again never
    counts a click twice. ``since`` leaves out earlier arrival dates; give it
    the date of the last publication and only days that were clicked since are
    rewritten. Run it on a schedule, not from inside the stream.
    """
    tables = []
    for name, keys, deltas, stored in (
            ("course_clickcount", "course_id int", course_deltas(spark, store), stored_course),
            ("course_search_clickcount", "host string, course_id int", referer_deltas(spark, store), stored_referer)):
        table = CounterTable(f"{out_root}/{name}", keys)
        arrival = F.unix_date(utc_date("batch_start"))
        if since is not None:
            deltas = deltas.where(F.col("batch_start") >= F.lit(since))
        added = deltas.groupBy(*table.columns, arrival.cast("long").alias("batch")).agg(F.sum("click_count").alias("click_count"))
        begun = stored.select(*table.columns, F.lit(START).cast("long").alias("batch"), "click_count")
        merge_counts(table, begun.unionByName(added), replace=True)
        tables.append(table)
    return tuple(tables)
