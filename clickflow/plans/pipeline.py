"""The click counter pipeline run over the landed access-log table.

``click_counter_app`` is the live entry point (brokers, group, topics); the
``*_job`` functions drain the landed envelope table through the very same
pipeline and read the resulting counters back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.times import utc_date
from clickflow.operators.counters import COURSE_TABLE, REFERER_TABLE, course_row_key, referer_row_key
from clickflow.plans.clicks import PARSED_LOG_SQL, clicks_from_log
from clickflow.plans.counters import stored_counters
from clickflow.session import fresh_dir, use_utc
from clickflow.sources.streams import stream_kafka, stream_table
from clickflow.streaming import click_pipeline as cp
from clickflow.streaming.counter_table import START, CounterTable, counter_history, counters, merge_counts
from clickflow.streaming.sinks import read_table_folder


def click_counter_app(spark: SparkSession, brokers: str, group: str, topics: str,
                      store_root: str, checkpoint: str, trigger: str = "60 seconds"):
    """Live job: subscribe to the access-log topics and keep both counter stores current.

    Offsets are tracked in the checkpoint, so each is read once per query and
    copies are dropped within each batch, without per-message state.
    """
    use_utc(spark)
    stream = stream_kafka(spark, brokers, topics, group=group, starting_offsets="earliest")
    return cp.start_click_pipeline(stream.withColumn("value", F.col("value").cast("string")),
                                   cp.CounterStore(store_root), checkpoint, trigger, copies="batch")


def drain_landed_log(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> cp.CounterStore:
    """Run the pipeline over the landed access-log table into a fresh store.

    ``max_files`` bounds each micro-batch of a large backfill.
    """
    use_utc(spark)
    root = fresh_dir(spark, "click-pipeline")
    store = cp.CounterStore(f"{root}/store")
    cp.run_click_pipeline(stream_table(spark, tables_dir, "access_log", max_files), store,
                          f"{root}/checkpoint")
    return store


def published_tables(spark: SparkSession, tables_dir: str) -> tuple[CounterTable, CounterTable]:
    """Run the pipeline over the whole log and merge its clicks into new course and referer counter tables."""
    store = drain_landed_log(spark, tables_dir)
    return cp.publish_counter_tables(spark, store, stored_counters(spark, tables_dir, COURSE_TABLE),
                                     stored_counters(spark, tables_dir, REFERER_TABLE), f"{store.root}/tables")


def click_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored course counters plus every click of the log: (day, course_id, click_count)."""
    return counters(spark, published_tables(spark, tables_dir)[0])


def click_referer_counter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored referer counters plus every click: (day, host, course_id, click_count)."""
    return counters(spark, published_tables(spark, tables_dir)[1])


def click_deltas_per_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deltas each 60-second arrival batch adds: (batch_start, day, course_id, click_count)."""
    store = drain_landed_log(spark, tables_dir)
    return cp.course_deltas(spark, store)


def click_batch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, rejects, clicks and changed counters of each 60-second arrival batch, to see if messages go missing."""
    return cp.batch_report(spark, drain_landed_log(spark, tables_dir))


def arrivals(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks per arrival date, as the batches of a counter table."""
    batch = F.unix_date(utc_date("arrival_ts")).cast("long").alias("batch")
    return clicks.groupBy(batch, *keys).agg(F.count("*").alias("click_count"))


def counter_merge_job(spark: SparkSession, tables_dir: str, merges: int = 2) -> DataFrame:
    """The stored counter tables after merging each arrival day's clicks in turn.

    Every merge runs ``merges`` times, as a scheduler that retries would do;
    that changes nothing. The log is read and counted once, and each merge
    rewrites only the days it has clicks for.
    """
    root = fresh_dir(spark, "merged-counters")
    clicks = clicks_from_log(spark, tables_dir, ["day", "host", "course_id"], extra=["arrival_ts"])
    keyed = arrivals(clicks, ["day", "host", "course_id"]).select("batch", "day", "click_count", F.inline(F.array(
        F.struct(F.lit(COURSE_TABLE).alias("counter_table"), course_row_key("day", "course_id").alias("row_key")),
        F.struct(F.lit(REFERER_TABLE).alias("counter_table"),
                 referer_row_key("day", "host", "course_id").alias("row_key")))))
    (keyed.groupBy("batch", "day", "counter_table", "row_key").agg(F.sum("click_count").alias("click_count"))
     .repartition("batch").write.partitionBy("batch").parquet(f"{root}/arrivals"))
    counts = read_table_folder(spark, f"{root}/arrivals", "day date, counter_table string, row_key string, click_count long, batch long")
    table = CounterTable(f"{root}/counters", "counter_table string, row_key string")
    merge_counts(table, stored_counters(spark, tables_dir).withColumn("batch", F.lit(START).cast("long")))
    for (batch,) in counts.select("batch").distinct().orderBy("batch").collect():
        for _ in range(merges):
            merge_counts(table, counts.where(F.col("batch") == batch))
    return counters(spark, table).drop("day")


def counter_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course counters as they stood after each arrival date: (day, course_id, as_of, click_count).

    Any day's report can so be shown again as it was on a later date.
    """
    table = CounterTable(f"{fresh_dir(spark, 'counter-history')}/counters", "course_id int")
    stored = stored_counters(spark, tables_dir, COURSE_TABLE).withColumn("batch", F.lit(START).cast("long"))
    merge_counts(table, stored)
    clicks = clicks_from_log(spark, tables_dir, ["day", "course_id"], extra=["arrival_ts"])
    merge_counts(table, arrivals(clicks, ["day", "course_id"]))
    return counter_history(spark, table).select(
        "day", "course_id", F.date_from_unix_date(F.col("batch").cast("int")).alias("as_of"), "click_count")


# DuckDB statements of the pipeline's outputs over the same tables, for the tests.
_STORED_SQL = """
, s AS (
  SELECT counter_table, click_count,
         try_strptime(substr(row_key, 1, 8), '%Y%m%d')::DATE AS day,
         substr(row_key, instr(row_key, '_') + 1,
                length(row_key) - instr(row_key, '_') - length(split_part(row_key, '_', -1)) - 1) AS host,
         TRY_CAST(split_part(row_key, '_', -1) AS INTEGER) AS course_id
  FROM counter_cells
)
"""

CLICK_COUNTER_SQL = PARSED_LOG_SQL + _STORED_SQL + """
SELECT day, course_id, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT day, course_id, click_count AS n FROM s WHERE counter_table = 'course_clickcount'
  UNION ALL SELECT day, course_id, 1 FROM clicks) GROUP BY 1, 2
"""

CLICK_REFERER_COUNTER_SQL = PARSED_LOG_SQL + _STORED_SQL + """
SELECT day, host, course_id, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT day, host, course_id, click_count AS n FROM s WHERE counter_table = 'course_search_clickcount'
  UNION ALL SELECT day, host, course_id, 1 FROM clicks) GROUP BY 1, 2, 3
"""

CLICK_DELTAS_PER_BATCH_SQL = PARSED_LOG_SQL + """
SELECT to_timestamp(floor(epoch(arrival_ts) / 60) * 60) AS batch_start, day, course_id, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3
"""

COUNTER_MERGE_SQL = PARSED_LOG_SQL + """
SELECT counter_table, row_key, CAST(sum(n) AS BIGINT) AS click_count FROM (
  SELECT counter_table, row_key, click_count AS n FROM counter_cells
  UNION ALL SELECT 'course_clickcount', strftime(day, '%Y%m%d') || '_' || course_id, 1 FROM clicks
  UNION ALL SELECT 'course_search_clickcount', strftime(day, '%Y%m%d') || '_' || host || '_' || course_id, 1 FROM clicks)
GROUP BY 1, 2
"""

CLICK_BATCH_REPORT_SQL = PARSED_LOG_SQL + """
SELECT to_timestamp(floor(epoch(arrival_ts) / 60) * 60) AS batch_start, count(*) AS messages,
       count(error) AS rejected,
       count(*) FILTER (error IS NULL AND course_id <> 0) AS course_clicks,
       count(*) FILTER (error IS NULL AND course_id = 0) AS other_lines,
       count(DISTINCT (CAST(event_time AS DATE), course_id)) FILTER (error IS NULL AND course_id <> 0) AS counters
FROM parsed GROUP BY 1
"""

COUNTER_HISTORY_SQL = PARSED_LOG_SQL + _STORED_SQL + """
, arrived AS (
  SELECT day, course_id, CAST(arrival_ts AS DATE) AS as_of, count(*) AS n FROM clicks GROUP BY 1, 2, 3
)
SELECT a.day, a.course_id, a.as_of, CAST(coalesce(s.click_count, 0) + sum(a.n) OVER (
         PARTITION BY a.day, a.course_id ORDER BY a.as_of) AS BIGINT) AS click_count
FROM arrived a LEFT JOIN s ON s.day = a.day AND s.course_id = a.course_id AND s.counter_table = 'course_clickcount'
"""
