"""Health checks of the message bus and the log agents.

These watch delivery rather than content: redelivered copies per partition,
consumer progress per partition, and events landed per agent host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.times import utc_date
from clickflow.session import use_utc
from clickflow.sources.tables import MESSAGE_ID, distinct_messages, read_table


def duplicate_delivery_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct messages, extra copies, most copies of one message.

    Two partial aggregates: rows per message id, then per partition. A
    partition that holds a third of the bus is still combined map-side.
    """
    per_message = (read_table(spark, tables_dir, "access_log").select(*MESSAGE_ID)
                   .groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("n")))
    return per_message.groupBy("topic", "kafka_partition").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
        F.max("n").alias("max_copies"))


def topic_partition_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of the word messages: offset range, arrival span, tombstones."""
    use_utc(spark)
    messages = distinct_messages(read_table(spark, tables_dir, "word_messages").select(
        *MESSAGE_ID, "arrival_ts", F.col("value").isNull().alias("__null_value")))
    return messages.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count(F.when(F.col("__null_value"), 1)).alias("null_values"))


def agent_event_counts_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed agent events per sending host and landing day (UTC); every row counts."""
    events = read_table(spark, tables_dir, "agent_events").select(
        utc_date("landed_ts").alias("day"),
        F.try_element_at("headers", F.lit("host")).alias("host"),
        (F.octet_length("body") == 0).alias("__empty"))
    return events.groupBy("day", "host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("__empty"), 1)).alias("empty_bodies"))


DUPLICATE_DELIVERY_COUNTS_SQL = """
SELECT topic, kafka_partition, sum(n) AS rows, count(*) AS messages,
       sum(n) - count(*) AS copies, max(n) AS max_copies
FROM (SELECT topic, kafka_partition, msg_offset, count(*) AS n FROM access_log GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, kafka_partition, count(*) AS messages, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(*) FILTER (WHERE v IS NULL) AS null_values
FROM (SELECT topic, kafka_partition, msg_offset, any_value(arrival_ts) AS arrival_ts, any_value(value) AS v
      FROM word_messages GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

AGENT_EVENT_COUNTS_BY_HOST_SQL = """
SELECT CAST(timezone('UTC', landed_ts) AS DATE) AS day, headers['host'] AS host,
       count(*) AS events, count(*) FILTER (WHERE octet_length(body) = 0) AS empty_bodies
FROM agent_events GROUP BY 1, 2
"""
