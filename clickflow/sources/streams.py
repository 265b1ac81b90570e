"""Streaming readers: landed tables, text folders, agent files, sockets, Kafka.

All of them return a streaming DataFrame with a declared schema, so the same
transforms run on a live bus or on files landed from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import AGENT_EVENTS, TABLE_SCHEMAS
from clickflow.session import list_in_few_tasks, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<tables_dir>/<name>.parquet`` with its declared schema.

    A table written by Spark is a folder of part files; new files landing in
    it are picked up as they arrive, and files already present are read
    first (backfill). A table kept as a single local file is streamed from
    its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_landed(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files landed in a folder (by a bus or agent writer) as a stream.

    Files are taken oldest first; ``max_files`` bounds each trigger, and files
    already present when the query starts are read too.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_text_dir(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files appearing in a folder, files already present included.

    Columns: ``value`` (the line), ``file_name`` and ``arrival_ts`` (the file's
    modification time). ``max_files`` limits files per trigger.
    """
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.load(path)
    return lines.select("value", F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("arrival_ts"))


def stream_text_lines(spark: SparkSession, path: str, archive: str, max_files: int | None = None) -> DataFrame:
    """Lines of all text files below a folder, exactly as they are, with their file and its block.

    Only a newline ends a line. Files that were read move to ``archive``, where
    they keep their path, once the next batch begins. Landing folders can hold
    many small files, so the session is set to list them in few tasks.
    """
    list_in_few_tasks(spark)
    reader = (spark.readStream.format("text").schema("value string").option("lineSep", "\n")
              .option("recursiveFileLookup", "true").option("cleanSource", "archive").option("sourceArchiveDir", archive))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path).select("value", F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.file_block_start").alias("block"))


def stream_agent_events(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Agent events landed as Parquet files: header map and byte body, schema declared."""
    reader = spark.readStream.schema(AGENT_EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP peer as ``value`` rows.

    The socket source cannot replay, so it suits demonstrations only; use a
    message bus or a landing folder for jobs that must survive restarts.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def kafka_options(brokers: str, topics: str | list[str], group: str | None = None,
                  starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                  min_partitions: int | None = None, **extra: str) -> dict[str, str]:
    """Source options for subscribing to comma-separated topics.

    The consumer group becomes ``groupIdPrefix``; committed progress lives in
    the query checkpoint, so a restarted query resumes from its offsets.
    """
    if not isinstance(topics, str):
        topics = ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(t.strip() for t in topics.split(",") if t.strip()),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group:
        opts["groupIdPrefix"] = group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update({k.replace("__", "."): str(v) for k, v in extra.items()})
    return opts


def envelope(messages: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the envelope the jobs use."""
    return messages.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), "value", F.col("timestamp").alias("arrival_ts"))


def stream_kafka(spark: SparkSession, brokers: str, topics: str | list[str], **options) -> DataFrame:
    """Subscribe to topics; rows are envelopes (topic, kafka_partition, msg_offset, msg_key, value, arrival_ts)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(brokers, topics, **options).items():
        reader = reader.option(key, value)
    return envelope(reader.load())


def subscribed(messages: DataFrame, topics: str | list[str]) -> DataFrame:
    """Messages of the given comma-separated topics only (a landed bus holds all topics)."""
    if isinstance(topics, str):
        topics = [t.strip() for t in topics.split(",") if t.strip()]
    return messages.where(F.col("topic").isin(list(topics)))
