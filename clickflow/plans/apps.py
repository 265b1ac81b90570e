"""Live entry points: each wires a live source to one of the stream jobs.

Every function starts a streaming query and returns it (call
``awaitTermination()`` to block). ``out`` and ``checkpoint`` must be shared
folders on a cluster; a restarted app with the same checkpoint resumes where
it stopped. Lines from sockets carry no arrival time, so they are labelled
with the time their micro-batch runs; file, bus and agent sources carry
their own.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import decode_utf8, strip_controls
from clickflow.sources.streams import stream_agent_events, stream_kafka, stream_socket, stream_text_dir
from clickflow.sources.tables import inline_table
from clickflow.streaming import words as sw
from clickflow.streaming.jdbc import start_jdbc_word_totals

# Micro-batch interval of the word, record and blacklist apps.
WORD_TRIGGER = "5 seconds"


def _socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    return stream_socket(spark, host, port).withColumn("arrival_ts", F.current_timestamp())


def socket_word_count_app(spark: SparkSession, host: str, port: int, out: str, checkpoint: str,
                          sep: str = " ", show: bool = True):
    """Word counts of each 5-second batch of lines received over TCP (``sep='\\t'`` for tabs)."""
    return sw.start_interval_word_counts(_socket_lines(spark, host, port), out, checkpoint,
                                         sep=sep, trigger=WORD_TRIGGER, show=show)


def dir_word_count_app(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       max_files: int | None = None, show: bool = True):
    """Word counts per 5-second interval of text files appearing in ``folder`` (existing ones too)."""
    return sw.start_interval_word_counts(stream_text_dir(spark, folder, max_files), out, checkpoint,
                                         trigger=WORD_TRIGGER, show=show)


def _bus_values(spark: SparkSession, brokers: str, topics: str, **options) -> DataFrame:
    # The checkpoint tracks offsets, so each message is read once.
    messages = stream_kafka(spark, brokers, topics, **options)
    return messages.select(decode_utf8("value").alias("value"), "arrival_ts",
                           "topic", "kafka_partition", "msg_offset")


def kafka_word_count_app(spark: SparkSession, brokers: str, topics: str, out: str, checkpoint: str,
                         **options):
    """Word counts per 5-second interval of message values from comma-separated topics."""
    return sw.start_interval_word_counts(_bus_values(spark, brokers, topics, **options), out, checkpoint,
                                         trigger=WORD_TRIGGER)


def kafka_record_count_app(spark: SparkSession, brokers: str, topics: str, out: str, checkpoint: str,
                           **options):
    """Number of distinct messages per 5-second interval."""
    return sw.start_interval_record_counts(_bus_values(spark, brokers, topics, **options), out, checkpoint,
                                           trigger=WORD_TRIGGER)


def agent_word_count_app(spark: SparkSession, folder: str, out: str, checkpoint: str):
    """Word counts per 5-second interval of decoded, trimmed bodies of agent events landed in ``folder``."""
    events = stream_agent_events(spark, folder)
    lines = events.select(strip_controls(decode_utf8("body")).alias("value"),
                          F.col("landed_ts").alias("arrival_ts"))
    return sw.start_interval_word_counts(lines, out, checkpoint, trigger=WORD_TRIGGER)


def sql_word_count_app(spark: SparkSession, host: str, port: int, out: str, checkpoint: str):
    """Per batch, the batch's words as a temporary view counted by a grouped SQL query."""
    return sw.start_interval_sql_counts(_socket_lines(spark, host, port), out, checkpoint,
                                        trigger=WORD_TRIGGER)


def stateful_word_count_app(spark: SparkSession, host: str, port: int, out: str, checkpoint: str,
                            output_mode: str = "complete"):
    """Running word totals since the app first started, kept in checkpointed state."""
    return sw.start_running_word_counts(stream_socket(spark, host, port), out, checkpoint,
                                        output_mode=output_mode, trigger=WORD_TRIGGER)


def blacklist_filter_app(spark: SparkSession, host: str, port: int, blacklist: DataFrame | list[str],
                         out: str, checkpoint: str):
    """Lines ``id,name`` whose name is not on the (static) blacklist, written unchanged.

    The blacklist is a table with a ``name`` column or a short list of names.
    """
    lines = stream_socket(spark, host, port)
    if isinstance(blacklist, list):
        blacklist = inline_table(spark, [(name,) for name in blacklist], "name string")
    return sw.start_blacklist_filter(lines, blacklist, out, checkpoint, trigger=WORD_TRIGGER)


def jdbc_word_total_app(spark: SparkSession, host: str, port: int, url: str, table: str, writer_id: str,
                        connect: Callable[[], object], checkpoint: str, **jdbc_options: str):
    """Each batch's word counts added into a relational table of running totals, once per batch."""
    return start_jdbc_word_totals(stream_socket(spark, host, port), url, table, writer_id, connect,
                                  checkpoint, trigger=WORD_TRIGGER, **jdbc_options)
