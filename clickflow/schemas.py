"""Declared schemas of the inputs; streams never infer their schema."""

from __future__ import annotations

from pyspark.sql import types as T

# Message-bus envelope of raw access lines as landed in tables.
ACCESS_LOG = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Message-bus envelope of free-text messages.
WORD_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Events that log agents landed as files.
AGENT_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
    T.StructField("landed_file", T.StringType()),
    T.StructField("landed_ts", T.TimestampType()),
])

# Lines of text files, one row per line.
TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Lines received over a socket, with the time each came in.
SOCKET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

# Comma-separated user-stream lines.
NAME_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Requests to set one cell of a wide-column store.
CELL_PUTS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

# Click delta rows a pipeline batch adds to the course counters.
COURSE_DELTAS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
])

# Click delta rows a pipeline batch adds to the referer counters.
REFERER_DELTAS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("host", T.StringType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
])

# Messages of each arrival minute in one batch of the click pipeline, and what became of them.
BATCH_REPORTS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("messages", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("course_clicks", T.LongType()),
])

# Totals of one batch of the click pipeline; deliveries include copies.
BATCH_TOTALS = T.StructType([
    T.StructField("deliveries", T.LongType()),
    T.StructField("messages", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("course_clicks", T.LongType()),
])

# Per-interval word counts written by the windowed word jobs.
INTERVAL_WORDS = T.StructType([
    T.StructField("interval_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])

# Running word totals of the stateful word count.
WORD_TOTALS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])

# Word-total deltas added to a stored table of running totals.
WORD_DELTAS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("wordcount", T.LongType()),
])

# Parsed access lines that failed, kept aside with their reason.
REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLE_SCHEMAS = {
    "access_log": ACCESS_LOG,
    "word_messages": WORD_MESSAGES,
    "agent_events": AGENT_EVENTS,
    "text_lines": TEXT_LINES,
    "socket_lines": SOCKET_LINES,
    "name_lines": NAME_LINES,
    "cell_puts": CELL_PUTS,
}
