"""Stream jobs run over the landed tables.

Each job streams a table (files already present are read first), drains it
through the same streaming code a live source would feed, and reads the
job's output back as a DataFrame. Outputs and checkpoints go to a fresh
folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.text import decode_utf8, strip_controls
from clickflow.operators.envelopes import decode_event_bodies, message_values
from clickflow.operators.words import word_count
from clickflow.schemas import ACCESS_LOG, AGENT_EVENTS, INTERVAL_WORDS, TEXT_LINES, WORD_DELTAS
from clickflow.session import fresh_dir, use_utc
from clickflow.sources.streams import stream_table, subscribed
from clickflow.sources.tables import MESSAGE_ID, distinct_messages, read_table
from clickflow.streaming import keyed_words as kw
from clickflow.streaming import words as sw
from clickflow.streaming.activity import ACTIVITY, longest_streak
from clickflow.streaming.folds import COUNT_ROWS, folded_states, start_fold_by_key
from clickflow.streaming.runner import run_until_drained, start_foreach_batch, trigger_options
from clickflow.streaming.kafka import to_messages
from clickflow.streaming.sinks import read_batches, sum_batches, write_batch

# Topics the word and record jobs subscribe to.
WORD_TOPICS = "words,words-b"
RECORD_TOPICS = "words,words-b,chatter"
ACCESS_TOPICS = "access-log,access-log-m"


def _run_dir(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def drain_to_table(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append every row of a stream to a Parquet table until the input is drained."""
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint)
             .trigger(**trigger_options(None)).start())
    run_until_drained(query)


def _text_stream(spark, tables_dir, max_files=None) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, tables_dir, "text_lines", max_files) \
        .select("value", F.col("file_mtime").alias("arrival_ts"), "file_name", "line_no")


def _interval_job(spark, lines, sep=" ", redelivered=False) -> DataFrame:
    out, checkpoint = _run_dir(spark, "interval-words")
    run_until_drained(sw.start_interval_word_counts(lines, out, checkpoint, sep=sep, trigger=None,
                                                    seen=f"{checkpoint}-seen" if redelivered else None))
    return sw.interval_word_totals(spark, out)


def dir_stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second arrival interval of text files streamed from a folder."""
    return _interval_job(spark, _text_stream(spark, tables_dir))


def socket_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second interval of a captured socket session, replayed as a stream."""
    use_utc(spark)
    lines = stream_table(spark, tables_dir, "socket_lines")
    return _interval_job(spark, lines.select("value", F.col("received_ts").alias("arrival_ts")))


def tab_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second arrival interval, tokens separated by TAB."""
    return _interval_job(spark, _text_stream(spark, tables_dir), sep="\t")


def _word_message_stream(spark, tables_dir, topics) -> DataFrame:
    use_utc(spark)
    messages = subscribed(stream_table(spark, tables_dir, "word_messages"), topics)
    return messages.select(*MESSAGE_ID, "value", "arrival_ts")


def kafka_word_count_job(spark: SparkSession, tables_dir: str, topics: str = WORD_TOPICS) -> DataFrame:
    """Words in message values per 5-second arrival interval; each message counted once."""
    messages = _word_message_stream(spark, tables_dir, topics)
    lines = messages.select(*MESSAGE_ID, decode_utf8("value").alias("value"), "arrival_ts")
    return _interval_job(spark, lines, redelivered=True)


def kafka_record_count_job(spark: SparkSession, tables_dir: str, topics: str = RECORD_TOPICS) -> DataFrame:
    """Distinct messages per 5-second arrival interval (tombstones count)."""
    messages = _word_message_stream(spark, tables_dir, topics)
    out, checkpoint = _run_dir(spark, "interval-records")
    run_until_drained(sw.start_interval_record_counts(messages, out, checkpoint, trigger=None,
                                                      seen=f"{checkpoint}-seen"))
    schema = T.StructType([INTERVAL_WORDS["interval_start"], INTERVAL_WORDS["total"]])
    return sum_batches(spark, out, schema, ["interval_start"], "total")


def agent_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of decoded, trimmed agent event bodies per 5-second landing interval."""
    use_utc(spark)
    events = stream_table(spark, tables_dir, "agent_events")
    lines = events.select(strip_controls(decode_utf8("body")).alias("value"),
                          F.col("landed_ts").alias("arrival_ts"))
    return _interval_job(spark, lines)


def sql_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, a grouped SQL count over the batch's words registered as a view."""
    out, checkpoint = _run_dir(spark, "sql-words")
    run_until_drained(sw.start_interval_sql_counts(_text_stream(spark, tables_dir), out, checkpoint,
                                                   trigger=None))
    return sw.interval_word_totals(spark, out)


def stateful_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals since the stream began, from checkpointed state."""
    out, checkpoint = _run_dir(spark, "running-words")
    run_until_drained(sw.start_running_word_counts(_text_stream(spark, tables_dir), out, checkpoint))
    return sw.running_word_totals(spark, out)


def _folded(spark, tables_dir, columns, fold) -> DataFrame:
    out, checkpoint = _run_dir(spark, "fold-by-key")
    puts = stream_table(spark, tables_dir, "cell_puts").select("row_key", *columns)
    run_until_drained(start_fold_by_key(puts, ["row_key"], fold, out, checkpoint))
    return folded_states(spark, out, "row_key string", fold)


def fold_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell puts folded into a running count per row key by a user fold."""
    return _folded(spark, tables_dir, [], COUNT_ROWS)


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running profile per user: puts, active days, longest streak of active days and newest version."""
    profiles = _folded(spark, tables_dir, ["version"], ACTIVITY)
    return profiles.select("row_key", "puts", F.size("days").cast("long").alias("active_days"),
                           longest_streak("days").alias("longest_streak"), "last_version")


def keyed_word_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals per message key; a message without a value removes its key's totals."""
    use_utc(spark)
    out, checkpoint = _run_dir(spark, "keyed-words")
    messages = stream_table(spark, tables_dir, "word_messages")
    run_until_drained(kw.start_keyed_word_totals(messages, out, checkpoint))
    return kw.keyed_word_totals(spark, out)


def blacklist_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-stream lines whose name is not on the blacklist, passed through unchanged."""
    out, checkpoint = _run_dir(spark, "blacklist-filter")
    lines = stream_table(spark, tables_dir, "name_lines").select("line_id", "value")
    blocked = read_table(spark, tables_dir, "blocked_names")
    run_until_drained(sw.start_blacklist_filter(lines, blocked, out, checkpoint, trigger=None))
    return spark.read.schema("line_id long, value string").parquet(out)


def stream_text_dir_job(spark: SparkSession, tables_dir: str, max_files: int = 1) -> DataFrame:
    """Every line of every text file, streamed ``max_files`` files per trigger."""
    out, checkpoint = _run_dir(spark, "text-dir")
    lines = stream_table(spark, tables_dir, "text_lines", max_files).select("file_name", "line_no", "value")
    drain_to_table(lines, out, checkpoint)
    return spark.read.schema(T.StructType([TEXT_LINES["file_name"], TEXT_LINES["line_no"],
                                           TEXT_LINES["value"]])).parquet(out)


def stream_agent_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed agent events as a stream of header maps and byte bodies, unchanged."""
    out, checkpoint = _run_dir(spark, "agent-events")
    events = stream_table(spark, tables_dir, "agent_events").select("event_seq", "headers", "body")
    drain_to_table(events, out, checkpoint)
    return spark.read.schema(T.StructType([AGENT_EVENTS["event_seq"], AGENT_EVENTS["headers"],
                                           AGENT_EVENTS["body"]])).parquet(out)


def stream_kafka_job(spark: SparkSession, tables_dir: str, topics: str = ACCESS_TOPICS) -> DataFrame:
    """Envelopes of the subscribed topics, each message once, as a bus consumer sees them."""
    use_utc(spark)
    out, checkpoint = _run_dir(spark, "bus-envelopes")
    messages = subscribed(stream_table(spark, tables_dir, "access_log"), topics).select(
        *MESSAGE_ID, "msg_key", F.encode("value", "UTF-8").alias("value"), "arrival_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumnsRenamed({"msg_key": "key", "arrival_ts": "timestamp"}), out, batch_id)

    run_until_drained(start_foreach_batch(messages, handle, checkpoint, None, seen=f"{checkpoint}-seen"))
    schema = T.StructType([ACCESS_LOG["topic"], ACCESS_LOG["kafka_partition"], ACCESS_LOG["msg_offset"],
                           T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
                           T.StructField("timestamp", T.TimestampType())])
    return read_batches(spark, out, schema).drop("batch_id")


def word_total_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored word totals plus every batch's word counts, one row per word.

    Batches write their counts as replaceable deltas; the JDBC form of this
    sink lives in ``clickflow.streaming.jdbc``.
    """
    out, checkpoint = _run_dir(spark, "word-deltas")
    lines = stream_table(spark, tables_dir, "text_lines").select("value")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch).select("word", F.col("total").alias("wordcount")), out, batch_id)

    run_until_drained(start_foreach_batch(lines, handle, checkpoint, None))
    deltas = sum_batches(spark, out, WORD_DELTAS, ["word"], "wordcount")
    stored = read_table(spark, tables_dir, "word_totals").select("word", "wordcount")
    return stored.unionByName(deltas).groupBy("word").agg(F.sum("wordcount").cast("bigint").alias("wordcount"))


def message_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word message with its value decoded as UTF-8 text (keys dropped)."""
    messages = read_table(spark, tables_dir, "word_messages").select(*MESSAGE_ID, "value")
    return distinct_messages(message_values(messages))


def decode_event_bodies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent event body decoded and stripped of control characters and spaces at both ends."""
    return decode_event_bodies(read_table(spark, tables_dir, "agent_events").select("event_seq", "body"))


def kafka_messages(lines: DataFrame, topic: str, value_col: str = "value") -> DataFrame:
    """Rows shaped as keyless string messages for ``topic``: (topic, key, value bytes)."""
    return to_messages(lines, value_col).select(F.lit(topic).alias("topic"), "key", "value")


def kafka_publish_messages(spark: SparkSession, tables_dir: str, topic: str = "lines") -> DataFrame:
    """The messages publishing every text line to ``topic`` produces (see ``publish_kafka``)."""
    return kafka_messages(read_table(spark, tables_dir, "text_lines"), topic)


# DuckDB statements of the stream jobs' final results over the same tables,
# for the tests. ``split_words(x, sep)`` is spelled out per use: trailing
# empty tokens dropped, '' one empty token, only separators none.
def _tokens(expr: str, sep: str = "' '") -> str:
    return (f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, {sep}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, {sep}), {sep}) END")


def _interval(ts: str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / 5) * 5)"


DIR_STREAM_WORD_COUNT_SQL = f"""
SELECT interval_start, word, count(*) AS total FROM (
  SELECT {_interval('file_mtime')} AS interval_start, unnest({_tokens('value')}) AS word FROM text_lines)
GROUP BY 1, 2
"""

SOCKET_WORD_COUNT_SQL = f"""
SELECT interval_start, word, count(*) AS total FROM (
  SELECT {_interval('received_ts')} AS interval_start, unnest({_tokens('value')}) AS word FROM socket_lines)
GROUP BY 1, 2
"""

SQL_WORD_COUNT_SQL = DIR_STREAM_WORD_COUNT_SQL

TAB_WORD_COUNT_SQL = f"""
SELECT interval_start, word, count(*) AS total FROM (
  SELECT {_interval('file_mtime')} AS interval_start, unnest({_tokens('value', 'chr(9)')}) AS word FROM text_lines)
GROUP BY 1, 2
"""

_DISTINCT_WORD_MESSAGES = """
SELECT topic, kafka_partition, msg_offset, any_value(value) AS value, any_value(arrival_ts) AS arrival_ts
FROM word_messages GROUP BY 1, 2, 3
"""

KAFKA_RECORD_COUNT_SQL = f"""
SELECT {_interval('arrival_ts')} AS interval_start, count(*) AS total
FROM ({_DISTINCT_WORD_MESSAGES}) WHERE topic IN ('words', 'words-b', 'chatter') GROUP BY 1
"""

STATEFUL_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS total FROM (SELECT unnest({_tokens('value')}) AS word FROM text_lines) GROUP BY 1
"""

FOLD_BY_KEY_SQL = "SELECT row_key, count(*) AS puts FROM cell_puts GROUP BY 1"

BLACKLIST_FILTER_JOB_SQL = f"""
SELECT line_id, value FROM (SELECT line_id, value, ({_tokens('value', "','")})[2] AS key FROM name_lines)
WHERE key IS NULL OR key NOT IN (SELECT name FROM blocked_names)
"""

STREAM_TEXT_DIR_SQL = "SELECT file_name, line_no, value FROM text_lines"

STREAM_AGENT_EVENTS_SQL = "SELECT event_seq, headers, body FROM agent_events"

STREAM_KAFKA_SQL = """
SELECT topic, kafka_partition, msg_offset, any_value(msg_key) AS key, encode(any_value(value)) AS value,
       any_value(arrival_ts) AS timestamp
FROM access_log WHERE topic IN ('access-log', 'access-log-m') GROUP BY 1, 2, 3
"""

WORD_TOTAL_DELTAS_SQL = f"""
SELECT word, CAST(sum(n) AS BIGINT) AS wordcount FROM (
  SELECT word, wordcount AS n FROM word_totals
  UNION ALL SELECT unnest({_tokens('value')}) AS word, 1 AS n FROM text_lines) GROUP BY 1
"""

KAFKA_PUBLISH_MESSAGES_SQL = "SELECT 'lines' AS topic, NULL::BLOB AS key, encode(value) AS value FROM text_lines"

USER_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT row_key, CAST(floor(version / 86400000.0) AS BIGINT) AS day FROM cell_puts),
streaks AS (
  SELECT row_key, count(*) AS n FROM (
    SELECT row_key, day - row_number() OVER (PARTITION BY row_key ORDER BY day) AS start FROM d) GROUP BY row_key, start
),
s AS (SELECT row_key, sum(n) AS active_days, max(n) AS longest_streak FROM streaks GROUP BY 1)
SELECT row_key, count(*) AS puts, CAST(any_value(active_days) AS BIGINT) AS active_days,
       any_value(longest_streak) AS longest_streak, max(version) AS last_version
FROM cell_puts JOIN s USING (row_key) GROUP BY 1
"""
