"""Per-message views of the access log: parsed records, single fields, keys.

Each returns one row per distinct message (topic, kafka_partition,
msg_offset). The wanted columns are derived first in narrow projections and
copies are dropped last, on the id and those few columns, so the one shuffle
carries a handful of bytes per message rather than the raw line. Copies are
exact, so any copy gives the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.clicks import (
    REJECT_REASONS,
    course_id_of_path,
    referer_host_segment,
    referer_host_url,
    request_path,
)
from clickflow.functions.times import compact_log_time, day_key, strict_log_time, utc_date
from clickflow.operators.parse import filter_course_clicks, line_parts, parse_clicks
from clickflow.plans.clicks import PARSED_LOG_SQL, parsed_log
from clickflow.session import fresh_dir, use_utc
from clickflow.sources.tables import MESSAGE_ID, distinct_messages, read_log_table


def log_lines(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """(id, value) rows of the access log, copies included, spread over all cores if small."""
    use_utc(spark)
    cols = MESSAGE_ID + ["value"] + list(extra or [])
    return read_log_table(spark, tables_dir, "access_log", cols)


def _parts(spark, tables_dir) -> DataFrame:
    return line_parts(log_lines(spark, tables_dir), keep=MESSAGE_ID)


def _parsed(spark, tables_dir, keep_value: bool = False) -> DataFrame:
    keep = MESSAGE_ID + (["value"] if keep_value else [])
    return parse_clicks(log_lines(spark, tables_dir), keep=keep)


def parse_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message as a typed click record, or with its reject reason."""
    return distinct_messages(_parsed(spark, tables_dir))


def filter_course_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages that are course-page clicks, as typed records."""
    return distinct_messages(filter_course_clicks(_parsed(spark, tables_dir)).drop("error"))


def filter_referred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks that came from another site (non-empty referer host)."""
    clicks = filter_course_clicks(_parsed(spark, tables_dir))
    referred = (clicks.select(*MESSAGE_ID, utc_date("event_time").alias("day"), "course_id",
                              referer_host_segment("referer").alias("host"))
                .where(F.col("host") != ""))
    return distinct_messages(referred)


def click_rejects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine of unreadable messages: id, raw line and first reason.

    The rejects are written aside as their own Parquet table (``out_path``,
    by default a fresh folder under the shared work folder) and read back.
    """
    parsed = _parsed(spark, tables_dir, keep_value=True)
    rejected = distinct_messages(
        parsed.where(F.col("error").isNotNull()).select(*MESSAGE_ID, "value", "error"))
    path = out_path or fresh_dir(spark, "click-rejects")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def with_request_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request path of each message: 2nd space token of the 3rd field."""
    return distinct_messages(
        _parts(spark, tables_dir).select(*MESSAGE_ID, request_path("__request").alias("path")))


def with_course_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course id of each message's path: 0 for other pages, NULL if unreadable."""
    paths = _parts(spark, tables_dir).select(*MESSAGE_ID, request_path("__request").alias("path"))
    return distinct_messages(paths.select(*MESSAGE_ID, course_id_of_path("path").alias("course_id")))


def _times(spark, tables_dir) -> DataFrame:
    return _parts(spark, tables_dir).select(
        *MESSAGE_ID, "__time", strict_log_time("__time").alias("__event_time"))


def with_epoch_millis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log time of each message as epoch milliseconds (strict, UTC)."""
    return distinct_messages(_times(spark, tables_dir).select(
        *MESSAGE_ID, F.unix_millis("__event_time").alias("epoch_ms")))


def with_compact_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log time of each message as ``yyyyMMddHHmmss``, seconds kept."""
    return distinct_messages(_times(spark, tables_dir).select(
        *MESSAGE_ID, compact_log_time("__time", "__event_time").alias("compact_time")))


def with_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day of each message's own log time."""
    return distinct_messages(
        _times(spark, tables_dir).select(*MESSAGE_ID, utc_date("__event_time").alias("day")))


def with_referer_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring site of each message as the counters key it; NULL under 5 fields."""
    return distinct_messages(_parts(spark, tables_dir).select(
        *MESSAGE_ID, F.when(F.col("__n") >= 5, referer_host_segment("__referer")).alias("host")))


def referer_host_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case host of each referer that is a URL, '' otherwise."""
    return distinct_messages(_parts(spark, tables_dir).select(
        *MESSAGE_ID, F.when(F.col("__n") >= 5, referer_host_url("__referer")).alias("host")))


def with_row_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-counter row keys of each course click: ``day_course`` and ``day_host_course``."""
    clicks = filter_course_clicks(_parsed(spark, tables_dir))
    day = day_key(utc_date("event_time"))
    course = F.col("course_id").cast("string")
    return distinct_messages(clicks.select(
        *MESSAGE_ID,
        F.concat_ws("_", day, course).alias("course_key"),
        F.concat_ws("_", day, referer_host_segment("referer"), course).alias("search_key")))


def click_line_accounting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message per arrival day: clicks, other pages, rejects by reason.

    Law: lines = course_clicks + other_lines + rejected.
    """
    parsed = parsed_log(spark, tables_dir, extra=["arrival_ts"]).select(
        *MESSAGE_ID, utc_date("arrival_ts").alias("arrival_day"), "course_id", "error")
    messages = distinct_messages(parsed)
    ok = F.col("error").isNull()
    return messages.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok & (F.col("course_id") != 0), 1)).alias("course_clicks"),
        F.count(F.when(ok & (F.col("course_id") == 0), 1)).alias("other_lines"),
        F.count("error").alias("rejected"),
        *[F.count(F.when(F.col("error") == r, 1)).alias(r) for r in REJECT_REASONS])


# DuckDB statements of the per-message views over the same tables; the tests
# compare the jobs with them.
PARSE_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset,
       CASE WHEN error IS NULL THEN ip END AS ip,
       CASE WHEN error IS NULL THEN event_time END AS event_time,
       CASE WHEN error IS NULL THEN course_id END AS course_id,
       CASE WHEN error IS NULL THEN status_code END AS status_code,
       CASE WHEN error IS NULL THEN referer END AS referer, error
FROM parsed
"""

FILTER_COURSE_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, ip, event_time, course_id, status_code, referer FROM clicks
"""

FILTER_REFERRED_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, day, course_id, host FROM clicks WHERE host <> ''
"""

CLICK_REJECTS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, value, error FROM parsed WHERE error IS NOT NULL
"""

WITH_REQUEST_PATH_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, path FROM h
"""

WITH_COURSE_ID_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, cid AS course_id FROM i
"""

WITH_EPOCH_MILLIS_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, epoch_ms(ts) AS epoch_ms FROM i
"""

WITH_COMPACT_TIME_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, strftime(ts, '%Y%m%d%H%M%S') AS compact_time FROM i
"""

WITH_DAY_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset, CAST(ts AS DATE) AS day FROM i
"""

_HOST_OF_REFERER = """
CASE WHEN referer_t IS NULL THEN NULL
     WHEN len(CASE WHEN replace(referer_t, '//', '/') = '' THEN ['']
                   WHEN rtrim(replace(referer_t, '//', '/'), '/') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(replace(referer_t, '//', '/'), '/'), '/') END) > 2
     THEN string_split(replace(referer_t, '//', '/'), '/')[2] ELSE '' END
"""

WITH_REFERER_HOST_SQL = PARSED_LOG_SQL + f"""
SELECT topic, kafka_partition, msg_offset, {_HOST_OF_REFERER} AS host FROM g
"""

REFERER_HOST_URL_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset,
  CASE WHEN referer_t IS NULL THEN NULL
       WHEN regexp_matches(referer_t, '^[A-Za-z0-9+.\\-]+://')
       THEN lower(split_part(regexp_replace(regexp_extract(referer_t, '^[A-Za-z0-9+.\\-]+://([^/?#]*)', 1), '^.*@', ''), ':', 1))
       ELSE '' END AS host
FROM g
"""

WITH_ROW_KEY_SQL = PARSED_LOG_SQL + """
SELECT topic, kafka_partition, msg_offset,
       strftime(day, '%Y%m%d') || '_' || CAST(course_id AS VARCHAR) AS course_key,
       strftime(day, '%Y%m%d') || '_' || host || '_' || CAST(course_id AS VARCHAR) AS search_key
FROM clicks
"""

CLICK_LINE_ACCOUNTING_SQL = PARSED_LOG_SQL + """
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_day, count(*) AS lines,
       count(*) FILTER (WHERE error IS NULL AND course_id <> 0) AS course_clicks,
       count(*) FILTER (WHERE error IS NULL AND course_id = 0) AS other_lines,
       count(error) AS rejected,
       count(*) FILTER (WHERE error = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE error = 'bad_request') AS bad_request,
       count(*) FILTER (WHERE error = 'bad_course_id') AS bad_course_id,
       count(*) FILTER (WHERE error = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE error = 'bad_status') AS bad_status
FROM parsed GROUP BY 1
"""
