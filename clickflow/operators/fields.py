"""Whole-table forms of the per-line field helpers.

Each adds one column computed from another with built-in expressions, so a
job can chain them over any DataFrame of access lines, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clicks import (
    course_id_of_path,
    line_fields,
    referer_host_segment,
    referer_host_url,
    request_path,
)
from clickflow.functions.times import compact_log_time, day_key, strict_log_time, utc_date


def _field(df: DataFrame, col: str, index: int) -> DataFrame:
    return df.withColumn("__field", F.get(line_fields(col), index))


def with_request_path(df: DataFrame, col: str = "value", out: str = "path") -> DataFrame:
    """Adds the request path: 2nd space token of the 3rd TAB field of line ``col``."""
    return _field(df, col, 2).withColumn(out, request_path("__field")).drop("__field")


def with_course_id(df: DataFrame, col: str = "path", out: str = "course_id") -> DataFrame:
    """Adds the course id of request path ``col``: 0 for other pages, NULL if unreadable."""
    return df.withColumn(out, course_id_of_path(col))


def with_epoch_millis(df: DataFrame, col: str = "time", out: str = "epoch_ms") -> DataFrame:
    """Adds epoch milliseconds of the strict UTC log time text ``col`` (NULL if invalid)."""
    return df.withColumn(out, F.unix_millis(strict_log_time(col)))


def with_compact_time(df: DataFrame, col: str = "time", out: str = "compact_time") -> DataFrame:
    """Adds ``yyyyMMddHHmmss`` of the log time text ``col``, seconds kept (NULL if invalid)."""
    return df.withColumn(out, compact_log_time(col, strict_log_time(col)))


def with_day(df: DataFrame, col: str = "time", out: str = "day") -> DataFrame:
    """Adds the date written in the log time text ``col`` (NULL if invalid)."""
    return df.withColumn(out, utc_date(strict_log_time(col)))


def with_referer_host(df: DataFrame, col: str = "referer", mode: str = "segment",
                      out: str = "host") -> DataFrame:
    """Adds the referring host of ``col``.

    ``mode='segment'`` keys counters: the 2nd '/'-part after collapsing '//',
    case, port and user info kept, '' for direct traffic. ``mode='url'`` gives
    the lower-case host name of a URL referer, '' otherwise.
    """
    if mode == "segment":
        return df.withColumn(out, referer_host_segment(col))
    if mode == "url":
        return df.withColumn(out, referer_host_url(col))
    raise ValueError("mode must be 'segment' or 'url'")


def with_row_key(df: DataFrame, day: str = "day", course_id: str = "course_id",
                 host: str | None = None, out: str = "row_key") -> DataFrame:
    """Adds the stored-counter row key ``yyyyMMdd_course`` or, with ``host``, ``yyyyMMdd_host_course``.

    No padding; direct traffic (host '') gives ``yyyyMMdd__course``.
    """
    parts = [day_key(day)] + ([F.col(host)] if host else []) + [F.col(course_id).cast("string")]
    return df.withColumn(out, F.concat_ws("_", *parts))
