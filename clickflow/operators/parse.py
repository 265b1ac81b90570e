"""Parsing access lines into typed click records.

``parse_clicks`` is a chain of narrow projections (no shuffle), all inside
one whole-stage code generation span. The parsed columns come out of a
one-row ``inline`` so that later filters on ``error`` or ``course_id`` cannot
be pushed beneath the parse and repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clicks import (
    course_id_of_path,
    line_fields,
    referer_host_segment,
    reject_reason,
    request_path,
    strict_int,
)
from clickflow.functions.times import strict_log_time, utc_date

def line_parts(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The raw TAB fields of each line, split once.

    Adds ``__n`` (number of fields after trailing empty ones are dropped) and
    ``__ip``, ``__time``, ``__request``, ``__status``, ``__referer`` (NULL when
    the line has fewer fields).
    """
    keep = list(keep or [])
    fields = lines.select(*keep, line_fields(value_col).alias("__f"))
    return fields.select(
        *keep, F.size("__f").alias("__n"),
        *[F.get(F.col("__f"), i).alias(name) for i, name in
          enumerate(["__ip", "__time", "__request", "__status", "__referer"])])


def parse_clicks(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                 on_error: str = "reject") -> DataFrame:
    """Typed click fields for each line, plus ``error`` (NULL when parsed).

    ``keep`` lists input columns carried through (message ids, arrival time).
    With ``on_error='fail'`` the first unreadable line fails the job instead.

    The parse is laid out as successive projections, each computing a field
    once from the previous one; the optimizer keeps them apart because merging
    would repeat the costly splits.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    keep = list(keep or [])
    split = line_parts(lines, value_col, keep)
    typed = split.select(
        *keep, "__n", "__ip", "__referer",
        request_path("__request").alias("__path"),
        strict_log_time("__time").alias("__event_time"),
        strict_int("__status").alias("__status_code"))
    coursed = typed.select("*", course_id_of_path("__path").alias("__course_id"))
    error = reject_reason("__n", "__path", "__course_id", "__event_time", "__status_code")
    if on_error == "fail":
        error = F.when(error.isNotNull(),
                       F.raise_error(F.concat(F.lit("unreadable access line: "), error)))
    judged = coursed.select("*", error.alias("__error"))
    ok = F.col("__error").isNull()
    record = F.struct(
        F.when(ok, F.col("__ip")).alias("ip"),
        F.when(ok, F.col("__event_time")).alias("event_time"),
        F.when(ok, F.col("__course_id")).alias("course_id"),
        F.when(ok, F.col("__status_code")).alias("status_code"),
        F.when(ok, F.col("__referer")).alias("referer"),
        F.col("__error").alias("error"))
    return judged.select(*keep, F.inline(F.array(record)))


def filter_course_clicks(parsed: DataFrame) -> DataFrame:
    """Parsed lines that are course-page clicks: no error and course id not 0.

    Status and method play no part: 404s, POSTs, negative ids and '/classic/'
    paths all count.
    """
    return parsed.where(F.col("error").isNull() & (F.col("course_id") != 0))


def with_click_day(clicks: DataFrame) -> DataFrame:
    """Adds ``day``: the date the log line itself carries (UTC)."""
    return clicks.withColumn("day", utc_date("event_time"))


def with_host(clicks: DataFrame, col: str = "referer") -> DataFrame:
    """Adds ``host``: the referring site as the counters key it."""
    return clicks.withColumn("host", referer_host_segment(col))


def filter_referred(clicks: DataFrame, keep_direct: bool = False) -> DataFrame:
    """Clicks from another site; with ``keep_direct`` every click passes.

    Direct traffic has the empty host.
    """
    if "host" not in clicks.columns:
        clicks = with_host(clicks)
    return clicks if keep_direct else clicks.where(F.col("host") != "")


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that failed to parse, each with its first reason."""
    return parsed.where(F.col("error").isNotNull())
