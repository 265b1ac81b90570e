"""Click reports over the whole access log.

All of them start from ``clicks_from_log``: read the message envelope, parse
each line once (a narrow projection), keep one copy of each message, and go on
with only the columns the report needs. The dedup is the one wide shuffle over
per-message rows; every later aggregate is combined map-side first.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.clicks import referer_host_segment, referer_host_url
from clickflow.functions.times import utc_date, utc_hour
from clickflow.operators.aggregate import (
    approx_distinct,
    daily_course_clicks,
    daily_referer_clicks,
    share_of_group,
    share_pct,
)
from clickflow.operators.join import dimension_join, label_courses
from clickflow.operators.parse import filter_course_clicks, parse_clicks
from clickflow.operators.window import top_k_per_group
from clickflow.session import use_utc
from clickflow.sources.tables import MESSAGE_ID, distinct_messages, read_log_table, read_table


def parsed_log(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Every distinct access-log message, parsed, with its id columns."""
    use_utc(spark)
    keep = MESSAGE_ID + list(extra or [])
    log = read_log_table(spark, tables_dir, "access_log", keep + ["value"])
    return parse_clicks(log, keep=keep)


def clicks_from_log(spark: SparkSession, tables_dir: str, columns: list[str],
                    extra: list[str] | None = None) -> DataFrame:
    """Course clicks of the whole log, one per distinct message.

    ``columns`` are the click columns to keep (``day`` and ``host`` are
    derived on request). The parse runs before the dedup so that the shuffle
    carries a few narrow columns instead of whole lines.
    """
    clicks = filter_course_clicks(parsed_log(spark, tables_dir, extra))
    if "day" in columns:
        clicks = clicks.withColumn("day", utc_date("event_time"))
    if "host" in columns:
        clicks = clicks.withColumn("host", referer_host_segment("referer"))
    clicks = clicks.select(*MESSAGE_ID, *columns, *(extra or []))
    return distinct_messages(clicks)


def daily_course_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course and per day of the log's own timestamp."""
    return daily_course_clicks(clicks_from_log(spark, tables_dir, ["day", "course_id"]))


def daily_referer_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, referring host and course; direct traffic has host ''."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "host", "course_id"])
    return daily_referer_clicks(clicks, keep_direct=True)


def search_engine_daily_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per day from each referring site, direct traffic excluded.

    ``courses`` is the number of distinct courses clicked from that site that
    day, computed from the (day, host, course) counts so no distinct set is
    kept per group.
    """
    clicks = clicks_from_log(spark, tables_dir, ["day", "host", "course_id"])
    per_course = daily_referer_clicks(clicks, keep_direct=False)
    return per_course.groupBy("day", "host").agg(
        F.sum("click_count").alias("click_count"),
        F.count(F.lit(1)).alias("courses"))


def label_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily course click counts with course names; unnamed courses stay."""
    counts = daily_course_clicks_job(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "course_catalog")
    return label_courses(counts, catalog).select("day", "course_id", "click_count", "name")


def click_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's percentage of the day's course clicks."""
    counts = daily_course_clicks_job(spark, tables_dir)
    return share_of_group(counts, ["day"]).select("day", "course_id", "click_count", "pct")


def referer_host_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each referring host's percentage of the day's course clicks; '' is direct."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "host"])
    counts = clicks.groupBy("day", "host").agg(F.count(F.lit(1)).alias("click_count"))
    return share_of_group(counts, ["day"]).select("day", "host", "click_count", "pct")


def course_click_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course over the whole log, the days it was clicked, and its name."""
    daily = daily_course_clicks_job(spark, tables_dir)
    totals = daily.groupBy("course_id").agg(
        F.sum("click_count").alias("click_count"), F.count(F.lit(1)).alias("days"))
    catalog = read_table(spark, tables_dir, "course_catalog")
    return label_courses(totals, catalog).select("course_id", "name", "click_count", "days")


def top_courses_per_day_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most clicked courses of each day; ties go to the smaller id.

    Ranking runs over per-(day, course) counts, in hash slices of the
    courses, so no single task ranks a whole day.
    """
    daily = daily_course_clicks_job(spark, tables_dir)
    top = top_k_per_group(daily, ["day"], k, [F.col("click_count").desc(), F.col("course_id").asc()],
                          spread_by=["course_id"])
    return top.select("day", "rank", "course_id", "click_count")


def course_trend_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each day's ``k`` courses whose clicks exceed their own average of the 7 days before by most."""
    week = Window.partitionBy("course_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    daily = daily_course_clicks_job(spark, tables_dir).withColumn(
        "week_before", F.coalesce(F.sum("click_count").over(week), F.lit(0)))
    rise = 7 * F.col("click_count") - F.col("week_before")
    top = top_k_per_group(daily.where(rise > 0), ["day"], k, [rise.desc(), F.col("course_id")], spread_by=["course_id"])
    return top.select("day", "rank", "course_id", "click_count", "week_before")


def unlabelled_course_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicked course ids the report cannot name: absent from the catalog or unnamed."""
    clicks = clicks_from_log(spark, tables_dir, ["course_id"])
    totals = clicks.groupBy("course_id").agg(F.count(F.lit(1)).alias("click_count"))
    catalog = read_table(spark, tables_dir, "course_catalog").select(
        "course_id", F.col("name").isNotNull().alias("__named"))
    joined = dimension_join(totals, catalog, ["course_id"])
    return (joined.where(~F.coalesce(F.col("__named"), F.lit(False)))
            .select("course_id", "click_count",
                    F.col("__named").isNotNull().alias("in_catalog")))


def late_click_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: clicks, clicks that arrived after that day ended, and the
    longest delay from log time to arrival in whole seconds."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "event_time"], extra=["arrival_ts"])
    delay = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return clicks.groupBy("day").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count(F.when(utc_date("arrival_ts") > F.col("day"), 1)).alias("late_count"),
        F.max(delay).cast("bigint").alias("max_delay_s"))


def approx_daily_unique_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client IPs per (day, course), estimated with an HLL sketch.

    Sketches merge map-side, so a busy crawler or a hot course costs no more
    than any other group; the estimate is within about 0.8% (one standard
    error) and exact for small groups.
    """
    clicks = clicks_from_log(spark, tables_dir, ["day", "course_id", "ip"])
    return clicks.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.greatest(F.lit(1), approx_distinct("ip")).cast("bigint").alias("approx_ips"))


def hourly_course_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per course and hour of the log's own time (UTC), for intraday charts."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "event_time", "course_id"])
    return clicks.groupBy("day", utc_hour("event_time").alias("hour"), "course_id") \
        .agg(F.count(F.lit(1)).alias("click_count"))


def daily_status_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per day and HTTP status, to watch error pages that still count as clicks."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "status_code"])
    return clicks.groupBy("day", "status_code").agg(F.count(F.lit(1)).alias("click_count"))


def top_client_ips_per_day_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` client IPs with the most course clicks each day and their share of the day.

    Finds crawlers. Ties go to the smaller IP text; the share is half-up to 2
    places. A day can hold hundreds of millions of IPs, so ranking runs in
    hash slices of the IPs before the final per-day ranking.
    """
    clicks = clicks_from_log(spark, tables_dir, ["day", "ip"])
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("click_count"))
    day_totals = per_ip.groupBy("day").agg(F.sum("click_count").alias("__day_total"))
    top = top_k_per_group(per_ip, ["day"], k, [F.col("click_count").desc(), F.col("ip").asc()],
                          spread_by=["ip"])
    return (top.join(day_totals, "day")
            .select("day", "rank", "ip", "click_count", share_pct("click_count", "__day_total").alias("pct")))


def referer_site_daily_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per day per referring host name in its URL form (lower case,
    no port or user info), so variants of one site count together; '' is direct
    or non-URL traffic."""
    clicks = clicks_from_log(spark, tables_dir, ["day", "referer"])
    sites = clicks.select("day", referer_host_url("referer").alias("host"))
    return sites.groupBy("day", "host").agg(F.count(F.lit(1)).alias("click_count"))


def course_category_daily_clicks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day per course category; courses missing from the catalog (or
    without a category) fall under a NULL category."""
    daily = daily_course_clicks_job(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "course_catalog").select("course_id", "category")
    labelled = dimension_join(daily, catalog, ["course_id"])
    return labelled.groupBy("day", "category").agg(
        F.sum("click_count").cast("bigint").alias("click_count"),
        F.count(F.lit(1)).alias("courses"))


# The click reports stated in DuckDB SQL over the same tables (registered as
# views under their table names). The tests compare the Spark jobs with them;
# they share no code with the jobs. ``PARSED_LOG_SQL`` holds the parsed
# messages (``parsed``) and course clicks (``clicks``) as common table
# expressions that each report continues.
PARSED_LOG_SQL = resources.files("clickflow.plans").joinpath("parsed_access_log.sql").read_text(encoding="utf-8")

DAILY_COURSE_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY day, course_id
"""

DAILY_REFERER_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day, host, course_id, count(*) AS click_count FROM clicks GROUP BY day, host, course_id
"""

SEARCH_ENGINE_DAILY_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day, host, count(*) AS click_count, count(DISTINCT course_id) AS courses
FROM clicks WHERE host <> '' GROUP BY day, host
"""

LABEL_COURSES_SQL = PARSED_LOG_SQL + """
SELECT c.day, c.course_id, c.click_count, k.name
FROM (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY 1, 2) c
LEFT JOIN course_catalog k ON k.course_id = c.course_id
"""

CLICK_SHARE_SQL = PARSED_LOG_SQL + """
, n AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY 1, 2)
SELECT day, course_id, click_count,
       CAST((20000 * click_count + sum(click_count) OVER (PARTITION BY day))
            // (2 * sum(click_count) OVER (PARTITION BY day)) AS DOUBLE) / 100 AS pct
FROM n
"""

REFERER_HOST_SHARE_SQL = PARSED_LOG_SQL + """
, n AS (SELECT day, host, count(*) AS click_count FROM clicks GROUP BY 1, 2)
SELECT day, host, click_count,
       CAST((20000 * click_count + sum(click_count) OVER (PARTITION BY day))
            // (2 * sum(click_count) OVER (PARTITION BY day)) AS DOUBLE) / 100 AS pct
FROM n
"""

COURSE_CLICK_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT c.course_id, k.name, c.click_count, c.days
FROM (SELECT course_id, count(*) AS click_count, count(DISTINCT day) AS days FROM clicks GROUP BY 1) c
LEFT JOIN course_catalog k ON k.course_id = c.course_id
"""

TOP_COURSES_PER_DAY_SQL = PARSED_LOG_SQL + """
, n AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, course_id) AS INTEGER) AS rank FROM n)
SELECT day, rank, course_id, click_count FROM r WHERE rank <= 5
"""

UNLABELLED_COURSE_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT c.course_id, c.click_count, k.course_id IS NOT NULL AS in_catalog
FROM (SELECT course_id, count(*) AS click_count FROM clicks GROUP BY 1) c
LEFT JOIN course_catalog k ON k.course_id = c.course_id
WHERE k.name IS NULL
"""

LATE_CLICK_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT day, count(*) AS click_count,
       count(*) FILTER (WHERE CAST(timezone('UTC', arrival_ts) AS DATE) > day) AS late_count,
       max(CAST(floor((epoch_us(arrival_ts) - epoch_us(event_time)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM clicks GROUP BY day
"""

HOURLY_COURSE_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day, CAST(hour(event_time) AS INTEGER) AS hour, course_id, count(*) AS click_count
FROM clicks GROUP BY 1, 2, 3
"""

DAILY_STATUS_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day, status_code, count(*) AS click_count FROM clicks GROUP BY 1, 2
"""

TOP_CLIENT_IPS_PER_DAY_SQL = PARSED_LOG_SQL + """
, n AS (SELECT day, ip, count(*) AS click_count FROM clicks GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY click_count DESC, ip COLLATE "C") AS INTEGER) AS rank,
             sum(click_count) OVER (PARTITION BY day) AS total FROM n)
SELECT day, rank, ip, click_count,
       CAST((20000 * click_count + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM r WHERE rank <= 5
"""

REFERER_SITE_DAILY_CLICKS_SQL = PARSED_LOG_SQL + """
SELECT day,
       CASE WHEN regexp_matches(referer, '^[A-Za-z0-9+.\\-]+://')
            THEN lower(split_part(regexp_replace(regexp_extract(referer, '^[A-Za-z0-9+.\\-]+://([^/?#]*)', 1), '^.*@', ''), ':', 1))
            ELSE '' END AS host,
       count(*) AS click_count
FROM clicks GROUP BY 1, 2
"""

COURSE_CATEGORY_DAILY_CLICKS_SQL = PARSED_LOG_SQL + """
, n AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY 1, 2)
SELECT n.day, k.category, CAST(sum(n.click_count) AS BIGINT) AS click_count, count(*) AS courses
FROM n LEFT JOIN course_catalog k ON k.course_id = n.course_id GROUP BY 1, 2
"""

COURSE_TREND_SQL = PARSED_LOG_SQL + """
, d AS (SELECT day, course_id, count(*) AS click_count FROM clicks GROUP BY 1, 2),
w AS (SELECT *, CAST(coalesce(sum(click_count) OVER (PARTITION BY course_id ORDER BY day
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS week_before FROM d),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * click_count - week_before DESC, course_id) AS INTEGER) AS rank
      FROM w WHERE 7 * click_count > week_before)
SELECT day, rank, course_id, click_count, week_before FROM r WHERE rank <= 5
"""
