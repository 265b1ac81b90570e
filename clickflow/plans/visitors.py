"""Reports on what visitors look for, look at together and come back to.

A visitor is one client IP as the log writes it. Busy crawlers are summed to a
size that time or the number of courses bounds before any rows of one visitor
meet in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.clicks import line_fields, referer_host_segment, request_path, search_phrase
from clickflow.functions.times import utc_date, utc_hour
from clickflow.operators.window import top_k_per_group
from clickflow.plans.clicks import PARSED_LOG_SQL, clicks_from_log, parsed_log
from clickflow.sources.tables import MESSAGE_ID, distinct_messages, written

# A page view this many seconds after the one before starts a new visit.
VISIT_GAP = 30 * 60
# A client that looks at pages in so many different hours of one day is a crawler.
CRAWLER_HOURS = 9


def search_phrase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks that each search phrase brought to each course."""
    clicks = clicks_from_log(spark, tables_dir, ["course_id", "referer"])
    return (clicks.select("course_id", search_phrase("referer").alias("phrase")).where("phrase != ''")
            .groupBy("phrase", "course_id").agg(F.count("*").alias("click_count")))


def course_companion_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` courses most often clicked by the same visitors on the same day as each course.

    Each pair of courses is counted once and then read in both directions.
    Pairs are summed before they are shuffled.
    """
    # Copies of a message name the same visitor, day and course, so this also drops them.
    seen = clicks_from_log(spark, tables_dir, ["ip", "day", "course_id"]).select("ip", "day", "course_id").distinct()
    pairs = (seen.alias("a").join(seen.alias("b"), ["ip", "day"]).where("a.course_id < b.course_id")
             .groupBy(F.col("a.course_id").alias("one"), F.col("b.course_id").alias("other"))
             .agg(F.count("*").alias("visitor_days")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("one").alias("course_id"), F.col("other").alias("companion_id"), "visitor_days"),
        F.struct(F.col("other").alias("course_id"), F.col("one").alias("companion_id"), "visitor_days"))))
    return top_k_per_group(both, ["course_id"], k, [F.col("visitor_days").desc(), F.col("companion_id")],
                           spread_by=["companion_id"]).select("course_id", "rank", "companion_id", "visitor_days")


def page_views(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """Every readable line once, with its half hour of the clock as ``slot`` and the given columns."""
    lines = parsed_log(spark, tables_dir, extra=["value", "arrival_ts"]).where("error IS NULL")
    slot = F.floor(F.unix_seconds("event_time") / VISIT_GAP).alias("slot")
    return distinct_messages(lines.select(*MESSAGE_ID, "ip", slot, "event_time", *columns))


def visits_of(slots: DataFrame) -> DataFrame:
    """The start and source of the visit that each half hour of a visitor belongs to.

    Views within one half hour of the clock always belong to one visit, so
    they are summed first; a visitor then has at most 48 rows a day to order.
    ``slots`` has ip, slot, first, last (times) and optionally ``source``.
    """
    in_order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    begins = F.coalesce(pause, F.lit(VISIT_GAP)) >= VISIT_GAP
    opened = F.struct(F.col("first").alias("visit_start"), *(c for c in slots.columns if c == "source"))
    starts = slots.withColumn("start", F.when(begins, opened))
    return starts.select("ip", "slot", F.last("start", ignorenulls=True).over(in_order).alias("visit")).select(
        "ip", "slot", "visit.*")


def visit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's page views grouped into visits: runs with less than 30 minutes between views."""
    by_course = written(page_views(spark, tables_dir, "course_id").groupBy("ip", "slot", "course_id").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")), "page-views")
    slots = by_course.groupBy("ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    clicked = F.col("course_id") != 0
    return (by_course.join(visits_of(slots), ["ip", "slot"])
            .groupBy("ip", "visit_start", "course_id").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
            .groupBy("ip", "visit_start").agg(
                F.max("last").alias("visit_end"), F.sum("n").alias("page_views"),
                F.sum(F.when(clicked, F.col("n")).otherwise(0)).alias("course_clicks"),
                F.count_if(clicked).alias("courses")))


def visit_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per day credited to the site whose link started the visit; '' is direct traffic."""
    views = page_views(spark, tables_dir, "course_id", referer_host_segment("referer").alias("host"))
    # Of several first lines at one time the greatest host counts.
    opening = F.max(F.struct((-F.unix_seconds("event_time")).alias("earliest"), "host")).alias("opening")
    by_course = written(views.groupBy("ip", "slot", "course_id").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"), opening), "page-views")
    slots = by_course.groupBy("ip", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("opening").alias("opening"))
    visits = visits_of(slots.select("ip", "slot", "first", "last", F.col("opening.host").alias("source")))
    return (by_course.where("course_id != 0").join(visits, ["ip", "slot"])
            .groupBy(utc_date("first").alias("day"), "source", "course_id").agg(F.sum("n").alias("click_count")))


def page_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors went from one page to the next, and how many of them did.

    Views are put in order within half hours of the clock; between these, only
    the last and the first page meet. So a crawler's views are spread over tasks.
    """
    order = ["event_time", "arrival_ts", *MESSAGE_ID]
    page = F.substring_index(request_path(F.get(line_fields("value"), 2)), "?", 1).alias("page")
    in_slot = Window.partitionBy("ip", "slot").orderBy(*order)
    views = page_views(spark, tables_dir, page, "arrival_ts").select(
        "ip", "slot", "event_time", "page", F.lag("page").over(in_slot).alias("before"),
        F.row_number().over(in_slot).alias("nth"), F.lead("page").over(in_slot).isNull().alias("last"))
    steps = written(views.withColumn("first", F.col("nth") == 1), "page-steps")
    edge = F.struct("event_time", "page")
    ends = steps.where("first OR last").groupBy("ip", "slot").agg(
        F.max(F.when(F.col("first"), edge)).alias("first"), F.max(F.when(F.col("last"), edge)).alias("last"))
    by_slot = Window.partitionBy("ip").orderBy("slot")
    across = ends.select("ip", F.lag("last").over(by_slot).alias("from"), F.col("first").alias("to")).where(
        F.unix_seconds("to.event_time") - F.unix_seconds("from.event_time") < VISIT_GAP)
    moves = (steps.where("NOT first").select("ip", F.col("before").alias("from_page"), F.col("page").alias("to_page"))
             .unionByName(across.select("ip", F.col("from.page").alias("from_page"), F.col("to.page").alias("to_page"))))
    return (moves.groupBy("from_page", "to_page", "ip").agg(F.count("*").alias("n"))
            .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("visitors")))


def crawler_free_report_job(spark: SparkSession, tables_dir: str, hours: int = CRAWLER_HOURS) -> DataFrame:
    """Each day's course clicks by people, with those of crawlers beside them.

    A client is a crawler if it looked at pages in ``hours`` or more different
    hours of any one day, which people do not. Columns: day, course_id,
    click_count (people), visitors (people), crawler_clicks.
    """
    counts = written(page_views(spark, tables_dir, "course_id").groupBy(
        "ip", utc_date("event_time").alias("day"), utc_hour("event_time").alias("hour"), "course_id").count(), "page-views")
    crawlers = (counts.groupBy("ip", "day").agg(F.count_distinct("hour").alias("hours")).where(F.col("hours") >= hours)
                .select("ip", F.lit(True).alias("crawler")).distinct())
    clicks = counts.where("course_id != 0").groupBy("ip", "day", "course_id").agg(F.sum("count").alias("n"))
    person = F.col("crawler").isNull()
    return clicks.join(crawlers, "ip", "left").groupBy("day", "course_id").agg(
        F.sum(F.when(person, F.col("n")).otherwise(0)).alias("click_count"), F.count_if(person).alias("visitors"),
        F.sum(F.when(person, 0).otherwise(F.col("n"))).alias("crawler_clicks"))


def visitor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day click a course again each number of days later."""
    days = clicks_from_log(spark, tables_dir, ["ip", "day"]).select("ip", "day").distinct()
    first = F.min("day").over(Window.partitionBy("ip")).alias("first_day")
    counts = (days.select("day", first)
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count("*").alias("visitors")))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_later", "visitors", cohort.alias("cohort"))


# The reports in DuckDB SQL, for the tests.
COURSE_COMPANION_SQL = PARSED_LOG_SQL + """
, s AS (SELECT DISTINCT ip, day, course_id FROM clicks),
p AS (SELECT a.course_id, b.course_id AS companion_id, count(*) AS visitor_days
      FROM s a JOIN s b ON a.ip = b.ip AND a.day = b.day AND a.course_id <> b.course_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY visitor_days DESC, companion_id) AS INTEGER) AS rank
      FROM p)
SELECT course_id, rank, companion_id, visitor_days FROM r WHERE rank <= 5
"""

VISIT_SQL = PARSED_LOG_SQL + """
, v AS (SELECT ip, event_time, course_id,
               coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
        FROM parsed WHERE error IS NULL WINDOW w AS (PARTITION BY ip ORDER BY event_time)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM v)
SELECT ip, timezone('UTC', min(event_time)) AS visit_start, timezone('UTC', max(event_time)) AS visit_end,
       count(*) AS page_views, count(*) FILTER (WHERE course_id <> 0) AS course_clicks,
       count(DISTINCT course_id) FILTER (WHERE course_id <> 0) AS courses
FROM n GROUP BY ip, visit
"""

VISITOR_RETENTION_SQL = PARSED_LOG_SQL + """
, d AS (SELECT DISTINCT ip, day FROM clicks),
firsts AS (SELECT ip, min(day) AS first_day FROM d GROUP BY ip),
c AS (SELECT first_day, count(*) AS cohort FROM firsts GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors, any_value(cohort) AS cohort
FROM d JOIN firsts USING (ip) JOIN c USING (first_day) GROUP BY 1, 2
"""

VISIT_SOURCE_SQL = PARSED_LOG_SQL + """
, v AS (SELECT ip, event_time, course_id, CASE WHEN len(p) > 2 THEN p[2] ELSE '' END AS host,
               coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
        FROM (SELECT *, string_split(rtrim(replace(referer, '//', '/'), '/'), '/') AS p FROM parsed WHERE error IS NULL)
        WINDOW w AS (PARTITION BY ip ORDER BY event_time)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM v),
o AS (SELECT *, first_value(host) OVER (PARTITION BY ip, visit ORDER BY event_time, host DESC) AS source FROM n)
SELECT CAST(event_time AS DATE) AS day, source, course_id, count(*) AS click_count
FROM o WHERE course_id <> 0 GROUP BY 1, 2, 3
"""

PAGE_FLOW_SQL = PARSED_LOG_SQL + """
, v AS (SELECT ip, event_time, arrival_ts, topic, kafka_partition, msg_offset,
               string_split(string_split(string_split(value, chr(9))[3], ' ')[2], '?')[1] AS page
        FROM parsed WHERE error IS NULL),
m AS (SELECT ip, page AS to_page, lag(page) OVER w AS from_page, event_time - lag(event_time) OVER w AS pause
      FROM v WINDOW w AS (PARTITION BY ip ORDER BY event_time, arrival_ts, topic, kafka_partition, msg_offset))
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT ip) AS visitors
FROM m WHERE pause < INTERVAL 30 MINUTE GROUP BY 1, 2
"""

CRAWLER_FREE_REPORT_SQL = PARSED_LOG_SQL + """
, v AS (SELECT ip, course_id, CAST(event_time AS DATE) AS day, hour(event_time) AS hour FROM parsed WHERE error IS NULL),
c AS (SELECT DISTINCT ip FROM v GROUP BY ip, day HAVING count(DISTINCT hour) >= 9)
SELECT day, course_id, count(*) FILTER (ip NOT IN (FROM c)) AS click_count,
       count(DISTINCT ip) FILTER (ip NOT IN (FROM c)) AS visitors, count(*) FILTER (ip IN (FROM c)) AS crawler_clicks
FROM v WHERE course_id <> 0 GROUP BY 1, 2
"""
