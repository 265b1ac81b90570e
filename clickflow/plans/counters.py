"""Reports over the stored click counters and the wide-column cell store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickflow.operators.counters import (
    COURSE_TABLE,
    REFERER_TABLE,
    counters_with_prefix,
    scan_counters,
    split_row_key,
    upsert_cells,
)
from clickflow.operators.join import label_courses, lookup_counters
from clickflow.operators.reports import report_json
from clickflow.schemas import CELL_PUTS
from clickflow.session import fresh_dir, table_path
from clickflow.sources.tables import read_table

# Day and month the report jobs show when called without arguments.
DEFAULT_REPORT_DAY = dt.date(2026, 3, 2)
DEFAULT_MONTH_PREFIX = "202602"


def stored_counters(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Stored counter cells with typed day, host and course id."""
    cells = read_table(spark, tables_dir, "counter_cells")
    if table is not None:
        cells = cells.where(F.col("counter_table") == table)
    return split_row_key(cells)


def split_row_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored counter with its row key parsed into typed columns."""
    return stored_counters(spark, tables_dir).select(
        "row_key", "counter_table", "day", "host", "course_id", "click_count")


def scan_counters_job(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_MONTH_PREFIX,
                      table: str = COURSE_TABLE) -> DataFrame:
    """Course counters whose row key starts with ``prefix``, with their day."""
    cells = scan_counters(spark, table_path(tables_dir, "counter_cells"), prefix=prefix, table=table)
    return cells.select("row_key", "day", "click_count")


def daily_report(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """One day's course counters labelled with course names (``course_id, name, value``)."""
    counters = scan_counters(spark, table_path(tables_dir, "counter_cells"), day=day)
    catalog = read_table(spark, tables_dir, "course_catalog")
    return label_courses(counters.select("course_id", F.col("click_count").alias("value")), catalog) \
        .select("course_id", "name", "value")


def report_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's labelled course report as one compact JSON array payload.

    Entries are ``{"name":...,"value":...}`` in course-id order; a NULL name is
    written as null. One payload per day is the report's shape, and a day
    holds one entry per stored course.
    """
    counters = stored_counters(spark, tables_dir, COURSE_TABLE)
    catalog = read_table(spark, tables_dir, "course_catalog")
    labelled = label_courses(counters.select("day", "course_id", F.col("click_count").alias("value")), catalog)
    return report_json(labelled)


def counter_lookup_job(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Stored course counter of every catalog course on ``day``, 0 where none exists."""
    wanted = read_table(spark, tables_dir, "course_catalog").select(
        F.lit(day).alias("day"), "course_id")
    counters = stored_counters(spark, tables_dir, COURSE_TABLE).where(F.col("day") == F.lit(day))
    return lookup_counters(counters, wanted, ["day", "course_id"]).select("day", "course_id", "click_count")


def monthly_course_report_job(spark: SparkSession, tables_dir: str,
                              prefix: str = DEFAULT_MONTH_PREFIX) -> DataFrame:
    """One month's course counters summed per course and labelled, via a row-key prefix scan."""
    cells = read_table(spark, tables_dir, "counter_cells").where(F.col("counter_table") == COURSE_TABLE)
    counters = split_row_key(counters_with_prefix(cells, prefix))
    per_course = counters.groupBy("course_id").agg(
        F.sum("click_count").alias("value"), F.count(F.lit(1)).alias("days"))
    catalog = read_table(spark, tables_dir, "course_catalog")
    return label_courses(per_course, catalog).select("course_id", "name", "value", "days")


def stored_counter_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, course) keys where the referer counters summed over hosts differ from the course counter."""
    counters = stored_counters(spark, tables_dir)
    course = counters.where(F.col("counter_table") == COURSE_TABLE).groupBy("day", "course_id") \
        .agg(F.sum("click_count").alias("course_count"))
    referer = counters.where(F.col("counter_table") == REFERER_TABLE).groupBy("day", "course_id") \
        .agg(F.sum("click_count").alias("referer_sum"))
    both = course.join(referer, ["day", "course_id"], "full_outer")
    return both.where(F.coalesce("course_count", F.lit(0)) != F.coalesce("referer_sum", F.lit(0))) \
        .select("day", "course_id", "course_count", "referer_sum")


def cell_put_job(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Apply all cell puts to a cell table (last write wins) and return the table.

    With an existing ``store_path`` the puts are merged into its cells and a new
    version of the table is written beside it; re-applying the same puts
    leaves the cells unchanged.
    """
    puts = read_table(spark, tables_dir, "cell_puts")
    current = None
    if store_path is not None:
        try:
            current = spark.read.schema(CELL_PUTS).parquet(store_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
    out = fresh_dir(spark, "cells")
    upsert_cells(current, puts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# DuckDB statements of the counter reports over the same tables, for the tests.
_SPLIT_KEYS_SQL = """
WITH s AS (
  SELECT row_key, counter_table, click_count,
         try_strptime(substr(row_key, 1, 8), '%Y%m%d')::DATE AS day,
         CASE WHEN counter_table = 'course_search_clickcount'
              THEN substr(row_key, instr(row_key, '_') + 1,
                          length(row_key) - instr(row_key, '_') - length(split_part(row_key, '_', -1)) - 1) END AS host,
         CASE WHEN regexp_full_match(split_part(row_key, '_', -1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(row_key, '_', -1) AS INTEGER) END AS course_id
  FROM counter_cells
)
"""

SPLIT_ROW_KEY_SQL = _SPLIT_KEYS_SQL + "SELECT row_key, counter_table, day, host, course_id, click_count FROM s"

SCAN_COUNTERS_SQL = _SPLIT_KEYS_SQL + """
SELECT row_key, day, click_count FROM s
WHERE counter_table = 'course_clickcount' AND starts_with(row_key, '202602')
"""

DAILY_REPORT_SQL = _SPLIT_KEYS_SQL + """
SELECT s.course_id, k.name, s.click_count AS value
FROM s LEFT JOIN course_catalog k ON k.course_id = s.course_id
WHERE s.counter_table = 'course_clickcount' AND starts_with(s.row_key, '20260302_')
"""

REPORT_JSON_SQL = _SPLIT_KEYS_SQL + """
SELECT s.day, to_json(list(struct_pack(name := k.name, value := s.click_count) ORDER BY s.course_id)) AS payload
FROM s LEFT JOIN course_catalog k ON k.course_id = s.course_id
WHERE s.counter_table = 'course_clickcount' GROUP BY s.day
"""

COUNTER_LOOKUP_SQL = _SPLIT_KEYS_SQL + """
SELECT DATE '2026-03-02' AS day, k.course_id, coalesce(s.click_count, 0) AS click_count
FROM course_catalog k LEFT JOIN s
  ON s.course_id = k.course_id AND s.day = DATE '2026-03-02' AND s.counter_table = 'course_clickcount'
"""

MONTHLY_COURSE_REPORT_SQL = _SPLIT_KEYS_SQL + """
SELECT c.course_id, k.name, c.value, c.days
FROM (SELECT course_id, sum(click_count) AS value, count(*) AS days FROM s
      WHERE counter_table = 'course_clickcount' AND starts_with(row_key, '202602') GROUP BY 1) c
LEFT JOIN course_catalog k ON k.course_id = c.course_id
"""

STORED_COUNTER_RECONCILIATION_SQL = _SPLIT_KEYS_SQL + """
, c AS (SELECT day, course_id, sum(click_count) AS course_count FROM s WHERE counter_table = 'course_clickcount' GROUP BY 1, 2),
r AS (SELECT day, course_id, sum(click_count) AS referer_sum FROM s WHERE counter_table = 'course_search_clickcount' GROUP BY 1, 2)
SELECT coalesce(c.day, r.day) AS day, coalesce(c.course_id, r.course_id) AS course_id,
       CAST(c.course_count AS BIGINT) AS course_count, CAST(r.referer_sum AS BIGINT) AS referer_sum
FROM c FULL OUTER JOIN r ON c.day = r.day AND c.course_id = r.course_id
WHERE coalesce(c.course_count, 0) <> coalesce(r.referer_sum, 0)
"""

CELL_PUT_SQL = """
SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM cell_puts GROUP BY 1, 2, 3
"""
