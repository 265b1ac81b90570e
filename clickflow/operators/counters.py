"""Stored click counters and wide-column cells.

Counters are kept as typed columns (day, host, course_id, click_count); the
text row keys ``yyyyMMdd_courseId`` and ``yyyyMMdd_host_courseId`` are derived
from them or parsed back into them here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clicks import strict_int
from clickflow.functions.times import day_key, parse_day_key

# Names of the two stored counter tables.
COURSE_TABLE = "course_clickcount"
REFERER_TABLE = "course_search_clickcount"


def course_row_key(day: str, course_id: str) -> Column:
    """``yyyyMMdd_courseId``, the id in plain decimal."""
    return F.concat_ws("_", day_key(day), F.col(course_id).cast("string"))


def referer_row_key(day: str, host: str, course_id: str) -> Column:
    """``yyyyMMdd_host_courseId``; direct traffic (host '') gives ``yyyyMMdd__id``."""
    return F.concat_ws("_", day_key(day), F.col(host), F.col(course_id).cast("string"))


def split_row_key(counters: DataFrame, key_col: str = "row_key",
                  table_col: str = "counter_table") -> DataFrame:
    """Adds typed ``day``, ``host`` and ``course_id`` parsed from the row key.

    ``day`` is the first 8 characters as yyyyMMdd; ``course_id`` the integer
    after the last '_'; ``host`` the text between the first and last '_' for
    referer counters and NULL for course counters.
    """
    key = F.col(key_col)
    first = F.instr(key, "_")
    last_len = F.length(F.substring_index(key, "_", -1))
    middle = F.substring(key, first + 1, F.length(key) - first - last_len - 1)
    return counters.select(
        "*",
        parse_day_key(key).alias("day"),
        F.when(F.col(table_col) == REFERER_TABLE, middle).alias("host"),
        strict_int(F.substring_index(key, "_", -1)).alias("course_id"))


def counters_with_prefix(counters: DataFrame, prefix: str, key_col: str = "row_key") -> DataFrame:
    """Counters whose row key starts with ``prefix`` (case-sensitive text).

    ``startswith`` is pushed into the Parquet scan as a string-prefix filter.
    '20260301_7' matches courses 7, 70, 731 and so on.
    """
    return counters.where(F.col(key_col).startswith(prefix))


def upsert_cells(current: DataFrame | None, puts: DataFrame) -> DataFrame:
    """Apply cell puts, last write wins: one row per (row_key, family, qualifier).

    The winner has the greatest version; among puts sharing it, the greatest
    value in code-point order. Repeated identical puts change nothing, so the
    upsert is idempotent. ``max`` over a (version, value) struct is a partial
    aggregate, so a hot row key is combined map-side.
    """
    cols = ["row_key", "family", "qualifier", "value", "version"]
    rows = puts.select(*cols) if current is None else current.select(*cols).unionByName(puts.select(*cols))
    best = rows.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("__w"))
    return best.select("row_key", "family", "qualifier",
                       F.col("__w.value").alias("value"), F.col("__w.version").alias("version"))


def scan_counters(spark, path: str, day=None, prefix: str | None = None,
                  table: str | None = COURSE_TABLE) -> DataFrame:
    """Stored counter cells at ``path`` whose row key starts with ``prefix`` or ``day``.

    ``day`` (a date) becomes the prefix ``yyyyMMdd_``; a prefix like '201806'
    selects a month. The prefix filter is pushed into the Parquet scan. Rows
    come back with typed ``day``, ``host`` and ``course_id``.
    """
    cells = spark.read.parquet(path)
    if table is not None:
        cells = cells.where(F.col("counter_table") == table)
    if day is not None:
        cells = counters_with_prefix(cells, day.strftime("%Y%m%d") + "_")
    if prefix is not None:
        cells = counters_with_prefix(cells, prefix)
    return split_row_key(cells)


def write_by_row_key(cells: DataFrame, path: str) -> None:
    """Write counter cells in the order of their row keys, as a wide-column store keeps them.

    Each file covers its own range of keys, so a prefix scan opens few files
    and row groups. A lookup of single keys also skips row groups by their
    Bloom filters.
    """
    (cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "counter_table")
     .write.option("parquet.bloom.filter.enabled#row_key", "true").parquet(path))


def cells_of_keys(spark, path: str, row_keys: list[str]) -> DataFrame:
    """The stored cells of a few row keys; the keys are compared inside the Parquet scan."""
    return spark.read.parquet(path).where(F.col("row_key").isin(row_keys))
