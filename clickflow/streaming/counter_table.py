"""Stored click counters that take batches in any order and rewrite only the days a batch touches.

Counters lie in one folder per merge and day. Each row says which batch it came
from, so a day's counters can be shown as they stood after any batch, and a
batch that is merged again replaces or skips its own rows. A log names the
folder that is valid for each day; it is written last, so a merge that fails
changes nothing, and days without new clicks keep their files.

    data/merge=<id>/day=2026-03-01/...    counters of one day
    log/merge=<n>/...                     (day, batch, folder) after the n-th merge

A batch is a whole number: the arrival date in days since 1970, say. Days and
batches of the log pass through the driver, so batches should be coarse. One
merge runs at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.streaming.sinks import read_table_folder

# The batch of counters that the table began with; they are added once and never replaced.
START = -1

LOG = "day date, batch long, folder string"


@dataclass(frozen=True)
class CounterTable:
    """A table at ``root`` with a click count per day and ``keys``, such as ``host string, course_id int``."""

    root: str
    keys: str

    @property
    def columns(self) -> list[str]:
        return ["day", *(key.split()[0] for key in self.keys.split(", "))]


def newest_log(spark: SparkSession, table: CounterTable) -> tuple[int, dict[tuple[dt.date | None, int], str]]:
    """The number of the last merge and the folder that holds each day and batch."""
    files = read_table_folder(spark, f"{table.root}/log", LOG).inputFiles()
    last = max((int(re.search(r"/merge=(\d+)/", name)[1]) for name in files), default=0)
    if not last:
        return 0, {}
    rows = spark.read.schema(LOG).parquet(f"{table.root}/log/merge={last}").collect()
    return last, {(r.day, r.batch): r.folder for r in rows}


def read_days(spark: SparkSession, table: CounterTable, folders: set[tuple[dt.date | None, str]]) -> DataFrame:
    """The rows of the given days, read from their own folders only."""
    schema = f"{table.keys}, batch long, click_count long, merge string, day date"
    paths = sorted(f"{table.root}/data/merge={folder}/day={day or '__HIVE_DEFAULT_PARTITION__'}" for day, folder in folders)
    rows = (spark.read.schema(schema).option("basePath", f"{table.root}/data").parquet(*paths) if paths
            else spark.createDataFrame([], schema))
    return rows.select(*table.columns, "batch", "click_count")


def merge_counts(table: CounterTable, counts: DataFrame, replace: bool = False) -> None:
    """Add the clicks of one or more batches to the table.

    ``counts`` has the table's columns, ``batch`` and ``click_count``, with one
    row per batch and counter. What a batch has already added to a day is
    skipped or, with ``replace``, replaced, as for a batch that was still
    growing; either way nothing counts twice.
    """
    spark = counts.sparkSession
    counts = counts.select(*table.columns, "batch", "click_count").persist()
    try:
        found = {tuple(row) for row in counts.select("day", "batch").distinct().collect()}
        last, log = newest_log(spark, table)
        known = found & log.keys()
        replaced = {pair for pair in known if replace and pair[1] != START}
        new = found - known | replaced
        if not new:
            return
        days = {day for day, _ in new}
        kept = read_days(spark, table, {(day, folder) for (day, _), folder in log.items() if day in days})
        if replaced:
            kept = of_pairs(kept, replaced, "left_anti")
        added = counts if new == found else of_pairs(counts, new, "left_semi")
        folder = uuid.uuid4().hex[:12]
        # Days are dealt over as many tasks as their size asks for.
        (kept.unionByName(added).hint("rebalance", "day")
         .write.partitionBy("day").parquet(f"{table.root}/data/merge={folder}"))
        log |= {pair: folder for pair in log.keys() | new if pair[0] in days}
        spark.createDataFrame([(*pair, at) for pair, at in log.items()], LOG).coalesce(1).write.mode("overwrite").parquet(
            f"{table.root}/log/merge={last + 1}")
    finally:
        counts.unpersist()


def of_pairs(rows: DataFrame, pairs: set[tuple[dt.date | None, int]], how: str) -> DataFrame:
    """Rows whose day and batch are, or are not, among the pairs of the log."""
    wanted = F.broadcast(rows.sparkSession.createDataFrame(list(pairs), "__day date, __batch long"))
    return rows.join(wanted, F.col("day").eqNullSafe(F.col("__day")) & (F.col("batch") == F.col("__batch")), how)


def batch_counts(spark: SparkSession, table: CounterTable, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """What each batch added to each counter; a range of days reads these days' files only."""
    wanted = {(day, folder) for (day, _), folder in newest_log(spark, table)[1].items()
              if (first_day is None or (day is not None and day >= first_day))
              and (last_day is None or (day is not None and day <= last_day))}
    return read_days(spark, table, wanted)


def counters(spark: SparkSession, table: CounterTable, first_day: dt.date | None = None,
             last_day: dt.date | None = None) -> DataFrame:
    """The current counters: the table's columns and ``click_count``."""
    rows = batch_counts(spark, table, first_day, last_day)
    return rows.groupBy(*table.columns).agg(F.sum("click_count").alias("click_count"))


def counter_history(spark: SparkSession, table: CounterTable) -> DataFrame:
    """Every counter as it stood after each batch that changed it."""
    so_far = Window.partitionBy(*table.columns).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return (batch_counts(spark, table).withColumn("click_count", F.sum("click_count").over(so_far))
            .where(F.col("batch") != START))
