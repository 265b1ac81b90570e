"""Shaping counters into the report the chart shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.aggregate import share_of_group


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending unless given)."""
    order = order_by or [F.col(c).asc() for c in df.columns]
    return df.orderBy(*order).limit(n)


def click_share(counts: DataFrame, by: list[str] | None = None, count_col: str = "click_count") -> DataFrame:
    """Adds ``pct``: each row's percentage of its group's clicks, half-up to 2 places."""
    return share_of_group(counts, by or ["day"], count_col)


def report_json(report: DataFrame, by: str = "day", order_col: str = "course_id",
                name_col: str = "name", value_col: str = "value") -> DataFrame:
    """One compact JSON array of ``{"name":...,"value":...}`` per group, in ``order_col`` order.

    NULL names are written as null. A group's entries are gathered into one
    row, which is the payload's purpose; a group is one day of one counter
    per course.
    """
    entries = report.groupBy(by).agg(
        F.sort_array(F.collect_list(F.struct(order_col, name_col, value_col))).alias("__entries"))
    payload = F.to_json(
        F.transform("__entries", lambda e: F.struct(e[name_col].alias("name"), e[value_col].alias("value"))),
        {"ignoreNullFields": "false"})
    return entries.select(by, payload.alias("payload"))
