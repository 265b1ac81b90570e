"""Ranking within groups without gathering a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    spread_by: list[str], buckets: int | None = None,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    Two stages: rows are first ranked inside deterministic hash buckets of
    ``spread_by`` (so a group with a billion rows is cut into ``buckets``
    slices ranked in parallel) and only the best ``k`` of each slice survive;
    the final ranking then sees at most ``k * buckets`` rows per group.
    ``order`` must break all ties so the result does not depend on buckets.
    """
    if buckets is None:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
    sliced = df.withColumn("__bucket", bucket)
    first = Window.partitionBy(*group, "__bucket").orderBy(*order)
    candidates = (sliced.withColumn("__r", F.row_number().over(first))
                  .where(F.col("__r") <= k).drop("__r", "__bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
