"""Joins against lookup tables: labels, blacklists and stored counters.

A lookup side is broadcast only after its size is proven: at most
``max_rows`` rows, checked with a bounded count that stops early. Beyond the
bound the join is left to the planner (sort-merge, or a broadcast that AQE
picks from runtime statistics), so a lookup table that grows never becomes
an oversized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


# Hash buckets a large blacklist is replicated into when it cannot be broadcast.
DEFAULT_SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether a static frame has at most ``max_rows`` rows (a count that stops early)."""
    return not df.isStreaming and df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    Streaming frames are returned as they are; only static sides are checked.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def dimension_join(facts: DataFrame, dimension: DataFrame, keys: list[str],
                   how: str = "left", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a lookup table on ``keys``, broadcasting it when it is small."""
    return facts.join(bounded_broadcast(dimension, max_rows), keys, how)


def label_courses(counts: DataFrame, courses: DataFrame, name_col: str = "name",
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Adds each course's name; unknown or unnamed courses keep their row with NULL.

    Course ids are unique in the catalog, so no row is repeated. Rows that
    share a name stay separate.
    """
    names = courses.select("course_id", F.col(name_col).alias("name"))
    return dimension_join(counts, names, ["course_id"], "left", max_rows)


def exclude_blacklisted(lines: DataFrame, blacklist: DataFrame, key: str = "key",
                        list_key: str = "name", max_rows: int = DEFAULT_BROADCAST_ROWS,
                        salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Drop rows whose ``key`` equals a blacklist entry exactly (an anti join).

    Comparison is case-sensitive with no trimming; repeated list entries change
    nothing; rows with a NULL key are kept; repeated lines stay repeated.

    A blacklist within ``max_rows`` is broadcast. A larger one is joined on
    (key, salt): each line gets a salt from a hash of its columns and its
    position in its input split, and every blacklist entry is repeated once
    per salt, so the lines of one very frequent name, even identical repeated
    lines, are spread over ``salt_buckets`` tasks. Since every salt carries
    the whole blacklist, the salt never changes which lines are kept.
    """
    names = blacklist.select(F.col(list_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    if fits_broadcast(names, max_rows):
        return lines.join(F.broadcast(names), key, "left_anti")
    # Streams have no positions; there, repeats of one line share a salt.
    position = [] if lines.isStreaming else [F.monotonically_increasing_id()]
    salt = F.pmod(F.xxhash64(*lines.columns, *position), F.lit(salt_buckets))
    salted_lines = lines.withColumn("__salt", salt)
    salted_names = names.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_lines.join(salted_names, [key, "__salt"], "left_anti").drop("__salt")


def lookup_counters(counters: DataFrame, wanted: DataFrame, keys: list[str],
                    count_col: str = "click_count") -> DataFrame:
    """Stored count for each wanted key, 0 where no counter exists."""
    found = wanted.join(counters.select(*keys, count_col), keys, "left")
    return found.withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint")))
