"""Reading stored word totals from a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A wanted-word set up to this size is also pushed to the database as one IN list.
MAX_PUSHED_WORDS = 1000


def jdbc_table(spark: SparkSession, url: str, table: str, user: str | None = None,
               password: str | None = None, **options: str) -> DataFrame:
    """A relational table as a DataFrame; credentials come from the caller, never the code."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def scan_jdbc_counts(spark: SparkSession, url: str, table: str, words: DataFrame,
                     word_col: str = "word", count_col: str = "wordcount",
                     max_pushed: int = MAX_PUSHED_WORDS, **options: str) -> DataFrame:
    """Stored totals of a set of words, read at once.

    Words are compared exactly (case-sensitive) by a semi join in Spark. A small
    word set also becomes a pushed ``IN`` filter, so that the database returns
    few other rows, whatever its collation; for a larger one, read in partitions
    (pass ``partitionColumn``/``numPartitions`` in ``options``).
    """
    stored = jdbc_table(spark, url, table, **options).select(word_col, count_col)
    wanted = words.select(F.col(word_col)).where(F.col(word_col).isNotNull()).distinct()
    small = wanted.limit(max_pushed + 1).collect()
    if len(small) <= max_pushed:
        stored = stored.where(F.col(word_col).isin([r[0] for r in small]))
    return stored.join(wanted, word_col, "left_semi")
