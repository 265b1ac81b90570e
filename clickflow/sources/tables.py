"""Batch readers for the Parquet tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import fresh_dir, table_path

# A message on the bus is identified by these columns; rows that agree on them
# are redelivered copies of one message.
MESSAGE_ID = ["topic", "kafka_partition", "msg_offset"]


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a table: one ``value`` row per line, no header, nothing trimmed."""
    return spark.read.text(path)


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A literal list of rows as a joinable relation (a blacklist, a lookup)."""
    return spark.createDataFrame(rows, schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read the given columns of a growing log table."""
    return read_table(spark, tables_dir, name).select(*columns)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id; redelivered copies are exact, so any copy will do.

    This is one hash aggregate over all columns, combined map-side first and
    free of sorts. Callers should project only the columns they need before
    it, so the shuffle carries little.
    """
    return messages.distinct()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an aggregate that several steps read to the shared work folder, and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
