"""Idempotent sinks for micro-batch output, and their compaction.

``foreachBatch`` is at-least-once: after a failure Spark runs the same batch
id again with the same input. Every sink here writes a batch's rows to its
own ``batch_id=N`` folder with overwrite, so a replayed batch replaces its
earlier output instead of adding to it. Readers sum (or pick the latest of)
the batch folders. Writers commit through Spark's output committer, so a
reader never sees a half-written batch folder's temporary files.

A live job writes a batch folder every trigger (1,440 a day at one minute).
``compact_batches`` periodically sums every batch up to a given id into a
snapshot under ``_snapshots/upto=N`` (hidden from readers of the batch
folders); ``sum_batches`` then reads the newest snapshot plus only the batches
after it, pruned on ``batch_id``. A batch replayed after it was compacted is
ignored, so compaction never double counts. Old batch folders stay until a
retention policy removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of one micro-batch."""
    rows.write.mode("overwrite").parquet(batch_path(root, batch_id))


def increment_counters(deltas: DataFrame, root: str, batch_id: int) -> None:
    """Add one batch's counter deltas to the store at ``root``.

    A missing counter starts at 0; re-running the same batch id replaces its
    deltas, so a retried batch adds nothing twice. Read totals with
    ``sum_batches``.
    """
    write_batch(deltas, root, batch_id)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``root`` with a ``batch_id`` column.

    With the schema declared, a store with no batches yet reads as empty.
    """
    return read_table_folder(spark, root, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def read_table_folder(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``root``, empty as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType):
    """(rows, upto) of the newest snapshot under ``root``, or (None, None)."""
    full = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    try:
        snaps = spark.read.schema(full).parquet(f"{root}/{SNAPSHOTS}")
        upto = snaps.agg(F.max("upto")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, None
        raise
    if upto is None:
        return None, None
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def stored_rows(spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """Rows of the newest snapshot, under the last batch it covers, and of the batches after it.

    ``upto`` leaves out later batches.
    """
    rows = read_batches(spark, root, schema)
    snapshot, covered = latest_snapshot(spark, root, schema)
    if covered is not None and (upto is None or covered <= upto):
        later = rows.where(F.col("batch_id") > covered)
        rows = snapshot.withColumn("batch_id", F.lit(covered).cast("long")).select(*rows.columns).unionByName(later)
    return rows if upto is None else rows.where(F.col("batch_id") <= upto)


def sum_batches(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                value: str, upto: int | None = None) -> DataFrame:
    """Deltas summed per key over the newest snapshot and the batches after it.

    ``upto`` limits the sum to batches with ``batch_id <= upto``. The sum is a
    partial aggregate, combined map-side before the shuffle.
    """
    return stored_rows(spark, root, schema, upto).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def compact_batches(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                    value: str, upto: int | None = None) -> int | None:
    """Sum all batches up to ``upto`` (default: the newest) into a new snapshot.

    Returns the batch id the snapshot covers, or None when there is nothing
    to compact. Run it from a scheduled batch job, not from inside the stream.
    """
    return write_snapshot(spark, root, schema, upto,
                          lambda last: sum_batches(spark, root, schema, keys, value, last))


def write_snapshot(spark: SparkSession, root: str, schema: T.StructType, upto: int | None,
                   rows: Callable[[int], DataFrame]) -> int | None:
    """Write ``rows(upto)`` as the snapshot of all batches up to ``upto``, unless it is there already."""
    if upto is None:
        upto = read_batches(spark, root, schema).agg(F.max("batch_id")).first()[0]
    if upto is not None and latest_snapshot(spark, root, schema)[1] != upto:
        rows(upto).write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/upto={upto}")
    return upto


def latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the most recent batch (for sinks that rewrite a full result each batch)."""
    rows = read_batches(spark, root, schema)
    # The newest id comes from the folder names, and the filter on it leaves all other folders unread.
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last).cast("long")).drop("batch_id")


def latest_per_key(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                   upto: int | None = None, removed: str | None = None) -> DataFrame:
    """For update-mode output: each key's row from the last batch that emitted it.

    Reads the newest snapshot (see ``compact_latest``) plus only the batches
    after it; ``max_by`` over the batch id is a partial aggregate. ``removed``
    names a boolean column: a key whose last row has it set is gone, until a
    later batch emits it again.
    """
    rows = stored_rows(spark, root, schema, upto)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    latest = latest.select(*keys, *[F.col("__v")[v].alias(v) for v in values])
    return latest if removed is None else latest.where(F.col(removed).isNull() | ~F.col(removed))


def compact_latest(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                   upto: int | None = None, removed: str | None = None) -> int | None:
    """Fold update-mode batches up to ``upto`` (default: newest) into a snapshot of the latest rows.

    Removed keys are left out of the snapshot.
    """
    return write_snapshot(spark, root, schema, upto,
                          lambda last: latest_per_key(spark, root, schema, keys, last, removed))
