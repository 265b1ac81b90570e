"""Taking text files from a landing folder into a table of lines, and archiving them.

Each batch of files is stored in its own folder, so a batch that runs again
replaces its lines. Files that were taken in move to an archive folder, so the
landing folder does not grow for ever. A manifest computed from the stored lines
proves that none is missing, changed or doubled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.sources.streams import stream_text_lines
from clickflow.streaming.runner import start_foreach_batch
from clickflow.streaming.sinks import read_batches, write_batch

# A line's place in its file: the block of the file that one task read, and the line's number in that task.
STORED_LINES = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("block", T.LongType()), T.StructField("line", T.LongType()),
    T.StructField("value", T.StringType())])

MANIFEST = "file string, lines long, bytes long, sha256 string"


def start_file_archive(spark: SparkSession, landing: str, archive: str, out: str, checkpoint: str,
                       max_files: int | None = None, trigger: str | None = None):
    """Store the lines of all files that appear in ``landing``, those already there included.

    Files move to ``archive``, which must not lie within ``landing``, once the
    batch after theirs begins.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("line", F.monotonically_increasing_id()).select(*STORED_LINES.names), out, batch_id)

    return start_foreach_batch(stream_text_lines(spark, landing, archive, max_files), handle, checkpoint, trigger)


def stored_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, STORED_LINES).drop("batch_id")


def file_manifest(lines: DataFrame) -> DataFrame:
    """Number of lines, bytes and SHA-256 of each file: file, lines, bytes, sha256.

    A digest needs a file's lines in order, so each file is hashed by one task,
    line by line from a sorted stream; no file is held in memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, lines, size, digest = None, 0, 0, hashlib.sha256()
        done = []
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name != file:
                    if lines:
                        done.append((file, lines, size, digest.hexdigest()))
                    file, lines, size, digest = name, 0, 0, hashlib.sha256()
                digest.update(value + b"\n")
                lines += 1
                size += len(value) + 1
        if lines:
            done.append((file, lines, size, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in done], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["file", "lines", "bytes", "sha256"])

    return (lines.repartition("file").sortWithinPartitions("file", "block", "line")
            .select("file", F.col("value").cast("binary").alias("value")).mapInArrow(digests, MANIFEST))
