"""Exact duplicates through an extendible-hash index on shared files.

A directory maps the first bits of a text's 64-bit key to a bucket. Starting
from one bucket, any bucket with too many bytes splits on its next bit, and the
directory doubles whenever a split needs more bits than it has. Each bucket, a
range of keys, belongs to one task: it walks its texts in key order, chains
texts that share a key, and compares their bytes, so a hash collision never
merges two texts. The buckets are written as files of one line per distinct
text, and documents find their group there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import fresh_dir, ship_package

# The directory has at most 2 ** MAX_DEPTH entries; a bucket that is still too large then stays whole.
MAX_DEPTH = 16
BUCKET_BYTES = 8 << 20


def split_buckets(slot_bytes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The directory: the bucket number of each of the finest slots, given the bytes in every slot.

    ``slot_bytes`` has 2 ** MAX_DEPTH entries in key order.
    """
    directory = np.zeros(1, dtype=np.int64)
    depths = {0: 0}
    while True:
        depth = int(np.log2(len(directory)))
        sizes = np.bincount(np.repeat(directory, len(slot_bytes) // len(directory)), slot_bytes)
        full = [b for b in depths if sizes[b] > bucket_bytes and depths[b] < MAX_DEPTH]
        if not full:
            return np.repeat(directory, len(slot_bytes) // len(directory))
        if any(depths[b] == depth for b in full):
            directory = np.repeat(directory, 2)
            depth += 1
        for bucket in full:
            entries = np.flatnonzero(directory == bucket)
            depths[bucket] += 1
            depths[len(depths)] = depths[bucket]
            directory[entries[len(entries) // 2:]] = len(depths) - 1


def combined(batch: pa.RecordBatch) -> pa.Table:
    """One row per distinct text of a batch: key, text, largest id, rows."""
    return pa.Table.from_batches([batch]).group_by(["key", "text"], use_threads=False).aggregate(
        [("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])


INDEX = "bucket long, key long, chain int, text_sha256 string, keep_id long, group_size long"


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all distinct texts and return it as a table with the columns of ``INDEX``.

    ``chain`` numbers the texts that share a key. Copies are combined within
    each batch before anything is shuffled, so a text that makes up a third of
    all rows reaches its bucket as a handful of rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("text"))
    slot_bytes = np.zeros(1 << MAX_DEPTH)
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    for number, size in keyed.groupBy(slot.alias("slot")).agg(F.sum(F.octet_length("text") + 16)).collect():
        slot_bytes[number] = size
    directory = split_buckets(slot_bytes, bucket_bytes).astype(np.int32)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = combined(batch)
            keys = found["key"].to_numpy().view(np.uint64)
            columns = [pa.array(directory[keys >> np.uint64(64 - MAX_DEPTH)].astype(np.int64)),
                       found["key"], found["text"], found["doc_id_max"], found["doc_id_count"]]
            yield from pa.Table.from_arrays(columns, ["bucket", "key", "text", "keep_id", "group_size"]).to_batches()

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, []
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[:2] != key:
                    done += chained(key, chain)
                    key, chain = row[:2], []
                for link in chain:
                    if link[0] == row[2]:
                        link[1] = max((i for i in (link[1], row[3]) if i is not None), default=None)
                        link[2] += row[4]
                        break
                else:
                    chain.append(list(row[2:]))
            yield index_rows(done)
        yield index_rows(chained(key, chain))

    path = fresh_dir(spark, "text-index")
    (keyed.mapInArrow(entries, "bucket long, key long, text string, keep_id long, group_size long")
     .repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(owned, INDEX)
     .write.partitionBy("bucket").parquet(path))
    columns = [field.split()[0] for field in INDEX.split(", ")]
    return spark.read.schema(INDEX).parquet(path).select(*columns)


def chained(key: tuple[int, int] | None, chain: list[list]) -> list[tuple]:
    """Index rows of the distinct texts under one key."""
    return [(*key, i, hashlib.sha256(text.encode()).hexdigest(), keep, size)
            for i, (text, keep, size) in enumerate(chain)]


def index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in INDEX.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays (``keep_id``); NULL
    counts as the empty text. ``group_size`` counts rows. Rows that repeat the
    staying doc_id are all marked kept; a row without a doc_id stays only where
    no row of its group has one. Other columns are ignored.
    """
    index = build_index(docs, bucket_bytes).select(F.col("text_sha256").alias("sha"), "keep_id", "group_size")
    texts = docs.select(F.col("doc_id").cast("long"),
                        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return texts.join(index, F.col("text_sha256") == F.col("sha")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
