"""Counting each message once, however often and however late it is delivered.

Messages that landed in files can land again in a later file. What has been
delivered is stored as bitmaps: one bit per offset, so 4 KB for 32,768 messages
of a topic partition, and a few rows per batch. Only blocks of offsets in which
a batch and the ones before it overlap are looked at message by message, and no
message is ever dropped for its age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.sources.tables import distinct_messages
from clickflow.streaming.sinks import batch_path, stored_rows, write_snapshot

BLOCK = ["topic", "kafka_partition", "block"]
DELIVERED = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                          T.StructField("block", T.LongType()), T.StructField("offsets", T.BinaryType()),
                          T.StructField("deliveries", T.LongType())])
# Every so many batches the bitmaps of all earlier ones are put together.
COMPACT_EVERY = 100


def block_of_offset() -> Column:
    return F.bitmap_bucket_number("msg_offset").alias("block")


def has_offset(offsets: str) -> Column:
    """Whether the bitmap column holds the row's own offset."""
    bit = "bitmap_bit_position(msg_offset)"
    byte = f"CAST(conv(hex(substring({offsets}, CAST({bit} DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
    return F.expr(f"shiftright({byte}, CAST({bit} % 8 AS INT)) & 1 = 1")


def delivered_before(spark: SparkSession, seen: str, batch_id: int) -> DataFrame:
    """One bitmap per block of offsets that batches before this one delivered."""
    rows = stored_rows(spark, seen, DELIVERED, upto=batch_id - 1)
    return rows.groupBy(*BLOCK).agg(F.bitmap_or_agg("offsets").alias("offsets"))


def compact_delivered(spark: SparkSession, seen: str, upto: int) -> None:
    """Put the bitmaps of all batches up to ``upto`` together, in the order in which blocks are looked up."""
    write_snapshot(spark, seen, DELIVERED, upto, lambda last: (
        delivered_before(spark, seen, last + 1).withColumn("deliveries", F.bitmap_count("offsets"))
        .repartitionByRange("block").sortWithinPartitions("block")))


def new_messages(batch: DataFrame, batch_id: int, seen: str) -> tuple[DataFrame, bool]:
    """The batch without messages that earlier batches delivered, and whether it still holds copies.

    ``seen`` is the folder of stored bitmaps; this batch's are added to it. A
    replayed batch replaces its own and does not mistake them for earlier ones.
    Only ids are shuffled here, never message values.
    """
    spark = batch.sparkSession
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact_delivered(spark, seen, batch_id - 1)
    (batch.groupBy("topic", "kafka_partition", block_of_offset())
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("msg_offset")).alias("offsets"),
          F.count("*").alias("deliveries"))
     .write.mode("overwrite").parquet(batch_path(seen, batch_id)))
    now = spark.read.schema(DELIVERED).parquet(batch_path(seen, batch_id))
    copies, low, high = now.agg(F.sum(F.col("deliveries") - F.bitmap_count("offsets")), F.min("block"), F.max("block")).first()
    if batch_id and low is not None:
        earlier = delivered_before(spark, seen, batch_id).where(F.col("block").between(low, high))
        both = now.select(*BLOCK, "offsets", F.lit(None).cast("binary").alias("earlier")).unionByName(
            earlier.select(*BLOCK, "offsets", F.col("offsets").alias("earlier")))
        # Bits that are in both are counted twice apart and once together.
        shared = (both.groupBy(*BLOCK)
                  .agg(F.sum(F.bitmap_count("offsets")).alias("apart"), F.bitmap_count(F.bitmap_or_agg("offsets")).alias("together"),
                       F.max("earlier").alias("earlier"))
                  .where("apart > together").select(*BLOCK, "earlier").persist())
        if not shared.isEmpty():
            batch = (batch.withColumn("block", block_of_offset()).join(shared, BLOCK, "left")
                     .where(F.col("earlier").isNull() | ~has_offset("earlier")).select(*batch.columns))
    return batch, bool(copies)


def first_deliveries(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The batch's messages, each once, without those that earlier batches delivered."""
    batch, copies = new_messages(batch, batch_id, seen)
    return distinct_messages(batch) if copies else batch
