"""Running word totals per message key, where a message without a value removes its key.

Messages of a key are ordered by arrival time, partition and offset, whatever
the order in which batches bring them. Each batch stores its word counts with
the place of their message in that order, and removals as rows without a word;
totals are the counts after a key's last removal. Compaction sums what is
settled, so the store keeps one row per word there, and none for removed keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.text import decode_utf8
from clickflow.operators.words import tokenize
from clickflow.streaming.runner import start_foreach_batch
from clickflow.streaming.sinks import stored_rows, write_batch, write_snapshot

PLACE = ["arrival_ts", "kafka_partition", "msg_offset"]
KEY = ["topic", "msg_key"]
COUNTS = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("msg_key", T.BinaryType()), T.StructField("word", T.StringType()),
    T.StructField("place", T.StructType([T.StructField("arrival_ts", T.TimestampType()),
                                         T.StructField("kafka_partition", T.IntegerType()),
                                         T.StructField("msg_offset", T.LongType())])),
    T.StructField("total", T.LongType())])


def counted(messages: DataFrame) -> DataFrame:
    """Word counts of keyed messages with their places, and a row without a word for each removal."""
    keyed = messages.where("msg_key IS NOT NULL").select(*KEY, F.struct(*PLACE).alias("place"), "value")
    lines = keyed.where("value IS NOT NULL").withColumn("value", decode_utf8("value"))
    words = tokenize(lines, keep=[*KEY, "place"]).groupBy(*KEY, "word", "place").agg(F.count("*").alias("total"))
    removals = keyed.where("value IS NULL").select(*KEY, F.lit(None).cast("string").alias("word"), "place",
                                                   F.lit(0).cast("long").alias("total"))
    return words.unionByName(removals)


def start_keyed_word_totals(messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Count the words of each key's messages into ``out``; redelivered messages count once."""
    messages = messages.select(*KEY, "value", *PLACE)
    return start_foreach_batch(messages, lambda df, bid: write_batch(counted(df), out, bid), checkpoint, trigger,
                               seen=f"{out}-seen")


def after_removals(counts: DataFrame) -> DataFrame:
    """Counts of messages that come after the last removal of their key, without the removals."""
    removed = counts.where("word IS NULL").groupBy(*KEY).agg(F.max("place").alias("removed"))
    return counts.where("word IS NOT NULL").join(removed, KEY, "left").where(
        "removed IS NULL OR place > removed").drop("removed")


def keyed_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: topic, msg_key, word, total."""
    return after_removals(stored_rows(spark, out, COUNTS).drop("batch_id")).groupBy(*KEY, "word").agg(
        F.sum("total").alias("total"))


def compact_keyed_words(spark: SparkSession, out: str, settled: dt.datetime, upto: int | None = None) -> int | None:
    """Sum the counts of messages that arrived before ``settled`` into one row per word.

    No message from before that time may follow: a late removal could no longer
    tell the summed messages apart. Later messages keep their places.
    """

    def summed(last: int) -> DataFrame:
        counts = stored_rows(spark, out, COUNTS, last).drop("batch_id")
        old = F.col("place.arrival_ts") < F.lit(settled)
        totals = after_removals(counts).groupBy(*KEY, "word", F.when(~old, F.col("place")).alias("open")).agg(
            F.max("place").alias("place"), F.sum("total").alias("total")).drop("open")
        return totals.unionByName(counts.where(F.col("word").isNull() & ~old))

    return write_snapshot(spark, out, COUNTS, upto, summed)
