"""Publishing rows to a message topic as keyless string messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(rows: DataFrame, value_col: str = "value") -> DataFrame:
    """(key NULL, value = UTF-8 bytes of the text) rows, as the Kafka sink expects."""
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       F.encode(F.col(value_col), "UTF-8").alias("value"))


def publish_kafka(rows: DataFrame, brokers: str, topic: str, acks: str = "1",
                  value_col: str = "value", **options: str) -> None:
    """Write rows to ``topic``; ``acks='1'`` waits for the partition leader only."""
    writer = (to_messages(rows, value_col).write.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("kafka.acks", acks))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def start_publish_kafka(stream: DataFrame, brokers: str, topic: str, checkpoint: str,
                        acks: str = "1", value_col: str = "value"):
    """Streaming form of ``publish_kafka``."""
    return (to_messages(stream, value_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers).option("topic", topic)
            .option("kafka.acks", acks).option("checkpointLocation", checkpoint).start())
