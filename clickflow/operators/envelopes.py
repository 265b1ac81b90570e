"""Unwrapping message-bus envelopes and agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow.functions.text import decode_utf8, strip_controls
from clickflow.sources.tables import MESSAGE_ID


def message_values(messages: DataFrame, out: str = "value_text", keep: list[str] | None = None) -> DataFrame:
    """Drop the message key and keep the value decoded as UTF-8 text (NULL stays NULL)."""
    keep = MESSAGE_ID if keep is None else keep
    return messages.select(*keep, decode_utf8("value").alias(out))


def decode_event_bodies(events: DataFrame, out: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Agent event bodies as text, stripped of U+0000..U+0020 at both ends."""
    keep = ["event_seq"] if keep is None else keep
    return events.select(*keep, strip_controls(decode_utf8("body")).alias(out))
