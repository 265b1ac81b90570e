"""Starting stream queries with a trigger, checkpoint and name."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickflow.streaming.copies import first_deliveries


def trigger_options(trigger: str | None) -> dict:
    """``None`` or 'available' drains what is there and stops; otherwise a processing-time interval."""
    if trigger in (None, "available", "availableNow"):
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, trigger: str | None = None,
                        output_mode: str = "append", name: str | None = None,
                        seen: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch, checkpointed.

    With ``seen``, a folder for message ids, redelivered copies are left out
    of each batch, also those of messages from earlier batches.
    """
    if seen:
        handle = handler

        def handler(batch: DataFrame, batch_id: int) -> None:
            handle(first_deliveries(batch, batch_id, seen), batch_id)

    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .trigger(**trigger_options(trigger)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_drained(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Block until an ``availableNow`` query has processed all input, then surface errors."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream query failed: {err}")


def start_preview(stream: DataFrame, checkpoint: str, n: int = 10, order_by: list | None = None,
                  trigger: str | None = "5 seconds") -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch in a fixed order.

    Rows are sorted per batch (by all columns unless ``order_by`` is given),
    so what is printed does not depend on partition order.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        order = order_by or list(batch.columns)
        print(f"-------- batch {batch_id} --------")
        batch.orderBy(*order).show(n, truncate=False)
    return start_foreach_batch(stream, show, checkpoint, trigger)
