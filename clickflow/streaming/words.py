"""Streaming word, record and blacklist jobs.

Per-interval counts: each line or message carries its arrival time, and the
interval is that time floored to a multiple of the interval length. A
micro-batch counts its rows per (interval_start, word) and writes them as its
own batch output; summed over batches they give each interval's counts, and
replaying a batch changes nothing. With a live 5-second trigger each batch
is in effect one interval; on a backfill the intervals come out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.times import floor_to_seconds
from clickflow.operators.join import exclude_blacklisted
from clickflow.operators.words import key_by_field, tokenize
from clickflow.schemas import INTERVAL_WORDS, WORD_TOTALS
from clickflow.streaming.runner import start_foreach_batch, trigger_options
from clickflow.streaming.sinks import latest_batch, sum_batches, write_batch

# Interval of the word-count streams, in seconds.
INTERVAL_SECONDS = 5


def interval_tokens(lines: DataFrame, value_col: str = "value", arrival_col: str = "arrival_ts",
                    sep: str = " ", seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Tokens labelled with the interval their line arrived in."""
    labelled = lines.select(floor_to_seconds(arrival_col, seconds).alias("interval_start"),
                            F.col(value_col).alias("value"))
    return tokenize(labelled, "value", sep, keep=["interval_start"])


def count_interval_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("total"))


def start_interval_word_counts(lines: DataFrame, out: str, checkpoint: str,
                               value_col: str = "value", arrival_col: str = "arrival_ts",
                               sep: str = " ", trigger: str | None = f"{INTERVAL_SECONDS} seconds",
                               show: bool = False, seen: str | None = None):
    """Count words per interval of each micro-batch into ``out`` (one folder per batch).

    ``seen`` leaves out redelivered messages, see ``start_foreach_batch``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = count_interval_words(interval_tokens(batch, value_col, arrival_col, sep))
        if not show:
            write_batch(counts, out, batch_id)
            return
        counts = counts.persist()
        try:
            write_batch(counts, out, batch_id)
            counts.orderBy(F.col("total").desc(), "word").show(10, truncate=False)
        finally:
            counts.unpersist()
    return start_foreach_batch(lines, handle, checkpoint, trigger, seen=seen)


def start_interval_sql_counts(lines: DataFrame, out: str, checkpoint: str,
                              sql: str = ("select interval_start, word, count(*) as total "
                                          "from words group by interval_start, word"),
                              view: str = "words", value_col: str = "value",
                              arrival_col: str = "arrival_ts", sep: str = " ",
                              trigger: str | None = f"{INTERVAL_SECONDS} seconds"):
    """Register each batch's tokens as a temporary view and run a grouped SQL over it.

    The view lives in the batch's own session, so the SQL runs through that
    session rather than the one that started the stream.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        interval_tokens(batch, value_col, arrival_col, sep).createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(sql), out, batch_id)
    return start_foreach_batch(lines, handle, checkpoint, trigger)


def interval_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per (interval_start, word): occurrences, summed over the micro-batches."""
    return sum_batches(spark, out, INTERVAL_WORDS, ["interval_start", "word"], "total")


def start_interval_record_counts(messages: DataFrame, out: str, checkpoint: str,
                                 arrival_col: str = "arrival_ts",
                                 trigger: str | None = f"{INTERVAL_SECONDS} seconds",
                                 seen: str | None = None):
    """Number of messages per arrival interval of each micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(floor_to_seconds(arrival_col, INTERVAL_SECONDS).alias("interval_start")) \
            .agg(F.count(F.lit(1)).alias("total"))
        write_batch(counts, out, batch_id)
    return start_foreach_batch(messages, handle, checkpoint, trigger, seen=seen)


def start_running_word_counts(lines: DataFrame, out: str, checkpoint: str,
                              value_col: str = "value", sep: str = " ",
                              output_mode: str = "complete", trigger: str | None = None):
    """Running totals per word since the stream began, kept in checkpointed state.

    ``complete`` mode emits every word seen so far in each batch, and each
    batch's full table is written to its own folder (read the newest with
    ``running_word_totals``); that suits short runs and small vocabularies.
    For long runs or large key sets use ``update``, which writes only the
    words a batch changed; read it with ``latest_per_key`` and fold old
    batches with ``compact_latest``.
    """
    counts = tokenize(lines, value_col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return start_foreach_batch(counts, lambda df, bid: write_batch(df, out, bid), checkpoint,
                               trigger, output_mode=output_mode)


def running_word_totals(spark: SparkSession, out: str) -> DataFrame:
    """The last batch's complete word totals (``complete`` mode output)."""
    return latest_batch(spark, out, WORD_TOTALS)


def start_blacklist_filter(lines: DataFrame, blacklist: DataFrame, out: str, checkpoint: str,
                           trigger: str | None = f"{INTERVAL_SECONDS} seconds"):
    """Drop stream lines whose 2nd comma field is blacklisted; keep the rest unchanged.

    A stream-static anti join: the blacklist is a static table, checked in
    size before it is broadcast, and no state is kept between batches.
    """
    kept = exclude_blacklisted(key_by_field(lines), blacklist).drop("key")
    return (kept.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger)).start())

