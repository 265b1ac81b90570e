"""The most frequent words of any range of days, from one small summary per day.

A summary keeps the counts of the most frequent words of its day, exact while
the day has fewer different words than it can hold. Summaries are merged for a
range, so the messages are read once, however many ranges are asked for later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words a summary tracks. A count is off by at most 3.5 / 4096 of all tokens, under 0.1 %, also in merged summaries.
TRACKED = 3072


def daily_summaries(tokens: DataFrame) -> DataFrame:
    """One row per day: its number of tokens and the summary of its words.

    ``tokens`` has the columns ``day`` and ``word``; a row with a NULL word
    stands for a day's message without tokens.
    """
    return tokens.groupBy("day").agg(
        F.count("word").alias("tokens"),
        F.expr(f"approx_top_k_accumulate(word, {TRACKED}) FILTER (WHERE word IS NOT NULL)").alias("summary"))


def top_words_of_ranges(summaries: DataFrame, lengths: list[int], k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each range of days: end_day, days, rank, word, total.

    A range has each of the ``lengths`` in days and ends on each summarised
    day. Ties go to the smaller word.
    """
    ends = summaries.select(F.col("day").alias("end_day"))
    days = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    reached = summaries.where("tokens > 0").select("day", "summary", days).select(
        "days", "summary", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("end_day"))
    merged = reached.join(ends, "end_day", "left_semi").groupBy("end_day", "days").agg(
        F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    counts = F.expr(f"approx_top_k_estimate(summary, {TRACKED})")
    ordered = F.array_sort(F.transform(counts, lambda c: F.struct((-c["count"]).alias("less"), c["item"].alias("word"))))
    return (merged.select("end_day", "days", F.posexplode(F.slice(ordered, 1, k)).alias("place", "top"))
            .select("end_day", "days", (F.col("place") + 1).alias("rank"), "top.word", (-F.col("top.less")).alias("total")))
