"""Tokens and word counts with the log tools' split rules.

Tokens come from one ``explode`` of a single split per line; counts are hash
aggregates combined map-side, so a word that makes up a third of all tokens
(the empty token, say) is summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.functions.text import log_split


def tokenize(lines: DataFrame, value_col: str = "value", sep: str = " ",
             keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per token (column ``word``), keeping the columns in ``keep``.

    ``with_pos`` adds ``pos``, the 1-based position of the token in its line.
    """
    keep = list(keep or [])
    tokens = log_split(value_col, sep)
    if with_pos:
        exploded = lines.select(*keep, F.posexplode(tokens).alias("pos", "word"))
        return exploded.withColumn("pos", (F.col("pos") + 1).cast("int"))
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count(lines: DataFrame, value_col: str = "value", sep: str = " ",
               by: list[str] | None = None) -> DataFrame:
    """Occurrences per token (``word``, ``total``), optionally per ``by`` columns.

    Case and punctuation are kept and the empty token counts like any other.
    """
    by = list(by or [])
    words = tokenize(lines, value_col, sep, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("total"))


def key_by_field(lines: DataFrame, value_col: str = "value", sep: str = ",",
                 index: int = 1, out: str = "key") -> DataFrame:
    """Adds the ``index``-th (0-based) field of each line as ``out``, NULL if absent.

    No trimming, quoting or case folding: '12,ab,vip' gives 'ab', '12,' gives NULL.
    """
    return lines.withColumn(out, F.get(log_split(value_col, sep), index))


def top_n(counts: DataFrame, n: int = 10, count_col: str = "total",
          tie_col: str = "word") -> DataFrame:
    """The ``n`` rows with the greatest count, ties to the smaller ``tie_col``, ranked 1..n.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of n rows per partition, so nothing unbounded reaches one task.
    """
    best = counts.orderBy(F.col(count_col).desc(), F.col(tie_col).asc()).limit(n)
    ranked = best.withColumn("__one", F.lit(1))
    order = Window.partitionBy("__one").orderBy(F.col(count_col).desc(), F.col(tie_col).asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), tie_col, count_col)
