"""A small map of many keys that tells most other keys apart from them.

Where a join needs few rows of a large table, the map picks these rows out
where they are read, so that the others are never shuffled. It has one bit for
each remainder of a key's hash. A set bit may stand for another key, so the join
still has to follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 8
# The map of very many keys stays at 16 MB and lets more other keys through.
MOST_WORDS = 1 << 21


def key_marks(keys: DataFrame) -> np.ndarray:
    """The map for the hashes in the only column, ``hash``, as words of 64 bits; their number is a power of two."""
    words = min(MOST_WORDS, 1 << (keys.count() * BITS_PER_KEY // 64).bit_length())
    bit = F.col("hash").bitwiseAND(64 * words - 1)
    found = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(hash & 63 AS int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    marks = np.zeros(words, dtype=np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the keys'."""
    return marks[hashes >> 6 & len(marks) - 1] >> (hashes & 63) & 1 == 1


def may_be_key(marks: np.ndarray, hashes: Column) -> Column:
    """``marked`` for a column of hashes."""

    @F.pandas_udf("boolean")
    def looked_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield pd.Series(marked(marks, values.to_numpy()))

    return looked_up(hashes)
