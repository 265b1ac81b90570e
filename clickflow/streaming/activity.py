"""Activity profiles of users as a mergeable fold over their events."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.streaming.folds import Fold

MILLIS_PER_DAY = 86_400_000


def with_events(state: tuple, events: pd.DataFrame) -> tuple:
    """Add events, whose version is their time in milliseconds since 1970."""
    versions = events["version"].to_numpy()
    return merged(state, (len(versions), int(versions.max()), np.unique(versions // MILLIS_PER_DAY).tolist()))


def merged(one: tuple, other: tuple) -> tuple:
    last = [version for version in (one[1], other[1]) if not pd.isna(version)]
    return one[0] + other[0], max(last, default=None), sorted({*map(int, one[2]), *map(int, other[2])})


# How many events, the newest version, and the different days in order, a few thousand in ten years.
ACTIVITY = Fold("puts long, last_version long, days array<long>", (0, None, []), with_events, merged)


def longest_streak(days: str) -> Column:
    """The greatest number of consecutive days in a sorted array of different days."""
    start = F.struct(F.lit(None).cast("long").alias("day"), F.lit(0).cast("long").alias("now"), F.lit(0).cast("long").alias("best"))

    def step(seen, day):
        now = F.when(day == seen.day + 1, seen.now + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(day.alias("day"), now.alias("now"), F.greatest(seen.best, now).alias("best"))

    return F.aggregate(days, start, step, lambda seen: seen.best)
