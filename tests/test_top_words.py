"""Most frequent words of day ranges from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from clickflow.operators.top_words import TRACKED, daily_summaries, top_words_of_ranges

DAY = dt.timedelta(days=1)


def check(got, counts: dict[dt.date, Counter], lengths, k=10):
    """Every range has its words within 0.1 % of all tokens, and misses none that is clearly more frequent."""
    ranges: dict = {}
    for r in got:
        ranges.setdefault((r.end_day, r.days), []).append((r["rank"], r.word, r.total))
    for end in counts:
        for days in lengths:
            exact = sum((counts.get(end - i * DAY, Counter()) for i in range(days)), Counter())
            rows = sorted(ranges.pop((end, days), []))
            allowed = sum(exact.values()) / 1000
            assert [r[0] for r in rows] == list(range(1, min(k, len(exact)) + 1))
            assert rows == sorted(rows, key=lambda r: (-r[2], r[1]))
            assert all(abs(exact[word] - total) <= allowed for _, word, total in rows)
            listed = {word for _, word, _ in rows}
            if listed:
                lowest = min(exact[word] for word in listed)
                assert all(n <= lowest + 2 * allowed for word, n in exact.items() if word not in listed)
    assert not ranges


def test_ranges_over_many_different_words(spark):
    first = dt.date(2026, 3, 1)
    # Made-up days with four times as many words as a summary tracks, a few of them frequent; one day has none.
    rows = spark.range(TRACKED * 12).selectExpr(
        f"date_add(DATE'{first}', CAST(id % 3 AS INT)) AS day",
        "CASE WHEN id % 7 = 0 THEN concat('top', id % 11) ELSE concat('w', id) END AS word")
    empty = spark.createDataFrame([(first + 5 * DAY, None)], "day date, word string")
    counts: dict = {first + 5 * DAY: Counter()}
    for r in rows.collect():
        counts.setdefault(r.day, Counter())[r.word] += 1
    got = top_words_of_ranges(daily_summaries(rows.unionByName(empty)), [1, 2, 4, 30])
    check(got.collect(), counts, [1, 2, 4, 30])
