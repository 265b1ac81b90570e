"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words, ``MIN_WORDS`` and two periods long at
least, in which words one period apart are equal and which no neighbouring word
extends. Each word of a run occurs again one period away. So a word that occurs
once in a stretch of text lies in none of its runs and splits it; other words
may now occur once in the parts, which are split again until nothing changes.
Only what survives, little in ordinary prose, is scanned at every lag.

Many texts are searched at once: a separator, a word that occurs only once,
stands between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

MIN_WORDS = 12
# A longer text is searched alone; shorter ones together, up to this many bytes.
BYTES_AT_ONCE = 4 << 20
# A lag is tried only where this many words in a row agree.
SEED = 3

RUNS = "array<struct<start: long, length: long, period: long>>"


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, with a separator around each, and where each text starts."""
    numbers = WordNumbers()
    sizes = np.array([len(words) + 1 for words in texts], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes + 1
    words = np.empty(int(sizes.sum()) + 1, dtype=np.int64)
    for start, text in zip(starts.tolist(), texts, strict=True):
        words[start - 1] = -start
        words[start:start + len(text)] = list(map(numbers.__getitem__, text))
    words[-1] = -len(words)
    return words, starts


def neighbours(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the places before and after it with the same word; -1 and the length where there is none."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``MIN_WORDS`` or more in which every word occurs twice at least."""
    before, after = neighbours(words)
    places = np.arange(len(words))
    while True:
        edges = np.flatnonzero(np.diff(places, prepend=-2, append=len(words) + 2) != 1)
        first, sizes = edges[:-1], np.diff(edges)
        start = np.repeat(places[first], sizes)
        size = np.repeat(sizes, sizes)
        stays = ((before[places] >= start) | (after[places] < start + size)) & (size >= MIN_WORDS)
        # A text may shed its words one by one; such segments are split singly below.
        if 16 * np.count_nonzero(~stays) <= len(places):
            break
        places = places[stays]
    found = []
    open_segments = list(zip(places[first].tolist(), (places[first] + sizes).tolist(), strict=True))
    while open_segments:
        start, end = open_segments.pop()
        if end - start >= MIN_WORDS:
            lone = lone_word(before, after, start, end)
            if lone is None:
                found.append((start, end))
            else:
                open_segments += [(start, lone), (lone + 1, end)]
    return found


def lone_word(before: np.ndarray, after: np.ndarray, start: int, end: int) -> int | None:
    """A word that occurs once in a segment, if any.

    Both ends are searched in turn, so the effort is in line with the smaller
    part, and splitting a text of n words takes n log n steps at most.
    """
    done, step = 0, 32
    while 2 * done < end - start:
        for low, high in ((start + done, min(start + done + step, end)), (max(end - done - step, start), end - done)):
            lone = (before[low:high] < start) & (after[low:high] >= end)
            if lone.any():
                return low + int(lone.argmax())
        done += step
        step *= 2
    return None


def agreeing_stretch(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The longest stretch (start, end) around a place in which each word equals the one ``lag`` further on."""
    end, step = place, 32
    while (differ := words[end:end + step][:len(words) - lag - end] != words[end + lag:end + lag + step]).size and not differ.any():
        end += step
        step *= 2
    end += int(differ.argmax())
    start, step = place, 32
    while True:
        low = max(0, start - step)
        differ = words[low:start] != words[low + lag:start + lag]
        if differ.any():
            return start - int(differ[::-1].argmax()), end
        start = low
        step *= 2


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) in words with separators.

    At one lag, a run's words agree with those further on over ``lag`` words
    and more, so it is enough to look at every ``lag``-th place or so: all lags
    together cost n log n looks.
    """
    segments = sorted(surviving_segments(words), key=lambda s: s[0] - s[1])
    if not segments:
        return []
    sizes = np.array([end - start for start, end in segments])
    ends = np.cumsum(sizes + 1)
    places = np.concatenate([np.arange(start - 1, end) for start, end in segments] + [[0]])
    # Longest segments first: the words of all that are long enough for a lag come first.
    joined = words[places]
    joined[np.r_[0, ends]] = -1 - np.arange(len(ends) + 1)
    factors = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
    padded = np.r_[joined, np.zeros(SEED - 1, dtype=np.int64)].astype(np.uint64)
    seeds = sum(padded[i:i + len(joined)] * factor for i, factor in enumerate(factors))
    segment = np.repeat(np.arange(len(sizes) + 1), np.r_[sizes + 1, 1])
    # The run that reaches furthest from each place: a multiple of its period shows nothing new inside it.
    run_end, run_period = np.zeros(len(joined), dtype=np.int64), np.full(len(joined), len(joined))

    runs: dict[tuple[int, int], int] = {}
    for lag in range(1, int(sizes[0]) // 2 + 1):
        long_enough = int(np.searchsorted(-sizes, -max(MIN_WORDS, 2 * lag), side="right"))
        end = int(ends[long_enough - 1])
        every = max(lag, MIN_WORDS - lag) - SEED + 1
        hits = np.flatnonzero(seeds[:end - lag:every] == seeds[lag:end:every]) * every
        if len(hits):
            known = (lag % run_period[hits] == 0) & (hits + lag + SEED <= run_end[hits])
            hits = hits[(segment[hits] == segment[hits + lag]) & ~known]
        while len(hits):
            start, stop = agreeing_stretch(joined, int(hits[0]), lag)
            hits = hits[np.searchsorted(hits, max(stop, int(hits[0]) + 1)):]
            stop += lag
            if stop - start >= max(MIN_WORDS, 2 * lag) and (start, stop) not in runs:
                runs[start, stop] = lag
                inside = start + np.flatnonzero(run_end[start:stop] < stop)
                run_end[inside], run_period[inside] = stop, lag
    return [(int(places[start]), stop - start, lag) for (start, stop), lag in runs.items()]


def search(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """For each text: its number of words, its runs by start and period, and the text without repetitions."""
    split = [text.split() for text in texts]
    words, starts = numbered(split)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs_in(words):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[text].append((start - int(starts[text]), length, period))
    for text, runs in zip(split, found, strict=True):
        runs.sort(key=lambda run: (run[0], run[2]))
        kept = text
        if runs:
            drop = np.zeros(len(text), dtype=bool)
            for start, length, period in runs:
                drop[start + period:start + length] = True
            kept = [text[i] for i in np.flatnonzero(~drop).tolist()]
        yield len(text), runs, b" ".join(kept)


def portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of ``BYTES_AT_ONCE`` together, or one longer text."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > BYTES_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def periodic_runs(text: Column) -> Column:
    """A struct of n_words, runs (start, length, period; by start, then period) and collapsed.

    Words lie between white space (space, tab, line ends, form feed), the
    first has number 0. ``collapsed`` is the text without the words that any
    run repeats after its first period, joined by single spaces. NULL, empty
    and blank texts have no words and no runs.
    """

    @F.arrow_udf(f"n_words: long, runs: {RUNS}, collapsed: string")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for portion in portions([t or b"" for t in batch.to_pylist()]) for row in search(portion)]
            offsets = np.cumsum([0] + [len(runs) for _, runs, _ in rows])
            flat = np.array([run for _, runs, _ in rows for run in runs], dtype=np.int64).reshape(-1, 3)
            runs = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _, _ in rows], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                 pa.array([kept for _, _, kept in rows], pa.binary()).cast(pa.string())],
                ["n_words", "runs", "collapsed"])

    return searched(text.cast("binary"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the longest one, and digests of all runs and of the rest.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (periods
    in the run, in thousandths) of the longest run, the first and then the one
    of the smaller period among equals, all NULL without a run; runs_sha256
    over lines ``start,length,period``; collapsed_sha256. Other columns are
    ignored and repeated rows come out repeated.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Negative places make the greatest struct the longest run that starts first.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.before")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.shorter")).alias("period"),
        F.expr("1000 * top.length DIV -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
