"""Quality rules whose cut-offs come with a limit on wrongly rejected documents.

A rule rejects a document when one measure (symbols per word, repeated or
echoed words, repeated lines) exceeds a cut-off. All rules of a stratum, usually
the language, share one cut-off, chosen from documents labelled good: going from
the loosest to the strictest, a cut-off is accepted while an exact binomial test
shows that the rules together reject at most ``max_false_rejection`` of the good
documents that the base rule leaves. The first one that cannot be shown ends the
search, so trying many cut-offs needs no further correction; only the strata
share ``error_chance`` equally (Bonferroni). A stratum with too few labels, under
some 220 for four strata, gets no cut-off and keeps its documents.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_echo_words long, n_lines long")

# Each rule's measure, as a share between 0 and about 1.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "echoed_words": "n_echo_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
# Candidate cut-offs, loosest first.
CUTOFFS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05)
# Texts that fail whatever the cut-offs say.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words lying in windows of ``width`` words that occur twice or more; width is a power of two.

    Windows are numbered exactly, by pairing the numbers of their halves.
    """
    if len(words) <= width:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.int64)
    half = 1
    while half < width:
        pairs = numbers[:-half] * (numbers.max() + 1) + numbers[half:]
        distinct, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
        half *= 2
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[numbers] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; NULL has no words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words),
            len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE))),
            len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_window_words(words),
            sum(map(operator.eq, words, words[1:])),
            len(lines))


def measures(text: Column) -> Column:
    """A struct of the text's measures, worked out in Arrow batches where the text is read.

    Spark would measure every text a second time, in a second Python worker, to
    apply a filter on measures early. It doesn't for functions that may change
    their results, so this one is declared as such.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure_text(t) for t in texts], columns=names, dtype="int64")

    return measured.asNondeterministic()(text)


def shown_below(false_rejections: int, good: int, rate: float, error_chance: float) -> bool:
    """Whether a true rate of ``rate`` or more would give so few false rejections with at most this chance."""
    if good == 0 or false_rejections >= rate * good:
        return False
    log_term = good * math.log1p(-rate)
    total = 0.0
    for k in range(false_rejections + 1):
        total += math.exp(log_term)
        log_term += math.log(good - k) - math.log(k + 1) + math.log(rate) - math.log1p(-rate)
    return total <= error_chance


def certified_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                      max_false_rejection: float = 0.02,
                      error_chance: float = 0.05) -> dict[str, float]:
    """The strictest cut-off of each stratum with which all rules together spare good documents.

    Every document with a label of quality 1 that passes the base rule takes
    part. Strata without a cut-off are left out. NULL strata
    form one stratum, the empty string. One row per stratum reaches the
    driver, so strata should be few (languages, sources).
    """
    ship_package(docs.sparkSession)
    good = labels.where("quality = 1").select(F.col("doc_id").alias("good_id")).distinct()
    measured = docs.select("doc_id", stratum_of(stratum), measures(F.col("text")).alias("m"))
    held = measured.select("doc_id", "stratum", "m.*").join(good, F.col("doc_id") == F.col("good_id"))
    above = [F.count_if(rejected_above(F.lit(cut))).alias(f"above_{i}") for i, cut in enumerate(CUTOFFS)]
    counts = held.where(f"NOT ({BASE_FAILED})").groupBy("stratum").agg(F.count("*").alias("good"), *above).collect()

    chosen: dict[str, float] = {}
    for row in counts:
        for i, cut in enumerate(CUTOFFS):
            if not shown_below(row[f"above_{i}"], row["good"], max_false_rejection, error_chance / len(counts)):
                break
            chosen[row["stratum"]] = cut
    return chosen


def rejected_above(cut: Column, prefix: str = "") -> Column:
    """Whether any rule's measure exceeds the cut-off; measures are columns, or fields of ``prefix``."""
    return F.greatest(*(F.expr(rule.replace("n_", f"{prefix}n_")) for rule in RULES.values())) > cut


def stratum_of(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias("stratum")


def judged(docs: DataFrame, cutoffs: dict[str, float], stratum: str = "lang") -> DataFrame:
    """Every document with its measures and verdict: row (the input row), m, base_failed, kept.

    The base rule fails texts of under 20 words and texts with more than 30 %
    of their words in repeated windows, whatever the cut-offs say.
    """
    ship_package(docs.sparkSession)
    rejected = F.lit(False)
    for value, cut in cutoffs.items():
        rejected = rejected | ((F.col("stratum") == value) & rejected_above(F.lit(cut), "m."))
    # The measures divide by zero only for texts without words, which the base rule has failed.
    base_failed = F.expr(BASE_FAILED.replace("n_", "m.n_"))
    return (docs.select(F.struct("*").alias("row"), stratum_of(stratum), measures(F.col("text")).alias("m"))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected))
            .drop("stratum"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    NULL and empty texts have no words and fail the base rule. Rows are
    judged one by one, so repeated rows come out repeated. Without labels only
    the base rule rejects. Only measures and ids are shuffled, never texts.
    """
    cutoffs = certified_cutoffs(docs, labels, stratum, **limits)
    return judged(docs, cutoffs, stratum).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """The documents that pass all rules, with all their columns."""
    cutoffs = certified_cutoffs(docs, labels, stratum, **limits)
    return judged(docs, cutoffs, stratum).where("kept").select("row.*")
