"""Toxicity scores from clauses matched by a weighted finite-state grammar.

Words are tagged as insult, threat, target, negation or reporting verb. Small
transducers, each knowing one pattern, rewrite the tags of a clause one after
the other: a threat counts once a target follows it, an insult near a target is
aimed at someone, a negated or reported one is marked as such. Their composition
is one automaton that reads each clause once. The weight of each outcome, and
the insults of the corpus's own languages, are learned from labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

# Starting vocabulary; insults are extended from the labels.
INSULTS = "idiot moron imbecile stupid scum worthless pathetic disgusting bastard jerk dumbass trash vermin"
THREATS = "kill hurt shoot stab beat destroy strangle murder"
TARGETS = "you your yours u ur he she they him her them these those"
NEGATIONS = "not no never neither nor isn't aren't wasn't don't doesn't hardly"
REPORTS = "said says wrote writes claimed reported quoted alleged called"

OUTCOMES = ("insult", "aimed", "threatened", "denied", "quoted")
PREFIXES = range(3, 9)
COVER = 3
REMEMBERED_CHUNKS = 300_000


class Transducer(NamedTuple):
    """Reads one tag at a time: (state, tag) -> (next state, tag to pass on)."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str]]


def within(trigger: str, reach: int, renamed: dict[str, str]) -> Transducer:
    """Rename tags that come at most ``reach`` words after a trigger tag."""

    def step(left: int, tag: str) -> tuple[int, str]:
        if tag == trigger:
            return reach, tag
        return max(0, left - 1), renamed.get(tag, tag) if left else tag

    return Transducer(0, step)


def composed(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that feeds what ``first`` passes on to ``second``."""

    @cache
    def step(state: tuple, tag: str) -> tuple[tuple, str]:
        one, between = first.step(state[0], tag)
        two, out = second.step(state[1], between)
        return (one, two), out

    return Transducer((first.start, second.start), step)


def clause_grammar() -> Transducer:
    """Threat, target, negation and reported speech in one automaton."""
    bad = ("insult", "aimed", "threatened")
    return reduce(composed, (
        within("threat", 4, {"target": "threatened"}),
        within("target", 5, {"insult": "aimed"}),
        within("negation", 3, dict.fromkeys(bad, "denied")),
        within("report", 30, dict.fromkeys((*bad, "denied"), "quoted")),
    ))


class ClauseReader(dict):
    """Counts the matches of the grammar in texts. Maps a string without white space to its tag and whether it ends a clause."""

    def __init__(self, learned: list[str]):
        super().__init__()
        self.tags = {w: tag for tag, words in (("insult", INSULTS), ("threat", THREATS), ("target", TARGETS),
                                               ("negation", NEGATIONS), ("report", REPORTS)) for w in words.split()}
        self.tags |= {w: "insult" for w in learned if not w.endswith("*")}
        self.stems = {w[:-1] for w in learned if w.endswith("*")}
        self.grammar = clause_grammar()

    def __missing__(self, chunk: str) -> tuple[str, bool]:
        word = bare_word(chunk)
        tag = self.tags.get(word) or (
            "insult" if any(word[:n] in self.stems for n in PREFIXES if n < len(word)) else "word")
        if len(self) >= REMEMBERED_CHUNKS:
            self.clear()
        found = (tag, chunk[-1] in ".!?;:")
        if len(chunk) <= 64:
            self[chunk] = found
        return found

    def outcomes(self, text: str) -> list[int]:
        """How many matches the text's clauses hold of each of ``OUTCOMES``."""
        counts = dict.fromkeys(OUTCOMES, 0)
        read = [self[chunk] for chunk in text.split()]
        if any(tag in ("insult", "threat") for tag, _ in read):
            state, step = self.grammar
            for tag, ends in read:
                state, out = step(state, tag)
                if out in counts:
                    counts[out] += 1
                if ends:
                    state = self.grammar.start
        return list(counts.values())


def bare_word(chunk: str) -> str:
    """The lower-case word without the signs around it."""
    chunk = chunk.lower()
    begin, end = 0, len(chunk)
    while begin < end and not chunk[begin].isalpha():
        begin += 1
    while end > begin and not chunk[end - 1].isalpha():
        end -= 1
    return chunk[begin:end]


def outcome_counts(text: Column, learned: list[str]) -> Column:
    @F.pandas_udf(", ".join(f"{name} long" for name in OUTCOMES))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = ClauseReader(learned)
        for texts in batches:
            yield pd.DataFrame([reader.outcomes(t or "") for t in texts], columns=OUTCOMES, dtype="int64")

    return counted(text)


def word_forms(sample: DataFrame) -> DataFrame:
    """The distinct words of each sampled text, and their beginnings marked with a star: doc_id, toxic, form."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    word = sample.select("doc_id", "toxic", F.explode(words).alias("word")).where("length(word) > 2")
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES]
    return (word.select("doc_id", "toxic", F.explode(F.array("word", *stems)).alias("form"))
            .where("form IS NOT NULL").distinct())


def learned_insults(sample: DataFrame, toxic: int, clean: int, min_support: int, precision: float) -> list[str]:
    """Words and word beginnings that mark toxic texts, found by greedy cover.

    A form qualifies if toxic texts hold it at ``precision`` or more, with both
    classes weighted equally. The form found in most open texts is taken, until
    none is in ``min_support`` of them (half a percent of toxic texts at least); a text stays open until ``COVER`` forms
    explain it. So synonyms are learned, while chance words of a few copied
    texts are mostly passed over.
    """
    min_support = max(min_support, toxic // 200)
    forms = word_forms(sample)
    counts = forms.groupBy("form").agg(F.sum("toxic").alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
    rate = F.col("bad") / max(1, toxic)
    sure = counts.where((F.col("bad") >= min_support) & (
        rate >= precision * (rate + (F.col("good") + 0.1) / max(1, clean))))
    texts: dict[str, set[int]] = {}
    marked = forms.where("toxic = 1").join(sure, "form").select("form", "doc_id")
    for form, doc_id in marked.collect():
        texts.setdefault(form, set()).add(doc_id)
    chosen: list[str] = []
    explained: Counter[int] = Counter()
    while texts:
        best = max(texts, key=lambda f: (len(texts[f]), len(f), f))
        covered = texts.pop(best)
        if len(covered) < min_support:
            break
        chosen.append(best)
        explained.update(covered)
        # Longer and shorter forms of the same word would explain a text by the same evidence.
        texts = {f: docs for f, docs in texts.items() if not same_word(f, best)}
        done = {d for d in covered if explained[d] >= COVER}
        texts = {f: left for f, docs in texts.items() if len(left := docs - done) >= min_support}
    return chosen


def same_word(one: str, other: str) -> bool:
    one, other = one.rstrip("*"), other.rstrip("*")
    return one.startswith(other) or other.startswith(one)


def fitted_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.5, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.c_[features, np.ones(len(features))]
    penalty = np.diag([ridge] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(curve, x.T @ (p - labels) + penalty @ weights)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, per_class: int = 8000,
                    min_support: int = 3, precision: float = 0.97) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, and the clause counts behind them.

    Documents whose crc32(doc_id as text) leaves no remainder by ``folds`` are
    held out: their labels are never read. The model is fitted on at most
    ``per_class`` toxic and as many clean labelled documents; all texts are
    scored whole. NULL and empty texts have no clauses and get the lowest
    score. Without labels only the starting vocabulary counts, at even odds
    for a clause. Repeated rows come out repeated; NULL ids are not held out.
    """
    ship_package(docs.sparkSession)
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    known = labels.where(fold != 0).where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = known.where("toxic = 1").orderBy(order).limit(per_class).union(
        known.where("toxic = 0").orderBy(order).limit(per_class))
    # At most 2 * per_class ids, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text IS NOT NULL").dropDuplicates(["text"]).cache()
    sizes = dict(sample.groupBy("toxic").count().collect())
    learned = learned_insults(sample, sizes.get(1, 0), sizes.get(0, 0), min_support, precision)
    rows = sample.select("toxic", outcome_counts(F.col("text"), learned).alias("o")).select("toxic", "o.*").collect()
    sample.unpersist()
    seen = np.array(rows, dtype=float).reshape(-1, 1 + len(OUTCOMES))
    weights = fitted_weights(np.log1p(seen[:, 1:]), seen[:, 0]) if len(sizes) == 2 else np.r_[
        np.ones(len(OUTCOMES)), -0.5]

    total = F.lit(float(weights[-1]))
    for name, weight in zip(OUTCOMES, weights, strict=False):
        total = total + F.log1p(F.col(f"o.{name}")) * float(weight)
    return (docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        outcome_counts(F.col("text"), learned).alias("o"))
            .withColumn("score", 1 / (1 + F.exp(-total)))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "o.*"))
