"""The operators applied to a folder of tables, each as job(spark, tables_dir) -> DataFrame.

Jobs that need a tokenizer look for its file in the folder that the environment
variable TOKENIZER_DIR names, unless they are given another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (boosted_quality, byte_bpe, exact_copies, fill_in_middle, fuzzy_lines, packing, periodic_runs,
                           pseudonyms, quality, repeated_passages, simhash, token_counts, toxicity)
from clickflow.sources.tables import read_table

# Session setting with the secret that pseudonyms depend on; set one of your own outside tests.
PSEUDONYM_KEY = "spark.clickflow.pseudonymKey"


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY, "clickflow")


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, to plan training runs and find texts over the context limit."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json", tokenizers))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, with the measures behind each verdict."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts and the one row of each that stays."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the near-duplicate group of each."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that other documents have too, and how many lines each lost."""
    return fuzzy_lines.with_line_counts(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", "n_removed_lines", "row.text")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a digest of what is left without it."""
    return repeated_passages.without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))


def byte_bpe_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"),
                                       tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, with a held-out fifth to measure it on."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packing_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4,096."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"),
                                    tokenizer_file("word_bpe_49k.json", tokenizers))


def periodic_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts in which the same words come round again and again, as generators in a loop write them."""
    return periodic_runs.run_digests(read_table(spark, tables_dir, "documents"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, with a held-out fifth to measure it on."""
    return boosted_quality.quality_scores(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "labels"))


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, and digests of the new and the restored text."""
    return fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents")).drop("output")
