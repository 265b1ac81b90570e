"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir), works on all documents the stage
before it kept and returns them with their columns; the last returns where each
piece of text goes. Between stages the documents are written as Parquet, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import fuzzy_lines, packing, pseudonyms, quality, simhash
from clickflow.llm.jobs import pseudonym_key, tokenizer_file
from clickflow.llm.storage import stored
from clickflow.sources.tables import read_table


def with_new_lengths(docs: DataFrame) -> DataFrame:
    """Bring n_chars, where the documents have it, in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that are repeated across documents."""
    return with_new_lengths(fuzzy_lines.without_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms."""
    return with_new_lengths(pseudonyms.with_pseudonyms(docs, pseudonym_key(spark)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json", None))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
