"""Near-duplicate documents by SimHash fingerprints.

Two texts are linked when their 64-bit fingerprints differ in few bits. The
bits are cut into blocks, two more than the radius, so close fingerprints agree
on at least two whole blocks. Every pair of blocks gives one key to meet
under; there, fingerprints are compared bit-sliced (see ``bit_planes``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bit_planes import spanning_links
from clickflow.llm.components import connected_components
from clickflow.llm.storage import stored
from clickflow.session import ship_package

SEED = 42
# Shingles whose bits are counted at a time, which bounds memory for giant texts.
COUNTED_AT_ONCE = 65_536
# Rows of sorted keys that are compared in one go.
ROWS_AT_ONCE = 200_000


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes; 0 for none."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text shorter than one shingle counts as a single one.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) \
        if len(words) >= shingle else [b" ".join(words)]
    return majority_bits(np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), dtype=np.uint64))


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return printed(text)


def block_keys(value: Column, radius: int, agree: int = 2) -> Column:
    """One key for each choice of ``agree`` blocks out of radius + agree, as an array of longs."""
    n = radius + agree
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(value, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), *(blocks[k] for k in chosen))
                     for i, chosen in enumerate(combinations(range(n), agree))))


def whole_groups(batches: Iterator[pa.RecordBatch], at_once: int = ROWS_AT_ONCE) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, cut so that rows with one value in the first column stay together."""
    waiting: list[list[np.ndarray]] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows = sum(len(columns[0]) for columns in waiting)
        if not rows or (batch is not None and rows < at_once):
            continue
        held = [np.concatenate(parts) for parts in zip(*waiting, strict=True)]
        # The last value may go on in the next batch.
        end = np.searchsorted(held[0], held[0][-1]) if batch is not None else rows
        if end:
            yield [column[:end] for column in held]
        waiting = [[column[end:] for column in held]]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b between the ids of fingerprints that are connected over steps of ``radius`` bits.

    ``prints`` has one row per distinct fingerprint: id, fingerprint (both
    long). Every such connection inside a key's group is kept by a spanning
    forest, so a group of n close fingerprints gives fewer than n links.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values, ids in whole_groups(batches):
            a, b = spanning_links(keys, values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return (prints.select(F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"), "fingerprint", "id")
            .repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits (at most 6), the document's own included. NULL
    and empty texts have fingerprint zero and are linked like any other.
    Repeated rows come out repeated. Rows without a doc_id get the component
    of their fingerprint, or NULL if no row of it has an id. Each fingerprint
    is compared once however many documents share it.
    """
    ship_package(docs.sparkSession)
    printed = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(close_links(distinct.where("id IS NOT NULL"), radius))
    groups = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "id").alias("component_id"))
    return printed.join(groups, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents left when one of each near-duplicate group stays: the one with the smallest doc_id.

    All columns are kept. Of rows that repeat the staying doc_id one stays. A
    row without a doc_id stays only if no row with one has its fingerprint, and
    one of several.
    """
    found = stored(near_duplicates(docs, shingle, radius), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    counts = found.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("of")).agg(
        F.count("*").alias("n"), F.min("component_id").alias("component"))
    left = rows.where("id IS NOT NULL").join(
        counts.where("of != component OR n > 1").select("of"), F.col("id") == F.col("of"), "left_anti").select("row")
    repeated = counts.where("of = component AND n > 1").select("of")
    if not repeated.isEmpty():
        left = left.union(rows.join(repeated, F.col("id") == F.col("of")).dropDuplicates(["id"]).select("row"))
    if not found.where("doc_id IS NULL").isEmpty():
        named = found.where("component_id IS NOT NULL").select(F.conv("fingerprint", 16, -10).cast("long").alias("of")).distinct()
        nameless = rows.where("id IS NULL").withColumn("fingerprint", fingerprints(F.col("row.text"), shingle))
        left = left.union(nameless.join(named, F.col("fingerprint") == F.col("of"), "left_anti")
                          .dropDuplicates(["fingerprint"]).select("row"))
    return left.select("row.*")
