"""Removing every byte that lies in a long string found anywhere else in the corpus.

Strings of ``LENGTH`` bytes are compared at anchors. An anchor is the place,
among all places where a shorter gram fits into the string, whose gram has the
smallest hash; equal strings have their anchors at the same offset, and
neighbouring strings mostly share one. So the corpus is reduced to one row for
some hundred bytes. Where all that surrounds an anchor occurs again, the strings
there are repeated. Where surroundings differ, the suffix array of the differing
parts tells which strings still agree. Anchors with very many different
surroundings, as a licence in many documents has at its ends, have their strings
counted by hash instead, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored
from clickflow.llm.suffix_groups import suffix_array
from clickflow.session import ship_package

LENGTH = 400
GRAM = 200
# Around an anchor, strings are compared in parts that share all but this many bytes.
MARGIN = 50
# Different surroundings of one anchor that may go through a suffix array together.
CROWD = 1000
# Bytes hashed at a time; a longer text is read in overlapping parts.
BLOCK = 1 << 20

MIXERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIXERS[0]
    return x ^ (x >> np.uint64(29))


def longer(hashes: np.ndarray, by: int) -> np.ndarray:
    """Hashes of grams longer by ``by`` bytes, from those of two overlapping or touching grams."""
    return mixed(hashes[:-by] * MIXERS[1] + hashes[by:])


def gram_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the GRAM bytes and of the LENGTH bytes from each place on."""
    hashes = np.empty(len(text) - 7, dtype=np.uint64)
    for shift in range(8):
        part = hashes[shift::8]
        part[:] = np.frombuffer(text, dtype="<u8", count=len(part), offset=shift)
    hashes, size = mixed(hashes), 8
    while size < GRAM:
        step = min(size, GRAM - size)
        hashes, size = longer(hashes, step), size + step
    whole = hashes
    while size < LENGTH:
        step = min(size, LENGTH - size)
        whole, size = longer(whole, step), size + step
    return hashes, whole


def anchors(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts laid end to end: anchor hash, surroundings' hash, place, first and last string start.

    ``ends`` are the texts' ends. A string starts at most LENGTH - GRAM bytes
    before its anchor, and never reaches past its text.
    """
    grams, whole = gram_hashes(text)
    width = LENGTH - GRAM + 1
    # The place in the low bits makes the first of equal hashes the smallest.
    bits = np.uint64(BLOCK.bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(behind[:len(whole)], ahead[width - 1:width - 1 + len(whole)])
    place = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    inside = np.ones(len(whole), dtype=bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    last_of_run = inside.copy()
    last_of_run[:-1] &= (place[1:] != place[:-1]) | ~inside[1:]
    last = np.flatnonzero(last_of_run)
    # Two strings, first and last, cover all surroundings of an anchor.
    around = mixed(mixed(whole[first] * MIXERS[1] + whole[last]) * MIXERS[2] + (last - first).astype(np.uint64))
    return grams[place[first]], around, place[first], first, last


def text_blocks(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Lay texts end to end in blocks: bytes, ends, and for each its row and its offset in the row's text."""
    parts, owners, offsets, size = [], [], [], 0
    for row, text in rows:
        for start in range(0, max(1, len(text) - LENGTH + 1), BLOCK // 2):
            part = text[start:start + BLOCK // 2 + LENGTH - 1]
            if len(part) < LENGTH:
                continue
            if size + len(part) > BLOCK:
                yield b"".join(parts), np.cumsum([*map(len, parts)]), np.array(owners), np.array(offsets)
                parts, owners, offsets, size = [], [], [], 0
            parts.append(part)
            owners.append(row)
            offsets.append(start)
            size += len(part)
    if parts:
        yield b"".join(parts), np.cumsum([*map(len, parts)]), np.array(owners), np.array(offsets)


def packed_place(place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """An anchor's place in its text and the distances back to its first and last string start, in one number."""
    return place << 16 | (place - first) << 8 | (place - last)


def span_of(packed: Column) -> Column:
    """The bytes covered by all strings at an anchor."""
    place = F.shiftright(packed, 16)
    return F.struct((place - F.shiftright(packed, 8).bitwiseAND(255)).alias("start"),
                    (place - packed.bitwiseAND(255) + LENGTH).alias("end"))


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), (s.as_buffer().to_pybytes() for s in batch.column(1)), strict=True)
        for text, ends, owners, offsets in text_blocks(rows):
            anchor, around, place, first, last = anchors(text, ends)
            part = np.searchsorted(ends, first, side="right")
            shift = offsets[part] - np.r_[0, ends[:-1]][part]
            packed = packed_place(place + shift, first + shift, last + shift)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)), pa.array(owners[part]),
                 pa.array(packed)], ["anchor", "around", "row", "packed"])


PIECES = "anchor long, core long, row long, start int, wanted boolean, before binary, after binary"


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differing parts around anchors, keyed by the bytes that strings starting there have in common."""
    core_length = LENGTH - MARGIN
    for batch in batches:
        out = []
        for row, text, places in zip(batch.column(0).to_pylist(), (s.as_buffer().to_pybytes() for s in batch.column(1)),
                                     batch.column(2).to_pylist(), strict=True):
            for found in places:
                place = found["packed"] >> 16
                first, last = place - (found["packed"] >> 8 & 255), place - (found["packed"] & 255)
                for core in range(place, first - 1, -MARGIN):
                    low, high = max(first, core - MARGIN + 1), min(last, core)
                    if low > high:
                        continue
                    shared = text[core:core + core_length]
                    out.append((found["anchor"], xxhash.xxh64_intdigest(shared) - (1 << 63), row, low, found["wanted"],
                                text[low:core], text[core + core_length:high + LENGTH]))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                         [field.split()[0] for field in PIECES.split(", ")])


def repeated_starts(pieces: list[tuple[int, bytes, bytes]]) -> list[list[int]]:
    """For pieces (starts, before, after) around one core: the string starts, from 0, that another piece has too."""
    symbols: list[int] = []
    owner: list[tuple[int, int]] = []
    separators = len(pieces)
    for number, (_, before, after) in enumerate(pieces):
        # Each piece ends with a mark of its own; the core is one symbol above all bytes.
        symbols += [b + separators for b in before] + [256 + separators] + [b + separators for b in after] + [number]
        owner += [(number, i) for i in range(len(before) + len(after) + 2)]
    found: list[list[int]] = [[] for _ in pieces]
    same: list[int] = []
    window: list[int] = []
    for position in chain(suffix_array(symbols), [-1]):
        number, start = owner[position]
        if position >= 0 and start >= pieces[number][0]:
            continue
        now = symbols[position:position + MARGIN + 1] if position >= 0 else []
        if now != window:
            if len(same) > 1:
                for p in same:
                    found[owner[p][0]].append(owner[p][1])
            same, window = [], now
        same.append(position)
    return found


def match_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings among pieces sorted by anchor and core."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    spans: list[tuple[int, int, int]] = []
    for _, group in groupby(rows, key=lambda row: row[:2]):
        pieces = list(group)
        if len(pieces) > 1 and any(p[4] for p in pieces):
            # A piece holds one string start for each byte that it is longer than a string's margin.
            found = repeated_starts([(len(p[5]) + len(p[6]) - MARGIN + 1, p[5], p[6]) for p in pieces])
            for piece, starts in zip(pieces, found, strict=True):
                if piece[4]:
                    spans += [(piece[2], piece[3] + s, piece[3] + s + LENGTH) for s in starts]
        if len(spans) > 50_000:
            yield span_batch(spans)
            spans = []
    yield span_batch(spans)


def span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*spans, strict=True) if spans else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "start", "end"])


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row, start and hash of every string at the given anchors."""
    for batch in batches:
        held, size = [], 0
        for row, text, places in zip(batch.column(0).to_pylist(), (s.as_buffer().to_pybytes() for s in batch.column(1)),
                                     batch.column(2).to_pylist(), strict=True):
            for packed in places:
                place = packed >> 16
                first, last = place - (packed >> 8 & 255), place - (packed & 255)
                whole = gram_hashes(text[first:last + LENGTH])[1]
                held.append((np.full(len(whole), row), np.arange(first, last + 1), whole.view(np.int64)))
                size += len(whole)
                if size > 200_000:
                    yield string_batch(held)
                    held, size = [], 0
        if held:
            yield string_batch(held)


def string_batch(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*held, strict=True)],
                                      ["row", "start", "string"])


def crowded_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Spans of repeated strings at anchors (row, packed) whose surroundings are too many for a suffix array."""
    wanted = places.groupBy(F.col("row").alias("of")).agg(F.collect_list("packed").alias("places"))
    strings = stored(texts.join(wanted, F.col("row") == F.col("of")).select("row", "data", "places").mapInArrow(
        hash_strings, "row long, start long, string long"), "strings")
    repeated = stored(strings.groupBy(F.col("string").alias("of")).agg(F.count("*").alias("n")).where("n > 1")
                      .select("of"), "repeated-strings")
    return strings.join(repeated, F.col("string") == F.col("of")).select(
        "row", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of all strings of LENGTH bytes that also start elsewhere: row, start, end; they may overlap.

    ``texts`` has row (long) and data (binary).
    """
    places = stored(texts.mapInArrow(find_anchors, "anchor long, around long, row long, packed long"), "anchors")
    # The counts are written first, so that the join can split an anchor that very many documents share.
    repeated = stored(places.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                             F.max("around").alias("high"))
                .where("n > 1").select(F.col("anchor").alias("of"), (F.col("low") != F.col("high")).alias("differ")),
                      "anchor-counts")
    places = stored(places.join(repeated, F.col("anchor") == F.col("of")).drop("of"), "repeated-anchors")
    alike = places.where("NOT differ").select("row", span_of(F.col("packed")).alias("s"))

    # Of equal surroundings one stands for all; only those that occur once need a closer look.
    differing = places.where("differ").withColumn("id", F.xxhash64("row", "packed"))
    kinds = stored(differing.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min("id").alias("chosen")).select(
        F.col("anchor").alias("a"), F.col("around").alias("b"), "n", "chosen"), "surroundings")
    differing = stored(differing.join(kinds, (F.col("anchor") == F.col("a")) & (F.col("around") == F.col("b"))).select(
        "row", "packed", "anchor", "n", (F.col("id") == F.col("chosen")).alias("chosen")), "differing-anchors")
    alike = alike.union(differing.where("n > 1").select("row", span_of(F.col("packed")).alias("s")))

    chosen = differing.where("chosen")
    crowded = stored(kinds.groupBy(F.col("a").alias("of")).agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
                     .select("of"), "crowded-anchors")
    spans = alike.select("row", "s.*")
    if not crowded.isEmpty():
        at_crowded = F.col("anchor") == F.col("of")
        spans = spans.union(crowded_spans(texts, chosen.join(crowded, at_crowded, "left_semi")))
        chosen = chosen.join(crowded, at_crowded, "left_anti")
    wanted = chosen.groupBy(F.col("row").alias("of")).agg(F.collect_list(
        F.struct("packed", "anchor", (F.col("n") == 1).alias("wanted"))).alias("places"))
    pieces = texts.join(wanted, F.col("row") == F.col("of")).select("row", "data", "places").mapInArrow(
        cut_pieces, PIECES)
    matched = (pieces.repartition("anchor", "core").sortWithinPartitions("anchor", "core")
               .mapInArrow(match_pieces, "row long, start long, end long"))
    return spans.union(matched)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a string of LENGTH bytes that also starts anywhere else.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept (binary, the remaining bytes joined). A cut
    may fall inside a character. Strings are judged on the texts as they are,
    overlaps and the same document included, and never cross documents. A NULL
    text counts as empty; a repeated row repeats its text and loses it. Rows
    are told apart by a 64-bit hash of id and text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), data.alias("data"))
    spans = repeated_spans(texts.where(F.octet_length("data") >= LENGTH).select("row", "data"))
    found = spans.groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_spans(d, s) for d, s in zip(data, spans, strict=True)],
                            columns=["n_removed", "n_spans", "kept"])

    return (texts.join(found, F.col("row") == F.col("of"), "left")
            .select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "spans").alias("c"))
            .select("doc_id", "n_bytes", "c.*"))


def cut_spans(data: bytes, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs removed, and what is left."""
    kept, runs, end = [], 0, 0
    reached = -1
    for span in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if span[0] > reached:
            kept.append(data[end:span[0]])
            runs += 1
        reached = end = max(end, span[1])
    kept.append(data[end:])
    left = b"".join(kept)
    return len(data) - len(left), runs, left
