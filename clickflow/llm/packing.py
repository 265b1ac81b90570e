"""Packing documents of many lengths into sequences of one fixed length.

Only the histogram of lengths is packed, never the documents themselves:
lengths go from longest to shortest, each into the sequences that are filled
least so far, and whole runs of equal sequences are filled at once. The result
is a short list saying where the first, second, ... piece of a length goes;
documents find their place by their rank within their length.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import stored
from clickflow.session import ship_package

# Distinct strings whose ids one Python worker remembers, and the longest of them.
REMEMBERED_STRINGS = 1_000_000
REMEMBERED_CHARS = 64
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 10_000
# Pieces of one length are ranked in this many parts, so a very common length is no single task's work.
SLICES = 64


@lru_cache(maxsize=1)
def unusual_characters() -> re.Pattern:
    """Characters that ``re`` may class otherwise than Unicode: fractions and the like, _, 1C to 1F, and all beyond FFFF."""
    numbers = (c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No"))
    return re.compile(f"[_\x1c-\x1f{re.escape(''.join(numbers))}\U00010000-\U0010ffff]")


class WordEncoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit).

    Texts are normalised as a whole and parted at white space; ``known`` maps
    each such string to its ids. New ones are split into words here, as the
    vocabulary's own rules say. The library encodes only words not seen before,
    many in one call: the same words come back between other signs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        split = next(p for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.any_words = regex.compile(pattern).findall
        for classes in (r"[\p{L}]", r"[^\W\d]"), (r"[\p{N}]", r"\d"), (r"[^\s\p{L}\p{N}]", r"[^\s\w]"):
            pattern = pattern.replace(*classes)
        self.usual_words = re.compile(pattern).findall
        self.unsplit = ["\x1c", "\x1d", "\x1e", "\x1f", *(token["content"] for token in vocabulary["added_tokens"])]
        ids, end = vocabulary["model"]["vocab"], vocabulary["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(ids.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in ids.items() if token.endswith(end)]] = True
        # A plain dict, as sets compare themselves with one fastest.
        self.known: dict[str, bytes] = {}

    def words_of(self, text: str) -> list[str]:
        """The words of a normalised text; Python's faster classes do unless they see some character otherwise."""
        return (self.any_words if unusual_characters().search(text) else self.usual_words)(text)

    def packed(self, text: str) -> bytes:
        """The ids of any text, straight from the library."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def learn_words(self, words: list[str]) -> None:
        """Encode new normalised words."""
        for first in range(0, len(words), WORDS_AT_ONCE):
            part = words[first:first + WORDS_AT_ONCE]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            packed = ids.tobytes()
            self.known.update((word, packed[a:b]) for word, a, b in zip(part, [0, *ends[:-1]], ends, strict=True))

    def learn(self, strings: set[str]) -> None:
        """Encode new normalised strings without white space."""
        split = {string: self.words_of(string) for string in strings if not string.isalpha()}
        self.learn_words(list(strings.difference(split).union(*split.values()).difference(self.known)))
        self.known.update([(string, b"".join([self.known[word] for word in words])) for string, words in split.items()])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as the library gives them."""
        if len(self.known) >= REMEMBERED_STRINGS:
            self.known.clear()
        # str.split also parts at the control characters 1C to 1F, which are no white space to the tokenizer.
        # Lower-casing goes letter by letter, without the final-sigma rule.
        apart = [None if any(c in text for c in self.unsplit)
                 else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split() for text in texts]
        new = set().union(*filter(None, apart)).difference(self.known)
        if new:
            self.learn(new)
        for text, strings in zip(texts, apart, strict=True):
            yield self.packed(text) if strings is None else b"".join(map(self.known.__getitem__, strings))
        for string in new:
            if len(string) > REMEMBERED_CHARS:
                del self.known[string]


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``capacity``.

    The tokenizer must drop white space and never join across it. Texts are
    encoded where they are read; only the pieces' lengths and checksums leave.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for first in range(0, len(texts), TEXTS_AT_ONCE):
                part = slice(first, first + TEXTS_AT_ONCE)
                for doc_id, ids in zip(doc_ids[part], encoder.encode(texts[part]), strict=True):
                    ids = memoryview(ids + end)
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def pack_histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place counted lengths into sequences, longest first, each time into the shortest sequence.

    Returns rows (length, first rank, first sequence, offset), ordered: the
    pieces of a length from that rank on, up to the next row's, go to
    consecutive sequences at that offset.
    """
    placed, runs, sequences = [], [], 0  # runs: (filled so far, first sequence, how many)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if runs and runs[0][0] + length <= capacity:
                filled, first, many = heapq.heappop(runs)
                if many > left:
                    heapq.heappush(runs, (filled, first + left, many - left))
                many = min(many, left)
            else:
                filled, first, many = 0, sequences, left
                sequences += many
            placed.append((length, rank, first, filled))
            if filled + length < capacity:
                heapq.heappush(runs, (filled + length, first, many))
            rank += many
            left -= many
    placed.sort()
    return np.array(placed, dtype=np.int64).reshape(-1, 4)


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    Columns: doc_id, start (the document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset. Offsets in a sequence run from
    0 without gaps. NULL and empty texts are one ``end_id``. Repeated rows are
    packed like any other; other columns are ignored. The driver sees only
    counts by length and slice, at most capacity * SLICES numbers.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLICES)).cast("int"))
    counts = np.zeros((capacity + 1, SLICES), dtype=np.int64)
    for length, part, n in pieces.groupBy("length", "slice").count().collect():
        counts[length, part] = n
    before = np.cumsum(counts, axis=1) - counts
    places = pack_histogram({n: int(c) for n, c in enumerate(counts.sum(axis=1)) if c}, capacity)
    # One number orders places by length and rank.
    scale = int(counts.sum()) + 1
    starts = places[:, 0] * scale + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, nth: pd.Series) -> pd.DataFrame:
        rank = before[length, part] + nth - 1
        at = np.searchsorted(starts, length * scale + rank, side="right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank - places[at, 1], "offset": places[at, 3]})

    nth = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start", "ids_crc32"))
    return (pieces.withColumn("nth", nth)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", place("length", "slice", "nth").alias("p"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "p.*"))
