"""Token counts of whole texts under a BPE vocabulary with word ends.

A word starts as one symbol per byte, the last one marked as the word's end.
The adjacent pair of lowest rank is merged again and again; a heap holds the
pairs and a linked list the symbols, so a word of n bytes takes O(n log n) and
one giant word is no trouble. The count is the number of symbols less the
number of merges; no identifiers are made.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

# Strings whose counts one Python worker remembers before it starts afresh.
REMEMBERED_STRINGS = 500_000
REMEMBERED_CHARS = 64


def byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Maps a string without white space to its number of tokens, computed on first use."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        model = vocabulary["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        self.inner = {b: ids[c] for b, c in byte_letters().items()}
        self.last = {b: ids[c + end] for b, c in byte_letters().items()}
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.known: dict[str, int] = {}
        self.spaces = regex.compile(r"\s+")
        self.specials = [t["content"] for t in vocabulary["added_tokens"]]
        split = next(p for p in vocabulary["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special_split = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")

    def __missing__(self, chunk: str) -> int:
        # Lower-casing goes letter by letter, without the final-sigma rule.
        normal = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        n = sum(self.known.get(word) or self.learn(word) for word in self.words.findall(normal))
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_STRINGS:
                self.clear()
            self[chunk] = n
        return n

    def learn(self, word: str) -> int:
        n = self.merged_length(word.encode())
        if len(word) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED_STRINGS:
                self.known.clear()
            self.known[word] = n
        return n

    def merged_length(self, word: bytes) -> int:
        """Symbols left after all merges of one word."""
        symbols = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        n = len(symbols)
        following = [*range(1, n), -1]
        previous = list(range(-1, n - 1))
        merges = self.merges
        heap = []
        for i in range(n - 1):
            if found := merges.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, found[1]))
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, merged = heapq.heappop(heap)
            j = following[i]
            # An entry is stale when either of its symbols has since changed.
            if symbols[i] is None or j < 0 or merges.get((symbols[i], symbols[j]), (0, -1))[1] != merged:
                continue
            symbols[i], symbols[j] = merged, None
            after = following[i] = following[j]
            left -= 1
            if after >= 0:
                previous[after] = i
                if found := merges.get((merged, symbols[after])):
                    heapq.heappush(heap, (found[0], i, found[1]))
            before = previous[i]
            if before >= 0 and (found := merges.get((symbols[before], merged))):
                heapq.heappush(heap, (found[0], before, found[1]))
        return left

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own string inside it is one token."""
        if "<" not in text:
            return self.count_plain(text)
        specials = len(self.special_split.findall(text))
        return specials + sum(map(self.count_plain, self.special_split.split(text)))

    def count_plain(self, text: str) -> int:
        # No token holds white space, so its pieces count by themselves. str.split also parts
        # at the control characters 1C to 1F, which are ordinary characters here.
        chunks = self.spaces.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return sum(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    with open(path, encoding="utf-8") as file:
        return TokenCounter(json.load(file))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Tokens per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file of this kind
    (lower case, NFC, byte-level with word ends), readable on every executor.
    A NULL text counts as empty: 0 bytes, 0 tokens. One row comes out per row
    in, repeated rows and NULL ids included; other columns are ignored. Texts
    are counted where they are read; nothing is shuffled.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = load_counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
