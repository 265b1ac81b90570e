"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Under BPE, the encoding of every prefix of a string ends with exactly one
token, and two tokens may stand side by side only if BPE would leave their
joined bytes as those two. So for each prefix only its last token is kept: it
is the one vocabulary token that ends there and fits the last token of the
prefix before it. Appending bytes extends the table without touching what is
stored, and after an edit only the prefixes from the edit on are worked out
again.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

# The split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What one Python worker remembers before it starts afresh.
REMEMBERED_PREFIXES = 700_000
REMEMBERED_PIECE_CHARS = 64
REMEMBERED_PAIRS = 1_000_000


class Ranks:
    """A vocabulary of byte strings by rank, and which tokens may be neighbours."""

    def __init__(self, tokens: dict[bytes, int]):
        self.rank = tokens
        self.token = {rank: token for token, rank in tokens.items()}
        self.longest = max(map(len, tokens))
        self.base = max(self.token) + 1
        # left * base + right -> whether BPE encodes their joined bytes as exactly these two.
        self.fits: dict[int, bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Work out and remember whether two tokens may stand side by side."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        pair = [self.token[left], self.token[right]]
        fit = self.fits[left * self.base + right] = self.merge(b"".join(pair)) == pair
        return fit

    def merge(self, text: bytes) -> list[bytes]:
        """Plain pair merging of a short string (two tokens at most are ever joined)."""
        parts = [text[i:i + 1] for i in range(len(text))]
        rank, never = self.rank.get, self.base
        ranks = [rank(text[i:i + 2], never) for i in range(len(text) - 1)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
        return parts


class PrefixEncoder:
    """The encoding of a growing byte string: ``last[n]`` is the last token of its first n bytes."""

    def __init__(self, ranks: Ranks, text: bytes = b"", last: list[int] | None = None):
        """Start from ``text``; ``last`` is its table of last tokens if already known."""
        self.ranks = ranks
        self.text = text if last else b""
        self.last: list[int] = last or [-1]
        if not last:
            self.append(text)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for the earlier prefixes stays."""
        start = len(self.text)
        text = self.text = self.text + more
        last, ranks = self.last, self.ranks
        rank, fits, base, longest = ranks.rank.get, ranks.fits.get, ranks.base, ranks.longest
        for end in range(start + 1, len(text) + 1):
            for begin in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                if (token := rank(text[begin:end])) is None:
                    continue
                if begin:
                    before = last[begin]
                    fit = fits(before * base + token)
                    if not (ranks.may_follow(before, token) if fit is None else fit):
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"byte {text[end - 1]} is not in the vocabulary")

    def replace(self, begin: int, end: int, new: bytes) -> None:
        """Exchange text[begin:end]; prefixes before ``begin`` are reused."""
        tail = self.text[end:]
        self.text = self.text[:begin]
        del self.last[begin + 1:]
        self.append(new + tail)

    def ids(self) -> list[int]:
        out, end, token = [], len(self.text), self.ranks.token
        while end:
            out.append(self.last[end])
            end -= len(token[out[-1]])
        return out[::-1]


class TextCodec(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers, computed on first use."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.last_of: dict[bytes, int] = {}

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        if (whole := self.ranks.rank.get(raw)) is not None:
            return self.setdefault(piece, whole.to_bytes(4, "little"))
        if len(piece) > REMEMBERED_PIECE_CHARS:
            return self.pack(PrefixEncoder(self.ranks, raw).ids())
        if len(self.last_of) >= REMEMBERED_PREFIXES:
            self.last_of.clear()
            self.clear()
        packed = self[piece] = self.pack(self.continued(raw).ids())
        return packed

    def continued(self, raw: bytes) -> PrefixEncoder:
        """Encode a short piece as an append to its longest prefix seen in any earlier piece."""
        last_of = self.last_of
        last = [-1]
        for end in range(1, len(raw) + 1):
            if (token := last_of.get(raw[:end])) is None:
                break
            last.append(token)
        shared = len(last) - 1
        encoder = PrefixEncoder(self.ranks, raw[:shared], last)
        encoder.append(raw[shared:])
        for end in range(shared + 1, len(raw) + 1):
            last_of[raw[:end]] = encoder.last[end]
        return encoder

    @staticmethod
    def pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.ranks.token.__getitem__, memoryview(packed).cast("I")))


@lru_cache(maxsize=2)
def load_codec(path: str) -> TextCodec:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        pairs = (line.split() for line in file if line.strip())
        return TextCodec(Ranks({base64.b64decode(token): int(rank) for token, rank in pairs}))


def encoded_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """The ids of every whole text: doc_id, ids (binary, little-endian unsigned 32-bit).

    A NULL text is encoded as the empty text.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(rank_file)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", encode("text").alias("ids"))


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every whole text and give digests of both directions.

    Returns doc_id, n_tokens, ids_sha256 (of the packed ids) and
    decoded_sha256 (of the bytes the ids decode to). ``rank_file`` must be
    readable on every executor. A NULL text counts as empty: no tokens, and
    the digest of nothing. One row comes out per row in; other columns are
    ignored. Ids live only inside one batch; nothing is shuffled.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load_codec(rank_file)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
