"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A text is kept as a row of independent zstandard frames with the number of
units and characters before each. To cut it at a unit, only the frame that holds
the cut is opened; all others move to their new place as they are. One after the
other, the frames are also an ordinary zstandard file of the new text.

Units are runs of letters A to Z in either case, and single other characters, so
that no cut falls inside a word of such letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

# Characters in a frame; a longer unit stays whole.
FRAME_CHARS = 1 << 16
MARKERS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@cache
def codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def closed(text: str) -> bytes:
    return codec()[0].compress(text.encode())


def opened(frame: bytes) -> bytes:
    return codec()[1].decompress(frame)


@cache
def marker_frame(marker: str) -> bytes:
    return closed(marker)


def unit_starts(text: str) -> np.ndarray:
    """The characters at which units start."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    letter = (codes | 32) - 97 < 26
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(~inside)


class FramedText(NamedTuple):
    """Frames of a text, and the units and characters before each and at the end."""

    frames: list[bytes]
    units: list[int]
    chars: list[int]

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        starts = unit_starts(text)
        units = np.unique(np.searchsorted(starts, np.arange(0, len(text), frame_chars))).tolist()
        if units and units[-1] == len(starts):
            units.pop()
        chars = [*starts[units].tolist(), len(text)]
        return cls([closed(text[a:b]) for a, b in zip(chars, chars[1:])], [*units, len(starts)], chars)

    def cut_before(self, unit: int) -> tuple[int, FramedText]:
        """The frame that starts with a unit; the frame holding it is opened and parted if need be."""
        at = int(np.searchsorted(self.units, unit))
        if self.units[at] == unit:
            return at, self
        text = opened(self.frames[at - 1]).decode()
        char = int(unit_starts(text)[unit - self.units[at - 1]])
        return at, FramedText(
            [*self.frames[:at - 1], closed(text[:char]), closed(text[char:]), *self.frames[at:]],
            [*self.units[:at], unit, *self.units[at:]],
            [*self.chars[:at], self.chars[at - 1] + char, *self.chars[at:]])


def middle_last(text: FramedText, form: str, first: int, second: int) -> tuple[int, int, list[bytes]]:
    """Characters of the prefix and of the middle, and the frames in their new order with markers.

    The middle lies between two units. Form ``psm`` gives prefix, suffix,
    middle; ``spm`` gives suffix, prefix, middle.
    """
    begin, text = text.cut_before(first)
    end, text = text.cut_before(second)
    prefix = [marker_frame(PREFIX), *text.frames[:begin]]
    suffix = [marker_frame(SUFFIX), *text.frames[end:]]
    moved = [*(prefix + suffix if form == "psm" else suffix + prefix), marker_frame(MIDDLE), *text.frames[begin:end]]
    return text.chars[begin], text.chars[end] - text.chars[begin], moved


def original_order(frames: Iterable[bytes], form: str) -> list[bytes]:
    """The frames of the text that ``middle_last`` was given; form ``plain`` has no markers."""
    if form == "plain":
        return list(frames)
    parts: dict[bytes, list[bytes]] = {}
    markers = {marker_frame(m) for m in MARKERS}
    for frame in frames:
        if frame in markers:
            part = parts[frame] = []
        else:
            part.append(frame)
    return [frame for marker in (PREFIX, MIDDLE, SUFFIX) for frame in parts[marker_frame(marker)]]


def digest(frames: Iterable[bytes]) -> str:
    """The SHA-256 of the text in the frames, with one of them open at a time."""
    found = hashlib.sha256()
    for frame in frames:
        found.update(opened(frame))
    return found.hexdigest()


def draws(doc_id: Column, seed: int, n: int) -> list[Column]:
    """Numbers from 0 to 2^32 - 1 that depend on the seed and the document's id alone."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(key, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(n)]


MOVED = ("n: long, prefix_chars: long, middle_chars: long, output: array<binary>, "
         "output_sha256: string, restored_sha256: string")


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document with its text in fill-in-the-middle form.

    Columns: doc_id; n, the units of the text; form; prefix_chars and
    middle_chars; output, the zstandard frames of the new text in order;
    output_sha256 of the new text and restored_sha256 of the text put back
    together from output and form, which proves that nothing was lost.

    ``moved_percent`` of the documents are cut at two random units, and
    ``suffix_first_percent`` of these have form ``spm``, the others ``psm``.
    The rest stays ``plain`` and has NULL characters, as do NULL and empty texts
    (no frames) and texts that hold a marker. The choice depends on seed and
    doc_id alone, so repeated rows come out alike. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    first, second, moved, suffix_first = draws(F.col("doc_id"), seed, 4)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (moved % 100 >= moved_percent), "plain")
            .when(suffix_first % 100 < suffix_first_percent, "spm").otherwise("psm"))

    @F.arrow_udf(MOVED)
    def move(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text, form, *random in zip(*(column.to_pylist() for column in batch), strict=True):
                framed = FramedText.of(text)
                n = framed.units[-1]
                prefix, middle, output = None, None, framed.frames
                if form != "plain":
                    prefix, middle, output = middle_last(framed, form, *sorted(r % (n + 1) for r in random))
                rows.append((n, prefix, middle, output, digest(output), digest(original_order(output, form))))
            types = [pa.int64()] * 3 + [pa.list_(pa.binary())] + [pa.string()] * 2
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)],
                [field.split(":")[0] for field in MOVED.split(", ")])

    made = docs.select("doc_id", form.alias("form"), text.alias("text"), first.alias("first"), second.alias("second"))
    return (made.select("doc_id", "form", move("text", "form", "first", "second").alias("made"))
            .select("doc_id", "made.n", "form", "made.prefix_chars", "made.middle_chars", "made.output",
                    "made.output_sha256", "made.restored_sha256"))
