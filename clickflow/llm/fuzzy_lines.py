"""Removing lines that occur elsewhere in the same or nearly the same words.

Every line is normalised and gets a SimHash fingerprint over its pairs of
neighbouring words, in long lines of short phrases. Lines that agree on a whole
block of it are compared by edit similarity on their texts. In each block every
pair has another weight, and the weights are so uneven that few pairs decide a
block. A changed word thus leaves most blocks whole, where even weights would
flip some bits in all of them. Of each connected group of lines one occurrence stays: the first one in
the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.expressions import with_value
from clickflow.llm.key_marks import key_marks, marked, may_be_key
from clickflow.llm.repeated_passages import MIXERS, mixed
from clickflow.llm.simhash import whole_groups
from clickflow.llm.storage import stored, stored_alone
from clickflow.session import ship_package

MIN_WORDS = 5
# Shorter lines, and those in scripts without spaces, are repeats only of equal lines of at least this many bytes.
MIN_BYTES = 20
SIMILARITY = 0.8
# Blocks of 32 bits in a fingerprint.
BLOCKS = 12
# Pairs of fewer bytes, such as "of the", are in too many lines. They decide a block 2 ** RARER times less often.
RARE_BYTES = 16
RARER = 5
# A word of fewer bytes is joined with up to MOST_JOINED words after it, as pairs like "of the" are in too many lines.
PHRASE_BYTES = 8
MOST_JOINED = 3
# Changed words leave few phrases of a short line whole, so lines of fewer words than PHRASED keep their single words.
# Up to SINGLES both count, which links lines on either side of the limit.
PHRASED = 24
SINGLES = 32
# Bytes of text hashed at a time; a longer text goes alone.
BLOCK = 1 << 18
# Word pairs whose votes are counted at a time.
COUNTED_AT_ONCE = 1 << 16
# Classes into which words are counted to rule out most unlike lines at once, and pairs of lines looked at together.
CLASSES = 256
PAIRS_AT_ONCE = 1 << 13
# An outline is two numbers: the words in each of 28 classes, modulo 16, 12 of them in the first number and above these
# the words in all.
OUTLINED = 28
LONGEST = (1 << 16) - 1

# Keys travel in packs, one for each of so many ranges and batch of lines.
RANGES = 1 << 10
PACKS_AT_ONCE = 2000

# Lines that are compared in one go; more lines with one key are dealt over parts of about this size.
PART = 20_000
# Keys of more lines are not thinned out by outlines first, which takes time with the square of their number.
THINNED = 1000
# Keys are compared together until they have so many lines.
LINES_AT_ONCE = 5000
# More lines with one key are compared only where they share one of their rarest words.
FEW = 50

PUNCTUATION = b".,;:!?\"'()[]*#$%&|<>-"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz    ")
# An odd number and its inverse modulo 2 ** 64.
BASES = (0x9E3779B97F4A7C1B, pow(0x9E3779B97F4A7C1B, -1, 1 << 64))


def normalised(line: bytes) -> bytes:
    """The text with ASCII letters in lower case, no punctuation, and spaces and \\n as its only white space."""
    return line.translate(LOWER, PUNCTUATION)


def powers(length: int) -> list[np.ndarray]:
    """The first powers of both BASES."""
    return [np.multiply.accumulate(np.full(length, base, dtype=np.uint64)) for base in BASES]


@lru_cache(maxsize=1)
def usual_powers() -> list[np.ndarray]:
    """As many powers as nearly all blocks of text need."""
    return powers(BLOCK + BLOCK // 4)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of numbers; a run goes from its start to the next one, zeros at its end don't count.

    A run's hash is a polynomial in an odd number, whose powers are taken from
    the start of ``values`` and divided out again modulo 2 ** 64.
    """
    raised, inverse = usual_powers() if len(values) <= BLOCK + BLOCK // 4 else powers(len(values))
    return mixed(mixed(np.add.reduceat(values * raised[:len(values)], starts) * inverse[starts]))


def phrases(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a line's pairs are made of, its words or phrases, in the same form: hashes, lengths, starts, sizes."""
    line = np.repeat(np.arange(len(starts)), sizes)
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(len(line)) + (starts - firsts)[line]
    words, lengths, ends = words[at], lengths[at], (firsts + sizes)[line]
    # All pairs of a short line weigh the same.
    lengths = np.where(sizes[line] < PHRASED, np.maximum(lengths, RARE_BYTES // 2), lengths)
    joined, reach, open_ones = words.copy(), lengths.copy(), np.arange(len(words))
    for more in range(1, MOST_JOINED + 1):
        open_ones = open_ones[(reach[open_ones] < PHRASE_BYTES) & (open_ones + more < ends[open_ones])]
        joined[open_ones] = mixed(joined[open_ones] * MIXERS[1] + words[open_ones + more])
        reach[open_ones] += lengths[open_ones + more]
    twofold = (sizes >= PHRASED) & (sizes < SINGLES)
    both = twofold[line]
    order = np.argsort(np.r_[line, line[both]], kind="stable")
    sizes = np.where(twofold, 2 * sizes, sizes)
    return np.r_[joined, words[both]][order], np.r_[reach, lengths[both]][order], np.cumsum(sizes) - sizes, sizes


def line_blocks(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The fingerprints of lines, one row of BLOCKS numbers each.

    A line is a run of at least two word hashes; ``lengths`` has the words' bytes.
    """
    found = np.zeros((len(starts), BLOCKS), dtype=np.uint32)
    ends = np.cumsum(sizes - 1)
    first = 0
    while first < len(starts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + COUNTED_AT_ONCE, side="right")))
        pairs = sizes[first:last] - 1
        at = np.arange(pairs.sum()) + np.repeat(starts[first:last] - np.cumsum(pairs) + pairs, pairs)
        hashes = mixed(words[at] * MIXERS[1] + words[at + 1])
        shifts = np.where(lengths[at] + lengths[at + 1] < RARE_BYTES, 32, 32 + RARER).astype(np.uint64)
        for block in range(BLOCKS):
            drawn = mixed(hashes + np.uint64(block))
            found[first:last, block] = voted(drawn >> shifts << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF), pairs)
        first = last
    return found


def weights_of(drawn: np.ndarray) -> np.ndarray:
    """Weights of pairs by the upper half of their numbers, a number from 0 to 1 to the power of -3."""
    evenly = ((drawn >> np.uint64(32)) + 1.0) / 2 ** 32
    return 1 / (evenly * evenly * evenly)


def voted(drawn: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Per run of ``pairs`` numbers, the bits set in the heavier part of their lower halves."""
    firsts = np.cumsum(pairs) - pairs
    # The smallest number weighs most. If it outweighs the others together, its bits win without a count.
    heaviest = np.minimum.reduceat(drawn, firsts)
    weights = weights_of(drawn)
    totals = np.add.reduceat(weights, firsts)
    bits = heaviest.astype(np.uint32)
    undecided = 2 * weights_of(heaviest) <= totals
    if undecided.any():
        inside, pairs = np.repeat(undecided, pairs), pairs[undecided]
        drawn, weights = drawn[inside], weights[inside]
        votes = sums_by_bit(drawn, weights, np.cumsum(pairs) - pairs)
        bits[undecided] = np.packbits(2 * votes > totals[undecided, None], axis=1, bitorder="little").view("<u4")[:, 0]
    return bits


def sums_by_bit(drawn: np.ndarray, weights: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each run and each of the 32 lower bits, the weight of the numbers that have it set."""
    def bits(part: slice) -> np.ndarray:
        return np.unpackbits(drawn[part].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")

    if len(firsts) > 1:
        return np.add.reduceat(bits(slice(None)) * weights.astype(np.float32)[:, None], firsts, axis=0)
    # A single line can be of any length.
    parts = [slice(at, at + COUNTED_AT_ONCE) for at in range(0, len(drawn), COUNTED_AT_ONCE)]
    return sum(weights[part] @ bits(part) for part in parts)[None]


def outlines(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Outlines of lines, one row of two numbers each; the lines are runs of word hashes and cover all of ``words``."""
    classes = np.repeat(np.arange(len(sizes)) * OUTLINED, sizes) + (words % np.uint64(OUTLINED)).astype(np.int64)
    counts = np.bincount(classes, minlength=len(sizes) * OUTLINED).reshape(-1, OUTLINED).astype(np.uint64) & np.uint64(15)
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    first = (counts[:, :12] << shifts[:12]).sum(axis=1, dtype=np.uint64)
    first |= np.minimum(sizes, LONGEST).astype(np.uint64) << np.uint64(48)
    return np.stack([first, (counts[:, 12:] << shifts).sum(axis=1, dtype=np.uint64)], axis=1)


def may_be_alike(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether lines with these outlines can reach SIMILARITY.

    A replaced word changes two classes by one, an added word one class and the size.
    """
    sizes = [(outline[:, 0] >> np.uint64(48)).astype(np.int64) for outline in (one, other)]
    longer = np.maximum(*sizes)
    allowed = (1 - SIMILARITY) * longer + 1e-9
    apart = np.abs(sizes[0] - sizes[1])
    for number, classes in ((0, 12), (1, 16)):
        for shift in np.arange(0, 4 * classes, 4, dtype=np.uint64):
            more = ((one[:, number] >> shift) - (other[:, number] >> shift)) & np.uint64(15)
            apart += np.minimum(more, np.uint64(16) - more).astype(np.int64)
    return (longer == LONGEST) | (apart <= 2 * allowed)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length of each word of a text, and the number of each line's first word."""
    letters = np.frombuffer(normalised(text), dtype=np.uint8)
    inside = (letters != 32) & (letters != 10)
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    first = np.r_[0, np.searchsorted(starts, np.flatnonzero(letters == 10))]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), first
    # The letter NUL must count as well, so letters are numbered from 1.
    words = run_hashes(np.where(inside, letters + np.uint64(1), np.uint64(0)), starts)
    return words, np.flatnonzero(inside & ~np.r_[inside[1:], False]) + 1 - starts, first


def hashed_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number, hash and outline of each line that can be a repeat, whether it has MIN_WORDS words, and those lines' fingerprints."""
    words, lengths, first = hashed_words(text)
    if not len(words):
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.uint64), np.zeros(0, bool),
                np.zeros((0, BLOCKS), np.uint32))
    sizes = np.diff(np.r_[first, len(words)])
    filled = np.flatnonzero(sizes)
    long = sizes[filled] >= MIN_WORDS
    counted = long | (np.add.reduceat(lengths, first[filled]) >= MIN_BYTES)
    lines = run_hashes(words, first[filled])[counted].view(np.int64)
    fuzzy = filled[long]
    return (filled[counted], lines, outlines(words, sizes[filled])[counted], long[counted],
            line_blocks(*phrases(words, lengths, first[fuzzy], sizes[fuzzy])))


def blocks_of(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of about BLOCK bytes, each with the position of its first text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.encode())
        size += len(held[-1])
        if size >= BLOCK or i == len(texts) - 1:
            yield first, held
            first, held, size = i + 1, [], 0


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that can be repeats: doc_id, line number, hash of the normalised line, outline, fingerprint (empty if short)."""
    for batch in batches:
        doc_ids = batch.column(0).to_numpy()
        for first, texts in blocks_of(batch.column(1).to_pylist()):
            numbers, lines, outlined, fuzzy, prints = hashed_lines(b"\n".join(texts))
            # Lines were numbered over all the texts together.
            text_starts = np.cumsum([0] + [text.count(b"\n") + 1 for text in texts])
            owner = np.searchsorted(text_starts, numbers, side="right") - 1
            ends = pa.array(np.r_[0, np.cumsum(fuzzy * BLOCKS)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[first + owner], pa.int64()), pa.array(numbers - text_starts[owner], pa.int32()),
                 pa.array(lines), *(pa.array(column.view(np.int64)) for column in outlined.T.copy()),
                 pa.ListArray.from_arrays(ends, pa.array(prints.ravel().view(np.int32)))],
                ["doc_id", "line_no", "line", "outline", "outline_more", "blocks"])


def edit_distance(one: Sequence[bytes], other: Sequence[bytes]) -> int:
    """Words inserted, deleted or replaced between two lines, a column of the table per bit operation."""
    if not one:
        return len(other)
    places: dict[bytes, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(one)) - 1, 1 << len(one) - 1
    up, down, distance = full, 0, len(one)
    for word in other:
        equal = places.get(word, 0)
        level = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 | 1, fall << 1
        up, down = (fall | ~(level | rise)) & full, rise & level & full
    return distance


def common_start(one: Sequence[bytes], other: Sequence[bytes]) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def alike(one: Sequence[bytes], other: Sequence[bytes], similarity: float = SIMILARITY) -> bool:
    """Whether edit similarity in words, 1 - distance / longer length, reaches the limit."""
    allowed = (1 - similarity) * max(len(one), len(other)) + 1e-9
    if abs(len(one) - len(other)) > allowed:
        return False
    # What both begin and end with costs nothing; near copies leave little between.
    start = common_start(one, other)
    one, other = one[start:], other[start:]
    end = common_start(one[::-1], other[::-1])
    one, other = one[:len(one) - end], other[:len(other) - end]
    return max(len(one), len(other)) <= allowed or edit_distance(one, other) <= allowed


def most_apart(one: np.ndarray, other: np.ndarray) -> int:
    """An upper limit of the edit distance: words that differ before and after the one place where words were put in."""
    if len(one) > len(other):
        one, other = other, one
    more = len(other) - len(one)
    before = np.cumsum(one != other[:len(one)])
    if not more or not len(one):
        return more + int(before[-1] if len(one) else 0)
    after = np.cumsum((one != other[more:])[::-1])[::-1]
    return more + int(min(after[0], before[-1], (before[:-1] + after[1:]).min(initial=len(one))))


def with_repeats_numbered(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of words, those that come again in a row changed into others; rows must be sorted."""
    order = np.lexsort((words, rows))
    words, rows, place = words[order], rows[order], np.arange(len(words))
    new = np.r_[True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])][:len(words)]
    found = np.empty_like(words)
    found[order] = mixed(words + (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64))
    return found


def class_counts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words of each line are in each of CLASSES classes, modulo 256."""
    classes = np.repeat(np.arange(len(first)) * CLASSES, np.diff(np.r_[first, len(words)])) + (words % np.uint64(CLASSES)).astype(np.int64)
    return np.bincount(classes, minlength=len(first) * CLASSES).astype(np.uint8).reshape(-1, CLASSES)


class LineLinks:
    """Links that connect alike lines, found without comparing lines that are connected already.

    ``known`` numbers the groups in which lines are connected from the start.
    """

    def __init__(self, texts: Sequence[str], known: np.ndarray) -> None:
        hashed = [hashed_words(b"\n".join(held)) for _, held in blocks_of(texts)]
        self.counts = np.concatenate([class_counts(words, first) for words, _, first in hashed])
        self.words = np.concatenate([words for words, _, _ in hashed])
        self.sizes = np.concatenate([np.diff(np.r_[first, len(words)]) for words, _, first in hashed])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.root = np.unique(known, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def alike(self, a: int, b: int) -> bool:
        one, other = (self.words[self.starts[row]:self.starts[row] + self.sizes[row]] for row in (a, b))
        allowed = (1 - SIMILARITY) * max(len(one), len(other)) + 1e-9
        return most_apart(one, other) <= allowed or alike(one.tolist(), other.tolist())

    def likely(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Positions of the pairs that can be alike.

        A replaced word changes the counts of two classes by one, an added word one count and the size.
        """
        found = []
        for at in range(0, len(one), PAIRS_AT_ONCE):
            a, b = one[at:at + PAIRS_AT_ONCE], other[at:at + PAIRS_AT_ONCE]
            more = self.counts[a] - self.counts[b]
            apart = np.minimum(more, -more).sum(axis=1, dtype=np.int64) + np.abs(self.sizes[a] - self.sizes[b])
            found.append(at + np.flatnonzero(apart <= 2 * ((1 - SIMILARITY) * np.maximum(self.sizes[a], self.sizes[b]) + 1e-9)))
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def connect(self, groups: np.ndarray, rows: np.ndarray) -> None:
        """Connect the alike lines in each group; ``groups`` is sorted and has the group of each of ``rows``."""
        at, step = np.arange(len(rows)), 1
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(rows)])
        sizes = np.diff(np.r_[starts, len(rows)])
        # Each row against the one ``step`` rows further on, for all groups at once.
        while len(at := at[at + step < len(rows)]) and len(at := at[groups[at] == groups[at + step]]):
            one, other = rows[at], rows[at + step]
            apart = np.flatnonzero(self.root[one] != self.root[other])
            apart = apart[self.likely(one[apart], other[apart])]
            for a, b in zip(one[apart].tolist(), other[apart].tolist(), strict=True):
                if self.root[a] != self.root[b] and self.alike(a, b):
                    self.root[self.root == self.root[b]] = self.root[a]
                    self.links.append((a, b))
            if step & (step - 1) == 0:
                roots = self.root[rows]
                at = at[np.repeat(np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts), sizes)[at]]
            step += 1

    def by_rarest_words(self, groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New groups in which alike lines of a group still meet: those with one of their rarest words there in common.

        Alike lines have so many words in common that the rarest fifth of each,
        and one more, can't all be missing from the other's.
        """
        sizes = self.sizes[rows]
        firsts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(rows)), sizes)
        words = with_repeats_numbered(self.words[np.arange(len(row)) + (self.starts[rows] - firsts)[row]], row)
        words = mixed(words ^ mixed(groups.view(np.uint64))[row])
        _, number, lines = np.unique(words, return_inverse=True, return_counts=True)
        order = np.lexsort((number, lines[number], row))
        rarest = np.arange(len(row)) - firsts[row] <= ((1 - SIMILARITY) * sizes + 1e-9).astype(np.int64)[row]
        number, row = number[order][rarest], row[rarest]
        order = np.argsort(number, kind="stable")
        return number[order], rows[row[order]]


def shared_keys(lines: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """Lines that share a key, one block of the fingerprint, with another one: key, parts, line.

    ``distinct`` has every line once; without it ``lines`` must. Of keys with
    the same lines one stands for all. ``parts`` says over how many parts a
    key's lines have to be dealt.
    """
    shared = stored(lines.select("line", "blocks").mapInArrow(packed_keys, "range int, keys binary, lines binary")
                    .repartition("range").sortWithinPartitions("range").mapInArrow(met_lines, "key long, n long, line long"),
                    "met-lines")
    thinned = min(PART, THINNED)
    return with_likely_partners(shared.where(F.col("n") <= thinned), distinct or lines).union(
        shared.where(F.col("n") > thinned).distinct().select("key", F.ceil(F.col("n") / PART).alias("parts"), "line"))


def packed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of lines by range, each with its line; rows line, blocks."""
    for batch in batches:
        blocks = batch.column(1)
        counts = np.diff(blocks.offsets.to_numpy())
        lines = np.repeat(batch.column(0).to_numpy(), counts)
        numbers = np.arange(len(lines)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = mixed(numbers.astype(np.uint64) << np.uint64(32) | blocks.flatten().to_numpy().view(np.uint32))
        ranges = (keys % np.uint64(RANGES)).astype(np.int16)
        order = np.argsort(ranges, kind="stable")
        starts = np.flatnonzero(np.diff(ranges[order], prepend=-1))
        ends = np.r_[starts, len(lines)].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ranges[order][starts], pa.int32()),
             *(pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends * column.itemsize), pa.py_buffer(column)])
               for column in ((keys >> np.uint64(32)).astype(np.uint32)[order], lines[order]))],
            ["range", "keys", "lines"])


def met_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of keys that several lines have: a hash of all the key's lines, their number, line."""
    for ranges, packs, lines in whole_groups(batches, PACKS_AT_ONCE):
        keys = np.frombuffer(b"".join(packs), np.uint32) | np.repeat(
            ranges.astype(np.uint64), [len(pack) // 4 for pack in packs]) << np.uint64(32)
        lines = np.frombuffer(b"".join(lines), np.int64)
        keys, lines = without_copies(keys, lines)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        members = np.bitwise_xor.reduceat(mixed(lines.view(np.uint64)), starts).view(np.int64)
        met = np.repeat(sizes > 1, sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(members, sizes)[met]), pa.array(np.repeat(sizes, sizes)[met]), pa.array(lines[met])],
            ["key", "n", "line"])


def without_copies(keys: np.ndarray, lines: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """The columns sorted by key and line, each line once under a key."""
    order = np.lexsort((lines, keys))
    keys, lines = keys[order], lines[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])]
    return [keys[new], lines[new], *(column[order][new] for column in others)]


def with_likely_partners(keyed: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines that may be alike another one with their key, by outlines: key, parts, line."""
    outlined = distinct.select(F.col("line").alias("id"), "outline", "outline_more")
    return likely_lines(keyed.select("key", "line").join(outlined, F.col("line") == F.col("id")))


def likely_lines(outlined: DataFrame) -> DataFrame:
    """See ``with_likely_partners``; ``outlined`` has key, line, outline, outline_more.

    Their new key is a hash of all lines left with the old one, so that the same
    lines are compared once, however many keys they share.
    """
    return (outlined.select("key", "line", "outline", "outline_more").repartition("key").sortWithinPartitions("key")
            .mapInArrow(likely_partners, "key long, line long").distinct()
            .select("key", F.lit(1).cast("long").alias("parts"), "line"))


def likely_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns in whole_groups(batches):
        keys, lines, *numbers = without_copies(*columns)
        outlined = np.stack(numbers, axis=1).view(np.uint64)
        likely = np.zeros(len(keys), dtype=bool)
        at, step = np.arange(len(keys)), 1
        # Each row against the one ``step`` rows further on, for all keys at once.
        while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
            found = at[may_be_alike(outlined[at], outlined[at + step])]
            likely[found] = likely[found + step] = True
            step += 1
        keys, lines = keys[likely], lines[likely]
        if len(keys):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            members = np.bitwise_xor.reduceat(mixed(lines.view(np.uint64)), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(members, np.diff(np.r_[starts, len(keys)]))), pa.array(lines)], ["key", "line"])


def dealt(parts: str) -> Column:
    return F.pmod(F.xxhash64("line"), F.col(parts))


def line_texts(docs: DataFrame, distinct: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the lines in ``ids``, each read from the first document that has it: of, text.

    Only these lines, and a few that ``key_marks`` can't tell from them, leave
    the tasks that read the documents.
    """
    wanted = stored(distinct.join(ids.withColumnRenamed("line", "id"), F.col("line") == F.col("id"))
                    .select(F.col("line").alias("of"), F.col("first.doc_id").alias("in_doc"), F.col("first.line_no").alias("at")),
                    "wanted-lines")
    marks = key_marks(wanted.select(F.xxhash64("in_doc").bitwiseXOR(F.col("at").cast("long")).alias("hash")))

    def marked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            sizes = np.array([text.count("\n") + 1 for text in texts], dtype=np.int64)
            owner = np.repeat(np.arange(len(texts)), sizes)
            numbers = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
            found = np.flatnonzero(marked(marks, batch.column(1).to_numpy()[owner] ^ numbers))
            owner, numbers = owner[found], numbers[found]
            lines, last, split = [], -1, []
            for i, number in zip(owner.tolist(), numbers.tolist(), strict=True):
                if i != last:
                    last, split = i, texts[i].split("\n")
                lines.append(split[number])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(numbers, pa.int32()), pa.array(lines, pa.string())],
                ["doc_id", "line_no", "text"])

    return (docs.select("doc_id", F.xxhash64("doc_id"), "text").mapInArrow(marked_lines, "doc_id long, line_no int, text string")
            .join(wanted, (F.col("doc_id") == F.col("in_doc")) & (F.col("line_no") == F.col("at")))
            .select("of", "text").dropDuplicates(["of"]))


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links a, b that connect alike lines of a group, from rows group, line, known, text sorted by group.

    Lines with the same ``known`` are connected already.
    """
    for groups, lines, known, texts in whole_groups(batches, LINES_AT_ONCE):
        # A line can be in several groups.
        ids, firsts, rows = np.unique(lines, return_index=True, return_inverse=True)
        found = LineLinks(texts[firsts].tolist(), known[firsts])
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[starts, len(groups)])
        few = np.repeat(sizes <= FEW, sizes)
        found.connect(groups[few], rows[few])
        if not few.all():
            found.connect(*found.by_rarest_words(groups[~few], rows[~few]))
        linked = np.unique(np.array(found.links, dtype=np.int64))
        # Links to the first line of each connected group make shorter paths than those found.
        _, first, root = np.unique(found.root[linked], return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[linked[first[root]]])], ["a", "b"])


def links_within(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between alike lines of one key and part; ``lines`` has key, part, line, known."""
    return stored(lines.join(texts, F.col("line") == F.col("of"))
                  .select(F.xxhash64("key", "part").alias("group"), "line", "known", "text")
                  .repartition("group").sortWithinPartitions("group").mapInArrow(compared, "a long, b long"),
                  "alike-lines")


def verified_links(docs: DataFrame, lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links a, b that connect all alike lines that share a key; only those lines are looked up in their documents."""
    spark = docs.sparkSession
    shared = stored_alone(spark, lambda: shared_keys(lines, distinct), "shared-keys")
    texts = stored_alone(spark, lambda: line_texts(docs, distinct, shared.select("line").distinct()), "line-texts")
    links = links_within(shared.select("key", dealt("parts").alias("part"), "line", F.col("line").alias("known")), texts)
    crowded = shared.where("parts > 1")
    return links if crowded.isEmpty() else links.union(links_between_parts(crowded, texts, links))


def links_between_parts(crowded: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """The links that are still missing between lines in different parts of a key.

    One line of each connected group is compared with those of other groups
    first, which joins most parts. Alike lines of groups that are still apart
    share one of their rarest words (see ``by_rare_words``) and meet under it.
    """
    heads = (with_groups(crowded, links).groupBy("key", "known").agg(F.min("line").alias("line")))
    sizes = heads.groupBy(F.col("key").alias("k")).agg(F.ceil(F.count("*") / PART).alias("parts"))
    found = links_within(heads.join(sizes, F.col("key") == F.col("k")).select(
        "key", dealt("parts").alias("part"), "line", "known"), texts)
    grouped = stored(with_groups(crowded, links.union(found)), "crowded-keys")
    apart = grouped.groupBy(F.col("key").alias("k")).agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a != b")
    worded = stored(grouped.join(apart, F.col("key") == F.col("k")).join(texts, F.col("line") == F.col("of"))
                    .select("key", "line", "known", "text")
                    .mapInArrow(by_rare_words, "key long, line long, known long, outline long, outline_more long"), "rare-words")
    meeting = (worded.groupBy("key").agg(F.count("*").alias("n"), F.min("known").alias("a"), F.max("known").alias("b"),
                                         F.bit_xor(F.xxhash64("line")).alias("members"))
               .where("a != b").groupBy("n", "members").agg(F.min("key").alias("k")).select("k", "n"))
    rows = stored(worded.join(meeting, F.col("key") == F.col("k")), "shared-words")
    known = grouped.select(F.col("line").alias("id"), "known").distinct()
    thinned = min(PART, THINNED)
    few = likely_lines(rows.where(F.col("n") <= thinned)).join(known, F.col("line") == F.col("id"))
    return found.union(links_within(few.select("key", F.lit(0).alias("part"), "line", "known").union(
        all_meetings(rows.where(F.col("n") > thinned).withColumn("parts", F.ceil(F.col("n") / PART)))), texts))


def by_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line once for every one of its rarest words, with a key made of its old key and the word.

    Rows are key, line, known, text. Long words count as rare. Alike lines have
    so many words in common that the rarest fifth of each, and one more,
    can't all be missing from the other's.
    """
    for batch in batches:
        if not len(batch):
            continue
        keys, lines, known = (column.to_numpy() for column in batch.columns[:3])
        words, lengths, first = hashed_words("\n".join(batch.column(3).to_pylist()).encode())
        sizes = np.diff(np.r_[first, len(words)])
        outlined = outlines(words, sizes).view(np.int64)
        row = np.repeat(np.arange(len(lines)), sizes)
        order = np.lexsort((words, -lengths, row))
        words, place = words[order], np.arange(len(words))
        # A word that comes again in a line counts as another word.
        new = np.r_[True, (words[1:] != words[:-1]) | (row[1:] != row[:-1])]
        again = place - np.maximum.accumulate(np.where(new, place, 0))
        rarest = place - first[row] <= ((1 - SIMILARITY) * sizes + 1e-9).astype(np.int64)[row]
        row = row[rarest]
        new_keys = mixed(mixed(words[rarest] + again[rarest].astype(np.uint64)) ^ keys[row].view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (new_keys, lines[row], known[row], outlined[row, 0], outlined[row, 1])],
            ["key", "line", "known", "outline", "outline_more"])


def all_meetings(rows: DataFrame) -> DataFrame:
    """Parts in which every two unconnected lines of a key meet: key, part, line, known.

    A missing link has an end outside the key's largest group, so each line
    there meets all lines of the key. ``rows`` has key, parts, line, known.
    """
    largest = (rows.groupBy("key", "known").agg(F.count("*").alias("n")).groupBy(F.col("key").alias("of_key"))
               .agg(F.max_by("known", F.struct("n", "known")).alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
               .withColumn("chunks", F.ceil(F.col("outside") / PART)))
    rows = rows.select("key", "parts", "line", "known").join(largest, F.col("key") == F.col("of_key"))
    everyone = rows.withColumn("chunk", F.explode(F.expr("sequence(0L, chunks - 1)"))).withColumn("own", dealt("parts"))
    outsiders = (rows.where("known != main").withColumn("own", F.explode(F.expr("sequence(0L, parts - 1)")))
                 .withColumn("chunk", dealt("chunks")))
    return everyone.select("key", "own", "chunk", "chunks", "line", "known").union(
        outsiders.select("key", "own", "chunk", "chunks", "line", "known")).select(
        "key", (F.col("own") * F.col("chunks") + F.col("chunk")).alias("part"), "line", "known")


def with_groups(crowded: DataFrame, links: DataFrame) -> DataFrame:
    return crowded.join(connected_components(links), F.col("line") == F.col("node"), "left").select(
        "key", "parts", "line", F.coalesce("component", "line").alias("known"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Line numbers to remove from each document: doc_id, removed (array, from 0).

    ``docs`` has doc_id and text, neither NULL.
    """
    lines = stored(docs.mapInArrow(read_lines, "doc_id long, line_no int, line long, outline long, outline_more long, blocks array<int>"), "lines")
    distinct = stored(lines.groupBy("line").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("outline").alias("outline"),
        F.first("outline_more").alias("outline_more")),
        "distinct-lines")
    links = stored_alone(docs.sparkSession, lambda: verified_links(docs, lines, distinct), "line-links")
    components = connected_components(links)
    grouped = distinct.join(components, F.col("line") == F.col("node"), "left").where("n > 1 OR node IS NOT NULL").select(
        "line", "n", "first", F.coalesce("component", "line").alias("group"))
    # Lines that occur once and are like no other need no more attention.
    kept_in = grouped.groupBy(F.col("group").alias("g")).agg(F.min("first").alias("home"))
    repeated = stored(grouped.join(kept_in, F.col("group") == F.col("g")).select(F.col("line").alias("of"), "home"),
                      "repeated-lines")
    return (lines.join(repeated, F.col("line") == F.col("of"))
            .groupBy("doc_id").agg(F.collect_set(F.when(
                F.struct("doc_id", "line_no") != F.col("home"), F.col("line_no"))).alias("removed"))
            .where("size(removed) > 0"))


def with_line_counts(docs: DataFrame) -> DataFrame:
    """Every document as row (all its columns, repeated lines gone) and n_removed_lines.

    Lines of fewer than MIN_WORDS words are repeats only of equal lines, and
    only from MIN_BYTES bytes without spaces. A NULL text
    stays NULL, and rows without a doc_id stay as they are. A document all of
    whose lines are repeats keeps its row with an empty text. Rows that repeat
    a document lose the same lines as it does. Distinct lines are told apart
    by a 64-bit hash.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    removed = stored_alone(docs.sparkSession, lambda: repeated_lines(texts).select(F.col("doc_id").alias("in_doc"), "removed"),
                           "removed-lines")
    rest = with_value(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(rest)
    # Documents that surely lose nothing need no join.
    loses = may_be_key(key_marks(removed.select(F.xxhash64("in_doc").alias("hash"))), F.xxhash64("id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    return (rows.where(loses).join(removed, F.col("id") == F.col("in_doc"), "left")
            .select(F.col("row").withField("text", text).alias("row"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed_lines"))
            .union(rows.where(~loses).select("row", F.lit(0).alias("n_removed_lines"))))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with the columns they came with, repeated lines gone (see ``with_line_counts``)."""
    return with_line_counts(docs).select("row.*")
