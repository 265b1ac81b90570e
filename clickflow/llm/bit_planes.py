"""Finding close 64-bit fingerprints inside sorted groups by bit-sliced comparison.

Fingerprints are stored vertically: plane p holds bit p of every row, 64 rows to
a word. XOR of a plane with itself shifted by d rows marks where rows i and
i + d differ, for 64 pairs at once, and three words of carry-save counters add
such marks up to seven. Words in which every pair has passed the radius are
left out of the remaining planes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Planes between two looks at which words can be abandoned.
STRIDE = 8


def to_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of words; bit i of plane p is bit p of value i."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which row i holds what was row i + by; zeros follow the end."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    width = planes.shape[-1] - words
    if width <= 0:
        return out
    out[..., :width] = planes[..., words:] >> np.uint64(bits)
    if bits and width > 1:
        out[..., :width - 1] |= planes[..., words + 1:] << np.uint64(64 - bits)
    return out


def close_pairs(planes: np.ndarray, wanted: np.ndarray, by: int, radius: int) -> np.ndarray:
    """Rows i, among ``wanted``, that differ from row i + by in at most ``radius`` (up to 6) bits."""
    alive = to_mask(wanted, planes.shape[1])
    words = np.flatnonzero(alive)
    left, right, alive = planes[:, words], shifted(planes, by)[:, words], alive[words]
    ones, twos, fours = (np.zeros_like(alive) for _ in range(3))
    for p in range(64):
        carry = left[p] ^ right[p]
        ones, carry = ones ^ carry, ones & carry
        twos, carry = twos ^ carry, twos & carry
        # A count that would pass seven is already too far and must not wrap round.
        alive = alive & ~(fours & carry)
        fours = fours ^ carry
        if p % STRIDE == STRIDE - 1:
            alive = alive & ~above(ones, twos, fours, radius)
            keep = np.flatnonzero(alive)
            if len(keep) < len(alive):
                words, alive = words[keep], alive[keep]
                ones, twos, fours = ones[keep], twos[keep], fours[keep]
                left, right = left[:, keep], right[:, keep]
            if not len(words):
                break
    bits = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def to_mask(flags: np.ndarray, words: int) -> np.ndarray:
    padded = np.zeros(words * 64, dtype=bool)
    padded[:len(flags)] = flags
    return np.packbits(padded, bitorder="little").view("<u8")


def above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Where the counter made of three bit words is larger than ``radius``."""
    more = np.zeros_like(ones)
    equal = ~more
    for word, bit in ((fours, radius & 4), (twos, radius & 2), (ones, radius & 1)):
        if bit:
            equal = equal & word
        else:
            more = more | (equal & word)
            equal = equal & ~word
    return more


def spanning_links(groups: np.ndarray, values: np.ndarray, radius: int,
                   accept: Callable[[int, int], bool] = lambda a, b: True) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all values reachable over steps of at most ``radius`` bits.

    ``groups`` must be sorted. ``accept`` may refuse a close pair of rows; it is
    asked only about pairs that are not yet connected. Returns the two ends of each link as row
    numbers: a spanning forest, never all pairs. A group leaves the search as
    soon as it is one piece, so thousands of near copies cost a few passes.
    """
    root = np.arange(len(groups))
    rows, found = np.arange(len(groups)), []
    by = 0
    while True:
        by += 1
        # Rows of groups too short for this distance, or already in one piece, need no further look.
        starts = np.flatnonzero(np.r_[True, groups[rows[1:]] != groups[rows[:-1]]]) if len(rows) else rows
        sizes = np.diff(np.r_[starts, len(rows)])
        roots = root[rows]
        split = np.minimum.reduceat(roots, starts) != np.maximum.reduceat(roots, starts) if len(rows) else sizes
        keep = np.repeat((sizes > by) & split.astype(bool), sizes)
        changed = by == 1 or not keep.all()
        rows = rows[keep]
        if not len(rows):
            break
        if changed:
            planes = to_planes(values[rows])
        same = np.zeros(len(rows), dtype=bool)
        same[:-by] = groups[rows[:-by]] == groups[rows[by:]]
        near = close_pairs(planes, same, by, radius)
        a, b = rows[near], rows[near + by]
        joined = False
        for x, y in zip(*(side[root[a] != root[b]].tolist() for side in (a, b)), strict=True):
            rx, ry = find(root, x), find(root, y)
            if rx != ry and accept(x, y):
                root[max(rx, ry)] = min(rx, ry)
                found.append((x, y))
                joined = True
        while joined:
            flat = root[root]
            joined = bool((flat != root).any())
            root = flat
    ends = np.array(found, dtype=np.int64).reshape(-1, 2)
    return ends[:, 0], ends[:, 1]


def find(root: np.ndarray, x: int) -> int:
    while root[x] != x:
        x = root[x]
    return int(x)
