"""Suffix arrays by linear grouping, without recursion.

Suffixes are kept in groups, first by symbol. Groups are finished from the
greatest down: each member points to the nearest suffix before it that lies in
a smaller group, and suffixes that are pointed at move up within their own
group, further the more pointers they get. In the end a group holds the
suffixes that begin with the same Lyndon word, and one pass over the result
itself, smallest first, puts each group's members in order.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order, for symbols from 0 up.

    A suffix that is a prefix of another comes first.
    """
    # An end mark smaller than all symbols makes every suffix differ from the others' beginnings.
    text = [s + 1 for s in symbols] + [0]
    group_of, before = grouped(text)
    return ordered(group_of, before)[1:]


def grouped(text: list[int]) -> tuple[list[int], list[int]]:
    """Each suffix's group, named by the rank of its first member, and its pointer to a smaller group (-1: none)."""
    n = len(text)
    sizes = Counter(text)
    present = sorted(sizes)
    starts = dict(zip(present, accumulate((sizes[s] for s in present), initial=0)))
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    for rank, suffix in enumerate(order):
        place[suffix] = rank
    group = [starts[s] for s in text]
    size = {starts[s]: sizes[s] for s in present}
    before = [-1] * n

    top = n
    while top:
        here = group[order[top - 1]]
        members = order[here:top]
        top = here
        if len(members) > 1:
            members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        # Suffixes with more pointers move first and so end up further back.
        if len(pointed) == 1:
            batches = [list(pointed)]
        else:
            by_count: dict[int, list[int]] = {}
            for suffix, count in pointed.items():
                by_count.setdefault(count, []).append(suffix)
            batches = [by_count[count] for count in sorted(by_count, reverse=True)]
        for batch in batches:
            moved: dict[int, int] = {}
            for suffix in batch:
                old = group[suffix]
                count = moved[old] = moved.get(old, 0) + 1
                at, to = place[suffix], old + size[old] - count
                other = order[to]
                order[at], order[to] = other, suffix
                place[other], place[suffix] = at, to
            for old, count in moved.items():
                left = size[old] - count
                if left:
                    new = old + left
                    size[old], size[new] = left, count
                    for suffix in order[new:new + count]:
                        group[suffix] = new
    return group, before


def ordered(group: list[int], before: list[int]) -> list[int]:
    """Place the members of all groups, reading the suffix array while it is written."""
    n = len(group)
    result = [-1] * n
    result[0] = n - 1
    free = list(range(n))
    placed = [False] * n
    placed[n - 1] = True
    for rank in range(n):
        suffix = result[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            at = free[group[suffix]]
            free[group[suffix]] = at + 1
            result[at] = suffix
            placed[suffix] = True
            suffix = before[suffix]
    return result
