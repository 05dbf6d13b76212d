"""Linear-time suffix sorting by grouping suffixes on their Lyndon prefixes.

Suffixes start out grouped by first symbol.  Groups are visited from high to low.
A visited group's suffixes look up their previous smaller suffix, whose known
prefix grows by theirs: it moves to a new group at the upper end of its old one.
When all groups are visited, each holds the suffixes with one longest Lyndon
prefix, and one pass from the smallest suffix upwards puts every group in order.
Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Starts of all suffixes in ascending order; a suffix sorts before its extensions."""
    total = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    heads = np.flatnonzero(np.append(total > 0, ranked[1:] != ranked[:-1])).tolist()
    place, group = np.empty(total, np.int64), np.empty(total, np.int64)
    place[order] = np.arange(total)
    group[order] = np.repeat(heads, np.diff([*heads, total])) if total else []
    order, place, group = order.tolist(), place.tolist(), group.tolist()
    end = dict(zip(heads, [*heads[1:], total]))  # of each group's places, by its first place
    smaller = refine_groups(order, place, group, end)

    # A suffix is followed, in its group, by those whose next smaller suffix comes later.
    free, found, done = list(range(total)), [0] * total, [False] * total
    for k in range(-1, total):
        at = (found[k] if k >= 0 else total) - 1
        while at >= 0 and not done[at]:
            done[at] = True
            head = group[at]
            found[free[head]] = at
            free[head] += 1
            at = smaller[at]
    return found


def refine_groups(order: list[int], place: list[int], group: list[int], end: dict[int, int]) -> list[int]:
    """Divide the groups until they stand for Lyndon prefixes; the previous smaller suffixes."""
    smaller = [-1] * len(order)
    top = len(order)
    while top:
        head = group[order[top - 1]]
        repeats: dict[int, int] = {}  # how often the group's prefix follows each smaller suffix
        for suffix in sorted(order[head:top]) if top - head > 1 else order[head:top]:
            at = suffix - 1
            while at >= 0 and group[at] >= head:
                at = smaller[at]
            smaller[suffix] = at
            if at >= 0:
                repeats[at] = repeats.get(at, 0) + 1
        top = head
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in repeats.items():
            moved.setdefault((-times, group[at]), []).append(at)
        for (_, old), members in sorted(moved.items()) if len(moved) > 1 else moved.items():
            limit = end[old]
            new = limit - len(members)
            if new == old:
                continue
            end[new], end[old] = limit, new
            for at in members:
                limit -= 1
                other, here = order[limit], place[at]
                order[here], place[other] = other, here
                order[limit], place[at] = at, limit
                group[at] = new
    return smaller
