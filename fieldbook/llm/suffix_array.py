"""Linear-time suffix sorting by groups of Lyndon prefixes.

After U. Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).  The Lyndon prefix
of a suffix is its longest prefix that is smaller than all its own proper suffixes.  Suffixes are
grouped by it, first by one symbol; groups are settled from the largest down, and each member lengthens the
prefix of the nearest earlier suffix in a smaller group.  What follows a suffix's Lyndon prefix is a
smaller suffix, so one pass in rising order then puts every group in order.
"""

from __future__ import annotations

from itertools import groupby


def _group(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Where each suffix's group begins in the suffix array, and the length of its Lyndon prefix."""
    n = len(symbols)
    array = sorted(range(n), key=symbols.__getitem__)
    place, group, end = [0] * n, [0] * n, [0] * n
    start = 0
    for at, i in enumerate(array):
        place[i] = at
        if symbols[i] != symbols[array[start]]:
            start = at
        group[i] = start
        end[start] = at + 1
    length, smaller = [1] * n, [-1] * n
    high = n
    while high:
        start = group[array[high - 1]]
        own = length[array[start]]
        if high - start == 1:  # most groups are single suffixes
            high, i = start, array[start]
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                length[p] += own
                old = group[p]
                last = end[old] - 1
                if last > old:
                    end[old] = last
                    end[last] = last + 1
                    other, at = array[last], place[p]
                    array[at], array[last] = other, p
                    place[other], place[p] = at, last
                    group[p] = last
            continue
        members = sorted(array[start:high])
        high = start
        times: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        if len(times) == 1:
            moves = [(next(iter(times.values())), times)]
        else:
            moves = [(k, list(x)) for k, x in groupby(sorted(times, key=times.__getitem__, reverse=True), times.__getitem__)]
        for count, parents in moves:
            # Those lengthened alike leave their group together and form the next larger one.
            ends: dict[int, int] = {}
            for p in parents:
                old = group[p]
                last = end[old] - 1
                ends.setdefault(old, last + 1)
                end[old] = last
                other, at = array[last], place[p]
                array[at], array[last] = other, p
                place[other], place[p] = at, last
                length[p] += count * own
            for old, upper in ends.items():
                new = end[old]
                end[new] = upper
                for at in range(new, upper):
                    group[array[at]] = new
    return group, length


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in rising order; the end of the list counts as the least symbol."""
    n = len(symbols)
    group, length = _group(symbols)
    first, following = [-1] * (n + 1), [-1] * n
    for i in range(n):
        after = i + length[i]
        following[i] = first[after]
        first[after] = i
    array, filled = [0] * n, group  # a group's begin moves on as it fills
    free = list(range(n))
    i = first[n]
    while i >= 0:
        start = filled[i]
        array[free[start]] = i
        free[start] += 1
        i = following[i]
    for at in range(n):
        i = first[array[at]]
        while i >= 0:
            start = filled[i]
            array[free[start]] = i
            free[start] += 1
            i = following[i]
    return array
