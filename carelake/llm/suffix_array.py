"""Suffix arrays by linear grouping of suffixes."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in lexicographic order.

    First, suffixes are grouped by the longest Lyndon word they begin with.
    Groups start out as the first symbols and are settled from the highest down.
    When a group is settled, each of its suffixes points to the nearest earlier
    suffix that is still open, the previous smaller one; that suffix's word grows
    by the settled group's word, so it moves to a new group right above its old
    one. Then suffixes are placed from the smallest up: whatever ends its word
    where a placed suffix begins takes the next place of its group. No symbols
    are renamed and nothing is sorted again.
    """
    n = len(symbols)
    kinds = sorted(set(symbols))
    number = {c: g for g, c in enumerate(kinds)}
    group = [number[c] for c in symbols]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(kinds) - 1))
    above = list(range(1, len(kinds) + 1))
    # Position i is entry i + 1; a settled one points towards its left, 0 ends it.
    nearest = list(range(n + 1))
    smaller = [-1] * n
    settled = []

    def rise(p: int, moved: dict[int, int]) -> None:
        """Moves suffix ``p`` to the new group right above its old one."""
        old = group[p]
        new = moved.get(old)
        if new is None:
            new = moved[old] = len(members)
            members.append([p])
            up = above[old]  # exists, since only groups below a settled one rise
            below.append(old)
            above.append(up)
            above[old] = below[up] = new
        else:
            members[new].append(p)
        group[p] = new

    g = len(kinds) - 1
    while g >= 0:
        here = members[g]
        if len(here) == 1:
            # Most groups of a text end up with one suffix.
            i = here[0]
            if group[i] == g:
                settled.append(g)
                x = i
                while nearest[x] != x:
                    nearest[x] = x = nearest[nearest[x]]
                nearest[i + 1] = x
                if x:
                    smaller[i] = p = x - 1
                    # A suffix alone in its group keeps its place when it rises.
                    if len(members[group[p]]) > 1:
                        rise(p, {})
            else:
                members[g] = []
            g = below[g]
            continue
        here = members[g] = [i for i in here if group[i] == g]
        if here:
            settled.append(g)
            for i in here:
                nearest[i + 1] = i
            grown: dict[int, int] = {}
            for i in here:
                x = i
                while nearest[x] != x:
                    nearest[x] = x = nearest[nearest[x]]
                nearest[i + 1] = x
                if x:
                    smaller[i] = x - 1
                    grown[x - 1] = grown.get(x - 1, 0) + 1
            # A word followed by more copies of the settled one is larger.
            for times in sorted(set(grown.values()), reverse=True):
                moved: dict[int, int] = {}
                for p, k in grown.items():
                    if k == times:
                        rise(p, moved)
        g = below[g]

    free = [0] * len(members)
    at = 0
    for g in reversed(settled):
        free[g] = at
        at += len(members[g])
    order = [-1] * n
    placed = [False] * n
    j = n  # the empty suffix is the smallest
    for r in range(-1, n):
        if r >= 0:
            j = order[r]
        i = j - 1
        while i >= 0 and not placed[i]:
            placed[i] = True
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            i = smaller[i]
    return order
