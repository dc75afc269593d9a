"""Deep-shallow sorting of suffixes, and the longest repeats around them.

Suffixes are first ordered by multikey quicksort on their leading bytes.  Groups that are
still equal after ``SHALLOW`` bytes have long common prefixes, where comparing byte by byte
is slow; a blind trie orders each of them, storing branching positions only and comparing
every suffix with a single other one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SHALLOW = 16
END = b"\xff"  # never occurs in UTF-8, so a cut suffix is no prefix of another


def common_prefix(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def shallow_groups(suffixes: list[bytes], depth: int = SHALLOW) -> Iterator[list[int]]:
    """Multikey quicksort: groups of two or more suffixes that share ``depth`` bytes, in order.

    Every suffix has at least ``depth`` bytes.
    """
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, at = stack.pop()
        if len(group) < 2:
            continue
        if at == depth:
            yield group
            continue
        pivot = suffixes[group[len(group) // 2]][at]
        less, equal, greater = [], [], []
        for i in group:
            byte = suffixes[i][at]
            (equal if byte == pivot else less if byte < pivot else greater).append(i)
        stack += [(greater, at), (equal, at + 1), (less, at)]


class Node:
    """A branching position with its children by byte, or a leaf with equal suffixes."""

    __slots__ = ("children", "depth", "members")

    def __init__(self, depth: int, children: dict[int, Node] | None = None, members: list[int] | None = None):
        self.depth, self.children, self.members = depth, children, members


def blind_trie(suffixes: list[bytes], group: list[int]) -> Node:
    """The trie of a group's suffixes; visiting children by byte gives their order."""
    root = Node(len(suffixes[group[0]]), members=[group[0]])
    for i in group[1:]:
        new = suffixes[i]
        node = root
        while node.children:  # follow branching bytes only, whatever lies between them
            node = (node.depth < len(new) and node.children.get(new[node.depth])) or next(iter(node.children.values()))
        old = suffixes[node.members[0]]
        shared = common_prefix(new, old)
        if shared == len(new) == len(old):
            node.members.append(i)
            continue
        above, node = None, root
        while node.children and node.depth < shared:
            above, node = node, node.children[new[node.depth]]
        leaf = Node(len(new), members=[i])
        if node.children and node.depth == shared:
            node.children[new[shared]] = leaf
            continue
        branch = Node(shared, {old[shared]: node, new[shared]: leaf})
        if above:
            above.children[new[above.depth]] = branch
        else:
            root = branch
    return root


def sorted_suffixes(suffixes: list[bytes]) -> Iterator[int]:
    """Suffixes that share ``SHALLOW`` bytes with another one, in order."""
    for group in shallow_groups(suffixes):
        stack = [blind_trie(suffixes, group)]
        while stack:
            node = stack.pop()
            if node.children:
                stack += [node.children[b] for b in sorted(node.children, reverse=True)]
            else:
                yield from node.members


def longest_repeats(before: list[bytes], after: list[bytes], length: int) -> dict[int, tuple[int, int]]:
    """For each place, how far to both sides it lies inside strings that another place repeats.

    ``after`` holds the suffix at each place and ``before`` the bytes in front of it, read
    backwards.  Two places repeat a string when their common bytes on both sides add up to
    ``length`` or more.  Returns ``{place: (bytes before, bytes after)}``.

    Tries are merged bottom-up: at a node all places below share its depth, and among
    places sorted by ``before`` the neighbours share most.  The smaller side is always
    inserted into the larger.
    """
    reach: dict[int, tuple[int, int]] = {}

    def meet(i: int, j: int, depth: int) -> None:
        back = common_prefix(before[i].removesuffix(END), before[j].removesuffix(END))
        if back + depth >= length:
            for x in (i, j):
                old = reach.get(x, (0, 0))
                reach[x] = max(old[0], back), max(old[1], depth)

    def merge(large: list, small: list, depth: int) -> list:
        if len(large) < len(small):
            large, small = small, large
        for entry in small:
            at = bisect_left(large, entry)
            if at:
                meet(large[at - 1][1], entry[1], depth)
            if at < len(large):
                meet(entry[1], large[at][1], depth)
            large.insert(at, entry)
        return large

    for group in shallow_groups(after):
        done: list[list] = []
        stack = [(blind_trie(after, group), False)]
        while stack:
            node, visited = stack.pop()
            if node.members:
                depth = len(after[node.members[0]].removesuffix(END))
                places = sorted((before[i], i) for i in node.members)
                for (_, i), (_, j) in zip(places[:-1], places[1:], strict=True):
                    meet(i, j, depth)
                done.append(places)
            elif not visited:
                stack.append((node, True))
                stack += [(child, False) for child in node.children.values()]
            else:
                merged = done.pop()
                for _ in range(len(node.children) - 1):
                    merged = merge(merged, done.pop(), node.depth)
                done.append(merged)
    return reach
