"""Deep-shallow sorting of byte strings, with the length that neighbours have in common.

Strings are first sorted eight bytes at a time, group by group, to a shallow depth. Groups
that are still equal there usually share much more; a blind trie orders these. It looks
only at the bytes where strings part, and compares a new string once with one of its leaves.
"""

from __future__ import annotations

import numpy as np

from plantlens.workers import ship_by_value

ship_by_value(__name__)

SHALLOW = 24


def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (apart.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings by branching only where they differ.

    A node is [depth, {byte: child}]; a leaf is the list of equal strings' numbers. The end of
    a string counts as byte -1, so a prefix comes before what continues it.
    """

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: list | tuple = (0,)
        self.equal = {0: [0]}
        for number in range(1, len(strings)):
            self.insert(number)

    @staticmethod
    def byte(text: bytes, depth: int) -> int:
        return text[depth] if depth < len(text) else -1

    def insert(self, number: int) -> None:
        text, node = self.strings[number], self.root
        while isinstance(node, list):
            node = node[1].get(self.byte(text, node[0])) or next(iter(node[1].values()))
        leaf = self.strings[node[0]]
        depth = common_length(text, leaf)
        if depth == len(text) == len(leaf):
            self.equal[node[0]].append(number)
            return
        self.equal[number] = [number]
        above, node = None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][self.byte(text, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][self.byte(text, depth)] = (number,)
            return
        branch = [depth, {self.byte(leaf, depth): node, self.byte(text, depth): (number,)}]
        if above is None:
            self.root = branch
        else:
            above[1][self.byte(text, above[0])] = branch

    def ordered(self) -> tuple[list[int], list[int]]:
        """Numbers in order, and what each string shares with the one before (the first: 0)."""
        order, shared, stack = [], [], [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            if isinstance(node, list):
                first, *rest = sorted(node[1])
                stack += [(node[1][byte], node[0]) for byte in reversed(rest)]
                stack.append((node[1][first], depth))
            else:
                same = self.equal[node[0]]
                order += same
                shared += [depth] + [len(self.strings[node[0]])] * (len(same) - 1)
        return order, shared


def deep_shallow_sort(groups: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings within groups (numbers); returns the order and what each shares with its predecessor.

    A string shares -1 with a predecessor of another group.
    """
    words = np.frombuffer(b"".join(x[:SHALLOW].ljust(SHALLOW, b"\0") for x in strings), ">u8").reshape(-1, SHALLOW // 8)
    order = np.argsort(groups, kind="stable")
    new = np.concatenate([[True], np.diff(groups[order]) != 0]) if len(order) else np.zeros(0, bool)
    shared = np.where(new, -1, SHALLOW)
    for level in range(words.shape[1]):
        part = np.cumsum(new)
        order = order[np.lexsort((words[order, level], part))]
        value = words[order, level]
        split = ~new & np.concatenate([[False], value[1:] != value[:-1]])
        for at in np.flatnonzero(split):
            shared[at] = common_length(strings[order[at - 1]], strings[order[at]])
        new = new | split
    starts = np.flatnonzero(new)
    for start, end in zip(starts, [*starts[1:], len(order)]):
        if end - start > 1:
            members = order[start:end]
            inner, common = BlindTrie([strings[i] for i in members]).ordered()
            before = shared[start]
            order[start:end], shared[start:end] = members[inner], common
            shared[start] = before
    return order, shared
