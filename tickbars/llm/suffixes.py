"""Sort byte strings deep-shallow and tell how long their common prefixes are.

Strings are first split by a multikey quicksort that looks at eight bytes at a
time, down to a shallow depth. Strings that still agree there usually agree for
long, and comparing them again and again would be slow; they go into a blind
trie, whose nodes hold only the depth at which strings part, so that placing a
string takes one full comparison.
"""

import numpy as np

STEP, SHALLOW = 8, 64


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the beginning of both, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """Inner nodes are [depth, {next byte: child}], leaves are lists of equal strings' numbers; -1 marks an end."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    def _step(self, node: list, text: bytes) -> int:
        return text[node[0]] if node[0] < len(text) else -1

    def add(self, i: int) -> None:
        text = self.strings[i]
        if self.root is None:
            self.root = ("leaf", [i])
            return
        node = self.root
        while node[0] != "leaf":
            node = node[1].get(self._step(node, text)) or next(iter(node[1].values()))
        other = self.strings[node[1][0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node[1].append(i)
            return
        above, node = None, self.root
        while node[0] != "leaf" and node[0] < shared:
            above, node = node, node[1][self._step(node, text)]
        if node[0] == shared:
            node[1][self._step(node, text)] = ("leaf", [i])
            return
        parted = [shared, {}]
        parted[1][self._step(parted, text)] = ("leaf", [i])
        parted[1][self._step(parted, other)] = node
        if above is None:
            self.root = parted
        else:
            above[1][self._step(above, text)] = parted

    def in_order(self) -> tuple[list[int], list[int]]:
        """The strings' numbers in order, and each one's common prefix with the one before it (the first: 0)."""
        order, shared, todo = [], [], [(0, self.root)]
        while todo:
            depth, node = todo.pop()
            if node[0] == "leaf":
                length = len(self.strings[node[1][0]])
                order += node[1]
                shared += [depth] + [length] * (len(node[1]) - 1)
            else:
                children = [node[1][c] for c in sorted(node[1])]
                todo += [(node[0], c) for c in reversed(children[1:])] + [(depth, children[0])]
        return order, shared


def deep_shallow_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of `strings` and each one's common prefix with its predecessor (the first: 0)."""
    order: list[int] = []
    shared: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) > 1 and depth < SHALLOW:
            keys = {i: strings[i][depth: depth + STEP] for i in group}
            pivot = keys[group[len(group) // 2]]
            parts = ([i for i in group if keys[i] < pivot], [i for i in group if keys[i] == pivot], [i for i in group if keys[i] > pivot])
            # A key shorter than a step ends its string, so equal short keys mean equal strings.
            todo += [(part, at) for part, at in zip(parts[::-1], (depth, depth + STEP if len(pivot) == STEP else SHALLOW, depth)) if part]
            continue
        if len(group) > 1:
            trie = BlindTrie(strings)
            for i in group:
                trie.add(i)
            group, own = trie.in_order()
        else:
            own = [0]
        own[0] = common_prefix(strings[order[-1]], strings[group[0]]) if order else 0
        order += group
        shared += own
    return order, shared


def prefix_table(strings: list[bytes]) -> np.ndarray:
    """table[i, j]: the common prefix of strings i and j; 0 on the diagonal."""
    order, shared = deep_shallow_sort(strings)
    table = np.zeros((len(strings), len(strings)), np.int32)
    shared = np.array(shared)
    for rank in range(len(order) - 1):
        low = np.minimum.accumulate(shared[rank + 1:])
        table[order[rank], order[rank + 1:]] = low
        table[order[rank + 1:], order[rank]] = low
    return table
