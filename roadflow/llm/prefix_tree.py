"""A prefix tree of ordered sets, searched for the sets that overlap enough with another one."""

from __future__ import annotations

from collections.abc import Iterator


class PrefixTree:
    """Sets of ints, each given as an ascending tuple; common beginnings are stored and compared once.

    A node is (run of elements, smallest set size below, largest set size below,
    keys of the sets that end here, children).
    """

    def __init__(self, sets: list[tuple[tuple[int, ...], int]]):
        self.sets = sorted(sets)
        self.root = self._node(0, len(self.sets), 0) if sets else None

    def _node(self, low: int, high: int, depth: int):
        first, last = self.sets[low][0], self.sets[high - 1][0]
        end, limit = depth, min(len(first), len(last))
        while end < limit and first[end] == last[end]:
            end += 1
        sizes = [len(x) for x, _ in self.sets[low:high]]
        keys = []
        while low < high and len(self.sets[low][0]) == end:
            keys.append(self.sets[low][1])
            low += 1
        children = []
        while low < high:
            stop = low + 1
            while stop < high and self.sets[stop][0][end] == self.sets[low][0][end]:
                stop += 1
            children.append((low, stop, end))
            low = stop
        return first[depth:end], min(sizes), max(sizes), keys, [self._node(*child) for child in children]

    def similar(self, probe: set[int], percent: int) -> Iterator[int]:
        """Keys of the sets whose overlap with ``probe`` is at least ``percent`` of their union.

        A subtree is left as soon as its remaining elements can't lift the overlap far enough.
        """
        stack = [(self.root, 0, 0)] if self.root else []
        while stack:
            (run, least, most, keys, children), depth, overlap = stack.pop()
            depth += len(run)
            overlap += len(probe.intersection(run))
            for key in keys:
                if 100 * overlap >= percent * (depth + len(probe) - overlap):
                    yield key
            reach = overlap + min(most - depth, len(probe) - overlap)
            if (100 + percent) * reach >= percent * (least + len(probe)):
                stack.extend((child, depth, overlap) for child in children)
