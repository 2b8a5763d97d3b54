"""A prefix tree over ordered sets, searched for sets of high Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def linked(common, a, b, percent: int):
    """Whether sets of a and b elements, `common` of them shared, reach a similarity of percent / 100."""
    return 100 * common >= percent * (a + b - common)


class Level(NamedTuple):
    """Nodes of one level, in order: the codes of all runs, and for each node where its run starts and how
    long it is, its parent's place in the level above, the depth at its end, the number of the set that
    ends there or -1, the least size of the sets below, and how many shared codes they have at most."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    ended: np.ndarray
    least: np.ndarray
    most: np.ndarray


class PrefixTree:
    """Distinct sets of integer codes, each sorted, stored so that sets with equal beginnings share them.

    The tree branches only at depths 8, 16, 32 and so on, so a search takes few steps however long the sets
    are. The first `shared[i]` codes of set i also occur in other sets; the others cannot be common.
    """

    def __init__(self, sets: list[np.ndarray], shared: np.ndarray, numbers: np.ndarray):
        keys = [s.astype(">u4").tobytes() for s in sets]  # compares like the codes
        order = sorted(range(len(sets)), key=keys.__getitem__)
        numbers, shared = numbers[order], shared[order]
        sizes = np.array([len(sets[i]) for i in order])
        codes = np.concatenate([sets[i] for i in order])
        offsets = np.cumsum(sizes) - sizes
        same = np.zeros(len(order), np.int64)  # codes at the beginning that equal the previous set's
        for k in range(1, len(order)):
            n = min(sizes[k - 1], sizes[k])
            differ = sets[order[k - 1]][:n] != sets[order[k]][:n]
            at = int(differ.argmax())
            same[k] = at if differ[at] else n
        self.levels = []
        node, low, high = np.zeros(len(order), np.int64), 0, 8
        while len(deep := np.flatnonzero(sizes > low)):
            first = np.flatnonzero(same[deep] < high)
            heads = deep[first]
            depth = np.minimum(sizes[heads], high)
            length = depth - low
            start = np.cumsum(length) - length
            self.levels.append(Level(
                codes[np.arange(length.sum()) + np.repeat(offsets[heads] + low - start, length)], start, length, node[heads], depth,
                np.where(sizes[heads] == depth, numbers[heads], -1),
                np.minimum.reduceat(sizes[deep], first), np.maximum.reduceat(shared[deep], first),
            ))
            node[deep] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(deep))))
            low, high = high, 2 * high

    def search(self, query: np.ndarray, size: int, marks: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets linked with a set of `size` codes, of which `query` are shared by others.

        marks: scratch space, zero for every code.
        """
        marks[query] = 1
        found = []
        overlap = np.zeros(1, np.int64)  # of each node of the level above; below 0 if it is closed
        for level in self.levels:
            before = overlap[level.parent]
            here = np.flatnonzero(before >= 0)
            if not len(here):
                break
            if 4 * len(here) > len(before):
                hits = np.add.reduceat(marks[level.codes], level.start, dtype=np.int64)[here]
                last = level.codes[level.start[here] + level.length[here] - 1]
            else:
                length = level.length[here]
                start = np.cumsum(length) - length
                run = level.codes[np.arange(length.sum()) + np.repeat(level.start[here] - start, length)]
                hits, last = np.add.reduceat(marks[run], start, dtype=np.int64), run[start + length - 1]
            common, depth, ended = before[here] + hits, level.depth[here], level.ended[here]
            found.append(ended[(ended >= 0) & linked(common, size, depth, percent)])
            # The shared codes left in the query, and in the sets below, bound any final overlap.
            possible = common + np.minimum(len(query) - np.searchsorted(query, last, "right"), np.maximum(level.most[here] - depth, 0))
            common[~linked(possible, size, np.maximum(level.least[here], possible), percent)] = -1
            overlap = np.full(len(before), -1, np.int64)
            overlap[here] = common
        marks[query] = 0
        return np.concatenate(found)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the distinct, non-empty sets of 64-bit hashes, the first set of its component.

    Sets with too few elements that occur in others cannot link, and go first. Codes are dealt by falling
    frequency, so that similar sets share long beginnings. A component grows from its first set: each
    member is searched for once, among the sets that are not yet reached.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.arange(len(sets))
    while True:
        counts = np.bincount(codes)
        shared = np.bincount(owner[counts[codes] > 1], minlength=len(sets))
        stays = (shared > 0) & (100 * shared >= percent * sizes)
        inside = stays[owner]
        if inside.all():
            break
        owner, codes = owner[inside], codes[inside]
        if not len(codes):
            return first
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    order = np.lexsort((rank[codes], owner))
    numbers = np.flatnonzero(stays)
    parts = dict(zip(numbers.tolist(), np.split(rank[codes][order], np.cumsum(sizes[numbers])[:-1]), strict=True))
    marks = np.zeros(len(counts), np.uint8)
    reached = ~stays
    rest, tree, held = numbers, None, 0
    for seed in numbers.tolist():
        queue = [] if reached[seed] else [seed]
        reached[seed] = True
        while queue:
            if tree is None or 2 * len(rest) < held:
                tree, held = PrefixTree([parts[i] for i in rest.tolist()], shared[rest], rest), len(rest)
            at = queue.pop()
            near = tree.search(parts[at][: shared[at]], sizes[at], marks, percent)
            near = near[~reached[near]]
            reached[near], first[near] = True, seed
            queue += near.tolist()
            rest = rest[~reached[rest]] if len(near) or at == seed else rest
            if not len(rest):
                return first
    return first
