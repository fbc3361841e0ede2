"""Trees of token bitmaps that find the similar sets of a collection.

The leaves of a tree are sets of tokens, and neighbours share their rarer
tokens. A node above them holds the OR of their bitmaps and the range of their
sizes. Two nodes are compared by the largest overlap that any two of their sets
can have; where that is too small, nothing below the two is looked at.
"""

from __future__ import annotations

import numpy as np

from civicledger.llm.text_batch import spread

FAN_OUT = 4
#: Bits of a bitmap, at most. Tokens beyond that share bits, which the bound allows for.
MOST_BITS = 1 << 15
#: Node pairs whose bitmaps are compared together.
_TOGETHER = 1 << 12


class Level:
    """Nodes at one height: bitmaps, sizes from low to high, most tokens that can be shared, tokens without a bit of their own, component or -1."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, most: np.ndarray, spare: np.ndarray, root: np.ndarray):
        self.bits, self.low, self.high, self.most, self.spare, self.root = bits, low, high, most, spare, root

    def __len__(self) -> int:
        return len(self.low)

    def parents(self) -> Level:
        first = np.arange(0, len(self), FAN_OUT)
        low, high = np.minimum.reduceat(self.root, first), np.maximum.reduceat(self.root, first)
        return Level(
            np.bitwise_or.reduceat(self.bits, first, axis=0),
            np.minimum.reduceat(self.low, first),
            np.maximum.reduceat(self.high, first),
            np.maximum.reduceat(self.most, first),
            np.maximum.reduceat(self.spare, first),
            np.where(low == high, low, -1),
        )

    def may_hold_links(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs (a, b) can have similar sets below them that aren't in one component yet."""
        low_a, low_b = self.low[a], self.low[b]
        need = np.maximum(percent * np.maximum(low_a, low_b) * (100 + percent), percent * (low_a + low_b) * 100)  # in units of 1 / (100 * (100 + percent))
        most = np.minimum(np.minimum(self.most[a], self.most[b]), np.minimum(self.high[a], self.high[b]))
        alive = (most * 100 * (100 + percent) >= need) & ((self.root[a] != self.root[b]) | (self.root[a] < 0))
        left = np.flatnonzero(alive)
        for at in range(0, len(left), _TOGETHER):
            some = left[at : at + _TOGETHER]
            shared = np.bitwise_count(self.bits[a[some]] & self.bits[b[some]]).sum(1, dtype=np.int64)
            shared += np.minimum(self.spare[a[some]], self.spare[b[some]])
            alive[some] = shared * 100 * (100 + percent) >= need[some]
        return alive


def _leaves(tokens: np.ndarray, own: np.ndarray, sizes: np.ndarray, root: np.ndarray, n_tokens: int) -> Level:
    width = min(MOST_BITS, max(64, 1 << int(n_tokens - 1).bit_length()))
    bits = np.zeros((len(sizes), width // 8), np.uint8)
    place = tokens % width
    np.bitwise_or.at(bits, (own, place >> 3), (1 << (place & 7)).astype(np.uint8))
    bits = bits.view(np.uint64)
    most = np.bincount(own, minlength=len(sizes))
    return Level(bits, sizes, sizes, most, most - np.bitwise_count(bits).sum(1, dtype=np.int64), root)


def _node_pairs(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lowest nodes above the leaves, a <= b, that may hold links; found from the top down."""
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, 0, -1):
        alive = levels[depth].may_hold_links(a, b, percent)
        a, b = a[alive], b[alive]
        if depth > 1:
            child = np.arange(FAN_OUT)
            a, b = (a[:, None] * FAN_OUT + np.repeat(child, FAN_OUT)).ravel(), (b[:, None] * FAN_OUT + np.tile(child, FAN_OUT)).ravel()
            inside = (a <= b) & (b < len(levels[depth - 1]))
            a, b = a[inside], b[inside]
    return a, b


def similar_links(values: np.ndarray, offsets: np.ndarray, root: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that join all sets of a collection whose similarity is `percent` or more.

    Set i is values[offsets[i]:offsets[i + 1]], of distinct values, and belongs
    to component root[i] already. Sets that one component holds, at first or
    through the links found, aren't linked again.
    """
    sizes = np.diff(offsets)
    token, count = np.unique(values, return_inverse=True, return_counts=True)[1:]
    shared = count > 1  # the others are in no intersection
    own = np.repeat(np.arange(len(sizes)), sizes)
    held = shared[token]
    own, token = own[held], (np.cumsum(shared) - 1)[token[held]]
    most = np.bincount(own, minlength=len(sizes))
    rows = np.flatnonzero((most > 0) & (most * 100 >= sizes * percent))
    if len(rows) < 2:
        return []
    begins = np.concatenate([[0], np.cumsum(most)])
    rows = rows[np.lexsort((sizes[rows], token[begins[rows]]))]  # tokens ascend in a set, so the first is a random one that copies agree on
    lengths = most[rows]
    token = token[spread(begins[rows], lengths)]
    ends = np.cumsum(lengths)
    begins = ends - lengths
    sizes, root = sizes[rows], np.unique(root[rows], return_inverse=True)[1]
    levels = [_leaves(token, np.repeat(np.arange(len(rows)), lengths), sizes, root, int(shared.sum()))]
    while len(levels[-1]) > 1 or len(levels) < 2:
        levels.append(levels[-1].parents())
    a, b = _node_pairs(levels, percent)
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    firsts = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else []
    links, mark = [], np.zeros(int(shared.sum()), bool)
    for at, end in zip(firsts, [*firsts[1:], len(a)]):
        others = (b[at:end, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        others = others[others < len(rows)]
        for i in range(a[at] * FAN_OUT, min((a[at] + 1) * FAN_OUT, len(rows))):
            near = others[(others > i) & (root[others] != root[i])]
            near = near[np.minimum(lengths[near], lengths[i]) * 100 >= percent * np.maximum(sizes[near], sizes[i])]
            if not len(near):
                continue
            mark[token[begins[i] : ends[i]]] = True
            both = np.add.reduceat(mark[token[spread(begins[near], lengths[near])]], np.cumsum(lengths[near]) - lengths[near], dtype=np.int64)
            mark[token[begins[i] : ends[i]]] = False
            for j in near[both * 100 >= (sizes[near] + sizes[i] - both) * percent]:
                if root[j] != root[i]:
                    links.append((int(rows[i]), int(rows[j])))
                    root[root == root[j]] = root[i]
    return links


def sketches(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small bitmap of each set, two to four bits a value, as 64-bit words, and where each set's words begin."""
    sizes = np.diff(offsets)
    words = np.array([1 << max(0, int(n - 1).bit_length() - 5) for n in sizes.tolist()], np.int64)
    begins = np.concatenate([[0], np.cumsum(words)])
    bits = np.zeros(begins[-1] * 8, np.uint8)
    width = np.repeat(words * 64, sizes).astype(np.uint64)
    place = (values & (width - np.uint64(1))).astype(np.int64)
    np.bitwise_or.at(bits, np.repeat(begins[:-1], sizes) * 8 + (place >> 3), (1 << (place & 7)).astype(np.uint8))
    return bits.view(np.uint64), begins


def plausible_links(sketch: list[np.ndarray], sizes: np.ndarray, root: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that join all sets of different components whose sketches don't rule out that they are similar.

    A bit that one set has and the other lacks stands for a value that they don't share."""
    widths = np.array([len(s) for s in sketch])
    joined, links = np.arange(len(sizes)), []
    for width in np.unique(widths):
        own, half = np.flatnonzero(widths == width), np.flatnonzero(widths * 2 == width)
        rows = np.concatenate([own, half])  # sizes of similar sets differ by less than a factor of two
        bits = np.stack([sketch[i] for i in own] + [np.tile(sketch[i], 2) for i in half])
        for k, i in enumerate(own):
            alone = np.bitwise_count(bits[k] & ~bits).sum(1, dtype=np.int64)
            shared = np.minimum(sizes[i] - alone, sizes[rows])
            near = (shared * (100 + percent) >= percent * (sizes[i] + sizes[rows])) & (root[rows] != root[i])
            for j in rows[near & (joined[rows] != joined[i])]:
                if joined[j] != joined[i]:
                    links.append((int(i), int(j)))
                    joined[joined == joined[j]] = joined[i]
    return links
