"""Word-aligned packing of token ids: Simple-8b with escapes and block offsets.

Every 64-bit word holds a selector in its top four bits and as many ids of one
width as fit in the other sixty. Ids are packed in blocks of a fixed number of
ids; the place of each block's first word is stored, so all blocks are packed
and unpacked at the same time with array operations, and one block can be read
alone. An id of more than sixty bits stands in a list of its own, and the word
in its place holds the position there.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Selector s packs COUNTS[s] ids of WIDTHS[s] bits. The last one marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], np.int64)
ESCAPE = len(COUNTS) - 1
_SHIFT = np.uint64(60)
_PAYLOAD = np.uint64((1 << 60) - 1)


def _widths(ids: np.ndarray) -> np.ndarray:
    """The smallest packed width that holds each id; 61 for ids that need an escape."""
    limits = np.array([1 << int(w) for w in WIDTHS[:ESCAPE]], np.uint64)
    return np.append(WIDTHS[:ESCAPE], 61).astype(np.uint8)[np.searchsorted(limits, ids, "right")]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the index of each block's first word, and the escaped ids."""
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint64)
    room = BLOCK + int(COUNTS[0])  # a word may run over the end of its block: there it holds zeros
    table = np.zeros((blocks, room), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    widest = _widths(table.reshape(-1)).reshape(blocks, room)
    # best[b, i]: the selector that packs most ids from position i of block b on.
    best = np.where(widest[:, :BLOCK] > 60, ESCAPE, ESCAPE - 1).astype(np.uint8)
    span = 1
    for s in range(ESCAPE - 2, -1, -1):
        step = int(COUNTS[s]) - span
        widest = np.maximum(widest[:, :-step], widest[:, step:])
        span += step
        fits = widest[:, :BLOCK] <= WIDTHS[s]
        best[:, : fits.shape[1]][fits] = s
    sizes = np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    at, open_blocks, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(open_blocks):
        where = at[open_blocks]
        taken.append((open_blocks, where, best[open_blocks, where]))
        at[open_blocks] = where + COUNTS[taken[-1][2]]
        open_blocks = open_blocks[at[open_blocks] < sizes[open_blocks]]
    block, where, selector = (np.concatenate(x) for x in zip(*taken))
    order = np.argsort(block * BLOCK + where)
    block, where, selector = block[order], where[order], selector[order]
    words = selector.astype(np.uint64) << _SHIFT
    first = block * room + where
    flat = table.reshape(-1)
    for s in range(ESCAPE):
        rows = np.flatnonzero(selector == s)
        for k in range(int(COUNTS[s]) if len(rows) else 0):
            words[rows] |= flat[first[rows] + k] << np.uint64(k * int(WIDTHS[s]))
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(block, np.arange(blocks)).astype(np.uint32), flat[first[escaped]]


def unpack(words: np.ndarray, block_starts: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The n ids that `pack` was given."""
    if not n:
        return np.empty(0, np.uint64)
    selector = (words >> _SHIFT).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    starts = ends - COUNTS[selector]
    of_word = np.searchsorted(block_starts, np.arange(len(words)), "right") - 1
    starts += of_word * BLOCK - starts[block_starts[of_word].astype(np.int64)]
    out = np.zeros(len(block_starts) * BLOCK + int(COUNTS[0]), np.uint64)
    for s in range(ESCAPE):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        limit = (of_word[rows] + 1) * BLOCK
        for k in range(int(COUNTS[s]) if len(rows) else 0):
            inside = starts[rows] + k < limit
            out[starts[rows[inside]] + k] = words[rows[inside]] >> np.uint64(k * int(WIDTHS[s])) & mask
    rows = np.flatnonzero(selector == ESCAPE)
    out[starts[rows]] = escapes[(words[rows] & _PAYLOAD).astype(np.int64)]
    return out[:n]
