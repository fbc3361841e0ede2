"""Token ids of whole texts from the ids of their distinct chunks.

Tokenizers never join symbols across certain places, such as before a space
after a letter. Texts are cut there, each distinct chunk is encoded once per
worker, and the ids of a text are put together from those of its chunks. A
chunk is found again by a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from civicledger.llm.text_batch import TextBytes, spread

#: Chunks that a worker remembers, about 40 bytes each; beyond that it starts anew.
REMEMBERED = 2_500_000
#: Ids that it remembers for them, 4 bytes each: chunks are long in texts without spaces.
REMEMBERED_IDS = 50_000_000


def cut_table(cut: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The rule as a table over pairs of neighbouring bytes: index 256 * left + right."""
    pair = np.arange(65536)
    return cut(pair >> 8, pair & 255)


def chunk_starts(text: TextBytes, table: np.ndarray, whole: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks start, and where each text's chunks begin among them. Texts in `whole` (a mask) stay in one piece."""
    if not len(text.data):
        return np.empty(0, np.int64), np.zeros(len(text) + 1, np.int64)
    pair = text.data[:-1].astype(np.uint16) << np.uint16(8)
    pair |= text.data[1:]
    begins = np.concatenate([[False], table[pair]])
    if whole is not None:
        for i in np.flatnonzero(whole):
            begins[text.offsets[i] : text.offsets[i + 1]] = False
    begins[text.offsets[:-1][np.diff(text.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, text.offsets)


def holds_any(text: TextBytes, patterns: Sequence[bytes]) -> np.ndarray:
    """Which texts hold any of these byte strings."""
    found = np.zeros(len(text), bool)
    data = text.data.tobytes()
    for pattern in patterns:
        at = data.find(pattern)
        while at >= 0:
            i = int(np.searchsorted(text.offsets, at, "right")) - 1
            found[i] |= at + len(pattern) <= text.offsets[i + 1]
            at = data.find(pattern, at + 1)
    return found


class ChunkMemo:
    """`encode` gives the ids of each of several chunks, none of which was asked for lately."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], most: int = REMEMBERED):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int32)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, text: TextBytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk, where its ids begin in self.ids and how many there are."""
        ends = np.append(starts[1:], len(text.data))
        hashes = text.hasher()(starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new_value = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]
        distinct, sample = ranked[new_value], order[new_value]
        if len(self.keys) + len(distinct) > max(self.most, len(distinct)) or len(self.ids) > REMEMBERED_IDS:
            self.forget()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == distinct
        if not known.all():
            new = np.flatnonzero(~known)
            data = text.data.tobytes()
            found = self.encode([data[s:e] for s, e in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)])
            count = np.fromiter(map(len, found), np.int32, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum()))
            first = len(self.ids) + np.cumsum(count, dtype=np.int64) - count
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.first, self.count = np.insert(self.first, at[new], first), np.insert(self.count, at[new], count)
            self.ids = np.concatenate([self.ids, flat])
            at = np.searchsorted(self.keys, distinct)
        entry = np.empty(len(hashes), np.int64)
        entry[order] = at[np.cumsum(new_value) - 1]
        return self.first[entry], self.count[entry]

    def token_ids(self, text: TextBytes, starts: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        first, count = self.look_up(text, starts)
        ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        return self.ids[spread(first, count)], ends[of_text]
