"""Exact token counts of whole texts and of their prefixes, for byte-level BPE.

For each prefix of a word, exactly one token can end its encoding: a token whose
predecessor, the last token of the prefix before it, stands unchanged beside it.
So the count of a prefix is the count at that token's start plus one, and one
pass over a word stores the count at every prefix. Added to the counts of the
words before, they give the count at every prefix of a text, which answers how
long a text is, where to cut it for a limit and what a budget buys, without
encoding anything again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.chunk_memo import ChunkMemo, chunk_starts, cut_table, holds_any
from civicledger.llm.text_batch import ASCII_LETTER, SPACE, TextBytes, map_texts, spread

#: How byte-level BPE splits a text into words before it looks for tokens.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Two words when their last letter is cut off.
CONTRACTIONS = {"'re", "'ve", "'ll"}
_BLANK = regex.compile(r"\s")
#: White space of more than one byte; a text with any of it is cut between words that the pattern finds.
WIDE_SPACE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def cuts() -> np.ndarray:
    """Places where the split into words always starts afresh: before white space
    that follows anything else, and between an ASCII letter and an ASCII character
    of another kind, but not after an apostrophe."""

    def rule(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ascii_pair = (left < 128) & (right < 128)
        to_space = SPACE[right] & ~SPACE[left]
        kind = ASCII_LETTER[left] != ASCII_LETTER[right]
        return to_space | ascii_pair & kind & ~SPACE[left] & ~SPACE[right] & (left != ord("'"))

    return cut_table(rule)


class PrefixCounter:
    """Counts tokens for the bytes of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE with its usual split into words, no added space and no normalization is covered")
        letter_of = _byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letter_of)}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {as_bytes(a + b): k for k, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.rank), default=1)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special_strings = [t.encode() for t in special]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.halves = {as_bytes(a + b): (as_bytes(a), as_bytes(b)) for a, b in merges}
        tokens = [*self.rank, *(bytes([b]) for b in range(256))]
        self.tails, self.heads = ({t: self._edge(t, side) for t in tokens} for side in (1, 0))
        self.cuts = cuts()
        self.memo = ChunkMemo(lambda chunks: self.counts([c.decode() for c in chunks]))

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The symbols at the last (side 1) or first (side 0) place of a token while it is merged
        together, from its single byte on, each with the rank of the merge that ends it."""
        chain, until = [(token, float("inf"))], 0.0
        while len(token) > 1:
            until, token = self.rank[token], self.halves[token][side]
            chain.append((token, until))
        return chain[::-1]

    def stand_side_by_side(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins the two tokens: at no time while both are merged
        together does the pair across their border come before the next merge inside.
        Of equal merges the leftmost comes first."""
        tail, head = self.tails[left], self.heads[right]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = tail[i], head[j]
            across = self.rank.get(a + b)
            if across is not None and across < a_end and across <= b_end:
                return False
            if a_end > b_end:
                j += 1
            elif a_end < float("inf"):
                i += 1
            else:
                return True

    def prefix_counts(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """For each word, the number of tokens of word[:0], word[:1], ... and the whole word.

        What a word shares with the one before it isn't computed again, so sorted words go fastest."""
        tokens, side_by_side = self.tails, self.stand_side_by_side
        previous, last, count = b"", [b""], [0]
        for word in words:
            same, most = 0, min(len(word), len(previous))
            while same < most and word[same] == previous[same]:
                same += 1
            del last[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end]
                    if token in tokens and (not start or side_by_side(last[start], token)):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
            previous = word
            yield count

    def _parts(self, text: str) -> list[tuple[str, str]]:
        """The stretches between special strings, each with the special string after it; the last has none."""
        parts, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            parts.append((text[at : found.start()], found[0]))
            at = found.end()
        return [*parts, (text[at:], "")]

    def counts(self, texts: Sequence[str]) -> list[list[int]]:
        """The number of tokens of the first 1, 2, ... bytes of each text; special strings count as one token.

        Bytes that end inside a character have no meaning of their own."""
        split = [[(WORDS.findall(part), part, special) for part, special in self._parts(t)] for t in texts]
        every = [words for parts in split for words, _, _ in parts]
        ranked = sorted({w for words in every for w in words} | {run for words in every if len(words) > 1 for _, run in _blank_runs(words)})
        known = {w: count[1:] for w, count in zip(ranked, self.prefix_counts(w.encode() for w in ranked))}
        for word in CONTRACTIONS & known.keys():
            known[word][1] = 2
        return [known[parts[0][0][0]] if len(parts) == len(parts[0][0]) == 1 else self._joined(parts, known) for parts in split]

    def _joined(self, parts: list[tuple[list[str], str, str]], known: dict[str, list[int]]) -> list[int]:
        out, total = [], 0
        for words, part, special in parts:
            before, begin, ends = total, len(out), []
            for word in words:
                ends.append((len(out), total))
                out.extend([total + n for n in known[word]])
                total = out[-1]
            for i, run in _blank_runs(words):  # a prefix that ends with white space has all of it in one word
                at, earlier = ends[i]
                out[at + len(run.encode()) - 1] = earlier + known[run][-1]
            if special:
                for k in range(1, len(special)):  # a special string that is cut off is ordinary text
                    cut = self.counts([part + special[:k]])[0]
                    out.extend([before + cut[-1]] * (begin + len(cut) - len(out)))
                total += 1
                out.extend([total] * len(special[-1].encode()))
        return out

    def _word_starts(self, text: str) -> list[int]:
        """Bytes at which the text can be cut so that the pieces have the same tokens, and their prefixes too:
        between words, but not after white space nor close before a special string."""
        starts, at = [], 0
        for part, special in self._parts(text):
            begin, fresh = at, True
            for word in WORDS.findall(part):
                if fresh:
                    starts.append(at)
                at += len(word.encode())
                fresh = not _BLANK.match(word[-1])
            if special:
                while starts and starts[-1] > max(begin, at - len(part[-2:].encode())):
                    starts.pop()
                if at == begin:
                    starts.append(at)
                at += len(special.encode())
        return starts

    def at_prefixes(self, text: TextBytes) -> Prefixes:
        whole = holds_any(text, [*WIDE_SPACE, *self.special_strings])
        starts, _ = chunk_starts(text, self.cuts, whole)
        more = [text.offsets[i] + np.array(self._word_starts(text.data[text.offsets[i] : text.offsets[i + 1]].tobytes().decode())[1:], np.int64) for i in np.flatnonzero(whole)]
        starts = np.sort(np.concatenate([starts, *more]), kind="stable")
        first, size = self.memo.look_up(text, starts)
        return Prefixes(text, starts, self.memo.ids, first, size)


def _blank_runs(words: list[str]) -> list[tuple[int, str]]:
    """White space that is split before its last character because a word follows: the index of its first part, and all of it."""
    return [(i, left + right[0]) for i, (left, right) in enumerate(zip(words, words[1:])) if _BLANK.match(left[-1]) and _BLANK.match(right[0])]


class Prefixes:
    """Token counts at all prefixes of several texts, put together from those of their chunks."""

    def __init__(self, text: TextBytes, starts: np.ndarray, counts: np.ndarray, first: np.ndarray, size: np.ndarray):
        self.text, self.starts, self.counts, self.first, self.size = text, starts, counts, first, size
        self.of_text = np.searchsorted(starts, text.offsets)
        sums = np.concatenate([[0], np.cumsum(counts[first + size - 1], dtype=np.int64)])
        self.n_tokens = np.diff(sums[self.of_text])
        #: Tokens of the text before each chunk.
        self.before = sums[:-1] - np.repeat(sums[self.of_text[:-1]], np.diff(self.of_text))
        #: Whether a character ends with this byte.
        self.whole = np.append(text.data[1:] & 0xC0 != 0x80, True)[: len(text.data)]

    def longest(self, limit: int) -> np.ndarray:
        """Bytes of the longest prefix of each text with at most `limit` tokens."""
        fits = np.diff(self.text.offsets)
        for i in np.flatnonzero(self.n_tokens > limit):
            a, b = self.of_text[i], self.of_text[i + 1]
            last = a + max(int(np.searchsorted(self.before[a:b], limit, "right")) - 1, 0)
            start, first, size = self.starts[last], self.first[last], self.size[last]
            within = np.flatnonzero((self.counts[first : first + size] + self.before[last] <= limit) & self.whole[start : start + size])
            fits[i] = start - self.text.offsets[i] + (within[-1] + 1 if len(within) else 0)
        return fits

    def lists(self) -> tuple[pa.Array, pa.Array]:
        """For each text, the byte lengths of its prefixes of 1, 2, ... characters, and their token counts."""
        tokens = self.counts[spread(self.first, self.size)] + np.repeat(self.before, self.size)
        lengths = np.arange(1, len(self.text.data) + 1) - np.repeat(self.text.offsets[:-1], np.diff(self.text.offsets))
        at = pa.array(np.concatenate([[0], np.cumsum(self.whole)])[self.text.offsets], pa.int32())
        return pa.ListArray.from_arrays(at, pa.array(lengths[self.whole])), pa.ListArray.from_arrays(at, pa.array(tokens[self.whole]))


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


_counters: dict[str, PrefixCounter] = {}


def counter_of(tokenizer: bytes) -> PrefixCounter:
    """One counter per worker and tokenizer, so that words stay known between tasks."""
    key = hashlib.sha256(tokenizer).hexdigest()
    if key not in _counters:
        _counters[key] = PrefixCounter(tokenizer)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, text: str = "text", carry: Sequence[str] | None = None, with_prefixes: bool = False) -> DataFrame:
    """Count the tokens of every whole text.

    Adds n_bytes, n_tokens, over_limit (more than `limit` tokens) and fits_bytes:
    the length of the longest prefix of whole characters that has at most
    `limit` tokens when it is encoded by itself. With `with_prefixes`, also
    prefix_bytes and prefix_tokens, the byte length and token count of the
    prefix after every character, for `prefix_within`.
    A null text counts as empty: 0 bytes and tokens. Repeated rows count alike;
    an input column with the name of a new one is left out.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()

    def compute(part: TextBytes) -> dict[str, np.ndarray | pa.Array]:
        found = counter_of(tokenizer).at_prefixes(part)
        out = {"n_bytes": np.diff(part.offsets), "n_tokens": found.n_tokens, "over_limit": found.n_tokens > limit, "fits_bytes": found.longest(limit)}
        if with_prefixes:
            out["prefix_bytes"], out["prefix_tokens"] = found.lists()
        return out

    added = "n_bytes long, n_tokens long, over_limit boolean, fits_bytes long" + ", prefix_bytes array<long>, prefix_tokens array<long>" * with_prefixes
    return map_texts(docs, compute, added, text, carry)


def prefix_within(budget: Column | int) -> Column:
    """Byte length of the longest stored prefix with at most `budget` tokens, from the arrays of `count_tokens`."""
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    within = F.filter("prefix_bytes", lambda _, i: F.get("prefix_tokens", i) <= budget)  # a longer prefix can have fewer tokens
    return F.coalesce(F.array_max(within), F.lit(0))
