"""Whole-column text work in numpy, for functions that run inside Spark tasks.

Spark hands texts to Python in Arrow batches. `TextBytes` views such a batch as
one array of UTF-8 bytes with the place where each text begins, so words, lines
and n-grams of all texts are found, hashed and counted with a few array
operations and no loop over characters. `map_texts` applies such a computation
to a DataFrame.

Hashes have 64 bits and depend only on the bytes, so they agree between tasks.
Memory: a slice of texts needs about 60 times its size while it is worked on;
slices hold 1 MB, or one text if that is longer. Workers keep what they once
took, so larger slices would cost memory in all later tasks too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SLICE_BYTES = 1 << 20
#: Spans of this many bytes or more get a BLAKE2 hash: powers modulo 2^64 can't tell some long texts apart.
LONG_SPAN = 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit code for each byte, and the same with A-Z read as a-z.
CODES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = CODES.copy()
LOWER_CODES[0x41:0x5B] = CODES[0x61:0x7B]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= SLICE_BYTES + 1:
            _powers[base] = have
    return have[:n]


class TextBytes:
    """UTF-8 bytes of several texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> TextBytes:
        return next(slices(pa.array(texts, pa.string()), 1 << 62))[1]

    def take(self, rows: np.ndarray) -> TextBytes:
        """The texts of these rows, in this order."""
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return TextBytes(self.data[spread(self.offsets[rows], lengths)], offsets)

    def padded(self, before: bytes, after: bytes = b"") -> TextBytes:
        """The texts that aren't empty with these bytes around each."""
        full = np.flatnonzero(np.diff(self.offsets) > 0)
        at = np.concatenate([np.repeat(self.offsets[full], len(before)), np.repeat(self.offsets[full + 1], len(after))])
        what = np.concatenate([np.tile(np.frombuffer(before, np.uint8), len(full)), np.tile(np.frombuffer(after, np.uint8), len(full))])
        if after and len(full):  # at a place between two texts, the end of the first goes first
            order = np.lexsort((np.repeat([1, 0], [len(full) * len(before), len(full) * len(after)]), at))
            at, what = at[order], what[order]
        grown = np.zeros(len(self), np.int64)
        grown[full] = len(before) + len(after)
        return TextBytes(np.insert(self.data, at, what), self.offsets + np.concatenate([[0], np.cumsum(grown)]))

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes for which gap[byte] is false,
        and where each text's runs begin among them. No run goes over the end of a text."""
        n = len(self.data)
        if not n:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(self) + 1, np.int64)
        inside = ~gap[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
        return self.spans(SPACE)

    def hasher(self, codes: np.ndarray = CODES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function that gives a 64-bit hash of each span data[start:end]. With LOWER_CODES, A-Z reads as a-z."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[self.data] * powers(_BASE, n), out=sums[1:])
        inverse = powers(_BASE_INVERSE, n + 1)

        def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            found = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
            long = np.flatnonzero(ends - starts >= LONG_SPAN)
            if len(long):
                data = self.data.tobytes()
                data = data.lower() if codes is LOWER_CODES else data  # of bytes, that changes A-Z alone
                digests = (hashlib.blake2b(data[s:e], digest_size=8).digest() for s, e in zip(starts[long].tolist(), ends[long].tolist()))
                found[long] = np.frombuffer(b"".join(digests), np.uint64)
            return found

        return hashes

    def count(self, member: np.ndarray) -> np.ndarray:
        """How many bytes of each text have member[byte]."""
        return self.total(member[self.data])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of values given for each byte."""
        return segment_sums(values, self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values[offsets[i]:offsets[i + 1]] for each i, as 64-bit integers."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the runs that begin at starts and have these lengths, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` neighbours in an array of hashes; shorter by size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[slice, TextBytes]]:
    """Cut a column of texts into runs of rows of at most `most` bytes (or one row). Null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield slice(at, end), TextBytes(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end
    if not len(column):
        yield slice(0, 0), TextBytes(data[:0], np.zeros(1, np.int64))


def map_texts(
    docs: DataFrame,
    compute: Callable[[TextBytes], dict[str, np.ndarray | pa.Array]],
    added: str,
    text: str = "text",
    carry: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns that `compute` makes from whole texts.

    `added` names the new columns with their types, such as "score double".
    `carry` names the input columns to return, all by default. An input column
    with the name of a new one is left out. A null text is computed as an empty one.
    """
    new = _parse_datatype_string(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in taken]
    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("_whole_text"))
    kinds = [pa_type(f) for f in new.fields]
    names = [*kept, *(f.name for f in new.fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(part) for _, part in slices(batch.column(len(kept)), slice_bytes)]
            columns = [pa.concat_arrays([pa.array(p[f.name]).cast(kind) for p in parts]) for f, kind in zip(new.fields, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=names)

    schema = StructType([*(StructField(c, source.schema[i].dataType) for i, c in enumerate(kept)), *new.fields])
    return source.mapInArrow(run, schema)


def pa_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
