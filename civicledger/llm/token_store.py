"""Write the token ids of a corpus as packed binary blocks, and read them back.

Documents are sorted by id over all tasks, so the blocks of a store follow one
another like one long array of ids. A row of the store holds the ids of a run
of documents, packed with `simple8b`, and the number of ids before them in its
partition; one small table of partition totals gives every document's place in
the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.llm import simple8b
from civicledger.llm.chunk_memo import ChunkMemo, chunk_starts, holds_any
from civicledger.llm.text_batch import TextBytes, slices
from civicledger.llm.token_counts import cuts

STORE = (
    "part int, ids_before long, doc_ids array<long>, n_tokens array<int>, "
    "words binary, block_starts binary, escapes binary"
)
TOKENS = "part int, doc_id long, place long, n_tokens long, ids binary"


class LibraryEncoder:
    """Ids of whole texts by a tokenizers file whose words end at white space and between
    ASCII letters and other ASCII characters. Distinct chunks go to the library once per worker."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        self.library = Tokenizer.from_str(tokenizer.decode())
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [t.content.encode() for t in self.library.get_added_tokens_decoder().values()]
        self.cuts = cuts()
        self.memo = ChunkMemo(self._encode)

    def _encode(self, chunks: list[bytes]) -> list[list[int]]:
        found = self.library.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)
        return [e.ids for e in found]

    def encode(self, text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin."""
        return self.memo.token_ids(text, *chunk_starts(text, self.cuts, holds_any(text, self.special)))


_encoders: dict[str, LibraryEncoder] = {}


def encoder_of(tokenizer: bytes) -> LibraryEncoder:
    """One encoder per worker and tokenizer, so that chunks stay known between tasks."""
    key = hashlib.sha256(tokenizer).hexdigest()
    if key not in _encoders:
        _encoders[key] = LibraryEncoder(tokenizer)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text, each followed by `end_id`, in ascending order of doc_id.

    A null text counts as empty and gets the end id alone. A null doc_id comes
    first; rows with the same doc_id are ordered by their text. Other columns
    are ignored. `path` must be new and reachable from every executor. For
    tokenizers that split words at white space and between ASCII letters and
    other ASCII characters, without white space in their tokens.
    """
    with open(tokenizer_file, "rb") as f:
        tokenizer = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = encoder_of(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows, texts in slices(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                words, starts, escapes = simple8b.pack(ids)
                row = {
                    "part": part,
                    "ids_before": before,
                    "doc_ids": batch.column(0)[rows].to_pylist(),
                    "n_tokens": np.diff(offsets) + 1,
                    "words": words.tobytes(),
                    "block_starts": starts.tobytes(),
                    "escapes": escapes.tobytes(),
                }
                before += len(ids)
                if len(texts):
                    yield pa.RecordBatch.from_pylist([row], SCHEMA)

    (
        docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, STORE)
        .write.parquet(path)
    )


SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("ids_before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("words", pa.binary()),
        ("block_starts", pa.binary()),
        ("escapes", pa.binary()),
    ]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store: doc_id, start (ids of all documents before it), n_tokens and ids,
    as little-endian unsigned 32-bit integers."""
    store = spark.read.schema(STORE).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                packed = (np.frombuffer(row[c], kind) for c, kind in (("words", np.uint64), ("block_starts", np.uint32), ("escapes", np.uint64)))
                ids = simple8b.unpack(*packed, int(ends[-1])).astype("<u4")
                at = np.concatenate([[0], ends]) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(counts), row["part"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["ids_before"] + ends - counts),
                        pa.array(counts),
                        pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids)]),
                    ],
                    names=["part", "doc_id", "place", "n_tokens", "ids"],
                )

    sizes = store.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition of the store
    begins = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    return (
        store.mapInArrow(run, TOKENS)
        .join(F.broadcast(begins), "part")
        .select("doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids")
    )
