"""Bounded training samples and one-task training, for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicledger.llm.ordering import shuffle_key


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a held-out fold, by the CRC-32 of its id as text. A null id never does."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample_by_class(rows: DataFrame, label: str, per_class: int, seed: int = 7) -> DataFrame:
    """About `per_class` rows of each class (all, if it has fewer), chosen by a seeded hash; null is no class."""
    rows = rows.where(F.col(f"`{label}`").isNotNull())
    sizes = rows.groupBy(F.col(f"`{label}`").alias("_class")).count()
    chance = (F.pmod(shuffle_key(rows, seed), F.lit(1 << 30)) / float(1 << 30)).alias("_chance")
    picked = rows.select("*", chance).join(F.broadcast(sizes), F.col(f"`{label}`") == F.col("_class"))  # one row per class
    return picked.where(F.col("_chance") * F.col("count") < per_class).drop("_class", "count")


def train_once(sample: DataFrame, text: str, label: str, fit: Callable[[pa.Array, list], bytes]) -> bytes:
    """Run `fit` on all texts and labels of a bounded sample, in one task, and return the model it makes.

    Rows come in the order of their chance, so every run fits the same model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("chance", pa.float64()), ("text", pa.string()), ("label", pa.string())])
        table = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, schema=schema) for b in batches], schema)
        table = table.sort_by([("chance", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([fit(texts, table["label"].to_pylist())], pa.binary())], names=["model"])

    picked = sample.select(F.col("_chance").alias("chance"), F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{label}`").cast("string").alias("label"))
    row = picked.repartition(1).mapInArrow(run, "model binary").first()
    return bytes(row[0]) if row else fit(pa.array([], pa.string()), [])  # Spark starts no task for an empty sample


def calibration_rows(n: int, fifth: int = 4) -> np.ndarray:
    """Every fifth row of a sample is kept from training, to calibrate scores."""
    return np.arange(n) % 5 == fifth
