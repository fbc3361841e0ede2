"""Text quality from naive Bayes support vectors.

A text is the set of its n-grams: runs of bytes, and words that repeat the word
before them. Each n-gram is weighted by how much likelier it is in good texts
than in poor ones (the ratio of its log counts), texts are scaled to length one,
and a linear separator with hinge loss is fitted by dual coordinate descent.
Texts kept from training turn its margin into a probability.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.sampling import calibration_rows, sample_by_class, train_once
from civicledger.llm.text_batch import CODES, TextBytes, map_texts, slices, windows

SIZE = 3
BUCKETS = 1 << 16
#: Buckets after the hashed ones: the same word 2, 3, 4 and 6 times in a row.
RUNS = (2, 3, 4, 6)
#: Labelled texts of each class that the model is trained on, at most about.
TEXTS_PER_CLASS = 4000
COST = 1.0
EPOCHS = 15


def indicators(text: TextBytes) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as bucket numbers in ascending order."""
    bucket = (windows(CODES[text.data], SIZE) >> np.uint64(48)).astype(np.int32)
    starts, ends, of_text = text.words()
    words = text.hasher()(starts, ends)
    alike = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
    alike[of_text[:-1][np.diff(of_text) > 0]] = False
    held = np.zeros(BUCKETS + len(RUNS), bool)
    for i, (a, b) in enumerate(zip(text.offsets.tolist(), text.offsets[1:].tolist())):
        held[bucket[a : max(a, b - SIZE + 1)]] = True
        same = alike[of_text[i] : of_text[i + 1]]
        for k, run in enumerate(RUNS):
            if k and not held[BUCKETS + k - 1]:
                break
            sums = np.cumsum(np.concatenate([[0], same]))
            held[BUCKETS + k] = bool((sums[run - 1 :] - sums[: len(sums) - run + 1] == run - 1).any()) if len(sums) >= run else False
        found = np.flatnonzero(held)
        held[found] = False
        yield found


class QualityModel:
    """ratio and weight hold a number for each bucket; slope and shift turn margins into log odds."""

    def __init__(self, ratio: np.ndarray, weight: np.ndarray, bias: float, slope: float = 1.0, shift: float = 0.0):
        self.ratio, self.weight, self.bias, self.slope, self.shift = ratio, weight, bias, slope, shift
        self.table = np.stack([ratio * weight, ratio * ratio], 1)

    def margins(self, text: TextBytes) -> np.ndarray:
        sums = np.array([self.table[found].sum(0) for found in indicators(text)]).reshape(-1, 2)
        return sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1e-12)) + self.bias

    def scores(self, text: TextBytes) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(text) * self.slope + self.shift, -50, 50)))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, ratio=self.ratio, weight=self.weight, rest=[self.bias, self.slope, self.shift])
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> QualityModel:
        held = np.load(io.BytesIO(data))
        return cls(held["ratio"], held["weight"], *map(float, held["rest"]))


def fit(texts: pa.Array, labels: list[str]) -> bytes:
    """Train on four fifths of the texts and calibrate on the rest. Label 1 is good, any other poor.

    If the rest holds texts of one label only, scores are the plain logistic function of the margin."""
    good = np.array([label == "1" for label in labels], bool)
    features = [found for _, part in slices(texts) for found in indicators(part)] if len(texts) else []
    aside = calibration_rows(len(good))
    rows = np.flatnonzero(~aside)
    counts = np.ones((2, BUCKETS + len(RUNS)))
    for i in rows:
        counts[int(good[i])][features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weight, bias, share = np.zeros(len(ratio)), 0.0, np.zeros(len(good))
    scaled = [ratio[f] / max(np.linalg.norm(ratio[f]), 1e-6) for f in features]
    rng = np.random.default_rng(3)
    for _ in range(EPOCHS if 0 < good[rows].sum() < len(rows) else 0):
        for i in rng.permutation(rows):
            sign, x, f = (1.0 if good[i] else -1.0), scaled[i], features[i]
            slack = sign * (weight[f] @ x + bias) - 1
            new = min(max(share[i] - slack / (x @ x + 1), 0.0), COST)
            if new != share[i]:
                weight[f] += (new - share[i]) * sign * x
                bias += (new - share[i]) * sign
                share[i] = new
    model = QualityModel(ratio, weight, bias)
    held = np.flatnonzero(aside)
    if len(held) and 0 < good[held].sum() < len(held):
        margin = np.array([weight[features[i]] @ scaled[i] + bias for i in held])
        design = np.stack([margin, np.ones(len(held))], 1)
        # Slightly softened targets keep the fit finite when the classes are fully separated.
        target = np.where(good[held], (good[held].sum() + 1) / (good[held].sum() + 2), 1 / ((~good[held]).sum() + 2))
        at = np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-design @ at))
            curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-6 * np.eye(2)
            at -= np.clip(np.linalg.solve(curve, design.T @ (chance - target)), -2, 2)
        model.slope, model.shift = float(at[0]), float(at[1])
    return model.to_bytes()


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = TEXTS_PER_CLASS) -> bytes:
    """Learn from about `per_class` whole texts of each label (1 good, 0 poor).

    Labels are sampled first, so only the texts of the sample are moved. Null
    labels and labels without a document are left out.
    """
    sample = sample_by_class(labels.select(doc_id, label), label, per_class)
    return train_once(docs.select(doc_id, text).join(F.broadcast(sample), doc_id), text, label, fit)


def score_quality(docs: DataFrame, model: bytes, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Add score, from 0 to 1: how likely each whole text is a good one.

    A null or empty text has no n-grams and gets the score of the bias alone.
    Repeated rows are scored alike; an input column named score is left out.
    """
    return map_texts(docs, lambda part: {"score": _model_of(model).scores(part)}, "score double", text, carry)


_last: tuple[bytes, QualityModel] | None = None


def _model_of(data: bytes) -> QualityModel:
    global _last
    if _last is None or _last[0] != data:
        _last = data, QualityModel.from_bytes(data)
    return _last[1]
