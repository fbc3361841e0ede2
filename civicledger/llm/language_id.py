"""Language identification with averaged subword embeddings.

Every run of a few bytes is hashed to a row of an embedding table. A text is the
mean of its rows, and a linear softmax over it gives a probability per language.
Both are trained together by stochastic gradient descent. On texts kept from
training, a temperature makes the probabilities honest, and a threshold is set
below which a prediction is rejected: encoded data, noise and languages that
weren't learned score lower than nearly all texts in a learned language.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicledger.llm.sampling import calibration_rows, sample_by_class, train_once
from civicledger.llm.text_batch import ASCII_LETTER, CODES, LOWER_CODES, TextBytes, map_texts, slices, windows

UNDETERMINED = "und"
SIZES = (3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 8
EPOCHS = 5
#: Texts of each language that the model is trained on, at most about.
TEXTS_PER_LANGUAGE = 1500
#: Share of right predictions that the rejection may cost, on the calibration texts.
REJECTED_RIGHT = 0.001
#: Small slices: each byte takes a row of DIMENSIONS numbers.
SLICE_BYTES = 1 << 20

#: Letters in lower case; every other ASCII character reads as a space.
_FOLDED = LOWER_CODES.copy()
_FOLDED[:128][~ASCII_LETTER[:128]] = CODES[0x20]


def subwords(text: TextBytes) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of the run of bytes that begins at each byte, and where each text's runs begin.
    A run over the end of a text has bucket BUCKETS, which stands for nothing."""
    codes = _FOLDED[text.data]
    out = []
    for size in SIZES:
        bucket = np.full(len(codes), BUCKETS, np.int32)
        found = windows(codes, size)
        bucket[: len(found)] = found >> np.uint64(48)
        for k in range(1, size):
            bucket[np.maximum(text.offsets[1:] - k, text.offsets[:-1])[np.diff(text.offsets) > 0]] = BUCKETS
        out.append((bucket, text.offsets))
    return out


class LanguageModel:
    def __init__(self, languages: list[str], embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray, sharpness: float = 1.0, threshold: float = 0.0):
        self.languages, self.embeddings, self.weights, self.bias = languages, embeddings, weights, bias
        self.sharpness, self.threshold = sharpness, threshold

    def logits(self, text: TextBytes) -> np.ndarray:
        """One row per text; a text without subwords has the bias alone."""
        text = text.padded(b" ", b" ")
        total, n = np.zeros((len(text), DIMENSIONS)), np.zeros(len(text))
        full = np.flatnonzero(np.diff(text.offsets) > 0)
        for bucket, offsets in subwords(text):
            if len(full):
                total[full] += np.add.reduceat(self.embeddings[bucket], offsets[full], axis=0)
                n[full] += np.add.reduceat(bucket != BUCKETS, offsets[full], dtype=np.int64)
        return total / np.maximum(n, 1)[:, None] @ self.weights + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = np.exp((logits - logits.max(1, keepdims=True)) * self.sharpness)
        return scaled / scaled.sum(1, keepdims=True)

    def calibrate(self, logits: np.ndarray, true: np.ndarray) -> None:
        """Set sharpness and threshold by texts that weren't learned, whose languages are `true`."""
        doubt = 1 / (len(true) + 2)  # without it, languages that are never confused would make every score 1

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            chance = np.log(self.probabilities(logits) + 1e-12)
            return -((1 - doubt) * chance[np.arange(len(true)), true] + doubt * chance.mean(1)).mean()

        self.sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
        chance = self.probabilities(logits)
        right = np.sort(chance.max(1)[chance.argmax(1) == true])
        self.threshold = float(right[int(REJECTED_RIGHT * len(right))]) if len(right) else 0.0

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, languages=np.array(self.languages, str), embeddings=self.embeddings, weights=self.weights, bias=self.bias, limits=[self.sharpness, self.threshold])
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LanguageModel:
        held = np.load(io.BytesIO(data))
        return cls(held["languages"].tolist(), held["embeddings"], held["weights"], held["bias"], *map(float, held["limits"]))


def _trained(bags: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: list[str], learned: np.ndarray) -> LanguageModel:
    """Train on the rows in `learned`. A bag holds the buckets of a text and their shares."""
    rng = np.random.default_rng(5)
    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    embeddings[BUCKETS] = 0
    model = LanguageModel(languages, embeddings, np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages)))
    steps, step = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(learned):
            bucket, share = bags[i]
            rate = 0.5 * (1 - step / steps)
            rows = embeddings[bucket]
            mean = share @ rows
            error = model.probabilities((mean @ model.weights + model.bias)[None])[0]
            error[truth[i]] -= 1
            embeddings[bucket] = rows - (rate * len(bucket) ** 0.5) * share[:, None] * (model.weights @ error).astype(np.float32)
            model.weights -= rate * np.outer(mean, error)
            model.bias -= 0.1 * rate * error
            step += 1
    return model


def fit(texts: pa.Array, labels: list[str]) -> bytes:
    """Train on four fifths of the texts and calibrate on the rest.

    If the rest is too small to show a share of REJECTED_RIGHT, models without
    the other fifths score these for the calibration too. That holds down to a
    single text; the fewer there are, the rougher the threshold."""
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    bags = []
    for _, part in slices(texts):
        part = part.padded(b" ", b" ")
        runs = subwords(part)
        for a, b in zip(part.offsets, part.offsets[1:]):
            found, count = np.unique(np.concatenate([bucket[a:b] for bucket, _ in runs]), return_counts=True)
            known = found < BUCKETS
            bags.append((found[known], (count[known] / max(count[known].sum(), 1)).astype(np.float32)))
    if not labels:
        return _trained(bags, truth, languages, np.arange(len(labels))).to_bytes()
    models, logits, true = [], [], np.empty(0, int)
    for fifth in (4, 3, 2, 1, 0):
        aside = calibration_rows(len(labels), fifth)
        models.append(_trained(bags, truth, languages, np.flatnonzero(~aside)))
        logits += [models[-1].logits(part) for _, part in slices(texts.filter(pa.array(aside)))]
        true = np.concatenate([true, truth[aside]])
        if len(true) * REJECTED_RIGHT >= 1:
            break
    models[0].calibrate(np.concatenate(logits), true)
    return models[0].to_bytes()


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> bytes:
    """Learn the languages named in `label` from about `per_language` whole texts of each. Null labels are left out."""
    return train_once(sample_by_class(labelled, label, per_language), text, label, fit)


def identify_language(docs: DataFrame, model: bytes, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Adds lang_pred, score (its probability) and lang_accepted, false where the
    score is below the model's threshold; a model of one language scores every
    text 1. A text that is null or holds no letter
    is `und` with score 0, not accepted; so is every text if the model has
    learned no language. Repeated rows are treated alike; an input column with
    the name of a new one is left out.
    """

    def compute(part: TextBytes) -> dict[str, np.ndarray | pa.Array]:
        known = _model_of(model)
        lettered = part.count(ASCII_LETTER) > 0
        for i in np.flatnonzero(~lettered & (np.diff(part.offsets) > 0)):
            lettered[i] = any(c.isalpha() for c in part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode())
        if not known.languages:
            lettered[:] = False
            best, score = np.zeros(len(part), int), np.zeros(len(part))
        else:
            chance = known.probabilities(known.logits(part)) if len(part) else np.zeros((0, len(known.languages)))
            best, score = chance.argmax(1), np.where(lettered, chance.max(1, initial=0), 0.0)
        names = np.array([*known.languages, UNDETERMINED], object)
        return {
            "lang_pred": pa.array(names[np.where(lettered, best, len(known.languages))], pa.string()),
            "score": score,
            "lang_accepted": lettered & (score >= known.threshold),
        }

    return map_texts(docs, compute, "lang_pred string, score double, lang_accepted boolean", text, carry, SLICE_BYTES)


_last: tuple[bytes, LanguageModel] | None = None


def _model_of(data: bytes) -> LanguageModel:
    global _last
    if _last is None or _last[0] != data:
        _last = data, LanguageModel.from_bytes(data)
    return _last[1]
