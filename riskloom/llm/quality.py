"""Text quality learned from trusted good texts and unlabelled web text.

Unlabelled text is a mixture of good and bad.  With the share of good text known, the risk of
calling it bad follows from the mixture and the trusted texts; where the estimate of that part
falls below zero, which the true risk can't, training steps back (non-negative risk).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.samples import labelled_sample
from riskloom.llm.words import SPACED, Words, text_slices

_HIDDEN = 24


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: how frequent each byte is, and how long and how varied its words are."""
    rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    row_of_byte = np.repeat(np.arange(rows), np.diff(offsets))
    bytes_ = np.bincount(row_of_byte * 256 + data, minlength=rows * 256).reshape(rows, 256) / size[:, None]
    words = Words(data, offsets, SPACED, lower=False)
    row, count = words.rows(), np.maximum(np.diff(words.first), 1)
    length = (words.end - words.start).astype(float)

    def share(values: np.ndarray) -> np.ndarray:
        return np.bincount(row[:len(values)], weights=values, minlength=rows) / count

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((keys, of))
        keys, of = keys[order], of[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[new], minlength=rows) / count

    same = np.append(words.hash[1:] == words.hash[:-1], False) & (words.room() > 1)
    return np.column_stack([np.sqrt(bytes_), share(length) / 10, share(length > 12), share(same),
                            distinct(words.hash, row), np.log1p(count) / 10])


class QualityModel:
    """A network with one hidden layer on standardised features, and the scale of its output."""

    def __init__(self, features: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 0.01
        self.weights = [rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], _HIDDEN)), np.zeros(_HIDDEN),
                        rng.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(1)]
        self.slope, self.shift = 1.0, 0.0

    def _hidden(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.clip((features - self.mean) / self.spread, -8, 8)
        return inputs, np.tanh(inputs @ self.weights[0] + self.weights[1])

    def value(self, features: np.ndarray) -> np.ndarray:
        return self._hidden(features)[1] @ self.weights[2] + self.weights[3]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.value(features) + self.shift, -40, 40)))

    def _slopes(self, features: np.ndarray, by_value: np.ndarray) -> list[np.ndarray]:
        inputs, hidden = self._hidden(features)
        back = by_value[:, None] * self.weights[2] * (1 - hidden * hidden)
        return [inputs.T @ back, back.sum(axis=0), hidden.T @ by_value, by_value.sum(keepdims=True)]

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400) -> None:
        """Minimise prior * E_good[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_good[l(-)])."""
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        every = np.concatenate([good, unlabelled])
        n = len(good)
        for step in range(1, steps + 1):
            chance = 1 / (1 + np.exp(-np.clip(self.value(every), -40, 40)))
            bend = chance * (1 - chance)
            calling_bad = chance[n:].mean() - prior * chance[:n].mean()
            by_value = np.concatenate([-prior * bend[:n] / n, bend[n:] / len(unlabelled)])
            if calling_bad < 0:
                by_value[n:] *= -1
                by_value[:n] = prior * bend[:n] / n
            else:
                by_value[:n] *= 2
            for i, slope in enumerate(self._slopes(every, by_value)):
                slope = slope + 1e-4 * self.weights[i]
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope * slope - second[i])
                self.weights[i] -= 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> None:
        """Scale the output so that the score is the chance of a good text (logistic regression)."""
        value = self.value(features)
        inputs = np.column_stack([value, np.ones(len(value))])
        scale = np.array([1.0, 0.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ scale, -40, 40)))
            bend = weight * chance * (1 - chance)
            slope = inputs.T @ (weight * (chance - good)) + 1e-3 * weight.sum() * scale * [1, 0] / len(value)
            curve = (inputs * bend[:, None]).T @ inputs + 1e-6 * weight.sum() * np.eye(2)
            scale = scale - np.linalg.solve(curve, slope)
        self.slope, self.shift = max(float(scale[0]), 0.0), float(scale[1])


def _features(texts: list[str]) -> np.ndarray:
    return np.concatenate([text_features(data, offsets) for _, _, data, offsets in text_slices(pa.array(texts, pa.string()))])


def _unmarked(texts: list[str], marks: list[int], totals: dict[int, int]) -> list[str]:
    """Labelled texts in their true shares, to stand for a mixture without labels."""
    count, taken, mixture = Counter(marks), Counter(), []
    rate = min((count[mark] / totals[mark] for mark in count), default=0)
    for text, mark in zip(texts, marks):
        if taken[mark] < max(1, round(rate * totals[mark])):
            taken[mark] += 1
            mixture.append(text)
    return mixture


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame, per_label: int = 3000) -> DataFrame:
    """Chance that each whole text is of good quality.

    ``docs`` and ``learn_from`` have doc_id and text; ``labels`` has doc_id and label (1 good,
    0 not, null ignored).  The network learns from about ``per_label`` good texts and as many
    without a label; the share of good text among labelled rows is the prior.  Labelled rows of
    both kinds only set the scale of the score.

    Where every text has a label, labelled ones in their true shares take the place of those without.

    Returns doc_id and score (0 to 1), one row per input row; null counts as an empty text.  If
    there is no good text to learn from, every score is the prior, or 0.5 without labels.
    """
    texts, good, totals = labelled_sample(learn_from, labels, per_label, 20_000)
    unknown = learn_from.join(labels.where("label is not null"), "doc_id", "left_anti").select("doc_id", F.lit(-1).alias("label"))
    unlabelled, _, _ = labelled_sample(learn_from, unknown, per_label, 20_000)
    unlabelled = unlabelled or _unmarked(texts, good, totals)
    prior = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if not unlabelled or not any(good):
        return docs.select("doc_id", F.lit(float(prior)).alias("score"))
    features, marks = _features(texts), np.array(good)
    mixture = _features(unlabelled)
    model = QualityModel(np.concatenate([features[marks == 1], mixture]))
    model.fit(features[marks == 1], mixture, prior)
    if (marks == 0).any():
        count = np.bincount(marks, minlength=2)
        model.calibrate(features, marks, np.array([totals.get(0, 0) / count[0], totals[1] / count[1]])[marks])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first),
                     pa.array(shared.value.score(text_features(data, offsets)))], names=["doc_id", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(score, schema)
