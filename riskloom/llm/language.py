"""Language of whole texts by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.samples import labelled_sample
from riskloom.llm.words import text_slices

#: Bytes of a window; shorter texts and last windows are filled up with spaces.
WINDOW = 256
UNKNOWN = "und"
_WIDTHS = (2, 3, 4)
_FILTERS = 16
_EMBEDDING = 8
_WINDOWS_AT_ONCE = 64


class ByteNetwork:
    """Byte embeddings, filters of several widths, their maxima over a window, and a softmax."""

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {"bytes": rng.normal(0, 0.5, (256, _EMBEDDING)),
                        "out": rng.normal(0, 0.1, (len(_WIDTHS) * _FILTERS, classes)), "bias": np.zeros(classes)}
        for width in _WIDTHS:
            self.weights[width] = rng.normal(0, (width * _EMBEDDING) ** -0.5, (width, _EMBEDDING, _FILTERS))

    def tables(self) -> dict[int, np.ndarray]:
        """What each byte adds at each place of a filter, so that a convolution is a sum of look-ups."""
        return {w: np.einsum("be,weo->wbo", self.weights["bytes"], self.weights[w]).astype(np.float32) for w in _WIDTHS}

    @staticmethod
    def activations(tables: dict[int, np.ndarray], windows: np.ndarray) -> list[np.ndarray]:
        """Filter values (window, place, filter) for each width."""
        out = []
        for width, table in tables.items():
            places = windows.shape[1] - width + 1
            total = table[0][windows[:, :places]]
            for i in range(1, width):
                total += table[i][windows[:, i:i + places]]
            out.append(total)
        return out

    def _softmax(self, hidden: np.ndarray) -> np.ndarray:
        values = hidden @ self.weights["out"] + self.weights["bias"]
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def predict(self, tables: dict[int, np.ndarray], windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        parts = []
        for first in range(0, len(windows), _WINDOWS_AT_ONCE):
            values = self.activations(tables, windows[first:first + _WINDOWS_AT_ONCE])
            parts.append(np.maximum(np.concatenate([v.max(axis=1) for v in values], axis=1), 0))
        return self._softmax(np.concatenate(parts))

    def fit(self, windows: np.ndarray, classes: np.ndarray, weight: np.ndarray, epochs: int = 8, seed: int = 0) -> None:
        """Minimise the weighted cross-entropy with Adam."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for batch in np.array_split(order, max(1, len(order) // 64)):
                step += 1
                for key, slope in self._slopes(windows[batch], classes[batch], weight[batch]).items():
                    first[key] += 0.1 * (slope - first[key])
                    second[key] += 0.001 * (slope * slope - second[key])
                    self.weights[key] -= 0.005 * (first[key] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[key] / (1 - 0.999 ** step)) + 1e-8)

    def _slopes(self, windows: np.ndarray, classes: np.ndarray, weight: np.ndarray) -> dict:
        values = self.activations(self.tables(), windows)
        places = [v.argmax(axis=1) for v in values]
        peaks = [np.take_along_axis(v, at[:, None], axis=1)[:, 0] for v, at in zip(values, places)]
        hidden = np.maximum(np.concatenate(peaks, axis=1), 0)
        error = self._softmax(hidden)
        error[np.arange(len(classes)), classes] -= 1
        error *= weight[:, None] / weight.sum()
        slopes = {"out": hidden.T @ error, "bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        for i, width in enumerate(_WIDTHS):
            own = back[:, i * _FILTERS:(i + 1) * _FILTERS]
            at = places[i][:, :, None] + np.arange(width)
            read = windows[np.arange(len(windows))[:, None, None], at]
            slopes[width] = np.einsum("nf,nfwe->wef", own, self.weights["bytes"][read])
            np.add.at(slopes["bytes"], read, np.einsum("nf,wef->nfwe", own, self.weights[width]))
        return slopes


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a slice, the row of each and how many bytes of text it holds."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    size = np.minimum(WINDOW, offsets[row + 1] - start)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < size[:, None]
    padded = np.append(data, np.uint8(32))
    return padded[np.where(inside, at, len(data))], row, size


def train(texts: list[str], labels: list[str], seed: int = 0) -> tuple[ByteNetwork, list[str]]:
    """Fit a network on whole windows and on short cuts, so that short texts are learned too."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    pieces, classes = [], []
    for text, label in zip(texts, labels):
        data = text.encode()
        for size in (WINDOW, WINDOW, int(rng.integers(12, 100))):
            start = int(rng.integers(0, max(1, len(data) - size + 1)))
            pieces.append(data[start:start + size].ljust(WINDOW))
            classes.append(names.index(label))
    windows = np.frombuffer(b"".join(pieces), dtype=np.uint8).reshape(-1, WINDOW)
    classes = np.array(classes)
    network = ByteNetwork(len(names), seed)
    network.fit(windows, classes, 1 / np.bincount(classes)[classes])
    return network, names


def identify_language(docs: DataFrame, learn_from: DataFrame, per_language: int = 1000) -> DataFrame:
    """Language of every text, learned from about ``per_language`` texts of each language.

    ``docs`` has doc_id and text, ``learn_from`` doc_id, text and lang; other columns are ignored
    and rows without text or language teach nothing.  Every byte of a text is read: its windows
    are classified one by one and their probabilities averaged by length.

    Returns doc_id, lang_pred and score (0 to 1), one row per input row.  A text that is null or
    has no letter gets ``und`` and score 0, as does every text if there is nothing to learn from.
    """
    texts, labels, _ = labelled_sample(learn_from, learn_from.where("text is not null").select(
        "doc_id", F.col("lang").alias("label")), per_language, 4000)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not texts:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, labels))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, names = shared.value
        tables, names = network.tables(), pa.array(names)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                windows, row, size = _windows(data, offsets)
                sums = np.add.reduceat(network.predict(tables, windows) * np.maximum(size, 1)[:, None],
                                       np.searchsorted(row, np.arange(end - first)))
                best = sums.argmax(axis=1)
                score = sums.max(axis=1) / sums.sum(axis=1)
                known = batch.column("has_letter").slice(first, end - first).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.where(known, names.take(pa.array(best)).to_numpy(zero_copy_only=False), UNKNOWN), pa.string()),
                     pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(predict, schema)
