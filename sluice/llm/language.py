"""Tell the language of texts with a convolutional network over bytes.

Filters of several widths slide over windows of fixed length.  Each filter
keeps its highest response in the window, and a softmax layer turns those into
probabilities; a text's probabilities are the mean over all its windows.  The
network is small enough for numpy: a filter's response is a sum of table
entries, and only the place of the highest response is trained.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import add_columns, labelled_sample, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Most labelled texts that a network is trained on, and windows taken from each.
TRAINING_ROWS = 3000
WINDOWS_EACH = 3
EPOCHS = 12
BATCH = 64
UNKNOWN = "und"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded, and the text number of each; ASCII letters in lower case."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < offsets[text + 1][:, None]
    return np.where(inside, FOLD[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8) if len(data) else np.zeros((0, WINDOW), np.uint8), text


@dataclass
class Network:
    """``filters[i][offset, byte]`` are the responses of all filters of a width; ``dense`` and ``bias`` the last layer."""

    labels: list[str]
    filters: list[np.ndarray] = field(default_factory=list)
    dense: np.ndarray | None = None
    bias: np.ndarray | None = None

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter, not below 0, and where it is."""
        best, places = [], []
        for table in self.filters:
            width = len(table)
            response = table[0].take(rows[:, : WINDOW - width + 1], axis=0)
            for offset in range(1, width):
                response += table[offset].take(rows[:, offset : WINDOW - width + 1 + offset], axis=0)
            places.append(response.argmax(axis=1) if self.training else None)
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0), places

    training = False

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _softmax(self.pooled(rows)[0] @ self.dense + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(rows: np.ndarray, target: np.ndarray, labels: list[str], seed: int = 0) -> Network:
    """Train by Adam on windows ``rows`` with label numbers ``target``; every label weighs the same."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    network = Network(labels, [draw(w, 256, FILTERS) for w in WIDTHS], draw(FILTERS * len(WIDTHS), len(labels)), np.zeros(len(labels), np.float32))
    network.training = True
    weight = len(target) / len(labels) / np.maximum(np.bincount(target, minlength=len(labels)), 1)
    parameters = [*network.filters, network.dense, network.bias]
    mean, square, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            x, y = rows[batch], target[batch]
            hidden, places = network.pooled(x)
            error = _softmax(hidden @ network.dense + network.bias)
            error[np.arange(len(y)), y] -= 1
            error *= (weight[y] / len(y))[:, None].astype(np.float32)
            back = (error @ network.dense.T) * (hidden > 0)
            gradients = []
            for k, (table, place) in enumerate(zip(network.filters, places)):
                gradient, own = np.zeros_like(table), back[:, k * FILTERS : (k + 1) * FILTERS]
                for offset in range(len(table)):
                    seen = np.take_along_axis(x, place + offset, axis=1)
                    np.add.at(gradient[offset], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(parameters, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    network.training = False
    return network


def trained(docs: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on the texts and ``lang`` of at most ``rows`` of the ``docs`` that are not held out.

    A few windows from all over each text are collected.  Without any labelled
    text the network has no labels and knows no language.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), rows)

    def start():
        def cut(piece: pa.RecordBatch) -> list[pa.Array]:
            found, text = windows(*text_buffer(piece.column("text")))
            counts = np.bincount(text, minlength=piece.num_rows)
            first = np.cumsum(counts) - counts
            chosen = [found[f + np.unique(np.linspace(0, n - 1, WINDOWS_EACH).astype(int))].tobytes() if n else b"" for f, n in zip(first, counts)]
            return [pa.array(chosen, pa.binary())]

        return cut

    known = [r for r in add_columns(sample, start, "windows binary", ["doc_id", "label"]).orderBy("doc_id").collect() if r["windows"]]
    labels = sorted({r["label"] for r in known})
    if not labels:
        return Network([])
    target = np.repeat([labels.index(r["label"]) for r in known], [len(r["windows"]) // WINDOW for r in known])
    return fit(np.frombuffer(b"".join(r["windows"] for r in known), np.uint8).reshape(-1, WINDOW), target, labels)


def with_language(docs: DataFrame, network: Network, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, its probability.

    The whole text counts.  Null texts and those without a letter are ``und``
    with score 0, and so is every text if the network has no labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start():
        def tell(piece: pa.RecordBatch) -> list[pa.Array]:
            model, texts = shared.value, piece.column("text").to_pylist()
            letters = np.array([any(map(str.isalpha, text or "")) for text in texts])
            if not model.labels:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
            rows, text = windows(*text_buffer(piece.column("text")))
            total = np.zeros((len(texts), len(model.labels)))
            length = (rows > 0).sum(axis=1)
            for first in range(0, len(rows), BATCH):
                part = slice(first, first + BATCH)
                np.add.at(total, text[part], model.probabilities(rows[part]) * length[part, None])
            best = total.argmax(axis=1)
            score = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-12)
            names = [model.labels[b] if known else UNKNOWN for b, known in zip(best, letters)]
            return [pa.array(names), pa.array(np.where(letters, score, 0.0))]

        return tell

    return add_columns(docs, start, "lang_pred string, score double", list(keep))
