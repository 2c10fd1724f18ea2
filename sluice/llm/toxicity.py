"""Score texts for toxicity with a linear classifier on character n-grams.

A text's features are its hashed n-grams, each with the logarithm of one more
than its count.  Their naive Bayes log-count ratios over labelled texts scale
the features of a logistic regression (NB-SVM), so that n-grams typical of one
class carry weight from the start and the regression only corrects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import COUNT_PARTS, add_columns, labelled_sample, mix64, packed_counts, pieces, saved, summed_counts
from sluice.session import ship_package

LENGTHS = (3, 4, 5)
BUCKET_BITS = 18
#: Most labelled texts that a model is trained on.
TRAINING_ROWS = 8_000
#: n-grams that the regression weighs, those that tell the classes apart best.
FEATURES = 512
PENALTY = 1.0


def _buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket and the text number of every n-gram of ``texts``."""
    lowered = [(text or "").lower() for text in texts]
    # A zero on either side marks the ends of a text.
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    hashed = codes
    for n in range(2, max(LENGTHS) + 1):
        hashed = hashed[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        if n in LENGTHS:
            at = np.arange(len(hashed))
            yield (mix64(hashed) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.minimum(np.searchsorted(ends, at, "right"), len(texts) - 1)


@dataclass
class Model:
    """``weights`` by bucket (zero for unused n-grams) and the ``bias``."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        used = self.weights != 0
        total = np.full(len(texts), self.bias)
        found = [(row[hit], bucket[hit]) for bucket, row in _buckets(texts) for hit in [used[bucket]]]
        present, count = np.unique(np.concatenate([row * len(used) + bucket for row, bucket in found]), return_counts=True)
        np.add.at(total, present // len(used), self.weights[present % len(used)] * np.log1p(count))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _regression(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a squared penalty, by Newton's method; the last column, of ones, carries the free bias."""
    weights, ridge = np.zeros(x.shape[1], x.dtype), np.full(x.shape[1], PENALTY, x.dtype)
    ridge[-1] = 1e-6
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-5)
        step = np.linalg.solve((x.T * curve) @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights[:-1], float(weights[-1])


def trained(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> Model:
    """Train on at most ``rows`` labelled texts (``labels``: ``doc_id, toxic``) that are not held out.

    The naive Bayes ratios use all n-grams; the ``features`` that tell the
    classes apart best get weights, so more of them make a larger and slower
    model.  Counting runs in Spark; the driver sees the counts and one number
    per text and chosen n-gram.  Without labels of both classes every text scores the
    share of toxic labels, or 0 without any.
    """
    ship_package(docs.sparkSession)
    sample = saved(labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")), rows), "toxicity-sample")
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, size), np.int32), np.zeros(2, np.int64)
        for piece in pieces(batches):
            toxic = np.array(piece.column("label").to_pylist()) > 0
            texts += np.bincount(toxic.astype(int), minlength=2)
            # A bucket counts once per text, even if n-grams of several lengths share it.
            present = np.unique(np.concatenate([row * size + bucket for bucket, row in _buckets(piece.column("text").to_pylist())]))
            for label in (0, 1):
                counts[label] += np.bincount(present[toxic[present // size] == label] % size, minlength=size).astype(np.int32)
        if texts.any():
            yield packed_counts([texts, *np.split(counts.ravel(), COUNT_PARTS)])

    summed = summed_counts(sample.coalesce(16), count)
    texts = summed.pop(0, np.zeros(2)).astype(float)
    if not texts.all():
        return Model(np.zeros(size), 30.0 if texts[1] else -30.0)
    counts = np.concatenate([summed[part] for part in sorted(summed)]).reshape(2, size).astype(float)
    ratio = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    # How surely the classes differ: the gap of the shares in standard errors.
    shared = counts.sum(axis=0) / texts.sum()
    gap = counts[1] / texts[1] - counts[0] / texts[0]
    surely = np.abs(gap) / np.sqrt(shared * (1 - shared) * (1 / texts).sum() + 1e-9)
    chosen = np.sort(np.argsort(-surely, kind="stable")[:features])

    def chosen_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(size, -1)
        place[chosen] = np.arange(len(chosen))
        for piece in pieces(batches):
            found = np.zeros((piece.num_rows, len(chosen)), np.int64)
            for bucket, row in _buckets(piece.column("text").to_pylist()):
                hit = place[bucket] >= 0
                np.add.at(found, (row[hit], place[bucket[hit]]), 1)
            rows = [r.tobytes() for r in np.log1p(found, dtype=np.float32)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), pa.array(rows, pa.binary())], ["doc_id", "label", "found"])

    known = sample.mapInArrow(chosen_counts, "doc_id bigint, label int, found binary").orderBy("doc_id").collect()
    scale = ratio[chosen]
    toxic = np.array([r["label"] > 0 for r in known], np.float32)
    x = np.ones((len(known), len(chosen) + 1), np.float32)
    for row, r in zip(x, known):
        row[:-1] = np.frombuffer(r["found"], np.float32) * scale.astype(np.float32)
    del known  # as large as x
    fitted, bias = _regression(x, toxic)
    weights = np.zeros(size)
    weights[chosen] = fitted * scale
    return Model(weights, bias)


def scored(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    Only the text decides.  Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def score(piece: pa.RecordBatch) -> list[pa.Array]:
            scores = shared.value.scores(piece.column("text").to_pylist())
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return score

    return add_columns(docs, start, "score double, predicted int", list(keep))
