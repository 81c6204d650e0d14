"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of the transformed statistics. Its covariance
is shrunk towards its diagonal and towards a common variance, so it can always be
inverted. A score is the difference of the two log densities, from Mahalanobis
distances by the classes' Cholesky factors, turned into a probability.

The fit needs only counts, sums and products of the statistics, which are summed
over all labelled rows in Spark; the model itself is a few small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quoteloom.llm.text_arrays import Texts, range_hashes, run_hashes
from quoteloom.llm.text_features import byte_shares, clear_labels, row_sums, with_features
from quoteloom.session import stage

LOWER, UPPER, DIGITS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
SENTENCE, SYMBOLS, BREAKS = b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n"


def _distinct_share(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of distinct items in each run of ``keys``; 1 for an empty run."""
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((row << np.uint64(44)) | (keys >> np.uint64(20)))
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    n = np.diff(offsets)
    found = np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=len(n))
    return np.where(n > 0, found / np.maximum(n, 1), 1.0)


def quality_statistics(column: pa.Array) -> np.ndarray:
    """Transformed statistics of each text: sizes by logarithm, shares by square root."""
    texts = Texts.of(column)
    words = texts.words()
    hashes = range_hashes(texts.prefix_hashes(), words.starts, words.ends)
    shingles, rows = run_hashes(hashes, words.row_offsets, 3)
    n_words = np.diff(words.row_offsets)
    n_bytes = np.diff(texts.offsets)
    lengths = (words.ends - words.starts).astype(np.float64)
    mean = row_sums(lengths, words.row_offsets) / np.maximum(n_words, 1)
    spread = row_sums(lengths ** 2, words.row_offsets) / np.maximum(n_words, 1) - mean ** 2
    shares = byte_shares(texts, LOWER, UPPER, DIGITS, SENTENCE, SYMBOLS, BREAKS)
    return np.column_stack([
        np.log1p(n_words), np.log1p(n_bytes), np.log1p(mean), np.log1p(np.maximum(spread, 0)), np.sqrt(shares),
        _distinct_share(hashes, words.row_offsets), _distinct_share(shingles, rows)])


@dataclass
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-density constants of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]
    temperature: float

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1,
            temperature: float = 4.0) -> QuadraticDiscriminant:
        """From each class's row count, sum of the statistics and sum of their outer products.

        ``shrinkage`` is the weight of the diagonal, and a tenth of it that of the
        pooled mean variance. ``temperature`` divides the log-density difference,
        since statistics of one text are not independent.
        """
        if not counts.all():
            raise ValueError("labelled documents of both classes are needed")
        means = [s / n for s, n in zip(sums, counts)]
        raw = [p / n - np.outer(m, m) for p, n, m in zip(products, counts, means)]
        pooled = sum(c.trace() * n for c, n in zip(raw, counts)) / counts.sum() / len(sums[0])
        factors, constants = [], []
        for covariance, n in zip(raw, counts):
            shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
            shrunk = (1 - shrinkage / 10) * shrunk + (shrinkage / 10 * pooled + 1e-9) * np.eye(len(shrunk))
            lower = np.linalg.cholesky(shrunk)
            factors.append(np.linalg.inv(lower))
            constants.append(float(np.log(n / counts.sum()) - np.log(np.diag(lower)).sum()))
        return cls(means, factors, constants, temperature)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - ((statistics - m) @ f.T * ((statistics - m) @ f.T)).sum(axis=1) / 2
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / self.temperature, -500, 500)))


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit to every row of ``statistics`` (``doc_id``, ``features``) with a clear label (``doc_id``, ``label``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = pc.list_flatten(batch["features"]).to_numpy().reshape(len(batch), -1)
            y = batch["label"].to_numpy()
            x = np.column_stack([np.ones(len(x)), x])
            both = np.stack([x[y == k].T @ x[y == k] for k in (0, 1)])
            total = both if total is None else total + both
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    # one small matrix per class and task
    parts = statistics.join(labels, "doc_id").select("features", "label").mapInArrow(run, "sums array<double>")
    sums = np.array([row.sums for row in parts.toLocalIterator()])
    if not len(sums):
        raise ValueError("there are no labelled documents")
    width = round((sums.shape[1] / 2) ** 0.5)
    total = sums.sum(axis=0).reshape(2, width, width)
    return QuadraticDiscriminant.fit(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better), ``predicted`` (0 or 1) of every row of ``docs``.

    ``docs``: ``doc_id``, ``text``. ``labels``: ``doc_id``, ``quality``; labels are
    learnt only from rows where ``learn_from``, a condition on ``doc_id``, holds.
    NULL texts are scored as empty ones.
    """
    statistics = stage(with_features(docs, quality_statistics), "quality-statistics", cache=False)
    model = fit_quality(statistics, clear_labels(labels.where(learn_from), "quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            score = model.scores(pc.list_flatten(batch["features"]).to_numpy().reshape(len(batch), -1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return statistics.mapInArrow(run, "doc_id long, score double, predicted int")
