"""Dense statistics of whole texts, and labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text_arrays import Texts, slices


def byte_shares(texts: Texts, *classes: bytes) -> np.ndarray:
    """Share of each text's bytes that fall in each class of bytes (texts x classes)."""
    sizes = np.maximum(np.diff(texts.offsets), 1)
    out = np.empty((len(texts), len(classes)))
    for k, members in enumerate(classes):
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        out[:, k] = row_sums(table[texts.data], texts.offsets) / sizes
    return out


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; empty runs give 0."""
    sums = np.zeros(len(offsets) - 1)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        kind = np.int64 if values.dtype.kind in "bui" else np.float64
        sums[some] = np.add.reduceat(values, offsets[:-1][some], dtype=kind)
    return sums


def with_features(docs: DataFrame, features: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``features`` (array of double) of every row of ``docs`` (``doc_id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = features(pc.fill_null(part["text"], ""))
                offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                    ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def clear_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id``, ``label`` (0 or 1): one row per labelled document.

    Documents without a label, or with both, are left out.
    """
    label = F.col(column).cast("int")
    return (labels.where(label.isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min(label).alias("label"), F.max(label).alias("top"))
            .where("label = top").select("doc_id", "label"))
