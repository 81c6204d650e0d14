"""Document fingerprints: MinHash signatures over word shingles.

Every permutation is a universal hash ``a * x + b`` modulo 2^32 with an odd
``a``, applied to all shingles of a slice of texts at once. A signature keeps one
byte of each minimum; two signatures' share of equal bytes, less what chance
gives, estimates the Jaccard similarity of the shingle sets.

Similar documents are found by joining equal bands of the signatures in Spark
and verifying the pairs on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.near_duplicates import groups_of
from quoteloom.llm.text_arrays import Texts, mix64, range_hashes, run_hashes, slices
from quoteloom.session import stage

SHINGLE_WORDS = 5
PERMUTATIONS = 256
BAND_BYTES = 8


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20240229).integers(0, 1 << 32, (2, n), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def signatures(column: pa.Array, permutations: int = PERMUTATIONS, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``permutations`` bytes per text.

    A text of fewer than ``words`` words is a single shingle; one without words
    (NULL, empty or white space) has the signature of zeros.
    """
    texts = Texts.of(column)
    found = texts.words()
    hashes = range_hashes(texts.prefix_hashes(), found.starts, found.ends)
    shingles, rows = run_hashes(hashes, found.row_offsets, words)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(texts), permutations), np.uint8)
    some = np.flatnonzero(np.diff(rows))
    if len(some):
        begins, scratch = rows[:-1][some], np.empty_like(x)
        for k, (a, b) in enumerate(zip(*_permutations(permutations))):
            np.multiply(x, a, out=scratch)
            scratch += b
            least = np.minimum.reduceat(scratch, begins)
            least ^= least >> np.uint32(15)  # the byte kept depends on all bits
            least *= np.uint32(0x2C1B3C6D)
            out[some, k] = least >> np.uint32(24)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity (0 to 1) of two arrays of signatures, row by row."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def with_fingerprints(docs: DataFrame, columns: dict[str, str],
                      compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints, as lowercase hex.

    ``columns`` maps each text column of ``docs`` to the name of its
    fingerprint; ``compare`` names further columns for the likeness of two of
    them. All other columns are kept. Equal texts have equal fingerprints.
    """
    compare = compare or {}
    kept = [f for f in docs.schema.fields if f.name not in columns]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                found = {text: signatures(part[text]) for text in columns}
                out = [part[name] for name in names]
                for raw in found.values():
                    digits, width = raw.tobytes().hex(), 2 * PERMUTATIONS
                    out.append(pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()))
                out += [pa.array(likeness(found[a], found[b])) for a, b in compare.values()]
                yield pa.RecordBatch.from_arrays(out, [*names, *columns.values(), *compare])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{name}` string" for name in columns.values()]
                       + [f"`{name}` double" for name in compare])
    return docs.select(*names, *columns).mapInArrow(run, schema)


def group_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``group_id`` of every row of ``docs``: documents linked by Jaccard similarity share a group.

    Candidates agree in a band of ``BAND_BYTES`` bytes of their signatures; the
    similarity that links them is that of the shingle sets themselves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw = signatures(part["text"])
                bands = PERMUTATIONS // BAND_BYTES
                cut = np.ascontiguousarray(raw[:, :bands * BAND_BYTES]).reshape(-1, BAND_BYTES)
                texts = Texts(cut.ravel(), np.arange(len(cut) + 1) * BAND_BYTES)
                hashes = range_hashes(texts.prefix_hashes(), texts.offsets[:-1], texts.offsets[1:])
                hashes = mix64(hashes + np.tile(np.arange(bands, dtype=np.uint64), len(raw))).view(np.int64)
                offsets = pa.array(np.arange(len(raw) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], part["text_hash"],
                     pa.ListArray.from_arrays(offsets, pa.array(hashes))],
                    ["doc_id", "text_hash", "key", "bands"])

    hashed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    sketches = stage(hashed.mapInArrow(run, "doc_id long, text_hash long, key long, bands array<long>"),
                     "fingerprint-bands", cache=False)
    groups = groups_of(docs.withColumn("text", F.coalesce("text", F.lit(""))), sketches, threshold)
    placed = sketches.select("doc_id", "key").join(groups, "key", "left").select(
        "doc_id", F.coalesce("root", "key").alias("root"))
    return placed.join(placed.groupBy("root").agg(F.min("doc_id").alias("group_id")), "root").select("doc_id", "group_id")
