"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the set of its five-word shingles, each weighted ``1 + ln(count)``.
Every shingle sends arrivals of a Poisson process, at a rate equal to its weight,
to the registers of a signature; a register keeps the shingle that reaches it
first. Two documents agree in a register with the probability Jaccard similarity
of their weights as probability. A shingle stops once its next arrival is later
than all that the registers hold, so long documents cost about one arrival per
shingle.

Documents that agree in a band of registers are candidates. They are verified
by the exact Jaccard similarity of their sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.grouping import link_groups
from quoteloom.llm.text_arrays import Texts, mix64, range_hashes, run_hashes, slices, uniform
from quoteloom.session import stage

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 64, 5

#: Bits of a shingle's hash; the rest of 64 hold its row while shingles are sorted.
HASH_BITS = 44


def weighted_shingles(texts: Texts, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes (ascending per row), counts and row offsets.

    A text of fewer than ``words`` words is one shingle; one without words has none.
    """
    found = texts.words()
    hashes = range_hashes(texts.prefix_hashes(), found.starts, found.ends)
    shingles, rows = run_hashes(hashes, found.row_offsets, words)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(rows))
    keys = np.sort((row << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    rows = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), counts, rows


def weights_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def prob_minhash(shingles: np.ndarray, weights: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """Signatures (texts x registers) of weighted shingles; rows without shingles stay 0."""
    n = len(rows) - 1
    row = np.repeat(np.arange(n), np.diff(rows))
    earliest = np.full(n * registers, np.inf)
    signature = np.zeros(n * registers, np.uint64)
    state, time = mix64(shingles + np.uint64(1)), np.zeros(len(shingles))
    while len(row):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(uniform(state)) / weights
        slot = row * registers + (mix64(state) >> np.uint64(32)).astype(np.int64) % registers
        np.minimum.at(earliest, slot, time)
        won = np.flatnonzero(earliest[slot] == time)
        signature[slot[won]] = shingles[won]
        latest = earliest.reshape(n, registers).max(axis=1)
        on = np.flatnonzero(time < latest[row])
        row, state, time, weights, shingles = row[on], state[on], time[on], weights[on], shingles[on]
    return signature.reshape(n, registers)


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``key``, ``bands`` of every row of ``docs``.

    ``key`` is a 64-bit hash of the weighted shingles: documents with the same
    ones are copies, and one of them stands for all in the steps that follow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, counts, rows = weighted_shingles(Texts.of(part["text"]))
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64(
                    mix64(shingles + np.uint64(1)) + counts.astype(np.uint64)), dtype=np.uint64)])
                keys = mix64(sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)
                signature = prob_minhash(shingles, weights_of(counts), rows, BANDS * BAND_ROWS)
                bands = signature.reshape(len(keys), BANDS, BAND_ROWS)
                hashes = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(keys), axis=0)
                for k in range(BAND_ROWS):
                    hashes = mix64(hashes * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, k])
                offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(keys),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64).ravel()))],
                    ["doc_id", "text_hash", "key", "bands"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(run, "doc_id long, text_hash long, key long, bands array<long>"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``key``, ``members`` for ``docs`` (``key``, ``text``): the hashes of the distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, _, rows = weighted_shingles(Texts.of(part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)),
                                                           pa.array(shingles.view(np.int64)))],
                    ["key", "members"])

    return docs.select("key", "text").mapInArrow(run, "key long, members array<long>")


def groups_of(docs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``key``, ``root`` of the sketches that are linked to another one.

    ``sketches``: ``key``, ``text_hash`` and ``bands`` per row of ``docs``.
    """
    classes = stage(sketches.groupBy("key").agg(F.min_by(F.struct("text_hash", "bands"), "text_hash").alias("first"))
                    .select("key", "first.*"), "classes", cache=False)

    def sets_of(keys: DataFrame) -> DataFrame:
        wanted = classes.select("key", "text_hash").join(keys, "key")
        texts = docs.select("text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
        return shingle_sets(texts).dropDuplicates(["key"])

    return link_groups(classes.select(F.explode(F.array_distinct("bands")).alias("bucket"), "key"), sets_of, threshold)


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``group_id``, ``group_size`` of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Documents whose sets of shingles have a Jaccard similarity of ``threshold``
    or more are linked, and linked documents form a group, named by its least
    ``doc_id``. A document like no other is a group of one. Documents without
    words (NULL, empty, white space) are copies of each other.

    Two documents are compared if they share a band. With a weighted similarity
    of 0.62 or more they do so with a probability above 0.997. It is below the
    similarity of the sets where one text repeats passages more often: sets at
    0.82 whose common shingles are for a third 10 times as frequent in one text
    have 0.63.
    """
    sketches = stage(sketch(docs), "sketches", cache=False)
    groups = groups_of(docs, sketches, threshold)
    placed = sketches.select("doc_id", "key").join(groups, "key", "left").select(
        "doc_id", F.coalesce("root", "key").alias("root"))
    totals = placed.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return placed.join(totals, "root").select("doc_id", "group_id", "group_size")
