"""Whole text columns as numpy arrays: bytes, word bounds and 64-bit hashes.

The operators that run inside Arrow tasks read a text column as one byte array
with offsets, so splitting and hashing are a few array passes, not a loop over
rows or words. Slices of bounded size keep a task's memory flat however long
the texts are (one text is never cut).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

#: True for the ASCII white space bytes: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(which: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base (``up``) or of its inverse (``down``), modulo 2^64."""
    if len(_powers[which]) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers as numbers in (0, 1)."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


@dataclass
class Texts:
    """A text column: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of row ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list) -> Texts:
        """Rows of an Arrow string column, or of a list; NULL counts as empty."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_string())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        if not len(column) or offsets is None:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
        offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def prefix_hashes(self) -> np.ndarray:
        """Running polynomial hash: any byte range's hash follows from two entries."""
        n = len(self.data)
        out = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table("up", n), out=out[1:])
        return out

    def words(self) -> Words:
        """The runs of bytes between ASCII white space, row by row."""
        data, offsets = self.data, self.offsets
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(IS_SPACE[data], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = ~inside
        ends[1:] &= inside[:-1]
        ends[0] = False
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word ends with its row
        begins[cuts] |= inside[cuts]
        ends[cuts] |= inside[cuts - 1]
        starts = np.flatnonzero(begins)
        return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


@dataclass
class Words:
    """Byte bounds of words; those of row ``i`` are ``row_offsets[i]`` up to ``row_offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    sums = prefix[ends] - prefix[starts]
    sums *= _power_table("down", len(prefix))[starts]
    return mix64(sums)


def run_hashes(hashes: np.ndarray, row_offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive items of each row, and the rows' offsets into them.

    A row with fewer items, but at least one, gives a single hash of all it has.
    """
    n = np.diff(row_offsets)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(row_offsets[:-1] - offsets[:-1], counts)
    left = np.repeat(np.minimum(n, width), counts)
    out = np.zeros(len(at), np.uint64)
    short = bool((left < width).any())
    for k in range(width):
        # a fixed odd multiplier after each item makes the order of the items count
        item = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))]
        if short:
            item = np.where(k < left, item, np.uint64(0))
        out = (out + item) * np.uint64(0xD6E8FEB86659FD93)
    return mix64(out), offsets


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose ``column`` holds about ``limit`` bytes, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(sizes)]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pre-tokens, and the rows' offsets into them.

    A pre-token is a run of white space with the word after it; a row's first
    word may have none. Joined in order, a row's pre-tokens are the row.
    """
    space = IS_SPACE[texts.data]
    first = np.zeros(len(space) + 1, bool)
    first[:-1] = space
    first[1:-1] &= ~space[:-1]
    first[texts.offsets[:-1]] = True
    starts = np.flatnonzero(first[:-1])
    return starts, np.searchsorted(starts, texts.offsets)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where one of each stands, and each key's place among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    new = np.flatnonzero(new)
    return keys[new], order[new], which


class Memo:
    """Keeps a value for each 64-bit key a task has met, so repeats cost one lookup.

    It forgets everything once it holds ``limit`` keys; callers compute what is
    missing, so this bounds memory and never changes a result.
    """

    def __init__(self, limit: int = 3_000_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key (sorted) is known, and the values of those that are."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, self.values[at[known]]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.values = keys[order], np.concatenate([self.values, values])[order]
