"""Token files: the ids of a corpus in document order, stored as one wavelet matrix per shard.

A shard holds the ids of consecutive documents. Its matrix has one bit-plane per
bit of an id, highest first; below each plane the ids with a 0 bit come before
those with a 1 bit. With running bit counts beside the planes, one compressed
file answers which id stands at a position, how often an id occurs and where,
without decoding the shard. The shards are rows of a Parquet table, so they can
lie in any store that Spark writes, and a task that is lost is simply run again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteloom.llm.text_arrays import IS_SPACE, Memo, Texts, distinct, pieces, range_hashes, slices
from quoteloom.session import scratch_path

#: Bits between two entries of a plane's running count.
RANK_STEP = 4096

#: Pre-tokens that are encoded in one call.
LINE_WORDS = 256

SHARD_SCHEMA = """part int, shard int, doc_ids array<bigint>, ends array<bigint>, n_ids bigint,
                  planes array<binary>, zeros array<bigint>, ranks array<binary>"""

#: White space beyond ASCII. Texts that hold any are encoded whole.
WIDE_SPACE = "[\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


class WaveletMatrix:
    """Ids as bit-planes with rank support."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int], ranks: list[bytes]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @staticmethod
    def build(ids: np.ndarray) -> tuple[list[bytes], list[int], list[bytes]]:
        """Planes, number of 0 bits of each, and ones before every ``RANK_STEP`` bits."""
        planes, zeros, ranks = [], [], []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) != 0
            packed = np.packbits(ones)
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, max(len(packed), 1), RANK_STEP // 8),
                                     dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            low = ids[np.flatnonzero(~ones)]
            planes.append(packed.tobytes())
            zeros.append(len(low))
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            ids = np.concatenate([low, ids[np.flatnonzero(ones)]])
        return planes, zeros, ranks

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        """Number of 1 bits of a plane before each position."""
        plane, step = self.planes[level], RANK_STEP // 8
        out = np.empty(len(at), np.int64)
        for i, p in enumerate(at):
            byte, block = p // 8, p // RANK_STEP
            out[i] = (int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * step:byte]).sum(dtype=np.int64))
                      + (int(plane[byte] >> (8 - p % 8)).bit_count() if p % 8 else 0))
        return out

    def access(self, position: int) -> int:
        """The id at a position."""
        value, at = 0, position
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8] >> (7 - at % 8)) & 1
            before = int(self._ones_before(level, np.array([at]))[0])
            at = self.zeros[level] + before if bit else at - before
            value = value * 2 + bit
        return value

    def _range_of(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id within [start, end) stand below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        bounds = np.array([start, end])
        for level in range(len(self.planes)):
            before = self._ones_before(level, bounds)
            one = token >> (len(self.planes) - 1 - level) & 1
            bounds = self.zeros[level] + before if one else bounds - before
        return int(bounds[0]), int(bounds[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        low, high = self._range_of(token, start, self.n if end is None else end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """Every position of an id, ascending, found by walking the planes upwards."""
        at = np.arange(*self._range_of(token, 0, self.n))
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, bit: int, number: np.ndarray) -> np.ndarray:
        """Positions of the given 0 or 1 bits of a plane, numbered from 0; reads only the blocks that hold them."""
        before, step = self.ranks[level].astype(np.int64), RANK_STEP // 8
        if not bit:
            before = np.arange(len(before)) * RANK_STEP - before
        block = np.searchsorted(before, number, side="right") - 1
        out = np.empty(len(number), np.int64)
        for b in np.unique(block):
            bits = np.flatnonzero(np.unpackbits(self.planes[level][b * step:(b + 1) * step]) == bit)
            mine = block == b
            out[mine] = b * RANK_STEP + bits[number[mine] - before[b]]
        return out

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.n, kind)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            here = np.empty(self.n, kind)
            here[np.flatnonzero(~ones)] = below[:self.zeros[level]]
            here[np.flatnonzero(ones)] = below[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            below = here
        return below


class PieceEncoder:
    """Encodes texts by their distinct pre-tokens, each of them once per worker.

    For byte-level tokenizers that split texts before every run of white space:
    a text's ids are then its pre-tokens' ids in order.
    """

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.memo = Memo()
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tokenizer": None, "memo": Memo()}

    def _restart(self) -> None:
        if self.tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
            self.tokenizer = Tokenizer.from_str(self.json)
            added = self.tokenizer.get_added_tokens_decoder()
            vocabulary = self.tokenizer.get_vocab()
            #: Bytes that each id stands for. A byte-level piece is written with one character per byte.
            self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
            for piece, i in vocabulary.items():
                self.widths[i] = len(piece.encode()) if i in added else len(piece)
        self.memo.clear()
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        self.cuts = np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, words: list[bytes], alone: np.ndarray) -> np.ndarray:
        """Encode new pre-tokens; a value is a pre-token's place in ``cuts``, the bounds of their ids.

        Those not to be encoded ``alone`` are joined to lines, which saves most of the library's cost per call.
        """
        order = np.concatenate([np.flatnonzero(alone), np.flatnonzero(~alone)])
        single = int(alone.sum())
        ordered = [words[i] for i in order]
        lines = ordered[:single] + [b"".join(ordered[i:i + LINE_WORDS])
                                    for i in range(single, len(ordered), LINE_WORDS)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [line.decode() for line in lines], add_special_tokens=False)])
        # a pre-token ends with the id that ends at its last byte
        bounds, word_ends = np.cumsum(self.widths[ids]), np.cumsum([len(w) for w in ordered])
        ends = np.searchsorted(bounds, word_ends)
        if len(bounds) <= ends[-1] or (bounds[ends] != word_ends).any():
            raise ValueError("the tokenizer does not split texts before white space")
        values = np.empty(len(keys), np.int64)
        values[order] = len(self.cuts) - 1 + np.arange(len(order))
        self.cuts = np.concatenate([self.cuts, self.used + ends + 1])
        if self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat[:self.used], np.zeros(self.used + len(ids), np.uint32)])
        self.flat[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        self.memo.add(keys, values)
        return values

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, and the rows' offsets into them."""
        if self.tokenizer is None or len(self.memo.keys) > self.memo.limit:
            self._restart()
        texts = Texts.of(column)
        starts, rows = pieces(texts)
        whole = pc.fill_null(pc.match_substring_regex(column, WIDE_SPACE), False).to_numpy(zero_copy_only=False)
        if whole.any():
            keep = ~np.repeat(whole, np.diff(rows))
            keep[rows[:-1][whole]] = True  # such a text is never empty, so it has a first piece
            starts = starts[keep]
            rows = np.searchsorted(starts, texts.offsets)
        ends = np.append(starts[1:], len(texts.data))
        keys, first, which = distinct(range_hashes(texts.prefix_hashes(), starts, ends))
        values = np.zeros(len(keys), np.int64)
        known, values[known] = (found := self.memo.find(keys))[0], found[1]
        if not known.all():
            data, new = texts.data.tobytes(), first[~known]
            alone = ~IS_SPACE[texts.data[starts[new]]] | IS_SPACE[texts.data[ends[new] - 1]]
            if whole.any():
                alone |= np.repeat(whole, np.diff(rows))[new]
            values[~known] = self._learn(keys[~known], [data[a:b] for a, b in zip(starts[new], ends[new])], alone)
        values = values[which]
        begins = self.cuts[values]
        sizes = self.cuts[values + 1] - begins
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)], offsets[rows]


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int,
                      shard_ids: int = 1 << 20, order: Column | None = None) -> None:
    """Write the ids of every row of ``docs`` (``doc_id``, ``text``) to ``path``, ascending by ``order`` (``doc_id``).

    ``tokenizer_json``: the text of a byte-level BPE tokenizer file. Each
    document's ids are followed by ``end_id``. NULL texts are empty; a NULL
    ``doc_id`` comes first; rows with the same ``doc_id`` follow in the order of
    their texts' hashes. A shard ends after the document that brings it to
    ``shard_ids`` ids; documents are never cut.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(PieceEncoder(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = encoder.value, TaskContext.get().partitionId()
        shard, doc_ids, ends, ids, size = 0, [], [], [], 0

        def finished() -> pa.RecordBatch:
            planes, zeros, ranks = WaveletMatrix.build(np.concatenate(ids))
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "ends": ends, "n_ids": size,
                   "planes": planes, "zeros": zeros, "ranks": ranks}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                 ("ends", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
                 ("zeros", pa.list_(pa.int64())), ("ranks", pa.list_(pa.binary()))]))

        for batch in batches:
            for piece in slices(batch):
                flat, offsets = tokens.encode(piece["text"])
                # room for the end ids: each goes in behind its document
                flat = np.insert(flat, offsets[1:], end_id)
                flat = flat.astype(np.uint16) if flat.max() < 1 << 16 else flat
                offsets = offsets + np.arange(len(offsets))
                ids.append(flat)
                doc_ids += piece["doc_id"].to_pylist()
                ends += (offsets[1:] + size).tolist()
                size += len(flat)
                if size >= shard_ids:
                    yield finished()
                    shard, doc_ids, ends, ids, size = shard + 1, [], [], [], 0
        if doc_ids:
            yield finished()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text", (F.col("doc_id") if order is None else order).alias("place"), F.xxhash64("text").alias("tie"))
     .repartitionByRange(n, "place", "tie").sortWithinPartitions("place", "tie")
     .select("doc_id", "text").mapInArrow(run, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # two short running sums: over the parts, then over the shards of each part
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids_of_part"))
    before = F.sum("ids_of_part").over(Window.orderBy("part")) - F.col("ids_of_part")
    starts = (shards.select("part", "shard", "n_ids").join(parts.select("part", before.alias("base")), "part")
              .select("part", "shard", (F.col("base") - F.col("n_ids") + F.sum("n_ids").over(
                  Window.partitionBy("part").orderBy("shard"))).alias("base")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = WaveletMatrix(row["n_ids"], row["planes"], row["zeros"], row["ranks"]).ids().astype("<u4")
                ends = np.array(row["ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                     pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(begins), pa.array(ends - begins),
                     pa.array(sums, pa.int64())], ["doc_id", "part", "shard", "begin", "n_tokens", "ids_crc32"])

    documents = shards.mapInArrow(run, "doc_id long, part int, shard int, begin long, n_tokens long, ids_crc32 long")
    return (documents.join(starts, ["part", "shard"])
            .select("doc_id", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"))


def store_tokens(docs: DataFrame, tokenizer_json: str, end_id: int = 2, order: Column | None = None) -> DataFrame:
    """Write ``docs`` as token files in a fresh shared folder and list what the files hold."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_json, path, end_id, order=order)
    return read_token_files(docs.sparkSession, path)
