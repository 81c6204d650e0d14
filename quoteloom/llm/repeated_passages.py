"""Remove long passages that stand more than once in a corpus, found with suffix arrays.

A passage is any run of ``length`` bytes that starts at two places or more. To
bring the places of a passage together, every start is filed under an anchor: the
least hash of the short runs within its passage. Equal passages have the same
anchor at the same distance, so only starts whose anchor occurs again are sorted,
and each is sorted once. The text around them, a segment, is stored once however
many documents hold it.

A line that stands in many documents, each time with other text around it, gives
one anchor more segments than a task can sort. Their starts are then filed by a
hash of their whole passage instead, and two places of each passage are sorted.

A task sorts the starts of its segments in two stages. Suffixes smaller than
their successors are sorted directly; the rest follow by scanning the buckets of
first bytes in order, since each of them is one byte before a suffix that is
already in place. Neighbours with a common prefix of ``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text_arrays import Texts, range_hashes, slices
from quoteloom.session import stage

#: Bytes of the short runs that serve as anchors.
ANCHOR_BYTES = 32
#: Segment text that one suffix array holds, and the most that is sorted for one anchor.
SHARD_BYTES = 1 << 20


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[:len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_segments(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring starts with the same anchor.

    Returns each run's row, first start within the row, number of starts, anchor,
    a hash of the bytes that its passages cover, and whether the anchor stands in
    it more than once, as it does if the run repeats a passage by itself.
    """
    prefix = texts.prefix_hashes()
    n = max(len(texts.data) - ANCHOR_BYTES + 1, 0)
    short = range_hashes(prefix, np.arange(n), np.arange(n) + ANCHOR_BYTES)
    anchors = window_minima(short, length - ANCHOR_BYTES + 1)
    row_ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + length <= row_ends)
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    # the anchor goes on beyond a start that stands on it, so it stands elsewhere too
    twice = short[starts] == anchors
    twice[first + count - 1] = False
    twice = np.logical_or.reduceat(twice, first) if len(first) else twice
    content = range_hashes(prefix, begin, begin + count - 1 + length)
    return row[first], begin - texts.offsets[row[first]], count, anchors[first], content, twice


def _successors(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every position, whether its suffix is smaller than the next one; segments end before ``ends``."""
    n = len(data)
    change = np.ones(n, bool)  # where the next byte of the same segment differs, or the segment ends
    change[:-1] = data[1:] != data[:-1]
    change[ends - 1] = True
    smaller = np.zeros(n, bool)
    smaller[:-1] = data[:-1] < data[1:]
    smaller[ends - 1] = False
    at = np.flatnonzero(change)
    return np.repeat(smaller[at], np.diff(at, prepend=-1))


def sort_suffixes(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions in the order of their suffixes' first ``depth`` bytes.

    ``ends`` are the segments' ends; a suffix stops there. Suffixes that are equal
    so far are neighbours, in any order.
    """
    ascending = _successors(data, ends)
    last = np.zeros(len(data), bool)
    last[ends - 1] = True
    # a suffix that is not smaller than its successor is placed by it, so its successors are needed too,
    # up to the first that is sorted directly or ends its segment
    stops = np.flatnonzero(ascending | last)
    need = np.zeros(len(data) + 1, np.int64)
    np.add.at(need, wanted, 1)
    np.add.at(need, stops[np.searchsorted(stops, wanted)] + 1, -1)
    needed = np.cumsum(need[:-1]) > 0

    text = data.tobytes()
    limit = np.repeat(ends, np.diff(ends, prepend=0))
    direct = np.flatnonzero(needed & ascending)
    keys = [text[i:min(i + depth, e)] for i, e in zip(direct.tolist(), limit[direct].tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    starts = np.searchsorted(data[direct], np.arange(257))

    # waiting[c]: suffixes placed by their successors, in order, that begin with byte c
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_before(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[needed[before] & ~ascending[before] & ~last[before]]
        first = data[before]
        for c in np.unique(first):
            waiting[c].append(before[first == c])

    final = np.flatnonzero(last & needed)  # one byte long, so first of their buckets
    out = []
    for c in range(256):
        queue = [final[data[final] == c], *waiting[c]]
        waiting[c] = []
        while queue:
            found = np.concatenate(queue)
            out.append(found)
            place_before(found)
            queue, waiting[c] = waiting[c], []
        found = direct[starts[c]:starts[c + 1]]
        out.append(found)
        place_before(found)
    order = np.concatenate(out)
    chosen = np.zeros(len(data), bool)
    chosen[wanted] = True
    return order[chosen[order]]


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Common prefix, up to ``length`` bytes, of each position in ``order`` with the one before it.

    Every position has at least ``length`` bytes. Prefixes grow by halves as long as their hashes agree.
    """
    prefix = Texts(data, np.array([0, len(data)])).prefix_hashes()
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    step = 1 << (length.bit_length() - 1)
    while step:
        longer = shared + step
        fits = np.flatnonzero(longer <= length)
        x, y, n = a[fits] + shared[fits], b[fits] + shared[fits], step
        equal = range_hashes(prefix, x, x + n) == range_hashes(prefix, y, y + n)
        shared[fits[equal]] += step
        step >>= 1
    return np.concatenate([[0], shared])


def repeated_starts(segments: list[bytes], counts: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether each segment's first ``counts`` starts are repeated, one after the other.

    ``copies``: how many places hold the segment.
    """
    data = np.frombuffer(b"".join(segments), np.uint8)
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes)
    number = np.cumsum(counts) - counts
    wanted = np.arange(counts.sum()) + np.repeat(ends - sizes - number, counts)
    order = sort_suffixes(data, ends, wanted, length)
    same = common_prefixes(data, order, length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) - 1]] = True
    return repeated[wanted] | np.repeat(copies > 1, counts)


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def texts_of(docs: DataFrame, segments: DataFrame) -> DataFrame:
    """``text``, ``text_hash`` and the list of ``segments`` of every text that holds some."""
    wanted = segments.groupBy("text_hash").agg(F.collect_list(
        F.struct("anchor", "content", "n", "copies", "begin")).alias("segments"))
    return (docs.select("text", "text_hash").join(wanted, "text_hash").dropDuplicates(["text_hash"])
            .select("text", "text_hash", "segments"))


def passage_hashes(docs: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """``segments`` with one row for each start: ``i``, its number, and ``passage``, the hash of its ``length`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, found = Texts.of(part["text"]), part["segments"].flatten()
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part["segments"]).to_numpy())
                columns = {k: pc.struct_field(found, k) for k in ("anchor", "content", "n", "copies", "begin")}
                begin, n = columns["begin"].to_numpy(), columns["n"].to_numpy()
                ends = np.cumsum(n)
                at = np.arange(n.sum()) + np.repeat(texts.offsets[row] + begin - ends + n, n)
                hashes = range_hashes(texts.prefix_hashes(), at, at + length).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(hashes))
                yield pa.RecordBatch.from_arrays(
                    [*columns.values(), part["text_hash"].take(pa.array(row)), lists], [*columns, "text_hash", "passages"])

    hashed = texts_of(docs, segments).mapInArrow(
        run, "anchor long, content long, n long, copies long, begin long, text_hash long, passages array<long>")
    return (stage(hashed, "passage-hashes", cache=False)
            .select("anchor", "content", "n", "copies", "begin", "text_hash", F.posexplode("passages").alias("i", "passage")))


def two_places(starts: DataFrame) -> DataFrame:
    """Two places of every passage that ``starts`` hold more than once, as segments with the passage as anchor."""
    place = F.struct("text_hash", (F.col("begin") + F.col("i")).alias("begin"))
    pairs = (starts.groupBy("passage").agg(F.count("*").alias("uses"), F.min(place).alias("low"), F.max(place).alias("high"))
             .where("uses > 1"))
    one = F.lit(1).cast("long")
    return pairs.select(F.col("passage").alias("anchor"), F.posexplode(F.array("low", "high")).alias("content", "at")).select(
        "anchor", F.col("content").cast("long").alias("content"), one.alias("n"), one.alias("copies"),
        "at.text_hash", "at.begin")


def runs_of(starts: DataFrame, repeated: DataFrame) -> DataFrame:
    """``anchor``, ``content``, ``n``, ``runs`` of the segments in ``starts`` whose passages are among the repeated ones."""
    at = F.array_sort(F.collect_list(F.col("i").cast("long")))
    first = F.array_except("at", F.transform("at", lambda i: i + 1))
    last = F.array_except("at", F.transform("at", lambda i: i - 1))
    # a segment that stands in several places is repeated as a whole
    return (starts.where("copies = 1").join(repeated.select(F.col("anchor").alias("passage")).distinct(), "passage")
            .select("anchor", "content", "n", "i")
            .unionByName(starts.where("copies > 1").select("anchor", "content", "n", "i"))
            .groupBy("anchor", "content", "n").agg(at.alias("at"))
            .select("anchor", "content", "n", F.zip_with(
                first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last"))).alias("runs")))


def mark_repeats(docs: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``text_hash``, ``spans`` (start, end in bytes; sorted, apart) for every text with repeated passages.

    ``docs``: ``text`` (not NULL) and its ``text_hash``. Equal texts share a row.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, begin, count, anchor, content, twice = find_segments(Texts.of(part["text"]), length)
                yield pa.RecordBatch.from_arrays(
                    [part["text_hash"].take(pa.array(row)), pa.array(begin), pa.array(count),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(twice)],
                    ["text_hash", "begin", "n", "anchor", "content", "twice"])

    schema = "text_hash long, begin long, n long, anchor long, content long, twice boolean"
    places = stage(docs.select("text", "text_hash").mapInArrow(segments, schema), "passage-anchors", cache=False)
    again = (places.groupBy("anchor").agg(F.count("*").alias("uses"), F.max("twice").alias("twice"))
             .where("uses > 1 or twice").select("anchor"))
    places = stage(places.join(again, "anchor"), "repeated-anchors", cache=False)
    # one place stands for all that hold the same segment
    distinct = stage(places.groupBy("anchor", "content", "n").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_hash", "begin")).alias("at")).select(
        "anchor", "content", "n", "copies", "at.text_hash", "at.begin"), "segments", cache=False)
    hot = stage(distinct.groupBy("anchor").agg(F.sum(F.col("n") - 1 + length).alias("size"), F.count("*").alias("segments"))
                .where((F.col("size") > shard_bytes) & (F.col("segments") > 1)).select("anchor"), "hot-anchors", cache=False)
    starts = None
    if not hot.isEmpty():
        starts = passage_hashes(docs, distinct.join(hot, "anchor"), length)
        distinct = distinct.join(hot, "anchor", "left_anti").unionByName(two_places(starts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text, found in zip(part["text"], part["segments"]):
                    data = text.as_buffer().to_pybytes()
                    for s in found.as_py():
                        end = s["begin"] + s["n"] - 1 + length
                        rows.append({k: s[k] for k in ("anchor", "content", "n", "copies")}
                                    | {"segment": data[s["begin"]:end]})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    shards = (texts_of(docs, distinct).select("text", "segments")
              .mapInArrow(cut, "anchor long, content long, n long, copies long, segment binary"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def finished() -> pa.RecordBatch:
            counts = np.array([r["n"] for r in held])
            flags = repeated_starts([r["segment"] for r in held], counts, np.array([r["copies"] for r in held]), length)
            rows = [{"anchor": r["anchor"], "content": r["content"], "n": r["n"],
                     "runs": [{"first": a, "last": b} for a, b in _runs(mine)]}
                    for r, mine in zip(held, np.split(flags, np.cumsum(counts)[:-1])) if mine.any()]
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("anchor", pa.int64()), ("content", pa.int64()), ("n", pa.int64()),
                 ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))]))

        for batch in batches:
            for row in batch.to_pylist():
                # starts with different anchors are never equal, so a shard may end between them
                if size >= shard_bytes and row["anchor"] != held[-1]["anchor"]:
                    yield finished()
                    held, size = [], 0
                held.append(row)
                size += len(row["segment"])
        if held:
            yield finished()

    found = stage(shards.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort, "anchor long, content long, n long, runs array<struct<first: bigint, last: bigint>>"),
        "passage-repeats", cache=False)
    if starts is not None:
        found = found.unionByName(runs_of(starts, found))
    # back to every text that holds the segment; equal texts give equal rows
    spans = places.select("text_hash", "begin", "anchor", "content", "n").join(found, ["anchor", "content", "n"]).select(
        "text_hash", F.transform("runs", lambda r: F.struct(
            (F.col("begin") + r["first"]).alias("start"), (F.col("begin") + r["last"] + length).alias("end"))).alias("s"))
    return spans.distinct().groupBy("text_hash").agg(F.array_sort(F.flatten(F.collect_list("s"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``text`` (bytes), ``n_bytes`` and ``removed`` spans of every row of ``docs``.

    Removes each byte of a ``length``-byte run that also starts anywhere else in
    ``docs`` (``doc_id``, ``text``), the same document included. Runs never cross
    documents and are judged on the texts as given; all their places go. NULL
    texts are empty. What remains may not be valid UTF-8, so it is binary.
    ``shard_bytes`` bounds the text that a task sorts at once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    marked = mark_repeats(docs, length, shard_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                kept, removed = [], []
                for text, spans in zip(part["text"], part["spans"]):
                    data, gone, rest, at = text.as_buffer().to_pybytes(), [], [], 0
                    for span in spans.as_py() or []:
                        if gone and span["start"] <= gone[-1]["end"]:
                            gone[-1]["end"] = max(gone[-1]["end"], span["end"])
                        else:
                            gone.append(span)
                    for span in gone:
                        rest.append(data[at:span["start"]])
                        at = span["end"]
                    kept.append(b"".join([*rest, data[at:]]))
                    removed.append(gone)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(kept, pa.binary()), pa.array([len(t.as_buffer()) for t in part["text"]], pa.int64()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "text", "n_bytes", "removed"])

    return docs.join(marked, "text_hash", "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, text binary, n_bytes long, removed array<struct<start: bigint, end: bigint>>")


def summarize(cleaned: DataFrame) -> DataFrame:
    """Sizes, digests and texts of what ``remove_repeats`` left; U+FFFD stands for characters that were cut in two."""
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"))
