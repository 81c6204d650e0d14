"""Mix the documents of several sources to target weights.

Each source's documents, in a pseudorandom order, are one stream of words, cut
into blocks of fixed length. The output is a row of shards with a fixed number
of slots; how many slots a shard gives each source is a multinomial draw whose
totals over all shards are held at the targets. A source's slots are numbered
through all shards, and each pass over its blocks maps the numbers through a
fresh pseudorandom permutation, so no block is taken again before all others
were. Slots and blocks then meet in a join by block index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.llm.text_arrays import Texts, Words, mix64, slices
from quoteloom.session import stage

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
CHUNK_ROWS = 5_000
#: Shards whose slots are drawn at random together; longer rows of shards are first split by rounded means.
SPAN_SHARDS = 1024


def word_count(text: str) -> Column:
    """Number of runs between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


@dataclass
class Source:
    """A source, its words, the words that the mix should take, and its blocks and slots."""

    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def plan_sources(sizes: dict[str | None, int], weights: tuple[float, ...], most_repeats: int,
                 block_words: int) -> list[Source]:
    """Targets that share all words by weight; ``weights`` repeat over the sources by code point, NULL last.

    A target stops at ``most_repeats`` times its source's size, and what is above
    goes to the others by weight.
    """
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, free = {}, float(sum(sizes.values())), list(names)
    while free:
        total = sum(weight[n] for n in free)
        full = [n for n in free if left * weight[n] / total > most_repeats * sizes[n]]
        if not full:
            target |= {n: left * weight[n] / total for n in free}
            break
        target |= {n: float(most_repeats * sizes[n]) for n in full}
        left -= sum(target[n] for n in full)
        free = [n for n in free if n not in full]
    out = []
    for n in names:
        blocks = -(-sizes[n] // block_words)
        slots = min(round(target[n] * blocks / sizes[n]), most_repeats * blocks) if blocks else 0
        out.append(Source(n, sizes[n], target[n], blocks, slots))
    return out


def shard_draw(slots: np.ndarray, shard: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of one shard each source gets, and how many it has in earlier shards.

    All slots are halved again and again. Down to ``SPAN_SHARDS`` shards a half gets
    its rounded share, so every stretch of the output is close to the targets; within
    them it draws its share without replacement, seeded by its place. So any shard's
    draw follows from the totals alone and the draws of all shards add up to them.
    """
    left, before = slots.copy(), np.zeros_like(slots)
    low, high = 0, max(1, -(-int(slots.sum()) // shard_slots))
    while high - low > 1:
        middle = (low + high) // 2
        n, total = (middle - low) * shard_slots, int(left.sum())
        if high - low <= SPAN_SHARDS:
            half = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, n, method="marginals")
        else:
            exact = left * (n / total)
            half = np.floor(exact).astype(np.int64)
            half[np.argsort(half - exact)[:n - int(half.sum())]] += 1
        if shard < middle:
            left, high = half, middle
        else:
            left, before, low = left - half, before + half, middle
    return left, before


def permuted(index: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. n - 1, one for each key, puts each index.

    Four Feistel rounds on the smallest even number of bits, repeated for what falls outside.
    """
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        high, low = out[todo] >> half, out[todo] & mask
        for step in range(4):
            high, low = low, high ^ (mix64(low + keys[todo] + np.uint64(step << 40)) & mask)
        out[todo] = (high << half) | low
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_slots(docs: DataFrame, sources: list[Source], shard_slots: int, seed: int) -> DataFrame:
    """``shard``, ``slot``, ``source_no``, ``block`` of every slot of the mix, and the ``pass`` that takes the block."""
    slots = np.array([s.slots for s in sources], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts, before = shard_draw(slots, shard, shard_slots, seed)
                source = np.repeat(np.arange(len(counts)), counts)
                number = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts - before, counts)
                block, passes = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
                for s in np.flatnonzero(counts):
                    mine, n = source == s, sources[s].blocks
                    passes[mine] = number[mine] // n
                    keys = mix64(passes[mine].astype(np.uint64) + np.uint64((seed << 32) + (int(s) << 8)))
                    block[mine] = permuted(number[mine] % n, n, keys)
                place = np.random.default_rng([seed, shard]).permutation(len(source))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(source), shard)), pa.array(place), pa.array(source), pa.array(block),
                     pa.array(passes)], ["shard", "slot", "source_no", "block", "pass"])

    shards = -(-int(slots.sum()) // shard_slots)
    return docs.sparkSession.range(shards).mapInArrow(run, "shard long, slot long, source_no long, block long, pass long")


def place_documents(docs: DataFrame, weights: tuple[float, ...], most_repeats: int, block_words: int,
                    seed: int) -> tuple[DataFrame, list[Source]]:
    """``docs`` with ``size``, ``source_no``, ``source_size``, ``target`` and ``start``, the words before it in its source.

    The running sum is taken in chunks, then over the chunks, so a source of any
    size is spread over many tasks.
    """
    rows = docs.withColumns({"size": word_count("text"), "draw": F.xxhash64("doc_id", F.xxhash64("text"), F.lit(seed))})
    counted = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sources = plan_sources({r.source: r["size"] for r in counted}, weights, most_repeats, block_words)
    chunks = max(1, sum(r.n for r in counted) // CHUNK_ROWS)
    table = docs.sparkSession.createDataFrame(
        [(i, s.name, s.size, s.target) for i, s in enumerate(sources)],
        "source_no long, name string, source_size long, target double")
    rows = rows.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "chunk", F.pmod("draw", F.lit(chunks)))
    sums = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("words")
    inside = F.sum("size").over(Window.partitionBy("source_no", "chunk").orderBy("draw", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.join(sums.select("source_no", "chunk", before.alias("base")), ["source_no", "chunk"])
              .withColumn("start", F.col("base") + F.coalesce(inside, F.lit(0))).drop("base", "chunk", "draw"))
    return placed, sources


def blocks_of(placed: DataFrame, block_words: int) -> DataFrame:
    """``source_no``, ``start``, ``size``, ``block``: every block that holds words of a placed document."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    return placed.where("size > 0").select(
        "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))


def words_taken(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 17) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, in
    words; ``taken`` counts repeats. Rows without words are never taken.
    """
    placed, sources = place_documents(docs.select("doc_id", "text", "source"), weights, most_repeats, block_words, seed)
    placed = stage(placed.drop("text", "source"), "placed-documents", cache=False)
    times = (draw_slots(docs, sources, shard_slots, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
             .hint("merge"))  # grows with the corpus, which Spark cannot tell from the number of shards
    parts = blocks_of(placed, block_words)
    words = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
             - F.greatest("start", F.col("block") * block_words))
    taken = (parts.join(times, ["source_no", "block"]).groupBy("source_no", "start")
             .agg(F.sum(words * F.col("times")).alias("taken")).hint("merge"))
    # only rows with words advance the stream, so their start names them
    return (placed.withColumn("key", F.when(F.col("size") > 0, F.col("start")))
            .join(taken.withColumnRenamed("start", "key"), ["source_no", "key"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``source`` and all columns but ``text`` as ``row``, whatever their names."""
    return docs.select("doc_id", "text", "source", F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("row"))


def unpacked(mixed: DataFrame, names: list[str], *added: str) -> DataFrame:
    """The columns ``names`` of ``row`` and ``text``, then those ``added``."""
    return mixed.select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in names), *added)


def block_edges(texts: Texts, words: Words, i: int, start: int, block_words: int) -> tuple[int, list[int]]:
    """The first block of row ``i``, which has words, and the bounds of its parts in this block and the next ones.

    A part begins with a word and keeps the white space after it.
    """
    a, b = words.row_offsets[i], words.row_offsets[i + 1]
    first, last = start // block_words, (start + b - a - 1) // block_words
    inner = words.starts[a - start + np.arange(first + 1, last + 1) * block_words]
    return int(first), [texts.offsets[i], *inner, texts.offsets[i + 1]]


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                  block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 17) -> DataFrame:
    """The mixed corpus: for every slot, the parts of documents in its block.

    Rows have the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any
    others) with ``text`` cut to the part in the block, then ``shard`` and ``slot``,
    which replace columns of these names.
    """
    placed, sources = place_documents(packed(docs), weights, most_repeats, block_words, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts.of(part["text"])
                words, start = texts.words(), part["start"].to_numpy()
                data = texts.data.tobytes()
                row, block, cut = [], [], []
                for i in range(len(texts)):
                    if words.row_offsets[i] == words.row_offsets[i + 1]:
                        continue
                    first, edges = block_edges(texts, words, i, start[i], block_words)
                    row += [i] * (len(edges) - 1)
                    block += range(first, first + len(edges) - 1)
                    cut += [data[x:y].decode() for x, y in zip(edges, edges[1:])]
                at = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["row"].take(at), pa.array(cut, pa.string()), part["source_no"].take(at), pa.array(block, pa.int64())],
                    ["row", "text", "source_no", "block"])

    parts = placed.select("row", "text", "source_no", "start").mapInArrow(
        run, StructType([placed.schema["row"], *StructType.fromDDL("text string, source_no long, block long")]))
    slots = draw_slots(docs, sources, shard_slots, seed).hint("merge")  # as many rows as the output
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return unpacked(parts.join(slots, ["source_no", "block"]), names, "shard", "slot")


def mix_whole_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                        block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 17) -> DataFrame:
    """The words of ``mix_documents`` with the parts of each document joined again.

    Rows have the columns of ``docs``. Every pass that takes all blocks of a
    document gives its whole text. The last pass over a source may leave blocks
    out; what it takes of a document is then one row for each run of neighbouring
    blocks, so no row joins words that are apart in the document.
    """
    placed, sources = place_documents(packed(docs), weights, most_repeats, block_words, seed)
    slots = draw_slots(docs, sources, shard_slots, seed).hint("merge")  # as many rows as the output
    taken = (blocks_of(placed, block_words).join(slots, ["source_no", "block"])
             .groupBy("source_no", "start").agg(F.array_sort(F.collect_list(F.struct("pass", "block"))).alias("mix_taken")))
    # only rows with words advance the stream, so their start names them
    rows = placed.where("size > 0").join(taken.hint("merge"), ["source_no", "start"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts.of(part["text"])
                words, start = texts.words(), part["mix_start"].to_numpy()
                data = texts.data.tobytes()
                row, begins, ends = [], [], []
                for i, found in enumerate(part["mix_taken"].to_pylist()):
                    first, edges = block_edges(texts, words, i, start[i], block_words)
                    before = None
                    for take in found:
                        at = take["block"] - first
                        if before == (take["pass"], at - 1):
                            ends[-1] = edges[at + 1]
                        else:
                            row.append(i)
                            begins.append(edges[at])
                            ends.append(edges[at + 1])
                        before = take["pass"], at
                at = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["row"].take(at), pa.array([data[x:y].decode() for x, y in zip(begins, ends)], pa.string())],
                    ["row", "text"])

    mixed = rows.select("row", "text", F.col("start").alias("mix_start"), "mix_taken").mapInArrow(
        run, StructType([placed.schema["row"], *StructType.fromDDL("text string")]))
    return unpacked(mixed, docs.columns)
