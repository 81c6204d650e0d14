"""Find passages of benchmark items in documents, edited copies among them.

Seeds are three words of an item that follow each other, or would if one word
between them were left out. Seeds of documents are taken alike, so a copy shares one
wherever three of its words stand with at most one changed, missing or added word
between them. The rarer half of an item's seeds weighs more; how rare a seed is
follows from how often its words occur in all documents.

A document that holds a rare seed is aligned with the item around it, word by
word, by Smith-Waterman, so changed, missing and added words lower the score but
do not hide a copy. Where only common seeds stand, it is aligned if enough of the
item's words are there for a score at the threshold. Items of one or two words are
found where they stand whole.

The benchmark is read in blocks of bounded size. Each block goes to all tasks,
which scan whole documents; no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text_arrays import Texts, mix64, range_hashes, slices

#: Places of a seed's words, counted from its first one.
SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Fewer aligned words are no copy, unless they are the whole item.
LEAST_WORDS = 3
BLOCK_BYTES = 4 << 20
#: Places of seeds that are looked at together, unless one document has more.
MOST_HITS = 1 << 20


def normal_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-case words without ASCII punctuation, and the rows' offsets into them."""
    texts = Texts.of(pc.utf8_lower(column))
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 0x20
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8)
    table[letters] = letters
    plain = Texts(table[texts.data], texts.offsets)
    words = plain.words()
    return range_hashes(plain.prefix_hashes(), words.starts, words.ends), words.row_offsets


def seeds_of(words: np.ndarray, rows: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``places`` from each start that has them in its row, and these starts."""
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(rows[0], rows[-1])
    starts = rows[0] + np.flatnonzero(left > places[-1])
    hashes = np.full(len(starts), len(places), np.uint64)
    for place in places:
        hashes = mix64(hashes + words[starts + place])
    return hashes, starts


def align(item: np.ndarray, passage: np.ndarray, mismatch: float = 0.5, gap: float = 0.5) -> float:
    """Best local alignment of two runs of words: 1 for each equal word, less the costs."""
    steps = gap * np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        here = np.zeros_like(above)
        np.maximum(above[:-1] + np.where(passage == word, 1.0, -mismatch), above[1:] - gap, out=here[1:])
        np.maximum(here, 0, out=here)
        # gaps along the passage: the best value to the left, less a gap for each step
        above = np.maximum.accumulate(here + steps) - steps
        best = max(best, float(above.max()))
    return best


@dataclass
class Items:
    """A block of benchmark items with their seeds, sorted by hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray
    seed_rare: np.ndarray
    patterns: list[tuple[int, ...]]

    @classmethod
    def of(cls, ids: list, words: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray) -> Items:
        """``counts``: how often each word of the sorted ``vocabulary`` occurs in the documents."""
        commonness = np.log(counts + 1.0)
        patterns = [tuple(range(n)) for n in sorted({len(item) for item in words}) if n < LEAST_WORDS] + list(SEEDS)
        seeds, items, places, rare = [], [], [], []
        for i, item in enumerate(words):
            known = commonness[np.searchsorted(vocabulary, item)]
            for pattern in [tuple(range(len(item)))] if len(item) < LEAST_WORDS else SEEDS:
                hashes, starts = seeds_of(item, np.array([0, len(item)]), pattern)
                if len(starts):
                    score = sum(known[starts + place] for place in pattern)
                    seeds.append(hashes)
                    items.append(np.full(len(starts), i))
                    places.append(starts)
                    rare.append(score <= np.median(score))
        seeds, items, places, rare = map(np.concatenate, (seeds, items, places, rare))
        order = np.argsort(seeds, kind="stable")
        return cls(ids, words, seeds[order], items[order], places[order], rare[order], patterns)

    def words_there(self, words: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many words of each item stand anywhere in ``words[start:end]``: no alignment scores more."""
        size = np.array([len(self.words[i]) for i in item], np.int64)
        pair = np.arange(len(item), dtype=np.uint64)
        n = end - start
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        passages = mix64(words[at] + mix64(np.repeat(pair, n) + np.uint64(1)))
        wanted = mix64(np.concatenate([self.words[i] for i in item]) + mix64(np.repeat(pair, size) + np.uint64(1)))
        return np.add.reduceat(np.isin(wanted, passages), np.cumsum(size) - size, dtype=np.int64)

    def leaks(self, words: np.ndarray, rows: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
        """Row, item and score (share of the item that is found) of every leak in a slice of documents."""
        found, at = [], []
        for pattern in self.patterns:
            hashes, starts = seeds_of(words, rows, pattern)
            hit = self.seeds[np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)] == hashes
            found.append(hashes[hit])
            at.append(starts[hit])
        found, at = np.concatenate(found), np.concatenate(at)
        low = np.searchsorted(self.seeds, found, side="left")
        n = np.searchsorted(self.seeds, found, side="right") - low
        if n.sum() > MOST_HITS and len(rows) > 2:
            half = len(rows) // 2
            return self.leaks(words, rows[:half + 1], threshold) + [
                (r + half, i, s) for r, i, s in self.leaks(words, rows[half:], threshold)]
        seed = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        at = np.repeat(at, n)
        row = np.searchsorted(rows, at, side="right") - 1
        item = self.seed_items[seed]
        # where the item would begin in the document
        begin = at - rows[row] - self.seed_places[seed]
        order = np.lexsort((begin, item, row))
        row, item, begin, rare = row[order], item[order], begin[order], self.seed_rare[seed][order]
        size = np.array([len(w) for w in self.words])
        slack = size // 2 + 2
        least = np.maximum(threshold * size, np.minimum(size, LEAST_WORDS))
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(begin) > slack[item[1:]])
        first = np.flatnonzero(new)
        if not len(first):
            return []
        last = np.append(first[1:], len(row)) - 1
        row, item, rare = row[first], item[first], np.logical_or.reduceat(rare, first)
        start = rows[row] + np.maximum(begin[first] - slack[item], 0)
        end = np.minimum(rows[row] + begin[last] + size[item] + slack[item], rows[row + 1])
        common = np.flatnonzero(~rare)
        if len(common):
            there = self.words_there(words, item[common], start[common], end[common])
            rare[common] = there >= least[item[common]]
        best: dict[tuple[int, int], float] = {}
        for k in np.flatnonzero(rare):
            r, i = int(row[k]), int(item[k])
            aligned = align(self.words[i], words[start[k]:end[k]])
            if aligned >= least[i]:
                best[r, i] = max(best.get((r, i), 0.0), aligned / size[i])
        return [(r, i, s) for (r, i), s in best.items()]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and words of the items, in blocks of about ``BLOCK_BYTES``; items without words are left out."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield _with_words(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _with_words(ids, texts)


def _with_words(ids: list, texts: list[str]) -> tuple[list, list[np.ndarray]]:
    words, rows = normal_words(pa.array(texts, pa.string()))
    some = np.flatnonzero(np.diff(rows))
    return [ids[i] for i in some], [words[rows[i]:rows[i + 1]] for i in some]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of a sorted vocabulary occurs in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = normal_words(part["text"])[0]
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` of every benchmark item that a document holds a copy of.

    ``docs``: ``doc_id``, ``text``. ``benchmark``: ``item_id``, ``text``. The
    score is the alignment's, as a share of the item's words; 1 is a whole copy.
    Alignments worth fewer than three words only count where they are the whole item.
    NULL and empty texts match nothing; repeated rows are reported each.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, score double")
    for ids, words in _blocks(benchmark):
        if not ids:
            continue
        vocabulary = np.unique(np.concatenate(words))
        block = spark.sparkContext.broadcast(Items.of(ids, words, vocabulary, _word_counts(docs, vocabulary)))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = block.value
            for batch in batches:
                for part in slices(batch):
                    leaks = items.leaks(*normal_words(part["text"]), threshold)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array([r for r, _, _ in leaks], pa.int64())),
                         pa.array([items.ids[i] for _, i, _ in leaks], pa.int64()),
                         pa.array([s for _, _, s in leaks], pa.float64())], ["doc_id", "item_id", "score"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, score double"))
    return found
