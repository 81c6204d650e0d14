"""Token counts of texts under a unigram language model, without writing the tokens.

The model's pieces are a public byte-level vocabulary in rank order, with costs
after Zipf's law: the piece of rank ``r`` costs ``1000 ln(r + 2)``, rounded. A
pre-token (white space and the word after it) is cut into the pieces of least
total cost, then of least number.

Each task collects the distinct pre-tokens of a slice of texts, inserts those it
has not met before in a trie and computes the forward scores level by level:
one score per trie node, so words with a common beginning share the work. Long
unbroken runs share nothing and are scored one by one, in blocks of positions. A
text's count is the sum over its pre-tokens' terminal counts. No rows are
shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.llm.text_arrays import Memo, Texts, distinct, pieces, range_hashes, slices

#: A score holds the cost above these bits and the number of pieces within them, so one sum adds both.
COUNT_BITS = 32
#: Bytes from which a pre-token is scored by itself, and the positions it is scored in at once.
LONG_BYTES = 256
BLOCK_BYTES = 1 << 18
_FILTER_BITS = 22


class UnigramModel:
    """Pieces and their costs, looked up by the hash of their bytes."""

    def __init__(self, vocabulary: list[bytes]):
        """``vocabulary``: distinct pieces in rank order, all 256 single bytes among them."""
        texts = Texts(np.frombuffer(b"".join(vocabulary), np.uint8),
                      np.concatenate([[0], np.cumsum([len(p) for p in vocabulary])]))
        hashes = range_hashes(texts.prefix_hashes(), texts.offsets[:-1], texts.offsets[1:])
        cost = np.round(1000 * np.log(np.arange(len(vocabulary)) + 2)).astype(np.int64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], ((cost << COUNT_BITS) + 1)[order]
        self.longest = max(map(len, vocabulary))
        #: Whether any piece's hash ends in these bits; rules out most byte ranges at once.
        self.hints = np.zeros(1 << _FILTER_BITS, bool)
        self.hints[hashes & np.uint64((1 << _FILTER_BITS) - 1)] = True
        self.memo = Memo()  # shared by the tasks that one worker runs in turn

    @classmethod
    def from_ranks(cls, path: str) -> UnigramModel:
        """Read a rank file: one base64 piece and its rank per line."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
        return cls([piece for _, piece in ranked])

    def piece_scores(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to pieces, and those pieces' scores."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == hashes)
        return known, self.scores[at[known]]

    def counts(self, data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each of the distinct byte ranges, by one pass down their trie."""
        out = np.zeros(len(starts), np.int64)
        long = ends - starts >= LONG_BYTES
        for i in np.flatnonzero(long):
            out[i] = self.long_count(prefix, int(starts[i]), int(ends[i]))
        words = np.flatnonzero((ends > starts) & ~long)
        node = np.zeros(len(words), np.int64)  # the trie node that each word has reached
        parents, scores = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        depth = 0
        while len(words):
            depth += 1
            at = starts[words] + depth
            _, example, node = np.unique(node * 256 + data[at - 1], return_index=True, return_inverse=True)
            up = np.zeros(len(example), np.int64) if depth == 1 else last[example]
            parents.append(up)
            best = np.full(len(example), np.iinfo(np.int64).max)
            end, above = at[example], up
            for length in range(1, min(depth, self.longest) + 1):
                known, score = self.piece_scores(range_hashes(prefix, end - length, end))
                best[known] = np.minimum(best[known], scores[-length][above[known]] + score)
                if length < depth:
                    above = parents[-1 - length][above]
            scores.append(best)
            if len(scores) > self.longest:
                scores.pop(0)
                parents.pop(0)
            done = ends[words] == at
            out[words[done]] = best[node[done]] & ((1 << COUNT_BITS) - 1)
            words, node = words[~done], node[~done]
            last = node
        return out

    def long_count(self, prefix: np.ndarray, start: int, end: int) -> int:
        """Number of pieces of one long byte range."""
        best, unknown = [0], 1 << 200  # scores of the positions up to the current one
        for low in range(start, end, BLOCK_BYTES):
            high = min(low + BLOCK_BYTES, end)
            found = []
            for length in range(1, self.longest + 1):
                at = np.arange(max(low + 1, start + length), high + 1)
                hashes = range_hashes(prefix, at - length, at)
                maybe = np.flatnonzero(self.hints[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
                known, scores = self.piece_scores(hashes[maybe])
                found.append((at[maybe[known]], np.full(len(known), length), scores))
            at, lengths, scores = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(at, kind="stable")
            base = low + 1 - len(best)
            best += [unknown] * (high - low)
            for i, length, score in zip((at - base)[order].tolist(), lengths[order].tolist(), scores[order].tolist()):
                best[i] = min(best[i], best[i - length] + score)
            best = best[-self.longest:]
        return best[-1] & ((1 << COUNT_BITS) - 1)


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` (long) of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A NULL or empty text has no tokens. Repeated rows are counted each.
    """
    model = docs.sparkSession.sparkContext.broadcast(UnigramModel.from_ranks(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram, memo = model.value, model.value.memo
        for batch in batches:
            for part in slices(batch):
                texts = Texts.of(part["text"])
                starts, rows = pieces(texts)
                ends = np.append(starts[1:], len(texts.data))
                prefix = texts.prefix_hashes()
                keys, first, which = distinct(range_hashes(prefix, starts, ends))
                counts = np.zeros(len(keys), np.int64)
                known, counts[known] = (found := memo.find(keys))[0], found[1]
                new = first[~known]
                counts[~known] = unigram.counts(texts.data, prefix, starts[new], ends[new])
                if len(memo.keys) + len(new) > memo.limit:
                    memo.clear()
                memo.add(keys[~known], counts[~known])
                sums = np.concatenate([[0], np.cumsum(counts[which])])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sums[rows[1:]] - sums[rows[:-1]])],
                                                 ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
