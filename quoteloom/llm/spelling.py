"""Group the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced letter makes them equal.
The comparison is bit-sliced: for each position and letter there is a set of the
words that have the letter there, one bit for each word. Reading a word letter by
letter, a few word-parallel operations keep two kinds of sets up to date: the words
that agree with it so far, and those that agree but for one error, where a missing
letter shifts the positions. All words of a batch are read at once.

Only words that can be near meet in a batch. Where the first difference of two words
lies in a region of positions, they agree on all letters before it and behind it. So
words of similar length are grouped by these letters, and the region of a large group
is halved until the group is small. Each pair has one first difference, so it is found
in one group only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.session import stage

#: A run of basic Latin letters and those of U+00C0 to U+00FF.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
#: Words that are compared with each other in one batch; larger groups are split.
BATCH_WORDS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column | str) -> Column:
    """``text`` with A to Z in lower case; other letters stay."""
    return F.translate(text, UPPER, LOWER)


def words_of(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``doc_id`` and ``word``: every run of letters of every text, A to Z in lower case, repeats included."""
    pattern = WORD_PATTERN if least_letters == 1 else f"{WORD_PATTERN[:-1]}{{{least_letters},}}"
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("word"))
    return found.withColumn("word", lower_ascii("word"))


# ------------------------------------------------------------------ comparing a batch

def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    packed = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])
    return packed.view(np.uint64)


def near_pairs(words: list[str], length: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words: each word of ``length`` letters with all it is near to of that length or one more.

    Only pairs are returned whose first difference is at a position from ``low`` up to ``high``.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.zeros((len(words), length + 2), np.int64)
    letters[np.arange(length + 2) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(words), length + 2).T
    readers = np.flatnonzero(sizes == length)

    def having(position: int) -> np.ndarray:
        """For each letter, the set of words that have it at ``position``."""
        return _bits(letters[position] == np.arange(len(alphabet))[:, None])

    width = _bits(np.ones((1, len(words)), bool)).shape[1]
    exact = np.repeat(_bits(np.ones((1, len(words)), bool)), len(readers), axis=0)
    replaced, inserted = np.zeros((2, len(readers), width), np.uint64)
    inside = exact.copy()
    here = having(0)
    for i in range(length):
        if i == low:
            inside = exact.copy()
        if i == high:
            inside &= ~exact
        following = having(i + 1)
        read = letters[i, readers]
        same, shifted = here[read], following[read]
        inserted = (inserted | exact) & shifted
        replaced = (replaced & same) | (exact & ~same)
        exact &= same
        here = following
    if length == low:
        inside = exact.copy()
    if length == high:
        inside &= ~exact
    found = ((replaced & _bits((sizes == length)[None])) | ((inserted | exact) & _bits((sizes == length + 1)[None])))
    rows, cells = np.nonzero(found & inside)
    flags = np.unpackbits((found & inside)[rows, cells].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(flags)
    return readers[rows[at]], cells[at] * 64 + bit


def _links(table: pa.Table) -> pa.Table:
    """Both directions of every near pair of a batch: ``word``, ``near`` and how often ``near`` occurs."""
    words, counts = table["word"].to_pylist(), table["n"].to_numpy()
    a, b = near_pairs(words, *(table[c][0].as_py() for c in ("length", "low", "high")))
    # words of one length both read, so they find each other; a longer one does not
    sizes = np.array([len(w) for w in words])
    longer = sizes[b] > sizes[a]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    column = table["word"].combine_chunks()
    return pa.table({"word": column.take(pa.array(a)), "near": column.take(pa.array(b)), "near_n": counts[b]})


# ------------------------------------------------------------------ groups of a vocabulary

def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` with ``key``, a hash of the letters that near words of the region have in common."""
    behind = F.col("length") - F.col("high")
    return rows.withColumn("key", F.xxhash64(
        "length", "low", "high", F.substring("word", F.lit(1), F.col("low")),
        F.when(behind > 0, F.expr("right(word, length - high)")).otherwise(F.lit(""))))


def comparable_groups(vocabulary: DataFrame, batch_words: int) -> DataFrame:
    """``word``, ``n``, ``length``, ``low``, ``high``, ``key``: every group that a word is compared in.

    A group holds words of ``length`` letters and one more. A region of one
    position is not halved: its words differ in one or two letters, so the
    alphabet bounds their number.
    """
    size = F.length("word")
    rows = vocabulary.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    rows = _grouped(rows.withColumns({"low": F.lit(0), "high": F.col("length") + 1}))
    done = []
    while True:
        rows = stage(rows, "spelling-groups", cache=False)
        large = rows.groupBy("key").agg(F.count("*").alias("size"), F.first(F.col("high") - F.col("low")).alias("width"))
        large = large.where((F.col("size") > batch_words) & (F.col("width") > 1)).select("key")
        done.append(rows.join(large, "key", "left_anti"))
        if large.isEmpty():
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
        rows = _grouped(rows.join(large, "key", "left_semi").select("word", "n", "length", F.inline(halves)))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def near_words(vocabulary: DataFrame, batch_words: int = BATCH_WORDS) -> DataFrame:
    """``word``, ``near``, ``near_n`` for all pairs of near words of ``vocabulary`` (``word``, ``n``), both ways."""
    groups = stage(comparable_groups(vocabulary, batch_words), "spelling-batches", cache=False)
    region = ["length", "low", "high"]
    batches = groups.groupBy(*region).agg(F.ceil(F.count("*") * 2 / batch_words).alias("batches"))
    dealt = groups.join(batches, region).withColumn("batch", F.pmod("key", "batches"))
    return dealt.groupBy(*region, "batch").applyInArrow(_links, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``): the last word that the forms lead to.

    Each round doubles the steps taken. A form is more frequent than its word, so there are no circles.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots", cache=False)
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                      "spelling-roots", cache=False)


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10,
                   batch_words: int = BATCH_WORDS) -> DataFrame:
    """The usual form of every word of ``words``, a table with one row for each occurrence of a ``word``.

    Words with fewer letters or occurrences than asked for are left out, NULL too.
    A word's ``form`` is the near word that occurs most (of several, the first in
    code-point order), if it occurs at least ``times`` as often; otherwise NULL.
    ``root`` is where the forms lead to in the end, the word itself if it has none.
    ``n``, ``n_near`` and ``form_n`` count the word's occurrences, its near words and
    its form's occurrences. Other columns of ``words`` are not read; an empty table
    gives an empty table.
    """
    vocabulary = (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least_count))
    vocabulary = stage(vocabulary, "vocabulary", cache=False)
    best = near_words(vocabulary, batch_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = stage(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spelling-forms", cache=False)
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
