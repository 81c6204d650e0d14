"""Toxicity classifier: gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities of lexicon words, plain and after undoing common
obfuscations, their closeness to words that address the reader, shares of
capitals and punctuation, and the rate of obfuscated words. Insults of any
language share few stems, so a second lexicon, of word beginnings that mark toxic
texts, is learnt from labelled ones. The features are computed once per text;
trees and calibration are Spark MLlib models.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.text_arrays import Texts, range_hashes
from quoteloom.llm.text_features import byte_shares, clear_labels, row_sums, with_features
from quoteloom.session import stage

#: Insults, in English, German, French and Spanish.
INSULTS = """
arschloch bastard bitch clown cretin crétin débile disgusting dumb dummkopf estúpido estúpida fool freak garbage
idiot idiota idiote imbécile imbecile imbécil jerk loser moron pathetic payaso pendejo pig retard scum scumbag
stupid stupide trash tonto trottel useless verlierer vermin widerlich worthless abschaum basura dégoûtant connard
connasse salaud
""".split()

#: Words that address the reader, in the same languages.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted".split()

#: Signs often written for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: Words counted as close to one another.
NEAR_WORDS = 8

#: Characters of a learnt word beginning, the least share of toxic texts that hold it, and how many times
#: more common it must be there than in others.
STEM_CHARS, STEM_SHARE, STEM_LIFT = 4, 0.01, 50

FEATURES = ["log_words", "insults", "hidden_insults", "all_insults", "near_reader", "address", "capitals",
            "exclamation", "punctuation", "mixed_words", "learnt_stems", "insult_count", "stem_count"]


def _word_set(words: list[str]) -> np.ndarray:
    texts = Texts.of(words)
    return np.sort(range_hashes(texts.prefix_hashes(), texts.offsets[:-1], texts.offsets[1:]))


def _is_in(keys: np.ndarray, members: np.ndarray) -> np.ndarray:
    return members[np.minimum(np.searchsorted(members, keys), len(members) - 1)] == keys


def _letters_only() -> np.ndarray:
    """Bytes that are no part of a word: ASCII but letters, digits and signs that stand for letters."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[list(b"abcdefghijklmnopqrstuvwxyz0123456789@$")] = False
    return table


def learn_stems(docs: DataFrame, labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, from ``labelled`` rows (``doc_id``, ``label``) of ``docs``."""
    words = F.split(F.lower("text"), r"[\x00-\x7F&&[^a-z0-9@$]]+")
    stems = F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM_CHARS)))
    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = (F.sum((F.col("label") == k).cast("int")) for k in (1, 0))
    # a text has few distinct stems, so few can reach the share: the list is short at any size
    found = (docs.select("doc_id", "text").join(labelled, "doc_id").select("label", F.explode(stems).alias("stem"))
             .groupBy("stem").agg(toxic.alias("toxic"), clean.alias("clean"))
             .where((F.col("toxic") >= max(4, STEM_SHARE * sizes.get(1, 0)))
                    & (F.col("toxic") / max(sizes.get(1, 0), 1)
                       >= STEM_LIFT * F.col("clean") / max(sizes.get(0, 0), 1)) & (F.col("stem") != "")))
    return sorted(r.stem for r in found.select("stem").collect())


def toxicity_features(column: pa.Array, stems: list[str]) -> np.ndarray:
    """The values named in ``FEATURES`` for each text."""
    lower = pc.utf8_lower(column)
    texts = Texts.of(lower)
    cased = Texts.of(column)
    data = np.where(_letters_only()[texts.data], np.uint8(0x20), texts.data)
    plain = Texts(data, texts.offsets)
    words = plain.words()
    n = np.maximum(np.diff(words.row_offsets), 1)
    hits = _is_in(range_hashes(plain.prefix_hashes(), words.starts, words.ends), _word_set(INSULTS))
    reader = _is_in(range_hashes(plain.prefix_hashes(), words.starts, words.ends), _word_set(SECOND_PERSON))

    # words that begin with a learnt stem
    leads = np.append(np.flatnonzero(data & 0xC0 != 0x80), [len(data)] * (STEM_CHARS + 1))
    stem_ends = np.minimum(leads[np.searchsorted(leads, words.starts) + STEM_CHARS], words.ends)
    learnt = (_is_in(range_hashes(plain.prefix_hashes(), words.starts, stem_ends), _word_set(stems)) if stems
              else np.zeros(len(hits), bool))

    # the same words with letters for the signs that stand for them
    table = np.arange(256, dtype=np.uint8)
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter)
    undone = Texts(table[data], texts.offsets)
    hidden = _is_in(range_hashes(undone.prefix_hashes(), words.starts, words.ends), _word_set(INSULTS)) & ~hits

    # words of letters with digits or signs between them
    digit = np.zeros(256, np.int64)
    digit[list(b"0123456789@$")] = 1
    signs = np.concatenate([[0], np.cumsum(digit[data])])
    signs = signs[words.ends] - signs[words.starts]
    mixed = (signs > 0) & (signs < words.ends - words.starts)

    # insults with a word that addresses the reader close by, in the same text
    seen = np.concatenate([[0], np.cumsum(reader)])
    row = np.repeat(np.arange(len(texts)), np.diff(words.row_offsets))
    at = np.flatnonzero(hits | hidden | learnt)
    low = np.maximum(at - NEAR_WORDS, words.row_offsets[:-1][row[at]])
    high = np.minimum(at + NEAR_WORDS + 1, words.row_offsets[1:][row[at]])
    near = np.bincount(row[at], weights=seen[high] > seen[low], minlength=len(texts))

    per_row = [row_sums(x, words.row_offsets) for x in (hits, hidden, reader, mixed, learnt)]
    shares = byte_shares(cased, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!", b".,;:?'\"()-#$%&*+/<=>@[\\]^_`{|}~")
    total = per_row[0] + per_row[1]
    return np.column_stack([
        np.log1p(np.diff(words.row_offsets)), per_row[0] / n, per_row[1] / n, total / n, near / n, per_row[2] / n,
        shares, per_row[3] / n, per_row[4] / n, np.log1p(total), np.log1p(per_row[4])])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.5,
                   trees: int = 20, depth: int = 4, learning_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic), ``predicted`` (0 or 1) of every row of ``docs``.

    ``docs``: ``doc_id``, ``text``. ``labels``: ``doc_id``, ``toxic``; labels are
    learnt only from rows where ``learn_from``, a condition on ``doc_id``, holds,
    and from about ``learning_rows`` of them if there are more. A quarter of
    these calibrates the trees' probabilities. NULL texts are scored as empty.
    """
    clear = clear_labels(labels.where(learn_from), "toxic")
    share = min(1.0, learning_rows / max(clear.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    drawn = stage(clear.where(draw < share).withColumn("calibrates", draw < share / 4), "toxicity-labels", cache=False)
    stems = learn_stems(docs.where(draw < share), drawn.where("not calibrates"))
    features = stage(with_features(docs, lambda column: toxicity_features(column, stems)), "toxicity-features",
                     cache=False).select("doc_id", array_to_vector("features").alias("features"))
    rows = stage(features.join(drawn, "doc_id").select("features", F.col("label").cast("double").alias("label"),
                                                       "calibrates"), "toxicity-rows", cache=False)
    found = {(r.label, r.calibrates) for r in rows.select("label", "calibrates").distinct().collect()}
    if len(found) < 4:
        raise ValueError("labelled documents of both classes are needed")
    trees_model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, minInstancesPerNode=5).fit(
        rows.where("not calibrates"))
    raw = vector_to_array("probability")[1]
    calibration = IsotonicRegression(featuresCol="raw").fit(
        trees_model.transform(rows.where("calibrates")).select("label", raw.alias("raw")))
    scored = calibration.transform(trees_model.transform(features).select("doc_id", raw.alias("raw")))
    score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"))
