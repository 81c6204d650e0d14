"""The text operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quoteloom.llm import (
    chat,
    decontamination,
    fingerprints,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
)
from quoteloom.llm.grouping import components, link_groups
from quoteloom.llm.text_arrays import Texts

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c", "é ü 日本 語", "x  \n y", "z" * 30_000, "a b c"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(spark, rows):
    """``docs`` with columns that clash with names the operators use inside."""
    return spark.createDataFrame([(i, t, "key", 7, "s") for i, t in rows],
                                 "doc_id long, text string, key string, size long, source string")


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_and_offsets():
    texts = Texts.of(["ab  c", None, "d", "\n e"])
    found = texts.words()
    assert [texts.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == [b"ab", b"c", b"d", b"e"]
    assert found.row_offsets.tolist() == [0, 2, 2, 3, 4]


def test_signatures_estimate_the_probability_jaccard():
    rng = random.Random(3)
    base = words(rng, 300)
    texts = [" ".join(base), " ".join(base[:200] + words(rng, 60)), " ".join(base[:20] * 8 + base)]
    shingles, counts, rows = near_duplicates.weighted_shingles(Texts.of(texts))
    weights = near_duplicates.weights_of(counts)
    signatures = near_duplicates.prob_minhash(shingles, weights, rows, 4000)
    sets = [dict(zip(shingles[i:j].tolist(), weights[i:j])) for i, j in zip(rows[:-1], rows[1:])]
    for a, b in ((0, 1), (0, 2), (1, 2)):
        x, y = sets[a], sets[b]
        every = x.keys() | y.keys()
        exact = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in every) for i in x.keys() & y.keys())
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.04)


def test_near_duplicates(spark):
    rng = random.Random(5)
    base, rows = words(rng, 200), []
    for i in range(40):  # edited copies: all within reach of each other by links
        copy = list(base)
        copy[rng.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    rows += [(100 + i, " ".join(words(rng, 80))) for i in range(30)]
    rows += [(200, "same text"), (201, "same text"), (202, ""), (203, None), (None, "same text")]
    got = {r.doc_id: (r.group_id, r.group_size)
           for r in near_duplicates.group_near_duplicates(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (0, 40) for i in range(40))
    assert all(got[100 + i] == (100 + i, 1) for i in range(30))
    assert got[200] == got[201] == got[None] == (200, 3) and got[202] == got[203] == (202, 2)
    assert fingerprints.group_similar(documents(spark, rows)).where("group_id = 0").count() == 40


def test_near_duplicates_that_repeat_passages(spark):
    rng, rows = random.Random(6), []
    for i in range(0, 60, 2):  # 30 pairs; one text of each has a third of the common passage 10 times
        common = words(rng, 300)
        rows += [(i, " ".join(common[:100] * 10 + common[100:] + words(rng, 28))),
                 (i + 1, " ".join(common + words(rng, 28)))]
    got = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_groups_are_the_connected_components(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(i * 7919 % 1009 + 1000, (i + 1) * 7919 % 1009 + 1000) for i in range(40)]
    links = [(a, b) for a, b in links if a != b]
    parent = {x: x for link in links for x in link}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[find(a)] = find(b)
    got = {r.key: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got.keys() == parent.keys()
    assert len({(find(k), r) for k, r in got.items()}) == len(set(map(find, parent))) == len(set(got.values()))


def test_links_within_buckets_are_those_of_all_pairs(spark):
    rng = random.Random(11)
    # edited copies of three sets of numbers, some far from their first one, spread over hot and small buckets
    sets = {0: set()}
    for i in range(1, 120):
        start = 1000 * (i % 3)
        kept = rng.sample(range(start, start + 40), rng.randint(28, 40))
        sets[i] = set(kept) | {10_000 + 100 * i + j for j in range(rng.randint(0, 3))}
    buckets = {(rng.randrange(6), k) for k in sets for _ in range(2)} | {(50 + k // 2, k) for k in sets}
    threshold, parent = 0.75, {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    linked = set()
    for (p, a), (q, b) in itertools.combinations(sorted(buckets), 2):
        if p == q and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            linked |= {a, b}
            parent[find(a)] = find(b)
    table = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "key long, members array<long>")
    groups = link_groups(spark.createDataFrame(sorted(buckets), "bucket long, key long"),
                         lambda keys: table.join(keys, "key"), threshold)
    got = {r.key: r.root for r in groups.collect()}
    linked -= {0}
    assert got.keys() - {0} == linked and len(linked) > 60
    assert len({(find(k), got[k]) for k in linked}) == len({find(k) for k in linked}) == len({got[k] for k in linked})


def labelled(spark, seed, spoil):
    """Made-up texts, a third of them changed by ``spoil`` and labelled so."""
    rng = random.Random(seed)
    rows = [(i, i % 3 == 0, words(rng, rng.randint(30, 90))) for i in range(600)]
    docs = documents(spark, [(i, " ".join(spoil(w) if bad else w)) for i, bad, w in rows] + [(1000, None), (1001, "")])
    return docs, {i: int(bad) for i, bad, _ in rows}


def test_quality_on_held_out_labels(spark):
    docs, bad = labelled(spark, 1, lambda w: [x.upper() + "!!" for x in w])
    labels = spark.createDataFrame([(i, 1 - b) for i, b in bad.items()] + [(5, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels, F.col("doc_id") % 4 != 2).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    held_out = [i for i in bad if i % 4 == 2]
    assert sum(got[i].predicted == 1 - bad[i] for i in held_out) / len(held_out) > 0.97


def test_toxicity_on_held_out_labels(spark):
    # made-up insults: a listed one, a disguised one and an invented stem
    docs, bad = labelled(spark, 2, lambda w: [*w[:9], "idiot", *w[9:20], "m0ron", *w[20:], "zorgling"])
    labels = spark.createDataFrame(list(bad.items()), "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    held_out = [i for i in bad if i % 5 == 0]
    assert sum(got[i].predicted == bad[i] for i in held_out) / len(held_out) > 0.97
    assert got[1000].predicted == got[1001].predicted == 0


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 500])
def test_repeated_passages_by_brute_force(spark, monkeypatch, shard_bytes):
    tables, keep = {}, repeated_passages.texts_of

    def texts_of(docs, segments):
        tables["sorted"] = segments  # the last call is for the segments that are sorted
        return keep(docs, segments)

    monkeypatch.setattr(repeated_passages, "texts_of", texts_of)
    rng = random.Random(11)
    passage, rows = " ".join(words(rng, 40)), []
    for i in range(30):
        own = " ".join(words(rng, rng.randint(0, 60)))
        cut = rng.randint(0, 60)
        rows.append((i, own + passage[cut:cut + rng.randint(50, 140)] + own[::-1]))
    rows += [(90, "ab" * 200), (91, "abc def " * 20), (92, rows[0][1]), (93, None), (94, ""), (95, passage)]
    length = 60
    texts = [(i, (t or "").encode()) for i, t in rows]
    uses = collections.Counter(t[a:a + length] for _, t in texts for a in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeated_passages.summarize(
        repeated_passages.remove_repeats(documents(spark, rows), length, shard_bytes)).collect()}
    # no anchor has more to sort than a shard holds, unless it is a single segment
    sizes = tables["sorted"].groupBy("anchor").agg(F.sum(F.col("n") - 1 + length).alias("size"), F.count("*").alias("n"))
    assert sizes.where((F.col("size") > shard_bytes) & (F.col("n") > 1)).isEmpty()
    assert len(got) == len(rows)
    for i, t in texts:
        gone = np.zeros(len(t) + 2, int)
        for a in range(len(t) - length + 1):
            if uses[t[a:a + length]] > 1:
                gone[a + 1:a + 1 + length] = 1
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(t), gone.sum(), (np.diff(gone) == 1).sum(), hashlib.sha256(kept).hexdigest()), i


def test_suffixes_in_order():
    rng = random.Random(13)
    for _ in range(200):
        segments = ["".join(rng.choice("aab") for _ in range(rng.randint(6, 40))).encode() for _ in range(rng.randint(1, 6))]
        data, ends = np.frombuffer(b"".join(segments), np.uint8), np.cumsum([len(s) for s in segments])
        end_of = np.repeat(ends, np.diff(ends, prepend=0))
        order = repeated_passages.sort_suffixes(data, ends, np.arange(len(data)), 5)
        suffixes = [bytes(data[i:end_of[i]])[:5] for i in order]
        assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(data)))


def test_chat_round_trip(spark):
    # made-up turns, some of them control strings of chat templates
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\n", "<\\|im_end|> <\\\\|x|>", "", None, "日本\\n", "[\\INST] <<SYS>>"]
    rows = [(c, t, role, text) for c, role in ((1, "user"), (2, "assistant"), (None, "a\nb\\n<|im_end|>"))
            for t, text in enumerate(texts)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in formatted.collect()}
    assert len(got) == 3
    for c, role in ((1, "user"), (2, "assistant"), (None, "a\nb\\n<|im_end|>")):
        assert chat.read_turns(got[c].text) == [(role, t or "") for t in texts]
    learnt = [chat.unescape(got[2].text[s.start:s.end]) for s in got[2].loss]
    assert learnt == [t or "" for t in texts] and not got[1].loss
    summary = {r.conv_id: r for r in chat.summarize(formatted).collect()}
    assert summary[2].loss_sha256 == hashlib.sha256("".join(t or "" for t in texts).encode()).hexdigest()


def test_fingerprint_likeness():
    rng = random.Random(17)
    base = words(rng, 400)
    texts = [" ".join(base), " ".join(base[:300] + words(rng, 100)), " ".join(words(rng, 400)), " ".join(base), None, ""]
    found = fingerprints.signatures(pa.array(texts, pa.string()))
    like = fingerprints.likeness(found[[0, 0, 0, 4]], found[[1, 2, 3, 5]])
    assert like[0] == pytest.approx(296 / (396 + 100), abs=0.1) and like[1] < 0.03 and like[2] == like[3] == 1


def test_token_files_round_trip(spark, tokenizer_json):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(19)
    rows = [(50 - i, t) for i, t in enumerate(ODD_TEXTS)] + [(100 + i, " ".join(words(rng, 50))) for i in range(40)]
    rows += [(7, "<|endoftext|> it's  \t odd\r\n\r\n "), (-3, "first")]
    got = token_files.store_tokens(documents(spark, rows), tokenizer_json).orderBy("doc_id").collect()
    start = 0
    assert len(got) == len(rows)
    for (doc_id, text), row in zip(sorted(rows), got):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(1).zipf(1.3, 20_000).clip(max=40_000).astype(np.uint16)
    matrix = token_files.WaveletMatrix(len(ids), *token_files.WaveletMatrix.build(ids))
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in (0, 7, 9999, 19_999)] == ids[[0, 7, 9999, 19_999]].tolist()
    for token in (1, 2, 77, 40_001, 70_000):
        assert matrix.count(token, 100, 15_000) == (ids[100:15_000] == token).sum()
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_leaks_of_whole_and_edited_items(spark):
    rng = random.Random(23)
    items = [words(rng, 30) for _ in range(8)]
    edited = [w for i, w in enumerate(items[1]) if i % 7 != 3]
    edited[10] = "changed"
    def filler():
        return words(rng, 100)

    rows = [(1, filler() + items[0] + filler()), (2, filler() + edited), (3, filler()), (4, items[2][:6] + filler()),
            (5, [w.upper() + "," for w in items[3]])]
    docs = documents(spark, [(i, " ".join(w)) for i, w in rows] + [(6, None), (7, "")])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, " ")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got.keys() == {(1, 0), (2, 1), (5, 3)} and got[1, 0] == got[5, 3] == 1 and 0.5 < got[2, 1] < 1


def test_leaks_whose_rare_words_are_replaced(spark):
    rng = random.Random(37)
    usual = words(rng, 60)
    # every fourth word is a rare one, and the copies have others there
    items = [[rng.choice(usual) if i % 4 < 3 else words(rng, 1)[0] + "rare" for i in range(32)] for _ in range(20)]
    copies = [[w if i % 4 < 3 else words(rng, 1)[0] + "new" for i, w in enumerate(item)] for item in items]
    rows = [(i, " ".join(words(rng, 50) + copy + words(rng, 50))) for i, copy in enumerate(copies)]
    rows += [(100 + i, " ".join(rng.choices(usual, k=200))) for i in range(50)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score
           for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    assert all(got[i, i] >= 20 / 32 for i in range(20))
    # no document that is aligned with an item is left out
    hashes, offsets = decontamination.normal_words(pa.array([" ".join(w) for w in items] + [t for _, t in rows]))
    every = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    assert got.keys() >= {(rows[d][0], i) for d in range(20) for i in range(20)
                          if decontamination.align(every[i], every[20 + d]) >= 16}


def test_leaks_with_an_edit_after_every_second_word(spark):
    rng = random.Random(38)
    items = [words(rng, 24) for _ in range(4)]
    pairs = [item[i:i + 2] for item in items for i in range(0, 24, 2)]
    more = [w for pair in pairs[:12] for w in pair + words(rng, 1)]
    fewer = [w for i, w in enumerate(items[1]) if i % 5 != 4]
    other = [w if i % 4 != 3 else "new" for i, w in enumerate(items[2])]
    docs = documents(spark, [(i, " ".join(words(rng, 40) + copy + words(rng, 40))) for i, copy in enumerate((more, fewer, other))])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 1), (2, 2)}


def test_leaks_of_short_items_are_whole(spark):
    benchmark = spark.createDataFrame([(1, "Zebra"), (2, "blue zebra"), (3, "one blue zebra"), (4, "one blue zebra ran")],
                                      "item_id long, text string")
    docs = documents(spark, [(1, "a zebra"), (2, "the blue zebra"), (3, "blue"), (4, "one blue zebra sat"), (5, "zebra"), (6, "blue one zebra")])
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1): 1, (2, 1): 1, (2, 2): 1, (4, 1): 1, (4, 2): 1, (4, 3): 1, (4, 4): 0.75, (5, 1): 1, (6, 1): 1}


def test_leaks_against_plain_alignment(spark):
    rng = random.Random(39)
    items, rows = [words(rng, rng.randint(8, 40)) for _ in range(30)], []
    for i in range(600):
        rate, copy = rng.choice((0.1, 0.2, 0.3, 0.4)), []
        for word in items[i % 30]:
            edit = rng.random() / rate
            copy += [word] if edit >= 1 else [] if edit < 0.33 else words(rng, 1) if edit < 0.66 else [word, *words(rng, 1)]
        rows.append((i, " ".join(words(rng, 20) + copy + words(rng, 20))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, rows), benchmark).collect()}
    hashes, offsets = decontamination.normal_words(pa.array([" ".join(w) for w in items] + [t for _, t in rows]))
    every = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    want = {(i, i % 30) for i in range(600)
            if decontamination.align(every[i % 30], every[30 + i]) >= 0.5 * len(every[i % 30])}
    assert len(want) > 300 and len(want - got) <= 0.005 * len(want)


def test_alignment_by_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 14)
        table = np.zeros((10, 15))
        for i in range(1, 10):
            for j in range(1, 15):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -0.5),
                                  table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert decontamination.align(a, b) == pytest.approx(table.max())


def test_token_counts_by_brute_force(spark, vocabulary_file):
    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(p): int(r) for p, r in map(bytes.split, lines)}

    def least(word: bytes) -> int:
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            best.append(min((best[s][0] + round(1000 * math.log(ranks[word[s:end]] + 2)), best[s][1] + 1)
                            for s in range(max(0, end - 128), end) if word[s:end] in ranks))
        return best[-1][1]

    rng = random.Random(31)
    texts = ODD_TEXTS + ["the  quick brown\n\nfox's tale", " lead", " " + "".join(words(rng, 900)), "日本語" * 120]
    got = {r.doc_id: r.n_tokens
           for r in token_counts.count_tokens(documents(spark, list(enumerate(texts))), vocabulary_file).collect()}
    for i, text in enumerate(texts):
        data, cuts = (text or "").encode(), [0]
        cuts += [k for k in range(1, len(data)) if data[k:k + 1].isspace() and not data[k - 1:k].isspace()]
        assert got[i] == sum(least(data[a:b]) for a, b in zip(cuts, [*cuts[1:], len(data)])), text


def test_mix_reaches_its_targets(spark):
    rng = random.Random(29)
    rows = [(i, " ".join(words(rng, rng.randint(0, 400))), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(docs, block_words=32, shard_slots=64)
    got = taken.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, taken.collect())) and len(got) == 500
    sizes = {i: len(t.split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    assert all(r.size == sizes[r.doc_id] and r.taken <= 3 * r.size for r in got)
    for s in ("a", "b", "c", None):
        mine = [r for r in got if source[r.doc_id] == s]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.02)
    mixed = mixing.mix_documents(docs, block_words=32, shard_slots=64)
    words_of = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    assert all(words_of.get(r.doc_id, 0) == r.taken for r in got)


def test_mixed_documents_stay_whole(spark):
    rng = random.Random(31)
    texts = {i: " " * (i % 2) + " \n".join(words(rng, rng.randint(1, 900))) for i in range(60)}
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    # one source is taken once as a whole
    assert sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect())) == sorted(map(tuple, docs.collect()))

    docs = docs.withColumn("source", F.when(F.col("doc_id") % 5 == 0, "a").otherwise("b"))
    settings = {"block_words": 32, "shard_slots": 64}
    rows = mixing.mix_whole_documents(docs, **settings).collect()
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs, **settings).collect()}
    sums = collections.Counter()
    for r in rows:
        assert r.text in texts[r.doc_id]
        sums[r.doc_id] += len(r.text.split())
    assert all(sums[i] == n for i, n in taken.items())
    whole = collections.Counter(r.doc_id for r in rows if r.text == texts[r.doc_id])
    assert all(whole[i] == taken[i] // len(t.split()) for i, t in texts.items()) and whole[0] >= 2


def test_a_mix_keeps_columns_of_any_name(spark):
    names = ["doc_id", "size", "name", "text", "source", "row", "start", "chunk", "block", "mix.taken"]
    docs = spark.createDataFrame([(i, 7, "mine", "a b c d", "s", None, "x", 5, 6, 8) for i in range(4)],
                                 "doc_id long, size int, name string, text string, source string, row string, start string, "
                                 "chunk int, block int, `mix.taken` int")
    for mixed in (mixing.mix_documents(docs), mixing.mix_whole_documents(docs)):
        assert mixed.columns[:10] == names
        assert {tuple(r)[1:10] for r in mixed.collect()} == {(7, "mine", "a b c d", "s", None, "x", 5, 6, 8)}


def test_the_pipeline_drops_what_each_stage_rejects(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark", "labels")}
    texts = {r.doc_id: r.text or "" for r in tables["documents"].collect()}
    stored = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in stored}
    assert len(texts) / 4 < len(ids) < len(texts) and ids <= set(texts)
    assert sorted(r.start for r in stored) == np.cumsum([0, *(r.n_tokens for r in sorted(stored, key=lambda r: r.start))])[:-1].tolist()
    copies = collections.Counter(texts[i] for i in ids)
    assert max(copies.values()) == 1
    assert not [i for i in ids for item in tables["benchmark"].collect() if item.text in texts[i]]
    toxic = {r.doc_id for r in tables["labels"].where("toxic = 1").collect()}
    assert len(toxic & ids) <= len(toxic & set(texts)) / 4
    # the order is not that of the documents' ids, so repeats stand apart
    in_order = [r.doc_id for r in sorted(stored, key=lambda r: r.start)]
    assert in_order != sorted(in_order)


def test_shard_draws_add_up():
    slots = np.array([1000, 37, 0, 512])
    draws = [mixing.shard_draw(slots, i, 100, 4) for i in range(16)]
    assert (sum(counts for counts, _ in draws) == slots).all()
    assert all((before == sum((c for c, _ in draws[:i]), np.zeros(4, int))).all() for i, (_, before) in enumerate(draws))
    # beyond a span of shards every stretch is close to the targets
    slots = np.array([30_000, 900, 11])
    before = np.array([mixing.shard_draw(slots, i, 10, 4)[1] for i in range(3092)])
    counts = np.diff(np.vstack([before, slots]), axis=0)
    assert (counts >= 0).all() and (counts[:-1].sum(axis=1) == 10).all()
    assert np.abs(before[1546] - slots / 2).max() <= 5
    for n in (1, 2, 5, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, np.full(n, 9, np.uint64))) == list(range(n))


def test_empty_tables(spark, tokenizer_json, vocabulary_file):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([(1, "some words here")], "item_id long, text string")
    for result in (near_duplicates.group_near_duplicates(docs), decontamination.find_leaks(docs, benchmark),
                   token_counts.count_tokens(docs, vocabulary_file), token_files.store_tokens(docs, tokenizer_json),
                   repeated_passages.remove_repeats(docs), mixing.words_taken(docs), mixing.mix_documents(docs),
                   fingerprints.with_fingerprints(docs, {"text": "fingerprint"}),
                   chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))):
        assert result.count() == 0
    with pytest.raises(ValueError, match="labelled documents"):
        quality.score_quality(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
