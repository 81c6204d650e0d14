"""Sharding, manifests and spelling variants against brute-force versions. All rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import manifest, sharding, spelling

ODD_TEXTS = [None, "", " ", "\n", "é ü 日本", "z" * 30_000, "a b", "a b"]


# ------------------------------------------------------------------ shards

@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dimensions, bits):
    cells = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index.tolist()) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def metadata_rows(n, seed=5):
    rng = random.Random(seed)
    return [(i, rng.choice(["web", "web", "books", "code", None]), rng.choice(["en", "de", None]),
             rng.randrange(10_000), f"text {i}", "mine", 3) for i in range(n)]


SHARD_COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, row string, slot long"


def test_shards_are_even_and_cover_small_ranges(spark, tmp_path):
    rows = metadata_rows(3000)
    docs = spark.createDataFrame(rows, SHARD_COLUMNS).repartition(5)
    got = sharding.write_shards(docs, str(tmp_path / "a"), shards=32).toPandas()
    again = sharding.write_shards(docs.repartition(3), str(tmp_path / "b"), shards=32).toPandas()
    place = ["doc_id", "shard", "slot"]
    assert got[place].sort_values("doc_id").values.tolist() == again[place].sort_values("doc_id").values.tolist()
    assert sorted(got["doc_id"]) == list(range(3000)) and set(got["row"]) == {"mine"}
    sizes = got.groupby("shard")["slot"].agg(["size", "max"])
    assert set(sizes["size"]) == {93, 94} and (sizes["max"] == sizes["size"] - 1).all()
    spans = got.groupby("shard").agg(length=("n_chars", np.ptp), ids=("doc_id", np.ptp), langs=("lang", lambda s: s.nunique(dropna=False)))
    # shards dealt at random would each cover nearly everything
    assert spans["length"].mean() < 6500 and spans["ids"].mean() < 2000 and spans["langs"].mean() < 2


def test_every_row_counts_for_the_ranges(spark):
    ids = spark.range(0, 40_000, numPartitions=6).select((F.col("id") * F.col("id")).alias("doc_id"), F.lit("mine").alias("source"))
    sizes = ids.groupBy(sharding.curve_position(ids, ("doc_id",), 5).alias("at")).count().collect()
    assert len(sizes) == 32 and all(1249 <= r["count"] <= 1251 for r in sizes)
    few = ids.select(F.when(F.col("doc_id") < 100, None).otherwise(F.col("doc_id") % 3).cast("double").alias("a"),
                     F.lit(None).cast("double").alias("b"), F.sqrt("doc_id").alias("c"))
    edges = [e.tolist() for e in sharding.range_edges(few, 4)]
    assert edges == [[0.0, 1.0], [], [9_999.0, 19_999.0, 29_999.0]]


def test_shards_of_odd_tables(spark, tmp_path):
    odd = [(7, None, None, None, t, None, None) for t in ODD_TEXTS]  # one id for all rows
    got = sharding.write_shards(spark.createDataFrame(odd, SHARD_COLUMNS), str(tmp_path / "odd"), shards=24)
    assert sorted((r["shard"], r["slot"]) for r in got.collect()) == [(i, 0) for i in range(len(odd))]
    assert sorted(r["text"] or "" for r in got.collect()) == sorted(t or "" for t in ODD_TEXTS)
    none = sharding.write_shards(spark.createDataFrame([], SHARD_COLUMNS), str(tmp_path / "none"))
    assert none.count() == 0 and "shard" in none.columns


# ------------------------------------------------------------------ manifest

def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The last node of a run of nodes and each one's siblings on the way there."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            siblings[i] += nodes[run:place] + nodes[place + 1:run + 8]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], siblings


def plain_manifest(rows):
    """``(id, leaf, subroot, root, proof)`` of rows ``(id, group, leaf)``."""
    groups = collections.defaultdict(list)
    for number, group, leaf in rows:
        groups[group].append((number is not None, number or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return [(number if known else None, leaf, trees[g][0], root, sha("".join(own + above[i]))) for i, g in enumerate(names)
            for (known, number, leaf), own in zip(sorted(groups[g]), trees[g][1])]


def by_text(rows):
    return sorted(rows, key=str)


def check_manifest(spark, rows):
    table = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, lang string, leaf string, root string")
    sealed = manifest.seal(table.repartition(3)).select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof"), manifest.folded_root("leaf").alias("folded"),
        manifest.folded_root(F.sha2("leaf", 256)).alias("altered")).collect()
    assert by_text(tuple(r)[:5] for r in sealed) == by_text(plain_manifest(rows))
    assert all(r.folded == r.root != r.altered for r in sealed)


def test_manifest_of_groups_of_all_sizes(spark):
    rng = random.Random(1)
    sizes = {"en": 4500, "de": 65, "fr": 9, "é": 8, "": 2, None: 1}
    rows = [(number, group, sha(f"{group}{number}")) for group, n in sizes.items()
            for number in rng.sample(range(-40_000, 90_000), n)]
    check_manifest(spark, rows)


def test_manifest_keeps_rows_that_share_an_id(spark):
    ids = [5, 5, 5, None, None, 1 << 40, -(1 << 62), 6, 40_000]
    check_manifest(spark, [(n, "en", sha(str(i // 2))) for i, n in enumerate(ids)])
    check_manifest(spark, [(1, None, sha("only")), (2, "x", sha("other"))])


def test_manifest_of_one_row_and_of_none(spark):
    columns = "doc_id long, lang string, leaf string"
    row = manifest.seal(spark.createDataFrame([(1, "en", "ab")], columns)).first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert manifest.seal(spark.createDataFrame([], columns)).count() == 0


def test_row_digest_keeps_fields_apart(spark):
    rows = spark.createDataFrame([("a", "bé", 1), ("ab", "é", 1), (None, "", None)], "a string, b string, c long")
    got = [r[0] for r in rows.select(manifest.row_digest("a", "b", "c")).collect()]
    assert got == [sha("1:a3:bé1:1"), sha("2:ab2:é1:1"), sha("-0:-")]


# ------------------------------------------------------------------ spelling

def one_error(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


@pytest.mark.parametrize("batch_words", [4096, 12])
def test_variants_equal_brute_force(spark, batch_words):
    rng = random.Random(4)
    bases = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 10))) for _ in range(60)]
    bases += ["aaaaaaa", "aaaaaaaa", "aaaaaaab", "b" * 700, "b" * 699 + "é", "aaaaaaaaa"]
    counts = collections.Counter()
    for word in bases:
        counts[word] += rng.choice([2, 3, 40, 700])
        for _ in range(3):
            i = rng.randrange(len(word))
            counts[word[:i] + rng.choice(["", "a", "xy"[0] + word[i]]) + word[i + 1:]] += rng.choice([1, 2, 30])
    occurrences = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)], "word string, n int")
    got = {r.word: r for r in spelling.group_variants(occurrences, batch_words=batch_words).collect()}
    want = plain_variants({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word


def test_forms_are_followed_to_the_last(spark):
    chain = [("abcdefg", 2), ("abcdefgh", 20), ("abcdefghi", 200), ("abcdefghij", 2000)]
    words = spark.createDataFrame([(w,) for w, n in chain for _ in range(n)], "word string")
    assert {r.root for r in spelling.group_variants(words).collect()} == {"abcdefghij"}
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate([*ODD_TEXTS, "ÀB-Cd1e_É日x", "ÿ÷×Z"])), "doc_id long, text string")
    got = collections.Counter(r.word for r in spelling.words_of(docs).collect())
    assert got == collections.Counter(["é", "ü", "z" * 30_000, "a", "b", "a", "b", "Àb", "cd", "e", "É", "x", "ÿ÷×z"])
