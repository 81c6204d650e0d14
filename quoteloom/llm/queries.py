"""Jobs over a folder of text tables: each applies one operator to its whole table.

The folder holds ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text). The environment variable
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from quoteloom.session import scratch_path
from quoteloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     tokenizer_file("byte_bpe_50k.tiktoken"))


def token_file_table(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as wavelet shards; list what the files hold."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_files.store_tokens(read_table(spark, root, "documents"), f.read(), end_id=2)


def near_duplicate_table(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents"))


def checksum_rest(parts: int) -> Column:
    """``crc32`` of ``doc_id`` as text, modulo ``parts``: splits documents for learning and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_table(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of the fit."""
    held_out = F.coalesce(checksum_rest(4) == 2, F.lit(False))
    scored = quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_table(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the fit."""
    held_out = F.coalesce(checksum_rest(5) == 0, F.lit(False))
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leak_table(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds a copy of."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix_table(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2, 1 in turn, takes of every document."""
    return mixing.words_taken(read_table(spark, root, "documents"), weights=(5, 2, 1), most_repeats=3)


def repeated_passage_table(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 400-byte passages that stand elsewhere too."""
    return repeated_passages.summarize(repeated_passages.remove_repeats(read_table(spark, root, "documents"), 400))


def shard_table(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as 24 shards along a Hilbert curve; list what each file row holds.

    Shards differ by one row at most, which the column ``law`` calls ``rows``.
    ``size`` is the text's length in bytes plus 8.
    """
    written = sharding.write_shards(read_table(spark, root, "documents"), scratch_path(spark, "shards"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
