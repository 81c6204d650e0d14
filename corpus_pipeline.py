"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes what the one before it kept and is written as Parquet before the
next one starts, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from quoteloom.llm.queries import tokenizer_file
from quoteloom.session import stage
from quoteloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier, fitted to the labelled ones, does not reject."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the least ``doc_id``."""
    groups = near_duplicates.group_near_duplicates(docs)
    # rows that share a doc_id are told apart by their text; equal rows leave one
    extra = groups.where("group_id is not null and doc_id != group_id")
    kept = _without(docs, extra)
    return kept.withColumn("twin", F.xxhash64("doc_id", "text")).dropDuplicates(["twin"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no copy of a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; each pass over a source gives its documents in one piece."""
    return (mixing.mix_whole_documents(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mixed texts as token files and list what they hold.

    They are written in random order, so that every stretch of the files holds the
    sources in the mix's proportions and repeats of a document stand apart.
    """
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_files.store_tokens(docs, f.read(), order=F.rand(seed=17))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among the rejected ones."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace("_", "-"), cache=False)
    return docs
