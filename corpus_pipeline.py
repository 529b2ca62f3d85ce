"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables. What it returns is written as Parquet and read again
for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.llm import decontamination, language_id, mixing, passage_dedup, simhash
from vigia.session import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is less likely than not.

    If no document has a language to learn from, all with a letter stay.
    """
    return language_id.keep_known(docs, language_id.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words that an earlier document holds already."""
    return passage_dedup.without_repeats(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``tables_dir``."""
    docs, folder = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
