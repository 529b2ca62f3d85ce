"""Each operator over the tables of a folder, with its production settings.

Every function takes the session and the folder that holds the tables as
Parquet, reads them whole and returns one row per document, page or found pair.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm import (
    byte_dedup,
    decontamination,
    language_id,
    lexical_search,
    lm_scoring,
    mixing,
    passage_dedup,
    quality_rules,
    simhash,
    token_counts,
    vector_search,
    warc,
)
from vigia.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses because 20 in a row occurred earlier, and a digest of the rest."""
    cut = passage_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.group_near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written as WARC archives without repeated payloads, as read back from them."""
    path = f"{run_dir(spark, 'archived_pages')}/archives"
    warc.write_archives(warc.resolve_revisits(_table(spark, tables_dir, "pages")), path)
    return warc.read_archives(spark, path)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that each document loses because 200 in a row occur elsewhere, and a digest of the rest."""
    cut = byte_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside the size and target of its source."""
    plan = mixing.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they pass a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under the language model of four fifths of them."""
    return lm_scoring.score_texts(_table(spark, tables_dir, "documents"), language_id.in_fold(F.col("doc_id"), 5, 1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of each document, and whether it is kept."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs, held_out = _table(spark, tables_dir, "documents"), language_id.in_fold(F.col("doc_id"), 4, 2)
    found = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and how much of it."""
    return decontamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
