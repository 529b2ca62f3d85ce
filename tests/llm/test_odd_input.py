"""Rows without ids, repeated ids, column names with dots, hot texts and very large counts. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigia.llm import corpus_keys, language_id, mixing, simhash


def _prose(name, n=60):
    return " ".join(f"{name}{k}" for k in range(n))


def test_totals_beyond_32_bits(spark):
    batches = spark.createDataFrame([(b, "x") for b in range(3)], "batch int, text string")
    keys = np.array([3, 2**63 + 5], np.uint64)
    answers = corpus_keys.corpus_totals(batches, lambda table: (keys, np.array([3_000_000_000, 1])), 2).toArrow()
    for batch in range(3):
        assert corpus_keys.own_totals(answers.filter([b == batch for b in answers["batch"].to_pylist()])).tolist() == [9_000_000_000, 3]


def test_copies_of_one_text_do_not_crowd_a_language_out(spark):
    draw = random.Random(1)
    words = {"fr": ["le", "monde", "être", "où", "chat", "français", "qui"], "en": ["the", "world", "being", "where", "cat", "english", "who"]}
    prose = lambda lang: " ".join(draw.choices(words[lang], k=30))
    rows = [(prose("en"), "en") for _ in range(300)] + [(prose("fr"), "fr")] * 3000 + [(prose("fr"), "fr") for _ in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), language_id.TrainingSettings(rows_per_language=100))
    asked = spark.createDataFrame([(i, prose(lang)) for i, lang in enumerate(["fr", "en"] * 10)], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(asked, model).collect()}
    assert found == {i: ("fr", "en")[i % 2] for i in range(20)}


def test_sources_come_near_their_targets_even_with_one_large_document(spark):
    draw = random.Random(2)
    rows = [(i, "w " * (4000 if i % 50 == 0 else draw.randrange(20, 200)), f"s{i % 5}") for i in range(500)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in plan:
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(taken[r["source"]] == pytest.approx(r["target"], rel=0.03) for r in plan)


def test_rows_without_or_with_shared_ids_are_mixed_one_by_one(spark):
    rows = [(None if i % 2 else 7, f"{_prose(f't{i}_', 5)}", f"s{i % 3}") for i in range(120)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert max(Counter(r["text"] for r in mixed.collect()).values()) <= 2


def test_fingerprints_of_documents_without_ids(spark):
    docs = spark.createDataFrame([(None, _prose("a")), (None, _prose("b")), (4, _prose("b")), (9, _prose("b"))], "doc_id long, text string")
    found = simhash.group_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (9, 4)]


def test_every_stage_keeps_columns_with_dots_and_rows_without_ids(spark, tmp_path):
    leak = _prose("secret", 30)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [(1, _prose("one")), (None, _prose("two")), (None, f"{_prose('three')} {leak}"), (3, _prose("four")), (None, _prose("two"))]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", "x") for i, t in texts], "doc_id long, text string, lang string, source string, `a.b` string")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "a.b"], name
        docs = docs.checkpoint()
        if name == "benchmark decontamination":
            assert {r["text"].split()[0] for r in docs.collect()} == {"one0", "two0", "four0"}
