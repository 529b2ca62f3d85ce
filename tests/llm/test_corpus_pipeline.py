from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_only_keep_given_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == docs.columns
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    kept = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert kept and set(kept) <= ids and max(map(kept.count, kept)) <= 2


def test_documents_stay_without_language_or_id(spark, tables):
    prose = lambda name: " ".join(f"{name}{k}" for k in range(60))
    texts = [(1, prose("one"), "a"), (None, prose("one"), "b"), (None, prose("two"), "a"), (None, prose("two"), "b"), (None, prose("three"), "a")]
    docs = spark.createDataFrame([*texts, (None, "12 34", "a"), (7, None, "a")], "doc_id long, text string, source string")
    for lang in (None, "en"):
        known = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(lang).cast("string")), tables)
        assert {tuple(r)[:3] for r in known.collect()} == set(texts) and known.count() == len(texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, known, tables).select("doc_id", "text").collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {(1, prose("one")), (None, prose("two")), (None, prose("three"))}
