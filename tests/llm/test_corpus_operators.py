"""Every operator against a plain version of it, on small texts that are made up for the tests.

The rows include null and empty texts, repeated texts, a periodic text and
extra columns whose names the operators use themselves.
"""

from __future__ import annotations

import gzip
import math
import os
import random
import tempfile
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from vigia.llm import (
    byte_dedup,
    components,
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    passage_dedup,
    quality_rules,
    simhash,
    token_counts,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, batch int, mix_key string"


def _texts() -> list[str | None]:
    draw = random.Random(3)
    words = ["the", "of", "and", "río", "stone", "Water", "light", "ñandú", "x1", "over", "under", "again"]
    prose = lambda n: " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))
    shared, texts = prose(45), [None, "", " \t\n", "one", "a b c " * 30, "<|endoftext|> and  two  spaces here "]
    for i in range(24):
        own = prose(draw.randrange(5, 120))
        texts.append(own if i % 3 else f"{own}\n{shared} {prose(8)}")
    return texts + texts[6:10] + [texts[7].replace("the", "THE")]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", 1, 2, "k") for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("most_per_anchor", [1, 50_000])
def test_passages_that_started_earlier_go(docs, rows, most_per_anchor):
    got, seen = _by_id(passage_dedup.remove_repeats(docs, batch_bytes=3000, most_per_anchor=most_per_anchor)), set()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            passage = tuple(words[at : at + 20])
            if passage in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(passage)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(words), sum(gone), kept)
    assert sum(r["n_removed"] for r in got.values()) > 0


@pytest.mark.parametrize("most_per_anchor", [1, 50_000])
def test_bytes_that_occur_elsewhere_go(docs, rows, most_per_anchor):
    got = _by_id(byte_dedup.remove_repeated_bytes(docs, batch_bytes=3000, most_per_anchor=most_per_anchor))
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    counts = Counter(t[a : a + 200] for t in texts.values() for a in range(len(t) - 199))
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if counts[text[at : at + 200]] > 1:
                gone[at : at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(bool(s) for s in bytes(gone).split(b"\0"))
        assert (got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept"])) == (sum(gone), spans, kept)


@pytest.mark.parametrize("batch_bytes", [500, 1 << 20])
def test_every_row_loses_its_own_passages_whatever_its_id(spark, batch_bytes):
    prose = lambda name: "  ".join(f"{name}{k}" for k in range(60))
    texts = [(1, "twice"), (1, "twice"), (2, "single"), (None, "twice"), (None, "nameless"), (None, "nameless"), (None, "alone"), (3, "last")]
    docs = spark.createDataFrame([(i, prose(t), i and i * 10, t) for i, t in texts], "doc_id long, text string, batch int, own string").repartition(3)
    left = lambda found, n: Counter((r["doc_id"], r[n] - r["n_removed"]) for r in found.collect())
    words = left(passage_dedup.remove_repeats(docs, batch_bytes=batch_bytes), "n_words")
    assert words == {(1, 60): 1, (1, 0): 1, (2, 60): 1, (None, 60): 2, (None, 0): 2, (3, 60): 1}
    size = lambda name: len(prose(name))
    found = left(byte_dedup.remove_repeated_bytes(docs, batch_bytes=batch_bytes), "n_bytes")
    assert found == {(1, 0): 2, (2, size("single")): 1, (None, 0): 3, (None, size("alone")): 1, (3, size("last")): 1}
    kept = passage_dedup.without_repeats(docs, batch_bytes=batch_bytes)
    assert kept.columns == docs.columns
    stay = [(1, "twice"), (2, "single"), (None, "nameless"), (None, "alone"), (3, "last")]
    assert Counter(map(tuple, kept.collect())) == Counter((i, prose(t), i and i * 10, t) for i, t in stay)


def test_near_duplicates_form_the_groups_of_all_pairs(docs, rows):
    marks = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    got = _by_id(simhash.group_near_duplicates(docs))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in got.items()} == {i: (marks[i], group[i]) for i in marks}


def test_large_files_of_fingerprints_are_compared_in_parts(spark):
    draw = random.Random(1)
    values = sorted({draw.getrandbits(40) << 8 | 1 << draw.randrange(8) for _ in range(40)} | {1 << k for k in range(30)})
    table = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint long, node long")
    whole, parts = (components.connected_components(simhash.close_links(table, 4, size)) for size in (8192, 5))
    assert sorted(whole.collect()) == sorted(parts.collect()) != []


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "node long, other long")
    assert {r["node"]: r["component"] for r in components.connected_components(chain).collect()} == {i: 0 for i in range(1, 61)} | {101: 100}


def test_archives_come_back_with_revisits(spark):
    long, pages = "é\r\n\r\nWARC/1.1" * 200, [(1, "u", "x"), (2, "u", "x"), (5, None, None)]
    pages += [(i, "http://a/\r\nb", long) for i in (3, 9, 4)]
    path = os.path.join(tempfile.mkdtemp(prefix="vigia-warc-"), "archives")
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), path, 2)
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, path).collect()}
    size = len(long.encode())
    assert got == {1: (1, "response", None), 2: (1, "response", None), 5: (0, "response", None), 9: (size, "response", None),
                   3: (size, "revisit", 9), 4: (size, "revisit", 9)}
    files = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert all(gzip.open(os.path.join(path, f)).read().startswith(b"WARC/1.1\r\n") for f in files)


def test_sources_meet_their_targets(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 200, "b": pytest.approx(2950 * 2 / 3), "c": pytest.approx(2950 / 3), None: 0}
    plan = mixing.plan_mix(docs).collect()
    assert all(0 <= r["copies"] <= 2 for r in plan) and sorted(plan) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_tokens_equal_those_of_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = _by_id(token_counts.count_tokens(docs, path))
    assert {i: r["n_tokens"] for i, r in got.items()} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}


def test_language_model_counts_and_distributes(docs, rows):
    got = _by_id(lm_scoring.score_texts(docs, language_id.in_fold(F.col("doc_id"), 5, 1), batch_bytes=3000))
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [None] for i, t, *_ in rows}
    trained = [i for i in tokens if zlib.crc32(str(i).encode()) % 5 != 1]
    single = Counter(t for i in trained for t in tokens[i])
    pairs = Counter(p for i in trained for p in zip([None, *tokens[i]], tokens[i]))
    total = single.total()
    p = lambda t: (single[t] + 0.5) / (total + 0.5 * (len(single) + 1))
    for i, own in tokens.items():
        base = sum(math.log10(p(t)) for t in own)
        score = sum(math.log10((pairs[h, t] + 2000 * p(t)) / (single[h] + 2000)) for h, t in zip([None, *own], own))
        assert (got[i]["train_tokens"], got[i]["n_known"]) == (total, sum(single[t] > 0 for t in own))
        assert (got[i]["base_score"], got[i]["score"]) == (pytest.approx(base), pytest.approx(score))


def test_quality_keeps_prose_and_drops_symbols(spark):
    draw, common = random.Random(2), quality_rules.COMMON_WORDS[:12]
    prose = lambda: " ".join(draw.choice(common) if draw.random() < 0.5 else "w" + "".join(draw.choices("aeiorst", k=5)) for _ in range(200))
    texts = [prose() for _ in range(80)] + ["#$%& |<> " * 100, " ".join(f"@@{draw.random()}" for _ in range(200)), "same line\n" * 60, "short text", None]
    found = _by_id(quality_rules.judge_quality(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id int, text string, lang string")))
    assert [found[i]["kept"] for i in range(len(texts))] == [True] * 80 + [False] * 5
    assert (found[82]["n_dup_lines"], found[82]["n_repeat_words"], found[84]["n_words"]) == (59, 120, 0)


@pytest.mark.parametrize("junk", [["#$%& |<> 0123 " * 60] * 60, ["#$%& |<> 0123 " * 5000]], ids=["many copies", "one long text"])
def test_junk_does_not_become_the_measure_of_a_language(spark, junk):
    draw, common = random.Random(2), quality_rules.COMMON_WORDS[:12]
    prose = lambda: " ".join(draw.choice(common) if draw.random() < 0.5 else "w" + "".join(draw.choices("aeiorst", k=5)) for _ in range(200))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([prose() for _ in range(80)] + junk)], "doc_id int, text string, lang string")
    found = _by_id(quality_rules.judge_quality(docs))
    assert all(found[i]["kept"] for i in range(80))


def test_languages_are_told_apart(spark, tables):
    table = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    held_out = language_id.in_fold(F.col("doc_id"), 4, 2)
    found = _by_id(language_id.predict(table, language_id.train(table.where(~held_out))))
    truth = [(r["doc_id"], r["lang"]) for r in table.where(held_out & F.col("lang").isNotNull()).collect()]
    assert sum(found[i]["lang_pred"] == lang for i, lang in truth) >= 0.95 * len(truth)
    odd = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.predict(odd, None).collect()} == {("und", 0.0)}


def test_items_are_found_inside_long_texts(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join("w" + str(draw.randrange(3000)) for _ in range(n))
    items = [(k, prose(8 + 9 * k)) for k in range(8)] + [(98, None), (99, "")]
    changed = items[7][1].split()
    changed[0] = "other"
    texts = [prose(4000) + " " + t.upper() + "\n" + prose(50) for _, t in items[:8]] + [prose(500), None, " ".join(changed), "tiny"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, table).collect()} == {(k, k) for k in range(8)} | {(10, 7)}
    assert {r["doc_id"] for r in decontamination.remove_leaks(docs, table).collect()} == {8, 9, 11}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    held = F.lit(False)
    for found in (
        passage_dedup.without_repeats(none), byte_dedup.remove_repeated_bytes(none), simhash.keep_one_per_group(none), mixing.mix_documents(none),
        lm_scoring.score_texts(none, held), quality_rules.judge_quality(none), language_id.predict(none, language_id.train(none)),
        decontamination.find_items(none, none.selectExpr("doc_id as item_id", "text")),
    ):
        assert found.count() == 0
