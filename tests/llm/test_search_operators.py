"""Lexical search, vector search and the conversation trie against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import conversation_trie, lexical_search, vector_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_documents_are_ranked_as_by_a_plain_scan(spark, block_bytes):
    draw, words = random.Random(5), ["the", "of", "Río", "ÑANDÚ", "x1", "stone", "water's", "a-b", "light", "über"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(120)]
    texts += [None, "", "?!", texts[3], texts[3], "stone " * 20_000]
    docs = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "the stone", 7)]
    items = [(1, "the stone of light"), (2, "THE stone, of water"), (2, "über"), (3, None), (4, "absent"), (None, "the"), (5, "x1 ñandÚ the of")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string, score int").repartition(5), spark.createDataFrame(items, "item_id long, text string"), 10, block_bytes
    )
    counts = [(i, Counter(_terms(t))) for i, t, _ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(_terms(text))
    want = []
    for item in filter(None, asked):
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in other for _, other in counts) + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked[item] if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        want += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10])]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_shared_sums_add_up_to_every_item():
    draw = np.random.default_rng(2)
    items = [np.unique(draw.integers(0, 40, 15)).astype(np.uint64) for _ in range(30)]
    sums = lexical_search.share_sums(items)
    values = draw.integers(0, 100, (len(sums.terms), 4))
    assert (sums.totals(values) == [values[np.isin(sums.terms, own)].sum(axis=0) for own in items]).all()
    assert sum(map(len, sums.steps)) + sum(map(len, sums.items)) < 0.8 * sum(map(len, items))


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")


def test_nearest_vectors_reach_nearly_all_of_a_plain_search(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[100:700] = vectors[40]  # copies
    table = _vectors(spark, [(i, v.tolist(), 1) for i, v in enumerate(vectors)])
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, shard_rows=900, block_rows=60).collect()
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 3000, 20):
        products = (exact * exact[q]).sum(axis=1)
        products[q] = -np.inf
        want = np.lexsort((np.arange(3000), -products))[:20]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in got] == list(range(1, 21)) and all(s == pytest.approx(products[v]) for _, v, s in got)
        assert all((-a[2], a[1]) < (-b[2], b[1]) for a, b in zip(got, got[1:]))
        hits += len(set(want) & {v for _, v, _ in got})
    assert hits >= 0.95 * 150 * 20


def test_odd_vectors_take_no_part(spark):
    odd = [(0, [1.0, 0.0], 1), (0, [2.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, None, 1), (3, [0.0, 0.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1),
           (6, [float("inf"), 1.0], 1), (7, [], 1), (8, [1.0, 1.0, 1.0], 1), (9, [-1.0, 0.0], 1), (None, [1.0, 1.0], 1), (20, [9.0], 1)]
    found = vector_search.nearest_vectors(_vectors(spark, odd), F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.5), (0, 2, 9, -1.0)]
    assert vector_search.nearest_vectors(_vectors(spark, []), F.lit(True)).count() == 0


def _plain_trie(sequences):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, Counter()
    for path in sorted(members, key=len, reverse=True):
        own = children[path]
        leaves[path] = sum(leaves[c] for c in own) or 1
        saved[path] = sum(saved[c] for c in own) + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)
        ends = ",".join(map(str, sorted(c for c in members[path] if sequences[c] == path)))
        above = min(members[path[:-1]]) if path else None
        out[min(members[path]), len(path), above, len(members[path]), len(own), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("container_size", [2, 10_000])
def test_trie_has_the_nodes_of_all_prefixes(spark, container_size):
    draw = random.Random(6)
    # invented chat turns
    sequences = {c: tuple((draw.choice(["user", ""]), draw.choice(["hi there", "", "so  it goes"])) for _ in range(draw.randrange(7))) for c in range(-20, 150)}
    sequences |= {c: (("user", "hi there"), ("assistant", "always the same words")) for c in range(200, 400)}
    sequences[500] = tuple(("user", f"turn {k}") for k in range(3000))
    rows = [(c, None if k == 0 else k, *(x or None for x in t), "x") for c, turns in sequences.items() for k, t in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(7)
    members = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    found = conversation_trie.build_trie(conversation_trie.digest_turns(turns), members, container_size)
    assert Counter(map(tuple, found.collect())) == _plain_trie(sequences)


def test_trie_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.build_trie(conversation_trie.digest_turns(none)).count() == 0
