"""Rank all documents for many items at once, and compute what the items share only once.

The items' sets of terms are cut into parts that several of them hold: again
and again, the two parts that most items have in common become one part. What comes out is a graph of sums. For each block of documents, an accumulator is
filled for every term and added up along the graph, so that a shared part is
summed once for all items above it. Each task keeps its best documents of
every item, and these meet in a last ranking.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.words import lower_ascii, pieces, text_bytes, word_hashes, word_spans

# Terms are runs of digits, letters and all characters beyond ASCII: every other byte becomes a blank.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)


def document_terms(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of all texts in a row, A-Z as a-z, and the number of terms before each text and in all."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(_TERM_BYTES[data])
    starts, ends, before = word_spans(data, offsets)
    return word_hashes(data, starts, ends), before


@dataclass(frozen=True)
class SharedSums:
    """A graph of sums: the first parts are single terms, each later one is the sum of two before it.

    ``steps`` holds the two sides of the later parts in rounds; a round only
    needs the rounds before it. ``items`` has for each item the parts that
    add up to it.
    """

    terms: np.ndarray
    steps: list[np.ndarray]
    items: list[np.ndarray]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """One row per item, from one row per term."""
        size = len(self.terms) + sum(len(s) for s in self.steps)
        parts = np.empty((size, values.shape[1]), np.int64)
        parts[: len(values)], at = values, len(values)
        for pairs in self.steps:
            np.add(parts[pairs[:, 0]], parts[pairs[:, 1]], out=parts[at : at + len(pairs)])
            at += len(pairs)
        return np.stack([parts[own].sum(axis=0) for own in self.items]) if self.items else parts[:0]


def share_sums(items: list[np.ndarray], looked_at: int = 24) -> SharedSums:
    """Find the parts that sets of terms have in common.

    In every round each item joins pairs of its parts that other items hold
    too, the most frequent pairs first, until no two items share a pair. Only
    the ``looked_at`` most common parts of an item are paired, so the work
    grows with the number of items and not with the square of their terms.
    """
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *items]))
    rows = [set(np.searchsorted(terms, own).tolist()) for own in items]
    steps, size = [], len(terms)
    while True:
        held = Counter(part for row in rows for part in row)
        common = [sorted((p for p in row if held[p] > 1), key=lambda p: (-held[p], p))[:looked_at] for row in rows]
        pairs = Counter(pair for row in common for pair in combinations(sorted(row), 2))
        joined: dict[tuple[int, int], int] = {}
        for row, parts in zip(rows, common):
            shared = [pair for pair in combinations(sorted(parts), 2) if pairs[pair] > 1]
            for pair in sorted(shared, key=lambda pair: (-pairs[pair], pair)):
                if row.issuperset(pair):
                    row.difference_update(pair)
                    row.add(joined.setdefault(pair, size + len(joined)))
        if not joined:
            return SharedSums(terms, steps, [np.array(sorted(row), np.int64) for row in rows])
        steps.append(np.array(list(joined), np.int64))
        size += len(joined)


def _known(terms: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the asked terms that are in the sorted ``terms``, and their places there."""
    place = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
    at = np.flatnonzero(terms[place] == asked)
    return at, place[at]


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and for each of ``terms`` the documents that hold it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), "text"):
                found, before = document_terms(part["text"])
                filled, total = filled + np.count_nonzero(np.diff(before)), total + len(found)
                at, place = _known(terms, found)
                row = np.searchsorted(before, at, "right") - 1
                holding += np.bincount(np.unique(row * len(terms) + place) % len(terms), minlength=len(terms))
        held = np.flatnonzero(holding)
        yield pa.record_batch({"term": pa.array([-2, -1, *held], pa.int64()), "n": pa.array([filled, total, *holding[held]], pa.int64())})

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(rows["term"], rows["n"]))
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(terms))], np.int64)


def _search_block(docs: DataFrame, items: list[tuple[int, np.ndarray]], k: int, at_once: int = 512) -> DataFrame:
    """Each task's ``k`` best documents of each item: item_id, doc_id, score."""
    ids, sums = np.array([i for i, _ in items], np.int64), share_sums([terms for _, terms in items])
    documents, length, holding = _statistics(docs, sums.terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        return item[place < k], doc[place < k], score[place < k]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, least = (np.zeros(0, np.int64),) * 3, np.ones(len(ids), np.int64)
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), "text"):
                found, before = document_terms(part["text"])
                doc_ids = part["doc_id"].to_numpy()
                at, place = _known(sums.terms, found)
                row = np.searchsorted(before, at, "right") - 1
                keys, often = np.unique(row * len(sums.terms) + place, return_counts=True)
                row, place = np.divmod(keys, len(sums.terms))
                norm = 50 + 50 * np.diff(before) * documents // length if length else np.zeros(len(doc_ids), np.int64)
                value = weights[place] * (1_000_000_000 * often // (1000 * often + 20 * norm[row]))
                gained = [kept]
                for first in range(0, len(doc_ids), at_once):
                    mine = slice(*np.searchsorted(row, (first, first + at_once)))
                    filled = np.zeros((len(sums.terms), min(at_once, len(doc_ids) - first)), np.int64)
                    filled[place[mine], row[mine] - first] = value[mine]
                    scores = sums.totals(filled)
                    item, doc = np.nonzero(scores >= least[:, None])
                    gained.append((item, doc_ids[first + doc], scores[item, doc]))
                kept = best(*(np.concatenate(x) for x in zip(*gained)))
                last = np.flatnonzero(np.bincount(kept[0], minlength=len(ids)) == k)
                least[last] = kept[2][np.searchsorted(kept[0], last, "right") - 1]  # ties may still have a smaller id
        yield pa.record_batch({"item_id": ids[kept[0]], "doc_id": kept[1], "score": kept[2]})

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` documents of the highest score for each item: item_id, rank, doc_id, score.

    Reads doc_id and text, item_id and text. A document's score is the sum
    over the item's different terms of a weight that falls with the
    documents that hold the term, times a part that grows with the term's
    occurrences and falls with the document's length, all in whole numbers.
    Documents that share no term with an item are not ranked for it, and equal
    scores go by ascending doc_id. Null and empty texts have no term. Rows with
    one item_id are one item with the terms of all; rows without an id, of
    either table, are not ranked, though such documents count in all
    statistics. The items run in blocks of about ``block_bytes`` of text, each
    over all documents, so a task's memory grows with neither table.
    """
    named = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = None
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        terms, before = document_terms(rows["text"])
        own: dict[int, list[np.ndarray]] = {}
        for n, item in enumerate(rows["item_id"].to_pylist()):
            own.setdefault(item, []).append(terms[before[n] : before[n + 1]])
        sets = [(i, np.unique(np.concatenate(t))) for i, t in sorted(own.items())]
        sets = [(i, t) for i, t in sets if len(t)]
        if sets:
            part = _search_block(docs, sets, k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # in two steps, so that no task ranks the candidates of all tasks at once
    order = (F.desc("score"), F.col("doc_id"))
    place = lambda *keys: F.row_number().over(Window.partitionBy("item_id", *keys).orderBy(*order))
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn("rank", place("part")).where(F.col("rank") <= k)
    return found.withColumn("rank", place()).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
