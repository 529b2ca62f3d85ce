"""Identify the language of texts by their character n-grams.

A multinomial logistic regression on TF-IDF values of hashed character
n-grams. It is trained with follow-the-regularised-leader, whose L1 part
leaves most weights at zero, and its probabilities are calibrated with one
temperature on rows that the training does not see.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.words import pieces

LENGTHS = (1, 2, 3)
FEATURES = 1 << 16
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class TrainingSettings:
    """``rows_per_language`` bounds the labelled sample that the weights are fitted on."""

    rows_per_language: int = 800
    passes: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    held_back: float = 0.2
    seed: int = 5


@dataclass(frozen=True)
class LanguageModel:
    """``scores[l, f]`` is the weight of n-gram f for language l times its inverse document frequency."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per language."""
        starts, grams = text_grams(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for features in grams:
            for k, table in enumerate(self.scores):
                sums[:, k] += np.add.reduceat(table[features], starts.ravel(), dtype=np.float64)[::2]
        length = np.maximum(1, starts[:, 1] - starts[:, 0])[:, None] * len(LENGTHS)
        return softmax((sums / length + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def text_grams(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """First and last position of each text, and for each length the n-gram that starts at each position.

    Texts are lower-cased and set apart by blanks, which also end their last
    n-grams.
    """
    gap = " " * max(LENGTHS)
    joined = gap.join(t.lower() for t in texts) + gap
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(t.lower()) for t in texts], np.int64)
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    mixed, grams = np.zeros(len(codes), np.uint32), []
    for n in LENGTHS:
        mixed = mixed * np.uint32(2654435761) + np.concatenate((codes[n - 1 :], np.full(n - 1, 32, np.uint32))) + np.uint32(n)
        grams.append((mixed * np.uint32(2246822519)) >> np.uint32(16))
    return np.stack((starts, starts + sizes), axis=1), grams


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for part in pieces(pa.Table.from_batches([batch]), "text"):
            starts, grams = text_grams([t or "" for t in part["text"].to_pylist()])
            for first, last in starts:
                seen = np.zeros(FEATURES, bool)
                for features in grams:
                    seen[features[first:last]] = True
                found += seen
    held = np.flatnonzero(found)
    yield pa.record_batch({"feature": pa.array(held, pa.int64()), "documents": pa.array(found[held])})


def inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """One value per feature, from all labelled texts; the result has a fixed size."""
    counts = labelled.select("text").mapInArrow(_document_counts, "feature long, documents long")
    rows = counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas()
    documents = np.zeros(FEATURES)
    documents[rows["feature"]] = rows["documents"]
    return np.log((1 + labelled.count()) / (1 + documents)) + 1


def _tf_idf(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    starts, grams = text_grams(texts)
    rows = []
    for first, last in starts:
        features, counts = np.unique(np.concatenate([g[first:last] for g in grams]), return_counts=True)
        rows.append((features, counts / max(1, (last - first) * len(LENGTHS)) * idf[features]))
    return rows


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, settings: TrainingSettings) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader with elastic-net penalties; weights per language and feature, and biases."""
    z, n = np.zeros((languages, FEATURES + 1)), np.zeros((languages, FEATURES + 1))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[:, at]) * settings.l1 - z[:, at]
        return np.where(np.abs(z[:, at]) > settings.l1, pull / ((settings.smoothing + np.sqrt(n[:, at])) / settings.rate + settings.l2), 0)

    order = np.random.default_rng(settings.seed)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            features, values = np.append(rows[i][0], FEATURES), np.append(rows[i][1] * 30, 1.0)
            own = weights(features)
            error = softmax(own @ values) - (np.arange(languages) == labels[i])
            slope = error[:, None] * values
            grown = n[:, features] + slope**2
            z[:, features] += slope - (np.sqrt(grown) - np.sqrt(n[:, features])) / settings.rate * own
            n[:, features] = grown
    fitted = weights(slice(None))
    return fitted[:, :-1] * 30, fitted[:, -1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest."""
    tried = np.geomspace(0.2, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(documents: DataFrame, settings: TrainingSettings = TrainingSettings()) -> LanguageModel | None:
    """Fit a model on text and lang of ``documents``; None if no row has both.

    Document frequencies cover every labelled row. Weights and temperature
    are fitted on about ``rows_per_language`` different texts of each language,
    chosen by a hash of the text, or on all if there are fewer. Copies of a
    text count as one, so none of them can crowd out the others.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    mark = F.xxhash64("text", F.lit(settings.seed))
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct(mark, 0.02).alias("texts")).collect()}
    if not counts:
        return None
    idf, languages = inverse_document_frequencies(labelled), sorted(counts)
    # a little room, as the numbers of texts are estimates: a language with few texts keeps them all
    rates = F.create_map(*(F.lit(x) for k in languages for x in (k, 1.1 * settings.rows_per_language / counts[k])))
    drawn = labelled.where(F.pmod(mark, F.lit(1_000_000)) / 1e6 < rates[F.col("lang")])
    sample = drawn.groupBy("lang", mark.alias("mark")).agg(F.min("text").alias("text")).orderBy("lang", "text").toPandas()
    rows, labels = _tf_idf(list(sample["text"]), idf), np.array([languages.index(x) for x in sample["lang"]])
    back = np.random.default_rng(settings.seed).random(len(rows)) < settings.held_back
    weights, bias = fit_weights([r for r, b in zip(rows, back) if not b], labels[~back], len(languages), settings)
    logits = np.array([weights[:, f] @ v + bias for (f, v), b in zip(rows, back) if b]).reshape(-1, len(languages))
    temperature = fit_temperature(logits, labels[back]) if back.any() else 1.0
    return LanguageModel(languages, (weights * idf).astype(np.float32), bias, temperature)


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language and probability of every document: doc_id, lang_pred, score.

    Only the text is looked at. A null text, one without a letter, and every
    text if there is no model, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.languages, model.scores, model.bias, model.temperature))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value and LanguageModel(*shared.value)
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), "text"):
                texts = [t or "" for t in part["text"].to_pylist()]
                known = np.array([own is not None and _LETTER.search(t) is not None for t in texts], bool)
                names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    odds = own.probabilities([t for t, k in zip(texts, known) if k])
                    names[known] = np.array(own.languages, object)[odds.argmax(axis=1)]
                    scores[known] = odds.max(axis=1)
                yield from pa.table({"doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": scores}).to_batches()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.5) -> DataFrame:
    """The documents with a letter whose likeliest language has at least ``least_score``, with all their columns.

    Without a model nothing can be said of the languages, and every document
    with a letter stays. Each row is judged by itself, whatever its doc_id.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # Arrow functions take no names with dots
    text = f"c{docs.columns.index('text')}"
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.languages, model.scores, model.bias, model.temperature))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value and LanguageModel(*shared.value)
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), text):
                texts = [t or "" for t in part[text].to_pylist()]
                stays = np.array([_LETTER.search(t) is not None for t in texts], bool)
                if own is not None and stays.any():
                    stays[stays] = own.probabilities([t for t, s in zip(texts, stays) if s]).max(axis=1) >= least_score
                yield from part.filter(pa.array(stays)).to_batches()

    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves the remainder ``fold``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))
