"""Score texts with a weighted backoff automaton over the words of a corpus.

The automaton has a state for each word that a text can be in, and one root.
From the state h, a word w seen after h in training has an arc of weight
``log10((c(hw) + m p(w)) / (c(h) + m))``. For any other word the failure arc of
weight ``log10(m / (c(h) + m))`` leads to the root, whose arc has the weight
``log10 p(w)`` with ``p(w) = (c(w) + 0.5) / (N + 0.5 (V + 1))``. The weights of
each state thus sum up to a probability of one over known and unknown words.
A text is read once from left to right, and each word leads to its own state.
So all texts of a batch are read together, each with the part of the automaton
that its words can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vigia.llm.corpus_keys import corpus_totals, in_batches, own_totals
from vigia.llm.words import join_hashes, lower_ascii, pieces, text_bytes, word_hashes, word_spans

_END, _ONE = np.uint64(0xE7D), np.uint64(1)


@dataclass(frozen=True)
class Tokens:
    """Keys of the tokens of a batch's texts, of the states they are read in, and of the arcs they take."""

    words: np.ndarray
    states: np.ndarray
    arcs: np.ndarray
    first: np.ndarray  # of each text


def read_tokens(table: pa.Table) -> Tokens:
    """Lower-cased words and one end of every text; the state before a text is the one after an end."""
    parts, sizes = [], []
    for part in pieces(table, "text"):
        data, offsets = text_bytes(part["text"])
        data = lower_ascii(data)
        starts, ends, before = word_spans(data, offsets)
        parts.append(np.insert(word_hashes(data, starts, ends), before[1:], _END))
        sizes.append(np.diff(before) + 1)
    words, sizes = np.concatenate(parts) | _ONE, np.concatenate(sizes)
    states = np.concatenate(([_END | _ONE], words[:-1]))
    return Tokens(words, states, join_hashes(states, words) & ~_ONE, np.cumsum(sizes) - sizes)


def score_texts(docs: DataFrame, held_out: Column, prior: float = 2000.0, batch_bytes: int = 12 << 20) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Reads doc_id and text. Null and blank texts consist of their end alone.
    Without training rows every token is unknown, with probability one.
    ``prior`` is m above: the weight of the single-word distribution in each
    state. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (all words read from the root) and
    score, both as log10 of the text's probability.
    """
    batches, count = in_batches(docs, batch_bytes, held_out=held_out)

    def distinct(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate((tokens.words, tokens.arcs)), return_inverse=True)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = read_tokens(table)
        keys, place = distinct(tokens)
        sizes = np.diff(tokens.first, append=len(tokens.words))
        trains = np.repeat(~table["held_out"].to_numpy(), sizes)
        return keys, np.bincount(place, np.concatenate((trains, trains)), len(keys))

    def score(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = read_tokens(table)
        seen = own_totals(answers)[distinct(tokens)[1]]
        known, followed = seen[: len(tokens.words)], seen[len(tokens.words) :]
        end = np.flatnonzero(tokens.words == (_END | _ONE))[0]
        in_state = np.concatenate((known[end : end + 1], known[:-1]))
        total, distinct_words = sum(answers["marked_total"].to_pylist()), sum(answers["marked_keys"].to_pylist())
        single = (known + 0.5) / (total + 0.5 * (distinct_words + 1))
        steps = np.log10((followed + prior * single) / (in_state + prior))
        per_text = lambda values: np.add.reduceat(values, tokens.first)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"],
            "n_tokens": np.diff(tokens.first, append=len(tokens.words)), "n_known": per_text((known > 0).astype(np.int64)),
            "train_tokens": np.full(table.num_rows, total), "base_score": per_text(np.log10(single)), "score": per_text(steps),
        })

    answers = corpus_totals(batches, keys_of, count, from_all=True)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(score, schema)
