"""Remove byte strings that occur more than once in the corpus, with a logarithmic family of suffix arrays.

Batches of documents come to a shard one after the other. The suffixes of each
new batch are sorted and merge-scanned against the levels that the shard
already has, which finds the long strings that both hold. The new array then
becomes a level, and levels of equal size merge, so n batches leave at most
log n levels and each suffix is merged log n times. As only matches of one
fixed length count, suffixes are compared by a 64-bit hash of that many bytes
and not letter by letter: equal strings still lie side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigia.llm.repeats import Passages, Stretches, bytes_of, covered_units, in_order, passage_places, repeated_passages
from vigia.llm.words import run_hashes, text_bytes

#: Runs of this many bytes seldom recur by chance, so few strings that occur once are sent to a shard.
ANCHOR_BYTES = 64


@dataclass
class IndexFamily:
    """Sorted suffix arrays in levels: the k-th holds the suffixes of 2**k batches, or is empty."""

    levels: list[tuple[np.ndarray, np.ndarray] | None] = field(default_factory=list)

    def add(self, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Take in a batch; the places, new and old, of strings that it shares with earlier batches."""
        order = np.argsort(keys)
        own, found = (keys[order], places[order]), []
        for level in filter(None, self.levels):
            at = np.searchsorted(level[0], own[0])
            same = level[0][np.minimum(at, len(level[0]) - 1)] == own[0] if len(level[0]) else np.zeros(len(own[0]), bool)
            found += [own[1][same], level[1][at[same]]]
        size = 0
        while size < len(self.levels) and self.levels[size] is not None:
            own, self.levels[size], size = self._merge(self.levels[size], own), None, size + 1
        self.levels[size : size + 1] = [own]
        return np.concatenate(found) if found else places[:0]

    @staticmethod
    def _merge(one: tuple, two: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Both arrays in order; of a string in both, the place in the first stays, which has been reported."""
        keys, places = np.concatenate((one[0], two[0])), np.concatenate((one[1], two[1]))
        order = np.argsort(keys, kind="stable")  # merges the two sorted runs
        keys, places = keys[order], places[order]
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
        return keys[fresh], places[fresh]


def _in_other_batches(held: Stretches, length: int, step: int) -> np.ndarray:
    """Whether each string of a shard came with more than one batch."""
    places = passage_places(held)
    keys = run_hashes(held.units.parts, length, step)[places]
    batch = np.repeat(held.batch, held.counts)
    family, shared = IndexFamily(), np.zeros(len(keys), bool)
    for own in np.unique(batch):
        at = np.flatnonzero(batch == own)
        shared[family.add(keys[at], at)] = True
    return shared


def remove_repeated_bytes(docs: DataFrame, length: int = 200, batch_bytes: int = 4 << 20, most_per_anchor: int = 50_000) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Reads doc_id (an integer) and text, taken as UTF-8. All copies go, the
    first included, and copies may overlap or lie in one document. Every row
    counts by itself, also where its doc_id is null or repeated. Strings
    are judged on the texts as given. ``length`` is a multiple of 8. Null,
    empty and shorter texts lose nothing. Returns doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the remaining bytes, which may
    begin or end within a character.
    """
    search = Passages(bytes_of, length, min(ANCHOR_BYTES, length), most_per_anchor)

    def repeated_here(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(rank, minlength=len(at))[rank] > 1

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        table = in_order(table)
        units = bytes_of(*text_bytes(table["text"]))
        gone, cuts = covered_units(spans, units, length), units.before
        starts = np.zeros(len(gone), bool)
        starts[1:] = ~gone[:-1]
        starts[cuts[:-1][cuts[:-1] < len(gone)]] = True
        per_text = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[cuts])
        kept = [units.data[a:b][~gone[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(cuts), "n_removed": per_text(gone), "n_spans": per_text(gone & starts), "kept": pa.array(kept, pa.binary())})

    batches, spans = repeated_passages(docs, search, lambda held: _in_other_batches(held, length, 8), repeated_here, batch_bytes)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return batches.groupBy("batch").cogroup(spans.groupBy("batch")).applyInArrow(cut, schema)
