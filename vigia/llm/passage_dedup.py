"""Remove passages of words that occurred earlier in the corpus, found with an FM-index per shard."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from vigia.llm.columns import own as column
from vigia.llm.fm_index import FmIndex, in_phases
from vigia.llm.repeats import Passages, Stretches, covered_units, in_order, passage_places, repeated_passages, words_of
from vigia.llm.words import join_hashes, run_hashes, text_bytes


def _later(held: Stretches, length: int) -> np.ndarray:
    """Whether each passage of a shard also starts earlier, in a row before it or in the same.

    Stretches with equal words are searched once, as the earliest of them;
    the others are repeated as a whole. The index holds all searched
    stretches, and each of their passages is looked up in it.
    """
    places, owner = passage_places(held), np.repeat(np.arange(len(held.counts)), held.counts)
    runs = run_hashes(held.units.parts, length)
    ends = np.cumsum(held.counts)
    text = join_hashes(runs[places[ends - held.counts]], runs[places[ends - 1]]) + held.counts.astype(np.uint64)
    age = np.lexsort((held.starts, held.rows, held.batch, held.docs))
    _, earliest, same = np.unique(text[age], return_index=True, return_inverse=True)
    searched = np.zeros(len(age), bool)
    searched[age[earliest]] = True
    later = ~searched[owner]

    # a zero ends each stretch, and grams that reach it are zero too: no pattern goes on into the next stretch
    sizes = np.diff(held.units.before)
    used = np.repeat(searched, sizes)
    ends = np.cumsum(sizes[searched])
    units = np.insert(held.units.parts[used], ends, 0)
    gram = math.gcd(length, 4)
    grams = np.append(np.unique(run_hashes(units, gram), return_inverse=True)[1] + 1, np.zeros(gram - 1, np.int64))
    stops = ends + np.arange(len(ends))
    grams[np.maximum(0, stops[:, None] - np.arange(gram))] = 0
    symbols, moved = in_phases(grams, gram)
    asked = np.flatnonzero(~later)
    shift = np.cumsum(used) - used + np.repeat(np.cumsum(searched) - searched, sizes)
    found, interval = FmIndex(symbols, length // gram).repeated(symbols, moved[shift[places[asked]]], length // gram)
    found = asked[found]
    turn = np.argsort(age)
    order = np.lexsort((places[found] - held.units.before[owner[found]], turn[owner[found]], interval))
    later[found[order]] = np.concatenate(([False], np.diff(interval[order]) == 0))[: len(order)]
    return later


def _cut(table: pa.Table, spans: pa.Table, length: int) -> pa.Table:
    """What :func:`remove_repeats` returns for a batch, row by row."""
    units = words_of(*text_bytes(table["text"]))
    gone = covered_units(spans, units, length)
    per_text = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[units.before])
    data, kept = units.data.tobytes(), []
    for a, b in zip(units.before[:-1], units.before[1:]):
        left = np.flatnonzero(~gone[a:b]) + a
        kept.append(b" ".join([data[s:e] for s, e in zip(units.starts[left].tolist(), units.ends[left].tolist())]).decode("utf-8", "replace"))
    return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(units.before), "n_removed": per_text(gone), "kept_text": pa.array(kept, pa.string())})


def _in_cut_batches(
    docs: DataFrame, finish: Callable[[pa.Table, pa.Table], pa.Table], schema: StructType | str,
    length: int = 20, batch_bytes: int = 8 << 20, most_per_anchor: int = 50_000, **more: Column,
) -> DataFrame:
    """What ``finish`` makes of each batch of documents, with the columns of ``more``, and of its rows after the cut."""
    search = Passages(words_of, length, max(1, length // 5), most_per_anchor)

    def not_first(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at[rank] != np.arange(len(rank))

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        table = in_order(table)
        return finish(table, _cut(table, spans, length))

    batches, spans = repeated_passages(docs, search, lambda held: _later(held, length), not_first, batch_bytes, 4, **more)
    return batches.groupBy("batch").cogroup(spans.groupBy("batch")).applyInArrow(cut, schema)


def remove_repeats(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove the words of passages of ``length`` words (20) that also start earlier in the corpus.

    Reads doc_id (an integer) and text. Earlier means a smaller doc_id, or the
    same row and an earlier word. Every row counts by itself: rows with one
    doc_id follow each other in the order of their texts, and rows without
    one come last. Passages are judged on the texts as given, not on what is
    left of them. Null, blank and shorter texts lose nothing. ``batch_bytes``
    bounds the text that a task holds, and ``most_per_anchor`` is that of
    :class:`Passages`. Returns doc_id, n_words, n_removed and kept_text, the
    remaining words joined by single spaces.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return _in_cut_batches(docs, lambda table, cut: cut, schema, **settings)


def without_repeats(docs: DataFrame, **settings: int) -> DataFrame:
    """The documents with repeated passages cut out of their texts; a document of which no word is left goes.

    Takes the settings of :func:`remove_repeats`. Texts without a repeated
    passage stay exactly as they are, and so do all other columns.
    """
    others = [c for c in docs.columns if c != "text"]
    own = F.struct(*(column(docs, c).alias(f"c{i}") for i, c in enumerate(others)))
    own_type = docs.select(own.alias("own")).schema["own"].dataType

    def replace(table: pa.Table, cut: pa.Table) -> pa.Table:
        changed = pc.greater(cut["n_removed"], 0)
        text = pc.if_else(changed, cut["kept_text"], table["text"])
        rest = table["own"].cast(to_arrow_type(own_type))  # times come in the session's zone and go back in UTC
        return pa.table({"text": text, "own": rest}).filter(pc.invert(pc.and_(changed, pc.equal(cut["kept_text"], ""))))

    schema = StructType([StructField("text", docs.schema["text"].dataType), StructField("own", own_type)])
    found = _in_cut_batches(docs, replace, schema, **settings, own=own)
    return found.select(*(F.col("text") if c == "text" else F.col(f"own.c{others.index(c)}").alias(c) for c in docs.columns))
