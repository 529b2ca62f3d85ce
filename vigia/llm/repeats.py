"""Find long passages that occur more than once in a corpus, shard by shard.

Passages are runs of a fixed number of units (words or bytes). Of the short
runs of units within a passage, the one with the smallest hash is its anchor.
Equal passages have equal anchors, so all copies of a passage meet in the shard
of their anchor, and neighbouring passages mostly travel together as one
stretch of text. Only anchors that occur more than once in the corpus are
sent, and each batch of documents sends each passage once. What a shard does
with its stretches is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vigia.llm.corpus_keys import corpus_totals, in_batches, own_totals
from vigia.llm.words import loads, mix, run_hashes, text_bytes, word_hashes, word_spans


@dataclass(frozen=True)
class Units:
    """Units of the texts of a batch: where each starts and ends, and the number before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray
    parts: np.ndarray  # hash of ``step`` units from each unit on
    step: int


def words_of(data: np.ndarray, offsets: np.ndarray) -> Units:
    starts, ends, before = word_spans(data, offsets)
    return Units(data, starts, ends, before, word_hashes(data, starts, ends), 1)


def bytes_of(data: np.ndarray, offsets: np.ndarray) -> Units:
    places = np.arange(len(data), dtype=np.int32)
    return Units(data, places, places + np.int32(1), offsets, mix(loads(data)[:-1]), 8)


@dataclass(frozen=True)
class Passages:
    """Search for passages of ``length`` units with anchors of ``anchor`` units, both multiples of the units' step.

    Passages of an anchor that occurs over ``most_per_anchor`` times travel
    one by one to the shard of their own hash, so that a shard stays small
    however common an anchor is.
    """

    units: Callable[[np.ndarray, np.ndarray], Units]
    length: int
    anchor: int
    most_per_anchor: int = 50_000


@dataclass(frozen=True)
class Stretches:
    """Stretches of text in one shard, each ``counts`` passages long, from unit ``starts`` of row ``rows`` of its batch on.

    ``docs`` are the rows' ids, the largest possible number for rows without one.
    """

    units: Units
    batch: np.ndarray
    docs: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def runs_of_true(mask: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of true values; a run also ends before each true value of ``breaks``."""
    before = np.concatenate(([False], mask[:-1])) if len(mask) else mask
    first = mask & ~before if breaks is None else mask & (~before | breaks)
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(np.concatenate((mask, [False]))[1:] < mask) + 1 if len(mask) else starts
    if breaks is None:
        return starts, ends - starts
    bounds = np.append(starts, len(mask))
    stops = ends[np.searchsorted(ends, starts, "right")]
    return starts, np.minimum(stops, bounds[1:]) - starts


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` units lies in one of the spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _anchors(units: Units, search: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First unit of each passage, its anchor, and whether a new run of passages with one anchor starts there."""
    room = len(units.starts) - search.length + 1
    if room <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = run_hashes(units.parts, search.anchor, units.step)[: room + search.length - search.anchor]
    anchors = _smallest(grams, search.length - search.anchor + 1)
    cut = np.maximum(units.before[:-1], units.before[1:] - search.length + 1)
    inside = covered(len(units.starts), units.before[:-1], cut - units.before[:-1])[:room]
    new = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    new[units.before[:-1][units.before[:-1] < room]] = True
    first = np.flatnonzero(inside)
    return first, anchors[first], new[first]


def _anchor_counts(units: Units, search: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchors, and how often each occurs: once for each run of passages, and again if it recurs within one."""
    first, anchors, new = _anchors(units, search)
    runs, recurs = np.flatnonzero(new), np.zeros(0, bool)
    if len(runs):
        begin = first[runs]
        end = begin + np.diff(runs, append=len(anchors)) - 1
        reach = search.length - search.anchor + 1
        near = np.lib.stride_tricks.sliding_window_view(run_hashes(units.parts, search.anchor, units.step), reach)
        leftmost = begin + (near[begin] == anchors[runs, None]).argmax(axis=1)
        rightmost = end + reach - 1 - (near[end] == anchors[runs, None])[:, ::-1].argmax(axis=1)
        recurs = leftmost != rightmost
    keys, place = np.unique(anchors[runs], return_inverse=True)
    return keys, np.bincount(place, 1 + recurs, len(keys)).astype(np.int64)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans in a row."""
    sizes = (ends - starts).astype(np.int64)
    shift = starts - (np.cumsum(sizes) - sizes)
    return data[np.repeat(shift, sizes) + np.arange(sizes.sum())]


SENT = "shard int, batch int, settled boolean, text binary, sizes binary, docs binary, rows binary, starts binary, counts binary"
SPANS = "batch int, rows binary, starts binary, counts binary"


def in_order(table: pa.Table) -> pa.Table:
    """The rows of a batch in the order that numbers them: by doc_id, then text, nulls last.

    Ids may be missing or repeated. Rows that are equal in both columns may
    swap numbers, which changes nothing as their passages are the same.
    """
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def repeated_passages(
    docs: DataFrame, search: Passages, flag: Callable[[Stretches], np.ndarray], settle: Callable[[np.ndarray, np.ndarray], np.ndarray],
    batch_bytes: int, shards_per_batch: int = 1, **more: Column,
) -> tuple[DataFrame, DataFrame]:
    """Batches of documents, and for each batch the spans of passages to act on.

    ``settle`` gets the rank of each likely passage's text and, by rank, where in
    these passages the text comes first in the
    batch, and says which passages to act on whatever other batches hold;
    ``flag`` says so of the passages of a shard's stretches. Spans are rows
    of packed arrays: row of the batch :func:`in_order`, first unit, number of
    passages. The batches also hold the columns of ``more``.
    """
    batches, count = in_batches(docs, batch_bytes, **more)
    shards = count * shards_per_batch
    ordered = lambda table: in_order(table.select(["doc_id", "text"]))
    units_of = lambda table: search.units(*text_bytes(table["text"]))

    def send(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        ids, units = pa.compute.fill_null(table["doc_id"].cast(pa.int64()), 2**63 - 1).to_numpy(), units_of(table)
        first, anchors, new = _anchors(units, search)
        totals, keys = own_totals(answers), np.unique(anchors)
        runs = np.flatnonzero(new)
        total = np.repeat(totals[np.searchsorted(keys, anchors[runs])], np.diff(runs, append=len(anchors)))
        likely = np.flatnonzero(total > 1)
        texts = run_hashes(units.parts, search.length, units.step)[first[likely]]
        _, at, rank = np.unique(texts, return_index=True, return_inverse=True)
        sends, done = np.zeros(len(first), bool), np.zeros(len(first), bool)
        sends[likely[at]] = True
        done[likely] = settle(rank, at)
        common = total > search.most_per_anchor
        in_run = np.arange(len(first)) - np.repeat(runs, np.diff(runs, append=len(anchors)))
        breaks = common | (in_run % search.length == 0)  # the latter also bounds the length of a stretch
        shard_of = np.zeros(len(first), np.int64)
        shard_of[likely] = np.where(common[likely], mix(texts), mix(anchors[likely])) % np.uint64(shards)

        def rows(mask: np.ndarray, settled: bool) -> list[dict]:
            starts, counts = runs_of_true(mask, breaks)
            to = np.full(len(starts), key[0].as_py() % shards) if settled else shard_of[starts]
            order = np.argsort(to, kind="stable")
            starts, counts, to = starts[order], counts[order], to[order]
            units_at = first[starts]
            row = np.searchsorted(units.before, units_at, "right") - 1
            cuts, packed = np.flatnonzero(np.diff(to, prepend=-1)), []
            for a, b in zip(cuts, np.append(cuts[1:], len(to))):
                begin, end = units.starts[units_at[a:b]], units.ends[units_at[a:b] + counts[a:b] + search.length - 2]
                none = np.zeros(0, np.int64)
                packed.append({
                    "shard": int(to[a]), "batch": key[0].as_py(), "settled": settled,
                    "text": b"" if settled else _slices(units.data, begin, end).tobytes(),
                    "sizes": (none if settled else end - begin).astype(np.int64).tobytes(),
                    "docs": (none if settled else ids[row[a:b]]).tobytes(),
                    "rows": row[a:b].astype(np.int64).tobytes(),
                    "starts": (units_at[a:b] - units.before[row[a:b]]).astype(np.int64).tobytes(),
                    "counts": counts[a:b].astype(np.int64).tobytes(),
                })
            return packed

        kinds = {"shard": pa.int32(), "batch": pa.int32(), "settled": pa.bool_()}
        schema = pa.schema([(n, kinds.get(n, pa.binary())) for n in ("shard", "batch", "settled", "text", "sizes", "docs", "rows", "starts", "counts")])
        return pa.Table.from_pylist(rows(sends, False) + rows(done, True), schema)

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        kept = table.filter(table["settled"]).select(["batch", "rows", "starts", "counts"])
        rows = table.filter(pa.compute.invert(table["settled"]))
        if not rows.num_rows:
            return kept
        column = lambda name: np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in rows[name]])
        data = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
        offsets = np.concatenate(([0], np.cumsum(column("sizes"))))
        batch = np.repeat(rows["batch"].to_numpy(), [len(x.as_py()) // 8 for x in rows["docs"]])
        held = Stretches(search.units(data, offsets), batch, *map(column, ("docs", "rows", "starts", "counts")))
        flags = flag(held)
        own = np.repeat(np.arange(len(batch)), held.counts)
        within = np.arange(len(own)) - np.repeat(np.cumsum(held.counts) - held.counts, held.counts)
        at, counts = runs_of_true(flags, within == 0)
        owner = own[at]
        found = []
        for b in np.unique(batch[owner]):
            mine = batch[owner] == b
            packed = [held.rows[owner[mine]], held.starts[owner[mine]] + within[at[mine]], counts[mine]]
            found.append({"batch": int(b)} | {n: x.astype(np.int64).tobytes() for n, x in zip(("rows", "starts", "counts"), packed)})
        return pa.concat_tables([kept, pa.Table.from_pylist(found, kept.schema)])

    answers = corpus_totals(batches, lambda table: _anchor_counts(units_of(ordered(table)), search), count)
    sent = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(send, SENT)
    return batches, sent.groupBy("shard").applyInArrow(meet, SPANS)


def passage_places(held: Stretches) -> np.ndarray:
    """First unit, within a shard's units, of every passage of its stretches."""
    within = np.arange(held.counts.sum()) - np.repeat(np.cumsum(held.counts) - held.counts, held.counts)
    return np.repeat(held.units.before[:-1], held.counts) + within


def covered_units(spans: pa.Table, units: Units, length: int) -> np.ndarray:
    """Whether each unit of a batch's texts, which are :func:`in_order`, lies in a passage of the batch's spans."""
    if not spans.num_rows:
        return np.zeros(len(units.starts), bool)
    rows, starts, counts = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in spans[n]]) for n in ("rows", "starts", "counts"))
    return covered(len(units.starts), units.before[rows] + starts, counts + length - 1)
