"""Look up, for every batch of documents, how often its keys occur in the whole corpus.

Documents are dealt into batches of bounded size by a hash of their id, or of
their text if they have none. A
batch asks once for each of its distinct keys, however often they occur in
it, and every shard of the key space answers each batch in the order asked.
A frequent key thus costs one entry per batch, and no task holds more than
one batch or one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct keys in ascending order, and the number of times each counts.
Keys = tuple[np.ndarray, np.ndarray]
ANSWERS = "batch int, shard int, totals binary, wide boolean, marked_keys long, marked_total long"


def in_batches(docs: DataFrame, batch_bytes: int, **more: Column) -> tuple[DataFrame, int]:
    """doc_id, text, the columns of ``more`` and the batch of every document; and the number of batches."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = max(1, math.ceil(size / batch_bytes))
    dealt_by = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    batch = F.pmod(dealt_by, F.lit(count)).cast("int")
    return docs.select("doc_id", "text", *(c.alias(n) for n, c in more.items()), batch.alias("batch")), count


def corpus_totals(batches: DataFrame, keys_of: Callable[[pa.Table], Keys], shards: int, from_all: bool = False) -> DataFrame:
    """Answers to every batch: the corpus-wide totals of its keys, one row per shard.

    ``keys_of`` gives the keys of a batch; :func:`own_totals` puts the answers
    back in their order. Odd keys are marked: each row also has the number of
    odd keys with a total above zero in the shard, and the sum of their totals.
    Shards without a key of a batch only answer it if ``from_all`` is set,
    which a caller needs to sum these figures up over the corpus.
    """
    cuts = (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        ends = np.concatenate(([0], np.searchsorted(keys, cuts), [len(keys)]))
        part = lambda values: [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        asked = pa.table({
            "shard": pa.array(range(shards), pa.int32()), "batch": pa.array([key[0].as_py()] * shards, pa.int32()),
            "keys": pa.array(part(keys), pa.binary()), "counts": pa.array(part(counts.astype(np.uint32)), pa.binary()),
        })
        return asked if from_all else asked.filter(pa.array(np.diff(ends) > 0))

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, counts, len(keys)).astype(np.int64)
        marked = totals[(keys & np.uint64(1)).astype(bool)]
        wide = bool(totals.max(initial=0) >= 2**32)  # half the bytes do for nearly all shards
        parts = np.split(totals.astype(np.uint64 if wide else np.uint32)[place], np.cumsum([len(a) for a in asked])[:-1])
        rows = table.num_rows
        return pa.table({
            "batch": table["batch"], "shard": table["shard"], "totals": pa.array([p.tobytes() for p in parts], pa.binary()),
            "wide": pa.array([wide] * rows), "marked_keys": np.full(rows, np.count_nonzero(marked)), "marked_total": np.full(rows, marked.sum()),
        })

    asked = batches.groupBy("batch").applyInArrow(ask, "shard int, batch int, keys binary, counts binary")
    return asked.groupBy("shard").applyInArrow(answer, ANSWERS)


def own_totals(answers: pa.Table) -> np.ndarray:
    """The totals of a batch's keys, in the order of the keys."""
    answers = answers.sort_by("shard")
    parts = [np.frombuffer(x.as_py(), np.uint64 if w.as_py() else np.uint32) for x, w in zip(answers["totals"], answers["wide"])]
    return np.concatenate([np.zeros(0, np.int64), *(p.astype(np.int64) for p in parts)])
