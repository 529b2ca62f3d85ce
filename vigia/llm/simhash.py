"""Group near-duplicate documents by SimHash fingerprints.

Two fingerprints within k differing bits agree on all but k of any blocks the
bits are cut into. Every fingerprint is filed once under each choice of
blocks that two close ones can share, so each close pair meets in some file;
within a file the distances are computed, and only links that connect what is
not yet connected are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.columns import row_id, unused
from vigia.llm.components import connected_components
from vigia.llm.storage import stored
from vigia.llm.words import pieces, text_bytes


def fingerprint(text: bytes, width: int = 4) -> int:
    """SimHash of a lower-cased text's word shingles: each bit is the majority of the shingles' XXH64 hashes."""
    words = text.split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every document; 0 for texts without a word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(pa.Table.from_batches([batch]), "text"):
                data, offsets = text_bytes(part["text"])
                data = data.tobytes().lower()
                found = [fingerprint(data[a:b], width) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield from pa.table({"doc_id": part["doc_id"], "fingerprint": np.array(found, np.uint64).view(np.int64)}).to_batches()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def block_keys(value: Column, most_bits: int, shared: int = 3) -> Column:
    """A key for each choice of ``shared`` blocks out of as many more as bits may differ."""
    cuts = np.linspace(0, 64, most_bits + shared + 1).round().astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts[:-1], cuts[1:])]
    signed = lambda mask: int(np.uint64(mask).astype(np.int64))
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(sum(chosen))).cast("long"))) for i, chosen in enumerate(combinations(masks, shared))]
    return F.array(*keys)


def _links_of_file(values: np.ndarray, nodes: np.ndarray, most_bits: int, step: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of one file: fewer than its fingerprints."""
    root = np.arange(len(values))
    for at in range(0, len(values), step):
        for to in range(0, at + 1, step):
            near = np.bitwise_count(values[at : at + step, None] ^ values[None, to : to + step]) <= most_bits
            for i, j in np.argwhere(near & (root[at : at + step, None] != root[None, to : to + step])):
                a, b = root[at + i], root[to + j]
                if a != b:
                    root[root == max(a, b)] = min(a, b)
    own = np.flatnonzero(root != np.arange(len(root)))
    return nodes[own], nodes[root[own]]


def close_links(distinct: DataFrame, most_bits: int, file_size: int = 8192) -> DataFrame:
    """Links between close fingerprints: node, other. Reads rows (fingerprint, node), each fingerprint once.

    A file over ``file_size`` fingerprints is cut into parts, and each two
    parts meet in a task of their own, so no task holds more than twice that
    many of a file and no pair is left out.
    """
    filed = distinct.withColumn("key", F.explode(block_keys(F.col("fingerprint"), most_bits)))
    large = filed.groupBy(F.col("key").alias("large_key")).count().where(F.col("count") > file_size)
    large = large.select("large_key", F.ceil(F.col("count") / file_size).cast("int").alias("parts"))
    placed = filed.join(large, F.col("key") == F.col("large_key"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    files = placed.select("key", F.explode(meets).alias("part"), "fingerprint", "node")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]
            rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield links([x[:last] for x in rows], cuts)
            held = [x[last:] for x in rows]  # the last file may go on in the next batch
        if held is not None:
            yield links(held, np.array([len(held[0])]))

    def links(rows: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(ends, prepend=0)
        found = [_links_of_file(rows[2][b - n : b].view(np.uint64), rows[3][b - n : b], most_bits) for b, n in zip(ends, sizes) if n > 1]
        node, other = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return pa.record_batch({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64())})

    return files.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(run, "node long, other long")


def group_near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked, and a group is everything that links reach; ``component_id`` is
    its smallest doc_id. Null and blank texts have fingerprint 0 and are
    linked like others. Rows repeated in full come back as often as they are
    given. Rows without a doc_id link no others: they get the group of a row
    with the same fingerprint, or null. Equal fingerprints are folded into one
    before any comparison.
    """
    found = stored(fingerprints(docs, width))  # read three times, and dear to compute
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = connected_components(close_links(distinct, most_bits)).withColumnRenamed("node", "linked")
    placed = distinct.join(groups, F.col("node") == F.col("linked"), "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return found.join(placed, F.col("fingerprint") == F.col("of"), "left").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents with the smallest doc_id of their group, with all their columns.

    A document without a doc_id takes a large number made from a hash of its
    columns instead, so it only stays if no usual id is in its group. Rows
    repeated in full stay or go together.
    """
    key = unused(docs, "kept_id")
    own = row_id(docs)
    kept = group_near_duplicates(docs.select(own.alias("doc_id"), "text"), **settings).where("doc_id = component_id")
    kept = kept.select(F.col("doc_id").alias(key)).distinct()
    return docs.join(kept, own == kept[key], "left_semi")
