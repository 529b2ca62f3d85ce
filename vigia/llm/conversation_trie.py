"""Find what conversations share from their start on, as a trie of turns.

Each turn becomes a short digest, so texts are read once and never travel.
The trie grows by bursting: all conversations start in the container of the
root, and a container that holds too many suffixes bursts into one container
for each next turn. The containers that are left are sorted and swept once from
the first suffix to the last, which gives their nodes with all figures of their
subtrees. The nodes of burst containers are then summed up from below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored
from vigia.llm.words import word_array

DIGEST = 16  # bytes
NOBODY = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
FIGURES = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def digest_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, a digest of role and text, and the number of words; null roles and texts are empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return turns.select("conv_id", "turn", F.unhex(F.md5(whole)).alias("digest"), F.size(word_array(F.col("text"))).alias("words"))


def _join_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its sorted turns; a conversation may go on in the next batch."""
    schema = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int32()))])

    def rows(found: list[tuple[int, bytes, np.ndarray]]) -> pa.RecordBatch:
        ids, paths, words = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(paths, pa.binary()), pa.array(words, pa.list_(pa.int32()))], schema=schema)

    held, parts, counts = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, words = batch["conv_id"].to_numpy(), b"".join(batch["digest"].to_pylist()), batch["words"].to_numpy()
        cuts, found = np.concatenate(([0], np.flatnonzero(np.diff(ids)) + 1, [len(ids)])).tolist(), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held is not None and ids[a] != held:
                found.append((held, b"".join(parts), np.concatenate(counts)))
                parts, counts = [], []
            held = int(ids[a])
            parts.append(digests[a * DIGEST : b * DIGEST])
            counts.append(words[a:b])
        yield rows(found)
    if held is not None:
        yield rows([(held, b"".join(parts), np.concatenate(counts))])


def _name_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest id, number and digest of all ids of each group of equal conversations, from sorted ids."""
    schema = pa.schema([("first", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    held, first, count, digest = None, 0, 0, None
    for batch in batches:
        ends, ids, found = batch["end"].to_pylist(), batch["conv_id"].to_pylist(), []
        cuts = [i for i in range(len(ends)) if i == 0 or ends[i] != ends[i - 1]]
        for a, b in zip(cuts, [*cuts[1:], len(ends)]):
            if ends[a] != held:
                if held is not None:
                    found.append((first, count, digest.hexdigest()))
                held, first, count, digest = ends[a], ids[a], 0, hashlib.sha256()
            digest.update((("," if count else "") + ",".join(map(str, ids[a:b]))).encode())
            count += b - a
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)
    if held is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (first, count, digest.hexdigest())))], schema)


class _Sweep:
    """Nodes of one container, from its suffixes in ascending order."""

    def __init__(self, top: dict):
        self.top, self.last, self.open = top, [], [0]
        self.parents, self.depths, self.words = [0], [top["depth"]], [top["top_words"]]
        self.convs, self.counts, self.ends = [None], [0], [NOBODY]

    def add(self, row: dict) -> None:
        path = [row["path"][i : i + DIGEST] for i in range(0, len(row["path"]), DIGEST)]
        shared = next((i for i, (a, b) in enumerate(zip(path, self.last)) if a != b), min(len(path), len(self.last)))
        del self.open[shared + 1 :]
        for words in row["words"][shared:]:
            self.parents.append(self.open[-1])
            self.depths.append(self.top["depth"] + len(self.open))
            self.words.append(words)
            self.open.append(len(self.convs))
            self.convs.append(None)
            self.counts.append(0)
            self.ends.append(NOBODY)
        end, self.last = self.open[-1], path
        self.convs[end], self.counts[end], self.ends[end] = row["first"], row["n"], row["ends_sha256"]

    def nodes(self) -> pa.RecordBatch:
        """All nodes; the first one, the container's own, also names the container it burst out of."""
        size = len(self.convs)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for i in range(size - 1, -1, -1):  # every node comes after its parent
            leaves[i] = leaves[i] or 1
            saved[i] += (self.counts[i] - 1) * self.words[i]
            if i:
                up = self.parents[i]
                self.counts[up] += self.counts[i]
                self.convs[up] = self.convs[i] if self.convs[up] is None else min(self.convs[up], self.convs[i])
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
        above = [None, *(self.convs[p] for p in self.parents[1:])]
        columns = [self.convs, self.depths, above, self.counts, children, leaves, saved, self.ends]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string()]
        under = pa.array([self.top["under"], *[None] * (size - 1)], pa.binary())
        names = [part.split()[0] for part in NODE.split(", ")] + ["under"]
        return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), under], names=names)


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for row in batch.to_pylist():
            if held is None or row["at"] != held.top["at"]:
                if held is not None:
                    yield held.nodes()
                held = _Sweep(row)
            held.add(row)
    if held is not None:
        yield held.nodes()


def _sequences(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns once, with its conversations' smallest id, number and digest."""
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    found = ordered.select("conv_id", "digest", "words").mapInArrow(_join_turns, "conv_id long, path binary, words array<int>")
    if members is not None:
        every = members.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        nothing = F.lit(b""), F.array().cast("array<int>")
        found = every.join(found, "conv_id", "left").select("conv_id", F.coalesce("path", nothing[0]).alias("path"), F.coalesce("words", nothing[1]).alias("words"))
    found = stored(found)
    ends = found.select(F.unhex(F.md5("path")).alias("end"), "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    named = ends.mapInArrow(_name_ends, "first long, n long, ends_sha256 string")
    return found.join(named, F.col("conv_id") == F.col("first")).drop("conv_id")


def _burst(rows: DataFrame) -> DataFrame:
    """The suffixes of burst containers, each one turn shorter and in the container of that turn."""
    first = F.substring("path", 1, DIGEST)
    return rows.where(F.length("path") > 0).select(
        F.unhex(F.md5(F.concat("at", first))).alias("at"), F.col("at").alias("under"), (F.col("depth") + 1).alias("depth"),
        F.get("words", F.lit(0)).alias("top_words"), F.expr(f"substring(path, {DIGEST + 1})").alias("path"),
        F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("words"), "first", "n", "ends_sha256",
    )


def build_trie(turns: DataFrame, members: DataFrame | None = None, container_size: int = 10_000) -> DataFrame:
    """The nodes of the trie of all conversations, from turns as :func:`digest_turns` gives them.

    Turns are ordered by ``turn``, null first, and by their digest where it is
    repeated. Rows without a conv_id are left out. ``members`` names
    conversations (conv_id) that may have no turn; they end at the root. An
    empty table has no node. A container bursts if it holds more than
    ``container_size`` different suffixes. Equal conversations travel as one,
    so a group of copies is no load, except that the digest of its ids is made
    by one task from a sorted stream. A task holds at most one container, and
    20 bytes for each turn of a single conversation.

    Returns for each node its smallest conversation (conv_id), depth, the
    smallest conversation of its parent, the numbers of its conversations
    (n_convs), children and leaves below it, the words that need no second
    reading in its subtree (saved_tokens), and ends_sha256, the digest of the
    ids that end there, in ascending order with commas.
    """
    sequences = _sequences(turns, members)
    rows = stored(sequences.select(F.lit(b"").alias("at"), F.lit(None).cast("binary").alias("under"), F.lit(0).alias("depth"), F.lit(0).alias("top_words"), "path", "words", "first", "n", "ends_sha256"))
    burst, settled = [rows], []
    while True:
        rows = stored(_burst(burst[-1]))
        large = stored(rows.groupBy(F.col("at").alias("large")).count().where(F.col("count") > container_size).select("large"))
        if large.isEmpty():
            settled.append(rows)
            break
        settled.append(rows.join(large, rows["at"] == large["large"], "left_anti"))
        burst.append(rows.join(large, rows["at"] == large["large"], "left_semi"))
    suffixes = reduce(DataFrame.unionByName, settled).repartition("at").sortWithinPartitions("at", "path")
    swept = stored(suffixes.mapInArrow(_sweep, f"{NODE}, under binary"))
    done, tops = [swept.where("under is null").drop("under")], swept.where("under is not null").drop("parent_conv_id")
    for held in reversed(burst):
        heads = stored(_heads(held, tops))
        above = heads.select(F.col("at").alias("of"), F.col("conv_id").alias("parent_conv_id"))
        own = tops.join(above, F.col("under") == F.col("of"))
        done.append(own.select(*done[0].columns))
        others = tops.join(above, F.col("under") == F.col("of"), "left_anti")
        tops = others.unionByName(heads.select(*FIGURES, "under"))
    done.append(tops.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*done[0].columns))
    return reduce(DataFrame.unionByName, done)


def _heads(burst: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst containers, from the conversations that end there and the nodes right below."""
    ended = F.when(F.length("path") == 0, F.struct("first", "n", "ends_sha256"))
    own = burst.groupBy("at").agg(F.first("under").alias("under"), F.first("depth").alias("depth"), F.first("top_words").alias("top_words"), F.max(ended).alias("ended"))
    below = tops.groupBy(F.col("under").alias("of")).agg(
        F.min("conv_id").alias("lowest"), F.sum("n_convs").alias("convs"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
    )
    both = own.join(below, F.col("at") == F.col("of"), "left")
    n_convs = F.coalesce("convs", F.lit(0)) + F.coalesce("ended.n", F.lit(0))
    return both.select(
        "at", "under", F.least("lowest", "ended.first").alias("conv_id"), "depth", n_convs.alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), (F.coalesce("saved", F.lit(0)) + (n_convs - 1) * F.col("top_words")).alias("saved_tokens"),
        F.coalesce("ended.ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
    )
