"""Find benchmark items inside documents by MinHash sketches whose size follows the item's.

An item is found in a document if the document holds at least a given share
of the item's word shingles, wherever and among however much other text. The
items are split by their number of shingles n. Each is sketched by its k
smallest shingle hashes, where k is one more than the number of shingles that
an item of its size class may miss. A document that contains the item thus
holds at least one shingle of the sketch: no contained item escapes, and the
length of the document does not matter. Pairs that share a sketch shingle are
then verified by counting all shared shingles. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.columns import row_id, unused
from vigia.llm.expressions import let, shingle_hashes
from vigia.llm.words import word_array

#: Bits of the filter that drops nearly all document shingles before the join: 128 KB, whatever the inputs' size.
FILTER_BITS = 1 << 20


def _shingles(text: Column, width: int) -> Column:
    return let(word_array(F.lower(text)), lambda words: shingle_hashes(words, width))


def sketch_items(items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Shingles and MinHash sketch of each item: item_id, n_shingles, shingles, sketch.

    The size classes are powers of two. Items without a word are left out.
    """
    found = items.select("item_id", _shingles(F.col("text"), width).alias("shingles")).where(F.size("shingles") > 0)
    n = F.size("shingles")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))
    may_miss = F.floor(largest * F.lit(1 - share) + F.lit(1e-9))
    return found.select(
        "item_id", n.cast("long").alias("n_shingles"), "shingles",
        F.slice(F.sort_array("shingles"), F.lit(1), F.least(n, (may_miss + 1).cast("int"))).alias("sketch"),
    )


def _in_filter(hashes: DataFrame, shingle: Column) -> Column:
    """Whether the filter built from the column ``hash`` has the bit of ``shingle``."""
    place = lambda h: F.pmod(h, F.lit(FILTER_BITS)).cast("int")
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    words = hashes.groupBy(F.floor(place(F.col("hash")) / 64).cast("int").alias("word")).agg(F.bit_or(bit(F.col("hash"))).alias("bits"))
    every = hashes.sparkSession.range(FILTER_BITS // 64).select(F.col("id").cast("int").alias("word"))
    filled = every.join(words, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("part"))
    table = filled.agg(F.sort_array(F.collect_list("part"))["bits"].alias("table")).scalar()
    return F.get(table, F.floor(place(shingle) / 64).cast("int")).bitwiseAND(bit(shingle)) != 0


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Items of which a document contains at least ``share`` of the distinct word shingles.

    Reads doc_id and text of ``docs``, item_id and text of ``items``. Words
    are compared without case. Null and empty texts contain nothing and are
    contained nowhere; a text of fewer than ``width`` words is one shingle.
    Items and documents with equal ids count as one for the pairs returned.
    Returns doc_id, item_id, n_shingles, n_shared and containment, one row
    per pair.
    """
    sketches = sketch_items(items, width, share)
    keys = sketches.select(F.col("item_id"), F.explode("sketch").alias("hash"))
    texts = docs.select("doc_id", "text")
    probes = texts.select("doc_id", F.explode(_shingles(F.col("text"), width)).alias("shingle"))
    probes = probes.where(_in_filter(keys, F.col("shingle")))
    candidates = probes.join(keys, F.col("shingle") == F.col("hash")).select("doc_id", "item_id").distinct()
    return _verify(texts, sketches, candidates, width, share)


def _verify(texts: DataFrame, sketches: DataFrame, candidates: DataFrame, width: int, share: float) -> DataFrame:
    """Count the shingles that the texts and items of the candidate pairs share."""
    wanted = candidates.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("item_id").alias("of_items"))
    found = texts.join(wanted, F.col("doc_id") == F.col("of_doc"))
    held = found.select("doc_id", "of_items", _shingles(F.col("text"), width).alias("held"))
    pairs = held.select("doc_id", "held", F.explode("of_items").alias("of_item"))
    shared = F.size(F.array_intersect("held", "shingles")).cast("long")
    checked = pairs.join(sketches, F.col("of_item") == F.col("item_id")).select("doc_id", "item_id", "n_shingles", shared.alias("n_shared"))
    best = checked.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_shingles", "n_shared"), F.col("n_shared") / F.col("n_shingles")).alias("best"))
    return best.select("doc_id", "item_id", "best.*", (F.col("best.n_shared") / F.col("best.n_shingles")).alias("containment")).where(
        F.col("containment") >= share - 1e-9
    )


def remove_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that contain no item, with all their columns, whether or not they have a doc_id."""
    key = unused(docs, "leaked_id")
    leaked = find_items(docs.select(row_id(docs).alias("doc_id"), "text"), items, **settings).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaked, row_id(docs) == leaked[key], "left_anti")
