"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored


def _to_lowest(near: DataFrame, moved: Column) -> DataFrame:
    """Link the neighbours that ``moved`` selects, and the node itself, to the lowest of the neighbourhood."""
    lowest = near.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("lowest")).withColumn("lowest", F.least("of", "lowest"))
    stars = near.where(moved).join(lowest, F.col("node") == F.col("of")).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    own = lowest.select(F.col("of").alias("node"), F.col("lowest").alias("other"))
    return stars.unionByName(own).where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the lowest node it reaches: node, component.

    Reads the columns ``node`` and ``other``; links of a node to itself and
    repeated links are fine, and nodes without a link to another are left
    out. Each round replaces the links by as many or fewer that reach lower
    nodes, and stores them in the session's checkpoint folder, so neither the
    lineage nor any single task grows with the rounds.
    """
    pairs = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other").distinct()
    pairs = stored(pairs)
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    before = None
    while (now := mark(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_lowest(both, F.col("other") > F.col("node"))
        pairs = stored(_to_lowest(large, F.lit(True)))
    return pairs.select("node", F.col("other").alias("component"))
