"""Mix documents of several sources to target weights.

Each source gets a target number of words; its repetition rate is the target
over its own words. A document is emitted ``floor(rate)`` times, and once
more when a hash of its id and the source's seed falls below the fraction of
the rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.llm.columns import own
from vigia.llm.storage import stored
from vigia.llm.words import word_array
from vigia.session import run_dir


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources in the order of their names, null last, take the weights in turn.
    Together the targets are ``share`` of all words. No target passes
    ``ceiling`` times the words of its source; what is above goes to the
    other sources by weight. The level at which all weights are filled comes
    from one ordered pass over the sources, so the only rows that meet in one
    task are one per source. An empty table gives an empty result.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", ceiling * F.col("source_size"))
    everything = Window.partitionBy()
    fill = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "rank": F.row_number().over(fill),
        # the level if every source before this one is full and none after it
        "level": (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    })
    level = F.min_by(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level")),
                     F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("rank"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number from 0 to below 1 for each key and seed."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed) if isinstance(seed, int) else seed), 11) / F.lit(float(1 << 53))


def _copies(key: Column, seed: Column | int) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (F.floor(rate) + F.when(_draw(key, seed) < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def _key(docs: DataFrame) -> Column:
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.xxhash64(docs["doc_id"]))


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", F.size(word_array(F.col("text"))).cast("long").alias("size"), "source", _key(docs).alias("key")))


def source_plan(
    sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0, seed: int = 17, tries: int = 32
) -> DataFrame:
    """Figures of each source and the seed of its draws: of_source, source_size, target, seed.

    One draw per document leaves a source off its target where few documents
    hold most of its words. So ``tries`` seeds are summed up side by side, and
    each source takes the one that comes closest. The table is written, so
    that Spark knows its size when it joins the documents to it.
    """
    spark, seeds = sized.sparkSession, range(seed, seed + tries)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, ceiling)
    path = f"{run_dir(spark, 'source_mixing')}/targets"
    targets.withColumnRenamed("source", "of_source").write.parquet(path)
    targets = spark.read.parquet(path)
    tried = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source", "source_size", "target").agg(
        *(F.sum(F.col("size") * _copies(F.col("key"), s)).alias(f"taken{s}") for s in seeds)
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed")) for s in seeds))
    tried.select("of_source", "source_size", "target", F.array_min(misses)["seed"].alias("seed")).write.parquet(f"{path}_and_seeds")
    return spark.read.parquet(f"{path}_and_seeds")


def plan_mix(docs: DataFrame, **settings) -> DataFrame:
    """Every document with its size in words, its source's figures and its number of copies.

    Reads doc_id, text and source; other columns are ignored. Takes the
    settings of :func:`source_plan`. A null text has no words, null sources
    form one source, and a document of an empty source gets no copy. Rows
    without a doc_id draw by their text. The same rows and seed give the same
    copies on every run. Returns doc_id, size, source, source_size, target and
    copies.
    """
    sized = _sized(docs)
    joined = sized.join(source_plan(sized, **settings), F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "size", "source", "source_size", "target", _copies(F.col("key"), F.col("seed")).alias("copies"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each row as often as :func:`plan_mix` says, with all its columns."""
    whole = docs.select(F.struct(*(own(docs, c).alias(f"c{i}") for i, c in enumerate(docs.columns))).alias("row"), docs["source"].alias("source"), _key(docs).alias("key"))
    joined = whole.join(source_plan(_sized(docs), **settings), F.col("source").eqNullSafe(F.col("of_source")))
    repeated = joined.select("row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("key"), F.col("seed")).cast("int"))))
    return repeated.select(*(F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)))
