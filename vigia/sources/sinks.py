"""Writers for tables and reports, and the stored case fact.

Large tables are written in parallel, one file per task. Only small
reports (bounded by the calendar or the number of regions) are collapsed to
one ordered file, because a person or a dashboard reads them whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators.cleaning import FACT_COLUMNS, FACT_DDL

BASE_BATCH = "base"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
) -> str:
    """Overwrite ``path`` with ``df``; CSV gets a header. Returns the path."""
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("encoding", "UTF-8").json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def write_report(report: DataFrame, path: str) -> str:
    """Write a one-row (possibly nested) report as one UTF-8 JSON document."""
    return write_table(report, path, fmt="json", single_file=True)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that holds it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_fact(fact: DataFrame, path: str) -> str:
    """Overwrite the stored fact, partitioned by year, in a few well-sized files per year."""
    return write_table(fact.select(*FACT_COLUMNS).hint("rebalance", "ano"), path, partition_by=("ano",))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact with its declared types, in the fact's column order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in FACT_COLUMNS]).select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in _fact_types()]
    )


def _fact_types() -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ", 1)) for part in FACT_DDL.split(",")]


class FactStore:
    """The case fact stored by delivery batch and by year: ``lote=NAME/ano=YYYY/``.

    The base load is batch ``base``; every later delivery is its own batch.
    Appending a delivery replaces that batch's folder whole, so re-running an
    append after a stop, or applying a delivery again, corrected or not,
    leaves one copy of its rows and no year of an earlier version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self, fact: DataFrame) -> None:
        """Write the base load, replacing the whole store."""
        rows = fact.select(*FACT_COLUMNS).withColumn("lote", F.lit(BASE_BATCH)).hint("rebalance", "ano")
        rows.write.mode("overwrite").partitionBy("lote", "ano").parquet(self.path)

    def append(self, fact: DataFrame, batch: str) -> None:
        """Add a delivery's cleaned rows as batch ``batch``, replacing any earlier copy of it."""
        if batch == BASE_BATCH:
            raise ValueError("the base batch is written by create()")
        write_fact(fact, f"{self.path}/lote={batch}")

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """The stored fact; a year filter prunes partitions before any file is opened."""
        df = self.spark.read.parquet(self.path)
        if years is not None:
            df = df.where(F.col("ano").isin(list(years)))
        return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in _fact_types()])

    def batches(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select("lote").distinct()
