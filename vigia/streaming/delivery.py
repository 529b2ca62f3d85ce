"""Late deliveries: append to the stored fact, quarantine bad periods, update weekly counts.

A delivery is cleaned by exactly the rules of the fact. Its rows with an
unusable year or week go to a quarantine table; its valid rows become a new
batch of the fact store. Weekly counts are kept per batch in a small table
(keys x batches, never the cases) and summed when they are read, so a
delivery writes only the keys that it holds and rescans no stored case.
Every step replaces what an earlier attempt of the same delivery wrote, so a
restart after a stop, the same delivery applied twice, or a corrected one
with fewer weeks leaves the right tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.config import PeriodRules
from vigia.operators.cleaning import build_fact, quarantine
from vigia.sources.notifications import REQUIRED_COLUMNS
from vigia.sources.sinks import FactStore
from vigia.streaming.weekly_counts import COUNT_KEYS, weekly_counts


def append_delivery(
    store: FactStore,
    delivery_raw: DataFrame,
    batch: str,
    quarantine_path: str,
    rules: PeriodRules = PeriodRules(),
) -> DataFrame:
    """Quarantine the delivery's invalid rows and append its valid rows as batch ``batch``.

    ``delivery_raw`` carries the raw text columns (all of them, so quarantined
    rows keep everything). Returns the delivery's valid fact rows.
    """
    quarantine(delivery_raw, rules).write.mode("overwrite").parquet(f"{quarantine_path}/lote={batch}")
    valid = build_fact(delivery_raw.select(*REQUIRED_COLUMNS), rules)
    store.append(valid, batch)
    return valid


def write_batch_counts(
    fact: DataFrame, batch: str, counts_path: str, keys: Sequence[str] = COUNT_KEYS
) -> None:
    """Store one batch's weekly counts in its folder ``lote=batch``, replacing any earlier version of it."""
    weekly_counts(fact, keys).write.mode("overwrite").parquet(f"{counts_path}/lote={batch}")


def current_counts(spark: SparkSession, counts_path: str, keys: Sequence[str] = COUNT_KEYS) -> DataFrame:
    """The weekly counts over all batches."""
    return spark.read.parquet(counts_path).groupBy(*keys).agg(
        F.sum("casos").cast("bigint").alias("casos"), F.sum("casos_graves").cast("bigint").alias("casos_graves")
    )
