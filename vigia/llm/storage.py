"""Cut a plan by storing its rows where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigia.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder."""
    shared_dir(df.sparkSession)  # names the folder to Spark, or says that it is missing
    return df.checkpoint()
