"""Columns of a caller's table, whatever their names, and names that it does not use yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, upper or lower case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df``, also if the name holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def row_id(docs: DataFrame) -> Column:
    """The doc_id; for rows without one, a large number made from a hash of all their columns."""
    hashed = F.xxhash64(*(own(docs, f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()))  # maps have no hash
    return F.coalesce(docs["doc_id"].cast("long"), F.shiftrightunsigned(hashed, 2) + F.lit(1 << 62))
