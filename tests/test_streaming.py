"""Streams, late deliveries and the fact store: equal to batch results, and safe to restart or replay."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from vigia.operators.aggregates import kpi_record
from vigia.sources.sinks import FactStore, read_fact, write_fact
from vigia.sources.tables import load_fact
from vigia.plans import queries


def _multiset(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(r) for r in df.select(*columns).collect())


def _landing_files(source: str, pieces: int) -> list[str]:
    """Split one Parquet table into ``pieces`` files in arrival order, in a fresh scratch folder."""
    folder = tempfile.mkdtemp(prefix="vigia-landing-")
    table = pq.read_table(source)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_fact_store_round_trip_keeps_text_and_zeros(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="vigia-fact-"), "fact")
    fact = load_fact(spark, tables)
    write_fact(fact, path)
    write_fact(fact, path)
    back = read_fact(spark, path)
    assert back.dtypes == fact.dtypes
    assert _multiset(back) == _multiset(fact)
    codes = {r[0] for r in back.select("ubigeo").distinct().collect() if r[0]}
    assert any(c.startswith("0") for c in codes)
    names = {r[0] for r in back.select("distrito").distinct().collect() if r[0]}
    assert any("�" in n for n in names) and any("Ñ" in n for n in names)


def test_store_refuses_to_overwrite_base_by_append(spark, tables):
    store = FactStore(spark, os.path.join(tempfile.mkdtemp(prefix="vigia-fact-"), "fact"))
    with pytest.raises(ValueError):
        store.append(load_fact(spark, tables), "base")
