"""Column expressions shared by the operators that stay on the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it within a lambda."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, width: int) -> Column:
    """64-bit hash of each run of ``width`` words of an array column; none if the array is shorter."""

    def runs(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(firsts, lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, width))))

    return let(F.transform(words, lambda word: F.xxhash64(word)), runs)


def shingle_hashes(words: Column, width: int) -> Column:
    """Distinct hashes of a text's shingles of ``width`` words; a shorter text is one shingle, an empty one none."""
    short = (F.size(words) > 0) & (F.size(words) < width)
    return F.when(short, F.array(F.xxhash64(words))).otherwise(F.array_distinct(window_hashes(words, width)))
