"""Words of Arrow text columns as NumPy arrays, without a Python object per word.

A word is a run of bytes other than the six ASCII blanks (space and 0x09 to
0x0D). In UTF-8 these bytes never occur inside a longer character, so the
text can be cut and hashed as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words, for expressions on the JVM.
BLANKS = r"[\x20\x09-\x0D]+"

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_array(text: Column) -> Column:
    """The words of a text as an array column; empty for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def pieces(table: pa.Table, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.Table]:
    """Cut a table into runs of rows of about ``most_bytes`` of text; a longer text comes alone."""
    size = pc.fill_null(pc.binary_length(table[column].cast(pa.large_binary())), 0)
    ends = np.cumsum(size.to_numpy().astype(np.int64))
    at = 0
    while at < table.num_rows:
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield table.slice(at, upto - at)
        at = upto


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the last ends. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes unchanged."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each text (and in all)."""
    inside = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = h ^ (h >> np.uint64(31))
    h *= _MIX
    h ^= h >> np.uint64(29)
    return h


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts, from the hashes of each."""
    return mix(left * _ODD + right)


def loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one integer, zeros beyond the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word."""
    eight, left = loads(data), ends - starts
    hashes = mix((eight[starts] & _KEEP[np.minimum(left, 8)]) + left.astype(np.uint64) * _ODD)
    rest, at = np.flatnonzero(left > 8), 8
    while len(rest):
        more = left[rest] - at
        hashes[rest] = join_hashes(hashes[rest], eight[starts[rest] + at] & _KEEP[np.minimum(more, 8)])
        rest, at = rest[more > 8], at + 8
    return hashes


def run_hashes(parts: np.ndarray, length: int, step: int = 1) -> np.ndarray:
    """Hash of each run of ``length`` units, given the hash of ``step`` units from each unit on.

    Runs double in length, so the work grows with the logarithm of ``length``.
    Runs that would pass the end are left out; ``length`` is a multiple of ``step``.
    """
    whole, whole_len, grown, size = None, 0, parts, step
    while True:
        if (length // step) & (size // step):
            if whole is None:
                whole, whole_len = grown, size
            else:
                n = min(len(whole), max(0, len(grown) - whole_len))
                whole, whole_len = join_hashes(whole[:n], grown[whole_len : whole_len + n]), whole_len + size
        if whole_len == length:
            return whole
        n = max(0, len(grown) - size)
        grown, size = join_hashes(grown[:n], grown[size : size + n]), size * 2
