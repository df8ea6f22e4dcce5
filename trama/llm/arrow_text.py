"""Whole texts of Arrow batches, cut into slices of bounded size, and vectorised hashing of their words.

Python tasks receive Arrow batches of many rows. The helpers here cut a batch
into slices that hold a few megabytes of text (one very long text makes a
slice of its own), so that the arrays derived from a slice stay small however
long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trama.session import fresh_work_dir

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
#: A random 64-bit value for each byte, and the same with A-Z as a-z.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


class TextSlice(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray  # the UTF-8 bytes of all texts, one after the other
    bounds: np.ndarray  # where each text starts, and the end


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into slices of about `most` bytes of text; a null text is empty."""
    text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield TextSlice(batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                        offsets[row:end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a byte array, each from two array reads.

    The prefix sums of value(byte) * base**position modulo 2**64 give a span's
    polynomial; multiplied by base**-start it no longer depends on the place.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        global _powers, _inverses
        if len(_powers) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + (SLICE_BYTES >> 2))
            _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, _BASE, np.uint64)]))
            _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, pow(_BASE, -1, 2**64), np.uint64)]))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # the text that each word belongs to
    inside: np.ndarray  # for each byte: is it part of a word?


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are maximal runs of characters other than space, tab, line feed, VT, FF and CR within a text."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[edges] = inside[edges]
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1, inside)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set flags of each text's bytes."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return x.view(np.int64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    Later stages then restart from these files when an executor is lost.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
