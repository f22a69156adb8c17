"""Whole Arrow columns of text as numpy arrays: byte slices, words and their hashes."""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
ROWS_PER_BATCH = 500

# Lower-cased bytes of words; everything that is neither an ASCII letter or digit nor part of a longer UTF-8 character separates words.
_LETTERS = np.zeros(256, np.uint8)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalnum():
        _LETTERS[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte
# The same for texts whose words are parted by white space only; a zero byte belongs to words, so it gets the unused code of a space.
SPACED = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
SPACED[0] = 32
SPACED[[32, *range(9, 14)]] = 0
_ODD = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table; Arrow batches are kept small, as one text may hold megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def hash_share(*columns: str):
    """A number from 0 to 1 that depends on the columns' values only: a repeatable way to sample rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) / 1_000_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; a longer text stands alone. Nothing is copied."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (with the end as last entry). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lowered(texts: pa.Array) -> np.ndarray:
    """All bytes of a text column with A-Z in lower case and a zero for every byte that separates words."""
    return _LETTERS[raw(texts)[0]]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Another well-spread 64-bit hash of each value for each seed."""
    x = values.astype(np.uint64, copy=True) + np.uint64(seed * 0x632BE59BD9B4E019 % 2**64)
    for shift in (30, 27):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of many texts in a row: text i has the words bounds[i] to bounds[i + 1]."""

    codes: np.ndarray  # a 64-bit hash of each lower-cased word
    bounds: np.ndarray
    starts: np.ndarray  # first byte of each word within all texts
    ends: np.ndarray


def split_words(texts: pa.Array, alphabet: np.ndarray = _LETTERS) -> Words:
    """Lower-cased words of every text, hashed by whole-column arithmetic instead of a loop over words.

    ``alphabet`` gives every byte its code within words; bytes of code 0 separate them.
    """
    data, offsets = raw(texts)
    letters = alphabet[data]
    solid = letters != 0
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, ends)
    begin = starts[0]
    place = np.arange(begin, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    powers = np.cumprod(np.full(place.max() + 1, _ODD))
    codes = np.add.reduceat(letters[begin:] * powers[place], starts - begin)
    return Words(mixed(codes), np.searchsorted(starts, offsets), starts, ends)


def stems(texts: pa.Array, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``size`` bytes of the words that are longer, and the places of those words."""
    letters, long = _LETTERS[raw(texts)[0]], np.flatnonzero(words.ends - words.starts > size)
    codes = np.full(len(long), size, np.uint64)
    for k in range(size):
        codes = codes * _ODD + letters[words.starts[long] + k]
    return mixed(codes), long


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's bounds among them. A shorter text has none."""
    n = len(words.codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(words.bounds), np.int64)
    codes = words.codes[:n].copy()
    for k in range(1, size):
        codes = codes * _ODD + words.codes[k : k + n]
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    bounds = np.append(0, np.cumsum(counts))
    return mixed(codes[np.repeat(words.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])]), bounds
