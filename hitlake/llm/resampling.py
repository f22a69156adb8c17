"""Choosing documents that resemble a target text collection: importance resampling over hashed word runs."""

from __future__ import annotations

import math
import zlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlake.llm.text import lowered, read_table, slices, split_words
from hitlake.session import materialize

BLOCK = 256
PART_BYTES = 1 << 20
_SPACE = 32
_ROW = (1 << 33) - 1  # the part of monotonically_increasing_id that counts rows within a partition


def _position_table() -> np.ndarray:
    """What a byte adds to a CRC-32, by its distance from the end of the text: entry [distance, byte]."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, last >> 1 ^ np.uint32(0xEDB88320), last >> 1)
    rows = [last]
    while len(rows) < BLOCK:
        rows.append(rows[-1] >> 8 ^ last[rows[-1] & 255])
    return np.array(rows, np.uint32)


_TABLE = _position_table()
_OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)  # the CRC's start and end values, by length
_FROM_END = np.arange(BLOCK)[::-1]


def long_crc(span: bytes) -> int:
    """The CRC-32 of a text longer than the table: blocks from the front, each carrying the last one's result in its first bytes."""
    padded = np.frombuffer(bytes(-len(span) % BLOCK) + span, np.uint8).reshape(-1, BLOCK)
    result = 0
    for block in np.bitwise_xor.reduce(_TABLE[_FROM_END, padded], axis=1).tolist():
        for k in range(4):
            block ^= int(_TABLE[BLOCK - 1 - k, result >> 8 * k & 255])
        result = block
    return result ^ zlib.crc32(bytes(len(span)))


def run_crcs(texts: pa.Array, longest: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """CRC-32 of every run of 1 to ``longest`` words, joined by single spaces.

    Returns each text's bounds among the words, and for each run length the hashes by first word and whether the
    run lies within one text. A run's hash is its first word's bytes, taken at their distance from the run's end,
    together with the bytes of the run that begins a word later, which are known already.
    """
    words = split_words(texts)
    data, n = lowered(texts), len(words.starts)
    if not n:
        return words.bounds, [np.zeros(0, np.uint32)] * longest, [np.zeros(0, bool)] * longest
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    letters = data[data != 0]
    from_end = np.repeat(first + sizes - 1, sizes) - np.arange(len(letters))
    last_word = np.repeat(words.bounds[1:], np.diff(words.bounds)) - 1
    hashes, inside = [], []
    rest, length = np.zeros(n, np.uint32), np.zeros(n, np.int64)  # of the run without its first word
    for k in range(longest):
        behind = length + 1 if k else length
        places = np.minimum(from_end + np.repeat(behind, sizes), BLOCK - 1)
        linear = np.bitwise_xor.reduceat(_TABLE[places, letters], first) ^ rest
        if k:
            linear ^= _TABLE[np.minimum(length, BLOCK - 1), _SPACE]
        total = sizes + behind
        whole = np.arange(n) + k <= last_word
        crcs = linear ^ _OF_LENGTH[np.minimum(total, BLOCK)]
        for i in np.flatnonzero(whole & (total > BLOCK)).tolist():
            crcs[i] = long_crc(b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[i : i + k + 1], words.ends[i : i + k + 1])))
        hashes.append(crcs)
        inside.append(whole)
        rest, length = np.append(linear[1:], np.uint32(0)), np.append(total[1:], 0)
    return words.bounds, hashes, inside


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of the column ``text`` fall in each bucket. Every task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for part in slices(batches, limit=PART_BYTES):
            _, hashes, inside = run_crcs(part.column("text"), longest)
            for crcs, whole in zip(hashes, inside):
                totals += np.bincount(crcs[whole] % buckets, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for row in rows:
        totals[row["bucket"]] = row["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By bucket, 1000 times the logarithm of how much likelier a run is in the target than in the source, floored."""
    s, t, width = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + width) / ((a + 1.0) * (t + width))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight``, the floored mean gain of a document's runs (none: 0)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=PART_BYTES):
            bounds, hashes, inside = run_crcs(part.column("text"), longest)
            n_words = np.diff(bounds)
            n_runs, total = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
            for k, (crcs, whole) in enumerate(zip(hashes, inside)):
                sums = np.append(0, np.cumsum(np.where(whole, gain[crcs % len(gain)], 0)))
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                n_runs += np.maximum(n_words - k, 0)
            columns = [part.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in (n_words, n_runs, total // np.maximum(n_runs, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """The rows with their ``rank`` (from 1) in the given order, counted in parallel: range partitions are sorted, and each
    adds the sizes of those before it."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed, "ranked").withColumn("part", F.shiftright("place", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("place").bitwiseAND(F.lit(_ROW)) + F.col("before") + 1
    return placed.join(F.broadcast(starts), "part").withColumn("rank", rank).drop("part", "place", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, fewest_words: int = 20,
             buckets: int = 10_000, longest: int = 2) -> DataFrame:
    """Draw ``percent`` of the documents so that the draw resembles ``target`` (a table with a column ``text``).

    Returns every document with ``n_features``, ``weight``, ``score`` and ``rank``; undrawn ones have no rank. The score
    adds Gumbel noise, made from the seed and doc_id, to the weight, so the highest scores are a draw without
    replacement in proportion to the weights. Documents of fewer than ``fewest_words`` words are never drawn. Null texts
    count as empty; rows without doc_id have no score and aren't drawn; repeated rows are ranked one by one.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    share = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = materialize(weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise), "scores")
    fit = F.col("score").isNotNull() & (F.col("n_words") >= fewest_words)
    drawn = scored.where(fit).count() * percent // 100
    order = ranked(scored.where(fit), F.desc("score"), F.asc("doc_id"))
    rows = order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rows = rows.unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts, ranked among all documents."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
