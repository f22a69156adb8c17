"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlake.llm.text import read_table
from hitlake.llm.tokens import ByteTokenizer
from hitlake.session import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2
PIECES_PER_BUCKET = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's token ids, closed by ``end``, in pieces of at most ``capacity``; only the first may be shorter.

    A null text counts as empty and so gives one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*tokenizer.with_special(text.as_py() or ""), end], "<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                starts = [0, *stops[:-1]]
                rows += [(doc_id, k, i, j - i, zlib.crc32(ids[i:j])) for k, (i, j) in enumerate(zip(starts, stops))]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Layout(NamedTuple):
    """``sequences`` sequences that all hold the same lengths: ``content`` has (length, pieces of it) in order."""

    sequences: int
    content: tuple[tuple[int, int], ...]


def reduce_instance(counts: Counter, capacity: int) -> list[Layout]:
    """Fix sets that dominate every other way to place their largest piece, and take them out of ``counts``.

    A piece that fits with no other goes alone. One that fits with exactly one other at a time goes with the largest
    that fits: any other partner could swap places with it. Two that fill a sequence exactly go together, since
    whatever else stood beside the larger would fit where the smaller was. Some best packing holds all these sets, so the
    rest is a smaller instance of the same problem.
    """
    fixed = []

    def fix(n: int, *lengths: int) -> None:
        fixed.append(Layout(n, tuple(Counter(lengths).items())))
        for length in lengths:
            counts[length] -= n
            if not counts[length]:
                del counts[length]

    for length in sorted(counts, reverse=True):
        partner = capacity - length
        if length == capacity and counts[length]:
            fix(counts[length], length)
        elif counts[partner] and partner <= length:
            n = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
            if n:
                fix(n, length, partner)
    for length in [k for k in counts if not counts[k]]:
        del counts[length]
    order = sorted(counts)
    while order:
        largest = order[-1]
        room = capacity - largest
        two = order[0] * 2 if counts[order[0]] > 1 else order[0] + (order[1] if len(order) > 1 else capacity)
        place = bisect_left(order, room + 1) - 1
        if place < 0:
            fix(counts[largest], largest)
        elif two > room and order[place] != largest:
            fix(min(counts[largest], counts[order[place]]), largest, order[place])
        else:
            break
        order = [k for k in order if counts[k]]
        for length in [k for k in counts if not counts[k]]:
            del counts[length]
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[Layout]:
    """Best fit, largest pieces first: each goes where it leaves the least room. Equal sequences are filled at once."""
    open_layouts: list[tuple[int, int, tuple]] = []  # room, sequences, content; by room
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            place = bisect_left(open_layouts, (length,))
            room, n, content = open_layouts.pop(place) if place < len(open_layouts) else (capacity, left, ())
            each = min(room // length, left)
            filled = min(n, left // each)
            if n > filled and content:
                insort(open_layouts, (room, n - filled, content))
            insort(open_layouts, (room - each * length, filled, (*content, (length, each))))
            left -= filled * each
    return [Layout(n, content) for _, n, content in open_layouts]


def plan(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, where its pieces go: (first piece, first sequence, pieces in each sequence, offset there).

    Works on the number of pieces of each length, so neither its input nor its time grows with the corpus.
    """
    counts = Counter({k: n for k, n in counts.items() if n})
    layouts = reduce_instance(counts, capacity)
    layouts += best_fit(counts, capacity)
    places: dict[int, list] = {}
    used: Counter = Counter()
    sequence = 0
    for n, content in layouts:
        offset = 0
        for length, each in content:
            places.setdefault(length, []).append((used[length], sequence, each, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    return places


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``; see ``pieces`` and ``plan``.

    The plan needs only the count of each length, at most ``capacity`` numbers. Pieces of a length are then numbered in
    parallel: buckets by a hash of the document number their pieces, and running totals of the buckets' sizes are
    added. So neither a common length nor copies of one document burden a single task. Repeated rows are packed as
    often as they occur; rows without doc_id too.
    """
    spark = docs.sparkSession
    cut = materialize(pieces(docs, tokenizer_dir, capacity, end), "pieces")
    counts = {row["length"]: row["n"] for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows = [(length, [(a, s, e, o) for a, s, e, o in spots]) for length, spots in plan(counts, capacity).items()]
    places = spark.createDataFrame(rows, "length long, places array<struct<first:long,sequence:long,each:long,offset:long>>")
    buckets = sum(counts.values()) // PIECES_PER_BUCKET + 1
    cut = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = cut.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cut.withColumn("number", F.row_number().over(inside) - 1).join(sizes, ["length", "bucket"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before")).join(F.broadcast(places), "length")
    placed = numbered.withColumn("place", F.expr("element_at(filter(places, p -> p.first <= number), -1)"))
    nth = F.col("number") - F.col("place.first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("place.sequence") + F.floor(nth / F.col("place.each"))).alias("sequence_id"),
        (F.col("place.offset") + nth % F.col("place.each") * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens. The tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    return pack(read_table(spark, base, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
