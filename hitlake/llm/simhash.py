"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.graph import components
from hitlake.llm.text import read_table
from hitlake.session import materialize

BLOCK = 1024
_PART = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half of the hashes of its word shingles; 0 without words.

    ``bytes.lower`` changes A-Z only, and ``bytes.split`` splits at space, tab, line feed, vertical tab, form feed and
    carriage return only. A text of fewer words than ``size`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[: max(0, len(words) - size)]).tolist()
    ends = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _PART):
        bits = np.unpackbits(hashes[i : i + _PART].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document. A null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Fingerprints stored vertically: row b holds bit b of every fingerprint, 64 of them in a word."""
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(-1, 64)
    bits = np.pad(bits, ((0, -len(bits) % 64), (0, 0)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For every query, a bit mask of the stored fingerprints that differ from it in at most ``radius`` bits.

    All distances are counted at once: each plane is added to vertical counters by bitwise carries. The counters start
    so that the first carry out of the highest one marks a fingerprint as too far. A block is abandoned as soon as
    no query has any left but its own.
    """
    shape, full = (len(queries), planes.shape[1]), np.uint64(2**64 - 1)
    width = max(1, radius.bit_length())
    begin = 2**width - 1 - radius
    counters = [np.full(shape, full if begin >> k & 1 else 0, np.uint64) for k in range(width)]
    far = np.zeros(shape, np.uint64)
    for b in range(64):
        carry = planes[b] ^ np.where(queries >> np.uint64(b) & np.uint64(1), full, np.uint64(0))[:, None]
        for counter in counters:
            carry, counter[:] = counter & carry, counter ^ carry
        far |= carry
        if b % 8 == 7 and np.bitwise_count(~far).sum() <= len(queries):
            break
    return ~far


def forest(prints: np.ndarray, radius: int) -> np.ndarray:
    """For every one of the distinct fingerprints, the first one that it reaches over links within the radius."""
    n, labels = len(prints), np.arange(len(prints))
    planes = bit_planes(prints)
    step = max(1, (BLOCK * BLOCK) // n)
    for start in range(0, n, step):
        near = within_radius(planes, prints[start : start + step], radius)
        rows, words = np.nonzero(near)
        bits = np.unpackbits(near[rows, words].view(np.uint8), bitorder="little").reshape(-1, 64)
        which, lane = np.nonzero(bits)
        a, b = rows[which] + start, words[which] * 64 + lane
        a, b = a[b < n], b[b < n]
        while (apart := labels[a] != labels[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
            np.minimum.at(labels, high, low)
            while (labels != labels[labels]).any():
                labels = labels[labels]
    return labels


def _link_runs(radius: int):
    """Links within each run of rows that share a key; the rows come sorted by key."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for batch in batches:
            kept = np.hstack([kept, np.array([c.to_numpy() for c in batch.columns], np.int64)])
            ready = int(np.searchsorted(kept[0], kept[0, -1])) if kept.shape[1] else 0
            if ready >= BLOCK:
                yield from blocks(kept[:, :ready])
                kept = kept[:, ready:]
        yield from blocks(kept)

    def blocks(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = rows[0, 1:] == rows[0, :-1]
        rows = rows[:, np.append(same, False) | np.append(False, same)] if rows.shape[1] else rows
        runs = np.append(np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])), rows.shape[1]) if rows.shape[1] else [0]
        start = 0
        while start < rows.shape[1]:  # whole runs together, up to a block's size; a longer run stands alone
            end = int(runs[max(np.searchsorted(runs, start) + 1, np.searchsorted(runs, start + BLOCK, side="right") - 1)])
            prints, where = np.unique(rows[1, start:end].view(np.uint64), return_index=True)
            nodes = rows[2, start:end][where]
            roots = nodes[forest(prints, radius)]
            linked = roots != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(roots[linked])], ["a", "b"])
            start = end

    return link


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``radius`` bits (2 at most here); the component is the
    smallest doc_id reachable over links. Equal fingerprints are one node. Two that differ in 2 bits agree in at
    least 6 of their 8 bytes, so they meet under one of the 28 choices of 6 bytes. A run of fingerprints that
    agree in 6 bytes has at most 65,536 members whatever the corpus holds. Runs are compared bit-sliced, and each
    gives at most one link per member. Rows without doc_id have no component of their own and keep null.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the six-byte keys find distances of at most 2 bits")
    prints = materialize(fingerprints(docs, size), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    masks = [sum(255 << 8 * k for k in range(8) if k not in pair) for pair in combinations(range(8), 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    runs = nodes.where("node is not null").select(F.explode(keys).alias("key"), "fingerprint", "node")
    links = runs.repartition("key").sortWithinPartitions("key").mapInArrow(_link_runs(radius), "a long, b long")
    found = nodes.join(components(links), "node", "left")
    found = materialize(found.select("fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its group of near duplicates (2 bits apart)."""
    return near_duplicates(read_table(spark, base, "documents"))
