"""Nearest neighbours of vectors by windows on several Hilbert curves."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlake.llm.text import read_table
from hitlake.session import materialize

CURVES = 16
AXES = 8
BITS = 7
BLOCKS = 24
CHUNK = 8192
TIE = 1e-9


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point (integers below 2**bits on each axis) on the Hilbert curve through the cube."""
    axes = points.T.astype(np.int64).copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of ever smaller cubes
        low = q - 1
        for k in range(len(axes)):
            flip = (axes[k] & q) > 0
            swap = np.where(flip, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(flip, low, swap)
            axes[k] ^= swap
        q >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn, q = np.zeros_like(axes[0]), 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(axes[-1] & q, q - 1, 0)
        q >>= 1
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray, curves: int = CURVES) -> np.ndarray:
    """Keys of all vectors (rows) on every curve (columns): each curve sees another projection, shifted by a random part.

    Only the direction of a vector counts, so that one scale suits every corpus.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = np.empty((len(vectors), curves), np.int64)
    for curve in range(curves):
        rng = np.random.default_rng(curve)
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))[0]
        spread = 3 / np.sqrt(vectors.shape[1])  # three deviations of a random direction's coordinate
        places = (np.clip(unit @ axes / spread, -1, 1) + 1 + rng.random(axes.shape[1])) / 3
        keys[:, curve] = hilbert_keys(np.minimum(places * 2**BITS, 2**BITS - 1))
    return keys


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its k nearest vectors, ties to the smaller id.

    Matrix products may round equal vectors' scores differently, so whatever comes within ``TIE`` of the k-th is scored
    again one by one.
    """
    scores = queries @ vectors.T
    for query, row in zip(queries, scores):
        close = np.flatnonzero(row >= np.partition(row, -k)[-k] - TIE) if len(row) > k else np.arange(len(row))
        exact = (vectors[close] * query).sum(axis=1)
        order = np.lexsort((ids[close], -exact))[:k]
        yield ids[close][order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = CURVES, blocks: int = BLOCKS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k nearest vectors found for every query, itself left out.

    Both tables have ``vec_id`` and ``embedding``; nearness is the inner product. Vectors that are null, of another
    length than most, zero, or hold a null or non-finite number take no part. On each curve the vectors are split at
    quantiles of their keys; a query is compared with its own block and both neighbours, that is with 3/blocks of all
    vectors, in chunks of at most ``CHUNK``. Small tables have fewer blocks, so that each query meets more than k vectors,
    or all if there are no more. More curves or fewer blocks find more. Of equal vectors only the k + 1
    smallest ids can be among anyone's k nearest, so others aren't candidates, and equal queries are searched once.
    Repeated rows count once.
    """
    clean = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0))
    usual = clean(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = lambda df: clean(df).where(F.size("embedding") == usual["n"])

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array(batch.column("embedding").flatten()).reshape(batch.num_rows, -1)
                keys = curve_keys(rows, curves)
                yield batch.append_column("keys", pa.array(list(keys), pa.list_(pa.int64())))

    schema = "vec_id long, embedding array<double>, keys array<long>"
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    again = F.coalesce(F.lag("vec_id").over(copies) == F.col("vec_id"), F.lit(False))
    distinct = same(vectors).withColumns({"copy": F.dense_rank().over(copies), "again": again})
    distinct = distinct.where((F.col("copy") <= k + 1) & ~F.col("again")).drop("copy", "again")
    stored = materialize(distinct.mapInArrow(add_keys, schema), "vectors")
    wanted = same(queries).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    searched = wanted.groupBy("embedding").agg(F.min("query_id").alias("vec_id")).select("vec_id", "embedding")
    searched = materialize(searched.mapInArrow(add_keys, schema), "queries")
    total = stored.count()
    blocks = max(2, min(blocks, total // (k + 1)))
    shares = [i / blocks for i in range(1, blocks)]
    columns = [F.percentile_approx(F.col("keys")[c], shares, 10_000).alias(str(c)) for c in range(curves)]
    bounds = F.array(*(F.array(*(F.lit(x) for x in sorted(set(cuts)))) for cuts in stored.agg(*columns).first()))
    chunks = total // (blocks * CHUNK) + 1

    def in_blocks(df: DataFrame, role: int, chunk, reach: int) -> DataFrame:
        at = df.select("*", F.posexplode("keys").alias("curve", "key")).drop("keys")
        block = F.size(F.filter(bounds[F.col("curve")], lambda cut: cut < F.col("key").cast("double")))  # cuts are rounded like this
        at = at.withColumn("block", F.explode(F.sequence(block - reach, block + reach)))
        return at.select("curve", "block", chunk.alias("chunk"), F.lit(role).alias("role"), "vec_id", "embedding")

    of_vectors = in_blocks(stored, 0, F.pmod(F.xxhash64("vec_id"), F.lit(chunks)), 0)
    of_queries = in_blocks(searched, 1, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))), 1)

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        rows, ids = np.stack(left["embedding"]), left["vec_id"].to_numpy()
        parts = []
        for start in range(0, len(right), 512):
            part = right.iloc[start : start + 512]
            found = nearest(np.stack(part["embedding"]), rows, ids, k + 1)
            parts += [pd.DataFrame({"query": q, "vec_id": i, "score": s}) for q, (i, s) in zip(part["vec_id"], found)]
        return pd.concat(parts)

    where = ["curve", "block", "chunk"]
    pairs = of_vectors.groupBy(where).cogroup(of_queries.groupBy(where)).applyInPandas(search, "query long, vec_id long, score double")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = pairs.distinct().withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    found = found.groupBy("query").agg(F.collect_list(F.struct("n", "vec_id", "score")).alias("found"))
    answers = searched.select(F.col("vec_id").alias("query"), "embedding").join(found, "query").join(wanted, "embedding")
    others = F.filter(F.array_sort("found"), lambda x: x["vec_id"] != F.col("query_id"))
    ranks = answers.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "hit"))
    return ranks.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
