"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other, and how often."""

from __future__ import annotations

import hashlib
import os
from itertools import chain
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.text import read_table, slices
from hitlake.llm.tokens import ByteTokenizer
from hitlake.session import materialize

PART_BYTES = 1 << 20
LOOKUP = 500_000  # pairs of ids that every task may hold with their counts
ALIGNED = ("doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair:long,times:int>>")
_A_MARKS, _B_MARKS = b",|", b",;"  # after a token of the group, after its last one


class Tokens(NamedTuple):
    """Tokens of many texts in a row: text i has ids bounds[i] to bounds[i + 1]; ``ends`` counts bytes over all texts."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text: the mark for a space and the pieces for single bytes are written out."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())]


def shared_cuts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Positions among a's and b's tokens whose ends coincide, in order.

    Divide and conquer, all texts at once: every open interval of a's tokens looks for an end near its middle that b
    shares, by bisection in b's ends, and trying the next nearest one if there is none. A shared end cuts the interval
    in two, and both halves go on. An interval without any is a leaf: its tokens belong together.
    """
    low, high = a.bounds[:-1], a.bounds[1:]
    tried = np.zeros(len(low), np.int64)
    found = []
    while True:
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        if not len(low):
            break
        middle, step = (low + high) // 2, (tried + 1) // 2
        place = np.where(tried % 2, middle - step, middle + step)
        match = np.searchsorted(b.ends, a.ends[place])
        shared = b.ends[np.minimum(match, len(b.ends) - 1)] == a.ends[place]
        found.append(np.stack([place[shared], match[shared]]))
        low = np.concatenate([low[~shared], low[shared], place[shared] + 1])
        high = np.concatenate([high[~shared], place[shared], high[shared]])
        tried = np.concatenate([tried[~shared] + 1, np.zeros(2 * shared.sum(), np.int64)])
    cuts = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return tuple(cuts[:, np.argsort(cuts[0])])


def _joined(ids: list[list[int]], sizes: np.ndarray) -> Tokens:
    bounds = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1])
    return Tokens(flat, np.cumsum(sizes[flat]), bounds)


def align(tokenizer_dir: str):
    """A function over Arrow batches that aligns the tokens of every text; see ``alignment``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = ByteTokenizer(tokenizer_dir)
        second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
        pieces = piece_bytes(second)
        a_sizes, b_sizes = first.sizes(), np.array([len(p) for p in pieces])
        a_names, b_names = (np.array([b"%d%c" % (i, mark) for i in range(n) for mark in marks], object)
                            for n, marks in ((len(a_sizes), _A_MARKS), (len(b_sizes), _B_MARKS)))
        names, shift = np.concatenate([a_names, b_names]), len(a_names)
        for part in slices(batches, limit=PART_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            a_ids = [first.plain(" " + t) if t else [] for t in texts]
            b_ids = second.encode(texts, num_threads=1) if texts else []
            for i, text in enumerate(texts):
                if b"".join([pieces[k] for k in b_ids[i]]) != b" " + text.encode():
                    a_ids[i], b_ids[i] = [], []
            a, b = _joined(a_ids, a_sizes), _joined(b_ids, b_sizes)
            a_cuts, b_cuts = shared_cuts(a, b)

            # one text per document: a's tokens of a group, then b's, each with the mark that follows it
            a_last, b_last = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
            a_last[a_cuts], b_last[b_cuts] = 1, 1
            a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
            order = np.zeros(len(a.ids) + len(b.ids), np.int64)
            order[np.arange(len(a.ids)) + np.append(0, b_cuts + 1)[a_group]] = 2 * a.ids + a_last
            order[np.arange(len(b.ids)) + a_cuts[b_group] + 1] = 2 * b.ids + b_last + shift
            written = names[order].tolist()
            both = a.bounds + b.bounds
            digests = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(both[:-1], both[1:])]

            # between two neighbouring ends of either tokenizer lies exactly one overlapping pair of tokens
            stops = np.argsort(np.concatenate([a.ends, b.ends[b_last == 0]]), kind="stable")
            from_a = stops < len(a.ends)
            shared = np.where(from_a, a_last[np.where(from_a, stops, 0)], 0) if len(stops) else stops
            a_at = np.cumsum(from_a) - from_a
            b_at = np.cumsum(~from_a) - ~from_a + np.cumsum(shared) - shared
            text = np.searchsorted(a.bounds, a_at, side="right") - 1
            links = (text << 40) | (a.ids[a_at] << 20) | b.ids[b_at] if len(stops) else np.zeros(0, np.int64)
            links, times = np.unique(links, return_counts=True)
            spans = np.searchsorted(links >> 40, np.arange(len(texts) + 1))
            n_links = np.bincount(text, minlength=len(texts))
            n_groups = np.diff(np.searchsorted(a_cuts, a.bounds))
            pairs = pa.StructArray.from_arrays([pa.array(links & (1 << 40) - 1), pa.array(times.astype(np.int32))], ["pair", "times"])
            columns = [part.column("doc_id"), part.column("row"), *(pa.array(c.astype(np.int64)) for c in (np.diff(a.bounds), np.diff(b.bounds), n_groups, n_links)),
                       pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(spans.astype(np.int32)), pairs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return compute


def alignment(docs: DataFrame, tokenizer_dir: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: every document with its links, and every linked pair of ids with its count.

    The tokenizers are ``byte_bpe_50k`` (a) and ``piece_bpe_32k`` (b). Both read a text with a space before it, and take
    the names of special tokens in it as plain text. Ends that both have cut the tokens into groups; two tokens are
    linked if they share a byte. ``links`` holds each linked pair of ids of a document (a's id * 2^20 + b's id) and how
    often it occurs there; ``documents`` counts the documents that hold the pair, and ``most`` is the highest such count
    of any pair with the same id of a. Texts that are null or empty, or that a tokenizer can't give back byte for byte,
    have no tokens.
    """
    numbered = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    aligned = materialize(numbered.mapInArrow(align(tokenizer_dir), ALIGNED), "aligned")
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = materialize(counts, "pairs")
    most = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("documents").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 20)).join(most, "a")
    return aligned, materialize(counts.select("pair", "documents", "most"), "pair_counts")


def alignment_quality(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how usual its links are in the corpus.

    ``n_best`` counts links to the id that a's id is linked with in most documents, ties included; ``count_sum`` adds the
    links' document counts. Repeated rows are documents of their own.
    """
    aligned, counts = alignment(docs, tokenizer_dir)
    usual = F.col("documents") >= _usual_from(counts)
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    links = links.join(F.broadcast(counts.where(usual)), "pair", "left")
    rare = F.when(F.col("documents").isNull(), F.col("pair"))
    best = F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)
    total = F.col("times") * F.col("documents")
    sums = links.groupBy("row", rare.alias("pair")).agg(F.sum("times").alias("times"), F.sum(best).alias("n_best"), F.sum(total).alias("count_sum"))
    sums = materialize(sums, "link_sums")
    looked_up = sums.where("pair is not null").join(counts.where(~usual), "pair").select("row", best.alias("n_best"), total.alias("count_sum"))
    sums = sums.where("pair is null").select("row", "n_best", "count_sum").union(looked_up)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _usual_from(counts: DataFrame) -> int:
    """The smallest power of two such that at most ``LOOKUP`` pairs are held by as many documents or more.

    These few make up most links. They are looked up where the links are, so only links of rarer pairs are shuffled.
    """
    sizes = {r["power"]: r["n"] for r in counts.groupBy(F.floor(F.log2("documents")).alias("power")).agg(F.count("*").alias("n")).collect()}
    power, held = 63, 0
    while power and held + sizes.get(power - 1, 0) <= LOOKUP:
        power -= 1
        held += sizes.get(power, 0)
    return 1 << min(power, 62)


def document_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the two tokenizers. Their folder defaults to ``TOKENIZER_DIR``."""
    return alignment_quality(read_table(spark, base, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
