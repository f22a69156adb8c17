"""Language of whole texts by error-correcting output codes over byte trigrams."""

from __future__ import annotations

from itertools import combinations
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.text import hash_share, raw, read_table, slices

FEATURES = 4096
TEXTS_PER_LANGUAGE = 500
TEXTS = 2400
AMBIGUOUS = 0.05
UNKNOWN = "und"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 97 else 32 for b in range(256)], np.uint32)


def trigrams(texts: pa.Array) -> np.ndarray:
    """For every whole text the square roots of its byte trigrams' shares, by hash. Case, digits and signs don't count.

    Letters outside ASCII are two bytes or more, so trigrams also hold pairs and single ones of them.
    """
    data, offsets = raw(texts)
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    low = _LOWER[data]
    codes = low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA6B) ^ low[2:] * np.uint32(0xC2B2AE35)
    codes = (codes * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    whole = text[2:] == text[:-2]
    counts = np.bincount(text[2:][whole] * FEATURES + codes[whole], minlength=n * FEATURES).reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class, far apart from each other: all splits of up to 6 classes, else chosen ones."""
    if classes <= 6:
        splits = [s for k in range(1, classes) for s in combinations(range(1, classes), k)]
        return np.array([[1 if c in s else -1 for s in splits] for c in range(classes)]) if splits else np.ones((classes, 1))
    rng = np.random.default_rng(0)
    bits = int(10 * np.ceil(np.log2(classes)))
    tries = [rng.choice([-1, 1], (classes, bits)) for _ in range(50)]
    return min(tries, key=lambda code: np.max(code @ code.T - 2 * bits * np.eye(classes)))


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits
    trust: np.ndarray  # how often each bit was right for each language, in shares of 1
    weights: np.ndarray  # features x bits; the last row is the constant

    def losses(self, features: np.ndarray) -> np.ndarray:
        """The loss-weighted distance of each text from each language's codeword."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        return np.einsum("lb,tlb->tl", self.trust, np.exp(-np.clip(self.code[None] * margins[:, None], -3, 3)))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest codeword's index, its share of all likelihood, and whether the runner-up is nearly as close."""
        loss = self.losses(features)
        best = loss.argmin(axis=1)
        share = np.exp(8 * (loss.min(axis=1, keepdims=True) - loss))
        ordered = np.sort(loss, axis=1)
        close = ordered[:, 1] - ordered[:, 0] < AMBIGUOUS if loss.shape[1] > 1 else np.zeros(len(loss), bool)
        return best, 1 / share.sum(axis=1), close


def ridge(features: np.ndarray, targets: np.ndarray, penalty: float = 0.3) -> np.ndarray:
    """A linear classifier for each bit by penalised least squares, solved over texts instead of features."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    gram = (x @ x.T).astype(np.float64)
    return (x.T @ np.linalg.solve(gram + penalty * np.eye(len(x)), targets)).astype(np.float32)


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, most: int = TEXTS) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``. None if there is nothing to learn from.

    A repeatable sample of about ``per_language`` texts of each language is used, fewer if that gives over ``most``
    texts. A fifth of it is left out when the bits are fitted and tells how far to trust each bit for each language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = min(per_language, most / len(counts))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, each / n)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [f.astype(np.float16).tobytes() for f in trigrams(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("lang")], ["features", "lang"])

    rows = labelled.where(hash_share("text") < shares[F.col("lang")]).mapInArrow(measure, "features binary, lang string").collect()
    rows.sort(key=lambda r: (bytes(r["features"]), r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    x = np.array([np.frombuffer(r["features"], np.float16) for r in rows], np.float32)
    y = np.array([languages.index(r["lang"]) for r in rows])
    code = codewords(len(languages))
    held = np.arange(len(y)) % 5 == 4
    trust = np.ones(code.shape)
    if held.any():
        weights = ridge(x[~held], code[y[~held]])
        right = (x[held] @ weights[:-1] + weights[-1]) * code[y[held]] > 0
        for k in range(len(languages)):
            trust[k] += right[y[held] == k].sum(axis=0)
    return LanguageModel(languages, code, trust / trust.sum(axis=1, keepdims=True), ridge(x, code[y]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; such columns are replaced.

    A text that is null or has no letter, and any text without a model, is 'und' with score 0.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                known[:] = False
                best, score, close = np.zeros(len(texts), int), np.zeros(len(texts)), known
            else:
                best, score, close = model.predict(trigrams(texts))
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            new = [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0).astype(float)), pa.array(close & known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return docs.mapInArrow(predict, schema)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their number: never learned from, so that accuracy can be measured."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, base, "documents")
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
