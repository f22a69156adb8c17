"""Toxic documents by a chain of linear classifiers over the words of whole texts."""

from __future__ import annotations

from typing import Iterator, NamedTuple, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.text import hash_share, mixed, read_table, slices, split_words, stems

FEATURES = 1 << 20
STEMS = (4, 5, 6)
LABELLED_TEXTS = 8000
FOLDS = 4
RARE = 5
SIGNIFICANT = 5.0
STEPS = 300


class Texts(NamedTuple):
    """The different words of each text, hashed: text i has features[bounds[i]:bounds[i + 1]]. No text is empty."""

    features: np.ndarray
    bounds: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features], self.bounds[:-1])

    def pick(self, rows: np.ndarray) -> "Texts":
        parts = [self.features[self.bounds[i] : self.bounds[i + 1]] for i in rows]
        return Texts(np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts])))


def different_words(texts: pa.Array, wanted: np.ndarray | None = None) -> Texts:
    """Hashed words of every text, and their first ``STEMS`` bytes, so that a word is known by forms never seen.

    Feature 0 stands in every text, also in empty ones, and carries the constant. Only ``wanted`` features, if given,
    are kept.
    """
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds)) * FEATURES
    hashes = [(words.codes, text), *((codes, text[long]) for codes, long in (stems(texts, words, size) for size in STEMS))]
    keys = [np.arange(len(texts)) * FEATURES]
    for codes, rows in hashes:
        features = np.maximum((codes >> np.uint64(44)).astype(np.int64), 1)
        kept = slice(None) if wanted is None else wanted[features]
        keys.append(np.unique(rows[kept] + features[kept]))
    found = np.unique(np.concatenate(keys))
    return Texts(found % FEATURES, np.searchsorted(found, np.arange(len(texts) + 1) * FEATURES))


class Link(NamedTuple):
    """One classifier of the chain: weights of words, and of the log-odds of all categories before it."""

    words: np.ndarray
    earlier: np.ndarray

    def odds(self, texts: Texts, before: np.ndarray) -> np.ndarray:
        return np.clip(texts.sums(self.words) + before @ self.earlier, -30, 30)


def telling_words(texts: Texts, labels: np.ndarray) -> np.ndarray:
    """For each word, whether its share of texts differs between the labels by ``SIGNIFICANT`` standard errors."""
    text = np.repeat(labels, np.diff(texts.bounds))
    with_label, without = np.bincount(texts.features, text, FEATURES), np.bincount(texts.features, 1 - text, FEATURES)
    ones, zeros, share = max(1, labels.sum()), max(1, (1 - labels).sum()), (with_label + without) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    telling = (np.abs(with_label / ones - without / zeros) >= SIGNIFICANT * error) & (with_label + without >= RARE)
    telling[0] = True
    return telling


def fit_link(texts: Texts, before: np.ndarray, labels: np.ndarray, penalty: float = 2e-4) -> Link:
    """Logistic regression on the telling words, by Adam steps over all texts."""
    telling = telling_words(texts, labels)
    text = np.repeat(np.arange(len(labels)), np.diff(texts.bounds))[telling[texts.features]]
    words, feature = np.unique(texts.features[telling[texts.features]], return_inverse=True)
    values = np.zeros(len(words) + before.shape[1])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        odds = np.bincount(text, values[feature], len(labels)) + before @ values[len(words) :]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(feature, error[text], len(words)), before.T @ error) + penalty * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(FEATURES, np.float32)
    weights[words] = values[: len(words)]
    return Link(weights, values[len(words) :])


def without_copies(texts: Texts) -> np.ndarray:
    """One text of each group of near copies, or else the words of a text with many copies would seem telling.

    Texts are near copies if the three smallest hashes of their words, under any of four hash functions each, agree.
    """
    kept = np.ones(len(texts.bounds) - 1, bool)
    for band in range(4):
        smallest = [np.minimum.reduceat(mixed(texts.features, 3 * band + k), texts.bounds[:-1]) for k in range(3)]
        _, earliest = np.unique(np.column_stack(smallest), axis=0, return_index=True)
        kept &= np.isin(np.arange(len(kept)), earliest)
    return np.flatnonzero(kept)


def fit_chain(texts: Texts, labels: np.ndarray) -> list[Link]:
    """A classifier for each column of labels. Later ones learn from what earlier ones say of texts they didn't learn from."""
    before, chain = np.zeros((len(labels), 0)), []
    fold = np.arange(len(labels)) % FOLDS
    for column in labels.T:
        odds = np.zeros(len(labels))
        for k in range(FOLDS if len(labels) >= 2 * FOLDS else 0):
            rows, rest = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            odds[rows] = fit_link(texts.pick(rest), before[rest], column[rest]).odds(texts.pick(rows), before[rows])
        chain.append(fit_link(texts, before, column))
        before = np.column_stack([before, odds])
    return chain


def learn(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = LABELLED_TEXTS) -> list[Link] | None:
    """A chain for the label columns ``categories``, in their order, from about ``most`` labelled documents at most.

    Rows that lack a label or a text are left out; None if no row remains.
    """
    complete = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    sampled = complete.where(hash_share("doc_id") < most / max(1, complete.count()))
    rows = docs.where("text is not null").select("doc_id", "text").join(sampled, "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = different_words(batch.column("text"))
            words = [w.astype(np.int32).tobytes() for w in np.split(texts.features, texts.bounds[1:-1])]
            yield batch.set_column(1, "text", pa.array(words, pa.binary()))

    schema = rows.withColumn("text", F.col("text").cast("binary")).schema
    found = sorted(rows.mapInArrow(measure, schema).collect(), key=lambda r: r["doc_id"])
    if not found:
        return None
    words = [np.frombuffer(r["text"], np.int32) for r in found]
    texts = Texts(np.concatenate(words), np.append(0, np.cumsum([len(w) for w in words])))
    rows = without_copies(texts)
    return fit_chain(texts.pick(rows), np.array([[r[c] for c in categories] for r in found], float)[rows])


def score(docs: DataFrame, chain: list[Link] | None, categories: Sequence[str]) -> DataFrame:
    """``doc_id`` and the probability of each category, ``p_<category>``, for every document.

    A null text counts as empty. Without a chain all probabilities are null.
    """
    schema = "doc_id long, " + ", ".join(f"`p_{c}` double" for c in categories)

    wanted = np.any([link.words != 0 for link in chain or []], axis=0) if chain else None

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            before = np.zeros((batch.num_rows, 0))
            texts = different_words(batch.column("text"), wanted) if chain else None
            for link in chain or []:
                before = np.column_stack([before, link.odds(texts, before)])
            odds = [pa.array(1 / (1 + np.exp(-column))) for column in before.T] or [pa.nulls(batch.num_rows, pa.float64())] * len(categories)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *odds], ["doc_id", *(f"p_{c}" for c in categories)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, schema)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that are more likely toxic than not. The chain judges their quality first, then toxicity."""
    docs, categories = read_table(spark, base, "documents"), ["quality", "toxic"]
    return score(docs, learn(docs, read_table(spark, base, "labels"), categories), categories).where("p_toxic > 0.5")
