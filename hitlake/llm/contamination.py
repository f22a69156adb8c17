"""Documents that contain benchmark items, also reworded ones, by latent semantic retrieval."""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.text import Words, read_table, shingles, slices, split_words

HALF = 16  # a passage is two neighbouring runs of so many words; the next one starts with the second
LONG = 4 * HALF  # words of an item; longer ones are searched by their passages
RUN = 3  # words in a row that make any text worth a comparison, however frequent they are
COSINE = 0.4
OVERLAP = 0.7
ANSWER = 0.5
PASSAGES_PER_SPACE = 256
OVERSAMPLING = 16
LEAKS = "array<struct<item_id:long,cosine:double,overlap:double>>"


class Items(NamedTuple):
    """Benchmark items: their words' codes, and the vocabulary of all of them in sorted order."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    passages: list[np.ndarray]  # what the retrieval looks for
    owners: np.ndarray  # item of each passage
    runs: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes of the items' word runs, and their items


class Space(NamedTuple):
    items: Items
    weights: np.ndarray  # of each word of the vocabulary
    unknown: float  # weight of any other word
    words: np.ndarray  # vocabulary x dimensions
    vectors: np.ndarray  # passages of items x dimensions, of length 1 before the projection


def item_passages(words: np.ndarray) -> list[np.ndarray]:
    """A long item's passages, cut like those of documents: a whole long item is unlike any passage that is part of it."""
    return [words] if len(words) <= LONG else [words[k : k + 2 * HALF] for k in range(0, len(words) - HALF, HALF)]


def gather(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> Items:
    ids, words, answers = map(list, zip(*rows))
    passages = [item_passages(item) for item in words]
    sizes = np.array([min(RUN, len(item)) for item in words])
    runs = {}
    for size in np.unique(sizes).tolist():
        items = np.flatnonzero(sizes == size)
        bounds = np.append(0, np.cumsum([len(words[k]) for k in items]))
        hashes, starts = shingles(Words(np.concatenate([words[k] for k in items]), bounds, bounds, bounds), size)
        pairs = np.unique(np.rec.fromarrays([hashes, np.repeat(items, np.diff(starts))], names="hash,item"))
        runs[size] = pairs["hash"].copy(), pairs["item"].copy()
    owners = np.repeat(np.arange(len(ids)), [len(p) for p in passages])
    return Items(ids, words, answers, np.unique(np.concatenate(words)), [p for parts in passages for p in parts], owners, runs)


def read_items(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's texts in blocks of about ``PASSAGES_PER_SPACE`` passages; texts without a word are left out.

    An ``answer`` column, if there is one, holds what must also be found for an item to count as leaked.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    block: list = []
    size = 0
    for row in rows.toLocalIterator():
        words = split_words(pa.array([row["text"], row["answer"]], pa.string()))
        text, told = (words.codes[words.bounds[i] : words.bounds[i + 1]] for i in (0, 1))
        if len(text):
            block.append((row["item_id"], text, told))
            size += len(item_passages(text))
        if size >= PASSAGES_PER_SPACE:
            yield gather(block)
            block, size = [], 0
    if block:
        yield gather(block)


class Halves(NamedTuple):
    """Runs of up to ``HALF`` words of each text, and the words among them that are in a vocabulary."""

    count: int
    text: np.ndarray  # of each run
    first: np.ndarray  # first word of each run
    terms: np.ndarray  # place in the vocabulary
    half: np.ndarray  # run of each term
    known: np.ndarray  # place of each term among all words


def halves(words: Words, vocabulary: np.ndarray) -> Halves:
    lengths = np.diff(words.bounds)
    runs = -(-lengths // HALF)
    text = np.repeat(np.arange(len(runs)), runs)
    starts = np.append(0, np.cumsum(runs))
    first = (np.arange(starts[-1]) - starts[text]) * HALF + words.bounds[text]
    places = np.minimum(np.searchsorted(vocabulary, words.codes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[places] == words.codes)
    return Halves(len(text), text, first, places[known], np.searchsorted(first, known, side="right") - 1, known)


def near_benchmark(words: Words, runs: Halves, weights: np.ndarray, unknown: float) -> tuple[np.ndarray, np.ndarray]:
    """The runs whose passages can reach ``COSINE`` with any item at all, and the squared length of every run's vector.

    A squared cosine is at most the share of the passage's squared length that lies in the benchmark's vocabulary.
    """
    squares = np.full(len(words.codes), unknown**2)
    squares[runs.known] = weights[runs.terms] ** 2
    total = np.append(np.add.reduceat(squares, runs.first), 0) if runs.count else np.zeros(1)
    inside = np.append(np.bincount(runs.half, weights[runs.terms] ** 2, runs.count), 0)
    joined = np.append(runs.text[1:] == runs.text[:-1], False) if runs.count else np.zeros(0, bool)
    good = inside[:-1] + joined * inside[1:] >= COSINE**2 * (total[:-1] + joined * total[1:])
    good[1:] |= good[:-1] & joined[:-1]
    return good, total


def word_weights(docs: DataFrame, items: Items) -> tuple[np.ndarray, float, int]:
    """Inverse document frequencies over all passages: of the vocabulary, of any other word, and the passages' number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(items.vocabulary), np.int64), 0
        for batch in slices(batches):
            runs = halves(split_words(batch.column("text")), items.vocabulary)
            total += runs.count
            pairs = np.unique(runs.half * len(found) + runs.terms)
            found += np.bincount(pairs % len(found), minlength=len(found))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], total))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in rows}
    total = counts.pop(-1, 0)
    found = np.zeros(len(items.vocabulary))
    found[list(counts)] = list(counts.values())
    return np.log((total + 2) / (found + 1)), float(np.log(total + 2)), total


def sums(table: np.ndarray, rows: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Sums of the table's chosen rows by key, for keys from 0 to n - 1.

    The loop goes over keys or over places within a key, whichever are fewer.
    """
    out = np.zeros((n, table.shape[1]), np.float32)
    if not len(keys):
        return out
    order = np.argsort(keys, kind="stable")
    rows, keys = rows[order], keys[order]
    starts = np.flatnonzero(np.append(True, np.diff(keys) > 0))
    sizes = np.diff(np.append(starts, len(keys)))
    if sizes.max() > len(starts):
        for start, size in zip(starts.tolist(), sizes.tolist()):
            out[keys[start]] = table[rows[start : start + size]].sum(axis=0)
    else:
        for k in range(sizes.max()):
            places = starts[sizes > k]
            out[keys[places]] += table[rows[places + k]]
    return out


def learn_space(docs: DataFrame, items: Items) -> Space:
    """A latent space from a randomised SVD of TF-IDF passages: those of all documents, and the benchmark's own.

    Every task multiplies its passages' matrix, and then its transpose, with a random matrix that has a column for
    each dimension, and gives a row for each word that it met. Their sum is all that the decomposition needs (Nyström's
    formula), so passages never move. Passages that are too far from the benchmark's vocabulary to be found are left out. The benchmark's passages weigh as much as the corpus, or else an item
    that leaked once would vanish from the leading dimensions.
    """
    weights, unknown, total = word_weights(docs, items)
    n, dimensions = len(items.vocabulary), min(len(items.vocabulary), len(items.passages) + OVERSAMPLING)
    random = np.linalg.qr(np.random.default_rng(0).normal(size=(n, dimensions)))[0].astype(np.float32)
    scale = weights.astype(np.float32)[:, None]
    weighed = scale * random

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, met = np.zeros((n, dimensions), np.float32), np.zeros(n, bool)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            runs = halves(words, items.vocabulary)
            near, _ = near_benchmark(words, runs, weights, unknown)
            used = near[runs.half]
            terms, (_, half) = runs.terms[used], np.unique(runs.half[used], return_inverse=True)
            if len(terms):
                passages = sums(weighed, terms, half, half.max() + 1) / np.float32(HALF * unknown**2)
                out += scale * sums(passages, half, terms, n)
                met[terms] = True
        places = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array([out[k].tobytes() for k in places], pa.binary())], ["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch.column("term").to_pylist(), batch.column("row").to_pylist()):
                rows[term] = rows.get(term, 0) + np.frombuffer(row, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), pa.array([r.tobytes() for r in rows.values()], pa.binary())], ["term", "row"])

    schema = "term long, row binary"
    product = np.zeros((n, dimensions))
    for row in docs.select("text").mapInArrow(multiply, schema).repartition("term").mapInArrow(add, schema).toLocalIterator():
        product[row["term"]] = np.frombuffer(row["row"], np.float32)
    matrix = np.zeros((len(items.passages), n))
    for k, words in enumerate(items.passages):
        np.add.at(matrix[k], np.searchsorted(items.vocabulary, words), 1)
    matrix *= weights
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    product += max(1, total) / len(items.passages) * matrix.T @ (matrix @ random)
    values, vectors = np.linalg.eigh(random.T @ product)
    kept = values > 1e-9 * values.max()
    basis = np.linalg.svd(product @ vectors[:, kept] / np.sqrt(values[kept]), full_matrices=False)[0]
    return Space(items, weights, unknown, (weights[:, None] * basis).astype(np.float32), (matrix @ basis).astype(np.float32))


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence; one integer holds a whole row of the usual table, a bit for each cell."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    row = full = (1 << len(item)) - 1
    for found in filter(None, map(places.get, words.tolist())):
        if hits := row & found:
            row = (row + hits | row - hits) & full
    return len(item) - row.bit_count()


def shared_runs(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all runs that a text shares with an item, and the items."""
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (known, owners) in items.runs.items():
        hashes, bounds = shingles(words, size)
        hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
        text = np.searchsorted(bounds, hits, side="right") - 1
        first, last = (np.searchsorted(known, hashes[hits], side=side) for side in ("left", "right"))
        counts = last - first
        places.append(np.repeat(words.bounds[text] + hits - bounds[text], counts))
        found.append(owners[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())])
    return np.concatenate(places), np.concatenate(found)


def leaks_in(words: Words, space: Space) -> dict[int, dict[int, tuple[float, float]]]:
    """For each text with leaks, the items with their cosine and the share of their words that stand there in order."""
    runs = halves(words, space.items.vocabulary)
    near, norms = near_benchmark(words, runs, space.weights, space.unknown)
    places, shared = shared_runs(words, space.items)
    exact = np.unique(np.stack([np.searchsorted(runs.first, places, side="right") - 1, shared]), axis=1)
    near[exact[0]] = True
    used = near[runs.half]
    terms, half = runs.terms[used], runs.half[used]
    if not len(terms):
        return {}
    present, where = np.unique(half, return_inverse=True)
    vectors = np.vstack([sums(space.words, terms, where, len(present)), np.zeros((1, space.words.shape[1]), np.float32)])
    place = np.full(runs.count + 1, len(present))
    place[present] = np.arange(len(present))
    starts = np.unique(np.append(present, present[present > 0] - 1))
    after = np.where((starts + 1 < runs.count) & (runs.text[np.minimum(starts + 1, runs.count - 1)] == runs.text[starts]), starts + 1, runs.count)
    cosines = (vectors[place[starts]] + vectors[place[after]]) @ space.vectors.T
    cosines /= np.sqrt(norms[starts] + norms[after])[:, None]
    found: dict[int, dict[int, tuple[float, float]]] = {}
    candidates = {(row, item): cosines[row, space.items.owners == item].max() for row, item in zip(np.searchsorted(starts, exact[0]).tolist(), exact[1].tolist())}
    for row, passage in zip(*np.nonzero(cosines >= COSINE)):
        pair = int(row), int(space.items.owners[passage])
        candidates[pair] = max(candidates.get(pair, -1.0), cosines[row, passage])
    for (row, item), cosine in candidates.items():
        text, target = int(runs.text[starts[row]]), space.items.words[item]
        low = max(words.bounds[text], runs.first[starts[row]] - len(target))
        high = min(words.bounds[text + 1], runs.first[starts[row]] + 2 * HALF + len(target))
        region = words.codes[low:high]
        overlap = common_subsequence(target, region) / len(target)
        if overlap >= OVERLAP and answered(space, item, region):
            best = found.setdefault(text, {}).get(space.items.ids[item], (0.0, 0.0))
            found[text][space.items.ids[item]] = max(best, (float(cosine), overlap), key=lambda x: x[::-1])
    return found


def answered(space: Space, item: int, region: np.ndarray) -> bool:
    """Whether the region holds the item's answer: by default the quarter of its words that are rarest in the corpus."""
    told = space.items.answers[item]
    if not len(told):
        words = np.unique(space.items.words[item])
        order = np.argsort(-space.weights[np.searchsorted(space.items.vocabulary, words)], kind="stable")
        told = words[order[: -(-len(words) // 4)]]
    return np.isin(told, region).mean() >= ANSWER


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with a column ``leaks``: the benchmark items that each contains. A column of that name is replaced.

    A passage is compared with an item word by word if its cosine with the item, or with a passage of a long item, is
    ``COSINE`` or more in the latent space, or if they share ``RUN`` words in a row, which finds copies of items whose
    words are all frequent. It holds the item if ``OVERLAP`` of the item's words stand there in the same order, and ``ANSWER`` of the answer's
    words at all. Every block of items has a space of its own, so memory doesn't grow with the benchmark; all
    documents are searched for each block. Null and empty texts have no leaks.
    """
    docs = docs.withColumn("leaks", F.array().cast(LEAKS))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]))

    def searched(docs: DataFrame, space: Space) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = leaks_in(split_words(batch.column("text")), space)
                column = batch.schema.get_field_index("leaks")
                leaks = batch.column("leaks").to_pylist()
                for text, items in found.items():
                    leaks[text] = leaks[text] + [{"item_id": i, "cosine": c, "overlap": o} for i, (c, o) in sorted(items.items())]
                yield batch.set_column(column, "leaks", pa.array(leaks, kind))

        return docs.mapInArrow(search, docs.schema)

    found = docs
    for items in read_items(benchmark):
        found = searched(found, learn_space(docs, items))
    return found


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, base, "benchmark")).select("doc_id", F.explode("leaks").alias("leak"))
    return leaks.select("doc_id", "leak.*")
