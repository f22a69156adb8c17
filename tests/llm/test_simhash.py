import numpy as np
import xxhash
from pyspark.sql import functions as F

from hitlake.llm import graph, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = np.array(["alpha", "Beta", "gamma", "delta", "Übung", "x,", "12", "omega"])
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 90, 120)]
    long = " ".join(rng.choice(words, 4000)).split()
    texts += [" ".join(long[:i] + ["new"] + long[i + 1:]) for i in range(0, 4000, 200)]
    texts += ["", None, "  \t", texts[0].upper(), "one", "one", "one two", "a b", "a b", "a  b\n"]
    rows = [(10 * i + 3, t, "clash") for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(prints, links)
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(rows) - 20


def test_many_close_fingerprints_in_one_run():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 16, 3000).astype(np.uint64) | np.uint64(0xABC << 40))
    labels = simhash.forest(prints, 1)
    links = [(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 1]
    assert labels.tolist() == list(plain_components(range(len(prints)), links).values())


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, "same words here", None), (7, "same words here", None), (None, "same words here", None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.component_id) for r in got) == ["7", "7", "None"]


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001 + i) for i in range(500)] + [(5, 5), (2000, 1999)]
    expected = plain_components({n for link in links for n in link}, links)
    frame = spark.createDataFrame(links + [(None, 3)], "x long, y long")
    got = {r.node: r.component for r in graph.components(frame).collect()}
    assert got == {n: c for n, c in expected.items() if n != c}
    assert graph.components(frame.where(F.lit(False))).count() == 0
