import numpy as np

from hitlake.llm import contamination, neighbours

RNG = np.random.default_rng(11)
VOCABULARY = ["".join(RNG.choice(list("abcdefghij"), RNG.integers(2, 9))) for _ in range(3000)]
ODD = [(900, None), (901, ""), (902, "one"), (903, " \n\t ...")]


def words(n):
    """Made-up prose: some words are frequent."""
    return [VOCABULARY[int(i)] for i in np.minimum(RNG.zipf(1.3, n) - 1, 2999)]


def test_neighbours_match_brute_force(spark):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(RNG.normal(size=(900, 16)).astype("float32"))]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (2005, [float("inf")] * 16)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, key string")
    got = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    usable = {i: np.array(v, float) for i, v in rows[:960]}
    assert set(got) == {i for i in usable if i % 20 == 0}
    found = 0
    for query, hits in got.items():
        best = sorted((-float((usable[query] * v).sum()), i) for i, v in usable.items() if i != query)[:10]
        assert list(sorted(hits)) == list(range(1, 11))
        assert all(abs(score - usable[query] @ usable[i]) < 1e-12 for i, score in hits.values())
        found += len({i for _, i in best} & {i for i, _ in hits.values()})
    assert found >= 0.9 * 10 * len(got)
    assert [got[1000][k][0] for k in (1, 2, 3)] == [3, 1001, 1002]
    few = neighbours.nearest_neighbours(frame.where("vec_id < 5"), frame.where("vec_id = 0"), 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).collect() == []


def test_small_tables_give_all_neighbours_they_have(spark):
    for n in (2, 15, 21, 22, 45, 100):
        rows = [(i, [float(x) for x in v]) for i, v in enumerate(RNG.normal(size=(n, 16)))]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = neighbours.nearest_neighbours(frame, frame, curves=2).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in got} == {i: min(20, n - 1) for i in range(n)}


def test_repeated_rows_count_once(spark):
    vectors = [[float(x) for x in v] for v in RNG.normal(size=(40, 16))]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0])] * 30 + [(100 + i, vectors[0]) for i in range(9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.where("vec_id = 0"), 20).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 21))
    scores = {i: float(np.dot(vectors[0], v)) for i, v in rows if i}
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == sorted(scores, key=lambda i: (-scores[i], i))[:20]


def test_leaked_items_also_reworded_ones(spark):
    items = [words(int(n)) for n in RNG.integers(15, 60, 30)]
    items = [item[:-3] + [f"answer{i}x", f"key{i}y", f"end{i}z"] for i, item in enumerate(items)]
    texts = [words(int(n)) for n in RNG.integers(20, 500, 200)]
    expected = set()
    for i, item in enumerate(items[:20]):
        told = [w if k % 9 or k > len(item) - 5 else "other" for k, w in enumerate(item)] if i % 3 == 0 else item
        texts[5 * i] = texts[5 * i][:30] + told + texts[5 * i][30:]
        expected.add((5 * i, i))
    benchmark = [(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, " ")]
    docs = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)] + [(*r, 0) for r in ODD], "doc_id long, text string, leaks int")
    frame = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = contamination.find_leaks(docs, frame).collect()
    assert len(rows) == 204
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == expected
    assert contamination.find_leaks(docs.limit(0), frame).collect() == []
    assert all(r.leaks == [] for r in contamination.find_leaks(docs, frame.limit(0)).collect())


def test_long_items_and_items_of_frequent_words(spark):
    long = [words(n) for n in (250, 400, 700)]
    short = VOCABULARY[100:120]
    texts = [words(300) for _ in range(60)]
    for i, item in enumerate(long):
        texts[i] = texts[i][:37 + i] + item + texts[i][37 + i:]
    for i in range(20, 50):  # copies that make the item's own words frequent
        texts[i] = short + ["and"] * 5
    rare = [f"rare{i}" for i in range(80)]
    texts[50] = rare[:41] + short + rare[41:]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*long, short])], "item_id long, text string")
    got = {(r.doc_id, leak.item_id) for r in contamination.find_leaks(docs, items).collect() for leak in r.leaks}
    assert got == {(0, 0), (1, 1), (2, 2), *((i, 3) for i in range(20, 51))}


def test_copies_in_a_corpus_of_few_words(spark):
    docs = spark.createDataFrame([(1, "one small question about red apples"), (2, "nothing of this kind")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one small question about red apples"), (8, "words that stand nowhere else")], "item_id long, text string")
    got = contamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, leak.item_id) for r in got for leak in r.leaks} == {(1, 7)}


def test_common_subsequence():
    def plain(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    for _ in range(50):
        a, b = RNG.integers(0, 6, RNG.integers(1, 80)), RNG.integers(0, 6, RNG.integers(0, 90))
        assert contamination.common_subsequence(a, b) == plain(a, b)
