import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from hitlake.llm import resampling

RNG = np.random.default_rng(5)


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(w.encode()) % 10000 for w in words] + [zlib.crc32(" ".join(p).encode()) % 10000 for p in zip(words, words[1:])]


def test_long_texts_have_the_usual_crc():
    for n in (1, 255, 256, 257, 511, 512, 5000):
        span = RNG.bytes(n)
        assert resampling.long_crc(span) == zlib.crc32(span)


def test_draw_matches_brute_force(spark):
    common = ["alpha", "Beta", "γάμμα", "delta9", "x" * 300, "é" * 127, "y" * 128, "o"]
    texts = [" ,".join(RNG.choice(common, n)) for n in RNG.integers(0, 60, 300)]
    texts += [None, "", "!?", "z" * 2_000_000 + " end", "w " * 400_000] + ["twenty words " * 10] * 30
    target = ["alpha beta alpha", None, "delta9 delta9; o", ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    source, wanted = Counter(), Counter()
    for text in texts:
        source.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    expected = {}
    for i, text in enumerate(texts):
        words, found = runs(text)
        parts = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000)))) for b in found]
        weight = sum(parts) // len(parts) if parts else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)]
    fit = sorted((i for i in expected if expected[i][4] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(fit[: 25 * len(fit) // 100], 1):
        expected[i][3] = rank
    assert got == {i: tuple(e[:4]) for i, e in expected.items()}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert resampling.resample(empty, empty).collect() == []
    rows = [(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)]
    got = resampling.resample(spark.createDataFrame(rows, schema), empty, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [r.score for r in got if r.doc_id is None] == [None]
