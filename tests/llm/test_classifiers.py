import hashlib
import re

import numpy as np

from hitlake.llm import credentials, language, toxicity

RNG = np.random.default_rng(2)
ODD = [None, "", " \n", "1234 !?"]


def prose(letters, n):
    """Made-up words from some letters."""
    return " ".join("".join(RNG.choice(list(letters), RNG.integers(2, 9))) for _ in range(n))


def test_language_of_texts_never_learned_from(spark):
    alphabets = {"aa": "abcdeé", "bb": "efghiü", "cc": "ijklmn", "dd": "mnopqrs", "ee": "стуфх", "ff": "tuvwxa", "gg": "yzabmt"}
    rows = [(i, prose(alphabets[lang], int(RNG.integers(5, 80))), lang) for i, lang in enumerate(list(alphabets) * 60)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, score string")
    odd = spark.createDataFrame([(1000 + i, t, "aa", "") for i, t in enumerate(ODD)], frame.schema)
    for languages in (7, 3, 1):
        known = frame.where(frame["lang"].isin(list(alphabets)[:languages]))
        model = language.fit(known.where("doc_id % 3 > 0").union(odd))
        got = language.identify(known.where("doc_id % 3 = 0").union(odd), model).collect()
        right = [r.lang_pred == r.lang for r in got if r.doc_id < 1000]
        assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in got)
        assert {r.lang_pred for r in got if r.doc_id >= 1000} == {"und"}
    assert language.fit(frame.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def test_toxic_words_in_forms_never_seen(spark):
    clean = [prose("abcdefghij", 60) for _ in range(600)]
    bad = [prose("abcdefghij", 50) + f" kwerto{prose('abc', 1)} zutrim{prose('de', 1)}" for _ in range(120)]
    rows = [(i, t, 1, 0) for i, t in enumerate(clean)] + [(1000 + i, t, 0, 1) for i, t in enumerate(bad)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = frame.where("doc_id % 4 > 0").select("doc_id", "quality", "toxic").union(spark.createDataFrame([(1, None, 1)], "a long, b int, c int"))
    chain = toxicity.learn(frame, labels, ["quality", "toxic"])
    odd = spark.createDataFrame([(5000 + i, t, None, None) for i, t in enumerate(ODD)], frame.schema)
    got = {r.doc_id: r.p_toxic for r in toxicity.score(frame.where("doc_id % 4 = 0").union(odd), chain, ["quality", "toxic"]).collect()}
    assert all((p > 0.5) == (1000 <= i < 5000) for i, p in got.items())
    assert toxicity.learn(frame, labels.limit(0), ["toxic"]) is None
    assert [r.p_toxic for r in toxicity.score(odd.limit(1), None, ["toxic"]).collect()] == [None]


def test_credentials_of_known_and_learned_formats(spark):
    # All credentials here are made up for the test.
    hexes = ["".join(RNG.choice(list("0123456789abcdef"), 40)) for _ in range(200)]
    keys = ["AKIA" + "".join(RNG.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 16)) for _ in range(200)]
    texts = [f"some ordinarywordsthatarelong é Token = \"{h}\" and {k} end" for h, k in zip(hexes, keys)]
    bare = "".join(RNG.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 18)) + "7Q"
    texts += [f"key {bare} alone", "password=short", "password:secret=", "ſecret=abcdefghijklmnop", *ODD]
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.secrets for r in credentials.scan(frame).collect()}
    assert [s.kind for s in got[0]] == ["assign", "hex", "access"]
    assert texts[0][got[0][0].start:got[0][0].end].startswith("Token = \"") and texts[0][got[0][2].start:got[0][2].end] == keys[0]
    assert [(s.kind, texts[200][s.start:s.end]) for s in got[200]] == [("learned", bare)]
    assert got[201] == got[202] == got[203] == got[204] == []
    masked = {r.doc_id: r for r in credentials.mask(frame).collect()}
    assert masked[0].text == "some ordinarywordsthatarelong é [secret]\" and [secret] end" and masked[0].n_chars == len(masked[0].text)
    assert masked[204].text is None and masked[201].text == "password=short" and masked[201].n_chars == 5
    assert credentials.scan(frame.limit(0)).collect() == []


def test_span_digest(spark, tmp_path):
    text = "password=b7db7aa4a5fcc78305 made up for the test"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in credentials.document_secrets(spark, str(tmp_path)).collect()}
    assert rows[1].spans == "assign:0:27,hex:9:27" and re.fullmatch("[0-9a-f]{64}", rows[1].base_sha256)
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].spans == "" and rows[2].n_hex == 0
