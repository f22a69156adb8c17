import pytest

import corpus_pipeline


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_a_language_label_stay(spark, label):
    rows = [(i, f"some words of text {i}", label) for i in range(20)]
    rows += [(100, None, label), (101, "", label), (102, "12 34 ...", label), (103, "\u00e9", label), (None, "no number", label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(20), 103, None}
