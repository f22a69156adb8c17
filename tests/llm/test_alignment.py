import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hitlake.llm import alignment, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RNG = np.random.default_rng(3)


def spans(parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def by_hand(texts):
    """Tokens, groups and links of every text from single comparisons of byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a_parts = [bytes(byte_of[c] for c in t) for t in a.tokens] if text else []
        pieces = [second.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            rows.append((0, 0, 0, "", []))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (u, v) in zip(b, b_spans) if s < v and u < e]
        counts.update(set(links))
        cuts = sorted({e for _, e in a_spans} & {v for _, v in b_spans})
        groups = [",".join(str(x) for x, (_, e) in zip(a.ids, a_spans) if low < e <= high) + "|" +
                  ",".join(str(y) for y, (_, v) in zip(b, b_spans) if low < v <= high) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a.ids), len(b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {i: (n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), digest)
            for i, (n_a, n_b, n_groups, digest, links) in enumerate(rows)}


@pytest.mark.parametrize("lookup", [0, 40, 500_000])
def test_alignment_matches_comparing_all_ranges(spark, monkeypatch, lookup):
    monkeypatch.setattr(alignment, "LOOKUP", lookup)
    words = ["the", "naïve", "Straße", "12345", "<|endoftext|>", "日本語", "internationalisation", "👩‍👩‍👧", "\n\n", "  ", "\t", "don't", "<s>", "é"]
    texts = [" ".join(RNG.choice(words, n)) for n in RNG.integers(1, 40, 60)]
    texts += [None, "", " ", "a", "has ▁ inside", "zero\x00byte", "x" * 300, "日" * 200, " leading", "trailing "] + ["a copy of this"] * 20
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.alignment_quality(frame, FOLDER).collect()}
    assert got == by_hand(texts)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert alignment.alignment_quality(spark.createDataFrame([], schema), FOLDER).collect() == []
    rows = [(1, "same row"), (1, "same row"), (None, "same row"), (2, "word " * 100_000)]
    got = alignment.alignment_quality(spark.createDataFrame(rows, schema), FOLDER).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in got)[:3] == [(0, 2), (1, 2), (1, 2)]
    assert max(r.n_a for r in got) > 100_000


def test_very_long_white_space(spark):
    frame = spark.createDataFrame([(1, " " * 2_000_000 + "end"), (2, "short")], "doc_id long, text string")
    assert {r.doc_id: r.n_a > 0 for r in alignment.alignment_quality(frame, FOLDER).collect()} == {1: True, 2: True}
    packed = packing.pack(frame, FOLDER).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] > 1000 for r in packed} == {1: True, 2: False}
