import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from hitlake.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, length string"


def check_layout(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_round_trip_and_fit(spark):
    texts = ["", None, "<|endoftext|> inside", "naïve  text\n\n\twith 12345 and 'quotes'll", "x" * 5000, "日本語 text"]
    texts += ["a few words"] * 40 + [" ".join(f"w{i}" for i in range(n)) for n in range(1, 3000, 97)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = packing.pack(frame, FOLDER).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert [r.piece for r in by_doc[i]] == list(range(len(by_doc[i])))
        assert sum(r.length for r in by_doc[i]) == len(ids)
        assert all(r.length == 1024 for r in by_doc[i][1:])
        assert all(zlib.crc32(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in by_doc[i])
    check_layout(rows, 1024)


def test_empty_table_and_repeated_rows(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), FOLDER).collect() == []
    rows = packing.pack(spark.createDataFrame([(1, "same", None)] * 3 + [(None, "same", None)], SCHEMA), FOLDER).collect()
    assert len(rows) == 4 and check_layout(rows, 1024) == 1


def fewest(lengths, capacity):
    @cache
    def search(left, rooms):
        if not left:
            return 0
        best = 1 + search(left[1:], tuple(sorted((*rooms, capacity - left[0]))))
        for i, room in enumerate(rooms):
            if room >= left[0]:
                best = min(best, search(left[1:], tuple(sorted((*rooms[:i], room - left[0], *rooms[i + 1:])))))
        return best

    return search(tuple(sorted(lengths, reverse=True)), ())


@pytest.mark.parametrize("seed", range(12))
def test_reduction_keeps_the_fewest_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 21, 9).tolist()
    counts = Counter(lengths)
    fixed = packing.reduce_instance(counts, 20)
    assert sum(f.sequences for f in fixed) + fewest(list(counts.elements()), 20) == fewest(lengths, 20)


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(3)
    counts = Counter(np.minimum(1024, rng.lognormal(5.5, 1, 200_000).astype(int) + 1).tolist())
    places = packing.plan(counts, 1024)
    used = 1 + max(s for spots in places.values() for _, s, _, _ in spots)
    assert used <= 1.003 * sum(k * n for k, n in counts.items()) / 1024 + 2
