"""Secrets in whole texts: fixed patterns, and strings that automata learned from found credentials recognise."""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlake.llm.automata import Automaton
from hitlake.llm.text import hash_share, read_table

# Kinds in the order in which spans that start together are listed.
ASSIGN, ACCESS, HEX, LEARNED = "assign", "access", "hex", "learned"
KINDS = (ASSIGN, ACCESS, HEX, LEARNED)
PATTERNS = {
    ASSIGN: re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    ACCESS: re.compile(r"AKIA[A-Z0-9]+"),
    HEX: re.compile(r"[0-9a-f]{16,}"),
}
LEAST = {ASSIGN: 12, ACCESS: 18, HEX: 16}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")

SAMPLE_DOCUMENTS = 20_000
EXAMPLES_PER_KIND = 400
WORDS = "word"
MARGIN_BITS = 16.0
SPANS = "array<struct<kind:string,start:int,end:int,bits:double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float | None  # log2 of how much likelier as a credential than as a word; null without automata


def fixed_matches(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, end and secret of every match of the fixed patterns; matches that are too short are dropped."""
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            secret = match[2] if kind == ASSIGN else match[0]
            if len(secret) >= LEAST[kind]:
                yield kind, match.start(), match.end(), secret


def learn_formats(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, per_kind: int = EXAMPLES_PER_KIND) -> dict[str, Automaton]:
    """An automaton for each kind of credential, and one for ordinary long words.

    The labels come from the fixed patterns, over a repeatable sample of about ``documents`` documents; at most
    ``per_kind`` different examples of a kind reach the driver. A kind without examples has no automaton.
    """
    share = documents / max(1, docs.count())

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text").to_pylist():
                matches = list(fixed_matches(text or ""))
                found.update((kind, secret) for kind, _, _, secret in matches if kind != HEX)
                found.update((WORDS, m[0]) for m in CANDIDATE.finditer(text or "") if m[0].isalpha())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["kind", "example"])

    found = docs.where(hash_share("doc_id") < share).select("text").mapInArrow(examples, "kind string, example string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("example"), "example")
    rows = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_kind).collect()
    by_kind: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["kind"], r["n"])):
        by_kind.setdefault(row["kind"], []).append(row["example"])
    return {kind: Automaton(texts) for kind, texts in by_kind.items()}


def likelihood(automata: dict[str, Automaton], text: str) -> float | None:
    """How many bits likelier the best credential automaton finds the text than the automaton of words."""
    credentials = [a.bits(text) for kind, a in automata.items() if kind != WORDS]
    if not credentials:
        return None
    return max(credentials) - (automata[WORDS].bits(text) if WORDS in automata else -4.0 * len(text))


def find_spans(text: str, automata: dict[str, Automaton]) -> list[Span]:
    """All spans in order of their start. A learned one has letters and digits and overlaps none of the fixed patterns' spans."""
    spans = [Span(kind, start, end, likelihood(automata, secret)) for kind, start, end, secret in fixed_matches(text)]
    fixed, next_fixed, covered = sorted((s.start, s.end) for s in spans), 0, 0
    for match in CANDIDATE.finditer(text):
        while next_fixed < len(fixed) and fixed[next_fixed][0] < match.end():
            covered = max(covered, fixed[next_fixed][1])
            next_fixed += 1
        if match.start() >= covered and any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0]):
            bits = likelihood(automata, match[0])
            if bits is not None and bits >= MARGIN_BITS:
                spans.append(Span(LEARNED, match.start(), match.end(), bits))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(docs: DataFrame, automata: dict[str, Automaton] | None = None) -> DataFrame:
    """The documents with a column ``secrets``: spans by code points, end exclusive. A null text has none.

    A column of the same name is replaced.
    """
    automata = learn_formats(docs) if automata is None else automata
    docs = docs.drop("secrets")
    schema = docs.withColumn("secrets", F.lit(None).cast(SPANS)).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())]))
        for batch in batches:
            found = [[s._asdict() for s in find_spans(text.as_py() or "", automata)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], schema.names)

    return docs.mapInArrow(search, schema)


def mask(docs: DataFrame, replacement: str = "[secret]") -> DataFrame:
    """The same documents with every secret replaced; ``n_chars``, if there is one, follows the text."""
    columns = docs.columns
    automata = learn_formats(docs)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for text in batch.column("text").to_pylist():
                parts, end = [], 0
                for span in find_spans(text or "", automata):
                    if span.start >= end:
                        parts += [text[end : span.start], replacement]
                    end = max(end, span.end)
                texts.append("".join(parts) + text[end:] if parts else text)
                sizes.append(len(texts[-1]) if parts else None)
            arrays = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            if "n_chars" in arrays:
                new = pa.array(sizes, pa.int64())
                arrays["n_chars"] = pa.compute.coalesce(new.cast(arrays["n_chars"].type), arrays["n_chars"])
            yield pa.RecordBatch.from_arrays([arrays[c] for c in columns], columns)

    return docs.mapInArrow(replace, docs.schema)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Each document's secrets: counts by fixed pattern, a digest of their spans, and the list of all spans."""
    found = scan(read_table(spark, base, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count(ASSIGN), count(ACCESS), count(HEX), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
