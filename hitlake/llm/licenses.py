"""Licences in documents, found by digests of canonical texts. Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.license_texts import EQUIVALENT_SPELLINGS, LICENSE_TEXTS
from hitlake.llm.text import read_table

PART_WORDS = 8
_GAP = r"[^\p{L}\p{N}\n:]*\n?[^\p{L}\p{N}\n:]*"
# A line that starts like this goes on with a licence's sentence about "copyright notice" or "copyright holders".
_SENTENCE = rf"copyright{_GAP}\b(notice|holder)s?\b{_GAP}[\p{{L}}\p{{N}}]"


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no copyright lines, and only letters and digits in words with one space between them.

    Line ends stay; a blank or copyright line is empty. A licence may be wrapped before the word "copyright"; such lines
    are kept.
    """
    text = F.lower(text)
    for found, same in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(found), F.lit(same))
    text = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\p{{N}}\n]*((?!{_SENTENCE})copyright\b|\(c\)|©)[^\n]*$", "")
    return F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r"(?m)^ +| +$", "")


def units(text: Column) -> Column:
    """The parts of a text that may be a licence or a notice by themselves, as (scope, canonical text).

    These are the whole text, its paragraphs of several lines, and its lines.
    """
    one_line = lambda part: F.trim(F.replace(part, F.lit("\n"), F.lit(" ")))
    scoped = lambda scope, parts: F.transform(parts, lambda part: F.struct(F.lit(scope).alias("scope"), one_line(part).alias("text")))
    parts = lambda canon: F.when(F.contains(canon, F.lit("\n")), F.concat(
        scoped("text", F.array(F.regexp_replace(canon, r"\n{2,}", "\n"))),
        scoped("paragraph", F.filter(F.split(canon, r"\n{2,}"), lambda part: F.contains(part, F.lit("\n")))),
        scoped("line", F.split(canon, "\n")))).otherwise(scoped("text", F.array(canon)))
    split = F.flatten(F.transform(F.array(canonical(text)), parts))  # so the canonical text is made only once
    return F.filter(split, lambda part: part["text"] != "")


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest``, ``license_id`` and ``whole`` of every known text, and of each paragraph that is only in one licence."""
    rows = [F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, texts in LICENSE_TEXTS.items() for text in texts]
    texts = spark.range(1).select(F.explode(F.array(*rows)).alias("known")).select("known.*")
    parts = texts.select("license_id", F.explode(units(F.col("text"))).alias("part")).where(
        (F.col("part.scope") == "text") | (F.size(F.split("part.text", " ")) >= PART_WORDS))
    known = parts.groupBy(F.sha2("part.text", 256).alias("digest")).agg(
        F.collect_set("license_id").alias("names"), F.max(F.col("part.scope") == "text").alias("whole"))
    return known.where(F.size("names") == 1).select("digest", F.col("names")[0].alias("license_id"), "whole")


def scan(docs: DataFrame) -> DataFrame:
    """Each licence found in each document: ``doc_id``, ``license_id``, ``scope``, ``whole`` and ``n``.

    ``scope`` tells what matched: the whole text, a paragraph or a line; ``whole`` whether it is a complete licence or
    notice or only a paragraph of one; ``n`` how many places matched. Null and empty texts match
    nothing. The known digests are a fixed list of constants, so they are broadcast and documents aren't shuffled.
    """
    parts = docs.select("doc_id", F.explode(units(F.col("text"))).alias("part"))
    hits = parts.select("doc_id", "part.scope", F.sha2("part.text", 256).alias("digest")).join(F.broadcast(known_digests(docs.sparkSession)), "digest")
    return hits.groupBy("doc_id", "license_id", "scope", "whole").agg(F.count("*").alias("n"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licences and licence notices in all documents."""
    return scan(read_table(spark, base, "documents"))
