"""Idempotent event deduplication on (site, idempotency hash)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.session import materialize, scratch_path
from hitlake.sources import tables


def first_of_keys(events: DataFrame) -> DataFrame:
    """(id, site_id, idempotency_hash, first_id, is_duplicate) for keyed events.

    The first row of a key is found with a min aggregate (partially combined
    before the shuffle, so a key re-sent many times costs one row per task),
    then joined back to the key's rows.
    """
    keyed = tables.once_per_id(events.filter(F.col("idempotency_hash") != "")
                               .select("id", "site_id", "idempotency_hash", "received_at"))
    firsts = keyed.groupBy("site_id", "idempotency_hash").agg(
        F.min(F.struct("received_at", "id")).alias("_first"))
    out = keyed.join(firsts, ["site_id", "idempotency_hash"])
    first_id = F.col("_first.id")
    return out.select("id", "site_id", "idempotency_hash", first_id.alias("first_id"),
                      (F.col("id") != first_id).alias("is_duplicate"))


def idempotent_dedup(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Mark repeats of an idempotency key and write the event table without them."""
    events = tables.analytics_events(spark, base)
    marks = materialize(first_of_keys(events), "idempotency-marks")
    duplicates = marks.filter("is_duplicate").select("id")
    target = out_path or scratch_path(spark, "deduplicated-events")
    tables.once_per_id(events).join(duplicates, "id", "left_anti").write.mode("overwrite") \
        .option("compression", "zstd").parquet(target)
    return marks


# DuckDB statement of the idempotency marks.
IDEMPOTENT_DEDUP_SQL = """
WITH rows AS (
  SELECT DISTINCT id, site_id, idempotency_hash, received_at FROM analytics_events WHERE idempotency_hash <> ''
), firsts AS (
  SELECT *, first_value(id) OVER (PARTITION BY site_id, idempotency_hash ORDER BY received_at, id) AS first_id
  FROM rows
)
SELECT id, site_id, idempotency_hash, first_id, id <> first_id AS is_duplicate FROM firsts
"""
