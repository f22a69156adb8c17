"""Readers for the stored tables of the lake, and the layout of large ones by site and month.

Every reader returns a lazy DataFrame; filters and column selections applied
afterwards reach the Parquet scan (PushedFilters / ReadSchema), so callers
filter before they deduplicate or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.session import use_utc

EVENT_COLUMNS = [
    "id", "site_id", "event_type", "event_name", "source", "occurred_at", "received_at",
    "visitor_hash", "session_id", "actor_hash", "idempotency_hash", "metric_value", "metric_unit",
    "path", "referrer_domain", "referrer_path", "utm_source", "utm_medium", "utm_campaign",
    "utm_term", "utm_content", "country_code", "country_name", "region_code", "region_name",
    "city_name", "device", "browser", "operating_system", "language", "client_timezone",
    "viewport_width", "viewport_height", "screen_width", "screen_height", "automation_score",
    "automation_reasons", "properties",
]

CRAWLER_COLUMNS = [
    "id", "site_id", "occurred_at", "received_at", "path", "status_code", "provider",
    "crawler", "category", "verification",
]

# Groups of sites that partitions of large tables hold.
SITE_GROUPS = 16

# Score at or above which an event is treated as automated and kept out of
# visitor-facing metrics.
AUTOMATION_THRESHOLD = 80


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, ``<base>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def analytics_events(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "analytics_events")


def crawler_events(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "crawler_events")


def tracked_sites(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "tracked_sites")


def active_sites(spark: SparkSession, base: str) -> DataFrame:
    return tracked_sites(spark, base).filter(F.col("is_active"))


def once_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse stored copies: rows equal in ``key`` are identical copies.

    Because copies are equal in every column, a full-row ``distinct`` keeps
    exactly one row per ``key``; unlike ``dropDuplicates`` (which keeps
    ``first()`` of every other column and so falls back to a sort-based
    aggregate for strings) it is a hash aggregate with map-side partial
    deduplication.  Apply after the row filters and projections so the
    shuffle only carries surviving rows and kept columns.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be kept to deduplicate")
    return df.distinct()


def site_group() -> Column:
    """The group of ``site_id``, which names the partition that holds a site."""
    return F.pmod(F.xxhash64(F.col("site_id").cast("long")), F.lit(SITE_GROUPS)).cast("int")


def write_by_site_and_month(rows: DataFrame, path: str, *order: str, tasks: int | None = None) -> None:
    """Write rows partitioned by their ``month`` and a group of sites, sorted by site and ``order``.

    Partitions that ``rows`` has are replaced, others stay. There are a few folders for each month, however many sites
    there are; the order lets readers skip the parts of a file that don't hold their sites. Spark gathers a partition's
    rows in one task unless they are too many for one. Small tables go to a single task then, which writes all their
    files; with ``tasks``, the partitions are dealt out over so many tasks instead, each partition whole.
    """
    rows = rows.withColumn("site_group", site_group())
    rows = rows.repartition(tasks, "month", "site_group") if tasks else rows.hint("rebalance", "month", "site_group")
    (rows.sortWithinPartitions("month", "site_group", "site_id", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("month", "site_group").parquet(path))


def in_range(col: str, start, end) -> Column:
    """Half-open ``start <= col < end`` on literal instants (pushed to the scan)."""
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def visible(df: DataFrame) -> DataFrame:
    """Rows counted by visitor-facing metrics: automation score below the threshold."""
    return df.filter(F.col("automation_score") < AUTOMATION_THRESHOLD)
