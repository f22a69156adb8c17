"""Newest-first listings of stored events and crawler hits for support and debugging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.functions.text import simple_lower
from hitlake.sources import tables

EVENT_SEARCH_COLUMNS = ["path", "event_name", "referrer_domain", "utm_campaign", "region_name", "city_name"]
CRAWLER_SEARCH_COLUMNS = ["path", "provider", "crawler"]


def _search(df: DataFrame, q: str, columns: list[str]) -> DataFrame:
    if not q:
        return df
    needle = simple_lower(F.lit(q))
    hit = reduce(lambda a, b: a | b, [simple_lower(F.col(c)).contains(needle) for c in columns])
    return df.filter(hit)


def _newest(df: DataFrame, limit: int, cols: list[str]) -> DataFrame:
    order = [F.desc("occurred_at"), F.desc("id")]
    top = df.orderBy(*order).limit(int(limit))
    return top.withColumn("rank", F.row_number().over(W.orderBy(*order)).cast("int")).select("rank", *cols)


def event_browse(spark: SparkSession, base: str, q: str = "istanbul", limit: int = 100, **equals) -> DataFrame:
    """Filters: site_id, event_type, source, country_code, device; q = case-insensitive search."""
    df = tables.analytics_events(spark, base)
    for col in ("site_id", "event_type", "source", "country_code", "device"):
        if equals.get(col) is not None:
            df = df.filter(F.col(col) == F.lit(equals[col]))
    cols = ["id", "site_id", "occurred_at", "event_type", "path", "city_name"]
    df = _search(df.select(*set(cols + EVENT_SEARCH_COLUMNS)), q, EVENT_SEARCH_COLUMNS)
    return _newest(tables.once_per_id(df), limit, cols)


def crawler_browse(spark: SparkSession, base: str, q: str = "bot", limit: int = 100, **equals) -> DataFrame:
    """Filters: site_id, category, provider, verification, status_code; q searches path, provider, crawler."""
    df = tables.crawler_events(spark, base)
    for col in ("site_id", "category", "provider", "verification", "status_code"):
        if equals.get(col) is not None:
            df = df.filter(F.col(col) == F.lit(equals[col]))
    cols = ["id", "site_id", "occurred_at", "path", "status_code", "crawler"]
    df = _search(df.select(*set(cols + CRAWLER_SEARCH_COLUMNS)), q, CRAWLER_SEARCH_COLUMNS)
    return _newest(tables.once_per_id(df), limit, cols)


# DuckDB statements of the default listings (q 'istanbul' / 'bot', no filters, limit 100). DuckDB's
# lower() uses simple case mapping, like ``simple_lower``.
EVENT_BROWSE_SQL = """
WITH rows AS (
  SELECT DISTINCT id, site_id, occurred_at, event_type, path, city_name FROM analytics_events
  WHERE contains(lower(path), 'istanbul') OR contains(lower(event_name), 'istanbul')
     OR contains(lower(referrer_domain), 'istanbul') OR contains(lower(utm_campaign), 'istanbul')
     OR contains(lower(region_name), 'istanbul') OR contains(lower(city_name), 'istanbul')
)
SELECT rank::INT AS rank, id, site_id, timezone('UTC', occurred_at) AS occurred_at, event_type, path, city_name
FROM (SELECT *, row_number() OVER (ORDER BY occurred_at DESC, id DESC) AS rank FROM rows) WHERE rank <= 100
"""

CRAWLER_BROWSE_SQL = """
WITH rows AS (
  SELECT DISTINCT id, site_id, occurred_at, path, status_code, crawler FROM crawler_events
  WHERE contains(lower(path), 'bot') OR contains(lower(provider), 'bot') OR contains(lower(crawler), 'bot')
)
SELECT rank::INT AS rank, id, site_id, timezone('UTC', occurred_at) AS occurred_at, path, status_code, crawler
FROM (SELECT *, row_number() OVER (ORDER BY occurred_at DESC, id DESC) AS rank FROM rows) WHERE rank <= 100
"""
