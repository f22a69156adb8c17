"""Crawler traffic reports and the crawler collector health.

Rows: crawler hits of active sites (or one site) inside the period window,
each stored id once.  Shares are taken over all hits in the window, not over
the returned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.functions.numbers import share
from hitlake.plans import periods
from hitlake.plans.scope import clamp_limit, resolve_scope
from hitlake.sources import tables

# Crawler categories in report order with their display labels.
CATEGORY_LABELS = [("answer", "AI answers"), ("indexing", "Indexing"),
                   ("training", "Training"), ("other", "Other")]
VERIFICATIONS = ["ip_verified", "user_agent"]


def crawler_rows(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                 site: str = "all", columns=("id", "site_id", "path", "status_code", "provider",
                                             "category", "verification")) -> DataFrame:
    scope = resolve_scope(spark, base, site)
    w = periods.resolve(period, scope.timezone, now)
    rows = tables.crawler_events(spark, base).filter(tables.in_range("occurred_at", w.start, w.end))
    return tables.once_per_id(scope.restrict(spark, base, rows).select(*columns))


def _with_total(counted: DataFrame, rows: DataFrame) -> DataFrame:
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return counted.crossJoin(total)  # one-row total


def bot_categories(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                   site: str = "all") -> DataFrame:
    rows = crawler_rows(spark, base, now, period, site)
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    fixed = spark.createDataFrame(CATEGORY_LABELS, "category string, label string")
    out = _with_total(fixed.join(F.broadcast(counts), "category", "left"), rows)
    cnt = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select("category", "label", cnt.alias("count"),
                      share(cnt, F.col("total")).alias("percentage"), F.col("total").cast("bigint"))


def _top(rows: DataFrame, keys: list[str], order, limit: int) -> DataFrame:
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    top = counted.orderBy(*order).limit(clamp_limit(limit))
    ranked = top.withColumn("rank", F.row_number().over(W.orderBy(*order)).cast("int"))
    return _with_total(ranked, rows)


def bot_providers(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                  site: str = "all", limit: int = 8) -> DataFrame:
    rows = crawler_rows(spark, base, now, period, site)
    out = _top(rows, ["provider"], [F.desc("count"), F.asc("provider")], limit)
    return out.select("rank", "provider", "count", share(F.col("count"), F.col("total")).alias("percentage"))


def bot_pages(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
              site: str = "all", limit: int = 8) -> DataFrame:
    rows = crawler_rows(spark, base, now, period, site)
    order = [F.desc("count"), F.asc("path"), F.asc_nulls_last("status_code")]
    out = _top(rows, ["path", "status_code"], order, limit)
    return out.select("rank", "path", "status_code", "count",
                      share(F.col("count"), F.col("total")).alias("percentage"))


def bot_verification(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                     site: str = "all") -> DataFrame:
    rows = crawler_rows(spark, base, now, period, site)
    counts = rows.groupBy("verification").agg(F.count(F.lit(1)).alias("n"))
    fixed = spark.createDataFrame([(v,) for v in VERIFICATIONS], "verification string")
    return fixed.join(F.broadcast(counts), "verification", "left").select(
        "verification", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


def collector_state(last_seen, now_lit):
    return (F.when(last_seen.isNull(), F.lit("never_seen"))
            .when(last_seen >= now_lit - F.expr("INTERVAL 24 HOURS"), F.lit("active"))
            .otherwise(F.lit("stale")))


def collector_health(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    """Crawler collector state per active site plus the all-sites row (site_id 0)."""
    now_lit = F.lit(periods.utc_naive(periods.parse_now(now)))
    sites = tables.active_sites(spark, base).select(
        "site_id", F.col("bot_collector_last_seen_at").alias("last_seen_at"),
        F.col("bot_collector_last_event_at").alias("last_event_at"))
    everyone = sites.agg(F.lit(0).cast("bigint").alias("site_id"),
                         F.max("last_seen_at").alias("last_seen_at"),
                         F.max("last_event_at").alias("last_event_at"))
    both = sites.unionByName(everyone)
    return both.select("site_id", collector_state(F.col("last_seen_at"), now_lit).alias("state"),
                       "last_seen_at", "last_event_at")


# DuckDB statements of the all-sites crawler reports for last30d at now = 2027-01-01T00:00:00Z
# (window [2026-12-02 00:00, 2027-01-01 00:00) UTC), limit 8.
_CRAWLER_ROWS_SQL = """
WITH rows AS (
  SELECT DISTINCT c.id, c.path, c.status_code, c.provider, c.category, c.verification
  FROM crawler_events c JOIN tracked_sites s ON s.site_id = c.site_id AND s.is_active
  WHERE c.occurred_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND c.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), total AS (SELECT count(*) AS total FROM rows)
"""

BOT_CATEGORIES_SQL = _CRAWLER_ROWS_SQL + """
SELECT k.category, k.label, count(r.id)::BIGINT AS count,
       CASE WHEN t.total = 0 THEN 0.0 ELSE round_even(count(r.id) * 100.0 / t.total, 1) END AS percentage,
       t.total::BIGINT AS total
FROM (VALUES ('answer', 'AI answers'), ('indexing', 'Indexing'), ('training', 'Training'), ('other', 'Other'))
     k(category, label)
CROSS JOIN total t LEFT JOIN rows r ON r.category = k.category
GROUP BY k.category, k.label, t.total
"""

BOT_PROVIDERS_SQL = _CRAWLER_ROWS_SQL + """
, counted AS (SELECT provider, count(*) AS count FROM rows GROUP BY provider)
SELECT rank::INTEGER AS rank, provider, count::BIGINT AS count,
       round_even(count * 100.0 / (SELECT total FROM total), 1) AS percentage
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, provider) AS rank FROM counted) WHERE rank <= 8
"""

BOT_PAGES_SQL = _CRAWLER_ROWS_SQL + """
, counted AS (SELECT path, status_code, count(*) AS count FROM rows GROUP BY path, status_code)
SELECT rank::INTEGER AS rank, path, status_code, count::BIGINT AS count,
       round_even(count * 100.0 / (SELECT total FROM total), 1) AS percentage
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, path, status_code NULLS LAST) AS rank FROM counted)
WHERE rank <= 8
"""

BOT_VERIFICATION_SQL = _CRAWLER_ROWS_SQL + """
SELECT k.verification, count(r.id)::BIGINT AS count
FROM (VALUES ('ip_verified'), ('user_agent')) k(verification) LEFT JOIN rows r ON r.verification = k.verification
GROUP BY k.verification
"""

# DuckDB statement of the crawler collector health at now = 2027-01-01T00:00:00Z.
COLLECTOR_HEALTH_SQL = """
WITH s AS (
  SELECT site_id, bot_collector_last_seen_at AS last_seen_at, bot_collector_last_event_at AS last_event_at
  FROM tracked_sites WHERE is_active
), b AS (
  SELECT * FROM s UNION ALL SELECT 0, max(last_seen_at), max(last_event_at) FROM s
)
SELECT site_id,
       CASE WHEN last_seen_at IS NULL THEN 'never_seen'
            WHEN last_seen_at >= TIMESTAMPTZ '2026-12-31 00:00:00+00' THEN 'active' ELSE 'stale' END AS state,
       timezone('UTC', last_seen_at) AS last_seen_at, timezone('UTC', last_event_at) AS last_event_at
FROM b
"""
