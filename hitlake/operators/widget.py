"""Last-hour live widget for every active site: per-minute visitors and top countries.

Window per site: [floor_minute(now) + 1 min - 60 min, floor_minute(now) + 1 min).
The 60-minute spine is generated per site with ``sequence``/``explode`` and
left-joined to the per-minute distinct visitor counts (zero-filled).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.plans import periods
from hitlake.sources import tables


def _bounds(now):
    n = periods.utc_naive(periods.parse_now(now))
    end = n.replace(second=0, microsecond=0) + timedelta(minutes=1)
    return end - timedelta(minutes=60), end


def _hour_rows(spark: SparkSession, base: str, now) -> DataFrame:
    start, end = _bounds(now)
    ev = tables.visible(tables.analytics_events(spark, base).filter(
        tables.in_range("occurred_at", start, end)
        & (F.col("source") == "browser") & (F.col("visitor_hash") != "")))
    active = tables.active_sites(spark, base).select("site_id")
    ev = ev.join(active, "site_id", "left_semi")
    return tables.once_per_id(ev.select("id", "site_id", "occurred_at", "visitor_hash",
                                        "country_code", "country_name"))


def last_hour_minutes(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    start, _ = _bounds(now)
    start_lit = F.lit(start)
    rows = _hour_rows(spark, base, now)
    idx = F.floor((F.unix_micros("occurred_at") - F.unix_micros(start_lit)) / 60_000_000).cast("int")
    counts = (rows.select("site_id", idx.alias("minute_index"), "visitor_hash").distinct()
              .groupBy("site_id", "minute_index").agg(F.count(F.lit(1)).alias("visitors")))
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    spine = sites.select("site_id", "timezone",
                         F.explode(F.sequence(F.lit(0), F.lit(59))).alias("minute_index"))
    out = spine.join(counts, ["site_id", "minute_index"], "left").withColumn(
        "visitors", F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint"))
    peak = F.max("visitors").over(W.partitionBy("site_id"))
    minute_start = start_lit + F.make_dt_interval(F.lit(0), F.lit(0), F.col("minute_index"))
    return out.select(
        "site_id", F.col("minute_index").cast("int"),
        F.date_format(F.from_utc_timestamp(minute_start, F.col("timezone")), "HH:mm").alias("label"),
        "visitors",
        F.when(peak == 0, F.lit(0)).otherwise(F.bround(F.col("visitors") * 100.0 / peak, 0)).cast("int")
        .alias("height"))


def last_hour_countries(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    rows = _hour_rows(spark, base, now)
    counted = (rows.select("site_id", "country_code", "country_name", "visitor_hash").distinct()
               .groupBy("site_id", "country_code", "country_name")
               .agg(F.count(F.lit(1)).cast("bigint").alias("visitors")))
    order = W.partitionBy("site_id").orderBy(F.desc("visitors"), F.asc("country_name"), F.asc("country_code"))
    top = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 3)
    return top.select(
        "site_id", F.col("rank").cast("int"),
        F.when(F.col("country_code") == "", F.lit("--")).otherwise(F.upper("country_code")).alias("code"),
        F.when(F.col("country_name") == "", F.lit("Unknown")).otherwise(F.col("country_name")).alias("name"),
        "visitors")


# DuckDB statements of the live widget at now = 2027-01-01T00:00:00Z
# (window [2026-12-31 23:01, 2027-01-01 00:01) UTC).
_HOUR_ROWS_SQL = """
WITH rows AS (
  SELECT DISTINCT e.id, e.site_id, e.occurred_at, e.visitor_hash, e.country_code, e.country_name
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.source = 'browser' AND e.automation_score < 80 AND e.visitor_hash <> ''
    AND e.occurred_at >= TIMESTAMPTZ '2026-12-31 23:01:00+00' AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:01:00+00'
)
"""

LAST_HOUR_MINUTES_SQL = _HOUR_ROWS_SQL + """
, counts AS (
  SELECT site_id, floor((epoch_us(occurred_at) - epoch_us(TIMESTAMPTZ '2026-12-31 23:01:00+00')) / 60000000)::INT
         AS minute_index, count(DISTINCT visitor_hash) AS visitors
  FROM rows GROUP BY ALL
), spine AS (
  SELECT s.site_id, s.timezone, i::INT AS minute_index FROM tracked_sites s, range(60) t(i) WHERE s.is_active
), joined AS (
  SELECT sp.site_id, sp.minute_index, sp.timezone, coalesce(c.visitors, 0) AS visitors
  FROM spine sp LEFT JOIN counts c USING (site_id, minute_index)
)
SELECT site_id, minute_index,
       strftime(timezone(timezone, TIMESTAMPTZ '2026-12-31 23:01:00+00' + minute_index * INTERVAL 1 MINUTE), '%H:%M')
         AS label,
       visitors::BIGINT AS visitors,
       CASE WHEN max(visitors) OVER (PARTITION BY site_id) = 0 THEN 0
            ELSE round_even(visitors * 100.0 / max(visitors) OVER (PARTITION BY site_id), 0) END::INT AS height
FROM joined
"""

LAST_HOUR_COUNTRIES_SQL = _HOUR_ROWS_SQL + """
, counted AS (
  SELECT site_id, country_code, country_name, count(DISTINCT visitor_hash) AS visitors FROM rows GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY visitors DESC, country_name, country_code) AS rank
  FROM counted
)
SELECT site_id, rank::INT AS rank, CASE WHEN country_code = '' THEN '--' ELSE upper(country_code) END AS code,
       CASE WHEN country_name = '' THEN 'Unknown' ELSE country_name END AS name, visitors::BIGINT AS visitors
FROM ranked WHERE rank <= 3
"""
