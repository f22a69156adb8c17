"""Historical report cache: every site x report x long period, refreshed in one pass.

A cached row is reused only while it is unexpired and its archive
generation equals the site's current one (so an erasure or a new archived
month always forces recomputation).  Only sites with a stale or missing row
are recomputed; their reports come from the same per-site jobs as the live
reports, each site in its own timezone, over hot and archived events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.operators import archive, product, traffic
from hitlake.plans import periods
from hitlake.session import materialize
from hitlake.sources import tables

HISTORICAL_PERIODS = ["last180d", "last365d"]
CACHE_SECONDS = 3600
REPORTS = ["overview", "breakdowns", "timeseries", "product"]


def _site_reports(spark: SparkSession, base: str, period: str, now, stale_sites: DataFrame,
                  events: DataFrame) -> DataFrame:
    """(site_id, report, payload JSON) for the stale sites and one period."""
    rows = traffic.per_site_window_rows(spark, base, period, now, previous=True, events=events) \
        .join(stale_sites, "site_id", "left_semi")
    rows = materialize(rows, "report-events")  # three reports read them
    browser = rows.filter(F.col("source") == "browser")
    ov = traffic._compare(traffic._metric_values(traffic._traffic_aggregates(browser, ["is_current", "site_id"])),
                          ["site_id"])
    ov_json = ov.groupBy("site_id").agg(F.to_json(F.sort_array(F.collect_list(
        F.struct("metric", "current", "previous", "delta_pct")))).alias("payload"))
    cur = rows.filter("is_current")
    cube = traffic.ranked_counts(traffic.dimension_entries(cur, traffic.DIMENSIONS).withColumn("sid", F.col("site_id")),
                                 ["sid"], 8)
    cube_json = cube.groupBy(F.col("sid").alias("site_id")).agg(F.to_json(F.sort_array(F.collect_list(
        F.struct("dimension", "rank", "label", "count", "percentage")))).alias("payload"))
    tz = tables.tracked_sites(spark, base).select("site_id", "timezone")
    days = cur.filter(F.col("source") == "browser").join(tz, "site_id").withColumn(
        "bucket", F.date_format(F.date_trunc("DAY", F.from_utc_timestamp(F.col("occurred_at"), F.col("timezone"))),
                                "yyyy-MM-dd HH:mm:ss"))
    ts = traffic._traffic_aggregates(days, ["site_id", "bucket"])
    ts_json = ts.groupBy("site_id").agg(F.to_json(F.sort_array(F.collect_list(
        F.struct("bucket", "visitors", "sessions", "pageviews")))).alias("payload"))
    metrics = product.product_metrics(spark, base, now, period, events).join(stale_sites, "site_id", "left_semi")
    product_json = metrics.groupBy("site_id").agg(F.to_json(F.sort_array(F.collect_list(
        F.struct(*[c for c in metrics.columns if c != "site_id"])))).alias("payload"))
    return (ov_json.withColumn("report", F.lit("overview"))
            .unionByName(product_json.withColumn("report", F.lit("product")))
            .unionByName(cube_json.withColumn("report", F.lit("breakdowns")))
            .unionByName(ts_json.withColumn("report", F.lit("timeseries"))))


def refresh_cache(spark: SparkSession, base: str, cache_root: str, now=periods.DEFAULT_NOW,
                  previous_cache: DataFrame | None = None, cold: DataFrame | None = None) -> DataFrame:
    """Write the cache of all sites, reports and long periods; ``cold`` holds the archived events, if there are any."""
    events = tables.analytics_events(spark, base)
    if cold is not None:
        events = archive.hot_and_cold(events, cold, tables.read(spark, base, "archive_manifests"),
                                      tables.read(spark, base, "erasure_requests"))
    now_dt = periods.utc_naive(periods.parse_now(now))
    gens = archive.archive_generation(spark, base)
    active = tables.active_sites(spark, base).select("site_id")
    wanted = (active.crossJoin(F.broadcast(spark.createDataFrame([(p,) for p in HISTORICAL_PERIODS], "period string")))
              .crossJoin(F.broadcast(spark.createDataFrame([(r,) for r in REPORTS], "report string")))
              .join(gens, "site_id"))
    if previous_cache is not None:
        reusable = previous_cache.join(wanted, ["site_id", "period", "report", "generation_hash"], "left_semi") \
            .filter(F.col("expires_at") > F.lit(now_dt))
    else:
        reusable = None
    todo = wanted if reusable is None else wanted.join(reusable.select("site_id", "period", "report"),
                                                       ["site_id", "period", "report"], "left_anti")
    fresh_parts = []
    for period in HISTORICAL_PERIODS:
        stale_sites = todo.filter(F.col("period") == period).select("site_id").distinct()
        payloads = _site_reports(spark, base, period, now, stale_sites, events).withColumn("period", F.lit(period))
        fresh_parts.append(todo.filter(F.col("period") == period).join(payloads, ["site_id", "period", "report"],
                                                                       "left"))
    fresh = fresh_parts[0].unionByName(fresh_parts[1]).select(
        "site_id", "report", "period", "generation_hash",
        F.coalesce(F.col("payload"), F.lit("[]")).alias("payload"),
        F.lit(now_dt).alias("generated_at"),
        F.lit(now_dt + timedelta(seconds=CACHE_SECONDS)).alias("expires_at"),
        F.lit(False).alias("reused"))
    out = fresh if reusable is None else fresh.unionByName(
        reusable.select(*[c for c in fresh.columns if c != "reused"]).withColumn("reused", F.lit(True)))
    out.write.mode("overwrite").parquet(cache_root)
    return spark.read.parquet(cache_root)
