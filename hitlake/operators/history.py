"""Long-period reports from hot and archived events together, for each site and for all sites at once.

The events come from ``archive.hot_and_cold``, so a month counts the same before and after it is archived, and archived
events of erased actors count nowhere. Results are narrow rows (site, report, label, value) that one table can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.functions.labels import DIMENSIONS
from hitlake.operators import automation, crawlers, product, traffic
from hitlake.plans import periods
from hitlake.session import materialize
from hitlake.sources import tables

ALL_SITES = 0  # site_id of the reports over all active sites
LIMIT = 8  # labels of a ranking
_AUTOMATION_COLUMNS = ["visitor_hash", "session_id", "event_type", "automation_score", "automation_reasons"]


def _stacked(values: DataFrame, report: str, names: list[str]) -> DataFrame:
    """(site_id, report, label, value) with one row for each of the columns ``names``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("label"), F.coalesce(F.col(n), F.lit(0)).cast("double").alias("value")) for n in names])
    return values.select("site_id", F.lit(report).alias("report"), F.inline(pairs))


def _daily_pageviews(browser: DataFrame, timezone: Column) -> DataFrame:
    """Pageviews of each site's local days that have browser events."""
    day = F.date_trunc("DAY", F.from_utc_timestamp("occurred_at", timezone))
    return browser.groupBy("site_id", F.date_format(day, "yyyy-MM-dd HH:mm:ss").alias("label")).agg(
        F.count(F.when(F.col("event_type") == "pageview", 1)).cast("double").alias("value")).withColumn("report", F.lit("timeseries"))


def site_reports(spark: SparkSession, base: str, events: DataFrame, now=periods.DEFAULT_NOW, period: str = "last365d",
                 limit: int = LIMIT) -> DataFrame:
    """Traffic and product reports of every active site over ``events``, each site in its own window.

    Reports: ``overview`` (five metrics, 0 without events), ``timeseries`` (pageviews a day), the ten rankings by their
    dimension's name, and ``product`` (events of each defined name).
    """
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    rows = materialize(traffic.per_site_window_rows(spark, base, period, now, events=events), "report-events")
    browser = rows.where("source = 'browser'")
    totals = sites.select("site_id").join(traffic._traffic_aggregates(browser, ["site_id"]), "site_id", "left")
    overview = _stacked(traffic._metric_values(totals), "overview", traffic.METRICS)
    days = _daily_pageviews(browser.join(sites, "site_id"), F.col("timezone"))
    entries = traffic.dimension_entries(rows, DIMENSIONS).withColumn("sid", F.col("site_id"))
    rankings = traffic.ranked_counts(entries, ["sid"], limit).select(
        F.col("sid").alias("site_id"), F.col("dimension").alias("report"), "label", F.col("count").cast("double").alias("value"))
    defined = product.product_metrics(spark, base, now, period, events).select(
        "site_id", F.lit("product").alias("report"), F.col("event_name").alias("label"), F.col("event_count").cast("double").alias("value")).distinct()
    return overview.unionByName(days).unionByName(rankings).unionByName(defined)


def _in_windows(spark: SparkSession, base: str, rows: DataFrame, now, period: str, columns: list[str]) -> DataFrame:
    """Rows of active sites, once each, inside their own site's window (``own``) or that of all sites (``shared``)."""
    lower, upper = periods.scan_bounds(period, now)
    windows = periods.site_windows(tables.active_sites(spark, base), period, now).select("site_id", "start_at", "end_at")
    everyone = periods.resolve(period, periods.ALL_SITES_TIMEZONE, now)
    rows = rows.where(tables.in_range("occurred_at", lower, upper)).select("id", "site_id", "occurred_at", *columns).join(windows, "site_id")
    own = (F.col("occurred_at") >= F.col("start_at")) & (F.col("occurred_at") < F.col("end_at"))
    rows = rows.withColumn("own", own).withColumn("shared", tables.in_range("occurred_at", everyone.start, everyone.end))
    return tables.once_per_id(rows.where("own or shared").drop("start_at", "end_at"))


def _crawler_reports(hits: DataFrame, scopes: DataFrame, limit: int) -> DataFrame:
    """Hits by category, verification, provider and page; ``hits`` has a row for each scope that a hit belongs to.

    Categories and verifications are fixed labels that every scope has, also without hits; they enter the count as zeros.
    """
    status = F.coalesce(F.col("status_code").cast("string"), F.lit(""))
    keys = {"categories": "category", "verification": "verification", "providers": "provider", "pages": "path"}
    entries = F.array(*[F.struct(F.lit(report).alias("report"), F.col(key).alias("label"), (status if key == "path" else F.lit("")).alias("secondary_label"))
                        for report, key in keys.items()])
    fixed = [("categories", c) for c, _ in crawlers.CATEGORY_LABELS] + [("verification", v) for v in crawlers.VERIFICATIONS]
    listed = F.array(*[F.struct(F.lit(r).alias("report"), F.lit(v).alias("label"), F.lit("").alias("secondary_label")) for r, v in fixed])
    counted = hits.select("scope", F.lit(1).alias("n"), F.inline(entries)).unionByName(scopes.select("scope", F.lit(0).alias("n"), F.inline(listed)))
    counts = counted.groupBy("scope", "report", "label", "secondary_label").agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("fixed"))
    # fixed labels come first; equal counts rank by label, then by the status as a number, with unknown ones last
    order = [F.desc("fixed"), F.desc("n"), F.asc("label"), F.asc_nulls_last(F.expr("try_cast(secondary_label AS int)"))]
    ranked = counts.withColumn("rank", F.row_number().over(W.partitionBy("scope", "report").orderBy(*order)))
    ranked = ranked.where(F.col("rank") <= max(limit, len(fixed)))  # lets Spark drop most rows of a long ranking before the shuffle
    shown = ranked.where(F.col("fixed") | (F.col("report").isin("providers", "pages") & (F.col("rank") <= limit)))
    return shown.select(F.col("scope").alias("site_id"), "report", "label", "secondary_label", F.col("n").cast("double").alias("value"))


def _automation_totals(rows: DataFrame, scopes: DataFrame) -> DataFrame:
    """Suspected visitors of each of ``scopes``, with their sessions and pageviews; ``rows`` has a row for each scope of an event."""
    visitor = ["scope", *automation.VISITOR]
    suspects = materialize(automation.suspect_visitors(rows, visitor), "suspects")
    seen = rows.join(suspects, visitor, "left_semi").groupBy("scope", "site_id", "session_id").agg(
        F.count(F.when(F.col("event_type") == "pageview", 1)).alias("pageviews"))
    visitors = suspects.groupBy("scope").agg(F.count(F.lit(1)).alias("visitors"))
    visits = seen.groupBy("scope").agg(F.count(F.lit(1)).alias("sessions"), F.sum("pageviews").alias("pageviews"))
    totals = scopes.join(visitors, "scope", "left").join(visits, "scope", "left").withColumnRenamed("scope", "site_id")
    return _stacked(totals, "automation", ["visitors", "sessions", "pageviews"])


def shared_reports(spark: SparkSession, base: str, events: DataFrame, hits: DataFrame, now=periods.DEFAULT_NOW,
                   period: str = "last365d", limit: int = LIMIT) -> DataFrame:
    """Crawler and automation reports of every active site and of all together (site_id 0), and the traffic of all.

    ``hits`` are crawler events. The reports of all sites use the window of the cross-site timezone, and sessions and
    visitors stay apart by site. ``secondary_label`` holds a page's status code.
    """
    sites = tables.active_sites(spark, base).select(F.col("site_id").alias("scope"))
    everyone = spark.range(1).select(F.lit(ALL_SITES).cast("long").alias("scope"))
    hits = _in_windows(spark, base, hits, now, period, ["path", "status_code", "provider", "category", "verification"])
    scope = F.array_compact(F.array(F.when(F.col("own"), F.col("site_id")), F.when(F.col("shared"), F.lit(ALL_SITES).cast("long"))))
    scopes = sites.union(everyone)
    crawled = _crawler_reports(hits.withColumn("scope", F.explode(scope)), scopes, limit)

    rows = materialize(_in_windows(spark, base, events, now, period, ["source", *_AUTOMATION_COLUMNS]), "report-events")
    suspected = _automation_totals(rows.withColumn("scope", F.explode(scope)), scopes)
    browser = tables.visible(rows.where("shared AND source = 'browser'"))
    values = everyone.join(traffic._traffic_aggregates(browser.withColumn("scope", F.lit(ALL_SITES).cast("long")), ["scope"]), "scope", "left")
    overview = _stacked(traffic._metric_values(values).withColumnRenamed("scope", "site_id"), "overview", traffic.METRICS)
    days = _daily_pageviews(browser.withColumn("site_id", F.lit(ALL_SITES).cast("long")), F.lit(periods.ALL_SITES_TIMEZONE))
    rest = suspected.unionByName(overview).unionByName(days).withColumn("secondary_label", F.lit(""))
    return crawled.unionByName(rest)
