"""How visitors move through sites, what brings them to a goal, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.functions.numbers import share
from hitlake.operators.traffic import per_site_window_rows
from hitlake.plans import periods
from hitlake.sources import tables

ENTRY, EXIT = "(entry)", "(exit)"


def _session_rows(spark: SparkSession, base: str, period: str, now, columns: list[str]) -> DataFrame:
    """Visible browser events that belong to a session, of every active site in its own window."""
    rows = per_site_window_rows(spark, base, period, now, columns=["id", "site_id", "occurred_at", "source", "session_id", *columns])
    return rows.filter((F.col("source") == "browser") & (F.col("session_id") != ""))


def campaign_conversions(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last90d") -> DataFrame:
    """Per site, campaign and defined product event: the campaign's sessions, and how many of them hold the event.

    A session belongs to the campaign of its earliest event that names one.
    """
    rows = _session_rows(spark, base, period, now, ["utm_campaign", "event_type", "event_name"])
    named = F.when(F.col("utm_campaign") != "", F.struct("occurred_at", "id", "utm_campaign"))
    sessions = rows.groupBy("site_id", "session_id").agg(F.coalesce(F.min(named)["utm_campaign"], F.lit("")).alias("campaign"))
    defined = tables.read(spark, base, "metric_definitions").select("site_id", "event_name").distinct()
    done = rows.filter(F.col("event_type") == "custom").select("site_id", "session_id", "event_name").distinct()
    converted = done.join(defined, ["site_id", "event_name"], "left_semi").join(sessions, ["site_id", "session_id"]).groupBy(
        "site_id", "campaign", "event_name").agg(F.count(F.lit(1)).alias("converted"))
    campaigns = sessions.groupBy("site_id", "campaign").agg(F.count(F.lit(1)).alias("sessions"))
    out = campaigns.join(defined, "site_id").join(converted, ["site_id", "campaign", "event_name"], "left")
    count = F.coalesce("converted", F.lit(0)).cast("bigint")
    return out.select("site_id", "campaign", "event_name", "sessions", count.alias("converted_sessions"),
                      share(count, F.col("sessions")).alias("conversion_rate"))


def page_flow(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d") -> DataFrame:
    """Per site, how often visitors went from one page to the next, entered at a page, and left from one.

    Reloads count as one stay: a move needs a change of path.
    """
    rows = _session_rows(spark, base, period, now, ["event_type", "path"]).filter(F.col("event_type") == "pageview")
    session = W.partitionBy("site_id", "session_id").orderBy("occurred_at", "id")
    rows = rows.select("site_id", "path", F.lag("path").over(session).alias("before"), F.lead("path").over(session).alias("after"))
    move = lambda start, end: F.struct(start.alias("from_path"), end.alias("to_path"))
    arrived = F.when(F.col("before").isNull() | (F.col("before") != F.col("path")), move(F.coalesce("before", F.lit(ENTRY)), F.col("path")))
    left = F.when(F.col("after").isNull(), move(F.col("path"), F.lit(EXIT)))
    moves = rows.select("site_id", F.explode(F.array_compact(F.array(arrived, left))).alias("move"))
    counts = moves.groupBy("site_id", "move.from_path", "move.to_path").agg(F.count(F.lit(1)).alias("moves"))
    total = F.sum("moves").over(W.partitionBy("site_id", "from_path"))
    return counts.withColumn("share", share(F.col("moves"), total))


def actor_retention(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, weeks: int = 12) -> DataFrame:
    """Per site and week of first appearance: how many of its identified users were active in each later week.

    Weeks begin on Monday in the site's timezone; only weeks that have ended are listed.
    """
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    events = tables.visible(tables.analytics_events(spark, base)).filter((F.col("actor_hash") != "") & (F.col("occurred_at") < F.lit(now).cast("timestamp")))
    monday = F.date_trunc("WEEK", F.from_utc_timestamp("occurred_at", F.col("timezone"))).cast("date")
    active = events.select("site_id", "actor_hash", "occurred_at").join(sites, "site_id").select("site_id", "actor_hash", monday.alias("week")).distinct()
    first = active.groupBy("site_id", "actor_hash").agg(F.min("week").alias("cohort_week"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    counts = active.join(first, ["site_id", "actor_hash"]).groupBy("site_id", "cohort_week", number).agg(F.count(F.lit(1)).alias("active"))
    cohorts = counts.filter("week_number = 0").select("site_id", "cohort_week", F.col("active").alias("cohort_size")).join(sites, "site_id")
    today = F.from_utc_timestamp(F.lit(now).cast("timestamp"), F.col("timezone")).cast("date")
    last = F.least(F.lit(weeks), F.floor(F.datediff(today, "cohort_week") / 7).cast("int") - 1)
    grid = cohorts.withColumn("last", last).filter("last >= 0").select("site_id", "cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), "last")).alias("week_number"))
    out = grid.join(counts, ["site_id", "cohort_week", "week_number"], "left")
    actors = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select("site_id", "cohort_week", "week_number", "cohort_size", actors.alias("active_actors"),
                      share(actors, F.col("cohort_size")).alias("retention_rate"))


def crawl_gaps(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last90d") -> DataFrame:
    """Every page that people read in the period, with all crawler hits so far and whether the last one failed."""
    views = per_site_window_rows(spark, base, period, now, columns=["id", "site_id", "occurred_at", "event_type", "path"])
    pages = views.filter(F.col("event_type") == "pageview").groupBy("site_id", "path").agg(F.count(F.lit(1)).alias("pageviews"))
    hits = tables.crawler_events(spark, base).filter(F.col("occurred_at") < F.lit(now).cast("timestamp"))
    hits = tables.once_per_id(hits.select("id", "site_id", "path", "occurred_at", "status_code"))
    reported = F.when(F.col("status_code").isNotNull(), F.struct("occurred_at", "id", "status_code"))
    crawled = hits.groupBy("site_id", "path").agg(
        F.count(F.lit(1)).alias("hits"), F.max("occurred_at").alias("last_crawled_at"), F.max(reported)["status_code"].alias("last_status_code"))
    state = F.when(F.col("hits").isNull(), "never_crawled").when(F.col("last_status_code") >= 400, "failing").otherwise("reachable")
    return pages.join(crawled, ["site_id", "path"], "left").select(
        "site_id", "path", "pageviews", F.coalesce("hits", F.lit(0)).cast("bigint").alias("crawler_hits"), "last_crawled_at", "last_status_code", state.alias("state"))


# DuckDB statements of the reports that don't depend on each site's own window.
ACTOR_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT e.site_id, e.actor_hash, s.timezone,
         CAST(date_trunc('week', timezone(s.timezone, e.occurred_at)) AS DATE) AS week
  FROM analytics_events e JOIN tracked_sites s USING (site_id)
  WHERE s.is_active AND e.actor_hash <> '' AND e.automation_score < 80 AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), c AS (
  SELECT *, min(week) OVER (PARTITION BY site_id, actor_hash) AS cohort_week FROM a
), z AS (
  SELECT site_id, cohort_week, any_value(timezone) AS timezone, count(DISTINCT actor_hash) AS cohort_size FROM c GROUP BY ALL
), g AS (
  SELECT *, unnest(range(13)) AS week_number FROM z
)
SELECT g.site_id, g.cohort_week, CAST(g.week_number AS INTEGER) AS week_number, g.cohort_size,
       count(c.actor_hash) AS active_actors,
       round_even(CAST(count(c.actor_hash) * 100 AS DECIMAL(18, 6)) / g.cohort_size, 1) AS retention_rate
FROM g LEFT JOIN c ON c.site_id = g.site_id AND c.cohort_week = g.cohort_week AND c.week = g.cohort_week + CAST(7 * g.week_number AS INTEGER)
WHERE g.cohort_week + CAST(7 * g.week_number + 7 AS INTEGER) <= CAST(timezone(g.timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS DATE)
GROUP BY g.site_id, g.cohort_week, g.week_number, g.cohort_size
"""
