"""Suspected automation: explicit signals plus behavioural rules per visitor.

The input is the unfiltered population of the window (all automation
scores).  A visitor is the pair (site_id, visitor_hash); the empty hash is a
visitor too here, so anonymous floods are still caught.  The behavioural
rules look at pageviews per visitor: high volume, a rapid burst inside ten
minutes, and session churn.  The suspect set is joined back to the events
with a semi join on the pair, never as a literal list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.plans import periods
from hitlake.plans.scope import clamp_limit, resolve_scope
from hitlake.sources import tables

# Reason keys and display labels, in report order.
REASON_LABELS = [
    ("webdriver", "Browser automation signal"),
    ("headless_user_agent", "Headless browser user-agent"),
    ("high_request_volume", "High request volume"),
    ("rapid_navigation_burst", "Rapid navigation burst"),
    ("session_churn", "Repeated session churn"),
]
KNOWN_REASONS = [key for key, _ in REASON_LABELS]

# Behavioural thresholds: pageviews for high volume, pageviews within the
# burst window, and distinct sessions for churn.
HIGH_VOLUME_PAGEVIEWS = 50
BURST_PAGEVIEWS = 20
BURST_WINDOW_SECONDS = 600
CHURN_SESSIONS = 20

# Columns that tell visitors apart.
VISITOR = ["site_id", "visitor_hash"]


def window_rows(spark: SparkSession, base: str, now, period: str, site: str) -> DataFrame:
    scope = resolve_scope(spark, base, site)
    w = periods.resolve(period, scope.timezone, now)
    ev = tables.analytics_events(spark, base).filter(tables.in_range("occurred_at", w.start, w.end))
    ev = scope.restrict(spark, base, ev).select(
        "id", "site_id", "visitor_hash", "session_id", "event_type", "path", "occurred_at",
        "automation_score", "automation_reasons")
    return tables.once_per_id(ev)


def flagged_visitors(rows: DataFrame, volume: int = HIGH_VOLUME_PAGEVIEWS, burst: int = BURST_PAGEVIEWS,
                     burst_seconds: int = BURST_WINDOW_SECONDS, churn: int = CHURN_SESSIONS,
                     visitor: list[str] = VISITOR, unlabelled: bool = False) -> DataFrame:
    """(site_id, visitor_hash, reason) for every explicit and behavioural flag, each once.

    Explicit rows (score at or above the threshold) count under each listed
    reason that has a label (an empty list means 'webdriver'); other listed
    reasons are ignored here, though the visitor is still a suspect.  With
    ``unlabelled``, every visitor with an explicit row also has a row whose
    reason is ''.  All flags come from one aggregate per ``visitor``.
    """
    listed = F.when(F.size("automation_reasons") == 0, F.array(F.lit("webdriver"))).otherwise(
        F.col("automation_reasons"))
    explicit = F.col("automation_score") >= tables.AUTOMATION_THRESHOLD
    viewed = F.col("event_type") == "pageview"
    per_visitor = rows.groupBy(*visitor).agg(
        F.count(F.when(viewed, 1)).alias("pv"),
        F.count_distinct(F.when(viewed, F.col("session_id"))).alias("sessions"),
        F.min(F.when(viewed, F.col("occurred_at"))).alias("first_at"),
        F.max(F.when(viewed, F.col("occurred_at"))).alias("last_at"),
        F.bool_or(explicit).alias("explicit"),
        *[F.bool_or(explicit & F.array_contains(listed, reason)).alias(reason) for reason in KNOWN_REASONS])
    span = F.unix_micros("last_at") - F.unix_micros("first_at")
    behaviour = {
        "high_request_volume": F.col("pv") >= volume,
        "rapid_navigation_burst": (F.col("pv") >= burst) & (span <= burst_seconds * 1_000_000),
        "session_churn": F.col("sessions") >= churn,
    }
    flags = [F.when(F.col(reason) | ((F.col("pv") > 0) & behaviour.get(reason, F.lit(False))), F.lit(reason))
             for reason in KNOWN_REASONS]
    if unlabelled:
        flags.append(F.when(F.col("explicit"), F.lit("")))
    return per_visitor.select(*visitor, F.explode(F.array_compact(F.array(*flags))).alias("reason"))


def automation_reasons(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                       site: str = "all", **thresholds) -> DataFrame:
    flags = flagged_visitors(window_rows(spark, base, now, period, site), **thresholds)
    counts = flags.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("visitors"))
    labels = spark.createDataFrame(REASON_LABELS, "reason string, label string")
    return labels.join(F.broadcast(counts), "reason").select("reason", "label", "visitors")


def suspect_visitors(rows: DataFrame, visitor: list[str] = VISITOR, **thresholds) -> DataFrame:
    """Every visitor with an explicit automation row (whatever its reasons) or a behavioural flag."""
    return flagged_visitors(rows, visitor=visitor, unlabelled=True, **thresholds).select(*visitor).distinct()


def _suspect_rows(spark, base, now, period, site, thresholds) -> DataFrame:
    rows = window_rows(spark, base, now, period, site)
    suspects = suspect_visitors(rows, **thresholds)
    return rows.join(suspects, ["site_id", "visitor_hash"], "left_semi"), suspects


def automation_totals(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                      site: str = "all", **thresholds) -> DataFrame:
    rows, suspects = _suspect_rows(spark, base, now, period, site, thresholds)
    visitors = suspects.agg(F.count(F.lit(1)).alias("visitors"))
    sess = rows.select("site_id", "session_id").distinct().agg(F.count(F.lit(1)).alias("sessions"))
    pv = rows.agg(F.count(F.when(F.col("event_type") == "pageview", 1)).alias("pageviews"))
    return visitors.crossJoin(sess).crossJoin(pv).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("visitors", "sessions", "pageviews")])


def automation_pages(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                     site: str = "all", limit: int = 8, **thresholds) -> DataFrame:
    from pyspark.sql import Window as W
    rows, _ = _suspect_rows(spark, base, now, period, site, thresholds)
    counted = (rows.filter(F.col("event_type") == "pageview").groupBy("path")
               .agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    order = [F.desc("count"), F.asc("path")]
    top = counted.orderBy(*order).limit(clamp_limit(limit))
    return top.withColumn("rank", F.row_number().over(W.orderBy(*order)).cast("int")).select(
        "rank", "path", "count")


# DuckDB statements of the all-sites automation reports for last30d at now = 2027-01-01T00:00:00Z
# (window [2026-12-02 00:00, 2027-01-01 00:00) UTC), default thresholds, limit 8.
_SUSPECTS_SQL = """
WITH rows AS (
  SELECT DISTINCT e.id, e.site_id, e.visitor_hash, e.session_id, e.event_type, e.path, e.occurred_at,
         e.automation_score, e.automation_reasons
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.occurred_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), explicit AS (
  SELECT site_id, visitor_hash,
         unnest(CASE WHEN len(automation_reasons) = 0 THEN ['webdriver'] ELSE automation_reasons END) AS reason
  FROM rows WHERE automation_score >= 80
), per_visitor AS (
  SELECT site_id, visitor_hash, count(*) AS pv, count(DISTINCT session_id) AS sessions,
         epoch_us(max(occurred_at)) - epoch_us(min(occurred_at)) AS span
  FROM rows WHERE event_type = 'pageview' GROUP BY ALL
), behavioural AS (
  SELECT site_id, visitor_hash, 'high_request_volume' AS reason FROM per_visitor WHERE pv >= 50
  UNION ALL SELECT site_id, visitor_hash, 'rapid_navigation_burst' FROM per_visitor
            WHERE pv >= 20 AND span <= 600000000
  UNION ALL SELECT site_id, visitor_hash, 'session_churn' FROM per_visitor WHERE sessions >= 20
), flags AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM explicit WHERE reason IN ('webdriver', 'headless_user_agent', 'high_request_volume',
                                            'rapid_navigation_burst', 'session_churn')
    UNION ALL SELECT * FROM behavioural)
), suspects AS (
  SELECT DISTINCT site_id, visitor_hash FROM (
    SELECT site_id, visitor_hash FROM rows WHERE automation_score >= 80
    UNION ALL SELECT site_id, visitor_hash FROM behavioural)
), suspect_rows AS (
  SELECT r.* FROM rows r SEMI JOIN suspects s ON r.site_id = s.site_id AND r.visitor_hash = s.visitor_hash
)
"""

AUTOMATION_REASONS_SQL = _SUSPECTS_SQL + """
SELECT f.reason, l.label, count(*)::BIGINT AS visitors
FROM flags f JOIN (VALUES ('webdriver', 'Browser automation signal'),
                          ('headless_user_agent', 'Headless browser user-agent'),
                          ('high_request_volume', 'High request volume'),
                          ('rapid_navigation_burst', 'Rapid navigation burst'),
                          ('session_churn', 'Repeated session churn')) l(reason, label) USING (reason)
GROUP BY f.reason, l.label
"""

AUTOMATION_TOTALS_SQL = _SUSPECTS_SQL + """
SELECT (SELECT count(*) FROM suspects)::BIGINT AS visitors,
       (SELECT count(DISTINCT (site_id, session_id)) FROM suspect_rows)::BIGINT AS sessions,
       (SELECT count(*) FROM suspect_rows WHERE event_type = 'pageview')::BIGINT AS pageviews
"""

AUTOMATION_PAGES_SQL = _SUSPECTS_SQL + """
, counted AS (SELECT path, count(*) AS count FROM suspect_rows WHERE event_type = 'pageview' GROUP BY path)
SELECT rank::INT AS rank, path, count::BIGINT AS count
FROM (SELECT *, row_number() OVER (ORDER BY count DESC, path) AS rank FROM counted) WHERE rank <= 8
"""
