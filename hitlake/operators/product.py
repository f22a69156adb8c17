"""User-defined product metrics, two-step activation funnels and first touches.

The metric catalogue (metric_definitions) and the activation goals are
site-sized dimensions: they are broadcast after a size check and drive the
aggregation of the custom events, so every definition appears even without
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.functions.numbers import decimal_text, share
from hitlake.plans import periods
from hitlake.sources import tables

VALUE_TYPE = "decimal(30,6)"


def _active_dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    active = tables.active_sites(spark, base).select("site_id")
    return tables.read(spark, base, name).join(active, "site_id", "left_semi")


def product_metrics(spark: SparkSession, base: str, now=periods.DEFAULT_NOW,
                    period: str = "last30d", events: DataFrame | None = None) -> DataFrame:
    """One row per definition of an active site over that site's own window of the stored events (or of ``events``)."""
    defs = _active_dimension(spark, base, "metric_definitions").select(
        "site_id", "event_name", "aggregation", "unit")
    lower, upper = periods.scan_bounds(period, now)
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    wins = periods.site_windows(sites, period, now).select("site_id", "start_at", "end_at")
    ev = tables.analytics_events(spark, base) if events is None else events
    ev = ev.filter(tables.in_range("occurred_at", lower, upper))
    ev = tables.visible(ev.filter(F.col("event_type") == "custom")).select(
        "id", "site_id", "event_name", "occurred_at", "actor_hash", "metric_value")
    ev = ev.join(defs.select("site_id", "event_name"), ["site_id", "event_name"], "left_semi")
    ev = ev.join(wins, "site_id").filter(
        (F.col("occurred_at") >= F.col("start_at")) & (F.col("occurred_at") < F.col("end_at")))
    ev = tables.once_per_id(ev.drop("start_at", "end_at"))
    identified = F.col("actor_hash") != ""
    agg = ev.groupBy("site_id", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct(F.when(identified, F.col("actor_hash"))).alias("unique_actors"),
        F.count(F.when(identified, 1)).alias("identified_events"),
        F.sum("metric_value").cast(VALUE_TYPE).alias("value_sum"),
        F.avg("metric_value").alias("value_avg_raw"))
    out = defs.join(agg, ["site_id", "event_name"], "left")
    n = F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint")
    actors = F.coalesce(F.col("unique_actors"), F.lit(0)).cast("bigint")
    ident = F.coalesce(F.col("identified_events"), F.lit(0)).cast("bigint")
    avg = F.bround(F.col("value_avg_raw"), 6).cast(VALUE_TYPE)
    primary = (F.when(F.col("aggregation") == "count", n.cast("string"))
               .when(F.col("aggregation") == "unique_actors", actors.cast("string"))
               .when(F.col("aggregation") == "sum", decimal_text(F.col("value_sum")))
               .when(F.col("aggregation") == "average", decimal_text(avg)))
    return out.select(
        "site_id", "event_name", "aggregation", "unit", n.alias("event_count"),
        actors.alias("unique_actors"), ident.alias("identified_events"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(share(ident, n)).alias("identified_rate"),
        F.col("value_sum"), avg.alias("value_average"), primary.alias("primary_value"))


def activation_funnel(spark: SparkSession, base: str, now=periods.DEFAULT_NOW,
                      period: str = "last90d") -> DataFrame:
    """Start-to-goal conversion per site for actors whose first start lies in the period.

    The cohort's first start comes from all history; the earliest goal at or
    after it (and before now) is an as-of forward join on (site, actor).
    """
    now_lit = F.lit(periods.utc_naive(periods.parse_now(now)))
    goals = _active_dimension(spark, base, "activation_goals").select(
        "site_id", "start_event", "goal_event")
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    wins = periods.site_windows(sites, period, now).select("site_id", "start_at", "end_at")
    ev = tables.visible(tables.analytics_events(spark, base).filter(
        (F.col("event_type") == "custom") & (F.col("actor_hash") != "")))
    ev = ev.select("id", "site_id", "actor_hash", "event_name", "occurred_at").join(goals, "site_id")
    ev = ev.filter((F.col("event_name") == F.col("start_event")) | (F.col("event_name") == F.col("goal_event")))
    ev = tables.once_per_id(ev)
    starts = (ev.filter(F.col("event_name") == F.col("start_event"))
              .groupBy("site_id", "actor_hash").agg(F.min("occurred_at").alias("started_at"))
              .join(wins, "site_id")
              .filter((F.col("started_at") >= F.col("start_at")) & (F.col("started_at") < F.col("end_at")))
              .select("site_id", "actor_hash", "started_at"))
    goal_rows = ev.filter((F.col("event_name") == F.col("goal_event")) & (F.col("occurred_at") < now_lit)) \
        .select("site_id", "actor_hash", F.col("occurred_at").alias("goal_at"))
    reached = (starts.join(goal_rows, ["site_id", "actor_hash"])
               .filter(F.col("goal_at") >= F.col("started_at"))
               .groupBy("site_id", "actor_hash").agg(F.min("goal_at").alias("goal_at")))
    cohort = starts.join(reached, ["site_id", "actor_hash"], "left")
    secs = (F.unix_micros("goal_at") - F.unix_micros("started_at")).cast("double") / 1e6
    aggs = []
    for tag, hours in (("24h", 24), ("7d", 24 * 7)):
        span = F.make_dt_interval(F.lit(0), F.lit(hours))
        eligible = F.col("started_at") <= now_lit - span
        converted = eligible & F.col("goal_at").isNotNull() & (F.col("goal_at") <= F.col("started_at") + span)
        aggs += [F.count(F.when(eligible, 1)).alias(f"eligible_{tag}"),
                 F.count(F.when(converted, 1)).alias(f"converted_{tag}")]
    per_site = cohort.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("started"), F.count("goal_at").alias("activated"), *aggs,
        F.median(F.when(F.col("goal_at").isNotNull(), secs)).alias("median_raw"))
    out = goals.select("site_id").join(per_site, "site_id", "left")
    cols = ["site_id"]
    started = F.coalesce(F.col("started"), F.lit(0)).cast("bigint")
    cols += [started.alias("started"), F.coalesce(F.col("activated"), F.lit(0)).cast("bigint").alias("activated")]
    for tag in ("24h", "7d"):
        el = F.coalesce(F.col(f"eligible_{tag}"), F.lit(0)).cast("bigint")
        cv = F.coalesce(F.col(f"converted_{tag}"), F.lit(0)).cast("bigint")
        cols += [el.alias(f"eligible_{tag}"), cv.alias(f"converted_{tag}"),
                 F.when(el == 0, F.lit(None).cast("double")).otherwise(share(cv, el)).alias(f"rate_{tag}"),
                 (started - el).alias(f"pending_{tag}")]
    cols.append(F.bround(F.col("median_raw"), 0).cast("bigint").alias("median_seconds"))
    return out.select(*cols)


def first_touch(spark: SparkSession, base: str) -> DataFrame:
    """Earliest event (ties: smaller id) and event count per identified actor and site."""
    ev = tables.visible(tables.analytics_events(spark, base).filter(F.col("actor_hash") != ""))
    ev = tables.once_per_id(ev.select("id", "site_id", "actor_hash", "occurred_at", "event_name"))
    agg = ev.groupBy("site_id", "actor_hash").agg(
        F.min(F.struct("occurred_at", "id", "event_name")).alias("f"),
        F.count(F.lit(1)).cast("bigint").alias("events"))
    return agg.select("site_id", "actor_hash", F.col("f.id").alias("first_id"),
                      F.col("f.occurred_at").alias("first_at"),
                      F.col("f.event_name").alias("first_event_name"), "events")


# DuckDB statement of the product metrics at now = 2027-01-01T00:00:00Z, period last30d in each
# site's own timezone.
PRODUCT_METRICS_LAST30D_SQL = """
WITH sites AS (SELECT site_id, timezone FROM tracked_sites WHERE is_active),
win AS (
  SELECT site_id, timezone(timezone, timezone(timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00') - INTERVAL 30 DAY)
         AS start_at
  FROM sites
),
defs AS (SELECT d.site_id, d.event_name, d.aggregation, d.unit FROM metric_definitions d JOIN sites USING (site_id)),
rows AS (
  SELECT DISTINCT e.id, e.site_id, e.event_name, e.actor_hash, e.metric_value
  FROM analytics_events e JOIN win w USING (site_id)
  WHERE e.event_type = 'custom' AND e.automation_score < 80
    AND e.occurred_at >= w.start_at AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
),
agg AS (
  SELECT site_id, event_name, count(*) AS n, count(DISTINCT actor_hash) FILTER (WHERE actor_hash <> '') AS actors,
         count(*) FILTER (WHERE actor_hash <> '') AS ident, sum(metric_value) AS s, avg(metric_value) AS a
  FROM rows GROUP BY ALL
),
out AS (
  SELECT d.site_id, d.event_name, d.aggregation, d.unit, coalesce(g.n, 0)::BIGINT AS event_count,
         coalesce(g.actors, 0)::BIGINT AS unique_actors, coalesce(g.ident, 0)::BIGINT AS identified_events,
         CASE WHEN coalesce(g.n, 0) = 0 THEN NULL ELSE round_even(g.ident * 100.0 / g.n, 1) END AS identified_rate,
         g.s::DECIMAL(30,6) AS value_sum, round_even(g.a, 6)::DECIMAL(30,6) AS value_average
  FROM defs d LEFT JOIN agg g USING (site_id, event_name)
)
SELECT *, CASE aggregation
            WHEN 'count' THEN event_count::VARCHAR
            WHEN 'unique_actors' THEN unique_actors::VARCHAR
            WHEN 'sum' THEN rtrim(rtrim(value_sum::VARCHAR, '0'), '.')
            WHEN 'average' THEN rtrim(rtrim(value_average::VARCHAR, '0'), '.') END AS primary_value
FROM out
"""

# DuckDB statement of the activation funnel at now = 2027-01-01T00:00:00Z, period last90d per site timezone.
ACTIVATION_FUNNEL_LAST90D_SQL = """
WITH goals AS (
  SELECT g.site_id, g.start_event, g.goal_event, s.timezone
  FROM activation_goals g JOIN tracked_sites s ON s.site_id = g.site_id AND s.is_active
),
rows AS (
  SELECT DISTINCT e.id, e.site_id, e.actor_hash, e.event_name, e.occurred_at
  FROM analytics_events e JOIN goals g USING (site_id)
  WHERE e.event_type = 'custom' AND e.automation_score < 80 AND e.actor_hash <> ''
    AND e.event_name IN (g.start_event, g.goal_event)
),
starts AS (
  SELECT r.site_id, r.actor_hash, min(r.occurred_at) AS started_at
  FROM rows r JOIN goals g USING (site_id) WHERE r.event_name = g.start_event GROUP BY ALL
),
cohort AS (
  SELECT s.* FROM starts s JOIN goals g USING (site_id)
  WHERE s.started_at >= timezone(g.timezone, timezone(g.timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00')
                                 - INTERVAL 90 DAY)
    AND s.started_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
),
reached AS (
  SELECT c.site_id, c.actor_hash, c.started_at, min(r.occurred_at) AS goal_at
  FROM cohort c JOIN goals g USING (site_id)
  LEFT JOIN rows r ON r.site_id = c.site_id AND r.actor_hash = c.actor_hash AND r.event_name = g.goal_event
       AND r.occurred_at >= c.started_at AND r.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY ALL
),
per AS (
  SELECT site_id, count(*) AS started, count(goal_at) AS activated,
         count(*) FILTER (WHERE started_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00') AS e24,
         count(*) FILTER (WHERE started_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
                          AND goal_at <= started_at + INTERVAL 24 HOUR) AS c24,
         count(*) FILTER (WHERE started_at <= TIMESTAMPTZ '2026-12-25 00:00:00+00') AS e7,
         count(*) FILTER (WHERE started_at <= TIMESTAMPTZ '2026-12-25 00:00:00+00'
                          AND goal_at <= started_at + INTERVAL 7 DAY) AS c7,
         median((epoch_us(goal_at) - epoch_us(started_at)) / 1e6) AS med
  FROM reached GROUP BY site_id
)
SELECT g.site_id, coalesce(started, 0)::BIGINT AS started, coalesce(activated, 0)::BIGINT AS activated,
       coalesce(e24, 0)::BIGINT AS eligible_24h, coalesce(c24, 0)::BIGINT AS converted_24h,
       CASE WHEN coalesce(e24, 0) = 0 THEN NULL ELSE round_even(c24 * 100.0 / e24, 1) END AS rate_24h,
       (coalesce(started, 0) - coalesce(e24, 0))::BIGINT AS pending_24h,
       coalesce(e7, 0)::BIGINT AS eligible_7d, coalesce(c7, 0)::BIGINT AS converted_7d,
       CASE WHEN coalesce(e7, 0) = 0 THEN NULL ELSE round_even(c7 * 100.0 / e7, 1) END AS rate_7d,
       (coalesce(started, 0) - coalesce(e7, 0))::BIGINT AS pending_7d,
       round_even(med, 0)::BIGINT AS median_seconds
FROM goals g LEFT JOIN per p USING (site_id)
"""

# DuckDB statement of the first touch of every identified actor.
FIRST_TOUCH_SQL = """
WITH rows AS (
  SELECT DISTINCT id, site_id, actor_hash, occurred_at, event_name FROM analytics_events
  WHERE actor_hash <> '' AND automation_score < 80
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, actor_hash ORDER BY occurred_at, id) AS rn,
         count(*) OVER (PARTITION BY site_id, actor_hash) AS n
  FROM rows
)
SELECT site_id, actor_hash, id AS first_id, timezone('UTC', occurred_at) AS first_at, event_name AS first_event_name,
       n::BIGINT AS events
FROM ranked WHERE rn = 1
"""
