"""Day-by-day views of a site: how many identified users stay active, and days on which a feed broke from its pattern."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.plans import periods
from hitlake.sources import tables

SPANS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}  # days that end with the reported one
WEEKS = 8  # earlier weeks that a day is compared with
TOLERANCE = 3  # allowed distance from the expected count, in spreads
FEEDS = ["browser", "server", "crawler"]


def _local_day(at, timezone="timezone"):
    return F.to_date(F.from_utc_timestamp(at, F.col(timezone)))


def rolling_active_actors(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    """Distinct identified users of each site in the 1, 7 and 30 local days that end with each day, quiet days included.

    No event is copied into the spans it counts for. An active day keeps a user active until the span is over or the
    user's next active day takes over, so each active day adds one user at its start and removes one at its end;
    running sums of these changes are exact distinct counts.
    """
    now_at = F.lit(periods.utc_naive(periods.parse_now(now)))
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    events = tables.visible(tables.analytics_events(spark, base)).where((F.col("actor_hash") != "") & (F.col("occurred_at") < now_at))
    actors = events.select("site_id", "actor_hash", "occurred_at").join(sites, "site_id").groupBy("site_id", "actor_hash").agg(
        F.array_sort(F.collect_set(_local_day("occurred_at"))).alias("days"))
    active = actors.select("site_id", F.posexplode("days").alias("place", "day"), F.try_element_at("days", F.col("place") + 2).alias("next_day"))
    change = lambda day, **spans: F.struct(day.alias("day"), *[F.lit(spans.get(s, 0)).alias(s) for s in SPANS])
    gap = F.coalesce(F.datediff("next_day", "day"), F.lit(max(SPANS.values())))
    ends = [change(F.date_add("day", F.least(gap, F.lit(days))), **{span: -1}) for span, days in SPANS.items()]
    changes = active.select("site_id", F.inline(F.array(change(F.col("day"), **dict.fromkeys(SPANS, 1)), *ends)))
    changes = changes.groupBy("site_id", "day").agg(*[F.sum(s).alias(s) for s in SPANS])
    last = F.date_sub(_local_day(now_at), 1)
    spine = changes.groupBy("site_id").agg(F.min("day").alias("first")).join(sites, "site_id").where(F.col("first") <= last).select(
        "site_id", F.explode(F.sequence("first", last)).alias("day"))
    so_far = W.partitionBy("site_id").orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)
    return spine.join(changes, ["site_id", "day"], "left").select(
        "site_id", "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in SPANS])


def _median(values):
    """Median of a sorted array of WEEKS numbers: the mean of the two in the middle."""
    return (values[WEEKS // 2 - 1] + values[WEEKS // 2]) / F.lit(2.0)


def feed_anomalies(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last90d") -> DataFrame:
    """Events of each feed, site and whole local day of the period against the same weekday of the eight weeks before.

    A day is a ``drop`` or a ``spike`` if it is further from the median of those weeks than three times their median
    deviation (at least one event); a feed that falls silent shows up as drops.
    """
    lower, upper = periods.scan_bounds(period, now)
    recent = tables.in_range("occurred_at", lower - timedelta(weeks=WEEKS), upper)
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    events = tables.visible(tables.analytics_events(spark, base)).where(recent & F.col("source").isin("browser", "server"))
    hits = tables.crawler_events(spark, base).where(recent)
    rows = tables.once_per_id(events.select("id", "site_id", F.col("source").alias("feed"), "occurred_at")).unionByName(
        tables.once_per_id(hits.select("id", "site_id", F.lit("crawler").alias("feed"), "occurred_at")))
    counts = rows.join(sites, "site_id").groupBy("site_id", "feed", _local_day("occurred_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))

    start = F.from_utc_timestamp("start_at", F.col("timezone"))
    first = F.date_add(F.to_date(start), (start > F.date_trunc("DAY", start)).cast("int"))
    days = periods.site_windows(sites, period, now).select("site_id", first.alias("first"), F.date_sub(_local_day("end_at"), 1).alias("last"))
    days = days.where("first <= last").select("site_id", "first", F.explode(F.sequence(F.date_sub("first", 7 * WEEKS), F.col("last"))).alias("day"))
    days = days.withColumn("feed", F.explode(F.array(*map(F.lit, FEEDS))))
    before = W.partitionBy("site_id", "feed", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    events_of_day = F.coalesce("n", F.lit(0))
    compared = days.join(counts, ["site_id", "feed", "day"], "left").withColumn("events", events_of_day).withColumn(
        "earlier", F.collect_list("events").over(before)).where(F.col("day") >= F.col("first"))
    compared = compared.withColumn("expected", _median(F.array_sort("earlier")))
    compared = compared.withColumn("spread", _median(F.array_sort(F.transform("earlier", lambda n: F.abs(n - F.col("expected"))))))
    limit = TOLERANCE * F.greatest("spread", F.lit(1.0))
    state = F.when(F.col("events") < F.col("expected") - limit, "drop").when(F.col("events") > F.col("expected") + limit, "spike").otherwise("normal")
    return compared.select("site_id", "feed", "day", "events", "expected", "spread", state.alias("state"))


# DuckDB statements of both jobs for their default parameters: users are counted anew for every day, and every day looks up
# its own eight earlier weeks.
ROLLING_ACTIVE_ACTORS_SQL = """
WITH active AS (
  SELECT DISTINCT e.site_id, e.actor_hash, timezone(s.timezone, e.occurred_at)::DATE AS day
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.actor_hash <> '' AND e.automation_score < 80 AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), days AS (
  SELECT f.site_id, unnest(generate_series(f.first, timezone(s.timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00')::DATE - 1, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT site_id, min(day) AS first FROM active GROUP BY site_id) f JOIN tracked_sites s USING (site_id)
)
SELECT d.site_id, d.day, count(DISTINCT CASE WHEN a.day = d.day THEN a.actor_hash END) AS active_1d,
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN a.actor_hash END) AS active_7d, count(DISTINCT a.actor_hash) AS active_30d
FROM days d LEFT JOIN active a ON a.site_id = d.site_id AND a.day <= d.day AND a.day > d.day - 30
GROUP BY d.site_id, d.day
"""

FEED_ANOMALIES_SQL = """
WITH s AS (
  SELECT site_id, timezone, timezone(timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS local_now FROM tracked_sites WHERE is_active
), ev AS (
  SELECT DISTINCT id, site_id, source AS feed, occurred_at FROM analytics_events WHERE automation_score < 80 AND source IN ('browser', 'server')
  UNION ALL SELECT DISTINCT id, site_id, 'crawler', occurred_at FROM crawler_events
), n AS (
  SELECT site_id, feed, timezone(s.timezone, occurred_at)::DATE AS day, count(*) AS n FROM ev JOIN s USING (site_id) GROUP BY ALL
), days AS (
  SELECT site_id, unnest(generate_series((local_now - INTERVAL 90 DAY + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)::DATE, local_now::DATE - 1, INTERVAL 1 DAY))::DATE AS day
  FROM s
), grid AS (SELECT * FROM days CROSS JOIN (VALUES ('browser'), ('server'), ('crawler')) f(feed)),
earlier AS (
  SELECT g.site_id, g.feed, g.day, coalesce(n.n, 0) AS n
  FROM grid g CROSS JOIN range(1, 9) w(week) LEFT JOIN n ON n.site_id = g.site_id AND n.feed = g.feed AND n.day = g.day - (7 * w.week)::INT
), middle AS (SELECT site_id, feed, day, median(n)::DOUBLE AS expected FROM earlier GROUP BY ALL),
spread AS (
  SELECT site_id, feed, day, expected, median(abs(n - expected))::DOUBLE AS spread FROM earlier JOIN middle USING (site_id, feed, day) GROUP BY ALL
)
SELECT site_id, feed, day, coalesce(n.n, 0)::BIGINT AS events, expected, spread,
       CASE WHEN coalesce(n.n, 0) < expected - 3 * greatest(spread, 1) THEN 'drop'
            WHEN coalesce(n.n, 0) > expected + 3 * greatest(spread, 1) THEN 'spike' ELSE 'normal' END AS state
FROM spread LEFT JOIN n USING (site_id, feed, day)
"""
