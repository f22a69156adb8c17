"""Sessions rebuilt from activity, and the tracker's pageview throttle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.operators.folds import ordered_fold
from hitlake.sources import tables

# Inactivity that closes a session (a gap of exactly this length continues it).
SESSION_GAP_SECONDS = 30 * 60
# A pageview of the same page within this many seconds of the last kept one is dropped.
THROTTLE_SECONDS = 60


def sessionize(spark: SparkSession, base: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per rebuilt session of every (site, visitor) from browser events."""
    ev = tables.analytics_events(spark, base).filter(
        (F.col("source") == "browser") & (F.col("visitor_hash") != ""))
    ev = tables.once_per_id(ev.select("id", "site_id", "visitor_hash", "occurred_at", "event_type"))
    return sessions_of(ev, gap_seconds)


# Width of the time buckets that split one visitor's timeline across tasks.
SESSION_BUCKET_SECONDS = 3600


def sessions_of(ev: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Gap-based sessions, computed without holding a visitor's whole timeline in one task.

    Each visitor's events are split into time buckets; gaps and running
    session starts are windows inside a (visitor, bucket), so a visitor with a
    huge history is spread over many tasks.  Bucket boundaries are stitched
    through one summary row per (visitor, bucket): the last event time of the
    previous bucket (for the first gap of a bucket) and the last session start
    before the bucket (for events that continue an earlier session).  A
    session is keyed by its start instant; two sessions of a visitor cannot
    start at the same instant.
    """
    gap = gap_seconds * 1_000_000
    t = F.unix_micros("occurred_at")
    ev = ev.withColumn("_b", F.floor(t / (bucket_seconds * 1_000_000)))
    visitor = ["site_id", "visitor_hash"]
    in_bucket = W.partitionBy(*visitor, "_b").orderBy("occurred_at", "id")
    over_buckets = W.partitionBy(*visitor).orderBy("_b")

    buckets = ev.groupBy(*visitor, "_b").agg(F.max("occurred_at").alias("_last"))
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(over_buckets)).drop("_last")
    ev = ev.join(buckets, [*visitor, "_b"])
    prev = F.coalesce(F.lag("occurred_at").over(in_bucket), F.col("_prev_last"))
    new = prev.isNull() | (t - F.unix_micros(prev) > gap)
    ev = ev.withColumn("_new", new)

    starts = ev.groupBy(*visitor, "_b").agg(F.max(F.when(F.col("_new"), F.col("occurred_at"))).alias("_bucket_start"))
    starts = starts.withColumn("_carry", F.max("_bucket_start").over(
        over_buckets.rowsBetween(W.unboundedPreceding, -1))).drop("_bucket_start")
    running = F.max(F.when(F.col("_new"), F.col("occurred_at"))).over(
        in_bucket.rowsBetween(W.unboundedPreceding, 0))
    ev = ev.join(starts, [*visitor, "_b"]).withColumn("_start", F.coalesce(running, F.col("_carry")))

    out = ev.groupBy(*visitor, "_start").agg(
        F.min("occurred_at").alias("session_start"), F.max("occurred_at").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(F.col("event_type") == "pageview", 1)).cast("bigint").alias("pageviews"))
    secs = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000)
    return out.select("site_id", "visitor_hash", "session_start", "session_end", "events", "pageviews",
                      secs.cast("bigint").alias("duration_seconds"))


def throttle_flags(pageviews: DataFrame, window_seconds: int = THROTTLE_SECONDS) -> DataFrame:
    """(id, site_id, session_id, kept) for pageviews in (site, session, time, id) order.

    Greedy: a pageview is dropped when the last *kept* pageview of its tab
    session has the same path and is less than ``window_seconds`` older.

    Dropped rows always share the last kept row's path, so the last kept
    row's path is the previous row's path.  Hence a row whose path differs
    from the previous row's, or that comes ``window_seconds`` or more after
    it, is kept without looking further back; only rows inside a burst (same
    path, closer than the window to the previous row) depend on the state.
    Those bursts, each with the kept row that opens it (and resets the
    state), go through the ordered fold; everything else is decided by a
    window in the JVM.
    """
    limit = window_seconds * 1_000_000
    df = pageviews.select("site_id", "session_id", F.unix_micros("occurred_at").alias("t"), "id", "path")
    order = W.partitionBy("site_id", "session_id").orderBy("t", "id")
    prev_path, prev_t = F.lag("path").over(order), F.lag("t").over(order)
    in_burst = prev_path.isNotNull() & (F.col("path") == prev_path) & (F.col("t") - prev_t < limit)
    marked = df.withColumn("in_burst", in_burst)
    marked = marked.withColumn("opens_burst", ~F.col("in_burst") & F.coalesce(
        F.lead("in_burst").over(order), F.lit(False)))
    free = marked.filter(~F.col("in_burst") & ~F.col("opens_burst")).select(
        "id", "site_id", "session_id", F.lit(True).alias("kept"))
    bursts = marked.filter(F.col("in_burst") | F.col("opens_burst")).select(
        "site_id", "session_id", "t", "id", "path", "opens_burst")

    def step(state, row):
        site_id, session_id, t, event_id, path, opens = row
        if not opens and state is not None and state[0] == path and t - state[1] < limit:
            return state, (event_id, site_id, session_id, False)
        return (path, t), (event_id, site_id, session_id, True)

    folded = ordered_fold(bursts, ["site_id", "session_id"], ["t", "id"], step,
                          "id long, site_id long, session_id string, kept boolean", lambda: None)
    return free.unionByName(folded)


def pageview_throttle(spark: SparkSession, base: str, window_seconds: int = THROTTLE_SECONDS) -> DataFrame:
    ev = tables.analytics_events(spark, base).filter(
        (F.col("event_type") == "pageview") & (F.col("source") == "browser") & (F.col("session_id") != ""))
    ev = tables.once_per_id(ev.select("id", "site_id", "session_id", "occurred_at", "path"))
    return throttle_flags(ev, window_seconds)


# DuckDB statement of the rebuilt sessions (gap over 30 minutes starts a new session).
SESSIONIZE_SQL = """
WITH rows AS (
  SELECT DISTINCT id, site_id, visitor_hash, occurred_at, event_type FROM analytics_events
  WHERE source = 'browser' AND visitor_hash <> ''
), flagged AS (
  SELECT *, CASE WHEN lag(occurred_at) OVER w IS NULL
                   OR epoch_us(occurred_at) - epoch_us(lag(occurred_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM rows WINDOW w AS (PARTITION BY site_id, visitor_hash ORDER BY occurred_at, id)
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY site_id, visitor_hash ORDER BY occurred_at, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM flagged
)
SELECT site_id, visitor_hash, timezone('UTC', min(occurred_at)) AS session_start,
       timezone('UTC', max(occurred_at)) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'pageview')::BIGINT AS pageviews,
       floor((epoch_us(max(occurred_at)) - epoch_us(min(occurred_at))) / 1000000)::BIGINT AS duration_seconds
FROM numbered GROUP BY site_id, visitor_hash, n
"""
