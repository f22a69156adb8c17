"""Retention of gateway credentials, requests and agent audit records.

A registry lists each target table with its terminal timestamp fields and
retention days.  A row is eligible when any of its fields is set and at or
before the cutoff.  Parents (API clients) are judged before their children,
and a removed parent never makes a child eligible: each table is judged on
its own fields only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.plans import periods
from hitlake.session import scratch_path
from hitlake.sources import tables


@dataclass(frozen=True)
class Target:
    name: str
    table: str
    fields: tuple[str, ...]
    days: int


# Retention registry, parents first.
TARGETS = (
    Target("oauth_clients", "oauth_clients", ("revoked_at", "expires_at"), 30),
    Target("gateway_requests", "gateway_requests", ("requested_at",), 30),
    Target("agent_audit", "agent_calls", ("created_at",), 90),
)


def _cutoff(now, days: int):
    return periods.utc_naive(periods.parse_now(now) - timedelta(days=days))


def eligible(target: Target, now) -> Column:
    cut = F.lit(_cutoff(now, target.days))
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(f) <= cut, F.lit(False)) for f in target.fields])


def retention_sweep(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, out_root: str | None = None) -> DataFrame:
    """Rewrite each target without its eligible rows and record the run's per-target evidence."""
    out_root = out_root or scratch_path(spark, "retention")
    rows = []
    for t in TARGETS:
        df = tables.read(spark, base, t.table).withColumn("_eligible", eligible(t, now))
        df.filter(~F.col("_eligible")).drop("_eligible").write.mode("overwrite").parquet(f"{out_root}/{t.table}")
        rows.append(df.agg(
            F.lit(t.name).alias("target"), F.lit(t.days).cast("int").alias("retention_days"),
            F.lit(_cutoff(now, t.days)).alias("cutoff"),
            F.count(F.when(F.col("_eligible"), 1)).cast("bigint").alias("eligible_rows"),
            F.count(F.when(~F.col("_eligible"), 1)).cast("bigint").alias("remaining_rows")))
    summary = reduce(DataFrame.unionByName, rows)
    summary.withColumn("run_at", F.lit(periods.utc_naive(periods.parse_now(now)))) \
        .write.mode("append").parquet(f"{out_root}/retention_runs")
    return spark.read.parquet(f"{out_root}/retention_runs").drop("run_at")


def retention_evidence(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    """Oldest eligible record per target, when it became eligible and how long it has overstayed."""
    now_lit = F.lit(periods.utc_naive(periods.parse_now(now)))
    rows = []
    for t in TARGETS:
        cut = F.lit(_cutoff(now, t.days))
        df = tables.read(spark, base, t.table)
        oldest = F.least(*[F.min(F.when(F.col(f) <= cut, F.col(f))) for f in t.fields]) \
            if len(t.fields) > 1 else F.min(F.when(F.col(t.fields[0]) <= cut, F.col(t.fields[0])))
        agg = df.agg(oldest.alias("oldest_source_at"))
        since = F.col("oldest_source_at") + F.make_dt_interval(F.lit(t.days))
        overdue = F.floor((F.unix_micros(now_lit) - F.unix_micros(since)) / 1_000_000)
        lag = F.when(since.isNotNull(), F.greatest(overdue, F.lit(0)))
        rows.append(agg.select(F.lit(t.name).alias("target"), cut.alias("cutoff"), "oldest_source_at",
                               since.alias("eligible_since"), lag.cast("bigint").alias("lag_seconds")))
    per = reduce(DataFrame.unionByName, rows)
    overall = per.agg(F.lit("all").alias("target"), F.lit(None).cast("timestamp").alias("cutoff"),
                      F.lit(None).cast("timestamp").alias("oldest_source_at"),
                      F.lit(None).cast("timestamp").alias("eligible_since"),
                      F.max("lag_seconds").alias("lag_seconds"))
    return per.unionByName(overall)


def orphan_clients(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, min_age_days: int = 30,
                   recent_days: int | None = None) -> DataFrame:
    """Old dynamically registered clients never referenced by a request or a tool call."""
    n = periods.parse_now(now)
    clients = tables.read(spark, base, "oauth_clients").filter(
        (F.col("registration") == "dynamic")
        & (F.col("created_at") <= F.lit(periods.utc_naive(n - timedelta(days=min_age_days)))))
    requests = tables.read(spark, base, "gateway_requests").filter(F.col("client_id").isNotNull())
    calls = tables.read(spark, base, "agent_calls").filter(F.col("client_id").isNotNull())
    if recent_days is not None:
        since = F.lit(periods.utc_naive(n - timedelta(days=recent_days)))
        requests = requests.filter(F.col("requested_at") >= since)
        calls = calls.filter(F.col("created_at") >= since)
    orphans = (clients.join(requests.select("client_id").distinct(), "client_id", "left_anti")
               .join(calls.select("client_id").distinct(), "client_id", "left_anti"))
    return orphans.select("client_id", "created_at")


# Health thresholds of the daily cleanup.
STALE_HOURS = 36
LAG_HOURS = 36


def sweep_health(spark: SparkSession, base: str, now=periods.DEFAULT_NOW) -> DataFrame:
    """Healthy or not, with reasons, from the cleanup run history."""
    now_lit = F.lit(periods.utc_naive(periods.parse_now(now)))
    runs = tables.read(spark, base, "cleanup_runs").filter(F.col("started_at") <= now_lit)
    lag = F.when(F.col("oldest_eligible_at").isNull(), F.lit(0)).otherwise(
        (F.unix_micros("started_at") - F.unix_micros("oldest_eligible_at")) / 1_000_000)
    runs = runs.withColumn("lag", lag)
    ok = (F.col("status") == "succeeded") & F.col("finished_at").isNotNull()
    recent = W.partitionBy("ok").orderBy(F.desc("started_at"), F.desc("run_id"))
    ranked = runs.withColumn("ok", ok).withColumn("pos", F.row_number().over(recent))
    agg = ranked.agg(
        F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id")).alias("latest"),
        F.max_by(F.struct("run_id", "finished_at"), F.when(F.col("ok"), F.struct("started_at", "run_id")))
        .alias("success"),
        F.count(F.when(F.col("ok") & (F.col("pos") <= 2), 1)).alias("recent_ok"),
        F.count(F.when(F.col("ok") & (F.col("pos") <= 2) & (F.col("lag") > LAG_HOURS * 3600), 1))
        .alias("recent_lagging"))
    has_success = F.col("success.run_id").isNotNull()
    stale = has_success & (F.unix_micros(now_lit) - F.unix_micros(F.col("success.finished_at"))
                           > STALE_HOURS * 3600 * 1_000_000)
    reasons = F.array_compact(F.array(
        F.when(~has_success, F.lit("cleanup_has_no_success")),
        F.when(stale, F.lit("cleanup_success_is_stale")),
        F.when(F.col("latest.status") == "failed", F.lit("latest_cleanup_failed")),
        F.when((F.col("recent_ok") == 2) & (F.col("recent_lagging") == 2), F.lit("cleanup_lag_repeated"))))
    return agg.select((F.size(reasons) == 0).alias("healthy"), F.array_join(reasons, ",").alias("reasons"),
                      F.col("latest.run_id").alias("latest_run_id"),
                      F.when(has_success, F.col("success.run_id")).alias("latest_success_run_id"))


# DuckDB statements of the retention jobs at now = 2027-01-01T00:00:00Z
# (cutoffs: 30 days -> 2026-12-02, 90 days -> 2026-10-03).
RETENTION_SWEEP_SQL = """
WITH c AS (
  SELECT coalesce(revoked_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00', false)
         OR coalesce(expires_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00', false) AS e FROM oauth_clients
), g AS (
  SELECT coalesce(requested_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00', false) AS e FROM gateway_requests
), a AS (
  SELECT coalesce(created_at <= TIMESTAMPTZ '2026-10-03 00:00:00+00', false) AS e FROM agent_calls
)
SELECT 'oauth_clients' AS target, 30 AS retention_days, TIMESTAMP '2026-12-02 00:00:00' AS cutoff,
       count(*) FILTER (WHERE e)::BIGINT AS eligible_rows, count(*) FILTER (WHERE NOT e)::BIGINT AS remaining_rows
FROM c
UNION ALL SELECT 'gateway_requests', 30, TIMESTAMP '2026-12-02 00:00:00', count(*) FILTER (WHERE e),
                 count(*) FILTER (WHERE NOT e) FROM g
UNION ALL SELECT 'agent_audit', 90, TIMESTAMP '2026-10-03 00:00:00', count(*) FILTER (WHERE e),
                 count(*) FILTER (WHERE NOT e) FROM a
"""

RETENTION_EVIDENCE_SQL = """
WITH o AS (
  SELECT 'oauth_clients' AS target, TIMESTAMP '2026-12-02 00:00:00' AS cutoff, 30 AS days,
         least(min(revoked_at) FILTER (WHERE revoked_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
               min(expires_at) FILTER (WHERE expires_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00')) AS oldest
  FROM oauth_clients
  UNION ALL SELECT 'gateway_requests', TIMESTAMP '2026-12-02 00:00:00', 30,
         min(requested_at) FILTER (WHERE requested_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00') FROM gateway_requests
  UNION ALL SELECT 'agent_audit', TIMESTAMP '2026-10-03 00:00:00', 90,
         min(created_at) FILTER (WHERE created_at <= TIMESTAMPTZ '2026-10-03 00:00:00+00') FROM agent_calls
), t AS (
  SELECT target, cutoff, timezone('UTC', oldest) AS oldest_source_at,
         timezone('UTC', oldest + days * INTERVAL 1 DAY) AS eligible_since,
         CASE WHEN oldest IS NOT NULL THEN
           greatest(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(oldest + days * INTERVAL 1 DAY))
                          / 1000000), 0) END::BIGINT AS lag_seconds
  FROM o
)
SELECT * FROM t
UNION ALL SELECT 'all', NULL, NULL, NULL, max(lag_seconds) FROM t
"""

ORPHAN_CLIENTS_SQL = """
SELECT c.client_id, timezone('UTC', c.created_at) AS created_at
FROM oauth_clients c
WHERE c.registration = 'dynamic' AND c.created_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00'
  AND NOT EXISTS (SELECT 1 FROM gateway_requests g WHERE g.client_id = c.client_id)
  AND NOT EXISTS (SELECT 1 FROM agent_calls a WHERE a.client_id = c.client_id)
"""

SWEEP_HEALTH_SQL = """
WITH runs AS (
  SELECT *, CASE WHEN oldest_eligible_at IS NULL THEN 0
                 ELSE (epoch_us(started_at) - epoch_us(oldest_eligible_at)) / 1e6 END AS lag
  FROM cleanup_runs WHERE started_at <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
), latest AS (SELECT run_id, status FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 1),
succ AS (
  SELECT run_id, finished_at, lag, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn
  FROM runs WHERE status = 'succeeded' AND finished_at IS NOT NULL
), r AS (
  SELECT list_filter([
    CASE WHEN (SELECT count(*) FROM succ) = 0 THEN 'cleanup_has_no_success' END,
    CASE WHEN (SELECT finished_at FROM succ WHERE rn = 1) < TIMESTAMPTZ '2026-12-30 12:00:00+00'
         THEN 'cleanup_success_is_stale' END,
    CASE WHEN (SELECT status FROM latest) = 'failed' THEN 'latest_cleanup_failed' END,
    CASE WHEN (SELECT count(*) FROM succ WHERE rn <= 2 AND lag > 129600) = 2 THEN 'cleanup_lag_repeated' END
  ], lambda x: x IS NOT NULL) AS reasons
)
SELECT len(reasons) = 0 AS healthy, array_to_string(reasons, ',') AS reasons,
       (SELECT run_id FROM latest) AS latest_run_id, (SELECT run_id FROM succ WHERE rn = 1) AS latest_success_run_id
FROM r
"""
