"""Gateway admission replay and idempotent tool-call classification."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.operators.folds import ordered_fold
from hitlake.sources import tables

# Per-minute limits by action: (per source, global, per client or None).
ACTION_LIMITS = {
    "register": (30, 300, None),
    "cimd": (20, 200, 10),
    "authorize": (120, 1200, 600),
    "token": (120, 1200, 600),
    "revoke": (120, 1200, 600),
}
# Idempotency guarantee of mutating tool calls.
REPLAY_DAYS = 90


def _limit(index: int) -> Column:
    expr = None
    for action, limits in ACTION_LIMITS.items():
        value = limits[index]
        if value is None:
            continue
        cond = F.col("action") == action
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def admit(requests: DataFrame) -> DataFrame:
    """(request_id, admitted, refused_by) under the cascaded source, client and global budgets.

    Only the first requests of each source can pass the source check. Spark
    finds them with a partial ranking on the map side, so a flood from one
    source never travels whole. The later budgets are running counts over
    these few rows; a request that is not among them was refused 'source'.
    """
    order = ["requested_at", "request_id"]
    rows = requests.select(
        "request_id", "requested_at", "action",
        F.date_trunc("MINUTE", "requested_at").alias("minute"),
        F.when(F.col("source_addr") == "", F.lit("unknown")).otherwise(F.col("source_addr")).alias("source"),
        F.when(F.col("client_id").isNotNull(), F.col("client_id").cast("string"))
        .otherwise(F.col("subject")).alias("client"),
        ((F.col("client_id").isNotNull() | (F.col("subject") != "")) & _limit(2).isNotNull()).alias("has_client"))
    most = max(limits[0] for limits in ACTION_LIMITS.values())
    place = F.row_number().over(W.partitionBy("action", "minute", "source").orderBy(*order))
    passed = rows.withColumn("_place", place).filter(F.col("_place") <= most).filter(F.col("_place") <= _limit(0))

    place = F.row_number().over(W.partitionBy("action", "minute", "has_client", "client").orderBy(*order))
    passed = passed.withColumn("client_ok", ~F.col("has_client") | (place <= _limit(2)))
    earlier = F.count(F.when(F.col("client_ok"), 1)).over(
        W.partitionBy("action", "minute").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow))
    refused = F.when(~F.col("client_ok"), F.lit("client")).when(earlier > _limit(1), F.lit("global")).otherwise(F.lit(""))
    judged = passed.select("request_id", refused.alias("refused_by"))
    return requests.select("request_id").join(judged, "request_id", "left").select(
        "request_id", F.coalesce(F.col("refused_by") == "", F.lit(False)).alias("admitted"),
        F.coalesce("refused_by", F.lit("source")).alias("refused_by"))


def fixed_window_admit(spark: SparkSession, base: str) -> DataFrame:
    return admit(tables.read(spark, base, "gateway_requests"))


def classify_replays(calls: DataFrame, days: int = REPLAY_DAYS) -> DataFrame:
    """first / replayed / conflict per keyed call, with records expiring after ``days``.

    A key's first call leaves a record that decides all calls until it
    expires. Only later calls depend on the records that decisions after the
    first one left; these few go through an ordered fold over sorted partitions.
    """
    keys = ["actor_id", "client_id", "tool_name", "key_digest"]
    horizon = int(timedelta(days=days).total_seconds() * 1_000_000)
    rows = calls.filter(F.col("key_digest") != "").select(*keys, F.unix_micros("created_at").alias("t"), "call_id", "input_hash")
    firsts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(F.struct("t", "call_id", "input_hash")).alias("first"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows = rows.join(firsts, same_key)
    expired = F.col("t") >= F.col("first.t") + horizon
    outcome = F.when(F.col("call_id") == F.col("first.call_id"), F.lit("first")) \
        .when(F.col("input_hash") == F.col("first.input_hash"), F.lit("replayed")).otherwise(F.lit("conflict"))

    def step(record, row):
        *_, t, call_id, input_hash = row
        if record is None or record[1] <= t:
            return (input_hash, t + horizon), (call_id, "first")
        return record, (call_id, "replayed" if input_hash == record[0] else "conflict")

    later = ordered_fold(rows.filter(expired).select(*keys, "t", "call_id", "input_hash"), keys, ["t", "call_id"], step,
                         "call_id long, outcome string", lambda: None)
    return rows.filter(~expired).select("call_id", outcome.alias("outcome")).unionByName(later)


def replay_classify(spark: SparkSession, base: str) -> DataFrame:
    return classify_replays(tables.read(spark, base, "agent_calls"))


# DuckDB statement of the admission replay (cascaded per-minute budgets).
FIXED_WINDOW_ADMIT_SQL = """
WITH lim(action, src_lim, glob_lim, cli_lim) AS (
  VALUES ('register', 30, 300, NULL), ('cimd', 20, 200, 10), ('authorize', 120, 1200, 600),
         ('token', 120, 1200, 600), ('revoke', 120, 1200, 600)
), r AS (
  SELECT g.request_id, g.requested_at, g.action, date_trunc('minute', g.requested_at) AS m,
         CASE WHEN g.source_addr = '' THEN 'unknown' ELSE g.source_addr END AS src,
         CASE WHEN g.client_id IS NOT NULL THEN g.client_id::VARCHAR ELSE g.subject END AS ck,
         (g.client_id IS NOT NULL OR g.subject <> '') AND l.cli_lim IS NOT NULL AS has_client,
         l.src_lim, l.glob_lim, l.cli_lim
  FROM gateway_requests g JOIN lim l USING (action)
), s1 AS (
  SELECT *, row_number() OVER (PARTITION BY action, m, src ORDER BY requested_at, request_id) <= src_lim AS src_ok
  FROM r
), s2 AS (
  SELECT request_id,
         row_number() OVER (PARTITION BY action, m, ck ORDER BY requested_at, request_id) <= cli_lim AS client_ok
  FROM s1 WHERE src_ok AND has_client
), s3in AS (
  SELECT s1.*, coalesce(s2.client_ok, true) AS client_ok FROM s1 LEFT JOIN s2 USING (request_id) WHERE s1.src_ok
), s3 AS (
  SELECT request_id,
         row_number() OVER (PARTITION BY action, m ORDER BY requested_at, request_id) <= glob_lim AS global_ok
  FROM s3in WHERE client_ok
)
SELECT s1.request_id,
       s1.src_ok AND coalesce(s3in.client_ok, false) AND coalesce(s3.global_ok, false) AS admitted,
       CASE WHEN NOT s1.src_ok THEN 'source' WHEN NOT s3in.client_ok THEN 'client'
            WHEN NOT s3.global_ok THEN 'global' ELSE '' END AS refused_by
FROM s1 LEFT JOIN s3in USING (request_id) LEFT JOIN s3 USING (request_id)
"""
