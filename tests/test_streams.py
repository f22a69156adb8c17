"""The request stream stores each accepted event once and each reject in quarantine, across a stop and a restart."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from hitlake.operators import ingest
from hitlake.session import run_together
from hitlake.sources import tables
from hitlake.streaming import jobs


def ids(frame, name="id"):
    return sorted(r[0] for r in frame.select(name).collect())


def test_request_stream_stores_what_the_batch_stores(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    requests = tables.read(spark, base, "collector_requests")
    sites = tables.tracked_sites(spark, base)
    rules = [tables.read(spark, base, name) for name in ("metric_definitions", "activation_goals")]
    middle = F.lit(requests.agg(F.percentile_approx("received_at", 0.5)).first()[0])
    for part in (requests.filter(F.col("received_at") <= middle), requests.filter(F.col("received_at") > middle)):
        part.coalesce(1).write.mode("append").parquet(f"{out}/feed")
        stream = spark.readStream.schema(requests.schema).parquet(f"{out}/feed")
        jobs.start_collector_ingest(stream, sites, *rules, f"{out}/sink", f"{out}/checkpoint").awaitTermination()

    ingest.ingest_browser(requests, sites, *rules, f"{out}/batch")
    ingest.ingest_server(requests, sites, *rules, f"{out}/batch")
    ingest.ingest_bot(requests, sites, f"{out}/batch")
    for table, key in (("analytics_events", "id"), ("crawler_events", "id"), ("quarantine", "request_id")):
        stored = spark.read.parquet(f"{out}/sink/{table}")
        assert stored.select("batch_id").distinct().count() == 2
        assert ids(stored, key) == ids(spark.read.parquet(f"{out}/batch/{table}"), key)
    calls = ingest.clock_calls(ingest.judge_server(requests, sites, *rules))
    expected = {(r.site_id, r.last_seen_at, r.last_event_at) for r in ingest.advance_clocks(calls).collect()}
    clocks = spark.read.parquet(f"{out}/sink/collector_clocks").filter("batch_id = 1 and collector = 'server'")
    assert {(r.site_id, r.last_seen_at, r.last_event_at) for r in clocks.collect()} == expected


def test_duplicates_are_found_without_parsing_again(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    inputs = [tables.read(spark, base, name) for name in ("collector_requests", "tracked_sites", "metric_definitions", "activation_goals")]
    judged = ingest.judge_server(*inputs)
    assert "parseJson" not in judged._jdf.queryExecution().optimizedPlan().toString()
    rows = {r.request_id: r for r in judged.collect()}
    accepted = judged.filter("outcome = 'accepted'").select("site_id", "event_id")
    keys = {tuple(r) for r in accepted.collect()}
    assert keys
    for r in ingest.judge_server(*inputs, accepted).collect():  # every request of a known event is a duplicate, others stay as they were
        known = (r.site_id, r.event_id) in keys and r._early is None
        assert (r.outcome, r.reason) == (("duplicate", "") if known else (rows[r.request_id].outcome, rows[r.request_id].reason))


def test_independent_jobs_run_at_the_same_time(spark):
    met = threading.Barrier(2, timeout=60)  # breaks if one job waits for the other to end

    def job(rows):
        met.wait()
        return spark.range(rows).count()

    assert run_together(spark, lambda: job(3), lambda: job(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, lambda: spark.range(2).count())


def test_session_state_grows_with_sessions_not_events(spark, tmp_path):
    # made-up events: one visitor's minute-by-minute visit, its second half sent twice, then a far later event that closes it
    visit = spark.range(40).selectExpr(
        "id", "1L AS site_id", "'v' AS visitor_hash", "'browser' AS source", "if(id % 2 = 0, 'pageview', 'custom') AS event_type",
        "timestamp_seconds(1700000000 + 60 * id) AS occurred_at")
    later = visit.limit(1).withColumn("id", F.lit(99).cast("long")).withColumn("occurred_at", F.timestamp_seconds(F.lit(1800000000)))
    state = []
    for part in (visit, visit.where("id >= 20"), later):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = spark.readStream.schema(visit.schema).parquet(f"{tmp_path}/feed")
        query = jobs.start_sessions(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        state.append(sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]))
    assert state[:2] == [1, 1]
    closed = spark.read.parquet(f"{tmp_path}/sink").select("events", "pageviews", "duration_seconds").collect()
    assert [tuple(row) for row in closed] == [(40, 20, 39 * 60)]
