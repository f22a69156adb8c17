"""Collector clocks and the tables that the ingests write."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hitlake.operators import ingest, product, traffic
from hitlake.sources import tables


def replay(calls, clocks):
    """Plain replay of calls in order."""
    for site, collector, at, _, accepted in sorted(calls, key=lambda c: (c[2], c[3])):
        seen, event = clocks.get((site, collector), (None, None))
        if accepted:
            clocks[site, collector] = (at, at)
        elif seen is None or at - seen > timedelta(minutes=5):
            clocks[site, collector] = (at, event)
        else:
            clocks[site, collector] = (seen, event)
    return clocks


def test_clocks_match_a_plain_replay(spark):
    rng = random.Random(5)
    start = datetime(2026, 3, 1)
    # made-up calls; times repeat, and site 3 never has an accepted call
    calls = [(site, collector, start + timedelta(minutes=rng.randrange(0, 90)), i, site != 3 and rng.random() < 0.1)
             for i, (site, collector) in enumerate([(s, c) for s in (1, 2, 3) for c in ("server", "bot")] * 12)]
    schema = "site_id long, collector string, received_at timestamp, request_id long, accepted boolean"

    def clocks(frame):
        return {(r.site_id, r.collector): (r.last_seen_at, r.last_event_at) for r in frame.collect()}

    cut = start + timedelta(minutes=40)
    early = ingest.advance_clocks(spark.createDataFrame([c for c in calls if c[2] < cut], schema))
    assert clocks(early) == replay([c for c in calls if c[2] < cut], {})
    both = ingest.advance_clocks(spark.createDataFrame([c for c in calls if c[2] >= cut], schema), early)
    assert clocks(both) == replay(calls, {})


def test_reports_run_on_ingested_events(spark, small_dir, tmp_path):
    requests = tables.read(spark, small_dir, "collector_requests")
    sites = tables.tracked_sites(spark, small_dir)
    rules = [tables.read(spark, small_dir, name) for name in ("metric_definitions", "activation_goals")]
    out = str(tmp_path / "out")
    browser = ingest.ingest_browser(requests, sites, *rules, out)
    server = ingest.ingest_server(requests, sites, *rules, out)
    stored = spark.read.parquet(f"{out}/analytics_events")
    assert stored.dtypes == tables.analytics_events(spark, small_dir).dtypes
    assert stored.count() == browser.unionByName(server).filter("outcome = 'accepted'").count()
    assert spark.read.parquet(f"{out}/collector_clocks").filter("last_event_at is not null").count() > 0

    base = str(tmp_path / "base")
    stored.write.parquet(f"{base}/analytics_events.parquet")
    for name in ("tracked_sites", "metric_definitions"):
        tables.read(spark, small_dir, name).write.parquet(f"{base}/{name}.parquet")
    now = stored.agg(F.date_format(F.max("occurred_at") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    assert {r.metric: r.current for r in traffic.overview(spark, base, now=now).collect()}["visitors"] > 0
    assert product.product_metrics(spark, base, now=now).count() > 0
