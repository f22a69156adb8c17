import pandas as pd

from hitlake.operators import product, sessions


def test_sessionize_matches_brute_force(spark, small_dir):
    ev = pd.read_parquet(f"{small_dir}/analytics_events.parquet").drop_duplicates("id")
    ev = ev[(ev.source == "browser") & (ev.visitor_hash != "")].sort_values(["site_id", "visitor_hash",
                                                                             "occurred_at", "id"])
    want = set()
    for (site, visitor), g in ev.groupby(["site_id", "visitor_hash"], sort=False):
        start = last = None
        n = pv = 0
        for t, kind in zip(g.occurred_at, g.event_type):
            if last is not None and (t - last).total_seconds() > 1800:
                want.add((site, visitor, start.tz_localize(None).to_pydatetime(), n, pv))
                start, n, pv = None, 0, 0
            start = t if start is None else start
            last, n, pv = t, n + 1, pv + (kind == "pageview")
        want.add((site, visitor, start.tz_localize(None).to_pydatetime(), n, pv))
    got = {(r.site_id, r.visitor_hash, r.session_start, r.events, r.pageviews)
           for r in sessions.sessionize(spark, small_dir).collect()}
    assert got == want


def test_first_touch_matches_brute_force(spark, small_dir):
    ev = pd.read_parquet(f"{small_dir}/analytics_events.parquet").drop_duplicates("id")
    ev = ev[(ev.actor_hash != "") & (ev.automation_score < 80)].sort_values(["occurred_at", "id"])
    first = ev.groupby(["site_id", "actor_hash"]).agg(first_id=("id", "first"), events=("id", "size"))
    want = {(s, a, int(r.first_id), int(r.events)) for (s, a), r in first.iterrows()}
    got = {(r.site_id, r.actor_hash, r.first_id, r.events) for r in product.first_touch(spark, small_dir).collect()}
    assert got == want


def test_sessions_cross_bucket_boundaries(spark):
    from datetime import datetime, timedelta

    # made-up visits: sessions spanning hour buckets, a gap of exactly 30 minutes, ties in time
    t0 = datetime(2026, 1, 1, 9, 50)
    times = [0, 5, 20, 50, 80, 110, 141, 141, 200, 230, 261, 600]
    rows = [(i, 1, "v", t0 + timedelta(minutes=m), "pageview") for i, m in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, site_id long, visitor_hash string, occurred_at timestamp, "
                                     "event_type string")
    got = sorted((r.session_start, r.events) for r in sessions.sessions_of(df, bucket_seconds=600).collect())
    assert got == [(t0, 6), (t0 + timedelta(minutes=141), 2), (t0 + timedelta(minutes=200), 2),
                   (t0 + timedelta(minutes=261), 1), (t0 + timedelta(minutes=600), 1)]
