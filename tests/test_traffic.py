from datetime import datetime, timedelta

import duckdb

from hitlake.operators import traffic
from tests.tables import write_tables

NOW = datetime(2027, 1, 1)


def _event(i, site, minutes_ago, session, visitor, event_type="pageview", name="", source="browser"):
    return dict(id=i, site_id=site, event_type=event_type, event_name=name, source=source,
                occurred_at=NOW - timedelta(minutes=minutes_ago), session_id=session, visitor_hash=visitor)


def test_overview_golden(spark, tmp_path):
    # two sites; one session with a pageview and a custom event, one bounce session
    rows = [_event(1, 1, 60, "site-a-session-1", "v1"), _event(2, 1, 30, "site-a-session-1", "v1", "custom", "signup"),
            _event(3, 1, 20, "site-a-session-2", "v2"), _event(4, 2, 10, "site-a-session-2", "v3"),
            _event(4, 2, 10, "site-a-session-2", "v3")]  # a stored copy of id 4
    base = write_tables(spark, tmp_path, rows)
    one = {r.metric: r.current for r in traffic.overview(spark, base, "2027-01-01T00:00:00Z", "today", "site-1")
           .collect()}
    assert one == {"visitors": 2.0, "sessions": 2.0, "pageviews": 2.0, "bounce_rate": 50.0,
                   "avg_session_duration": 900.0}
    every = {r.metric: r.current for r in traffic.overview(spark, base, "2027-01-01T00:00:00Z", "today").collect()}
    assert (every["visitors"], every["sessions"], every["pageviews"]) == (3.0, 3.0, 3.0)


def test_overview_matches_duckdb(spark, small_dir):
    got = {r.metric: (r.current, r.previous, r.delta_pct) for r in traffic.overview(spark, small_dir).collect()}
    con = duckdb.connect()
    for t in ("analytics_events", "tracked_sites"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    want = {m: (c, p, d) for m, c, p, d in con.execute(traffic.OVERVIEW_LAST30D_SQL).fetchall()}
    assert got == want


def test_breakdown_matches_brute_force(spark, small_dir):
    import pandas as pd

    ev = pd.read_parquet(f"{small_dir}/analytics_events.parquet").drop_duplicates("id")
    sites = pd.read_parquet(f"{small_dir}/tracked_sites.parquet")
    ev = ev[ev.site_id.isin(sites[sites.is_active].site_id)]
    lo, hi = pd.Timestamp("2026-12-02", tz="UTC"), pd.Timestamp("2027-01-01", tz="UTC")
    ev = ev[(ev.occurred_at >= lo) & (ev.occurred_at < hi) & (ev.automation_score < 80) & (ev.source == "browser")]
    ev = ev.assign(label=ev.device.where(ev.device != "", "Unknown"))
    counts = ev.drop_duplicates(["label", "site_id", "session_id"]).groupby("label").size()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:8]
    got = [(r.label, r["count"]) for r in traffic.breakdown(spark, small_dir, "devices").orderBy("rank").collect()]
    assert got == [(k, int(v)) for k, v in want]


def test_cube_agrees_with_single_site_breakdown(spark, small_dir):
    cube = traffic.breakdown_cube(spark, small_dir).filter("site_id = 1 AND dimension = 'pages'")
    single = traffic.breakdown(spark, small_dir, "pages", site="flagship")
    assert sorted(map(tuple, cube.select("rank", "label", "count", "percentage").collect())) == \
        sorted(map(tuple, single.collect()))
