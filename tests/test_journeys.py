from collections import Counter, defaultdict
from datetime import datetime, timedelta
from ipaddress import ip_address

import numpy as np

from hitlake.operators import journeys

NOW = datetime(2026, 6, 1)


def lake(spark, folder, events):
    """Tables made up for the test: one active site in UTC."""
    sites = [(1, "s", "s", "UTC", True)]
    spark.createDataFrame(sites, "site_id long, name string, slug string, timezone string, is_active boolean").write.parquet(f"{folder}/tracked_sites.parquet")
    schema = ("id long, site_id long, source string, event_type string, event_name string, occurred_at timestamp, session_id string,"
              "utm_campaign string, path string, actor_hash string, automation_score int")
    spark.createDataFrame(events, schema).write.parquet(f"{folder}/analytics_events.parquet")
    spark.createDataFrame([(1, "buy"), (1, "never")], "site_id long, event_name string").write.parquet(f"{folder}/metric_definitions.parquet")


def test_moves_and_conversions_match_a_plain_replay(spark, tmp_path):
    rng = np.random.default_rng(4)
    events = []
    for i in range(400):
        custom = rng.random() < 0.2
        events.append((i, 1, "browser", "custom" if custom else "pageview", "buy" if custom else "", NOW - timedelta(days=2, minutes=int(rng.integers(0, 90))),
                       f"s{rng.integers(0, 40)}", str(rng.choice(["", "", "a", "A"])), str(rng.choice(["/", "/x", "/y"])), "", 0))
    lake(spark, tmp_path, events + events[:30])
    sessions = defaultdict(list)
    for e in sorted(events, key=lambda e: (e[5], e[0])):
        sessions[e[6]].append(e)
    moves, campaigns, bought = Counter(), Counter(), Counter()
    for rows in sessions.values():
        campaign = next((e[7] for e in rows if e[7]), "")
        campaigns[campaign] += 1
        bought[campaign] += any(e[3] == "custom" for e in rows)
        pages = [e[8] for e in rows if e[3] == "pageview"]
        stays = [p for k, p in enumerate(pages) if k == 0 or pages[k - 1] != p]
        if stays:
            moves.update(zip(["(entry)", *stays], [*stays, "(exit)"]))
    got = journeys.page_flow(spark, str(tmp_path), now="2026-06-01T00:00:00Z").collect()
    assert {(r.from_path, r.to_path): r.moves for r in got} == dict(moves)
    got = journeys.campaign_conversions(spark, str(tmp_path), now="2026-06-01T00:00:00Z").collect()
    assert {(r.campaign, r.event_name): (r.sessions, r.converted_sessions) for r in got} == {
        (c, name): (n, bought[c] if name == "buy" else 0) for c, n in campaigns.items() for name in ("buy", "never")}


def test_pages_that_crawlers_miss(spark, tmp_path):
    view = lambda i, path: (i, 1, "browser", "pageview", "", NOW - timedelta(days=1), "s", "", path, "", 0)
    lake(spark, tmp_path, [view(1, "/a"), view(1, "/a"), view(2, "/a"), view(3, "/b"), view(4, "/c")])
    hits = [(1, 1, "/a", NOW - timedelta(days=900), 200), (2, 1, "/a", NOW - timedelta(days=3), None), (3, 1, "/b", NOW - timedelta(days=5), 200),
            (4, 1, "/b", NOW - timedelta(days=5), 404), (4, 1, "/b", NOW - timedelta(days=5), 404), (5, 1, "/c", NOW + timedelta(days=1), 200)]
    spark.createDataFrame(hits, "id long, site_id long, path string, occurred_at timestamp, status_code int").write.parquet(f"{tmp_path}/crawler_events.parquet")
    got = {r.path: (r.pageviews, r.crawler_hits, r.last_status_code, r.state) for r in journeys.crawl_gaps(spark, str(tmp_path), now="2026-06-01T00:00:00Z").collect()}
    assert got == {"/a": (2, 2, 200, "reachable"), "/b": (1, 2, 404, "failing"), "/c": (1, 0, None, "never_crawled")}
