import hashlib
import hmac
from datetime import datetime, timedelta
from hitlake.operators.gateway import classify_replays
from hitlake.operators.sessions import throttle_flags

T0 = datetime(2026, 1, 1)


def brute_throttle(rows, window=60):
    out, last = {}, {}
    for site, session, t, i, path in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        prev = last.get((site, session))
        if prev and prev[0] == path and (t - prev[1]).total_seconds() < window:
            out[i] = False
        else:
            out[i] = True
            last[(site, session)] = (path, t)
    return out


def test_throttle_matches_greedy_reference(spark):
    import random

    rnd = random.Random(7)
    rows, i = [], 0
    for session in ("a", "b", "c"):
        t = T0
        for _ in range(200):
            i += 1
            t += timedelta(seconds=rnd.choice([0, 5, 30, 59, 60, 61, 90]))
            rows.append((1, session, t, i, rnd.choice(["/x", "/x", "/y"])))
    df = spark.createDataFrame(rows, "site_id long, session_id string, occurred_at timestamp, id long, path string")
    got = {r.id: r.kept for r in throttle_flags(df).collect()}
    assert got == brute_throttle(rows)


def test_replays_follow_chained_expiry(spark):
    rows = [(1, T0, "h1"), (2, T0 + timedelta(days=1), "h1"), (3, T0 + timedelta(days=2), "h2"),
            (4, T0 + timedelta(days=90), "h2"), (5, T0 + timedelta(days=91), "h2"),
            (6, T0 + timedelta(days=200), "h1")]
    df = spark.createDataFrame(
        [("actor", 1, "tool", "k" * 64, c, t, h) for c, t, h in rows],
        "actor_id string, client_id long, tool_name string, key_digest string, call_id long, "
        "created_at timestamp, input_hash string")
    got = {r.call_id: r.outcome for r in classify_replays(df).collect()}
    assert got == {1: "first", 2: "replayed", 3: "conflict", 4: "first", 5: "replayed", 6: "first"}


def test_throttle_on_stored_pageviews(spark, small_dir):
    import pandas as pd

    from hitlake.operators.sessions import pageview_throttle

    ev = pd.read_parquet(f"{small_dir}/analytics_events.parquet").drop_duplicates("id")
    ev = ev[(ev.event_type == "pageview") & (ev.source == "browser") & (ev.session_id != "")]
    rows = list(zip(ev.site_id, ev.session_id, ev.occurred_at, ev.id, ev.path))
    got = {r.id: r.kept for r in pageview_throttle(spark, small_dir).collect()}
    assert got == brute_throttle(rows)


def test_daily_visitor_hash_equals_python_hmac(spark, small_dir):
    import pandas as pd

    from hitlake.operators.ingest import daily_visitor_hash

    got = {r.request_id: r.visitor_hash for r in daily_visitor_hash(spark, small_dir).collect()}
    req = pd.read_parquet(f"{small_dir}/collector_requests.parquet").set_index("request_id")
    sites = pd.read_parquet(f"{small_dir}/tracked_sites.parquet")
    keys = dict(zip(sites.public_key, sites.public_key))
    checked = 0
    for rid, h in list(got.items())[:50]:
        r = req.loc[rid]
        ip = (r.cf_connecting_ip.strip() or r.x_forwarded_for.split(",")[0].strip() or r.remote_addr)
        import ipaddress
        try:
            ip = str(ipaddress.ip_address(ip))
        except ValueError:
            ip = "0.0.0.0"
        day = r.received_at.strftime("%Y-%m-%d")
        daily = hmac.new(b"test-hash-secret", day.encode(), hashlib.sha256).digest()
        msg = f"{keys[r.site_key]}|{ip}|{r.user_agent}".encode()
        assert h == hmac.new(daily, msg, hashlib.sha256).hexdigest()
        checked += 1
    assert checked > 0


def test_client_ip_and_actor_hashes_match_python(spark, small_dir):
    import ipaddress

    import pandas as pd

    from hitlake.operators.ingest import actor_idempotency_hash, client_ip_resolve

    req = pd.read_parquet(f"{small_dir}/collector_requests.parquet").set_index("request_id")

    def canonical(r):
        cand = r.cf_connecting_ip.strip() or r.x_forwarded_for.split(",")[0].strip() or r.remote_addr
        try:
            return str(ipaddress.ip_address(cand))
        except ValueError:
            return "0.0.0.0"

    ips = {r.request_id: r.client_ip for r in client_ip_resolve(spark, small_dir).collect()}
    assert ips == {rid: canonical(r) for rid, r in req.iterrows()}

    import json
    sites = pd.read_parquet(f"{small_dir}/tracked_sites.parquet")
    keys = dict(zip(sites.site_id, sites.server_event_key))
    for r in actor_idempotency_hash(spark, small_dir).collect():
        body = json.loads(req.loc[r.request_id].body)
        key = keys[r.site_id].encode()
        actor = body.get("actor_id") or ""
        assert r.actor_hash == ("" if actor == "" else hmac.new(key, actor.encode(), hashlib.sha256).hexdigest())
        assert r.idempotency_hash == hmac.new(key, f"event:{body['event_id']}".encode(), hashlib.sha256).hexdigest()
