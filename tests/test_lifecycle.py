import pandas as pd

from hitlake.operators import  gateway


def brute_replays(calls):
    out, records = {}, {}
    for c in sorted(calls, key=lambda c: (c["created_at"], c["call_id"])):
        key = (c["actor_id"], c["client_id"], c["tool_name"], c["key_digest"])
        rec = records.get(key)
        if rec is None or rec[1] <= c["created_at"]:
            records[key] = (c["input_hash"], c["created_at"] + pd.Timedelta(days=90))
            out[c["call_id"]] = "first"
        else:
            out[c["call_id"]] = "replayed" if c["input_hash"] == rec[0] else "conflict"
    return out


def test_replay_classify_matches_brute_force(spark, small_dir):
    calls = pd.read_parquet(f"{small_dir}/agent_calls.parquet")
    calls = calls[calls.key_digest != ""].to_dict("records")
    got = {r.call_id: r.outcome for r in gateway.replay_classify(spark, small_dir).collect()}
    assert got == brute_replays(calls)
