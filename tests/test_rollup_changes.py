"""Stored rollups follow new, late and erased events without reading the rest again."""

from datetime import datetime
from decimal import Decimal

from hitlake.operators import retention

ACTOR, OTHER = "a" * 64, "b" * 64


def made_up_events():
    def event(i, occurred, received, **more):
        return dict(id=i, site_id=1 + i % 2, occurred_at=occurred, received_at=received, **more)

    old, new = datetime(2026, 11, 20), datetime(2026, 12, 10)
    return [event(1, datetime(2026, 11, 3, 23), old), event(2, datetime(2026, 11, 4), old, actor_hash=ACTOR),
            event(3, datetime(2026, 11, 4), old, event_type="custom", event_name="buy", metric_value=Decimal("2.5"), actor_hash=OTHER),
            event(4, datetime(2026, 10, 1), old, actor_hash=ACTOR), event(5, datetime(2026, 11, 4, 3), new),
            event(6, datetime(2026, 12, 9), new, actor_hash=ACTOR), event(7, datetime(2026, 12, 9), new, actor_hash=OTHER),
            event(7, datetime(2026, 12, 9), new, actor_hash=OTHER), event(8, datetime(2026, 12, 9), datetime(2027, 1, 5))]


def test_evidence_without_eligible_records(spark, tmp_path):
    schemas = {"oauth_clients": "revoked_at timestamp, expires_at timestamp", "gateway_requests": "requested_at timestamp",
               "agent_calls": "created_at timestamp"}
    rows = {"oauth_clients": [(None, None)], "gateway_requests": [(datetime(2026, 11, 1),)], "agent_calls": [(datetime(2026, 12, 31),)]}
    for name, schema in schemas.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.target: r.lag_seconds for r in retention.retention_evidence(spark, str(tmp_path)).collect()}
    assert got == {"oauth_clients": None, "gateway_requests": 31 * 86400, "agent_audit": None, "all": 31 * 86400}
