from datetime import datetime, timedelta

from hitlake.operators import automation
from tests.tables import write_tables

NOW = datetime(2027, 1, 1)


def test_explicit_and_churn_golden(spark, tmp_path):
    # made-up traffic: one webdriver pageview, and one visitor opening 20 one-page sessions
    rows = [dict(id=1, site_id=1, occurred_at=NOW - timedelta(minutes=50), session_id="bot-session",
                 visitor_hash="automated", automation_score=100, automation_reasons=["webdriver"])]
    rows += [dict(id=10 + i, site_id=1, occurred_at=NOW - timedelta(minutes=40 - i), session_id=f"churn-{i}",
                  visitor_hash="churner", path=f"/p{i % 3}") for i in range(20)]
    rows += [dict(id=100, site_id=1, occurred_at=NOW - timedelta(minutes=5), session_id="unknown-reason",
                  visitor_hash="flagged", automation_score=100, automation_reasons=["not_a_reason"])]
    base = write_tables(spark, tmp_path, rows)
    args = dict(now="2027-01-01T00:00:00Z", period="today")
    reasons = {r.reason: r.visitors for r in automation.automation_reasons(spark, base, **args).collect()}
    # twenty pageviews over nineteen minutes are churn, not a ten-minute burst
    assert reasons == {"webdriver": 1, "session_churn": 1}
    totals = automation.automation_totals(spark, base, **args).first()
    # the unknown-reason visitor is a suspect without a reason row
    assert (totals.visitors, totals.sessions, totals.pageviews) == (3, 22, 22)
    pages = automation.automation_pages(spark, base, **args).collect()
    assert [(r.path, r["count"]) for r in pages][:2] == [("/p0", 7), ("/p1", 7)]


ROWS = ("site_id long, visitor_hash string, session_id string, event_type string, occurred_at timestamp, automation_score int, "
        "automation_reasons array<string>")


def test_flags_of_incomplete_rows_come_once(spark):
    # made-up traffic: unlabelled, empty, missing and repeated reasons, a missing visitor, and many events that aren't pageviews
    at = NOW - timedelta(hours=1)
    rows = [(1, "unlabelled", "s", "pageview", at, 100, ["not_a_reason"]), (1, "empty", "s", "custom", at, 80, []),
            (1, "missing", "s", "custom", at, 90, None), (1, None, "s", "pageview", at, 100, ["webdriver", None, "webdriver"]),
            (1, "unscored", "s", "pageview", at, None, ["webdriver"]), (1, "low", "s", "pageview", at, 79, ["webdriver"])]
    rows += [(1, "busy", "s", "pageview", at, 100, ["high_request_volume"])] * 50
    rows += [(1, "feed", f"s{i}", "custom", at, 0, []) for i in range(60)]
    df = spark.createDataFrame(rows, ROWS)
    flags = sorted((r.visitor_hash or "-", r.reason) for r in automation.flagged_visitors(df).collect())
    assert flags == [("-", "webdriver"), ("busy", "high_request_volume"), ("busy", "rapid_navigation_burst"), ("empty", "webdriver")]
    suspects = sorted(r.visitor_hash or "-" for r in automation.suspect_visitors(df).collect())
    assert suspects == ["-", "busy", "empty", "missing", "unlabelled"]


def test_suspects_are_found_in_one_pass(spark):
    plan = automation.suspect_visitors(spark.createDataFrame([], ROWS))._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1
