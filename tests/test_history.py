"""Long-period reports over hot and archived events equal the live reports of the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from hitlake.operators import automation, crawlers, history, traffic
from hitlake.sources import tables

PERIOD = "last365d"


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _by_report(rows, site):
    out = {}
    for r in rows:
        if r.site_id == site:
            key = (r.label, r.secondary_label) if "secondary_label" in r else r.label
            assert key not in out.setdefault(r.report, {})
            out[r.report][key] = r.value
    return out


def test_reports_of_all_sites_and_of_one(spark, base):
    rows = history.shared_reports(spark, base, tables.analytics_events(spark, base), tables.crawler_events(spark, base)).collect()
    busiest = tables.crawler_events(spark, base).join(tables.active_sites(spark, base), "site_id").groupBy("site_id", "slug").count().orderBy(F.desc("count")).first()
    for site, slug in ((0, "all"), (busiest.site_id, busiest.slug)):
        got, ask = _by_report(rows, site), {"period": PERIOD, "site": slug}
        assert got["categories"] == {(r.category, ""): r["count"] for r in crawlers.bot_categories(spark, base, **ask).collect()}
        assert got["verification"] == {(r.verification, ""): r["count"] for r in crawlers.bot_verification(spark, base, **ask).collect()}
        assert got["providers"] == {(r.provider, ""): r["count"] for r in crawlers.bot_providers(spark, base, **ask).collect()}
        assert got["pages"] == {(r.path, "" if r.status_code is None else str(r.status_code)): r["count"] for r in crawlers.bot_pages(spark, base, **ask).collect()}
        assert got["automation"] == {(k, ""): v for k, v in automation.automation_totals(spark, base, **ask).first().asDict().items()}
    everyone = _by_report(rows, 0)
    assert everyone["overview"] == {(r.metric, ""): r.current for r in traffic.overview(spark, base, period=PERIOD).collect()}
    assert everyone["timeseries"] == {(r.bucket, ""): r.pageviews for r in traffic.timeseries(spark, base, period=PERIOD).collect()}
    assert {r.site_id for r in rows} == {0} | {r.site_id for r in tables.active_sites(spark, base).collect()}


def test_crawler_labels_that_are_fixed_or_ranked(spark):
    # made-up hits: unlisted and missing labels, more pages than the ranking holds, equal counts, and a scope without hits
    hits = [(1, "search", "p", "user_agent", f"/{i:02d}", 200) for i in range(12)] + [(1, "search", "p", "user_agent", "/11", None)] * 2
    hits += [(1, "unlisted", "q", "unlisted", "/11", 404)] * 30 + [(1, None, None, None, None, 10)]
    hits = spark.createDataFrame(hits, "scope long, category string, provider string, verification string, path string, status_code int")
    reports = history._crawler_reports(hits, spark.createDataFrame([(1,), (2,)], "scope long"), 4)
    rows = reports.collect()
    got = _by_report(rows, 1)
    fixed = {"categories": [c for c, _ in crawlers.CATEGORY_LABELS], "verification": crawlers.VERIFICATIONS}
    for report, labels in fixed.items():
        assert set(got[report]) == {(label, "") for label in labels}
        assert _by_report(rows, 2)[report] == {(label, ""): 0 for label in labels}
    assert got["verification"][("user_agent", "")] == 14 and set(_by_report(rows, 2)) == set(fixed)
    assert got["providers"] == {("q", ""): 30, ("p", ""): 14, (None, ""): 1}
    assert got["pages"] == {("/11", "404"): 30, ("/11", ""): 2, (None, "10"): 1, ("/00", "200"): 1}
    plan = reports._jdf.queryExecution()
    assert "WindowGroupLimit" in plan.executedPlan().toString()  # a hot page ranking drops low ranks before its shuffle
    assert plan.optimizedPlan().toString().count("LogicalRDD") <= 2  # hits and scopes are read once
