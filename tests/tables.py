"""Writers of small literal tables for tests (made-up sites and events)."""

from pyspark.sql import functions as F

from hitlake.sources.tables import EVENT_COLUMNS

EVENT_DEFAULTS = dict(event_type="pageview", event_name="", source="browser", visitor_hash="", session_id="",
                      actor_hash="", idempotency_hash="", metric_value=None, metric_unit="", path="/",
                      referrer_domain="", referrer_path="", utm_source="", utm_medium="", utm_campaign="",
                      utm_term="", utm_content="", country_code="", country_name="", region_code="",
                      region_name="", city_name="", device="", browser="", operating_system="", language="",
                      client_timezone="", viewport_width=0, viewport_height=0, screen_width=0, screen_height=0,
                      automation_score=0, automation_reasons=[], properties="{}")

EVENT_SCHEMA = ("id long, site_id long, event_type string, event_name string, source string, occurred_at timestamp, "
                "received_at timestamp, visitor_hash string, session_id string, actor_hash string, "
                "idempotency_hash string, metric_value decimal(20,6), metric_unit string, path string, "
                "referrer_domain string, referrer_path string, utm_source string, utm_medium string, "
                "utm_campaign string, utm_term string, utm_content string, country_code string, "
                "country_name string, region_code string, region_name string, city_name string, device string, "
                "browser string, operating_system string, language string, client_timezone string, "
                "viewport_width int, viewport_height int, screen_width int, screen_height int, "
                "automation_score smallint, automation_reasons array<string>, properties string")


def write_tables(spark, folder, events, sites=None):
    base = str(folder)
    rows = []
    for e in events:
        full = dict(EVENT_DEFAULTS, **e)
        full.setdefault("received_at", full["occurred_at"])
        rows.append(tuple(full[c] for c in EVENT_COLUMNS))
    spark.createDataFrame(rows, EVENT_SCHEMA).write.mode("overwrite").parquet(f"{base}/analytics_events.parquet")
    sites = sites or [(1, "site-1", "Europe/Istanbul", True), (2, "site-2", "UTC", True)]
    spark.createDataFrame(sites, "site_id long, slug string, timezone string, is_active boolean") \
        .withColumn("owner_id", F.lit(None).cast("long")) \
        .write.mode("overwrite").parquet(f"{base}/tracked_sites.parquet")
    return base
