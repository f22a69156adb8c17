from datetime import datetime

from pyspark.sql import functions as F

from hitlake.plans import periods


def test_lastnd_keeps_local_time_across_dst():
    w = periods.resolve("last7d", "America/New_York", "2025-03-12T12:00:00Z")
    # 08:00 local (EDT) seven calendar days back is 08:00 EST = 13:00 UTC
    assert w.start == datetime(2025, 3, 5, 13, 0)
    assert w.end == datetime(2025, 3, 12, 12, 0)
    assert w.previous_end == w.start


def test_today_starts_at_local_midnight():
    w = periods.resolve("today", "Europe/Istanbul", "2027-01-01T00:00:00Z")
    assert w.start == datetime(2026, 12, 31, 21, 0)
    assert w.previous_start == datetime(2026, 12, 31, 18, 0)


def test_column_form_matches_scalar_form(spark):
    zones = ["UTC", "Europe/Istanbul", "America/New_York", "Australia/Lord_Howe", "Asia/Kathmandu"]
    nows = ["2027-01-01T00:00:00Z", "2025-03-09T07:30:00Z", "2025-11-02T05:30:00Z"]
    sites = spark.createDataFrame([(i, z) for i, z in enumerate(zones)], "site_id long, timezone string")
    for now in nows:
        for period in periods.PERIODS:
            got = {r["timezone"]: r for r in periods.site_windows(sites, period, now).collect()}
            for z in zones:
                w = periods.resolve(period, z, now)
                r = got[z]
                assert (r["start_at"], r["end_at"], r["previous_start"], r["previous_end"]) == (
                    w.start, w.end, w.previous_start, w.previous_end), (now, period, z)


def test_period_bounds_covers_every_active_site(spark, small_dir):
    out = periods.period_bounds(spark, small_dir)
    sites = spark.read.parquet(f"{small_dir}/tracked_sites.parquet").filter("is_active").count()
    assert out.count() == (sites + 1) * len(periods.PERIODS)
    # at local midnight "today" is empty (start == end); it is never reversed
    assert out.filter(F.col("start_at") > F.col("end_at")).count() == 0
