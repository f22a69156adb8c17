import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from hitlake.sources import hot_store, tables

SCHEMA = "site_id long, day date, event_count long"


def test_imported_events_need_few_folders(spark, tmp_path):
    at = F.lit("2026-03-01").cast("timestamp")
    events = spark.range(300).select("id", F.col("id").alias("site_id"), at.alias("occurred_at"))
    summary = hot_store.import_tables(lambda name: events, str(tmp_path))
    assert {tuple(r) for r in summary.collect()} == {("analytics_events", 300, 300), ("crawler_events", 300, 300), ("archive_manifests", 300, 1)}
    assert len(os.listdir(f"{tmp_path}/analytics_events/month=2026-03")) <= tables.SITE_GROUPS
