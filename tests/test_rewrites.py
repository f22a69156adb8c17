"""Jobs that rewrite tables leave exactly the rows they should."""

from pyspark.sql import functions as F

from hitlake.operators import materialize, retention
from hitlake.sources import tables


def test_retention_sweep_keeps_only_remaining_rows(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    summary = {r.target: r for r in retention.retention_sweep(spark, small_dir, out_root=out).collect()}
    for target in retention.TARGETS:
        kept = spark.read.parquet(f"{out}/{target.table}").count()
        assert kept == summary[target.name].remaining_rows


def test_report_cache_reuses_only_matching_generations(spark, small_dir, tmp_path):
    first = materialize.refresh_cache(spark, small_dir, str(tmp_path / "c1"), "2027-01-01T00:00:00Z")
    assert first.filter("reused").count() == 0
    # a previous cache whose rows for site 1 carry a stale generation
    prev = first.withColumn("generation_hash", F.when(F.col("site_id") == 1, F.lit("stale"))
                            .otherwise(F.col("generation_hash")))
    second = materialize.refresh_cache(spark, small_dir, str(tmp_path / "c2"), "2027-01-01T00:10:00Z", prev)
    reused = second.filter("reused")
    assert reused.filter("site_id = 1").count() == 0
    assert reused.count() == first.filter("site_id <> 1").count()
    assert second.count() == first.count()
