"""Streaming jobs over file-source streams of events or collector requests.

Every job keeps its progress in a checkpoint folder, so a stopped query
resumes where it stopped.  Sinks written from ``foreachBatch`` put each
micro-batch into its own ``batch_id=N`` partition and overwrite it on a
replay, which makes the output exactly-once; readers take the latest state
per key.  Late rows are accepted up to 7 days after occurrence (plus the
5-minute allowance for clocks running ahead).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitlake.operators import ingest
from hitlake.operators.sessions import SESSION_GAP_SECONDS
from hitlake.session import materialize, run_together
from hitlake.sources import tables

LATENESS = "7 days 10 minutes"


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _stored(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (all but ``before`` and later)."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema + ", batch_id int").limit(0)  # the limit tells Spark that there is nothing to join
    return df if before is None else df.filter(F.col("batch_id") < before)


def last_hour_counts(events: DataFrame) -> DataFrame:
    """Streaming per-minute distinct visitor counts (update mode)."""
    rows = (events.withWatermark("occurred_at", LATENESS)
            .filter((F.col("source") == "browser") & (F.col("automation_score") < tables.AUTOMATION_THRESHOLD)
                    & (F.col("visitor_hash") != ""))
            .withColumn("minute", F.date_trunc("MINUTE", "occurred_at"))
            .dropDuplicatesWithinWatermark(["site_id", "minute", "visitor_hash"]))
    counts = rows.groupBy("site_id", F.window("occurred_at", "1 minute")).agg(F.count(F.lit(1)).alias("visitors"))
    return counts.select("site_id", F.col("window.start").alias("minute"), "visitors")


def start_last_hour(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(sink, batch_id))
    writer = last_hour_counts(events).writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_last_hour(spark: SparkSession, sink: str) -> DataFrame:
    """Latest count per (site, minute) from the update log."""
    log = spark.read.parquet(sink)
    return log.groupBy("site_id", "minute").agg(
        F.max_by("visitors", "batch_id").cast("bigint").alias("visitors"))


def session_stream(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Closed visitor sessions (append mode): a session closes once the watermark passes its end.

    An open session holds the ids of its events, so copies that arrive later count once without state of their own. Copies
    of a closed session's events are older than the watermark.
    """
    rows = (events.withWatermark("occurred_at", LATENESS)
            .filter((F.col("source") == "browser") & (F.col("visitor_hash") != "")))
    pageview = F.coalesce(F.col("event_type") == "pageview", F.lit(False))
    grouped = rows.groupBy("site_id", "visitor_hash", F.session_window("occurred_at", f"{gap_seconds} seconds")
                           .alias("w")).agg(
        F.min("occurred_at").alias("session_start"), F.max("occurred_at").alias("session_end"),
        F.size(F.collect_set(F.when(pageview, F.col("id")))).cast("bigint").alias("pageviews"),
        F.size(F.collect_set(F.when(~pageview, F.col("id")))).cast("bigint").alias("others")) \
        .withColumn("events", F.col("pageviews") + F.col("others"))
    secs = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).cast("bigint")
    return grouped.select("site_id", "visitor_hash", "session_start", "session_end", "events", "pageviews",
                          secs.alias("duration_seconds"))


def start_sessions(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = session_stream(events).writeStream.outputMode("append").format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


DEDUP_SCHEMA = "id long, site_id long, idempotency_hash string, received_at timestamp, key_bucket int"
# Hash buckets of the stored dedup keys: each micro-batch checks only the buckets its keys fall in.
KEY_BUCKETS = 64


def _key_bucket() -> F.Column:
    return F.pmod(F.xxhash64("site_id", "idempotency_hash"), F.lit(KEY_BUCKETS)).cast("int")


def start_event_dedup(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each (site, idempotency hash) once across batches and restarts.

    Inside a micro-batch the first row per key (received_at, then id) wins;
    keys and ids already stored by earlier batches are removed with an anti
    join against the stored table, so a re-send days later never lands twice
    and no per-key streaming state has to be kept.  The stored table is
    partitioned by a hash bucket of the key, and the batch's buckets are
    pushed into its scan, so a batch reads only the buckets it can collide with.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "site_id", "idempotency_hash", "received_at").dropDuplicates(["id"]) \
            .withColumn("key_bucket", _key_bucket()).persist()
        keyed = rows.filter(F.col("idempotency_hash") != "")
        first = W.partitionBy("site_id", "idempotency_hash").orderBy("received_at", "id")
        keyed = keyed.withColumn("_r", F.row_number().over(first)).filter("_r = 1").drop("_r")
        buckets = [r.key_bucket for r in rows.select("key_bucket").distinct().collect()]
        stored = _stored(spark, sink, DEDUP_SCHEMA, batch_id).filter(F.col("key_bucket").isin(buckets))
        keyed = keyed.join(stored.filter(F.col("idempotency_hash") != "").select("key_bucket", "site_id",
                                                                                 "idempotency_hash"),
                           ["key_bucket", "site_id", "idempotency_hash"], "left_anti")
        kept = rows.filter(F.col("idempotency_hash") == "").unionByName(keyed)
        kept = kept.join(stored.select("key_bucket", "id"), ["key_bucket", "id"], "left_anti")
        kept.hint("rebalance", "key_bucket").write.mode("overwrite").partitionBy("key_bucket").parquet(_batch_path(sink, batch_id))
        rows.unpersist()

    writer = events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_event_dedup(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("id", "site_id", "idempotency_hash", "received_at")


INGEST_SCHEMA = ("request_id long, collector string, outcome string, reason string, site_id long, event_id string, "
                 "key_bucket int")


def start_collector_ingest(requests: DataFrame, sites: DataFrame, defs: DataFrame, goals: DataFrame, sink: str,
                           checkpoint: str, available_now: bool = True, secret: str = "test-hash-secret",
                           ip_ranges: DataFrame | None = None) -> StreamingQuery:
    """Judge every request of each micro-batch and store what it gives.

    Under ``sink`` each micro-batch replaces its own part of five tables, so
    a repeated one changes nothing: ``analytics_events``, ``crawler_events``,
    ``quarantine`` (late requests among them), ``collector_clocks`` and
    ``outcomes``. Server duplicates are also recognised against earlier
    batches: outcomes are partitioned by a hash bucket of the event id, so
    that check reads only the buckets of the batch's event ids.
    """
    spark = requests.sparkSession
    bucket = F.pmod(F.xxhash64("event_id"), F.lit(KEY_BUCKETS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        def store(rows: DataFrame, table: str, *partitions: str) -> None:
            rows = rows.hint("rebalance", *partitions) if partitions else rows
            rows.write.mode("overwrite").partitionBy(*partitions).parquet(_batch_path(f"{sink}/{table}", batch_id))

        batch = batch.persist()
        ids = batch.filter(F.col("collector") == "server").select(
            F.get_json_object("body", "$.event_id").alias("event_id")).filter(F.col("event_id").isNotNull())
        buckets = [r.b for r in ids.select(bucket.alias("b")).distinct().collect()]
        before = _stored(spark, f"{sink}/outcomes", INGEST_SCHEMA, batch_id).filter(
            F.col("key_bucket").isin(buckets) & (F.col("collector") == "server")
            & (F.col("outcome") == "accepted")).select("site_id", "event_id")
        server, browser, bot = judged = run_together(
            spark,
            lambda: materialize(ingest.judge_server(batch, sites, defs, goals, before), "stream-server"),
            lambda: materialize(ingest.judge_browser(batch, sites, defs, goals), "stream-browser"),
            lambda: materialize(ingest.judge_bot(batch, sites), "stream-bot"))
        batch.unpersist()

        def store_clocks() -> None:
            clocks = _stored(spark, f"{sink}/collector_clocks", ingest.CLOCK_SCHEMA).filter(F.col("batch_id") == batch_id - 1)
            calls = ingest.clock_calls(server).unionByName(ingest.clock_calls(bot))
            store(ingest.advance_clocks(calls, clocks.drop("batch_id")), "collector_clocks")

        def store_outcomes() -> None:
            outcomes = [rows.select("request_id", "collector", "outcome", "reason", "site_id",
                                    F.col("event_id") if rows is server else F.lit(None).cast("string").alias("event_id"))
                        for rows in judged]
            store(reduce(DataFrame.unionByName, outcomes).withColumn(
                "key_bucket", F.when(F.col("event_id").isNotNull(), bucket).otherwise(F.lit(-1))), "outcomes", "key_bucket")

        run_together(
            spark,
            lambda: store(ingest.browser_events(browser, sites, secret, ip_ranges).unionByName(
                ingest.server_events(server, sites)), "analytics_events"),
            lambda: store(ingest.crawler_hits(bot), "crawler_events"),
            lambda: store(reduce(DataFrame.unionByName, map(ingest.quarantined, judged)), "quarantine"),
            store_clocks, store_outcomes)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_collector_ingest(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/outcomes").select("request_id", "collector", "outcome", "reason")
