"""Import of the operational (relational) hot tables into the lake.

``jdbc_reader`` reads one table with parallel range partitions on its id
column (bounds come from a MIN/MAX query pushed to the database), so
executors pull disjoint id ranges concurrently.  ``import_tables`` writes
each table into the lake, events partitioned by UTC month and group of sites
and sorted by site and time, so later scans prune by both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.session import scratch_path
from hitlake.sources import tables

# Tables of the hot store, their id column and lake partitioning.
HOT_TABLES = {
    "analytics_events": ("id", True),
    "crawler_events": ("id", True),
    "archive_manifests": (None, False),
}


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64
                ) -> Callable[[str], DataFrame]:
    """A reader of hot tables over JDBC, split into ``num_partitions`` id ranges."""
    def read(name: str) -> DataFrame:
        id_col, _ = HOT_TABLES[name]
        if id_col is None:
            return spark.read.jdbc(url, name, properties=properties)
        bounds = spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {name}) b",
                                 properties=properties).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, name, properties=properties)
        return spark.read.jdbc(url, name, column=id_col, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                               properties=properties)
    return read


def parquet_reader(spark: SparkSession, base: str) -> Callable[[str], DataFrame]:
    """The same interface over stored Parquet copies of the hot tables."""
    return lambda name: tables.read(spark, base, name)


def import_tables(read: Callable[[str], DataFrame], lake_root: str) -> DataFrame:
    """Copy each hot table into the lake; returns (table, rows, partitions) per table, events by site and month.

    The summary is computed by Spark from the written copies (one aggregate
    per table), so it also proves the copy is readable.
    """
    summaries = []
    for name, (_, by_site) in HOT_TABLES.items():
        df = read(name)
        target = f"{lake_root}/{name}"
        if by_site:
            out = df.withColumn("month", F.date_format("occurred_at", "yyyy-MM"))
            tables.write_by_site_and_month(out, target, "occurred_at")
            back = df.sparkSession.read.parquet(target)
            summary = back.agg(F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("site_id", "month").alias("partitions"))
        else:
            df.write.mode("overwrite").option("compression", "zstd").parquet(target)
            back = df.sparkSession.read.parquet(target)
            summary = back.agg(F.count(F.lit(1)).alias("rows"), F.lit(1).cast("long").alias("partitions"))
        summaries.append(summary.select(F.lit(name).alias("table"), F.col("rows").cast("long"),
                                        F.col("partitions").cast("long")))
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out


def hot_table_import(spark: SparkSession, base: str) -> DataFrame:
    return import_tables(parquet_reader(spark, base), scratch_path(spark, "lake"))
