"""hitlake: privacy-first multi-site web analytics as Spark jobs.

The package turns raw collector requests into pseudonymised event tables and
computes traffic, crawler, automation and product reports, daily rollups and
the archive / erasure / retention lifecycle around them, entirely with the
DataFrame, SQL and Structured Streaming APIs.

Layout:
    sources/    table readers (Parquet lake, JDBC hot store) and the canonical schemas
    functions/  column expressions (URLs, hosts, keyed hashes, labels, rounding)
    plans/      report periods and other small per-site plan inputs
    operators/  reports, rollups, archive lifecycle, retention, ingest
    streaming/  Structured Streaming twins of the ingest and live reports
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
