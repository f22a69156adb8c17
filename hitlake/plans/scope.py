"""Which sites a report covers and in which timezone its period is read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.plans import periods
from hitlake.sources import tables


class UnknownSite(ValueError):
    """The requested slug names no active site."""


@dataclass(frozen=True)
class Scope:
    site_id: int | None  # None = every active site
    timezone: str

    def restrict(self, spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
        """Keep rows of the scope's sites (a literal filter for one site, a semi join for all)."""
        if self.site_id is not None:
            return df.filter(F.col("site_id") == F.lit(self.site_id))
        active = tables.active_sites(spark, base).select("site_id")
        return df.join(active, "site_id", "left_semi")


def resolve_scope(spark: SparkSession, base: str, site: str = "all") -> Scope:
    """'all' = every active site in the cross-site timezone; else one active site by slug."""
    if site in (None, "", "all"):
        return Scope(None, periods.ALL_SITES_TIMEZONE)
    found = (tables.active_sites(spark, base).filter(F.col("slug") == F.lit(site))
             .select("site_id", "timezone").limit(2).collect())
    if len(found) != 1:
        raise UnknownSite(site)
    return Scope(int(found[0]["site_id"]), found[0]["timezone"])


def clamp_limit(limit: int, low: int = 1, high: int = 50) -> int:
    return max(low, min(high, int(limit)))
