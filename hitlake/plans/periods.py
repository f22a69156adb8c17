"""Named report periods resolved into current and previous UTC windows.

A period is measured on the wall clock of the report timezone: ``lastNd``
keeps the local time of day N calendar days back, ``today`` starts at local
midnight, ``last24h`` is 24 wall-clock hours.  The previous window ends where
the current one starts and has the same wall-clock length.  Local times are
turned into instants by the zone's rules: an ambiguous time takes the earlier
offset, a skipped time moves forward by the gap (Python ``fold=0`` and Spark's
``to_utc_timestamp`` agree on this).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Named periods and their length in calendar days ('today' and 'last24h' are special).
PERIOD_DAYS = {"last7d": 7, "last30d": 30, "last90d": 90, "last180d": 180, "last365d": 365}
PERIODS = ["today", "last24h", "last7d", "last30d", "last90d", "last180d", "last365d"]

# Timezone of cross-site reports (site_id 0 = all sites).
ALL_SITES_TIMEZONE = "Europe/Istanbul"

DEFAULT_NOW = "2027-01-01T00:00:00Z"


def parse_now(now) -> datetime:
    """An aware UTC datetime from an ISO text (``Z`` allowed) or a datetime."""
    if isinstance(now, datetime):
        value = now
    else:
        value = datetime.fromisoformat(str(now).replace("Z", "+00:00"))
    if value.tzinfo is None:
        raise ValueError("now must carry a timezone")
    return value.astimezone(timezone.utc)


def utc_naive(value: datetime) -> datetime:
    """UTC instant as a naive datetime, the form Spark literals take under a UTC session."""
    return value.astimezone(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Window:
    period: str
    timezone: str
    start: datetime
    end: datetime
    previous_start: datetime
    previous_end: datetime


def _local_start(period: str, local_now: datetime) -> datetime:
    if period == "today":
        return local_now.replace(hour=0, minute=0, second=0, microsecond=0)
    if period == "last24h":
        return local_now - timedelta(hours=24)
    if period in PERIOD_DAYS:
        return local_now - timedelta(days=PERIOD_DAYS[period])
    raise ValueError(f"unknown period {period!r}")


def resolve(period: str, tz: str, now=DEFAULT_NOW) -> Window:
    """Resolve one period in one timezone (a scalar plan input, computed once)."""
    zone = ZoneInfo(tz)
    now_utc = parse_now(now)
    local_now = now_utc.astimezone(zone).replace(tzinfo=None)
    start_local = _local_start(period, local_now)
    prev_local = start_local - (local_now - start_local)

    def instant(naive_local: datetime) -> datetime:
        return utc_naive(naive_local.replace(tzinfo=zone, fold=0))

    start = instant(start_local)
    return Window(period, tz, start, utc_naive(now_utc), instant(prev_local), start)


def window_columns(period: str, tz: Column, now=DEFAULT_NOW) -> dict[str, Column]:
    """The same resolution as column expressions over a timezone column.

    Used where every site needs its own window (per-site reports); the
    wall clock is a shifted timestamp, so day and hour arithmetic on it is
    exact under the UTC session clock.
    """
    now_lit = F.lit(utc_naive(parse_now(now)))
    local_now = F.from_utc_timestamp(now_lit, tz)
    if period == "today":
        start_local = F.date_trunc("DAY", local_now)
    elif period == "last24h":
        start_local = local_now - F.expr("INTERVAL 24 HOURS")
    elif period in PERIOD_DAYS:
        start_local = local_now - F.make_dt_interval(F.lit(PERIOD_DAYS[period]))
    else:
        raise ValueError(f"unknown period {period!r}")
    prev_local = start_local - (local_now - start_local)
    start = F.to_utc_timestamp(start_local, tz)
    return {
        "start_at": start,
        "end_at": now_lit,
        "previous_start": F.to_utc_timestamp(prev_local, tz),
        "previous_end": start,
    }


def site_windows(sites: DataFrame, period: str, now=DEFAULT_NOW) -> DataFrame:
    """Per-site windows: (site_id, timezone, start_at, end_at, previous_start, previous_end)."""
    cols = window_columns(period, F.col("timezone"), now)
    return sites.select("site_id", "timezone", *[c.alias(n) for n, c in cols.items()])


def scan_bounds(period: str, now=DEFAULT_NOW, previous: bool = False) -> tuple[datetime, datetime]:
    """A literal UTC range that contains the period's window in every timezone.

    Offsets lie within -12..+14 hours, so two days of slack on each side is
    safe; it lets the Parquet scan prune before the exact per-site filter.
    """
    w = resolve(period, "UTC", now)
    lower = w.previous_start if previous else w.start
    return lower - timedelta(days=2 if not previous else 4), w.end + timedelta(days=2)


def period_bounds(spark, base: str, now=DEFAULT_NOW) -> DataFrame:
    """Every period's windows for every active site plus site_id 0 (all sites)."""
    from hitlake.sources import tables

    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    everyone = spark.range(1).select(F.lit(0).cast("bigint").alias("site_id"),
                                     F.lit(ALL_SITES_TIMEZONE).alias("timezone"))
    scope = sites.unionByName(everyone)
    parts = []
    for period in PERIODS:
        cols = window_columns(period, F.col("timezone"), now)
        parts.append(scope.select(
            "site_id", F.lit(period).alias("period"), "timezone",
            *[c.alias(n) for n, c in cols.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement of every period's windows at now = 2027-01-01T00:00:00Z.
PERIOD_BOUNDS_SQL = """
WITH scope AS (
  SELECT site_id, timezone FROM tracked_sites WHERE is_active
  UNION ALL SELECT 0, 'Europe/Istanbul'
), p(period, days) AS (
  VALUES ('today', NULL), ('last24h', NULL), ('last7d', 7), ('last30d', 30), ('last90d', 90), ('last180d', 180),
         ('last365d', 365)
), l AS (
  SELECT s.site_id, p.period, s.timezone, timezone(s.timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00') AS local_now,
         p.days
  FROM scope s CROSS JOIN p
), st AS (
  SELECT *, CASE WHEN period = 'today' THEN date_trunc('day', local_now)
                 WHEN period = 'last24h' THEN local_now - INTERVAL 24 HOUR
                 ELSE local_now - days * INTERVAL 1 DAY END AS start_local
  FROM l
)
SELECT site_id, period, timezone,
       timezone('UTC', timezone(timezone, start_local)) AS start_at,
       TIMESTAMP '2027-01-01 00:00:00' AS end_at,
       timezone('UTC', timezone(timezone, start_local - (local_now - start_local))) AS previous_start,
       timezone('UTC', timezone(timezone, start_local)) AS previous_end
FROM st
"""
