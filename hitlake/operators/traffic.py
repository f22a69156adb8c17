"""Traffic reports: overview, sites overview, time series and breakdowns.

Rows of every traffic report: analytics events of active sites (or one site),
automation score below 80, inside the period window, each stored id once.
Sessions are (site_id, session_id) pairs so equal client ids on two sites stay
apart; visitors are (site_id, visitor_hash) pairs with a non-empty hash.

Distinct counts are computed as two-level aggregations (first by the pair,
then by the report key), so hot keys such as the empty session collapse in
the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window as W
from pyspark.sql import functions as F

from hitlake.functions.labels import DIMENSIONS, breakdown_spec
from hitlake.functions.numbers import delta_pct, share
from hitlake.plans import periods
from hitlake.plans.scope import clamp_limit, resolve_scope
from hitlake.sources import tables

METRICS = ["visitors", "sessions", "pageviews", "bounce_rate", "avg_session_duration"]
OVERVIEW_COLUMNS = ["id", "site_id", "event_type", "occurred_at", "visitor_hash", "session_id"]

TRAFFIC_COLUMNS = ["id", "site_id", "event_type", "event_name", "source", "occurred_at",
                   "visitor_hash", "session_id", "path", "referrer_domain", "utm_campaign",
                   "country_name", "region_name", "city_name", "device", "browser",
                   "operating_system"]


def scoped_rows(spark: SparkSession, base: str, scope, lower, upper, columns=TRAFFIC_COLUMNS,
                where=None) -> DataFrame:
    """Visible events of the scope in [lower, upper) (and ``where``), one row per id."""
    ev = tables.analytics_events(spark, base)
    ev = tables.visible(ev.filter(tables.in_range("occurred_at", lower, upper)))
    if where is not None:
        ev = ev.filter(where)
    ev = scope.restrict(spark, base, ev).select(*columns)
    return tables.once_per_id(ev)


def per_site_window_rows(spark: SparkSession, base: str, period: str, now, previous=False,
                         columns=TRAFFIC_COLUMNS, events: DataFrame | None = None) -> DataFrame:
    """Visible events (the stored ones, or ``events``) of every active site inside that site's own window.

    Adds ``is_current`` (and keeps previous-window rows when ``previous``).
    The literal scan range prunes the Parquet scan; the exact per-site bounds
    come from a broadcast of the (site-sized) window table.
    """
    lower, upper = periods.scan_bounds(period, now, previous)
    sites = tables.active_sites(spark, base).select("site_id", "timezone")
    wins = periods.site_windows(sites, period, now).drop("timezone")
    ev = tables.analytics_events(spark, base) if events is None else events
    ev = tables.visible(ev.filter(tables.in_range("occurred_at", lower, upper))).select(*columns)
    ev = ev.join(wins, "site_id")
    low = F.col("previous_start") if previous else F.col("start_at")
    ev = ev.filter((F.col("occurred_at") >= low) & (F.col("occurred_at") < F.col("end_at")))
    ev = ev.withColumn("is_current", F.col("occurred_at") >= F.col("start_at"))
    return tables.once_per_id(ev.drop("start_at", "end_at", "previous_start", "previous_end"))


def _traffic_aggregates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: visitors, sessions, pageviews, bounces and summed session micros.

    One pre-aggregate per (keys, site, session, visitor) feeds both the
    session level and the visitor level, so the table is scanned and
    shuffled once and the pre-aggregate's exchange is reused by both.
    """
    pv = (F.col("event_type") == "pageview").cast("long")
    pair = keys + ([] if "site_id" in keys else ["site_id"])
    sv = rows.groupBy(*pair, "session_id", "visitor_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum(pv).alias("pv"),
        F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
    sess = sv.groupBy(*pair, "session_id").agg(
        F.sum("n").alias("n"), F.sum("pv").alias("pv"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    s = sess.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pv").alias("pageviews"),
        F.sum(((F.col("n") == 1) & (F.col("pv") == 1)).cast("long")).alias("bounces"),
        F.sum(F.greatest(F.unix_micros("last_at") - F.unix_micros("first_at"), F.lit(0))).alias("micros"))
    # the empty hash is counted out after the distinct, not filtered before it: a filter would be
    # pushed into this branch's scan and stop both branches from sharing the pre-aggregate
    vis = (sv.select(*pair, "visitor_hash").distinct()
           .groupBy(*keys).agg(F.count(F.when(F.col("visitor_hash") != "", 1)).alias("visitors")))
    return s.join(vis, keys, "full_outer")


def _metric_values(df: DataFrame) -> DataFrame:
    """Rounded headline metrics from the aggregates (0 without sessions)."""
    sessions = F.coalesce(F.col("sessions"), F.lit(0))
    return df.select(
        *[c for c in df.columns if c not in ("sessions", "pageviews", "bounces", "micros", "visitors")],
        F.coalesce(F.col("visitors"), F.lit(0)).cast("double").alias("visitors"),
        sessions.cast("double").alias("sessions"),
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("double").alias("pageviews"),
        F.when(sessions == 0, F.lit(0.0)).otherwise(
            F.bround(F.col("bounces").cast("double") * 100.0 / sessions, 1)).alias("bounce_rate"),
        F.when(sessions == 0, F.lit(0.0)).otherwise(
            F.bround(F.col("micros").cast("double") / 1e6 / sessions, 0)).alias("avg_session_duration"),
    )


def _compare(values: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, metric, current, previous, delta_pct) from per-window metric rows."""
    wide = values.groupBy(*keys).agg(*[
        F.max(F.when(F.col("is_current"), F.col(m))).alias(f"{m}__cur") for m in METRICS
    ], *[F.max(F.when(~F.col("is_current"), F.col(m))).alias(f"{m}__prev") for m in METRICS])
    stacked = wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 F.coalesce(F.col(f"{m}__cur"), F.lit(0.0)).alias("current"),
                 F.coalesce(F.col(f"{m}__prev"), F.lit(0.0)).alias("previous"))
        for m in METRICS])).alias("m"))
    return stacked.select(*keys, "m.metric", "m.current", "m.previous",
                          delta_pct(F.col("m.current"), F.col("m.previous")).alias("delta_pct"))


def overview(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
             site: str = "all") -> DataFrame:
    """Headline traffic of a site or all sites, current vs previous equal window."""
    scope = resolve_scope(spark, base, site)
    w = periods.resolve(period, scope.timezone, now)
    rows = scoped_rows(spark, base, scope, w.previous_start, w.end, OVERVIEW_COLUMNS,
                       where=F.col("source") == "browser")
    rows = rows.withColumn("is_current", F.col("occurred_at") >= F.lit(w.start))
    both = spark.createDataFrame([(True,), (False,)], "is_current boolean")
    values = _metric_values(both.join(_traffic_aggregates(rows, ["is_current"]), "is_current", "left"))
    return _compare(values, [])


def sites_overview(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                   owner: int | None = None) -> DataFrame:
    """The overview metrics per visible site, one cross-site window, zero-filled."""
    w = periods.resolve(period, periods.ALL_SITES_TIMEZONE, now)
    sites = tables.active_sites(spark, base)
    if owner is not None:
        sites = sites.filter(F.col("owner_id") == F.lit(owner))
    sites = sites.select("site_id", "slug")
    ev = tables.analytics_events(spark, base)
    ev = tables.visible(ev.filter(tables.in_range("occurred_at", w.previous_start, w.end)))
    ev = ev.filter(F.col("source") == "browser").join(sites.select("site_id"), "site_id", "left_semi")
    rows = tables.once_per_id(ev.select(*OVERVIEW_COLUMNS)).withColumn(
        "is_current", F.col("occurred_at") >= F.lit(w.start))
    agg = _traffic_aggregates(rows, ["is_current", "site_id"])
    both = spark.createDataFrame([(True,), (False,)], "is_current boolean")
    grid = sites.crossJoin(F.broadcast(both))  # sites x 2 windows, both small
    values = _metric_values(grid.join(agg, ["is_current", "site_id"], "left"))
    return _compare(values, ["site_id", "slug"]).select(
        "site_id", "slug", "metric", "current", "previous", "delta_pct")


def timeseries(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
               site: str = "all", granularity: str = "auto") -> DataFrame:
    """Visitors, sessions and pageviews per local hour or day (no gap filling)."""
    scope = resolve_scope(spark, base, site)
    w = periods.resolve(period, scope.timezone, now)
    if granularity == "auto":
        granularity = "hourly" if period in ("today", "last24h") else "daily"
    unit = {"hourly": "HOUR", "daily": "DAY"}[granularity]
    rows = scoped_rows(spark, base, scope, w.start, w.end, OVERVIEW_COLUMNS, where=F.col("source") == "browser")
    local = F.from_utc_timestamp(F.col("occurred_at"), F.lit(scope.timezone))
    rows = rows.withColumn("bucket", F.date_format(F.date_trunc(unit, local), "yyyy-MM-dd HH:mm:ss"))
    return _traffic_aggregates(rows, ["bucket"]).select(
        "bucket",
        F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("bigint").alias("pageviews"))


def dimension_entries(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """One entry per (row, applicable dimension): dimension, label and counting key.

    The counting key is the session for session-counted dimensions and NULL
    for row-counted ones.
    """
    entries = []
    for d in dimensions:
        label, cond, by_session = breakdown_spec(d)
        key = F.col("session_id") if by_session else F.lit(None).cast("string")
        entries.append(F.when(cond, F.struct(F.lit(d).alias("dimension"), label.alias("label"),
                                             F.lit(by_session).alias("by_session"), key.alias("skey"))))
    return rows.select("site_id", F.explode(F.array_compact(F.array(*entries))).alias("e")).select(
        "site_id", "e.*")


def ranked_counts(entries: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Count per (keys, dimension, label), keep the top ``limit`` per (keys, dimension).

    count = distinct (site, session) for session dimensions, rows otherwise.
    Order: count descending, label ascending (binary).
    """
    first = (entries.groupBy(*keys, "dimension", "label", "by_session", "site_id", "skey")
             .agg(F.count(F.lit(1)).alias("n")))
    counted = first.groupBy(*keys, "dimension", "label").agg(
        F.when(F.first("by_session"), F.count(F.lit(1))).otherwise(F.sum("n")).cast("bigint").alias("count"))
    order = W.partitionBy(*keys, "dimension").orderBy(F.desc("count"), F.asc("label"))
    top = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    total = F.sum("count").over(W.partitionBy(*keys, "dimension"))
    return top.withColumn("percentage", share(F.col("count"), total)).withColumn(
        "rank", F.col("rank").cast("int"))


def breakdown(spark: SparkSession, base: str, dimension: str, now=periods.DEFAULT_NOW,
              period: str = "last30d", site: str = "all", limit: int = 8) -> DataFrame:
    """Top labels of one dimension with shares of the returned rows."""
    limit = clamp_limit(limit)
    scope = resolve_scope(spark, base, site)
    w = periods.resolve(period, scope.timezone, now)
    label, applies, by_session = breakdown_spec(dimension)
    key = F.col("session_id") if by_session else F.lit(None).cast("string")
    columns = ["id", "site_id", F.lit(dimension).alias("dimension"), label.alias("label"), F.lit(by_session).alias("by_session"),
               key.alias("skey")]  # all that is shuffled when copies are removed
    rows = scoped_rows(spark, base, scope, w.start, w.end, columns, where=applies)
    out = ranked_counts(rows.withColumn("all", F.lit(0)), ["all"], limit)
    return out.select("rank", "label", "count", "percentage")


def breakdown_cube(spark: SparkSession, base: str, now=periods.DEFAULT_NOW, period: str = "last30d",
                   limit: int = 8) -> DataFrame:
    """All ten rankings for every active site in one scan, each site in its own window."""
    limit = clamp_limit(limit)
    rows = per_site_window_rows(spark, base, period, now)
    out = ranked_counts(dimension_entries(rows, DIMENSIONS).withColumn("sid", F.col("site_id")),
                        ["sid"], limit)
    return out.select(F.col("sid").alias("site_id"), "dimension", "rank", "label", "count", "percentage")


def breakdown_query(dimension: str):
    """A (spark, base) -> DataFrame callable for one dimension with default parameters."""
    def run(spark: SparkSession, base: str) -> DataFrame:
        return breakdown(spark, base, dimension)
    run.__name__ = f"breakdown_{dimension}"
    return run


# DuckDB statement of the all-sites overview for period last30d at
# now = 2027-01-01T00:00:00Z (Europe/Istanbul has no DST, so the windows are
# [2026-12-02 00:00, 2027-01-01 00:00) and [2026-11-02 00:00, 2026-12-02 00:00) UTC).
OVERVIEW_LAST30D_SQL = """
WITH rows AS (
  SELECT DISTINCT e.id, e.site_id, e.event_type, e.session_id, e.visitor_hash, e.occurred_at,
         e.occurred_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AS is_current
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.source = 'browser' AND e.automation_score < 80
    AND e.occurred_at >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), sess AS (
  SELECT is_current, site_id, session_id, count(*) AS n, sum((event_type = 'pageview')::INT) AS pv,
         epoch_us(max(occurred_at)) - epoch_us(min(occurred_at)) AS us
  FROM rows GROUP BY ALL
), w AS (
  SELECT b AS is_current,
         (SELECT count(DISTINCT (site_id, visitor_hash)) FROM rows r WHERE r.is_current = b AND visitor_hash <> '') AS visitors,
         (SELECT count(*) FROM sess s WHERE s.is_current = b) AS sessions,
         (SELECT coalesce(sum(pv), 0) FROM sess s WHERE s.is_current = b) AS pageviews,
         (SELECT coalesce(sum((n = 1 AND pv = 1)::INT), 0) FROM sess s WHERE s.is_current = b) AS bounces,
         (SELECT coalesce(sum(us), 0) FROM sess s WHERE s.is_current = b) AS us
  FROM (VALUES (true), (false)) t(b)
), m AS (
  SELECT is_current, visitors::DOUBLE AS visitors, sessions::DOUBLE AS sessions, pageviews::DOUBLE AS pageviews,
         CASE WHEN sessions = 0 THEN 0.0 ELSE round_even(bounces * 100.0 / sessions, 1) END AS bounce_rate,
         CASE WHEN sessions = 0 THEN 0.0 ELSE round_even(us / 1e6 / sessions, 0) END AS avg_session_duration
  FROM w
), u AS (
  UNPIVOT m ON visitors, sessions, pageviews, bounce_rate, avg_session_duration INTO NAME metric VALUE v
)
SELECT c.metric, c.v AS current, p.v AS previous,
       CASE WHEN p.v = 0 THEN CASE WHEN c.v = 0 THEN 0.0 END
            ELSE round_even((c.v - p.v) * 100.0 / p.v, 1) END AS delta_pct
FROM u c JOIN u p ON c.metric = p.metric AND c.is_current AND NOT p.is_current
"""


# DuckDB statements of the ten all-sites breakdowns for period last30d at
# now = 2027-01-01T00:00:00Z (window [2026-12-02 00:00, 2027-01-01 00:00) UTC), limit 8.
_WINDOW_SQL = ("e.occurred_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' "
               "AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'")


def _breakdown_sql(label: str, where: str, by_session: bool) -> str:
    count = "count(DISTINCT (site_id, session_id))" if by_session else "count(*)"
    return f"""
WITH rows AS (
  SELECT DISTINCT e.id, e.site_id, e.session_id, {label} AS label
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.automation_score < 80 AND {_WINDOW_SQL} AND {where}
), counted AS (SELECT label, {count} AS count FROM rows GROUP BY label),
top AS (SELECT label, count, row_number() OVER (ORDER BY count DESC, label) AS rank FROM counted)
SELECT rank::INTEGER AS rank, label, count::BIGINT AS count,
       round_even(count * 100.0 / sum(count) OVER (), 1) AS percentage
FROM top WHERE rank <= 8
"""


BREAKDOWN_PAGES_SQL = _breakdown_sql("CASE WHEN e.path = '' THEN 'Unknown' ELSE e.path END",
                                     "e.event_type = 'pageview'", False)
BREAKDOWN_REFERRERS_SQL = _breakdown_sql(
    "CASE WHEN e.referrer_domain = '' THEN 'Direct' ELSE e.referrer_domain END", "e.event_type = 'pageview'", False)
BREAKDOWN_COUNTRIES_SQL = _breakdown_sql(
    "CASE WHEN e.country_name = '' THEN 'Unknown' ELSE e.country_name END", "e.source = 'browser'", True)
BREAKDOWN_REGIONS_SQL = _breakdown_sql(
    "CASE WHEN e.region_name = '' THEN 'Unknown' WHEN e.country_name = '' THEN e.region_name "
    "ELSE e.region_name || ', ' || e.country_name END", "e.source = 'browser'", True)
BREAKDOWN_CITIES_SQL = _breakdown_sql(
    "CASE WHEN e.city_name = '' THEN 'Unknown' ELSE e.city_name || "
    "CASE WHEN e.region_name = '' OR e.region_name = e.city_name THEN '' ELSE ', ' || e.region_name END || "
    "CASE WHEN e.country_name = '' THEN '' ELSE ', ' || e.country_name END END", "e.source = 'browser'", True)
BREAKDOWN_DEVICES_SQL = _breakdown_sql(
    "CASE WHEN e.device = '' THEN 'Unknown' ELSE e.device END", "e.source = 'browser'", True)
BREAKDOWN_BROWSERS_SQL = _breakdown_sql(
    "CASE WHEN e.browser = '' THEN 'Unknown' ELSE e.browser END", "e.source = 'browser'", True)
BREAKDOWN_OS_SQL = _breakdown_sql(
    "CASE WHEN e.operating_system = '' THEN 'Unknown' ELSE e.operating_system END", "e.source = 'browser'", True)
BREAKDOWN_CAMPAIGNS_SQL = _breakdown_sql("e.utm_campaign", "e.source = 'browser' AND e.utm_campaign <> ''", True)
BREAKDOWN_EVENTS_SQL = _breakdown_sql("e.event_name", "e.event_type = 'custom' AND e.event_name <> ''", False)

# DuckDB statement of the daily all-sites time series (last30d, Europe/Istanbul local days).
TIMESERIES_LAST30D_SQL = f"""
WITH rows AS (
  SELECT DISTINCT e.id, e.site_id, e.session_id, e.visitor_hash, e.event_type,
         strftime(date_trunc('day', timezone('Europe/Istanbul', e.occurred_at)), '%Y-%m-%d %H:%M:%S') AS bucket
  FROM analytics_events e JOIN tracked_sites s ON s.site_id = e.site_id AND s.is_active
  WHERE e.automation_score < 80 AND e.source = 'browser' AND {_WINDOW_SQL}
)
SELECT bucket,
       count(DISTINCT CASE WHEN visitor_hash <> '' THEN (site_id, visitor_hash) END)::BIGINT AS visitors,
       count(DISTINCT (site_id, session_id))::BIGINT AS sessions,
       count(*) FILTER (WHERE event_type = 'pageview')::BIGINT AS pageviews
FROM rows GROUP BY bucket
"""

# DuckDB statement of the per-site overview (last30d, one Europe/Istanbul window for all sites).
SITES_OVERVIEW_LAST30D_SQL = """
WITH sites AS (SELECT site_id, slug FROM tracked_sites WHERE is_active),
rows AS (
  SELECT DISTINCT e.id, e.site_id, e.event_type, e.session_id, e.visitor_hash, e.occurred_at,
         e.occurred_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AS is_current
  FROM analytics_events e JOIN sites s ON s.site_id = e.site_id
  WHERE e.source = 'browser' AND e.automation_score < 80
    AND e.occurred_at >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), sess AS (
  SELECT is_current, site_id, session_id, count(*) AS n, sum((event_type = 'pageview')::INT) AS pv,
         epoch_us(max(occurred_at)) - epoch_us(min(occurred_at)) AS us
  FROM rows GROUP BY ALL
), agg AS (
  SELECT is_current, site_id, count(*) AS sessions, sum(pv) AS pageviews, sum((n = 1 AND pv = 1)::INT) AS bounces,
         sum(us) AS us
  FROM sess GROUP BY ALL
), vis AS (
  SELECT is_current, site_id, count(DISTINCT visitor_hash) AS visitors FROM rows WHERE visitor_hash <> ''
  GROUP BY ALL
), grid AS (
  SELECT s.site_id, s.slug, w.b AS is_current FROM sites s CROSS JOIN (VALUES (true), (false)) w(b)
), m AS (
  SELECT g.site_id, g.slug, g.is_current,
         coalesce(v.visitors, 0)::DOUBLE AS visitors, coalesce(a.sessions, 0)::DOUBLE AS sessions,
         coalesce(a.pageviews, 0)::DOUBLE AS pageviews,
         CASE WHEN coalesce(a.sessions, 0) = 0 THEN 0.0 ELSE round_even(a.bounces * 100.0 / a.sessions, 1) END
           AS bounce_rate,
         CASE WHEN coalesce(a.sessions, 0) = 0 THEN 0.0 ELSE round_even(a.us / 1e6 / a.sessions, 0) END
           AS avg_session_duration
  FROM grid g LEFT JOIN agg a USING (site_id, is_current) LEFT JOIN vis v USING (site_id, is_current)
), u AS (
  UNPIVOT m ON visitors, sessions, pageviews, bounce_rate, avg_session_duration INTO NAME metric VALUE v
)
SELECT c.site_id, c.slug, c.metric, c.v AS current, p.v AS previous,
       CASE WHEN p.v = 0 THEN CASE WHEN c.v = 0 THEN 0.0 END
            ELSE round_even((c.v - p.v) * 100.0 / p.v, 1) END AS delta_pct
FROM u c JOIN u p ON c.site_id = p.site_id AND c.metric = p.metric AND c.is_current AND NOT p.is_current
"""

# DuckDB statement of the breakdown cube: every active site in its own timezone's last30d window at
# now = 2027-01-01T00:00:00Z, all ten dimensions, limit 8.
BREAKDOWN_CUBE_LAST30D_SQL = """
WITH win AS (
  SELECT site_id, timezone(timezone, timezone(timezone, TIMESTAMPTZ '2027-01-01 00:00:00+00') - INTERVAL 30 DAY)
         AS start_at
  FROM tracked_sites WHERE is_active
), rows AS (
  SELECT DISTINCT e.id, e.site_id, e.event_type, e.event_name, e.source, e.session_id, e.path, e.referrer_domain,
         e.country_name, e.region_name, e.city_name, e.device, e.browser, e.operating_system, e.utm_campaign
  FROM analytics_events e JOIN win w USING (site_id)
  WHERE e.automation_score < 80 AND e.occurred_at >= w.start_at AND e.occurred_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), entries AS (
  SELECT site_id, 'pages' AS dimension, CASE WHEN path = '' THEN 'Unknown' ELSE path END AS label, NULL AS skey
  FROM rows WHERE event_type = 'pageview'
  UNION ALL SELECT site_id, 'referrers', CASE WHEN referrer_domain = '' THEN 'Direct' ELSE referrer_domain END, NULL
  FROM rows WHERE event_type = 'pageview'
  UNION ALL SELECT site_id, 'countries', CASE WHEN country_name = '' THEN 'Unknown' ELSE country_name END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'regions', CASE WHEN region_name = '' THEN 'Unknown' WHEN country_name = '' THEN region_name
                                          ELSE region_name || ', ' || country_name END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'cities', CASE WHEN city_name = '' THEN 'Unknown' ELSE city_name ||
      CASE WHEN region_name = '' OR region_name = city_name THEN '' ELSE ', ' || region_name END ||
      CASE WHEN country_name = '' THEN '' ELSE ', ' || country_name END END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'devices', CASE WHEN device = '' THEN 'Unknown' ELSE device END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'browsers', CASE WHEN browser = '' THEN 'Unknown' ELSE browser END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'os', CASE WHEN operating_system = '' THEN 'Unknown' ELSE operating_system END, session_id
  FROM rows WHERE source = 'browser'
  UNION ALL SELECT site_id, 'campaigns', utm_campaign, session_id FROM rows WHERE source = 'browser' AND utm_campaign <> ''
  UNION ALL SELECT site_id, 'events', event_name, NULL FROM rows WHERE event_type = 'custom' AND event_name <> ''
), counted AS (
  SELECT site_id, dimension, label,
         CASE WHEN dimension IN ('pages', 'referrers', 'events') THEN count(*) ELSE count(DISTINCT skey) END AS count
  FROM entries GROUP BY site_id, dimension, label
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, dimension ORDER BY count DESC, label) AS rank FROM counted
)
SELECT site_id, dimension, rank::INT AS rank, label, count::BIGINT AS count,
       round_even(count * 100.0 / sum(count) OVER (PARTITION BY site_id, dimension), 1) AS percentage
FROM ranked WHERE rank <= 8
"""
