"""Display labels of the breakdown and crawler reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_default(col: Column, default: str = "Unknown") -> Column:
    return F.when(col == "", F.lit(default)).otherwise(col)


def region_label(region: Column, country: Column) -> Column:
    """'Region, Country' ('Unknown' without a region)."""
    return (F.when(region == "", F.lit("Unknown"))
            .when(country == "", region)
            .otherwise(F.concat(region, F.lit(", "), country)))


def city_label(city: Column, region: Column, country: Column) -> Column:
    """'City[, Region][, Country]'; the region is skipped when empty or equal to the city."""
    with_region = F.when((region == "") | (region == city), city).otherwise(
        F.concat(city, F.lit(", "), region))
    full = F.when(country == "", with_region).otherwise(F.concat(with_region, F.lit(", "), country))
    return F.when(city == "", F.lit("Unknown")).otherwise(full)


# Breakdown dimensions: label expression, row filter, and whether the count is
# distinct (site, session) pairs (True) or rows (False).
def breakdown_spec(dimension: str):
    c = F.col
    browser = c("source") == "browser"
    pageview = c("event_type") == "pageview"
    specs = {
        "pages": (or_default(c("path")), pageview, False),
        "referrers": (or_default(c("referrer_domain"), "Direct"), pageview, False),
        "countries": (or_default(c("country_name")), browser, True),
        "regions": (region_label(c("region_name"), c("country_name")), browser, True),
        "cities": (city_label(c("city_name"), c("region_name"), c("country_name")), browser, True),
        "devices": (or_default(c("device")), browser, True),
        "browsers": (or_default(c("browser")), browser, True),
        "os": (or_default(c("operating_system")), browser, True),
        "campaigns": (c("utm_campaign"), browser & (c("utm_campaign") != ""), True),
        "events": (c("event_name"), (c("event_type") == "custom") & (c("event_name") != ""), False),
    }
    if dimension not in specs:
        raise ValueError(f"unknown dimension {dimension!r}")
    return specs[dimension]


DIMENSIONS = ["pages", "referrers", "countries", "regions", "cities", "devices", "browsers",
              "os", "campaigns", "events"]
