"""Rounding, shares and number rendering used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(count: Column, total: Column, scale: int = 1) -> Column:
    """count / total * 100, half-even to ``scale`` decimals; 0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        F.bround(count.cast("double") * 100.0 / total.cast("double"), scale))


def delta_pct(current: Column, previous: Column) -> Column:
    """Relative change in percent, half-even to 1 decimal.

    A previous value of 0 gives 0 when the current one is 0 too, else NULL
    (growth from nothing has no percentage).
    """
    return (F.when(previous == 0, F.when(current == 0, F.lit(0.0)))
            .otherwise(F.bround((current - previous) * 100.0 / previous, 1)))


def decimal_text(value: Column) -> Column:
    """Plain decimal text without trailing zeros or a trailing point ('150', '12.5')."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact elapsed seconds as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6
