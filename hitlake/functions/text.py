"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_lower(col: Column) -> Column:
    """Unicode lower case with one character per character (simple case mapping).

    The JVM applies full case mapping, which turns 'İ' into 'i' plus a
    combining dot and a word-final 'Σ' into 'ς'; searching 'istanbul' must
    still find 'İstanbul', so those two are mapped to their simple forms first.
    """
    return F.lower(F.translate(col, "İΣ", "iσ"))
