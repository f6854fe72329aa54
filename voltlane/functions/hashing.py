"""Repeatable pseudo-random picks keyed by a column, independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column) -> Column:
    """Unsigned 32-bit number from the first eight hex digits of md5(key)."""
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("long")


def unit_interval(key: Column, salt: str = "") -> Column:
    """A value in [0, 1) drawn from md5 of the key (and an optional salt)."""
    k = F.concat(F.lit(salt), key.cast("string")) if salt else key.cast("string")
    return md5_bucket(k) / F.lit(4294967296.0)
