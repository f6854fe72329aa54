"""Bounds that stay unknown when an input is unknown (``greatest`` and ``least`` skip nulls)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _all_known(columns: tuple[Column, ...]) -> Column:
    return reduce(lambda a, b: a & b, (c.isNotNull() for c in columns))


def greatest_known(*columns: Column) -> Column:
    """The greatest value, or null if any is null."""
    return F.when(_all_known(columns), F.greatest(*columns))


def least_known(*columns: Column) -> Column:
    """The least value, or null if any is null."""
    return F.when(_all_known(columns), F.least(*columns))
