"""UTC calendar parts of timestamps that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssX"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_second_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(86400))


def hour_floor(ts: Column) -> Column:
    """Instant truncated to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(date).isin(1, 7)


def day_type(date: Column) -> Column:
    return F.when(is_weekend(date), F.lit("weekend")).otherwise(F.lit("weekday"))


def parse_iso_utc(text: Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ssZ' strictly; anything else gives null."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(shaped, F.try_to_timestamp(text, F.lit(ISO_SECONDS)))


def parse_zoneless_utc(text: Column) -> Column:
    """Parse zone-less 'yyyy-MM-ddTHH:mm:ss' text as a UTC instant."""
    return F.try_to_timestamp(F.concat(F.trim(text), F.lit("Z")), F.lit(ISO_SECONDS))


def format_iso_utc(ts: Column) -> Column:
    """Render an instant as 'yyyy-MM-ddTHH:mm:ssZ' whatever the session zone."""
    secs = F.unix_seconds(ts)
    date = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(secs, F.lit(86400))
    text = F.format_string(
        "%sT%02d:%02d:%02dZ",
        date.cast("string"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)  # format_string would print a null as text


def seconds_between(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)
