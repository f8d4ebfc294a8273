"""Instant parsing and calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted instant layout: 2024-01-02T03:04:05Z.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(col: Column) -> Column:
    """Timestamp of text written yyyy-MM-ddTHH:mm:ssZ; null for anything else.

    Impossible calendar dates (2024-02-30) and other layouts give null instead of
    failing the job.
    """
    parsed = F.try_to_timestamp(col, F.lit(_INSTANT_FORMAT))
    return F.when(col.rlike(INSTANT_PATTERN), parsed)


def is_valid_instant_or_empty(col: Column) -> Column:
    """True when the text is '' or a real instant in the accepted layout."""
    return F.coalesce((col == F.lit("")) | parse_instant(col).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
