"""Column functions for ``timestamp_ntz`` values. None of them depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

ISO_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
)


def timestamp_ntz_literal(iso_text: str) -> Column:
    """Create a ``timestamp_ntz`` literal. A date without a time is interpreted as midnight."""
    return lit(iso_text).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date with optional time, or return null. A plain cast would accept a bare year or drop a time zone."""
    return when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")
