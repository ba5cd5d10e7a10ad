"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``timestampdiff`` and Python datetime literals all convert through the session time
zone, which shifts timestamps that fall in a daylight saving time gap.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_DURATION_PATTERN = re.compile(
    r"[0-9]+ (microsecond|millisecond|second|minute|hour|day|week|month|year)s?",
    re.IGNORECASE,
)


def timestamp_literal(value: datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def interval_literal(duration: str) -> Column:
    """Create an interval literal from a ``'<digits> <unit>'`` string, such as ``'2 hours'``."""
    if not _DURATION_PATTERN.fullmatch(duration):
        raise ValueError(f"{duration!r} is not digits, a space and a unit of time")
    return F.expr(f"INTERVAL {duration}")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact fractional seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return _from_epoch_seconds(_to_epoch_seconds(timestamp))


def utc_to_local(utc_timestamp: Column, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``, truncated to whole seconds."""
    # Avoid convert_timezone, which looks up both time zones for every row.
    local_timestamp = F.from_utc_timestamp(
        F.timestamp_seconds(_to_epoch_seconds(utc_timestamp)), timezone
    )
    return _from_epoch_seconds(F.unix_seconds(local_timestamp))


def _to_epoch_seconds(timestamp: Column) -> Column:
    # The cast truncates toward zero, so count from datetime.min to floor pre-epoch values too.
    epoch_offset = int((_EPOCH - datetime.min).total_seconds())
    return (timestamp - timestamp_literal(datetime.min)).cast("bigint") - epoch_offset


def _from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_literal(_EPOCH) + seconds.cast("interval second")


def period_key(year: Column, month: Column) -> Column:
    """Format as ``YYYY-MM``; null if either part is. The month is padded, not validated or truncated."""
    month_str = month.cast("string")
    padded_month = F.when(F.length(month_str) < 2, F.lpad(month_str, 2, "0")).otherwise(
        month_str
    )
    return F.concat(year.cast("string"), F.lit("-"), padded_month)


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    return year.cast("bigint") * 12 + month
