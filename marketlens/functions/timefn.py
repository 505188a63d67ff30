"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Trade times carry no zone and quote times are Moscow wall time, so nothing
here may depend on the session time zone.  ``date_trunc``,
``timestampdiff`` and casts to TIMESTAMP go through the session zone and
are off by an hour inside a daylight-saving gap; the helpers below only
subtract NTZ values (which yields an exact day-time interval) and add
intervals back to the NTZ epoch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Moscow has been UTC+3 all year since 2014.
MOSCOW_OFFSET_SECONDS = 3 * 3600

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# Times further from the epoch than this do not fit a Spark timestamp.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def epoch() -> Column:
    """The NTZ value 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_literal(value: datetime.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone setting."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def epoch_seconds(ts: Column) -> Column:
    """Seconds from the NTZ epoch to ``ts`` as DECIMAL(20,6), exact to the microsecond."""
    return (ts - epoch()).cast("decimal(20,6)")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from the NTZ epoch to ``ts`` as BIGINT."""
    return (epoch_seconds(ts) * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with its fraction, as DOUBLE."""
    return (end - start).cast("decimal(20,6)").cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """NTZ value ``seconds`` after the epoch (no zone conversion), for all times that Spark can hold."""
    days = F.floor(seconds / SECONDS_PER_DAY)
    rest = seconds - days * SECONDS_PER_DAY
    return epoch() + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def floor_to_seconds(ts: Column, width_seconds: int) -> Column:
    """Floors an NTZ time to a multiple of ``width_seconds`` since the epoch; null stays null."""
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / width_seconds) * width_seconds)


def moscow_time(unix_seconds: Column) -> Column:
    """Moscow wall time of a UTC epoch second count."""
    return from_epoch_seconds(unix_seconds + MOSCOW_OFFSET_SECONDS)


def moscow_hour(unix_seconds: Column) -> Column:
    """Moscow wall time of a UTC epoch second count, truncated to the hour."""
    return from_epoch_seconds(F.floor((unix_seconds + MOSCOW_OFFSET_SECONDS) / 3600) * 3600)


def within(start: Column, end: Column, lower_seconds: float, upper_seconds: float,
           upper_inclusive: bool = False) -> Column:
    """``lower <= end - start < upper`` (or ``<=``), compared as intervals to the microsecond."""
    d = end - start
    lo = d >= F.expr(f"INTERVAL '{lower_seconds}' SECOND")
    up_iv = F.expr(f"INTERVAL '{upper_seconds}' SECOND")
    return lo & ((d <= up_iv) if upper_inclusive else (d < up_iv))
