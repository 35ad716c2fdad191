"""Time expressions on zone-less (UTC) timestamps.

Every time in the data is UTC, so the library works on TIMESTAMP_NTZ values
and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.text import DECIMAL_NUMBER

# Largest Unix-second magnitude whose microseconds still fit in a signed
# 64-bit nanosecond clock; farther values count as unreadable.
MAX_ABS_UNIX_SECONDS = 9_223_372_036


def epoch() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch to TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, epoch())


def unix_seconds_to_timestamp(seconds: Column) -> Column:
    """Whole Unix seconds (a number) to TIMESTAMP_NTZ; out of range gives null."""
    s = seconds.cast("long")
    return F.when(F.abs(s) <= MAX_ABS_UNIX_SECONDS, micros_to_timestamp(s * F.lit(1_000_000)))


def unix_text_to_timestamp(text: Column) -> Column:
    """Unix seconds written as a decimal number ('1.2e9', '-5', '0') to
    TIMESTAMP_NTZ, kept to the microsecond. Null, empty or other text, or a
    value beyond +/-9,223,372,036 seconds, gives null."""
    secs = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("decimal(38,6)"))
    in_range = F.abs(secs) <= F.lit(MAX_ABS_UNIX_SECONDS)
    return F.when(in_range, micros_to_timestamp((secs * F.lit(1_000_000)).cast("long")))


def epoch_seconds(ts: Column) -> Column:
    """TIMESTAMP_NTZ to whole seconds since the epoch (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def epoch_micros(ts: Column) -> Column:
    """TIMESTAMP_NTZ to microseconds since the epoch, from its calendar date
    and time-of-day fields. (``timestamp_diff`` would pass through the session
    time zone and shift wall-clock times that do not exist there, such as
    02:30 on a spring-forward day.)"""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    return (days * F.lit(86_400_000_000) + minutes * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"))


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday of the UTC date; a null time is not a weekend."""
    return F.coalesce(F.weekday(ts).isin(5, 6), F.lit(False))


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def start_of_year(year: int) -> Column:
    """1 January of ``year`` as a TIMESTAMP_NTZ literal. Comparing times with a
    literal (rather than ``year(ts) >= y``) lets the filter reach Parquet."""
    return F.expr(f"TIMESTAMP_NTZ'{int(year):04d}-01-01 00:00:00'")
