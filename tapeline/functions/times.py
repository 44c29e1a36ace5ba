"""Time parsing and arithmetic on TIMESTAMP_NTZ wall-clock values.

Everything here is independent of the session time zone: feed times are
exchange wall-clock times, and a zone-aware cast would move times that fall in
a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# yyyy-M-d H:m:s followed by a fraction of one to six digits, nothing else.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})\z"
# yyyy-M-d, nothing else.
DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s.f`` (1-6 fraction digits, unpadded allowed) to TIMESTAMP_NTZ.

    Returns null for any other text or an impossible date or time of day.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date_text(text: Column) -> Column:
    """Parse ``yyyy-M-d`` to DATE; null for other text or an impossible date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_trade_date(text: Column, feed: str) -> Column:
    """Trade date of a feed field: the date of a send time (CSV) or a date text (JSON)."""
    return F.to_date(parse_event_time(text)) if feed == "csv" else parse_date_text(text)


def digits(ts: Column, n: int) -> Column:
    """The first ``n`` digits of a wall-clock time written ``yyyyMMddHHmmss``."""
    return F.substring(F.regexp_replace(ts.cast("string"), "[^0-9]", ""), 1, n)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, read as wall-clock time."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def time_slice(ts: Column, minutes: int) -> Column:
    """Index of the fixed ``minutes``-wide slice holding ``ts``; monotone in ``ts``."""
    # Slices begin on whole minutes, so seconds need not be read.
    day, hour, minute = F.unix_date(F.to_date(ts)).cast("long"), F.hour(ts), F.minute(ts)
    return F.floor((day * 1440 + hour * 60 + minute) / F.lit(minutes)).cast("long")


def slice_start(ts: Column, minutes: int) -> Column:
    """Start of the fixed ``minutes``-wide wall-clock bar that holds ``ts`` (TIMESTAMP_NTZ)."""
    width = minutes * 60_000_000
    offset = ntz_micros(ts) - F.floor(ntz_micros(ts) / F.lit(width)).cast("long") * F.lit(width)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), offset / F.lit(1_000_000))


def plus_minutes(ts: Column, minutes: int, micros: int = 0) -> Column:
    """``ts`` moved by a number of minutes and microseconds, on the wall clock."""
    secs = F.lit(minutes * 60 + micros / 1_000_000).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
