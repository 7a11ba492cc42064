"""Time expressions: the run instant, the trailing day, ISO weekdays and RSS dates.

All times are ``timestamp_ntz`` wall-clock values in one reporting zone (UTC
unless a job says otherwise), so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of RFC 822 dates, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# RFC 822 date-time as used by RSS 2.0: optional weekday name, day, month
# name, four-digit year, time with seconds, and a numeric offset, GMT or UT.
RFC822_PATTERN = (
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+"
    r"(\d{2}):(\d{2}):(\d{2})\s+([+-]\d{4}|GMT|UT)\s*$"
)


def as_of_literal(value: str | _dt.datetime | None = None) -> Column:
    """The run instant as a ``timestamp_ntz`` literal; the current UTC time when omitted.

    Resolving the instant once, on the driver, keeps every part of a run on the
    same clock and lets the optimizer fold the window bounds into constants.
    """
    if value is None:
        value = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def day_before(ts: Column) -> Column:
    """``ts`` minus one day (an exact 24-hour interval on wall-clock time)."""
    return ts - F.expr("INTERVAL 1 DAY")


def in_last_day(pub_date: Column, as_of: Column) -> Column:
    """True when ``pub_date`` lies in the trailing day ending at ``as_of``, both ends included."""
    return pub_date.between(day_before(as_of), as_of)


def pub_day(ts: Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(ts)


def iso_weekday(ts: Column) -> Column:
    """ISO weekday: Monday is 1 and Sunday is 7."""
    return (F.weekday(ts) + 1).cast("int")


def wall_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock timestamp since 1970, whatever the session time zone."""
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + (F.hour(ts) * 60 + F.minute(ts)).cast("long") * 60_000_000 + second


def week_start(ts: Column) -> Column:
    """The Monday that starts the ISO week of ``ts``."""
    return F.date_trunc("week", ts).cast("date")


def parse_rfc822(text: Column, zone: str = "UTC") -> Column:
    """Parse an RSS ``pubDate`` into wall-clock time in ``zone``, to the second.

    Anything that is not an RFC 822 date (ISO 8601 text, words, an impossible
    calendar date) gives NULL. The offset is applied arithmetically, so the
    result is independent of the session time zone.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, RFC822_PATTERN, i)

    matched = text.rlike(RFC822_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(part(2)))
    local = F.try_make_timestamp_ntz(
        part(3).cast("int"),
        month.cast("int"),
        part(1).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("int"),
    )
    zone_text = part(7)
    offset_minutes = (
        F.when(zone_text.isin("GMT", "UT"), F.lit(0))
        .otherwise(
            F.when(F.substring(zone_text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(zone_text, 2, 2).cast("int") * 60 + F.substring(zone_text, 4, 2).cast("int"))
        )
    )
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    valid = matched & (month > 0)
    wall = utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.when(valid, wall)
