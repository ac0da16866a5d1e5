"""Column functions for leg times, durations and run stamps.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen, and none depends on the session time zone: instants are computed
from the offset written in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted leg-time text: date, ``T`` or a space, hours and minutes, optional
# seconds, then ``Z`` or a ``+hh:mm`` / ``-hh:mm`` offset.
LEG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})$"

# The same forms as a datetime pattern: the separator and the seconds are
# optional sections.  Text is checked against the regular expression first,
# so the pattern only ever sees accepted forms.
LEG_TIME_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm[:ss]XXX"

# Published local-time text with its offset.
PUBLISHED_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, group: int, pattern: str = LEG_TIME_PATTERN) -> Column:
    return F.regexp_extract(text, pattern, group)


def local_leg_text(c: Column | str) -> Column:
    """Normalised local text ``yyyy-MM-dd HH:mm:ss+hh:mm``; null when not a leg time."""
    text = _col(c)
    seconds = F.when(_part(text, 3) == "", F.lit(":00")).otherwise(_part(text, 3))
    offset = F.when(_part(text, 4) == "Z", F.lit("+00:00")).otherwise(_part(text, 4))
    return F.when(
        text.rlike(LEG_TIME_PATTERN),
        F.concat(_part(text, 1), F.lit(" "), _part(text, 2), seconds, offset),
    )


def leg_instant(c: Column | str) -> Column:
    """UTC instant of a leg time: the local time minus its written offset.

    One pattern match and one parse per value, both JVM built-ins.
    """
    text = _col(c)
    return F.when(text.rlike(LEG_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit(LEG_TIME_FORMAT)))


def leg_offset_minutes(c: Column | str) -> Column:
    """The written UTC offset in minutes; null when the time does not parse."""
    text = _col(c)
    offset = _part(text, 4)
    minutes = F.when(offset == "Z", F.lit(0)).otherwise(
        F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    )
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return F.when(leg_instant(text).isNotNull(), signed.cast("int"))


def published_instant(c: Column | str) -> Column:
    """UTC instant of published text ``yyyy-MM-dd HH:mm:ss+hh:mm``; null otherwise."""
    text = _col(c)
    return F.when(
        text.rlike(PUBLISHED_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def utc_wall_clock_instant(c: Column | str) -> Column:
    """Instant of text ``yyyy-MM-dd HH:mm:ss`` read as UTC; null when it does not parse."""
    text = _col(c)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def wall_clock_as_utc(c: Column | str) -> Column:
    """Turn a time-zone-free timestamp holding UTC wall-clock time into an instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(c)).cast("timestamp")


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))).cast("bigint")


def hours_half_up(seconds: Column | str) -> Column:
    """Seconds as hours rounded half up (away from zero) to two places.

    Computed on whole numbers (hundredths of an hour are 36 seconds), so the
    result is exact: 2025-03-27 14:55+01:00 to 2025-04-14 00:50+03:00 gives
    415.92.
    """
    s = _col(seconds).cast("bigint")
    hundredths = F.floor((F.abs(s) * 2 + 36) / 72)
    return (F.signum(s) * hundredths / 100).cast("double")
